"""DuckDB SQL for features and scalers. Forests are tested against a reference implementation."""

from offerlens.queries.reports_sql import DISCOUNT

OFFER_FEATURES = f"""
SELECT h.id AS history_id, product_id, category, price::DOUBLE AS price,
       {DISCOUNT} AS discount_pct,
       coalesce(CASE WHEN avg_price > 0
           THEN (max_price::DOUBLE - min_price::DOUBLE) / avg_price::DOUBLE * 100 END, 0)
           AS price_spread,
       coalesce(num_stores, 1)::DOUBLE / greatest(max(num_stores) OVER (), 1) AS num_stores_norm
FROM price_history h JOIN products p ON p.id = product_id
"""

FEATURE_VALUES = f"""
UNPIVOT ({OFFER_FEATURES}) ON price, discount_pct, price_spread, num_stores_norm
INTO NAME feature VALUE x
"""

CATEGORY_SCALERS = f"""
SELECT category, feature, count(*) AS row_count, avg(x) AS mean,
       CASE WHEN count(DISTINCT x) > 1 THEN stddev_pop(x) ELSE 1 END AS scale,
       count(*) >= 5 AND sum(count(*)) OVER (PARTITION BY feature) >= 10 AS modelled
FROM ({FEATURE_VALUES})
GROUP BY category, feature
"""

SCALED_FEATURES = f"""
SELECT history_id, category,
       max((x - mean) / scale) FILTER (feature = 'price') AS z_price,
       max((x - mean) / scale) FILTER (feature = 'discount_pct') AS z_discount,
       max((x - mean) / scale) FILTER (feature = 'price_spread') AS z_spread,
       max((x - mean) / scale) FILTER (feature = 'num_stores_norm') AS z_stores
FROM ({FEATURE_VALUES}) JOIN ({CATEGORY_SCALERS}) USING (category, feature)
WHERE modelled
GROUP BY history_id, category
"""
