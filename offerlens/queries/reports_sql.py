"""DuckDB SQL for reports and API responses."""

DISCOUNT = """CASE WHEN avg_price > 0
    THEN (price::DOUBLE - avg_price::DOUBLE) / avg_price::DOUBLE * 100 ELSE 0 END"""
NEWEST_FIRST = "collected_at DESC NULLS FIRST, price, h.id"

USABLE_MODELS = """
SELECT * FROM saved_models
WHERE last_day > first_day AND len(weekly) IN (0, 6)
  AND isfinite(y_scale) AND isfinite(intercept) AND isfinite(slope) AND isfinite(noise)
  AND len([w FOR w IN weekly IF isfinite(w)]) = len(weekly)
  AND len([c FOR c IN slope_changes IF isfinite(c.start_t) AND isfinite(c.delta)])
      = len(slope_changes)
"""

# Non-numeric arguments map to -1, which fails every range check.
PARSED_REQUESTS = """
SELECT *,
    CASE WHEN limit_arg IS NULL THEN 50 WHEN regexp_full_match(limit_arg, '[0-9]{1,9}')
         THEN limit_arg::BIGINT ELSE -1 END AS size,
    CASE WHEN offset_arg IS NULL THEN 0 WHEN regexp_full_match(offset_arg, '[0-9]{1,9}')
         THEN offset_arg::BIGINT ELSE -1 END AS skipped,
    CASE WHEN days_arg IS NULL THEN 30 WHEN regexp_full_match(days_arg, '[0-9]{1,9}')
         THEN days_arg::INTEGER ELSE -1 END AS horizon
FROM api_requests
"""

# DuckDB divides decimals as doubles, so use integer cents to compute the exact percentage.
LATEST_STORE_OFFERS = f"""
SELECT product_id, store_name, id AS history_id, price, avg_price, min_price, max_price,
       num_stores, collected_at,
       ((sign(gap * base) * ((2000 * abs(gap) + abs(base)) // (2 * abs(base))))::BIGINT * 0.1)
           ::DECIMAL(18,1) AS diff_pct
FROM (SELECT *, ((price - avg_price) * 100)::HUGEINT AS gap,
             nullif(avg_price * 100, 0)::HUGEINT AS base
      FROM price_history h
      QUALIFY row_number() OVER (PARTITION BY product_id, store_name ORDER BY {NEWEST_FIRST}) = 1)
"""

STORE_COMPARISON = f"""
SELECT slug, title, len(offers)::INTEGER AS store_count, offers[1].avg_price AS avg_price,
       offers[1].min_price AS min_price, offers[1].max_price AS max_price, offers
FROM (SELECT product_id,
             list(struct_pack(store_name, price, avg_price, min_price, max_price, num_stores,
                              collected_at, diff_pct) ORDER BY store_name NULLS LAST) AS offers
      FROM ({LATEST_STORE_OFFERS}) GROUP BY product_id)
JOIN products ON id = product_id
"""

CURRENT_MARKET_PRICES = f"""
SELECT product_id, slug, title, avg_price, min_price, max_price, num_stores, collected_at
FROM price_history h JOIN products p ON p.id = product_id
WHERE avg_price > 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1
"""

BEST_CURRENT_OFFERS = f"""
SELECT product_id, slug, category, h.id AS history_id, store_name, price, avg_price, num_stores,
       collected_at, printf('%.1f', {DISCOUNT})::DOUBLE AS diff_pct,
       coalesce(avg_price > 0 AND price::DOUBLE < avg_price::DOUBLE * 0.97::DOUBLE, false)
           AS is_deal
FROM price_history h JOIN products p ON p.id = product_id
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1
"""

STORE_SCORECARD = f"""
SELECT e.*, (SELECT count(*) FROM anomalies a JOIN products p ON p.id = a.product_id
             WHERE p.category = e.category AND a.store_name IS NOT DISTINCT FROM e.store_name)
            AS anomaly_count
FROM (SELECT category, store_name, count(*) AS product_count,
             count(*) FILTER (price = lowest) AS cheapest_count, avg(diff_pct) AS mean_diff_pct
      FROM (SELECT *, min(price) OVER (PARTITION BY product_id) AS lowest
            FROM ({LATEST_STORE_OFFERS}))
      JOIN products ON id = product_id
      GROUP BY ALL) e
"""

ANOMALIES_STILL_ON_OFFER = f"""
WITH latest AS (
    SELECT * FROM price_history h WHERE collected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, store_name ORDER BY {NEWEST_FIRST}) = 1)
SELECT a.id AS anomaly_id, a.product_id, a.store_name, a.price, l.price AS latest_price,
       l.collected_at AS latest_at,
       CASE WHEN l.id IS NULL THEN 'unknown'
            WHEN l.collected_at + INTERVAL 24 HOUR <= (SELECT max(collected_at) FROM price_history)
                THEN 'stale'
            WHEN l.price > a.price THEN 'raised' ELSE 'available' END AS state
FROM anomalies a
LEFT JOIN latest l ON l.product_id = a.product_id AND l.store_name IS NOT DISTINCT FROM a.store_name
WHERE a.product_id IS NOT NULL AND a.price IS NOT NULL
"""

RANKED_ANOMALIES = """
SELECT row_number() OVER (ORDER BY discount_pct NULLS LAST, a.id)::INTEGER AS place,
       a.*, permalink, thumbnail
FROM anomalies a JOIN products p ON p.id = a.product_id
"""

TOP_ANOMALIES = f"SELECT * FROM ({RANKED_ANOMALIES}) WHERE place <= 50"

SYSTEM_STATS = """
SELECT (SELECT count(DISTINCT slug) FROM products) AS product_count, count(*) AS offer_count,
       (SELECT count(*) FROM anomalies) AS anomaly_count,
       replace(strftime(max(collected_at), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
           AS last_collection
FROM price_history
"""

DAILY_SUMMARY_BACKFILL = """
WITH mornings AS (
    SELECT unnest(generate_series(min(collected_at)::DATE + INTERVAL 9 HOUR,
                                  max(collected_at)::DATE + INTERVAL 33 HOUR, INTERVAL 1 DAY))
           AS as_of
    FROM price_history)
SELECT as_of, count(h.id) AS offers_24h, count(DISTINCT product_id) AS products_seen,
       (SELECT count(*) FROM products WHERE created_at IS NULL OR created_at <= as_of)
           AS product_count,
       (SELECT count(*) FROM anomalies WHERE detected_at IS NULL OR detected_at <= as_of)
           AS anomaly_count
FROM mornings
LEFT JOIN price_history h ON collected_at > as_of - INTERVAL 24 HOUR AND collected_at <= as_of
GROUP BY as_of
"""

DISCOUNT_TIER_MIX = f"""
SELECT *, offer_rows / sum(offer_rows) OVER (PARTITION BY category, week_start) AS share
FROM (SELECT category, date_trunc('week', collected_at)::DATE AS week_start,
             CASE WHEN discount < -30 THEN 'deep' WHEN discount < -20 THEN 'strong'
                  WHEN discount < -10 THEN 'mild' ELSE 'none' END AS tier,
             count(*) AS offer_rows, count(DISTINCT product_id) AS product_count
      FROM (SELECT *, {DISCOUNT} AS discount FROM price_history WHERE collected_at IS NOT NULL)
      JOIN products p ON p.id = product_id
      GROUP BY ALL)
"""

REQUEST_STATUSES = f"""
WITH offers AS (SELECT slug, avg_price FROM price_history JOIN products p ON p.id = product_id)
SELECT request_id, route, CASE
    WHEN route NOT IN ('products', 'product', 'prices', 'compare', 'predict', 'anomalies', 'stats')
        THEN 404
    WHEN route IN ('products', 'anomalies') AND size NOT BETWEEN 1 AND 200
      OR route = 'prices' AND size NOT BETWEEN 1 AND 500
      OR route = 'products' AND skipped < 0
      OR route = 'predict' AND horizon NOT BETWEEN 1 AND 365 THEN 422
    WHEN route IN ('product', 'prices', 'compare', 'predict') AND slug IS NULL THEN 404
    WHEN route = 'predict' AND slug NOT IN (SELECT slug FROM ({USABLE_MODELS})) THEN 503
    WHEN route = 'product' AND slug NOT IN (SELECT slug FROM products)
      OR route = 'compare' AND slug NOT IN (SELECT slug FROM offers)
      OR route = 'predict' AND slug NOT IN (SELECT slug FROM offers WHERE avg_price > 0) THEN 404
    ELSE 200 END AS status
FROM ({PARSED_REQUESTS})
"""

PRODUCT_LIST_ANSWERS = f"""
SELECT request_id, (position - skipped)::INTEGER AS place, id AS product_id, slug, title, category,
       permalink, thumbnail, created_at, updated_at
FROM (SELECT request_id, size, skipped, p.*,
             row_number() OVER (PARTITION BY request_id
                                ORDER BY updated_at DESC NULLS FIRST, p.slug) AS position
      FROM ({PARSED_REQUESTS}) r
      JOIN products p ON coalesce(r.category, '') IN ('', p.category)
      WHERE route = 'products' AND size BETWEEN 1 AND 200 AND skipped >= 0)
WHERE position - skipped BETWEEN 1 AND size
"""

PRODUCT_DETAIL_ANSWERS = """
SELECT request_id, r.slug, id IS NOT NULL AS found, id AS product_id, title, p.category, permalink,
       thumbnail, created_at, updated_at
FROM api_requests r LEFT JOIN products p ON p.slug = r.slug
WHERE route = 'product'
"""

PRODUCT_PRICE_ANSWERS = f"""
SELECT request_id, place::INTEGER AS place, h.id AS history_id, store_name, price, avg_price,
       min_price, max_price, num_stores, collected_at
FROM ({PARSED_REQUESTS}) r
JOIN products p ON p.slug = r.slug
JOIN (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price, id) AS place
      FROM price_history) h ON h.product_id = p.id AND place <= size
WHERE route = 'prices' AND size BETWEEN 1 AND 500
"""

COMPARISON_ANSWERS = f"""
SELECT request_id, c.* FROM api_requests r JOIN ({STORE_COMPARISON}) c ON c.slug = r.slug
WHERE route = 'compare'
"""

ANOMALY_LIST_ANSWERS = f"""
SELECT request_id, a.* FROM ({PARSED_REQUESTS}) JOIN ({RANKED_ANOMALIES}) a ON place <= size
WHERE route = 'anomalies' AND size BETWEEN 1 AND 200
"""

STATS_ANSWERS = f"""
SELECT request_id, figures.*
FROM (SELECT request_id, (SELECT s FROM ({SYSTEM_STATS}) s) AS figures
      FROM api_requests WHERE route = 'stats')
"""
