"""DuckDB SQL for series, forecasts and advice. Model fitting and intervals are tested separately."""

from offerlens.queries.reports_sql import (
    BEST_CURRENT_OFFERS,
    CURRENT_MARKET_PRICES,
    PARSED_REQUESTS,
    USABLE_MODELS,
)

DAILY_PRICE_SERIES = """
SELECT slug, collected_at::DATE AS ds, sum(avg_price)::DOUBLE / count(*) AS y,
       count(*) AS offer_rows
FROM price_history JOIN products p ON p.id = product_id
WHERE avg_price > 0 AND collected_at IS NOT NULL
GROUP BY ALL
"""

TRAINABLE_PRODUCTS = f"""
SELECT slug, id AS product_id, title, category, count(ds)::INTEGER AS day_count,
       min(ds) AS first_day, max(ds) AS last_day, count(ds) >= 2 AS trainable,
       count(ds) >= 14 AS has_weekly
FROM products LEFT JOIN ({DAILY_PRICE_SERIES}) USING (slug)
WHERE id IN (SELECT product_id FROM price_history)
GROUP BY slug, id, title, category
"""

MODEL_COVERAGE = f"""
SELECT p.category, count(*) AS product_count, count(t.slug) AS with_history,
       count(*) FILTER (trainable) AS trainable_count, count(m.slug) AS usable_models,
       count(*) FILTER (trainable AND m.slug IS NULL) AS missing_models,
       count(*) FILTER (m.last_day < t.last_day) AS outdated_models
FROM products p
LEFT JOIN ({TRAINABLE_PRODUCTS}) t ON t.product_id = p.id
LEFT JOIN ({USABLE_MODELS}) m ON m.slug = p.slug
GROUP BY p.category
"""

SAVED_MODEL_FORECASTS = f"""
SELECT slug, step, ds, y_scale * (
    intercept + slope * t
    + coalesce(list_sum([c.delta * greatest(0, t - c.start_t) FOR c IN slope_changes]), 0)
    + coalesce(list_sum([weekly[2 * j - 1] * sin(2 * pi() * j * n / 7)
                         + weekly[2 * j] * cos(2 * pi() * j * n / 7) FOR j IN [1, 2, 3]]), 0))
    AS yhat
FROM (SELECT *, last_day + step AS ds, ds - DATE '1970-01-01' AS n,
             (ds - first_day)::DOUBLE / (last_day - first_day) AS t
      FROM (SELECT *, unnest(range(1, 366))::INTEGER AS step FROM ({USABLE_MODELS})))
"""

FUTURE_DAYS = f"""
SELECT *, row_number() OVER (PARTITION BY slug ORDER BY ds)::INTEGER AS day_no
FROM ({SAVED_MODEL_FORECASTS})
WHERE ds > (SELECT max(collected_at)::DATE FROM price_history)
"""

FUTURE_PRICES = f"""
SELECT slug, step, day_no, ds, avg_price, printf('%.2f', yhat)::DOUBLE AS price,
       printf('%.2f', (price - avg_price::DOUBLE) / avg_price::DOUBLE * 100)::DOUBLE AS change_pct
FROM ({FUTURE_DAYS}) JOIN ({CURRENT_MARKET_PRICES}) USING (slug)
"""

# Omits the prediction interval bounds, which cannot be expressed in SQL.
MILESTONE_PRICES = f"""
SELECT slug, day_no, ds, avg_price AS current_price, price, change_pct
FROM ({FUTURE_PRICES}) WHERE step <= 90 AND day_no IN (7, 14, 30, 60, 90)
"""

TREND = "CASE WHEN change_pct < -5 THEN 'queda' WHEN change_pct > 5 THEN 'alta' ELSE 'estavel' END"

# Omits the report's milestones because they contain prediction interval bounds.
PREDICTION_HEADERS = f"""
SELECT *, {TREND} AS trend,
       CASE trend
           WHEN 'queda' THEN 'Esperar — preco deve cair ' || abs(change_pct) || '% em 30 dias'
           WHEN 'alta' THEN 'Comprar agora — preco deve subir ' || change_pct || '% em 30 dias'
           ELSE 'Preco deve se manter estavel nos proximos 30 dias' END AS advice
FROM (SELECT m.slug, title, m.avg_price, min_price, max_price, num_stores,
             count(day_no) AS milestone_count,
             coalesce(arg_max(price, day_no), m.avg_price::DOUBLE) AS final_price,
             coalesce(arg_max(change_pct, day_no), 0) AS change_pct
      FROM ({CURRENT_MARKET_PRICES}) m
      LEFT JOIN ({FUTURE_PRICES}) f ON f.slug = m.slug AND step <= 30 AND day_no IN (7, 14, 30)
      WHERE m.slug IN (SELECT slug FROM ({USABLE_MODELS}))
      GROUP BY m.slug, title, m.avg_price, min_price, max_price, num_stores)
"""

PREDICTION_ANSWERS = f"""
SELECT *, {TREND} AS trend
FROM (SELECT request_id, r.slug, horizon, m.avg_price AS current_price,
             coalesce(list(day_no ORDER BY day_no) FILTER (day_no IN (7, 14, 30, 60, 90)), [])
                 AS milestone_days,
             coalesce(arg_max(price, day_no), m.avg_price::DOUBLE) AS final_price,
             coalesce(arg_max(change_pct, day_no), 0) AS change_pct,
             CASE WHEN max(day_no) = horizon THEN 'horizon'
                  WHEN max(day_no) < horizon THEN 'milestone' ELSE 'current' END AS basis
      FROM ({PARSED_REQUESTS}) r
      JOIN ({CURRENT_MARKET_PRICES}) m ON m.slug = r.slug
      LEFT JOIN ({FUTURE_PRICES}) f
          ON f.slug = r.slug AND step <= horizon AND day_no IN (7, 14, 30, 60, 90, horizon)
      WHERE route = 'predict' AND horizon BETWEEN 1 AND 365
        AND r.slug IN (SELECT slug FROM ({USABLE_MODELS}))
      GROUP BY request_id, r.slug, horizon, m.avg_price)
"""

INSIGHT_DAYS = (
    f"SELECT slug, ds, yhat FROM ({FUTURE_DAYS}) WHERE step = 30 AND day_no >= 7"
)

# These expressions expect INSIGHT_DAYS joined to a table with an avg_price column.
INSIGHT_CHANGE = (
    "printf('%.1f', (yhat - avg_price::DOUBLE) / nullif(avg_price, 0)::DOUBLE * 100)"
)
INSIGHT = f"""CASE
    WHEN {INSIGHT_CHANGE}::DOUBLE < -5
    THEN '📉 Tendencia de queda: ' || {INSIGHT_CHANGE} || '% em 30 dias. Espere pra comprar.'
    WHEN {INSIGHT_CHANGE}::DOUBLE > 5
    THEN '📈 Tendencia de alta: +' || {INSIGHT_CHANGE} || '% em 30 dias. Compre agora!'
    ELSE '➡️ Preco estavel nos proximos 30 dias (' || {INSIGHT_CHANGE} || '%)' END"""

PRICE_INSIGHTS = f"""
SELECT slug, ds, {INSIGHT_CHANGE}::DOUBLE AS change_pct, {INSIGHT} AS insight
FROM ({INSIGHT_DAYS}) JOIN ({CURRENT_MARKET_PRICES}) USING (slug)
"""

CATEGORY_OUTLOOK = f"""
SELECT p.category, count(*) AS product_count, count(*) FILTER (trend = 'queda') AS falling,
       count(*) FILTER (trend = 'estavel') AS stable, count(*) FILTER (trend = 'alta') AS rising,
       count(*) FILTER (trend IS NULL) AS no_forecast, median(change_pct) AS median_change_pct,
       count(*) FILTER (is_deal) AS deal_count,
       count(*) FILTER (is_deal AND trend = 'alta') AS buy_now
FROM products p
LEFT JOIN ({PREDICTION_HEADERS}) f ON f.slug = p.slug AND milestone_count > 0
LEFT JOIN ({BEST_CURRENT_OFFERS}) o ON o.product_id = p.id
GROUP BY p.category
"""
