"""DuckDB SQL reference queries for alert routing, cards and batches."""

from offerlens.queries.collection_sql import TRIM_PATTERN
from offerlens.queries.forecasts_sql import INSIGHT, INSIGHT_DAYS
from offerlens.queries.reports_sql import BEST_CURRENT_OFFERS

CHANNEL_ROUTES = f"""
SELECT *, list_order = min(list_order) OVER (PARTITION BY category) AS is_first
FROM (SELECT DISTINCT channel,
             regexp_replace(unnest(string_split(categories, ',')), {TRIM_PATTERN}, '', 'g')
                 AS category,
             list_order, nullif(role_id, '') AS role_id
      FROM alert_channels WHERE webhook != '' AND strpos(webhook, 'COLE_O_WEBHOOK') = 0)
WHERE category != ''
"""

PENDING_ANOMALIES = f"""
SELECT product_id, a.id AS anomaly_id, slug, p.category, a.title, store_name, price, avg_price,
       discount_pct, count(*) OVER (PARTITION BY product_id) AS pending_count, channel,
       row_number() OVER (PARTITION BY product_id ORDER BY discount_pct, a.id) AS cycle_no
FROM anomalies a
JOIN products p ON p.id = product_id
LEFT JOIN ({CHANNEL_ROUTES}) r ON r.category = p.category AND is_first
WHERE notified = false AND isfinite(discount_pct)
  AND a.title IS NOT NULL AND price IS NOT NULL AND avg_price IS NOT NULL
"""

BEST_PENDING_ANOMALIES = f"""
SELECT * EXCLUDE (cycle_no) FROM ({PENDING_ANOMALIES}) WHERE cycle_no = 1
"""

QUIET_CATEGORIES = f"""
SELECT channel, category, count(id) AS product_count
FROM ({CHANNEL_ROUTES}) LEFT JOIN products USING (category)
WHERE category NOT IN (SELECT category FROM ({PENDING_ANOMALIES}))
GROUP BY channel, category
"""

LEVEL_COLOR = """CASE WHEN discount_pct < -30 THEN 15158332
                      WHEN discount_pct < -20 THEN 15105570 ELSE 16776960 END"""
CARD_TEXTS = """coalesce(permalink, '') AS url, coalesce(thumbnail, '') AS thumbnail,
    'R$ ' || translate(format('{:,.2f}', price::DOUBLE), ',.', '.,') AS price_text,
    'R$ ' || translate(format('{:,.2f}', avg_price::DOUBLE), ',.', '.,') AS avg_text"""

ANOMALY_ALERT_CARDS = f"""
SELECT channel, product_id, anomaly_id, '💰 ' || left(a.title, 80) AS headline, {CARD_TEXTS},
       printf('%.1f%%', discount_pct) AS discount_text,
       CASE WHEN discount_pct < -30 THEN '🔴 Muito abaixo do mercado'
            WHEN discount_pct < -20 THEN '🟠 Bem abaixo do mercado'
            ELSE '🟡 Abaixo do mercado' END AS level_text,
       {LEVEL_COLOR} AS color, {INSIGHT} AS insight
FROM ({BEST_PENDING_ANOMALIES}) a
JOIN products p ON p.id = product_id
LEFT JOIN ({INSIGHT_DAYS}) i ON i.slug = p.slug
WHERE channel IS NOT NULL
"""

BEST_OFFER_ALERT_CARDS = f"""
SELECT channel, product_id, '🛒 ' || left(title, 80) AS headline, {CARD_TEXTS},
       printf('%.1f%%', diff_pct) AS diff_text,
       coalesce(num_stores::VARCHAR, 'None') AS stores_text, 3066993 AS color, {INSIGHT} AS insight
FROM ({BEST_CURRENT_OFFERS}) o
JOIN ({QUIET_CATEGORIES}) q ON q.category = o.category
JOIN products p ON p.id = product_id
LEFT JOIN ({INSIGHT_DAYS}) i ON i.slug = p.slug
WHERE is_deal
"""

ALERT_CYCLE = f"""
WITH alerts AS (
    SELECT channel, product_id, 'anomaly' AS kind, anomaly_id, price, avg_price,
           {LEVEL_COLOR} AS color
    FROM ({BEST_PENDING_ANOMALIES}) WHERE channel IS NOT NULL
    UNION ALL
    SELECT channel, product_id, 'offer', NULL, price, avg_price, 3066993
    FROM ({BEST_CURRENT_OFFERS}) JOIN ({QUIET_CATEGORIES}) USING (category) WHERE is_deal)
SELECT channel, product_id, kind, earlier // 5 + 1 AS batch_no, (earlier % 5 + 1)::INTEGER AS slot,
       anomaly_id, price, avg_price, color,
       CASE WHEN earlier < 5 THEN nullif(role_id, '') END AS role_id
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY kind = 'offer', product_id) - 1
                AS earlier
      FROM alerts)
JOIN alert_channels USING (channel)
"""

MARK_NOTIFIED = f"""
WITH chosen AS ({BEST_PENDING_ANOMALIES})
SELECT id, product_id, CASE WHEN changed THEN true ELSE notified END AS notified, changed
FROM (SELECT *, id IN (SELECT anomaly_id FROM chosen) AND (
                EXISTS (FROM chosen WHERE channel IS NOT NULL)
                OR EXISTS (FROM price_history h JOIN products p ON p.id = h.product_id
                           JOIN ({QUIET_CATEGORIES}) USING (category))) AS changed
      FROM anomalies)
"""

ALERT_BACKLOG_DRAIN = f"""
SELECT anomaly_id, product_id, channel, cycle_no,
       (row_number() OVER (PARTITION BY channel, cycle_no ORDER BY product_id) + 4) // 5
           AS batch_no,
       6 * (cycle_no - 1) AS wait_hours
FROM ({PENDING_ANOMALIES}) WHERE channel IS NOT NULL
"""

# Excludes the message text, since its exact wording is unspecified.
DAILY_SUMMARY_FIGURES = """
SELECT channel, (SELECT max(collected_at) FROM price_history) AS as_of,
       (SELECT count(DISTINCT slug) FROM products) AS product_count,
       (SELECT count(*) FROM price_history
        WHERE collected_at + INTERVAL 24 HOUR > (SELECT max(collected_at) FROM price_history))
           AS offers_24h,
       (SELECT count(*) FROM anomalies) AS anomaly_count
FROM alert_channels WHERE webhook != '' AND strpos(webhook, 'COLE_O_WEBHOOK') = 0
"""
