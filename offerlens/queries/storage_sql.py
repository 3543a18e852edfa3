"""DuckDB SQL for table loading, export and audits."""

CREATE_PRICE_TABLES = """
WITH loaded AS (
    SELECT min(id) AS id FROM products
    WHERE length(slug) <= 200 AND length(title) <= 500 AND length(category) <= 50
    GROUP BY slug),
checked AS (
    SELECT 'products' AS table_name, id IN (FROM loaded) AS fits, NULL AS price FROM products
    UNION ALL
    SELECT 'price_history', product_id IN (FROM loaded) AND coalesce(length(store_name), 0) <= 200,
           price
    FROM price_history
    UNION ALL
    SELECT 'anomalies', (product_id IS NULL OR product_id IN (FROM loaded))
           AND coalesce(length(store_name), 0) <= 200 AND coalesce(length(title), 0) <= 500, price
    FROM anomalies)
SELECT table_name, count(*) FILTER (fits) AS loaded_rows,
       count(*) FILTER (NOT fits) AS refused_rows,
       (sum(price) FILTER (fits))::DECIMAL(22,2) AS price_sum
FROM (SELECT unnest(['products', 'price_history', 'anomalies']) AS table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
"""

HISTORY_EXPORT = """
SELECT h.id AS history_id, product_id, title, slug, category, store_name, price, avg_price,
       min_price, max_price, num_stores, collected_at
FROM price_history h JOIN products p ON p.id = product_id
"""

INTEGRITY_AUDIT = """
WITH broken AS (
    SELECT 'history_orphan' AS rule_name, id FROM price_history
    WHERE product_id NOT IN (SELECT id FROM products)
    UNION ALL SELECT 'history_bad_price', id FROM price_history WHERE price <= 0
    UNION ALL SELECT 'history_no_time', id FROM price_history WHERE collected_at IS NULL
    UNION ALL SELECT 'history_no_mean', id FROM price_history WHERE coalesce(avg_price, 0) <= 0
    UNION ALL SELECT 'history_repeat', id FROM price_history
    QUALIFY id > min(id) OVER (PARTITION BY product_id, store_name, price, avg_price, min_price,
                                            max_price, num_stores, collected_at)
    UNION ALL SELECT 'anomaly_no_product', id FROM anomalies WHERE product_id IS NULL
    UNION ALL SELECT 'anomaly_orphan', id FROM anomalies
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
    UNION ALL SELECT 'anomaly_no_offer', id FROM anomalies a
    WHERE NOT EXISTS (SELECT 1 FROM price_history h
                      WHERE h.product_id = a.product_id AND h.price = a.price
                        AND h.store_name IS NOT DISTINCT FROM a.store_name))
SELECT rule_name,
       CASE WHEN rule_name LIKE 'history%' THEN (SELECT count(*) FROM price_history)
            ELSE (SELECT count(*) FROM anomalies) END AS checked,
       count(id) AS violations, min(id) AS first_id
FROM (SELECT unnest(['history_orphan', 'history_bad_price', 'history_no_time', 'history_no_mean',
                     'history_repeat', 'anomaly_no_product', 'anomaly_orphan', 'anomaly_no_offer'])
             AS rule_name)
LEFT JOIN broken USING (rule_name)
GROUP BY rule_name
"""

STORED_STATS_AUDIT = """
WITH visits AS (
    SELECT product_id, collected_at, count(*) AS pair_count, min(price) AS low, max(price) AS high,
           sum(price) AS total
    FROM (SELECT DISTINCT product_id, collected_at, store_name, price FROM price_history)
    GROUP BY ALL)
SELECT product_id, collected_at, count(*) AS offer_rows, pair_count, low, high,
       total::DOUBLE / pair_count AS mean, count(*) > pair_count AS has_repeats,
       bool_or(avg_price + min_price + max_price + num_stores IS NULL) AS stats_missing,
       coalesce(bool_or(min_price != low OR max_price != high OR num_stores != pair_count
                        OR abs(avg_price * pair_count - total) * 100 > pair_count), false)
           AS stats_wrong
FROM price_history JOIN visits USING (product_id, collected_at)
GROUP BY product_id, collected_at, pair_count, low, high, total
HAVING has_repeats OR stats_missing OR stats_wrong
"""
