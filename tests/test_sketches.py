"""Tests that approximate reports stay within their documented error bounds."""

from collections import defaultdict

import numpy as np

from offerlens.operators import overview
from offerlens.queries import anomalies, anomalies_sql, reports
from tests.tables import assert_same_rows, collect_dicts, query_duckdb

EXACT_COVERAGE = """
WITH seen AS (SELECT category, collected_at::DATE AS day, product_id, store_name
              FROM price_history JOIN products p ON p.id = product_id)
SELECT category, ds, count(*) FILTER (day = ds) AS offer_rows,
       count(DISTINCT product_id) FILTER (day = ds) AS products_day,
       count(DISTINCT store_name) FILTER (day = ds) AS stores_day,
       count(DISTINCT product_id) AS products_week, count(DISTINCT store_name) AS stores_week
FROM (SELECT DISTINCT category, day AS ds FROM seen) JOIN seen USING (category)
WHERE day BETWEEN ds - 6 AND ds
GROUP BY category, ds
"""


def test_feature_quantiles_are_within_rank_error_bound(spark, data_dir):
    feature_values = defaultdict(list)
    for row in query_duckdb(data_dir, anomalies_sql.FEATURE_VALUES):
        feature_values[row["category"], row["feature"]].append(row["x"])
    for row in collect_dicts(anomalies.approx_feature_quantiles(spark, data_dir)):
        x = np.array(feature_values.pop((row["category"], row["feature"])))
        assert (row["row_count"], row["min_value"], row["max_value"]) == (
            len(x),
            x.min(),
            x.max(),
        )
        assert x.min() <= row["p05"] <= row["p50"] <= row["p95"] <= x.max()
        for quantile, estimate in (
            (0.05, row["p05"]),
            (0.5, row["p50"]),
            (0.95, row["p95"]),
        ):
            assert (x < estimate).sum() <= (quantile + 0.001) * len(x) + 1
            assert (x <= estimate).sum() >= (quantile - 0.001) * len(x) - 1
    assert not feature_values


def test_low_cardinality_coverage_counts_are_exact(spark, data_dir):
    assert_same_rows(
        reports.approx_daily_coverage(spark, data_dir),
        query_duckdb(data_dir, EXACT_COVERAGE),
    )


def test_high_cardinality_estimates_are_close_and_ignore_duplicates_and_partitioning(
    spark,
):
    history_df = spark.range(300_000).selectExpr(
        "id AS product_id",
        "string(id % 50000) AS store_name",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id DIV 100000)) AS collected_at",
    )
    products_df = spark.range(300_000).selectExpr("id", "'a' AS category")
    coverage = collect_dicts(
        overview.daily_coverage(history_df, products_df).orderBy("ds")
    )
    count_columns = ("products_day", "stores_day", "products_week", "stores_week")
    for num_days, row in enumerate(coverage, 1):
        exact_counts = [100_000, 50_000, 100_000 * num_days, 50_000]
        assert np.allclose(
            [row[name] for name in count_columns], exact_counts, rtol=0.05
        )
    actual_df = overview.daily_coverage(
        history_df.union(history_df).repartition(3), products_df
    )
    assert_same_rows(actual_df, [row | {"offer_rows": 200_000} for row in coverage])
