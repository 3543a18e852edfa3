"""Physical plan tests for pruning, pushdown, and operators that do not scale."""

import re

import pytest

from offerlens.plans import export, questions
from offerlens.queries import alerts, anomalies, collection, forecasts, reports
from offerlens.sources.folder import TableFolder

# Cartesian and nested loop joins, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def plan_of(capsys, spark_conf):
    """Return a function that captures the physical plan with auto broadcast joins disabled."""
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operator_count(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "query",
    [
        alerts.quiet_categories,
        anomalies.offer_features,
        collection.missed_links,
        forecasts.forecast_error_on_new_rounds,
        forecasts.price_prediction_report,
        reports.daily_summary_backfill,
        reports.request_statuses,
        reports.stats_answers,
        reports.store_comparison,
    ],
)
def test_unbounded_tables_avoid_unscalable_operators_and_broadcasts(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]
    # Prefilter bitmaps are safe to broadcast: their size is bounded regardless of table size.
    prefilters = re.findall(
        r"\) BroadcastExchange\nInput \[2\]: \[_word#\d+L, _mask#\d+L\]", plan
    )
    assert operator_count(plan, "BroadcastExchange") == len(prefilters)


def test_daily_series_prunes_columns_and_pushes_down_filter(spark, tiny_dir, plan_of):
    plan = plan_of(forecasts.daily_price_series(spark, tiny_dir))
    assert columns_read(plan) == [
        {"product_id", "avg_price", "collected_at"},
        {"id", "slug"},
    ]
    assert "GreaterThan(avg_price,0.00)" in plan


def test_catalog_join_reuses_best_offers_partitioning(spark, tiny_dir, plan_of):
    plan = plan_of(reports.best_current_offers(spark, tiny_dir))
    assert "partial_max_by" in plan
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == [
        "_groupingexpression",
        "product_id",
        "product_id",
        "product_id",
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.best_current_offers,
        reports.store_comparison,
        forecasts.price_prediction_report,
    ],
)
def test_offers_are_prefiltered_by_latest_timestamp_before_sort(
    spark, tiny_dir, plan_of, query
):
    pattern = (
        r"SortAggregate.*\n.*Sort .*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi"
    )
    assert re.search(pattern, plan_of(query(spark, tiny_dir)))


def test_pages_are_parsed_once_and_unused_price_parsing_is_pruned(
    spark, tiny_dir, plan_of
):
    stats_plan = plan_of(collection.page_market_stats(spark, tiny_dir))
    assert operator_count(stats_plan, "MapInArrow") == 1
    assert stats_plan.count("[0-9.]+,[0-9]{2}") == 1
    assert "[0-9.]+,[0-9]{2}" not in plan_of(
        collection.product_page_fields(spark, tiny_dir)
    )


def test_forecast_intervals_use_no_python_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(forecasts.forecast_intervals(spark, tiny_dir))
    assert not re.search("Arrow|Pandas|Python", plan)


def test_ad_hoc_reports_push_down_filter_and_limit(spark, tiny_dir, plan_of):
    folder = TableFolder(spark, tiny_dir)
    for df, pushed_filter in (
        (questions.prices(folder, "tela"), "EqualTo(slug,tela)"),
        (questions.products(folder, "telas", offset=50), "EqualTo(category,telas)"),
    ):
        plan = plan_of(df)
        assert pushed_filter in plan and "TakeOrderedAndProject" in plan


def test_read_export_prunes_partitions_by_category(
    spark, warehouse, awkward_dir, plan_of
):
    export.export_history(TableFolder(spark, awkward_dir), warehouse)
    plan = plan_of(export.read_export(warehouse, "telas"))
    assert re.search(r"PartitionFilters: .*category_key#\d+ = telas-", plan)
