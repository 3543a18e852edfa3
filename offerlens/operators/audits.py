"""Data quality checks on stored tables, covering constraints that file storage does not enforce."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.catalog import select_with_product_id
from offerlens.operators.market import offer_key
from offerlens.operators.relational import bloom_prefilter
from offerlens.session import small_tasks
from offerlens.sources.schemas import MARKET_STATS, PRICE_HISTORY

# Stored means are rounded to cents, so they may differ from the exact mean by this much.
MEAN_TOLERANCE = Decimal("0.01")

_VISIT_KEY = ["product_id", "collected_at"]


def audit_integrity(
    products: DataFrame, history: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Report orphans, invalid offers and duplicates, with a violation count and first id per rule.

    Rows are pre-aggregated on each rule's columns before joining, so hot keys cause no join skew.
    """
    catalog = select_with_product_id(products, F.lit(True).alias("known"))
    offer_checks = _count_by_keys(
        history,
        "product_id",
        (F.col("price") <= 0).alias("bad_price"),
        F.isnull("collected_at").alias("no_time"),
        (F.zeroifnull("avg_price") <= 0).alias("no_mean"),
    )
    candidates = bloom_prefilter(history, anomalies.select("product_id", "price"))
    stored_offers = candidates.select(
        offer_key(), F.lit(True).alias("stored")
    ).distinct()
    summaries = [
        _summarize_violations(
            offer_checks.join(catalog, "product_id", "left"),
            history_orphan=F.isnull("known"),
            history_bad_price=F.col("bad_price"),
            history_no_time=F.col("no_time"),
            history_no_mean=F.col("no_mean"),
        ),
        _audit_duplicate_offers(history),
        _summarize_violations(
            _count_by_keys(anomalies, "product_id").join(catalog, "product_id", "left"),
            anomaly_no_product=F.isnull("product_id"),
            anomaly_orphan=F.isnotnull("product_id") & F.isnull("known"),
        ),
        _summarize_violations(
            _count_by_keys(anomalies, offer_key()).join(stored_offers, "offer", "left"),
            anomaly_no_offer=F.isnull("stored"),
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _count_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
    )


def _summarize_violations(groups: DataFrame, **rules: Column) -> DataFrame:
    """Return one summary row per rule, evaluated on the groups from :func:`_count_by_keys`."""
    summaries = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.zeroifnull(F.sum("size")).alias("checked"),
            F.zeroifnull(F.sum(F.when(is_violated, F.col("size")))).alias("violations"),
            F.min(F.when(is_violated, F.col("id"))).alias("first_id"),
        )
        for name, is_violated in rules.items()
    ]
    return groups.select(F.inline(F.array(summaries)))


def _audit_duplicate_offers(history: DataFrame) -> DataFrame:
    """Summarize rows that duplicate a lower-id row in every column except ``id``.

    Duplicates are counted in one shuffle. The highest id in a duplicate group is always a duplicate,
    so the minimum of those ids bounds the search for the first one. Almost every row is its own
    group, so each task holds its entire input in memory and must be kept small.
    """
    value_columns = [name for name in PRICE_HISTORY.columns if name != "id"]
    duplicate_groups = _count_by_keys(history, *value_columns).filter("size > 1")
    totals = duplicate_groups.agg(
        F.zeroifnull(F.sum(F.col("size") - 1)), F.min("last_id")
    )
    with small_tasks(history.sparkSession):
        duplicate_count, id_upper_bound = totals.first()
        candidates = history.filter(F.col("id") <= F.lit(id_upper_bound))
        duplicates = candidates.join(
            _count_by_keys(candidates, *value_columns), "id", "anti"
        )
        (first_duplicate_id,) = duplicates.agg(F.min("id")).first()
    return history.agg(F.count("*").alias("checked")).select(
        F.lit("history_repeat").alias("rule_name"),
        "checked",
        F.lit(duplicate_count).cast("bigint").alias("violations"),
        F.lit(first_duplicate_id).cast("bigint").alias("first_id"),
    )


def audit_stored_stats(history: DataFrame) -> DataFrame:
    """Return visits with duplicate offers or with missing or incorrect stored market statistics.

    The history is scanned once, grouped by (store, price) pair, and rolled up to visits. Checking
    each statistic's minimum and maximum is enough to validate all of its stored values.
    """
    timestamped = history.filter("collected_at IS NOT NULL")
    by_store_price = timestamped.groupBy(*_VISIT_KEY, "store_name", "price").agg(
        F.count("*").alias("offer_rows"),
        F.bool_or(reduce(or_, map(F.isnull, MARKET_STATS))).alias("stats_missing"),
        *(F.min(name).alias(f"least_{name}") for name in MARKET_STATS),
        *(F.max(name).alias(name) for name in MARKET_STATS),
    )
    visits = by_store_price.groupBy(_VISIT_KEY).agg(
        F.sum("offer_rows").alias("offer_rows"),
        F.count("*").alias("pair_count"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.sum("price").alias("price_sum"),
        F.bool_or("stats_missing").alias("stats_missing"),
        *(
            F.array(F.min(f"least_{name}"), F.max(name)).alias(name)
            for name in MARKET_STATS
        ),
    )
    pair_count = F.col("pair_count")
    price_sum = F.col("price_sum")

    def has_mismatch(bound_idx: int) -> Column:
        stored_stats = {name: F.col(name)[bound_idx] for name in MARKET_STATS}
        return (
            (
                F.abs(stored_stats["avg_price"] * pair_count - price_sum)
                > pair_count * MEAN_TOLERANCE
            )
            | (stored_stats["min_price"] != F.col("low"))
            | (stored_stats["max_price"] != F.col("high"))
            | (stored_stats["num_stores"] != pair_count)
        )

    return visits.select(
        *_VISIT_KEY,
        "offer_rows",
        pair_count,
        "low",
        "high",
        (price_sum.cast("double") / pair_count).alias("mean"),
        (F.col("offer_rows") > pair_count).alias("has_repeats"),
        "stats_missing",
        (has_mismatch(0) | has_mismatch(1)).eqNullSafe(True).alias("stats_wrong"),
    ).filter("has_repeats OR stats_missing OR stats_wrong")
