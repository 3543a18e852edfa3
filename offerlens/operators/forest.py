"""Per-category isolation forests: sampling, fitting, and serialization to and from rows.

A *models* DataFrame has one row per modelled category, holding its scaler and its forest as the
parallel arrays of :class:`offerlens.functions.isolation.ForestNodes`.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from offerlens.functions.isolation import (
    LEAF,
    ForestNodes,
    draw_sample_indices,
    build_trees,
)
from offerlens.operators.features import FEATURES, STANDARDIZED_FEATURES, standardize
from offerlens.operators.relational import target_partition_count
from offerlens.settings import DEFAULT_FOREST, ForestSettings
from offerlens.sources.scratch import materialize

# Oversampling margin, in standard deviations, so that each sample pool has enough rows.
_POOL_MARGIN = 12
_FOREST_SCHEMA = """category string, tree array<int>, number array<int>, sample_rows array<int>,
    feature array<int>, threshold array<double>"""


def _build_sample_pools(
    standardized: DataFrame, settings: ForestSettings
) -> GroupedData:
    """Presample each category by taking the first offers in a seeded random order.

    The trees need at most ``trees * sample_size`` distinct offers, so the scan keeps only about
    that many. This bounds the size of each group regardless of category size.
    """
    required_rows = settings.trees * settings.sample_size
    expected_rows = required_rows + _POOL_MARGIN * sqrt(required_rows) + _POOL_MARGIN**2
    sample_hash = F.xxhash64(F.lit(settings.seed).cast("bigint"), "history_id")
    normalized_hash = F.col("lot") / 2.0**64 + 0.5
    return (
        standardized.withColumn("lot", sample_hash)
        .filter(normalized_hash * F.col("row_count") <= expected_rows)
        .repartition(target_partition_count(standardized), "category")
        .groupBy("category")
    )


def _sample_from_pool(
    pool: pa.Table, settings: ForestSettings
) -> tuple[np.ndarray, np.random.Generator]:
    """Return each tree's row indices into the pool, and the category's RNG for further draws."""
    rng = np.random.default_rng([settings.seed, *pool["category"][0].as_py().encode()])
    sample_indices = draw_sample_indices(
        pool["row_count"][0].as_py(), settings.trees, settings.sample_size, rng
    )
    return np.argsort(pool["lot"].to_numpy())[sample_indices], rng


def get_tree_samples(
    features: DataFrame, scalers: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the offers that :func:`fit_forests` samples for each tree."""

    def sample_category(pool: pa.Table) -> pa.Table:
        row_indices, _ = _sample_from_pool(pool, settings)
        tree_no = np.arange(1, len(row_indices) + 1, dtype=np.int32).repeat(
            row_indices.shape[1]
        )
        samples = pool.select(["category", "history_id"]).take(row_indices.ravel())
        return samples.add_column(1, "tree_no", pa.array(tree_no))

    pools = _build_sample_pools(
        standardize(features, scalers).drop(*STANDARDIZED_FEATURES), settings
    )
    return pools.applyInArrow(
        sample_category, "category string, tree_no int, history_id bigint"
    )


def fit_forests(
    features: DataFrame, scalers: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit an isolation forest for every category with enough offers."""

    def fit_category(pool: pa.Table) -> pa.Table:
        row_indices, rng = _sample_from_pool(pool, settings)
        feature_matrix = np.column_stack(
            [pool[name].to_numpy() for name in STANDARDIZED_FEATURES]
        )
        *int_arrays, thresholds = build_trees(feature_matrix[row_indices], rng)
        arrays = [[values.astype(np.int32)] for values in int_arrays] + [[thresholds]]
        return pa.table(
            [pool["category"][:1], *arrays], names=["category", *ForestNodes._fields]
        )

    pools = _build_sample_pools(standardize(features, scalers), settings)
    return materialize(
        pools.applyInArrow(fit_category, _FOREST_SCHEMA).join(scalers, "category")
    )


def models_to_node_rows(models: DataFrame) -> DataFrame:
    """Explode forests into their storage format of one row per node.

    The bits after the leading 1 of a node's number encode its path from the root.
    """
    is_split = F.col("feature") != LEAF
    return models.select(
        "category", F.inline(F.arrays_zip(*ForestNodes._fields))
    ).select(
        "category",
        (F.col("tree") + 1).alias("tree_no"),
        F.translate(F.substr(F.bin("number"), F.lit(2)), "01", "LR").alias("node_path"),
        "sample_rows",
        F.when(is_split, F.lit(list(FEATURES))[F.col("feature")]).alias("feature"),
        F.when(is_split, F.col("threshold")).alias("threshold"),
    )


def models_from_rows(scalers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rebuild models from stored scaler and node rows. Forest settings cap nodes per category."""
    feature_index = (
        F.array_position(F.lit(list(FEATURES)), F.col("feature")) - 1
    ).cast("int")
    node_number = F.conv(
        F.concat(F.lit("1"), F.translate("node_path", "LR", "01")), 2, 10
    )
    node = F.struct(
        (F.col("tree_no") - 1).alias("tree"),
        node_number.cast("int").alias("number"),
        "sample_rows",
        F.coalesce(feature_index, F.lit(LEAF)).alias("feature"),
        F.zeroifnull("threshold").alias("threshold"),
    )
    forests = nodes.groupBy("category").agg(F.collect_list(node).alias("nodes"))
    forests = forests.select(
        "category", *(f"nodes.{name}" for name in ForestNodes._fields)
    )
    sorted_stats = F.sort_array(
        F.collect_list(F.struct(feature_index, "mean", "scale"))
    )
    category_scalers = scalers.groupBy("category", "store_divisor").agg(
        sorted_stats["mean"].alias("means"), sorted_stats["scale"].alias("scales")
    )
    return materialize(forests.join(category_scalers, "category"))
