"""Feature extraction and per-category statistics for the four offer features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import discount_pct
from offerlens.operators.catalog import with_product
from offerlens.operators.relational import broadcast_by_row_count, repartition_if_small
from offerlens.sources.scratch import materialize

FEATURES = ("price", "discount_pct", "price_spread", "num_stores_norm")
STANDARDIZED_FEATURES = ("z_price", "z_discount", "z_spread", "z_stores")

# Minimum offer counts, overall and per category, for a meaningful comparison.
MIN_ROWS_OVERALL = 10
MIN_ROWS_PER_CATEGORY = 5

# Gives half the 0.001 rank error that the approximate reports guarantee.
QUANTILE_ACCURACY = 2000
REPORTED_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def extract_features(offers: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` and compute the row-level features of each offer.

    ``num_stores`` is left unnormalized because its divisor is computed across all offers.
    """
    price, avg_price, min_price, max_price = (
        F.col(name).cast("double")
        for name in ("price", "avg_price", "min_price", "max_price")
    )
    return offers.select(
        *passthrough_cols,
        price.alias("price"),
        discount_pct().alias("discount_pct"),
        F.zeroifnull(
            F.when(avg_price > 0, (max_price - min_price) / avg_price * 100)
        ).alias("price_spread"),
        "num_stores",
    )


def extract_history_features(
    history: DataFrame, products: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Apply :func:`extract_features` to every stored offer with a matching product."""
    offers = with_product(history, products, "category")
    return extract_features(
        offers, F.col("id").alias("history_id"), *passthrough_cols, "category"
    )


def prepare_training_offers(
    history: DataFrame, products: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Run :func:`extract_history_features` on a plain scan, with enough partitions for scoring."""
    return extract_history_features(
        repartition_if_small(history, "id"), products, *passthrough_cols
    )


def _feature_values(store_divisor: Column | int) -> list[Column]:
    """Return the four feature expressions in ``FEATURES`` order."""
    return [
        *map(F.col, FEATURES[:-1]),
        F.coalesce("num_stores", F.lit(1)) / store_divisor,
    ]


def _store_divisor(store_count_col: str) -> Column:
    return F.greatest(F.max(store_count_col), F.lit(1))


def build_offer_features(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute all four features for offers with a product, scaling store counts by the maximum."""
    per_product = history.groupBy("product_id").agg(
        F.max("num_stores").alias("most_stores")
    )
    divisor = (
        with_product(per_product, products).agg(_store_divisor("most_stores")).scalar()
    )
    feature_cols = (
        value.alias(name) for name, value in zip(FEATURES, _feature_values(divisor))
    )
    features = extract_history_features(history, products, "product_id")
    return features.select("history_id", "product_id", "category", *feature_cols)


def fit_scalers(features: DataFrame) -> DataFrame:
    """Compute per-category ``means`` and ``scales`` in feature order, plus a ``modelled`` flag.

    Store counts are aggregated raw and normalized afterwards, so one pass is enough. A constant
    feature uses its exact value as the mean so that it standardizes to exactly 0.
    """
    means, stddevs = [], []
    for value in _feature_values(1):
        has_variance = F.min(value) < F.max(value)
        means.append(F.when(has_variance, F.avg(value)).otherwise(F.min(value)))
        stddevs.append(F.when(has_variance, F.stddev_pop(value)))
    category_stats = materialize(
        features.groupBy("category").agg(
            F.count("*").alias("row_count"),
            F.max("num_stores").alias("most_stores"),
            F.array(means).alias("means"),
            F.array(stddevs).alias("deviations"),
        )
    )
    category_count, offer_count, divisor = category_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("row_count")), _store_divisor("most_stores")
    ).first()

    is_modelled = (F.col("row_count") >= MIN_ROWS_PER_CATEGORY) & F.lit(
        offer_count >= MIN_ROWS_OVERALL
    )
    divisors = F.lit([1, 1, 1, divisor])
    scales = F.zip_with(
        "deviations", divisors, lambda std, denom: F.coalesce(std / denom, F.lit(1.0))
    )
    return broadcast_by_row_count(category_stats, category_count).select(
        "category",
        "row_count",
        is_modelled.alias("modelled"),
        F.lit(divisor).alias("store_divisor"),
        F.zip_with("means", divisors, lambda mean, denom: mean / denom).alias("means"),
        scales.alias("scales"),
    )


def scalers_to_rows(scalers: DataFrame) -> DataFrame:
    """Explode scalers into one row per category and feature."""
    entries = F.arrays_zip(F.lit(list(FEATURES)), "means", "scales")
    per_feature = F.inline(entries).alias("feature", "mean", "scale")
    return scalers.select(
        "category", "row_count", "modelled", "store_divisor", per_feature
    ).select(
        "category", "feature", "row_count", "mean", "scale", "modelled", "store_divisor"
    )


def standardize(features: DataFrame, scalers: DataFrame) -> DataFrame:
    """Convert features to per-category z-scores, keeping only offers in modelled categories."""
    means, scales = F.col("means"), F.col("scales")
    z_scores = (
        ((value - means[i]) / scales[i]).alias(STANDARDIZED_FEATURES[i])
        for i, value in enumerate(_feature_values(F.col("store_divisor")))
    )
    return features.join(scalers.filter("modelled"), "category").select(
        "history_id", "category", *z_scores, "row_count"
    )


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate p05, p50 and p95 per category and feature."""

    def build_profile(feature: str) -> Column:
        quantiles = F.percentile_approx(
            feature, [*REPORTED_QUANTILES.values()], QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("row_count"),
            F.min(feature).alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(REPORTED_QUANTILES)),
            F.max(feature).alias("max_value"),
        )

    profiles = features.groupBy("category").agg(
        F.array(*map(build_profile, FEATURES)).alias("profiles")
    )
    return profiles.select("category", F.inline("profiles"))
