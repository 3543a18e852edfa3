"""Queries for offer features, isolation forest training and anomaly detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import detector, features, forest, market
from offerlens.plans import models
from offerlens.sources.folder import TableFolder, read_tables
from offerlens.sources.schemas import (
    ANOMALIES,
    CORE_TABLES,
    FOREST_NODES,
    PRICE_HISTORY,
    PRODUCTS,
)
from offerlens.sources.warehouse import create_scratch_warehouse


def _read_offer_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)


def _load_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.extract_history_features(*_read_offer_tables(spark, data_dir))


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, discount, price spread and normalized store count of each stored offer."""
    return features.build_offer_features(*_read_offer_tables(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate feature quantiles per category, to evaluate the discount thresholds."""
    return features.feature_quantiles(offer_features(spark, data_dir))


def category_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature means and standard deviations per category, saving the modelled ones."""
    warehouse = create_scratch_warehouse(TableFolder(spark, data_dir))
    return models.save_scalers(warehouse, _load_offer_features(spark, data_dir)).drop(
        "store_divisor"
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each offer's features to z-scores within its category."""
    features_df = _load_offer_features(spark, data_dir)
    return features.standardize(features_df, features.fit_scalers(features_df)).drop(
        "row_count"
    )


def forest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible random sample of training offers for each category and tree."""
    features_df = _load_offer_features(spark, data_dir)
    return forest.get_tree_samples(features_df, features.fit_scalers(features_df))


def forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isolation forest per category, and return the stored nodes."""
    features_df = _load_offer_features(spark, data_dir)
    with create_scratch_warehouse(TableFolder(spark, data_dir)).change() as txn:
        models.save_forests(
            txn, forest.fit_forests(features_df, features.fit_scalers(features_df))
        )
    return txn.result.read(FOREST_NODES)


def offer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's anomaly score, labelling the most anomalous 5% per category as -1."""
    _, labelled = detector.train(
        features.prepare_training_offers(*_read_offer_tables(spark, data_dir))
    )
    return labelled.select(
        "history_id", "category", "discount_pct", "anomaly_score", "label"
    )


def category_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's threshold and counts of offers, outliers and discounted outliers."""
    _, labelled = detector.train(
        features.prepare_training_offers(*_read_offer_tables(spark, data_dir))
    )
    return detector.summarize_by_category(labelled)


def approx_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's score threshold from a sketch, with exact counts to show its error."""
    _, scored = detector.fit_and_score(
        features.prepare_training_offers(*_read_offer_tables(spark, data_dir))
    )
    return detector.compute_approx_thresholds(scored)


def score_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last 24 hours of offers using saved models trained on all earlier offers."""
    history, products = _read_offer_tables(spark, data_dir)
    cutoff = market.last_collection(history) - timedelta(hours=24)
    is_new = (F.col("collected_at") > cutoff).eqNullSafe(True)
    training_offers = features.prepare_training_offers(
        history, products, "collected_at"
    ).filter(~is_new)
    model, _ = detector.train(training_offers.drop("collected_at"))
    with create_scratch_warehouse(TableFolder(spark, data_dir)).change() as txn:
        models.save_detector(txn, model)
    new_offers = features.extract_history_features(history.filter(is_new), products)
    return detector.select_predictions(
        models.load_detector(txn.result).label(new_offers), "history_id"
    )


def model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model job and return any new anomalies that replaced the previous ones."""
    warehouse = create_scratch_warehouse(TableFolder(spark, data_dir), *CORE_TABLES)
    base_snapshot = warehouse.snapshot()
    models.run_models(warehouse)
    new_anomalies = warehouse.snapshot().read_added(ANOMALIES, base_snapshot)
    return new_anomalies.withColumnRenamed("id", "history_id")
