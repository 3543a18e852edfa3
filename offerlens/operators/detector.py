"""Train and apply the anomaly detection pipeline: scalers, forests and thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.levels import is_cheap
from offerlens.operators.features import QUANTILE_ACCURACY, fit_scalers
from offerlens.operators.forest import fit_forests
from offerlens.operators.quantiles import exact_quantile
from offerlens.operators.relational import broadcast_if_small
from offerlens.operators.scoring import Scorer
from offerlens.settings import DEFAULT_FOREST, ForestSettings
from offerlens.sources.scratch import write_scratch

# Offer labels: score below the category threshold, at or above it, or no model for the category.
FLAGGED, USUAL, UNJUDGED = -1, 1, 0


@dataclass(frozen=True)
class Detector:
    """Fitted forests and the per-category raw score thresholds below which offers are flagged."""

    scorer: Scorer
    thresholds: DataFrame

    def label(self, features: DataFrame) -> DataFrame:
        """Score and label each offer independently, without updating the detector."""
        return _apply_thresholds(self.scorer.score(features), self.thresholds)


def fit_and_score(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[Scorer, DataFrame]:
    """Fit forests on the offers and compute each offer's raw score.

    The offers are written to scratch storage because scaling, sampling and scoring each read them,
    and their join with the catalog should run only once.
    """
    features = write_scratch(features)
    scorer = Scorer(fit_forests(features, fit_scalers(features), settings))
    return scorer, write_scratch(scorer.score(features))


def train(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[Detector, DataFrame]:
    """Train a detector and return it with the labelled training offers."""
    scorer, scored = fit_and_score(features, settings)
    thresholds = broadcast_if_small(
        exact_quantile(
            scored, "category", "raw_score", settings.flagged_share, "threshold"
        )
    )
    return Detector(scorer, thresholds), _apply_thresholds(scored, thresholds)


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    margin = F.col("raw_score") - F.col("threshold")
    return scored.join(thresholds, "category", "left").withColumns(
        {
            "anomaly_score": F.zeroifnull(margin),
            "label": F.when(margin < 0, FLAGGED)
            .when(margin >= 0, USUAL)
            .otherwise(UNJUDGED),
        }
    )


def is_anomaly() -> Column:
    """Check whether a labelled offer is both flagged and cheap. High-price outliers are irrelevant."""
    return (F.col("label") == FLAGGED) & is_cheap()


def select_predictions(labelled: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the prediction output columns for offers outside the training set."""
    return labelled.select(
        *passthrough_columns,
        "category",
        "discount_pct",
        F.isnotnull("raw_score").alias("has_model"),
        "anomaly_score",
        "label",
        is_anomaly().alias("is_anomaly"),
    )


def summarize_by_category(labelled: DataFrame) -> DataFrame:
    """Return each category's threshold and its counts of offers that are cheap, flagged, and both."""
    return labelled.groupBy("category").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_cheap()).alias("cheap_rows"),
        F.max("threshold").isNotNull().alias("modelled"),
        F.max("threshold").alias("threshold"),
        F.count_if(F.col("label") == FLAGGED).alias("flagged"),
        F.count_if(is_anomaly()).alias("selected"),
    )


def compute_approx_thresholds(
    scored: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Estimate thresholds with a one-pass quantile sketch and compute their exact rank bounds."""
    score = F.col("raw_score")
    threshold = F.col("threshold")
    scores = scored.filter(score.isNotNull())
    approx_quantile = F.percentile_approx(
        score, settings.flagged_share, QUANTILE_ACCURACY
    )
    thresholds = broadcast_if_small(
        scores.groupBy("category").agg(approx_quantile.alias("threshold"))
    )
    return (
        scores.join(thresholds, "category")
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.max(threshold).alias("threshold"),
            F.count_if(score < threshold).alias("rows_below"),
            F.count_if(score <= threshold).alias("rows_up_to"),
        )
    )
