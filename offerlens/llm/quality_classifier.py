"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus contains an unknown fraction of good text, the
class *prior*. A first model separates trusted documents from the full corpus, and the prior is
estimated from its purest top score bin (Garg et al., 2021). The negative-class loss is then the
corpus loss minus the prior-weighted contribution of the positives. The classifier minimises the
non-negative PU risk, which clamps that difference at zero (Kiryo et al., 2017).

Both models are logistic regressions on the rule statistics. Training is full-batch: each Newton
step aggregates losses, gradients and Hessians over the materialised features of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.frames import stored, with_quality
from offerlens.llm.measures import compute_text_metrics, rule_statistics

_SCORE_STEPS = 2000


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training parameters for the quality classifier.

    ``prior`` is the fraction of good documents, if known, and ``penalty`` is the L2 regularisation
    strength. Training stops when the predicted risk reduction is below ``tolerance``, or after
    ``max_passes`` over the features.
    """

    prior: float | None = None
    penalty: float = 0.002
    tolerance: float = 1e-4
    max_passes: int = 25


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression coefficients (intercept first) and the class prior."""

    coefficients: tuple[float, ...]
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score any corpus, returning doc_id and score for each row."""
        return _features(docs).select(
            "doc_id", _predict_probability(self.coefficients).alias("score")
        )


class ClassificationResult(NamedTuple):
    """A fitted model, with the doc_id and score of every training row."""

    model: QualityModel
    scores: DataFrame


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> ClassificationResult:
    """Train on the ``trusted`` doc_ids and score all documents from 0 (worst) to 1 (best).

    Scores depend only on the text, so duplicate rows get the same score, as do null and empty
    texts. Null, duplicate and unknown trusted ids are ignored. If no document is trusted, every
    score is 0.5.
    """
    labels = trusted.select("doc_id", F.lit(1).alias("quality"))
    training_df = with_quality(_features(docs), labels)
    training_df = stored(
        training_df.select(
            "doc_id", "features", F.isnotnull("quality").alias("trusted")
        )
    )
    feature_cols = [F.col("features")[i] for i in range(1, len(rule_statistics()) + 1)]
    n_all, n_trusted, means, stddevs = training_df.agg(
        F.count("*"),
        F.count_if("trusted"),
        F.array(*map(F.avg, feature_cols)),
        F.array(*map(F.stddev_pop, feature_cols)),
    ).first()
    if n_trusted == 0:
        model = QualityModel((0.0,) * (len(feature_cols) + 1), config.prior or 0.5)
    else:
        solver = _RiskMinimizer(
            training_df, n_all, n_trusted, _build_scaling_matrix(means, stddevs), config
        )
        prior = config.prior or solver.estimate_prior()
        model = QualityModel(
            solver.minimise(lambda losses: _compute_risks(losses, prior)), prior
        )
    return ClassificationResult(
        model,
        training_df.select(
            "doc_id", _predict_probability(model.coefficients).alias("score")
        ),
    )


class _Losses(NamedTuple):
    """Mean logistic losses, each a flat array of value, gradient and row-major Hessian."""

    trusted_as_good: np.ndarray
    trusted_as_bad: np.ndarray
    all_as_bad: np.ndarray


def _compute_risks(losses: _Losses, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the two convex risks whose maximum is the non-negative PU risk."""
    positive_risk = prior * losses.trusted_as_good
    return (
        positive_risk,
        positive_risk + losses.all_as_bad - prior * losses.trusted_as_bad,
    )


@dataclass(frozen=True)
class _RiskMinimizer:
    rows: DataFrame
    n_all: int
    n_trusted: int
    standardiser: np.ndarray
    training: QualityTrainingConfig

    def estimate_prior(self) -> float:
        """Estimate the class prior using best bin estimation.

        Above a threshold that only good text reaches, the ratio of the corpus fraction to the
        trusted fraction is the prior. The threshold minimises an upper confidence bound on it.
        """
        coefficients = self.minimise(
            lambda losses: ((losses.trusted_as_good + losses.all_as_bad) / 2,) * 2
        )
        score_bins = self.rows.groupBy(
            F.floor(_predict_probability(coefficients) * _SCORE_STEPS)
        )
        counts = sorted(
            score_bins.agg(F.count("*"), F.count_if("trusted")).collect(), reverse=True
        )
        tail_counts = np.cumsum(np.array(counts)[:, 1:], axis=0)
        corpus_frac, trusted_frac = (
            tail_counts[tail_counts[:, 1] > 0] / [self.n_all, self.n_trusted]
        ).T
        confidence_margin = 1.5 * (self.n_all**-0.5 + self.n_trusted**-0.5)
        best_bin = np.argmin((corpus_frac + confidence_margin) / trusted_frac)
        return float(min(corpus_frac[best_bin] / trusted_frac[best_bin], 1.0))

    def minimise(
        self, risk_fn: Callable[[_Losses], tuple[np.ndarray, ...]]
    ) -> tuple[float, ...]:
        """Return the coefficients that minimise the regularised maximum of two convex risks."""
        n_features = len(self.standardiser)
        ridge = np.full(n_features, self.training.penalty + 1 / self.n_trusted)
        ridge[0] *= 0.01
        best_weights = np.zeros(n_features)
        best_risk = np.inf
        step = np.zeros(n_features)
        for _ in range(self.training.max_passes):
            weights = best_weights + step
            penalty = np.concatenate(
                [[ridge @ weights**2 / 2], ridge * weights, *np.diag(ridge)]
            )
            risks = np.array(risk_fn(self._losses(weights))) + penalty
            if risks[:, 0].max() >= best_risk:
                step /= 2
                continue
            best_weights = weights
            best_risk = risks[:, 0].max()
            step, predicted_risk = _newton_step(risks, n_features)
            if best_risk - predicted_risk < self.training.tolerance:
                break
        return tuple((self.standardiser @ best_weights).tolist())

    def _losses(self, weights: np.ndarray) -> _Losses:
        scaling_matrix = self.standardiser
        n_features = len(weights)

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, 1 + n_features + n_features**2))
            for batch in batches:
                features = (
                    batch["features"].flatten().to_numpy().reshape(-1, n_features)
                    @ scaling_matrix
                )
                positives = features[batch["trusted"].to_numpy(zero_copy_only=False)]
                sums += [
                    _negative_class_loss(x, weights)
                    for x in (-positives, positives, features)
                ]
            yield pa.record_batch(
                {"place": np.arange(sums.size), "value": sums.ravel()}
            )

        partial_sums = self.rows.drop("doc_id").mapInArrow(
            sum_partition_losses, "place bigint, value double"
        )
        sums = partial_sums.groupBy("place").sum("value").coalesce(n_features).collect()
        totals = np.array(sorted(sums))[:, 1].reshape(3, -1)
        return _Losses(*(totals / [[self.n_trusted], [self.n_trusted], [self.n_all]]))


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margins = features @ weights
    losses = np.logaddexp(0, margins)
    probabilities = np.exp(margins - losses)
    hessian = (features.T * (probabilities * (1 - probabilities))) @ features
    return np.concatenate([[losses.sum()], probabilities @ features, *hessian])


def _newton_step(risks: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Return the step minimising the maximum of two quadratic models, and its predicted risk.

    This is the Newton step for a convex combination of the two models, found by bisection.
    """
    values = risks[:, 0]
    gradients = risks[:, 1 : n_features + 1]
    hessians = risks[:, n_features + 1 :].reshape(2, n_features, n_features)
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        mixture = np.array([1 - alpha, alpha])
        step = -np.linalg.solve(np.tensordot(mixture, hessians, 1), mixture @ gradients)
        predicted_risks = values + gradients @ step + hessians @ step @ step / 2
        low, high = (
            (alpha, high) if predicted_risks[1] > predicted_risks[0] else (low, alpha)
        )
    return step, predicted_risks.max()


def _features(docs: DataFrame) -> DataFrame:
    """Build feature vectors from an intercept term and the rule statistics.

    Word length is log-transformed because it is the only unbounded statistic.
    """
    statistics = rule_statistics()
    statistics["word_length"] = F.log(statistics["word_length"])
    features = F.array(F.lit(1.0), *statistics.values()).cast("array<float>")
    return compute_text_metrics(docs).select("doc_id", features.alias("features"))


def _build_scaling_matrix(means: list[float], stddevs: list[float]) -> np.ndarray:
    """Build the z-score standardisation matrix, capping the scale for near-constant features."""
    scales = 1 / np.maximum(stddevs, 0.05)
    matrix = np.diag([1.0, *scales])
    matrix[0, 1:] = -scales * means
    return matrix


def _predict_probability(coefficients: tuple[float, ...]) -> Column:
    margin = sum(F.col("features")[i] * weight for i, weight in enumerate(coefficients))
    return 1 / (1 + F.exp(-margin))
