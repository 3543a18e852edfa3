"""Quality filtering with two fixed rules and an isolation forest on the rule statistics.

Random splits isolate an outlier in fewer steps than an inlier (Liu, Ting and Zhou, 2008). The
forest is trained on a bounded sample and scores every document. The rejection threshold is
calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.frames import stored, uniform, with_quality
from offerlens.llm.measures import compute_text_metrics, rule_statistics

_SCORE_STEPS = 1000
_OUTPUT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Parameters for the fixed rules and the isolation forest.

    A document must have at least ``min_words``, with at most ``max_repeat_percent`` of them in
    repeated trigrams. The forest has ``trees`` trees trained on ``tree_rows`` rows each, which
    bounds the sample size. Its threshold rejects at most a ``max_good_loss`` fraction of the
    documents labelled good, and falls back to ``default_threshold`` if either class has no labels.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    tree_rows: int = 256
    max_good_loss: float = 0.01
    default_threshold: float = 0.7
    seed: int = 0


def apply_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the fixed rules and the isolation forest.

    Returns doc_id, five count columns, base_failed, kept, anomaly_score (0 to 1) and threshold.

    ``labels`` has doc_id and quality, 1 for good and 0 for bad; other values and nulls are ignored,
    and conflicting labels count as bad. A document is kept if it passes the fixed rules and scores
    below the threshold. Null and empty texts fail because they have no words. Duplicate rows get
    the same result. If no document passes the fixed rules, no trees are built and scores are 0.5.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = compute_text_metrics(docs).select(
        *_OUTPUT_COLUMNS,
        ((F.col("n_words") < rules.min_words) | too_repetitive).alias("base_failed"),
        F.array(*rule_statistics().values()).cast("array<float>").alias("statistics"),
    )
    metrics = stored(with_quality(metrics, labels))
    forest = IsolationForest(
        _sample_training_rows(metrics.filter(~F.col("base_failed")), rules), rules
    )

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(statistics)))

    scored = metrics.withColumn(
        "anomaly_score", F.arrow_udf(score_batch, "double")("statistics")
    )
    scored = stored(scored.drop("statistics"))
    threshold = _calibrate_threshold(scored.filter(~F.col("base_failed")), rules)
    is_kept = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    result_cols = ["base_failed", is_kept.alias("kept"), "anomaly_score"]
    return scored.select(
        *_OUTPUT_COLUMNS, *result_cols, F.lit(threshold).alias("threshold")
    )


class IsolationForest:
    """Isolation forest in heap layout: the root is 1 and ``n`` has children ``2n`` and ``2n + 1``.

    Standard trees cannot distinguish a point far outside the training range from the most extreme
    training point. As in SCiForest (Liu, Ting and Zhou, 2010), each split therefore has an
    acceptable range around the tree's training values, and out-of-range values terminate the path.
    """

    def __init__(self, sample: np.ndarray, rules: QualityRules) -> None:
        self._rows = min(len(sample), rules.tree_rows)
        self._height = max(self._rows - 1, 0).bit_length()
        shape = (rules.trees if self._rows > 1 else 0, 2 << self._height)
        self._features = np.zeros(shape, np.intp)
        self._cuts = np.full(shape, np.inf)
        self._lengths = np.zeros(shape)
        self._accepted = np.stack(
            [np.full(shape, -np.inf), np.full(shape, np.inf)], axis=1
        )
        rng = np.random.default_rng(rules.seed)
        for tree in range(shape[0]):
            self._grow(tree, rng.choice(sample, self._rows, replace=False), rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for clear outliers, 0.5 or less for inliers."""
        if not len(self._cuts):
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_lengths = np.zeros(len(points))
        trees = zip(self._features, self._cuts, self._accepted, self._lengths)
        for features, split_values, (lower_bounds, upper_bounds), path_lengths in trees:
            nodes = np.ones(len(points), np.intp)
            exit_depths = np.full(len(points), np.inf)
            for depth in range(1, self._height + 1):
                values = points[row_indices, features[nodes]]
                out_of_range = (values < lower_bounds[nodes]) | (
                    values > upper_bounds[nodes]
                )
                exit_depths[out_of_range & (exit_depths > depth)] = depth
                nodes = 2 * nodes + (values > split_values[nodes])
            total_lengths += np.minimum(exit_depths, path_lengths[nodes])
        return 2 ** -(
            total_lengths / len(self._cuts) / _average_path_length(self._rows)
        )

    def _grow(self, tree: int, sample: np.ndarray, rng: np.random.Generator) -> None:
        spread = np.ptp(sample, axis=0)
        bounds = np.stack([sample.min(axis=0) - spread, sample.max(axis=0) + spread])
        stack = [(1, 0, sample)]
        while stack:
            node, depth, points = stack.pop()
            low, high = points.min(axis=0), points.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == self._height or not len(splittable_features):
                # Scoring always descends left from a leaf, so store its length at the last level.
                leaf = node << (self._height - depth)
                self._lengths[tree, leaf] = depth + _average_path_length(len(points))
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            split_value = rng.uniform(low[feature], high[feature])
            self._features[tree, node], self._cuts[tree, node] = feature, split_value
            self._accepted[tree, :, node] = bounds[:, feature]
            goes_right = points[:, feature] > split_value
            stack += [
                (2 * node + side, depth + 1, points[goes_right == side])
                for side in (0, 1)
            ]


def _average_path_length(n_samples: int) -> float:
    """Return the expected path length in a random tree built on ``n_samples`` rows."""
    return 2 * sum(1 / rank for rank in range(2, n_samples + 1))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    values = statistics.flatten().to_numpy().astype(float)
    return values.reshape(len(statistics), len(values) // max(len(statistics), 1))


def _sample_training_rows(metrics: DataFrame, rules: QualityRules) -> np.ndarray:
    """Sample rows labelled good, so that frequent low-quality text is not learned as normal.

    Falls back to sampling from all rows if too few are labelled good.
    """
    is_good = F.col("quality") == 1
    n_all, n_good = metrics.agg(F.count("*"), F.count_if(is_good)).first()
    has_enough_good = 8 * n_good >= rules.tree_rows
    candidates, n_candidates = (
        (metrics.filter(is_good), n_good) if has_enough_good else (metrics, n_all)
    )
    sample_size = rules.trees * rules.tree_rows
    sample = candidates.withColumn(
        "draw", uniform("doc_id", "statistics", F.lit(rules.seed))
    )
    sample = (
        sample.filter(F.col("draw") * n_candidates < 2 * sample_size)
        .orderBy("draw")
        .limit(sample_size)
    )
    return _to_feature_matrix(
        sample.select("statistics").toArrow()["statistics"].combine_chunks()
    )


def _calibrate_threshold(scored: DataFrame, rules: QualityRules) -> float:
    """Return the threshold with the fewest errors on labelled rows, taking the median of ties."""
    score_bin = F.floor(F.col("anomaly_score") * _SCORE_STEPS)
    counts = np.zeros((2, _SCORE_STEPS + 2))
    histogram = scored.dropna(subset="quality").groupBy("quality", score_bin).count()
    for quality, bin_index, n_rows in histogram.collect():
        counts[int(quality), bin_index] = n_rows
    if not counts.sum(axis=1).all():
        return rules.default_threshold
    bad_rejected, good_rejected = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    is_feasible = good_rejected <= rules.max_good_loss * good_rejected[0]
    errors = np.where(is_feasible, good_rejected - bad_rejected, np.inf)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
