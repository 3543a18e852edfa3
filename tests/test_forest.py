"""Tests for isolation forest sampling, tree structure and scoring against a reference model."""

from collections import Counter, defaultdict
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pytest

from offerlens.functions.isolation import LEAF, Forest, draw_sample_indices, build_trees
from offerlens.operators import detector, features, forest
from offerlens.operators.features import FEATURES
from offerlens.operators.scoring import Scorer
from offerlens.queries import anomalies, anomalies_sql
from offerlens.settings import ForestSettings
from offerlens.sources.folder import read_tables
from offerlens.sources.schemas import PRICE_HISTORY, PRODUCTS
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    query_duckdb,
    make_dataframe,
    offer,
    product,
)


def average_path_length(n):
    return n - 1 if n <= 2 else 2 * (log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def reference_scores(train_points, points, seed=1):
    """Score points with a textbook isolation forest that shares no code or RNG with the library."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(train_points))
    depths = np.zeros(len(points))

    def accumulate_depths(sample, indices, depth):
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == ceil(log2(sample_size)) or not len(splittable_columns):
            depths[indices] += depth + average_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            child_indices = indices[compare(points[indices, column], threshold)]
            accumulate_depths(
                sample[compare(sample[:, column], threshold)], child_indices, depth + 1
            )

    for _ in range(100):
        accumulate_depths(
            rng.permutation(train_points)[:sample_size], np.arange(len(points)), 0
        )
    return -(2 ** (-depths / 100 / average_path_length(sample_size)))


def rank_correlation(left, right):
    return np.corrcoef(pd.Series(left).rank(), pd.Series(right).rank())[0, 1]


@pytest.fixture(scope="module")
def sample_features(sample_dir):
    return pd.DataFrame(
        query_duckdb(sample_dir, anomalies_sql.OFFER_FEATURES)
    ).set_index("history_id")


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return (
        anomalies.offer_anomaly_scores(spark, sample_dir)
        .toPandas()
        .set_index("history_id")
    )


@pytest.fixture(scope="module")
def measured(spark, tiny_dir):
    return features.extract_history_features(
        *read_tables(spark, tiny_dir, PRICE_HISTORY, PRODUCTS)
    )


@pytest.mark.parametrize("size", [5, 100, 256, 1024])
def test_scores_match_recursive_tree_traversal(size):
    rng = np.random.default_rng(size)
    train_points = np.column_stack(
        [rng.random((2000, 2)), rng.integers(0, 3, 2000), np.ones(2000)]
    )
    nodes = build_trees(train_points[draw_sample_indices(2000, 30, size, rng)], rng)
    nodes_by_key = {(tree, node_id): fields for tree, node_id, *fields in zip(*nodes)}

    def get_path_length(point, tree, node_id=1, depth=0):
        sample_rows, feature, threshold = nodes_by_key[tree, node_id]
        if feature == LEAF:
            return depth + average_path_length(sample_rows)
        return get_path_length(
            point, tree, 2 * node_id + (point[feature] > threshold), depth + 1
        )

    boundary_points = np.tile(nodes.threshold[:7, None], 4)
    points = np.vstack([train_points[:50], rng.normal(size=(50, 4)), boundary_points])
    depths = np.array(
        [
            np.mean([get_path_length(point, tree) for tree in range(30)])
            for point in points
        ]
    )
    assert Forest(nodes, 4).score(points) == pytest.approx(
        -(2 ** (-depths / average_path_length(size)))
    )


def test_samples_have_expected_size_and_are_unbiased(
    spark, sample_dir, sample_features
):
    samples = anomalies.forest_samples(spark, sample_dir).toPandas()
    assert not samples.duplicated().any()
    for category, rows in sample_features.groupby("category"):
        category_samples = samples[samples.category == category]
        sizes = (
            dict.fromkeys(range(1, 101), min(256, len(rows))) if len(rows) >= 5 else {}
        )
        assert category_samples.tree_no.value_counts().to_dict() == sizes
        assert category_samples.history_id.isin(rows.index).all()
        for mask in (
            (rows.index < np.median(rows.index), rows.product_id == 1) if sizes else ()
        ):
            fraction = category_samples.history_id.isin(rows.index[mask]).mean()
            assert fraction == pytest.approx(mask.mean(), abs=0.02)


def test_category_much_larger_than_sample_pool_is_sampled_uniformly(spark):
    offers_df = spark.range(600_000).selectExpr(
        "id AS history_id",
        "'big' AS category",
        *(f"1D AS {name}" for name in FEATURES[:3]),
    )
    offers_df = offers_df.selectExpr("*", "1 AS num_stores")
    samples = forest.get_tree_samples(
        offers_df, features.fit_scalers(offers_df)
    ).toPandas()
    assert len(samples.drop_duplicates()) == 100 * 256
    assert np.bincount(samples.history_id // 60_000) / len(samples) == pytest.approx(
        0.1, abs=0.01
    )
    # Trees are sampled independently, so the expected distinct count allows for overlap.
    expected_distinct = 600_000 * (1 - (1 - 256 / 600_000) ** 100)
    assert samples.history_id.nunique() == pytest.approx(expected_distinct, abs=120)


@pytest.mark.parametrize("name", ["tiny_dir", "awkward_dir"])
def test_tree_splits_are_consistent_with_samples(spark, request, name):
    data_dir = request.getfixturevalue(name)
    scaled = {
        row["history_id"]: row
        for row in query_duckdb(data_dir, anomalies_sql.SCALED_FEATURES)
    }
    samples = defaultdict(list)
    for category, tree_no, history_id in anomalies.forest_samples(
        spark, data_dir
    ).collect():
        samples[category, tree_no].append(
            [scaled[history_id][z] for z in features.STANDARDIZED_FEATURES]
        )
    nodes = {row[:3]: row for row in anomalies.forest_trees(spark, data_dir).collect()}

    def check_subtree(tree_key, path, points, max_depth):
        node = nodes.pop((*tree_key, path))
        assert node.sample_rows == len(points) > 0
        if len(path) == max_depth or not np.ptp(points, axis=0).any():
            assert node.feature is node.threshold is None
        else:
            left_mask = points[:, FEATURES.index(node.feature)] <= node.threshold
            check_subtree(tree_key, path + "L", points[left_mask], max_depth)
            check_subtree(tree_key, path + "R", points[~left_mask], max_depth)

    for tree_key, points in samples.items():
        check_subtree(tree_key, "", np.array(points), ceil(log2(len(points))))
    assert samples and not nodes


def test_edge_case_scores_match_stored_tree_traversal(spark, awkward_dir):
    nodes = {
        row[:3]: row[3:] for row in anomalies.forest_trees(spark, awkward_dir).collect()
    }
    scaled_columns = dict(zip(FEATURES, features.STANDARDIZED_FEATURES))

    def get_path_length(row, tree_no, path=""):
        sample_rows, feature, threshold = nodes[row["category"], tree_no, path]
        if feature is None:
            return len(path) + average_path_length(sample_rows)
        return get_path_length(
            row,
            tree_no,
            path + ("L" if row[scaled_columns[feature]] <= threshold else "R"),
        )

    expected = {
        row["history_id"]: 0.0
        for row in query_duckdb(awkward_dir, anomalies_sql.OFFER_FEATURES)
    }
    scaled = pd.DataFrame(query_duckdb(awkward_dir, anomalies_sql.SCALED_FEATURES))
    for _, rows in scaled.groupby("category"):
        depths = [
            [get_path_length(row, tree) for tree in range(1, 101)]
            for row in rows.to_dict("records")
        ]
        raw_scores = -(
            2 ** (-np.mean(depths, axis=1) / average_path_length(min(256, len(rows))))
        )
        expected.update(zip(rows.history_id, raw_scores - np.percentile(raw_scores, 5)))
    scores_df = anomalies.offer_anomaly_scores(spark, awkward_dir)
    assert dict(
        scores_df.select("history_id", "anomaly_score").collect()
    ) == pytest.approx(expected)


def test_score_ranks_correlate_with_reference_forest(sample_features, sample_scores):
    assert sorted(sample_scores.index) == sorted(sample_features.index)
    for _, rows in sample_features.groupby("category"):
        if len(rows) >= 1000:
            points = rows[list(FEATURES)].to_numpy()
            actual = sample_scores.anomaly_score[rows.index].to_numpy()
            assert rank_correlation(actual, reference_scores(points, points)) >= 0.85


def test_five_percent_are_flagged_and_summarised(spark, sample_dir, sample_scores):
    reports = collect_dicts(anomalies.category_anomaly_summary(spark, sample_dir))
    summary = {report["category"]: report for report in reports}
    for category, rows in sample_scores.groupby("category"):
        flagged, discounted, report = (
            rows.label == -1,
            rows.discount_pct < -10,
            summary.pop(category),
        )
        if len(rows) >= 5:
            assert np.percentile(rows.anomaly_score, 5) == pytest.approx(0, abs=1e-12)
            assert (rows.label == np.where(rows.anomaly_score < 0, -1, 1)).all()
            assert flagged.sum() <= 0.05 * len(rows) + 1
            assert report["modelled"] and -1 < report["threshold"] < 0
        else:
            assert not rows.label.any() and not rows.anomaly_score.any()
            assert not report["modelled"] and report["threshold"] is None
        counts = [
            report[name] for name in ("row_count", "cheap_rows", "flagged", "selected")
        ]
        assert counts == [
            len(rows),
            discounted.sum(),
            flagged.sum(),
            (flagged & discounted).sum(),
        ]
    assert not summary


def test_model_run_stores_flagged_discounted_offers(spark, sample_dir, sample_scores):
    selected_ids = sample_scores.index[
        (sample_scores.label == -1) & (sample_scores.discount_pct < -10)
    ]
    details_sql = """
        SELECT h.id AS history_id, product_id, title, store_name, price, avg_price,
               (price::DOUBLE - avg_price::DOUBLE) / avg_price::DOUBLE * 100 AS discount_pct,
               false AS notified, max(collected_at) OVER () AS detected_at
        FROM price_history h JOIN products p ON p.id = product_id"""
    expected = [
        row
        for row in query_duckdb(sample_dir, details_sql)
        if row["history_id"] in selected_ids
    ]
    assert_same_rows(anomalies.model_run(spark, sample_dir), expected)
    low_contamination_scores = sample_scores.groupby("category").filter(
        lambda rows: len(rows) >= 1000 and (rows.discount_pct < -40).mean() < 0.01
    )
    assert (
        low_contamination_scores.query("discount_pct < -40")
        .index.isin(selected_ids)
        .mean()
        >= 0.8
    )


def test_approx_thresholds_are_within_rank_error_tolerance(spark, data_dir):
    sizes = Counter(
        row["category"] for row in query_duckdb(data_dir, anomalies_sql.OFFER_FEATURES)
    )
    thresholds = collect_dicts(anomalies.approx_anomaly_thresholds(spark, data_dir))
    modelled_sizes = {category: size for category, size in sizes.items() if size >= 5}
    assert {row["category"]: row["row_count"] for row in thresholds} == modelled_sizes
    for row in thresholds:
        assert -1 < row["threshold"] < 0
        assert row["rows_below"] <= 0.051 * row["row_count"] + 1
        assert row["rows_up_to"] >= 0.049 * row["row_count"] - 1


def test_latest_offers_are_scored_by_forests_trained_on_earlier_days(
    spark, sample_dir, sample_features
):
    last_day_sql = """SELECT id FROM price_history
                  QUALIFY collected_at + INTERVAL 24 HOUR > max(collected_at) OVER ()"""
    new_ids = sorted(row["id"] for row in query_duckdb(sample_dir, last_day_sql))
    scores = (
        anomalies.score_latest_offers(spark, sample_dir)
        .toPandas()
        .set_index("history_id")
    )
    assert sorted(scores.index) == new_ids
    assert (
        scores.is_anomaly == (scores.label == -1) & (scores.discount_pct < -10)
    ).all()
    assert (scores.has_model == (scores.label != 0)).all()
    largest_category = sample_features[
        sample_features.category == scores.category.mode()[0]
    ]
    is_new = largest_category.index.isin(new_ids)
    points = largest_category[list(FEATURES)].to_numpy()
    expected = reference_scores(points[~is_new], points[is_new])
    assert (
        rank_correlation(
            scores.anomaly_score[largest_category.index[is_new]].to_numpy(), expected
        )
        >= 0.8
    )


def test_scores_are_independent_of_partitioning_and_row_order(measured):
    _, baseline_df = detector.train(measured)
    _, repartitioned_df = detector.train(
        measured.orderBy("price").repartition(5, "discount_pct")
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


def test_different_seeds_produce_different_trees(measured):
    scalers = features.fit_scalers(measured)
    first_df, second_df = (
        forest.models_to_node_rows(
            forest.fit_forests(measured, scalers, ForestSettings(trees=2, seed=seed))
        )
        for seed in (1, 2)
    )
    assert not first_df.exceptAll(second_df).isEmpty()


def test_non_broadcast_scoring_matches_broadcast_scoring(measured):
    models = forest.fit_forests(measured, features.fit_scalers(measured))
    offers_df = measured.unionByName(
        measured.selectExpr("* EXCEPT (category)", "'new' AS category")
    )
    non_broadcast_df = Scorer(models, node_limit=0, slice_rows=300).score(offers_df)
    assert_same_rows(non_broadcast_df, Scorer(models).score(offers_df))


@pytest.mark.parametrize(
    ("sizes", "labels"), [((5, 4), {0}), ((6, 4), {0, 1}), ((5, 5), {1})]
)
def test_training_skips_small_categories_and_histories(spark, sizes, labels):
    history = [
        offer(10 * p + n, p, 100) for p, size in enumerate(sizes) for n in range(size)
    ]
    products_df = make_dataframe(spark, PRODUCTS, [product(0, "a"), product(1, "b")])
    offers_df = features.extract_history_features(
        make_dataframe(spark, PRICE_HISTORY, history), products_df
    )
    actual = {
        (row.label, row.anomaly_score) for row in detector.train(offers_df)[1].collect()
    }
    assert actual == {(label, 0.0) for label in labels}


@pytest.mark.parametrize(
    "query",
    [
        anomalies.forest_samples,
        anomalies.forest_trees,
        anomalies.offer_anomaly_scores,
        anomalies.category_anomaly_summary,
        anomalies.score_latest_offers,
        anomalies.model_run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
