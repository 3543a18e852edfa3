"""Tests that ad hoc reports match the batch query results."""

import pytest

from offerlens.plans import questions
from offerlens.queries import forecasts_sql, reports_sql
from offerlens.sources.folder import TableFolder
from tests.tables import assert_same_rows, collect_dicts, query_duckdb, select_columns


@pytest.fixture
def folder(spark, awkward_dir):
    return TableFolder(spark, awkward_dir)


def sample_answered_requests(data_dir, answers_sql, order_by):
    """Yield (request, expected rows) for up to six requests with non-empty results."""
    rows = query_duckdb(data_dir, f"FROM ({answers_sql}) ORDER BY {order_by}")
    requests = {
        row["request_id"]: row
        for row in query_duckdb(data_dir, reports_sql.PARSED_REQUESTS)
    }
    for request_id in sorted({row["request_id"] for row in rows})[:6]:
        yield requests[request_id], [
            row for row in rows if row["request_id"] == request_id
        ]


@pytest.mark.parametrize("shallow_offset", [0, questions.SHALLOW_OFFSET])
def test_products(folder, monkeypatch, shallow_offset):
    monkeypatch.setattr(questions, "SHALLOW_OFFSET", shallow_offset)
    for request, expected in sample_answered_requests(
        folder.path, reports_sql.PRODUCT_LIST_ANSWERS, "place"
    ):
        actual_df = questions.products(
            folder, request["category"], request["size"], request["skipped"]
        )
        assert [row.slug for row in actual_df.collect()] == [
            row["slug"] for row in expected
        ]


def test_prices(folder):
    for request, expected in sample_answered_requests(
        folder.path, reports_sql.PRODUCT_PRICE_ANSWERS, "place"
    ):
        actual_df = questions.prices(folder, request["slug"], request["size"])
        assert collect_dicts(actual_df) == select_columns(expected, *actual_df.columns)


def test_compare(folder):
    for request, expected in sample_answered_requests(
        folder.path, reports_sql.COMPARISON_ANSWERS, "slug"
    ):
        actual_df = questions.compare(folder, request["slug"])
        assert_same_rows(actual_df, select_columns(expected, *actual_df.columns))


def test_predict(folder):
    for request, expected in sample_answered_requests(
        folder.path, forecasts_sql.PREDICTION_ANSWERS, "slug"
    ):
        (actual,) = collect_dicts(
            questions.predict(folder, request["slug"], request["horizon"])
        )
        forecast_columns = ("final_price", "change_pct", "trend")
        assert select_columns([actual], *forecast_columns) == select_columns(
            expected, *forecast_columns
        )
        assert [milestone["day_no"] for milestone in actual["milestones"]] == expected[
            0
        ]["milestone_days"]
        assert actual["advice"].endswith(f" {request['horizon']} dias")


@pytest.mark.parametrize("name", ["product", "prices", "compare", "predict"])
def test_unknown_product_returns_no_rows(folder, name):
    assert getattr(questions, name)(folder, "it's unknown").collect() == []


def test_predict_rejects_out_of_range_horizon(folder):
    with pytest.raises(ValueError, match="between 1 and 365"):
        questions.predict(folder, "p1", days=366)
