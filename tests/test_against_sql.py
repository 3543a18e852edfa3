"""Test that every query with reference SQL returns the same columns and rows as DuckDB."""

import inspect
from importlib import import_module

import pytest

from tests.tables import assert_same_rows, query_duckdb

AREAS = ("collection", "storage", "reports", "anomalies", "forecasts", "alerts")


def queries_with_reference_sql():
    for area in AREAS:
        query_module = import_module(f"offerlens.queries.{area}")
        sql_module = import_module(f"offerlens.queries.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if sql := getattr(sql_module, name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected = query_duckdb(data_dir, sql)
    assert_same_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])
