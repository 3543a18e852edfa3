"""Tests that money and text expressions match their plain Python equivalents."""

from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions import literals, money, text
from offerlens.settings import ForestSettings, Site


def evaluate(spark, expression, values, data_type, column_name="x"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"{column_name} {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("digits", [1, 2])
def test_fixed_point_rounding_matches_python_float_formatting(spark, digits):
    rng = Random(digits)
    values = [n / 1000 for n in range(-3000, 3000, 5)] + [-0.0, 1e-9, 1234567890.125]
    values += [rng.randrange(10**11) / 1000 for _ in range(5000)]
    expected = [f"{value:.{digits}f}" for value in values]
    assert (
        evaluate(spark, money.format_fixed_point("x", digits), values, "double")
        == expected
    )


def test_prices_round_trip_through_formatting_and_parsing(spark):
    rng = Random(1)
    amounts = [
        Decimal(rng.randrange(10 ** rng.randint(1, 12))).scaleb(-2) for _ in range(2000)
    ]
    round_trip_expr = money.extract_first_price(money.format_brl("x")).cast(
        "decimal(12,2)"
    )
    assert evaluate(spark, round_trip_expr, amounts, "decimal(12,2)") == amounts
    formatted = evaluate(
        spark, money.format_brl("x"), [Decimal("1234567.5")], "decimal(12,2)"
    )
    assert formatted == ["R$ 1.234.567,50"]


@pytest.mark.parametrize(
    ("price", "mean", "difference", "is_deal"),
    [
        ("585.65", "720.80", Decimal("-18.8"), True),
        ("97.00", "100.00", Decimal("-3.0"), False),
        ("96.99", "100.00", Decimal("-3.0"), True),
        ("1.00", "0.00", None, False),
    ],
)
def test_percent_difference_from_mean_and_deal_flag(
    spark, price, mean, difference, is_deal
):
    offer_df = spark.sql(f"SELECT {price} AS price, {mean} AS avg_price")
    assert offer_df.select(money.exact_diff_pct(), money.is_deal()).first() == (
        difference,
        is_deal,
    )


def test_timestamp_ntz_literal_round_trips_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert (
        spark.range(1).select(literals.timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )
    with pytest.raises(ValueError, match="no zone"):
        literals.timestamp_ntz_literal(timestamp.replace(tzinfo=UTC))


def test_matrix_literal_round_trips(spark):
    matrix = np.random.default_rng(2).normal(size=(7, 6)) * np.geomspace(1e-20, 1e20, 6)
    assert (
        spark.range(1).select(literals.matrix_literal(matrix)).first()[0]
        == matrix.tolist()
    )


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    texts = [
        "0",
        "020",
        "999999999",
        "0000000001",
        "",
        "-1",
        "+3",
        " 3",
        "3\n",
        "1.5",
        "٣",
        None,
    ]
    parsed = evaluate(spark, text.parse_unsigned_int(F.col("x")), texts, "string")
    assert parsed == [0, 20, 999_999_999] + [None] * 9


def test_format_timestamp_matches_python_str(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 9, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    formatted = evaluate(
        spark, text.format_timestamp(F.col("x")), timestamps, "timestamp_ntz"
    )
    assert formatted == list(map(str, timestamps))


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Site, dict(address="www.lojas.example")),
        (Site, dict(address="https://www.lojas.example/")),
        (Site, dict(pages_per_search=0)),
        (ForestSettings, dict(trees=0)),
        (ForestSettings, dict(sample_size=1)),
        (ForestSettings, dict(flagged_share=0.9)),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
