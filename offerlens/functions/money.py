"""Column expressions for prices: BRL parsing and formatting, rounding and market comparisons."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a BRL price such as "R$ 1.299,90". (?U) lets \s match a no-break space.
PRICE_PATTERN = r"(?U)R\$\s*([0-9.]+,[0-9]{2})"

# An offer is a deal if its price is below this fraction of the market average.
DEAL_PRICE_RATIO = 0.97


def extract_first_price(text: Column | str) -> Column:
    """Extract the first price as a decimal string (``1299.90``), or an empty string if absent."""
    raw_price = F.regexp_extract(text, PRICE_PATTERN, 1)
    return F.replace(F.replace(raw_price, F.lit(".")), F.lit(","), F.lit("."))


def format_brl(amount: Column | str) -> Column:
    """An amount written like ``R$ 1.234.567,50``."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def format_fixed_point(value: Column | str, scale: int) -> Column:
    """Format a double with ``scale`` decimal places, rounding its binary value half to even.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they round 2.675
    (stored as 2.67499...) to 2.68.
    """
    return F.call_function("format_number", value, F.lit("0." + "0" * scale))


def round_fixed_point(value: Column | str, scale: int) -> Column:
    """Round a value as :func:`format_fixed_point` does and return it as a double."""
    return format_fixed_point(value, scale).try_cast("double")


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < inf


def percent_change(value_col: str, base_col: str) -> Column:
    """Return the percent change from the base column as a double, or null if the base is 0."""
    base = F.col(base_col).cast("double")
    return F.try_divide(F.col(value_col).cast("double") - base, base) * 100


def discount_pct() -> Column:
    """Return the percent change from ``avg_price`` to ``price``; 0 unless ``avg_price`` > 0."""
    return F.when(
        F.col("avg_price") > 0, percent_change("price", "avg_price")
    ).otherwise(0.0)


def exact_diff_pct() -> Column:
    """Return the percent change from ``avg_price`` to ``price``, rounded to one decimal place.

    The result is null if ``avg_price`` is null or 0. Decimal arithmetic is used throughout so that
    ties are exact and round away from zero.
    """
    difference = (F.col("price") - F.col("avg_price")) * 100
    return F.round(F.try_divide(difference, "avg_price"), 1).cast("decimal(18,1)")


def is_deal() -> Column:
    """Check whether ``price`` is more than 3% below a positive ``avg_price``; never null."""
    price = F.col("price").cast("double")
    mean = F.col("avg_price").cast("double")
    return mean.isNotNull() & (mean > 0) & (price < mean * DEAL_PRICE_RATIO)
