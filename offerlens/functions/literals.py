"""Literal columns for values that ``lit`` does not handle well."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would apply the system and session time zones."""
    if timestamp is not None and timestamp.tzinfo is not None:
        raise ValueError("times have no zone and mean UTC")
    return F.lit(None if timestamp is None else timestamp.isoformat()).cast(
        "timestamp_ntz"
    )


def array_literal(values: list, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM in one call (``lit`` uses several per item)."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def matrix_literal(values: np.ndarray) -> Column:
    """Build a 2D array literal of doubles, indexed by row and column."""
    return array_literal(values.tolist(), "array<double>")
