"""Process DataFrame rows in Python as Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Rows use several times more memory as Python objects, so limit how much is expanded at once.
MAX_EXPAND_BATCH_BYTES = 2 << 20


def expand_column(
    df: DataFrame,
    column: str,
    expand: Callable[[pa.Array], list[dict[str, object]]],
    expanded_schema: pa.Schema,
) -> DataFrame:
    """Replace ``column`` with the ``expanded_schema`` columns; ``expand`` returns one record per row."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_split_batch, batches)):
            expanded = pa.RecordBatch.from_pylist(
                expand(batch[column]), expanded_schema
            )
            passthrough = batch.drop_columns(column)
            yield pa.record_batch(
                passthrough.columns + expanded.columns,
                passthrough.schema.names + expanded_schema.names,
            )

    passthrough_fields = [field for field in df.schema if field.name != column]
    return df.mapInArrow(
        expand_batches,
        StructType(passthrough_fields + from_arrow_schema(expanded_schema).fields),
    )


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Halve a batch (zero-copy) until each slice is one row or within ``MAX_EXPAND_BATCH_BYTES``."""
    if len(batch) <= 1 or batch.nbytes <= MAX_EXPAND_BATCH_BYTES:
        return [batch]
    middle = len(batch) // 2
    return _split_batch(batch[:middle]) + _split_batch(batch[middle:])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of roughly ``target_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
