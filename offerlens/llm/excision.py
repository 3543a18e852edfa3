"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import make_list_array, merge_ranges, make_struct_array
from offerlens.llm.frames import (
    join_with_prefilter,
    get_prefilter_rejects,
    materialize_with_cleanup,
    text_bytes,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def remove_byte_ranges(
    keyed_docs: DataFrame, ranges: Callable[[], DataFrame]
) -> DataFrame:
    """Return each ``row`` with the merged ``spans`` removed from it and the remaining bytes, ``kept``.

    ``ranges`` builds a DataFrame of possibly overlapping (key, start, end) ranges. Its intermediate
    tables are deleted before any text is shuffled. Most documents with nothing to remove bypass
    both the shuffle and the Python UDF.
    """
    range_list = F.collect_list(F.struct("start", "end")).cast(SPANS_SCHEMA)
    doc_ranges = materialize_with_cleanup(
        lambda: ranges().groupBy("key").agg(range_list.alias("ranges"))
    )
    doc_bytes = text_bytes("row.text")
    empty_spans = F.array().cast(SPANS_SCHEMA)
    remove_udf = F.arrow_udf(
        _remove_ranges_batch, f"spans {SPANS_SCHEMA}, kept binary"
    ).asNondeterministic()
    result = remove_udf(doc_bytes, F.coalesce("ranges", empty_spans))
    cleaned = (
        join_with_prefilter(keyed_docs, doc_ranges, "left")
        .select("row", result.alias("cut"))
        .select("row", "cut.*")
    )
    return cleaned.union(
        get_prefilter_rejects(keyed_docs, doc_ranges).select(
            "row", empty_spans, doc_bytes
        )
    )


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    spans, cleaned_texts = [], []
    for text, doc_ranges in zip(texts, ranges):
        starts, ends = merge_ranges(
            *(field.to_numpy() for field in doc_ranges.values.flatten())
        )
        doc_bytes = memoryview(text.as_buffer())
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(doc_bytes)])
        cleaned_texts.append(
            b"".join(doc_bytes[start:end] for start, end in retained_ranges)
        )
        spans.append((starts, ends))
    starts, ends = map(np.concatenate, zip(*spans))
    span_counts = [len(doc_starts) for doc_starts, _ in spans]
    return make_struct_array(
        spans=make_list_array(span_counts, make_struct_array(start=starts, end=ends)),
        kept=cleaned_texts,
    )
