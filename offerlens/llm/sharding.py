"""Size-balanced sharding with sampled range splitters, using only Spark SQL functions.

Records are sorted by text hash and then id hash, which mixes sources evenly and keeps duplicate
texts adjacent. Splitters are sampled with probability proportional to record size, and the exact
byte size of each resulting range is computed. Oversized ranges that contain a byte quantile are
subdivided by resampling. Each shard starts at the splitter nearest its quantile.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import array_literal
from offerlens.llm.frames import assign_row_keys, stored, text_bytes, uniform
from offerlens.operators.relational import with_row_number

_HASH_DIGITS = 16


@dataclass(frozen=True)
class ShardLayout:
    """Settings for splitting records into ``shards``. Record size is text bytes plus ``overhead``.

    A shard's size deviates from the mean by at most ``tolerance`` times the mean or the largest
    record size, whichever is greater. Duplicate texts share a shard unless their total size exceeds
    that bound. Each pass samples about ``samples`` keys per shard, regardless of table size.
    """

    shards: int = 40
    overhead: int = 16
    tolerance: float = 0.01
    samples: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.shards, self.overhead) < 1
            or self.samples < 2
            or self.tolerance < 0
        ):
            raise ValueError(
                "need shards and overhead >= 1, samples >= 2 and tolerance >= 0"
            )


class _KeyRange(NamedTuple):
    lowest: str
    highest: str
    size: int


def assign_shards(docs: DataFrame, layout: ShardLayout = ShardLayout()) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot (0-based position in the shard) for each row.

    Null texts have zero bytes and checksum 0. Duplicate rows each get their own slot. Some shards
    stay empty if there are fewer rows than shards or a record is larger than a shard.
    """
    return _assign_shard_slots(assign_row_keys(docs), layout).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, layout: ShardLayout = ShardLayout()
) -> None:
    """Write Parquet partitions ``shard=N`` to a new ``path``, with rows and files in slot order.

    All input columns are preserved, except that existing ``shard`` and ``slot`` are overwritten.
    """
    keyed_docs = assign_row_keys(docs)
    sharded = keyed_docs.join(
        _assign_shard_slots(keyed_docs, layout).select("key", "shard", "slot"), "key"
    )
    record = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    records = sharded.select(record.alias("row")).select("row.*")
    records.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_shard_slots(keyed_docs: DataFrame, layout: ShardLayout) -> DataFrame:
    data = text_bytes("row.text")
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(column)), _HASH_DIGITS, "0") for column in (data, "key")
    ]
    records = keyed_docs.select(
        "key",
        "row.doc_id",
        (F.length(data).cast("bigint") + layout.overhead).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.concat(*hex_hashes).alias("order"),
    )
    records = stored(records)
    sharded = records.withColumn(
        "shard", _splitter_rank(_compute_boundaries(records, layout))
    )
    return with_row_number(sharded, ["shard"], ["order"], "slot").withColumn(
        "slot", F.col("slot") - 1
    )


def _compute_boundaries(records: DataFrame, layout: ShardLayout) -> list[str]:
    """Return the lowest sort key of each shard after the first."""
    stats = records.agg(
        F.min("order"), F.max("order"), F.sum("size"), F.max("size")
    ).first()
    *_, total_bytes, max_record_bytes = stats
    if total_bytes is None:
        return []
    quantiles = [
        total_bytes * shard / layout.shards for shard in range(1, layout.shards)
    ]
    tolerance_bytes = layout.tolerance * total_bytes / layout.shards
    ranges = [_KeyRange(*stats[:3])]
    for attempt in count():
        offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        range_indices = [bisect_right(offsets, quantile) - 1 for quantile in quantiles]
        rates = [0.0] * len(ranges)
        for idx in range_indices:
            key_range = ranges[idx]
            if key_range.size > (
                max(tolerance_bytes, max_record_bytes)
                if _has_single_text_hash(key_range)
                else tolerance_bytes
            ):
                rates[idx] += layout.samples / key_range.size
        if not any(rates):
            break
        ranges = _compute_range_stats(
            records, _sample_splitters(records, ranges, rates, attempt)
        )
    lower_bounds = [*(key_range.lowest for key_range in ranges), "~"]
    return [
        lower_bounds[idx + (2 * quantile > offsets[idx] + offsets[idx + 1])]
        for idx, quantile in zip(range_indices, quantiles)
    ]


def _has_single_text_hash(key_range: _KeyRange) -> bool:
    return key_range.lowest[:_HASH_DIGITS] == key_range.highest[:_HASH_DIGITS]


def _sample_splitters(
    records: DataFrame, ranges: list[_KeyRange], rates: list[float], seed: int
) -> list[str]:
    """Return the range lower bounds plus new splitters sampled at each range's per-byte rate.

    A sampled record adds splitters before and after all duplicates of its text. Duplicates are
    split apart only when they form an oversized range on their own.
    """
    lower_bounds = [key_range.lowest for key_range in ranges]
    with_range = records.withColumn("range", _splitter_rank(lower_bounds) - 1)
    probability = F.col("size") * array_literal(rates, "double")[F.col("range")]
    sampled = with_range.filter(uniform("order", F.lit(seed)) < probability).select(
        "range", "order"
    )
    splitters = set(lower_bounds)
    for idx, sort_key in sampled.collect():
        text_hash = sort_key[:_HASH_DIGITS]
        splitters.update(
            [sort_key]
            if _has_single_text_hash(ranges[idx])
            else [text_hash, f"{text_hash}~"]
        )
    return sorted(splitters)


def _compute_range_stats(records: DataFrame, splitters: list[str]) -> list[_KeyRange]:
    """Return the bounds and byte size of each non-empty range between splitters, in key order."""
    by_range = records.withColumn("range", _splitter_rank(splitters)).groupBy("range")
    stats = by_range.agg(F.min("order"), F.max("order"), F.sum("size")).drop("range")
    return sorted(_KeyRange(*row) for row in stats.collect())


def _splitter_rank(splitters: list[str]) -> Column:
    """Count the sorted ``splitters`` at or below a record's sort key using binary search."""
    splitter_array = array_literal(splitters, "string")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, rank + step - 1) <= F.col("order"), rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)
