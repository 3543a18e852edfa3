"""Test shard balance by bytes, contiguous numbering and best-effort co-location of duplicates."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from offerlens.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, generate_text


def assert_sharded(rows, layout):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert shards.keys() <= set(range(layout.shards))
    mean_size = sum(row.size for row in rows) / layout.shards
    max_deviation = max(layout.tolerance * mean_size, *(row.size for row in rows))
    for shard in range(layout.shards):
        assert abs(sum(row.size for row in shards[shard]) - mean_size) <= max_deviation
        assert sorted(row.slot for row in shards[shard]) == list(
            range(len(shards[shard]))
        )


def test_shards_stay_balanced_with_hot_key(spark):
    base_texts = [generate_text(seed, 3 + seed % 9) for seed in range(1000)]
    texts = [*base_texts, *base_texts, *[generate_text("hot", 30)] * 1000]
    docs_df = documents(spark, texts)
    layout = ShardLayout(shards=12, samples=4)
    rows = assign_shards(docs_df, layout).collect()
    assert_sharded(rows, layout)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1000]
        for doc_id in range(1000)
    )
    assert len({shard_by_doc_id[doc_id] for doc_id in range(2000, 3000)}) > 3
    assert Counter(assign_shards(docs_df.repartition(5), layout).collect()) == Counter(
        rows
    )


def test_handles_small_input_with_edge_cases_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 50_000)]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2 + [0]
    rows = assign_shards(documents(spark, texts, ids)).collect()
    assert_sharded(rows, ShardLayout())
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(raw) + 16, zlib.crc32(raw))
        for doc_id, raw in zip(ids, encoded_texts)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [generate_text(seed, 20) for seed in range(90)])
    output_dir = tmp_path / "shards"
    write_shards(docs_df, str(output_dir), ShardLayout(shards=4))
    written_df = spark.read.parquet(str(output_dir))
    assert row_multiset(written_df, "doc_id", "text", "size") == row_multiset(
        docs_df, "doc_id", "text", "size"
    )
    for shard in range(4):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
