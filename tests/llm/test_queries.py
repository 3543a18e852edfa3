"""Test the built-in queries and the pipeline on sample tables, injected cases and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offerlens.llm import queries, queries_sql
from offerlens.llm.frames import stored
from offerlens.llm.sharding import ShardLayout
from offerlens.sources.files import HadoopFileSystem
from offerlens.sources.scratch import checkpoint_root
from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, generate_text
from tests.llm.test_packing import assert_packed
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_sharding import assert_sharded
from tests.llm.test_tokens import library

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def sample(sample_dir):
    return {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in TABLES
    }


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_documents")
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, folder / f"{name}.parquet")
    return str(folder)


def column_by_doc_id(table, column):
    return dict(zip(table["doc_id"], table[column]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.quality_verdicts, queries_sql.FIXED_QUALITY_RULES),
    ],
    ids=["groups", "rules"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert row_multiset(query(spark, sample_dir), *expected.columns) == Counter(
            expected.fetchall()
        )


def test_flags_documents_containing_benchmark_items(spark, sample_dir, sample):
    items = [item.lower() for item in sample["benchmark"]["text"]]
    texts = column_by_doc_id(sample["documents"], "text").items()
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in texts
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert row_multiset(result_df, "doc_id", "contaminated") == Counter(expected)


def test_quality_prediction_accuracy_on_held_out_rows(spark, sample_dir, sample):
    quality, rows = column_by_doc_id(
        sample["labels"], "quality"
    ), queries.quality_scores(spark, sample_dir)
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        label_rows = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in label_rows]) >= 0.9


def test_language_prediction_accuracy_on_held_out_rows(spark, sample_dir, sample):
    lang = column_by_doc_id(sample["documents"], "lang")
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [row.lang_pred == lang[row.doc_id] and not row.rejected for row in rows]
        )
        > 0.98
    )


def test_repeated_bytes_match_reference(spark, tiny_dir):
    texts = column_by_doc_id(
        pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict(), "text"
    )
    encoded_texts = [text.encode() for text in texts.values()]
    result_df = queries.repeated_bytes(spark, tiny_dir)
    assert row_multiset(result_df, *result_df.columns) == Counter(
        (
            doc_id,
            len(raw),
            len(raw) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, raw, (spans, deduped) in zip(
            texts, encoded_texts, reference_remove_repeats(encoded_texts, 400)
        )
    )


def test_token_counts_match_tokenizer_library(spark, sample_dir, sample):
    texts = column_by_doc_id(sample["documents"], "text")
    encode = library(queries.COUNTING_TOKENIZER)
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    actual = row_multiset(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, count, count > 2048) for doc_id, count in counts.items()
    )


def test_packing_is_within_one_percent_of_minimum_sequence_count(
    spark, sample_dir, sample
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    docs = sample["documents"]
    num_sequences = assert_packed(rows, docs["doc_id"], docs["text"], 1024)
    assert num_sequences <= 1.01 * sum(row.length for row in rows) / 1024


def test_shards_are_balanced(spark, sample_dir, sample):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample["documents"]["doc_id"])
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_sharded(rows, ShardLayout())


@pytest.mark.parametrize(
    "query",
    [
        queries.near_copy_groups,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.repeated_bytes,
        queries.quality_verdicts,
        queries.document_languages,
        queries.token_counts,
        queries.packed_pieces,
        queries.deduplicated_texts,
        queries.document_shards,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows_dir, query):
    result_df = query(spark, no_rows_dir)
    assert result_df.collect() == [] and result_df.dtypes[0] == ("doc_id", "bigint")


@pytest.mark.parametrize(
    "query",
    [queries.near_copy_groups, queries.repeated_bytes, queries.deduplicated_texts],
)
def test_deduplication_cleans_up_intermediate_checkpoints(spark, tiny_dir, query):
    root = checkpoint_root(spark)
    before = set(HadoopFileSystem(spark, root).names(root))
    result_df = query(spark, tiny_dir)
    assert len(set(HadoopFileSystem(spark, root).names(root)) - before) == 1
    assert (
        len(result_df.collect())
        == pq.read_metadata(f"{tiny_dir}/documents.parquet").num_rows
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    item = generate_text("item", 20)
    passage = generate_text("passage", 60)
    benchmark_df = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    texts |= {
        60: f"{generate_text(60, 100)} {passage}",
        61: f"{passage} {generate_text(61, 100)}",
    }
    cases_by_stage = [
        {70: "το γρήγορο καφέ αλεπού πηδά", 71: EDGE_CASE_TEXTS[0], None: ""},
        {72: texts[0], 73: f"{texts[1]} {generate_text(73, 10)}"},
        {74: passage},
        {75: f"{generate_text(75, 50)} {item}"},
    ]
    for cases in cases_by_stage:
        texts |= cases
    docs_df = documents(
        spark, [*texts.values()], [*texts], lang=["en"] * 62 + [None] * 7
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    for (name, stage), cases in zip(corpus_pipeline.STAGES, cases_by_stage):
        filtered_df = stored(stage(spark, docs_df, str(tmp_path)))
        texts = {doc_id: text for doc_id, text in texts.items() if doc_id not in cases}
        if name == "substring_dedup":
            texts[61] = generate_text(61, 100)
        assert filtered_df.dtypes == docs_df.dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert row_multiset(filtered_df, "doc_id", "text", "n_chars") == Counter(
            expected
        )
        docs_df = filtered_df
    _, pack = corpus_pipeline.STAGES[-1]
    assert_packed(
        pack(spark, docs_df, str(tmp_path)).collect(), texts, texts.values(), 1024
    )
