"""Test that column expansion in Python uses bounded chunks, regardless of Spark's batch size."""

import pyarrow as pa

from offerlens.operators.batches import expand_column


def test_chunks_large_batches_and_keeps_oversized_rows_intact(spark):
    def measure_chunk(bodies):
        chunk_stats = dict(part_rows=len(bodies), part_bytes=bodies.nbytes)
        return [
            chunk_stats | dict(found=body and len(body)) for body in bodies.to_pylist()
        ]

    sizes_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id", "int(CASE id WHEN 7 THEN 5e6 WHEN 8 THEN NULL ELSE 1e4 + id END) AS size"
    )
    added_schema = pa.schema(
        [(name, pa.int64()) for name in ("found", "part_rows", "part_bytes")]
    )
    bodies_df = sizes_df.selectExpr("*", "repeat('x', size) AS body")
    rows = expand_column(bodies_df, "body", measure_chunk, added_schema).collect()
    assert [(row.id, row.size, row.found) for row in rows] == [
        (row.id, row.size, row.size) for row in sizes_df.collect()
    ]
    assert all(row.part_bytes <= 2 << 20 or row.part_rows == 1 for row in rows)
