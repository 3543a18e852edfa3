"""Write tiny files that Spark plans as if they were large, and count the resulting tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from offerlens.sources.schemas import Table
from tests.tables import arrow_table

NUM_FILES = 30
# With an 8 MB open cost, a 16 MB split holds two files and a default-sized split holds sixteen.
HIGH_OPEN_COST_CONF = {
    "spark.sql.files.openCostInBytes": "8m",
    "spark.sql.files.minPartitionNum": "1",
}
SMALL_SPLITS = NUM_FILES // 2


def write_files(folder: Path, table: Table, rows: list[dict]) -> str:
    """Write a table under ``folder``, distributing rows round-robin across ``NUM_FILES`` files."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True)
    for i in range(NUM_FILES):
        pq.write_table(
            arrow_table(table, rows[i::NUM_FILES]), table_dir / f"{i}.parquet"
        )
    return str(table_dir)


def task_counts(spark: SparkSession, group_id: str) -> set[int]:
    """Return the distinct per-stage task counts for a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return {stage.numTasks for stage in stages if stage}


@contextmanager
def counting_tasks(spark: SparkSession) -> Iterator[set[int]]:
    """Yield a set that is populated with the block's :func:`task_counts` on exit."""
    group_id, counts = uuid4().hex, set()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield counts
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    counts.update(task_counts(spark, group_id))
