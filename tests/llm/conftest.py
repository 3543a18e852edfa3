"""Reduce shuffle partitions to speed up the many small jobs run by the corpus operators."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark_conf):
    spark_conf({"spark.sql.shuffle.partitions": "3"})
