"""Where jobs keep their intermediate tables.

Stage tables and stream checkpoints live under a shared folder that every
executor can reach: the session's ``spark.checkpoint.dir`` (or the checkpoint
folder set on the SparkContext).  Only a session that runs on one machine may
do without it and use its SQL warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

READ_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, never-used folder name under the shared root."""
    return f"{shared_root(spark)}/matchday/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def rows_read_singly(spark: SparkSession) -> Iterator[None]:
    """Jobs run in here hold one Parquet row at a time.

    A feed capture lists all players in one row; the thousands of rows that
    Spark reads at once by default would fill an executor's memory.
    """
    before = spark.conf.get(READ_AT_ONCE)
    spark.conf.set(READ_AT_ONCE, 1)
    try:
        yield
    finally:
        spark.conf.set(READ_AT_ONCE, before)
