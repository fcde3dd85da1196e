"""Writing stage tables and audit files, and reading them back.

Stage tables are Parquet, partitioned by season where they have one, so a
later stage (or a rerun) reads only the seasons it needs.  Audit tables are
headed CSV folders with ``NA`` for nulls, the format analysts open by hand.
A folder counts as complete only once Spark's ``_SUCCESS`` marker is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_TOKEN = "NA"
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SUCCESS_MARKER = "_SUCCESS"


def write_stage(df: DataFrame, path: str, partition_by=("season",)) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, partitioned by the columns it has."""
    parts = [c for c in partition_by if c in df.columns]
    w = df.write.mode("overwrite")
    if parts:
        w = w.partitionBy(*parts)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or folder of the store it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(hpath)] if store.exists(hpath) else []


def write_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite",
              partition_by=()) -> None:
    """Headed CSV with ``NA`` for nulls and ISO timestamps carrying their offset."""
    w = (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", NULL_TOKEN)
        .option("timestampFormat", TIMESTAMP_TEXT)
    )
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV files written by ``write_csv``; gzip and plain files alike.

    With a schema, values are typed as written; without one, every column
    is text.
    """
    r = (
        spark.read.option("header", True)
        .option("nullValue", NULL_TOKEN)
        .option("timestampFormat", TIMESTAMP_TEXT)
    )
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)
