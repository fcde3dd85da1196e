"""The snapshot log as a table that only grows.

Newly landed captures are appended to a folder partitioned by capture date;
files already there are never rewritten.  A ledger beside the rows notes which
capture files have landed and in which week, so a file that lands again is
recognised however late, also one that lists no player.  An append reads only
the partitions of the dates it touches.

Rows are appended before the ledger.  A run that stops in between, or a week
that is run again, finds its rows in the log and adds none of them twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.seasons import utc_date
from matchday.operators.snapshots import flatten_snapshots
from matchday.runtime import rows_read_singly
from matchday.sources import export

DATE = "snapshot_date"
LEDGER = "file_name string, week date"


def landing_week(landed_at: str = "landed_at") -> F.Column:
    """Monday of the week in which a capture landed, in UTC."""
    return F.trunc(utc_date(landed_at), "week")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that may not have been written yet."""
    return spark.read.schema(schema).parquet(path) if export.exists(spark, path) else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The log in ``folder``; with the rows' schema also if it has none yet, and with columns in that order."""
    if schema is None:
        return export.read_stage(spark, f"{folder}/rows")
    return _read(spark, f"{folder}/rows", schema).select(*schema.names)


def _add_rows(captures: DataFrame, rows_dir: str) -> None:
    """Append the players of ``captures`` that the log lacks, reading only the partitions of their dates."""
    rows = flatten_snapshots(captures)
    dates = [r[0] for r in captures.select(utc_date("snapshot_time")).distinct().collect()]
    if export.exists(captures.sparkSession, rows_dir):
        here = _read(captures.sparkSession, rows_dir, rows.schema).filter(F.col(DATE).isin(dates)).select("snapshot_time", "element")
        same = rows["snapshot_time"].eqNullSafe(here["snapshot_time"]) & rows["element"].eqNullSafe(here["element"])
        rows = rows.join(here, same, "left_anti")
    if dates:
        with rows_read_singly(captures.sparkSession):
            rows.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(rows_dir)


def append_new(payloads: DataFrame, folder: str) -> bool:
    """Append all capture files that the log in ``folder`` doesn't know yet, in one go.

    Only their payloads are flattened.  Nothing is appended, and the result is
    false, if a file that the log holds is missing from ``payloads``: the log
    then belongs to other captures.
    """
    spark = payloads.sparkSession
    rows_dir, ledger_dir = f"{folder.rstrip('/')}/rows", f"{folder.rstrip('/')}/files"
    known = _read(spark, ledger_dir, LEDGER).select("file_name").distinct()
    if not known.join(payloads, "file_name", "left_anti").isEmpty():
        return False
    new = payloads.join(F.broadcast(known), "file_name", "left_anti")
    files = new.groupBy("file_name").agg(F.min(landing_week()).alias("week"))
    _add_rows(new, rows_dir)
    files.coalesce(1).write.mode("append").parquet(ledger_dir)
    return True


def append_week(payloads: DataFrame, folder: str, week: dt.date) -> dict:
    """Append the captures that landed in the week of Monday ``week`` and no earlier one.

    Weeks are taken oldest first.  Returns ``week``, ``files_landed``,
    ``files_new`` (no earlier week has them), ``rows_added`` and ``log_rows``.
    """
    spark = payloads.sparkSession
    rows_dir, ledger_dir = f"{folder.rstrip('/')}/rows", f"{folder.rstrip('/')}/files"
    # The plain range, a day wider than any time zone needs, lets the scan skip other weeks.
    near = F.col("landed_at").between(week - dt.timedelta(days=1), week + dt.timedelta(days=8))
    landed = payloads.filter(near & (landing_week() == F.lit(week)))
    ledger = _read(spark, ledger_dir, LEDGER)
    files = landed.select("file_name").distinct().join(ledger.groupBy("file_name").agg(F.min("week").alias("first_week")), "file_name", "left")
    is_new = F.coalesce(F.col("first_week") >= F.lit(week), F.lit(True))
    new = files.filter(is_new)
    captures = landed.join(F.broadcast(new), "file_name", "left_semi")
    schema = flatten_snapshots(captures).schema
    before = _read(spark, rows_dir, schema).count()
    _add_rows(captures, rows_dir)
    counts = files.agg(F.count("*").alias("landed"), F.count_if(is_new).alias("new")).first()
    unknown = files.filter("first_week IS NULL").select("file_name", F.lit(week).alias("week"))
    unknown.coalesce(1).write.mode("append").parquet(ledger_dir)
    after = _read(spark, rows_dir, schema).count()
    return {"week": week, "files_landed": counts["landed"], "files_new": counts["new"], "rows_added": after - before, "log_rows": after}


def append_all_weeks(payloads: DataFrame, folder: str) -> DataFrame:
    """Append every week with a landing, oldest first; one row of counts for each week."""
    spark = payloads.sparkSession
    weeks = sorted(r[0] for r in payloads.select(landing_week()).distinct().collect())
    done = [append_week(payloads, folder, week) for week in weeks]
    return spark.createDataFrame([tuple(d.values()) for d in done],
                                 "week date, files_landed long, files_new long, rows_added long, log_rows long")
