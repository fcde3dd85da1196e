"""What the availability feed said about each player over time, kept up to date day by day.

A row holds one state of a player and how long it lasted.  Each arrival day
writes a table of its own, named by the day, so the history as it was known on
any day can still be read, and a run that stops half-way leaves the last
finished day in place.

A day's arrivals are merged into the runs of the day before.  Captures mostly
arrive in order and lengthen or end a player's last run.  A late one may fall
inside a run and split it, so a row remembers its capture times: at most two a
day for one season.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions.seasons import utc_date
from matchday.operators.snapshots import flatten_snapshots
from matchday.sources import export

PLAYER = ["season", "element"]
STATE = ["status", "chance_of_playing_next_round", "news", "team_id"]
ARRIVED = "arrived"
DAY_PREFIX = "until="
HISTORY_COLUMNS = ("season", "element", "valid_from", "valid_to", "captures", *STATE)


def arrivals(payloads: DataFrame) -> DataFrame:
    """Each player's state in every capture, with the UTC day on which its file first landed."""
    log = flatten_snapshots(payloads, keep=("landed_at",))
    return log.select(*PLAYER, "snapshot_time", *STATE, utc_date("landed_at").alias(ARRIVED))


def merge(history: DataFrame | None, landed: DataFrame) -> DataFrame:
    """``history`` brought up to date with newly landed states, whatever their capture times.

    Unbroken runs of a player's captures with one state become one row;
    nulls equal nulls, and captures that don't list the player don't count.
    ``valid_to`` is the player's next capture after the run.
    """
    time = F.col("snapshot_time")
    rows = landed.select(*PLAYER, *STATE, F.array(time).alias("times"), time.alias("new"))
    if history is not None:
        rows = rows.unionByName(history.select(*PLAYER, *STATE, "times"), allowMissingColumns=True)
    player = Window.partitionBy(*PLAYER)
    # Only runs that a new capture may fall into are taken apart.
    cut = (F.min("new").over(player) <= F.element_at("times", -1)) & (F.max("new").over(player) >= F.element_at("times", 1))
    parts = F.when(cut, F.transform("times", lambda t: F.array(t))).otherwise(F.array("times"))
    pieces = rows.withColumn("parts", parts).select(*PLAYER, *STATE, F.explode("parts").alias("times"))

    in_order = player.orderBy(F.element_at("times", 1), *STATE)
    state = F.struct(*STATE)
    changed = (~state.eqNullSafe(F.lag(state).over(in_order))).cast("int")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (pieces.withColumn("changed", changed).withColumn("run", F.sum("changed").over(so_far))
            .groupBy(*PLAYER, "run", *STATE).agg(F.flatten(F.sort_array(F.collect_list("times"))).alias("times"))
            .withColumn("valid_from", F.element_at("times", 1)))
    return runs.select(*PLAYER, "valid_from", F.lead("valid_from").over(player.orderBy("run")).alias("valid_to"),
                       F.size("times").cast("bigint").alias("captures"), *STATE, "times")


def days_held(spark: SparkSession, folder: str) -> list[dt.date]:
    """Arrival days with a finished history table, oldest first."""
    names = [n for n in export.folder_names(spark, folder) if n.startswith(DAY_PREFIX) and export.is_complete(spark, f"{folder}/{n}")]
    return sorted(dt.date.fromisoformat(n.removeprefix(DAY_PREFIX)) for n in names)


def add_day(landed: DataFrame, folder: str, day: dt.date) -> bool:
    """Bring the history in ``folder`` up to date with the states that arrived on ``day``; false if it already is.

    Days are added once they are over, oldest first; one that is older than
    the newest day held, but was never added, is refused.
    """
    spark, folder = landed.sparkSession, folder.rstrip("/")
    held = days_held(spark, folder)
    if day in held:
        return False
    if held and day < held[-1]:
        raise ValueError(f"{day} arrived before {held[-1]}, which the history already covers")
    before = export.read_stage(spark, f"{folder}/{DAY_PREFIX}{held[-1]}") if held else None
    rows = merge(before, landed.filter(F.col(ARRIVED) == F.lit(day)))
    export.write_stage(rows, f"{folder}/{DAY_PREFIX}{day}", partition_by=())
    return True


def add_all_days(landed: DataFrame, folder: str) -> None:
    """Add every arrival day that the history doesn't cover yet, oldest first."""
    for (day,) in landed.select(ARRIVED).distinct().orderBy(ARRIVED).collect():
        add_day(landed, folder, day)


def read_history(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The history as known at the end of arrival day ``day`` (the newest one by default)."""
    known = [d for d in days_held(spark, folder.rstrip("/")) if day is None or d <= day]
    if not known:
        raise ValueError(f"no history in {folder} up to {day or 'any day'}")
    return export.read_stage(spark, f"{folder.rstrip('/')}/{DAY_PREFIX}{known[-1]}").select(*HISTORY_COLUMNS)
