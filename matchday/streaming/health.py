"""Health of the feed as a stream: how many players each capture lists, as soon as it has landed.

A capture may arrive in several files, late or twice, so its counts can change
after they were first given.  Each micro-batch therefore works out the captures
it touches anew and appends them under its own number; ``latest_health`` reads
the newest version of each.  Nothing written is changed, and a batch that is
repeated after a stop repeats the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.seasons import utc_date
from matchday.operators.snapshots import flatten_snapshots, snapshot_health
from matchday.runtime import rows_read_singly

DATE = "snapshot_date"
HEALTH_COLUMNS = ("snapshot_time", "landed_at", "players", "flagged", "doubtful", "with_news", "prev_players", "thin")
THIN_SHARE = 0.5


def _seen(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}")


def _note_landings(payloads: DataFrame, folder: str) -> None:
    """Keep what later batches need: each file's landings, and one short row per listed player."""
    payloads.select("file_name", "landed_at", "snapshot_time").distinct().write.mode("append").parquet(f"{folder}/landings")
    rows = flatten_snapshots(payloads, dedupe=False, keep=("file_name", "landed_at"))
    content = [c for c in rows.columns if c not in ("file_name", "landed_at")]
    rows.select("file_name", "landed_at", "snapshot_time", DATE, F.xxhash64(*content).alias("content"), "status",
                "chance_of_playing_next_round", "news").write.mode("append").partitionBy(DATE).parquet(f"{folder}/players")


def _health_of(spark: SparkSession, folder: str, times: list) -> DataFrame:
    """Health of the captures taken at ``times``, from everything landed so far.

    Captures are few, two a day, and compared with each other by time; rows
    of players are read only for the dates needed.
    """
    files = _seen(spark, folder, "landings").groupBy("file_name").agg(
        F.min(F.struct("landed_at", "snapshot_time")).alias("first")).select("file_name", "first.*")
    captures = files.filter(F.col("snapshot_time").isin(times)).groupBy("snapshot_time").agg(F.max("landed_at").alias("landed_at"))
    before = files.select(F.col("snapshot_time").alias("prev_time"), F.col("landed_at").alias("prev_landed"))
    captures = (captures.join(before, (F.col("prev_time") < F.col("snapshot_time")) & (F.col("prev_landed") < F.col("landed_at")), "left")
                .groupBy("snapshot_time", "landed_at").agg(F.max("prev_time").alias("prev_time")))
    captures = spark.createDataFrame(captures.collect(), captures.schema)
    dates = [r[0] for r in captures.select(F.explode(F.array(utc_date("snapshot_time"), utc_date("prev_time")))).distinct().collect()]
    rows = _seen(spark, folder, "players").filter(F.col(DATE).isin([d for d in dates if d])).join(files.drop("snapshot_time"), ["file_name", "landed_at"], "left_semi")

    own = snapshot_health(rows.dropDuplicates(["snapshot_time", "content"]))
    listed = rows.select(F.col("snapshot_time").alias("prev_time"), F.col("landed_at").alias("prev_landed"), "content")
    previous = (captures.join(listed, "prev_time").filter(F.col("prev_landed") < F.col("landed_at"))
                .groupBy("snapshot_time").agg(F.count_distinct("content").alias("prev_players")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("players", "flagged", "doubtful", "with_news")]
    prev = F.when(F.col("prev_time").isNotNull(), F.coalesce("prev_players", F.lit(0)))
    return (captures.join(own, "snapshot_time", "left").join(previous, "snapshot_time", "left")
            .select("snapshot_time", "landed_at", *counts, prev.alias("prev_players"))
            .withColumn("thin", F.coalesce(F.col("players") < F.col("prev_players") * THIN_SHARE, F.lit(False))))


def run_snapshot_health(payloads: DataFrame, folder: str, checkpoint_dir: str) -> None:
    """Process all payload rows of the stream that have landed, then stop.

    ``payloads`` comes from ``feed.read_landed``.  Each file counts once, at
    its first landing.  A capture is ``thin`` if it lists less than half as
    many players as the newest one taken before it that had landed by then.
    """
    def batch(rows: DataFrame, number: int) -> None:
        spark = rows.sparkSession
        times = [r[0] for r in rows.select("snapshot_time").distinct().collect()]
        if times:
            _note_landings(rows, folder)
            _health_of(spark, folder, times).withColumn("batch", F.lit(number)).coalesce(1).write.mode("append").parquet(f"{folder}/health")
    with rows_read_singly(payloads.sparkSession):
        query = payloads.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        query.awaitTermination()


def latest_health(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture, as of the last batch that touched it."""
    health = _seen(spark, folder, "health")
    newest = health.groupBy("snapshot_time").agg(F.max_by(F.struct(*[c for c in HEALTH_COLUMNS[1:]]), "batch").alias("row"))
    return newest.select("snapshot_time", "row.*")
