"""Reading the raw season archive, always as text.

Column types drift between seasons, so nothing is inferred at read time: every
column is read as a string and cast once later (``operators.cleaning``).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the input tables in a data folder.
ARCHIVE = "gw_archive"
CUP_MATCHES = "cup_matches"
CLUB_MAP = "club_map"
NAME_ALIASES = "name_aliases"
UID_OVERRIDES = "uid_overrides"
SNAPSHOT_PAYLOADS = "snapshot_payloads"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked archive table: one string column per source column plus season."""
    raw = read_table(spark, data_dir, ARCHIVE)
    return raw.select([F.col(c).cast("string").alias(c) for c in raw.columns])


def scan_csv_raw(spark: SparkSession, path: str, season: str) -> DataFrame:
    """Read one season's headed CSV with every column as text, tagged with its season.

    Quoted values may hold commas, line breaks and doubled quotes; a backslash
    is a character like any other.  Files with line breaks inside values
    cannot be split, so one task reads a whole file: deliver a large season
    as a folder of several files.  They must share one header, and every
    record must have its number of values, else the read fails.  Spark's
    reader neither trims nor treats ``NA`` as missing; both are handled when
    the text is cast.
    """
    df = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, multiLine=True, quote='"', escape='"',
                        mode="FAILFAST")
    return df.withColumn("season", F.lit(season))


def union_drifting(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is null there."""
    if not frames:
        raise ValueError("no frames to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_season_csvs(spark: SparkSession, paths_by_season: dict[str, str]) -> DataFrame:
    """Read one CSV (or folder of CSVs) per season and stack them by name.

    Each season is scanned on its own so that files with different header
    layouts are never aligned by position.  A missing or unreadable season
    fails the read, since leaving one out would change players' ids in all
    others.
    """
    return union_drifting([scan_csv_raw(spark, path, season) for season, path in sorted(paths_by_season.items())])


def season_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Files or folders directly under ``root`` by season: ``2023-24.csv`` or ``2023-24/`` holds season 2023-24."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = [entry.getPath() for entry in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    named = {p.toString(): re.fullmatch(r"(\d{4}-\d{2})(\.csv)?", p.getName()) for p in found}
    return {name[1]: p for p, name in named.items() if name}
