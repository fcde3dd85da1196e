"""Data-quality profiles of the raw and typed archive.

Each profile is one scan with many aggregate expressions (Spark evaluates
them together with partial aggregation), never one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.text import NUMBER_PATTERN, clean_text
from matchday.operators.cleaning import ALLOWED_POSITIONS, POSITION_RECODES, numeric_source_columns

# Seasons of the archive, in order, and the gameweek count each should reach.
ARCHIVE_SEASONS = ("2019-20", "2020-21", "2021-22", "2022-23", "2023-24", "2024-25", "2025-26")
DEFAULT_GAMEWEEKS = 38
EXPECTED_GAMEWEEKS = {"2019-20": 47}
MINUTES_FLOOR = 500_000


def expected_gameweeks(season_col):
    """Expected number of gameweeks of a season (47 in 2019-20, else 38)."""
    c = F.col(season_col) if isinstance(season_col, str) else season_col
    expr = F.lit(DEFAULT_GAMEWEEKS)
    for s, n in EXPECTED_GAMEWEEKS.items():
        expr = F.when(c == s, F.lit(n)).otherwise(expr)
    return expr


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Per season and overall: raw rows, rows kept by label cleaning, AM rows removed."""
    pos = clean_text("position")
    for src, dst in POSITION_RECODES.items():
        pos = F.when(pos == src, F.lit(dst)).otherwise(pos)
    kept = pos.isNull() | F.coalesce(pos.isin(*ALLOWED_POSITIONS), F.lit(False))
    return (
        raw.rollup("season")
        .agg(
            F.count(F.lit(1)).alias("rows_raw"),
            F.count_if(kept).alias("rows_clean"),
            F.count_if(F.coalesce(pos == "AM", F.lit(False))).alias("am_removed"),
            F.grouping("season").alias("_g"),
        )
        .select("season", "rows_raw", "rows_clean", "am_removed")
    )


def invalid_labels(raw: DataFrame, col: str = "position", allowed=ALLOWED_POSITIONS) -> DataFrame:
    """Per season, rows whose label is null or not allowed, before any recoding."""
    c = clean_text(col)
    bad = c.isNull() | ~F.coalesce(c.isin(*allowed), F.lit(False))
    return raw.filter(bad).groupBy("season", c.alias(col)).agg(F.count(F.lit(1)).alias("n"))


def column_coverage(raw: DataFrame, by: str = "season") -> DataFrame:
    """Non-null share of every column per season, long form (column, season, share).

    Missing tokens count as null.  Computed as one aggregate per season and
    then unpivoted, so the scan is shared by all columns.
    """
    cols = [c for c in raw.columns if c != by]
    wide = raw.groupBy(by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(clean_text(F.col(f"`{c}`"))).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    long = wide.unpivot(
        [by, "_rows"], [F.col(f"n_{i}").alias(c) for i, c in enumerate(cols)], "column", "nonnull"
    )
    return long.select(
        F.col("column"), F.col(by).alias("season"),
        (F.col("nonnull") / F.col("_rows")).alias("share"),
    )


def presence_patterns(coverage: DataFrame, seasons=ARCHIVE_SEASONS) -> DataFrame:
    """One character per season: ``min(9, floor(10 * share))``, ``-`` if not measured."""
    digit = F.least(F.lit(9), F.floor(F.col("share") * 10)).cast("int").cast("string")
    chars = coverage.groupBy("column").agg(
        F.map_from_entries(F.collect_list(F.struct("season", digit.alias("d")))).alias("_m")
    )
    pattern = F.concat(*[F.coalesce(F.col("_m")[s], F.lit("-")) for s in seasons])
    return chars.select("column", pattern.alias("pattern"))


def coercion_loss(raw: DataFrame, cols=None) -> DataFrame:
    """Per numeric column: non-empty cells, cells that parse, and the difference.

    Only columns with ``lost > 0`` are returned.
    """
    cols = [c for c in (cols or numeric_source_columns()) if c in raw.columns]
    aggs = []
    for i, c in enumerate(cols):
        t = clean_text(F.col(f"`{c}`"))
        aggs += [F.count(t).alias(f"ne_{i}"), F.count_if(t.rlike(NUMBER_PATTERN)).alias(f"ok_{i}")]
    wide = raw.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"ne_{i}").alias("non_empty"), F.col(f"ok_{i}").alias("parsed"))
        for i, c in enumerate(cols)
    ]))
    return (
        wide.select(stacked)
        .withColumn("lost", F.col("non_empty") - F.col("parsed"))
        .filter("lost > 0")
    )


def _season_shape(typed: DataFrame) -> DataFrame:
    out = typed.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("element")).alias("players"),
        F.count_distinct(F.struct("gw")).alias("n_gw"),
        F.max("gw").alias("max_gw"),
        F.try_divide(F.count_if(F.col("minutes") == 0), F.count("minutes").cast("double")).alias("zero_min_share"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count_if(F.col("kickoff_time").isNull()).alias("null_kickoffs"),
        F.count_if(F.col("gw").isNull()).alias("null_gws"),
    )
    return out.withColumn(
        "gw_ok", F.coalesce(F.col("max_gw") == expected_gameweeks("season"), F.lit(False))
    )


SEASON_PROFILE_COLUMNS = (
    "season", "rows", "players", "n_gw", "max_gw", "zero_min_share",
    "total_minutes", "max_minutes", "null_kickoffs", "gw_ok",
)


def season_profile(typed: DataFrame) -> DataFrame:
    """Per season shape of the typed panel against its expected gameweek count.

    ``players`` and ``n_gw`` count null as one value, as a distinct count of a
    struct does.
    """
    return _season_shape(typed).select(*SEASON_PROFILE_COLUMNS)


def hard_checks(typed: DataFrame, min_total: int = MINUTES_FLOOR) -> DataFrame:
    """One-row verdict: gameweek counts, minutes floor, max minutes, null kickoffs and gameweeks.

    Rolled up from the per-season shape, so the typed rows are scanned once.
    """
    return _season_shape(typed).agg(
        F.coalesce(F.bool_and("gw_ok"), F.lit(True)).alias("all_gw_ok"),
        F.coalesce(F.bool_or(F.col("total_minutes") < min_total), F.lit(False)).alias("any_season_below_floor"),
        F.max("max_minutes").alias("max_minutes"),
        F.coalesce(F.sum("null_kickoffs"), F.lit(0)).cast("bigint").alias("null_kickoffs"),
        F.coalesce(F.sum("null_gws"), F.lit(0)).cast("bigint").alias("null_gws"),
    )


def missing_gameweeks(typed: DataFrame) -> DataFrame:
    """Expected gameweeks of each season that have no rows."""
    seen = typed.groupBy("season").agg(F.collect_set("gw").alias("_seen"))
    expected = F.sequence(F.lit(1), expected_gameweeks("season"))
    return seen.select("season", F.explode(F.array_except(expected, "_seen")).alias("gw"))
