"""Grain repair and the per-player time order of the fixture panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PANEL_KEY = ("season", "element", "fixture")
PLAYER = ("season", "element")
RESTART_DAYS = 30.0
MICROS_PER_DAY = 86_400_000_000.0

# Counts summed over a player-gameweek, and values taken from its first fixture.
ROLLUP_SUMS = (
    "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded",
    "own_goals", "penalties_saved", "penalties_missed", "yellow_cards",
    "red_cards", "saves", "bonus", "bps", "total_points", "starts",
)
ROLLUP_FIRSTS = ("value", "selected", "transfers_balance", "team", "position", "xP")


def dedup_latest(df: DataFrame, keys=PANEL_KEY, ts: str = "kickoff_time", tie: str | None = None) -> DataFrame:
    """One row per key, keeping the latest ``ts`` (nulls last).

    Postponed fixtures leave a placeholder at the original, earlier kickoff, so
    the latest row is the one that was played.  Ties go to more minutes, then
    the later gameweek, then the ``tie`` column (a row hash), so exact repeats
    collapse and the choice never depends on input order.  Null key parts
    form their own group.  Spark plans ``row_number() == 1`` as a
    per-partition group limit before the window, so only candidate rows are
    sorted.
    """
    order = [F.col(ts).desc_nulls_last()]
    if "minutes" in df.columns:
        order.append(F.col("minutes").desc_nulls_last())
    if "gw" in df.columns:
        order.append(F.col("gw").desc_nulls_last())
    if tie is not None:
        order.append(F.col(tie))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def player_order(ts: str = "kickoff_time", tie: str = "fixture"):
    """Chronological order of a player's rows: kickoff, then fixture, then element; nulls last.

    One id can cover two elements in seasons without position and club.
    """
    return [F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last(), F.col("element").asc_nulls_last()]


def sequence_features(df: DataFrame, keys=PLAYER, ts: str = "kickoff_time",
                      restart_days: float = RESTART_DAYS) -> DataFrame:
    """Add ``match_index``, ``days_since_prev`` and ``is_restart`` per player.

    ``days_since_prev`` is fractional days since the previous row;
    ``is_restart`` flags gaps over ``restart_days`` and is false on the first
    row (and wherever the gap is unknown).
    """
    w = Window.partitionBy(*keys).orderBy(*player_order(ts))
    gap = (F.unix_micros(F.col(ts)) - F.unix_micros(F.lag(ts).over(w))) / F.lit(MICROS_PER_DAY)
    return (
        df.withColumn("match_index", F.row_number().over(w))
        .withColumn("days_since_prev", gap)
        .withColumn("is_restart", F.coalesce(F.col("days_since_prev") > restart_days, F.lit(False)))
    )


def fixture_panel(typed: DataFrame, tie: str | None = None) -> DataFrame:
    """Typed archive to the fixture panel: grain repair, then sequence features.

    Rows are hash-partitioned once by (season, element): that clustering
    satisfies both the de-duplication window (season, element, fixture) and
    the per-player sequence window, so the panel costs a single shuffle.
    """
    clustered = typed.repartition(*PLAYER)
    out = sequence_features(dedup_latest(clustered, tie=tie))
    return out.drop(tie) if tie is not None else out


def rescheduled_fixtures(typed: DataFrame) -> DataFrame:
    """Fixtures listed under two or more gameweeks, before de-duplication."""
    return (
        typed.groupBy("season", "fixture")
        .agg(
            F.array_sort(F.collect_set("gw")).alias("_gws"),
            F.min("kickoff_time").alias("first_kickoff"),
            F.max("kickoff_time").alias("last_kickoff"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.size("_gws") >= 2)
        .select(
            "season", "fixture",
            F.size("_gws").cast("int").alias("n_gws"),
            F.array_join(F.transform("_gws", lambda g: g.cast("string")), "/").alias("gws"),
            "first_kickoff", "last_kickoff",
            ((F.unix_micros("last_kickoff") - F.unix_micros("first_kickoff")) / F.lit(MICROS_PER_DAY)).alias("gap_days"),
            "rows",
        )
    )


def duplicate_keys(df: DataFrame, keys=PANEL_KEY) -> DataFrame:
    """Keys (without null parts) that occur on two or more rows, with their count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    )


def multi_fixture_gameweeks(panel: DataFrame) -> DataFrame:
    """Per season: player-gameweeks with 2+ fixtures, gameweeks affected, most fixtures."""
    per = panel.groupBy("season", "element", "gw").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return per.groupBy("season").agg(
        F.count(F.lit(1)).alias("player_gws"),
        F.count_distinct("gw").alias("gws_affected"),
        F.max("n").alias("max_fixtures"),
    )


def double_gameweeks(panel: DataFrame) -> DataFrame:
    """Gameweeks where some club plays two or more distinct fixtures.

    Club fixture counts are aggregated from distinct (club, fixture) pairs,
    so a large squad does not inflate the work of one group.
    """
    club_fx = (
        panel.filter(F.col("team").isNotNull() & F.col("fixture").isNotNull())
        .select("season", "gw", "team", "fixture").distinct()
        .groupBy("season", "gw", "team").agg(F.count(F.lit(1)).alias("fx"))
        .filter("fx >= 2")
        .groupBy("season", "gw")
        .agg(F.count(F.lit(1)).alias("clubs_doubled"), F.max("fx").alias("fixtures_in_gw"))
    )
    players = (
        panel.groupBy("season", "gw", "element").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        .groupBy(F.col("season").alias("_season"), F.col("gw").alias("_gw")).agg(F.count(F.lit(1)).alias("players_affected"))
    )
    # Rows without a gameweek form a gameweek of their own.
    same = (F.col("season") == F.col("_season")) & F.col("gw").eqNullSafe(F.col("_gw"))
    return (
        club_fx.join(players, same, "left")
        .select("season", "gw", "clubs_doubled", "fixtures_in_gw",
                F.coalesce("players_affected", F.lit(0)).alias("players_affected"))
    )


def blank_gameweeks(panel: DataFrame, expected_clubs: int = 20) -> DataFrame:
    """Gameweeks present in the panel with fewer than ``expected_clubs`` clubs."""
    return (
        panel.groupBy("season", "gw").agg(F.count_distinct("team").alias("clubs"))
        .filter(F.col("clubs") < expected_clubs)
    )


def mass_restarts(panel: DataFrame, min_players: int = 50) -> DataFrame:
    """Gameweeks with more than ``min_players`` restart rows."""
    return (
        panel.groupBy("season", "gw").agg(F.count_if(F.col("is_restart")).alias("restarts"))
        .filter(F.col("restarts") > min_players)
    )


def gameweek_rollup(panel: DataFrame, sums=ROLLUP_SUMS, firsts=ROLLUP_FIRSTS) -> DataFrame:
    """One row per player-gameweek: counts summed, deadline values from the first fixture.

    The first fixture is the earliest kickoff (ties: lower fixture), taken with
    ``min_by`` over a sortable struct, so the aggregate stays partial/final.
    """
    order = F.struct(
        F.col("kickoff_time").isNull().alias("k_null"), F.col("kickoff_time"),
        F.col("fixture").isNull().alias("f_null"), F.col("fixture"),
    )
    aggs = [F.count(F.lit(1)).alias("n_fixtures")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums]
    aggs += [F.min_by(F.struct(*[F.col(c) for c in firsts]), order).alias("_first")]
    aggs += [F.min("kickoff_time").alias("first_kickoff"), F.max("kickoff_time").alias("last_kickoff")]
    out = panel.groupBy("season", "element", "gw").agg(*aggs)
    return out.select(
        "season", "element", "gw", "n_fixtures", *sums,
        *[F.col(f"_first.{c}").alias(c) for c in firsts],
        "first_kickoff", "last_kickoff",
    )
