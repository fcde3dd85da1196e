"""Label repair and typing of the raw text archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.text import (
    clean_text,
    parse_bool,
    parse_double,
    parse_int,
    parse_utc_timestamp,
)

# Positions a player row may carry; null is kept as well (seasons without it).
ALLOWED_POSITIONS = ("GK", "DEF", "MID", "FWD")
# Spellings rewritten before filtering.
POSITION_RECODES = {"GKP": "GK"}

# Typed archive layout: text columns, then integers, doubles, derived price,
# booleans and timestamps.  ``GW`` is renamed ``gw``.
STRING_COLUMNS = (
    "season", "name", "team", "position", "modified",
    "mng_clean_sheets", "mng_draw", "mng_goals_scored", "mng_loss",
    "mng_underdog_draw", "mng_underdog_win", "mng_win",
)
INT_COLUMNS = (
    "gw", "round", "element", "fixture", "opponent_team", "minutes",
    "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves",
    "bonus", "bps", "total_points", "value", "selected", "transfers_in",
    "transfers_out", "transfers_balance", "team_h_score", "team_a_score",
    "starts", "tackles", "recoveries", "clearances_blocks_interceptions",
    "defensive_contribution",
)
DOUBLE_COLUMNS = (
    "influence", "creativity", "threat", "ict_index", "xP", "expected_goals",
    "expected_assists", "expected_goal_involvements", "expected_goals_conceded",
)
BOOL_COLUMNS = ("was_home",)
TIMESTAMP_COLUMNS = ("kickoff_time",)
RENAMES = {"GW": "gw"}
SOURCE_NAME = {v: k for k, v in RENAMES.items()}


def source_column(name: str) -> str:
    """Raw archive column holding a typed column."""
    return SOURCE_NAME.get(name, name)


def numeric_source_columns() -> list[str]:
    """Raw columns that are cast to integer or double."""
    return [source_column(c) for c in INT_COLUMNS + DOUBLE_COLUMNS]


def recode_labels(df: DataFrame, col: str, mapping: dict[str, str] = POSITION_RECODES) -> DataFrame:
    """Rewrite variant labels (after trimming); other values and nulls pass through."""
    c = clean_text(col)
    expr = c
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)).otherwise(expr)
    return df.withColumn(col, expr)


def filter_labels(df: DataFrame, col: str, allowed=ALLOWED_POSITIONS, keep_null: bool = True) -> DataFrame:
    """Keep rows whose label is allowed, and null labels when ``keep_null``."""
    c = clean_text(col)
    ok = F.coalesce(c.isin(*allowed), F.lit(False))
    return df.filter(ok | c.isNull() if keep_null else ok)


# Hidden column carrying a hash of the raw row, used only to break ties
# deterministically; reports drop it.
ROW_HASH = "_row_hash"


def with_row_hash(raw: DataFrame) -> DataFrame:
    """Add ``ROW_HASH``: a hash of every raw text cell of the row."""
    return raw.withColumn(ROW_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns]))


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast every known column that exists; absent ones become typed nulls.

    Two projections: the first trims each source column and nulls missing
    tokens once, the second parses the cleaned text.  Keeping them apart
    lets every parser refer to a cleaned column instead of repeating the
    cleaning expression.  Failures become null (see ``functions.text``).
    ``price`` is ``value / 10``.  A ``ROW_HASH`` column, if present, is
    carried along.
    """
    present = set(df.columns)
    sources = list(dict.fromkeys(
        source_column(c) for c in STRING_COLUMNS + INT_COLUMNS + DOUBLE_COLUMNS + BOOL_COLUMNS + TIMESTAMP_COLUMNS
    ))
    extra = [ROW_HASH] if ROW_HASH in present else []
    cleaned = df.select(
        *[(clean_text(F.col(f"`{s}`")) if s in present else F.lit(None).cast("string")).alias(s) for s in sources],
        *extra,
    )

    def src(name):
        return F.col(f"`{source_column(name)}`")

    value = parse_int(src("value"), cleaned=True)
    return cleaned.select(
        *[src(c).alias(c) for c in STRING_COLUMNS],
        *[(value if c == "value" else parse_int(src(c), cleaned=True)).alias(c) for c in INT_COLUMNS],
        *[parse_double(src(c), cleaned=True).alias(c) for c in DOUBLE_COLUMNS],
        (value / F.lit(10.0)).alias("price"),
        *[parse_bool(src(c), cleaned=True).alias(c) for c in BOOL_COLUMNS],
        *[parse_utc_timestamp(src(c), cleaned=True).alias(c) for c in TIMESTAMP_COLUMNS],
        *extra,
    )


def archive_ingest(raw: DataFrame) -> DataFrame:
    """Raw text archive to the typed panel: recode and filter positions, then cast."""
    if "position" not in raw.columns:  # the earliest seasons have none
        raw = raw.withColumn("position", F.lit(None).cast("string"))
    return coerce_types(filter_labels(recode_labels(raw, "position"), "position"))
