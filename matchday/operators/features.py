"""Targets, point-in-time features and the modelling table.

Every feature of a row looks only at the player's earlier rows: windows are
ordered by kickoff then fixture and end one row before the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.grain import player_order
from matchday.operators.leakage import DEAD_COLUMNS, classify_columns

START_MINUTES = 60
BROKEN_LABEL_LIMIT = 20
FIVE_SUBS_FROM = "2022-23"
COVID_SEASONS = ("2019-20", "2020-21")
UID = ("season", "player_uid")
ROLLING_ROWS = 5
PROB_CLIP = (0.01, 0.99)
HEAVY_ROTATION = 4


def _player_window(keys=UID) -> Window:
    return Window.partitionBy(*keys).orderBy(*player_order())


def started_60(minutes: str = "minutes") -> F.Column:
    return F.col(minutes) >= START_MINUTES


def lag_features(panel: DataFrame, keys=UID) -> DataFrame:
    """Previous-fixture ``xP_lag1``, ``minutes_prev`` and ``started_prev``; reset each season.

    In a double gameweek the second fixture lags to the first.
    """
    w = _player_window(keys)
    prev_min = F.lag("minutes").over(w)
    return panel.select(
        "*",
        F.lag("xP").over(w).alias("xP_lag1"),
        (prev_min >= START_MINUTES).alias("started_prev"),
        prev_min.alias("minutes_prev"),
    )


def gameweek_reliability(panel: DataFrame, max_broken: int = BROKEN_LABEL_LIMIT) -> DataFrame:
    """Per (season, gw) with ``starts``: rows with ``starts`` 0 after 60+ minutes, and ``ok``."""
    return (
        panel.filter(F.col("starts").isNotNull())
        .groupBy("season", "gw")
        .agg(F.count_if((F.col("starts") == 0) & (F.col("minutes") >= START_MINUTES)).alias("broken"))
        .withColumn("ok", F.col("broken") < max_broken)
    )


def label_reliability(gw_flags: DataFrame) -> DataFrame:
    """Per season: gameweeks with labels, broken gameweeks, worst broken count."""
    return gw_flags.groupBy("season").agg(
        F.count(F.lit(1)).alias("gws"),
        F.count_if(~F.col("ok")).alias("broken_gws"),
        F.max("broken").cast("bigint").alias("worst"),
    )


def appearance(minutes: str = "minutes") -> F.Column:
    m = F.col(minutes)
    return F.when(m == 0, F.lit("unused")).when(m < START_MINUTES, F.lit("cameo")).when(m.isNotNull(), F.lit("start"))


def appearance_targets(panel: DataFrame, gw_flags: DataFrame) -> DataFrame:
    """Targets and regime flags for every panel row.

    ``starts_ok`` comes from the per-gameweek reliability flags (a small table,
    joined on (season, gw), rows without a gameweek being a group of their
    own); ``started_api`` is only trusted where it holds.
    """
    flags = gw_flags.select(F.col("season").alias("_s"), F.col("gw").alias("_g"), F.col("ok").alias("_ok"))
    j = panel.join(flags, (panel["season"] == F.col("_s")) & panel["gw"].eqNullSafe(F.col("_g")), "left")
    starts_ok = F.coalesce(F.col("_ok"), F.lit(False))
    m = F.col("minutes")
    return j.select(
        *[F.col(c) for c in panel.columns],
        (m >= START_MINUTES).alias("started_60"),
        (m > 0).alias("played"),
        appearance().alias("appearance"),
        starts_ok.alias("starts_ok"),
        F.when(starts_ok, F.col("starts") == 1).alias("started_api"),
        (F.col("season") >= FIVE_SUBS_FROM).alias("five_subs"),
        F.col("season").isin(*COVID_SEASONS).alias("covid_era"),
    )


def target_distribution(panel: DataFrame) -> DataFrame:
    """Per season: unused, cameo and start counts and the start share."""
    labels = ["unused", "cameo", "start"]
    tab = (
        panel.select("season", appearance().alias("a")).filter(F.col("a").isNotNull())
        .groupBy("season").pivot("a", labels).count()
    )
    counts = [F.coalesce(F.col(l), F.lit(0)).alias(l) for l in labels]
    tab = tab.select("season", *counts)
    total = F.col("unused") + F.col("cameo") + F.col("start")
    return tab.withColumn("start_pct", F.try_divide(F.lit(100.0) * F.col("start"), total))


def label_agreement(targets: DataFrame) -> DataFrame:
    """Per season, agreement of the provider's starts label with the 60-minute definition."""
    rows = targets.filter(F.col("started_api").isNotNull() & F.col("started_60").isNotNull())
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg((F.col("started_api") == F.col("started_60")).cast("int"))).alias("agree_pct"),
        F.count_if(F.col("started_api") & ~F.col("started_60")).alias("api_only"),
        F.count_if(~F.col("started_api") & F.col("started_60")).alias("sixty_only"),
    )


def rolling_form(panel: DataFrame, n: int = ROLLING_ROWS, keys=UID) -> DataFrame:
    """Trailing means over up to ``n`` earlier rows of the same segment.

    A segment restarts at every ``is_restart`` row; its id is the running count
    of restarts, so the rolling frame never crosses a long gap.
    """
    w = _player_window(keys)
    seg = panel.withColumn(
        "_seg", F.sum(F.col("is_restart").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    ws = Window.partitionBy(*keys, "_seg").orderBy(*player_order()).rowsBetween(-n, -1)
    start = F.when(F.col("minutes").isNotNull(), (F.col("minutes") >= START_MINUTES).cast("double"))
    return seg.select(
        "*",
        F.avg("minutes").over(ws).alias("minutes_avg5"),
        F.avg("total_points").over(ws).alias("points_avg5"),
        F.avg(start).over(ws).alias("start_rate5"),
    ).drop("_seg")


def prior_season_start_rate(panel: DataFrame) -> DataFrame:
    """Each (season, uid) with the uid's start rate and row count in the season before.

    The previous season is the one before in label order among the seasons
    present (a handful of labels, ranked without a global sort of the panel).
    """
    per = panel.groupBy("season", "player_uid").agg(
        F.avg(F.when(F.col("minutes").isNotNull(), (F.col("minutes") >= START_MINUTES).cast("double"))).alias("rate"),
        F.count(F.lit(1)).alias("rows"),
    )
    seasons = panel.select("season").distinct().withColumn("_before", F.lag("season").over(Window.orderBy("season")))
    career = Window.partitionBy("player_uid").orderBy("season")
    known = per.join(seasons, "season").withColumn("_last", F.lag(F.struct("season", "rate", "rows")).over(career))
    last = F.when(F.col("_last.season") == F.col("_before"), F.col("_last"))
    return known.select("season", "player_uid", last["rate"].alias("prior_rate"), last["rows"].alias("prior_rows"))


def _clip(p: F.Column) -> F.Column:
    lo, hi = PROB_CLIP
    return F.least(F.greatest(p, F.lit(lo)), F.lit(hi))


def score_predictors(rows: DataFrame, outcome: F.Column, predictors: dict[str, F.Column], keys=(), also=()) -> DataFrame:
    """Log loss and Brier score of each predictor of a 0/1 outcome, clipped to ``PROB_CLIP``, per ``keys``.

    ``also`` holds further aggregates, in which ``y`` is the outcome.
    """
    pairs = [F.struct(F.lit(name).alias("predictor"), _clip(p.cast("double")).alias("p")) for name, p in predictors.items()]
    long = rows.select(*keys, outcome.cast("double").alias("y"), F.inline(F.array(*pairs)))
    return long.groupBy(*keys, "predictor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-(F.col("y") * F.log(F.col("p")) + (1 - F.col("y")) * F.log(1 - F.col("p")))).alias("log_loss"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        *also,
    )


def baseline_scores(panel: DataFrame, keys=UID) -> DataFrame:
    """Log loss and Brier score of three naive start predictors.

    ``last_start`` (started the previous fixture), ``last5`` (rolling start rate
    within the segment) and ``season_to_date`` (start share over earlier rows).
    """
    w = _player_window(keys)
    y = F.when(F.col("minutes").isNotNull(), (F.col("minutes") >= START_MINUTES).cast("double"))
    feats = rolling_form(lag_features(panel, keys), keys=keys).withColumn("_y", y)
    feats = feats.withColumn(
        "_std", F.avg("_y").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    rows = feats.filter(
        F.col("started_prev").isNotNull() & F.col("start_rate5").isNotNull()
        & F.col("_std").isNotNull() & F.col("minutes").isNotNull()
    )
    preds = {
        "last_start": F.col("started_prev").cast("double"),
        "last5": F.col("start_rate5"),
        "season_to_date": F.col("_std"),
    }
    return score_predictors(rows, F.col("_y"), preds)


def lineup_changes(panel: DataFrame, rest: DataFrame, heavy: int = HEAVY_ROTATION) -> DataFrame:
    """Starters changed from the club's previous league match, split by hidden cup fixture.

    Starters are players with 60+ minutes.  Each club-match is paired with the
    club's previous league match by a window over the club's distinct match
    dates; the players kept are counted with an equi-join on
    (season, team, previous date, element) instead of collecting line-ups.
    ``heavy_pct`` is the share of matches with at least ``heavy`` changes.
    """
    starters = (
        panel.filter(F.col("team").isNotNull() & F.col("kickoff_time").isNotNull() & (F.col("minutes") >= START_MINUTES))
        .select("season", "team", F.to_date(F.to_utc_timestamp("kickoff_time", F.current_timezone())).alias("date"), "element")
        .distinct()
    )
    matches = starters.groupBy("season", "team", "date").agg(F.count(F.lit(1)).alias("n_starters"))
    wm = Window.partitionBy("season", "team").orderBy("date")
    matches = matches.withColumn("prev_date", F.lag("date").over(wm))
    prev = starters.select(
        F.col("season").alias("_s"), F.col("team").alias("_t"), F.col("date").alias("_pd"), F.col("element").alias("_e")
    )
    cur = starters.join(matches.select("season", "team", "date", "prev_date"), ["season", "team", "date"])
    kept = (
        cur.join(prev, (cur["season"] == F.col("_s")) & (cur["team"] == F.col("_t"))
                 & (cur["prev_date"] == F.col("_pd")) & (cur["element"] == F.col("_e")))
        .groupBy("season", "team", "date").agg(F.count(F.lit(1)).alias("kept"))
    )
    per_match = (
        matches.filter(F.col("prev_date").isNotNull())
        .join(kept, ["season", "team", "date"], "left")
        .withColumn("changes", F.col("n_starters") - F.coalesce("kept", F.lit(0)))
        .join(rest.select("season", "team", "date", "hidden_fixture"), ["season", "team", "date"], "inner")
    )
    return per_match.groupBy("hidden_fixture").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("changes").alias("mean_changes"),
        (F.lit(100.0) * F.avg((F.col("changes") >= heavy).cast("int"))).alias("heavy_pct"),
    )


def modelling_base(panel: DataFrame, dead=DEAD_COLUMNS, lag_only=("xP",)) -> DataFrame:
    """The modelling table: drop dead columns (those present), then raw lag-only columns.

    ``panel`` already carries identity, rest, lags, targets and regime flags.
    """
    return panel.drop(*[c for c in dead if c in panel.columns]).drop(*[c for c in lag_only if c in panel.columns])


# Roles of the derived columns of the modelling table.
TARGET_COLUMNS = ("started_60", "played", "appearance", "started_api", "starts_ok")
LAGGED_COLUMNS = ("xP_lag1", "started_prev", "minutes_prev")


def feature_role(column: str) -> str:
    if column in TARGET_COLUMNS:
        return "target"
    if column in LAGGED_COLUMNS:
        return "lagged"
    role = dict(classify_columns([column]))[column]
    return {"OUTCOME": "outcome", "SNAPSHOT": "deadline_snapshot"}.get(role, "other")


def feature_inventory(base: DataFrame) -> DataFrame:
    """Counts of final rows, players, seasons and rest coverage, and columns per role.

    Rows are (measure, detail, value).  The counts are one aggregate over the
    modelling table; column roles come from its schema.
    """
    counts = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_uid").alias("players"),
        F.count_distinct("season").alias("seasons"),
        F.count_if(F.col("true_rest").isNotNull()).alias("rows_with_true_rest"),
        F.count_if(F.col("club_rest_pl").isNotNull()).alias("rows_with_club_rest_pl"),
    )
    none = F.lit(None).cast("string")
    measures = ["rows", "players", "seasons", "rows_with_true_rest", "rows_with_club_rest_pl"]
    by_role: dict[str, int] = {}
    for c in base.columns:
        r = feature_role(c)
        by_role[r] = by_role.get(r, 0) + 1
    structs = [F.struct(F.lit(m).alias("measure"), none.alias("detail"), F.col(m).cast("bigint").alias("value"))
               for m in measures]
    structs += [F.struct(F.lit("columns").alias("measure"), F.lit(r).alias("detail"), F.lit(n).cast("bigint").alias("value"))
                for r, n in sorted(by_role.items())]
    return counts.select(F.inline(F.array(*structs)))
