"""Landed captures of the live availability feed.

A capture (payload row) holds three arrays: gameweeks (``events``), clubs
(``teams``) and players (``elements``).  Everything a player row needs from
its own capture (club short name, current and next gameweek, deadline) is
looked up inside the row with higher-order functions, so flattening needs no
join with other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.seasons import season_label, utc_date
from matchday.functions.stats import round_half_even

ELEMENT_FIELDS = (
    "id", "web_name", "first_name", "second_name", "team", "element_type", "status",
    "chance_of_playing_this_round", "chance_of_playing_next_round", "news", "news_added",
    "now_cost", "cost_change_event", "selected_by_percent", "form", "minutes", "starts",
    "total_points", "transfers_in_event", "transfers_out_event", "ep_this", "ep_next",
)
UNAVAILABLE_STATUSES = ("i", "s", "u", "n")
MICROS_PER_HOUR = 3_600_000_000.0


def _deadline(text: F.Column) -> F.Column:
    """ISO deadline text (``...Z``) to a UTC timestamp."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def capture_context(payloads: DataFrame) -> DataFrame:
    """Per payload row: current and next gameweek (first flagged in array order) and next deadline."""
    cur = F.try_element_at(F.filter("events", lambda e: F.coalesce(e["is_current"], F.lit(False))), F.lit(1))
    nxt = F.try_element_at(F.filter("events", lambda e: F.coalesce(e["is_next"], F.lit(False))), F.lit(1))
    return payloads.withColumns({
        "current_gw": cur["id"].cast("int"),
        "next_gw": nxt["id"].cast("int"),
        "next_deadline": _deadline(nxt["deadline_time"]),
    })


def first_landings(payloads: DataFrame) -> DataFrame:
    """When each capture file first landed, and in how many payload rows: ``(file_name, landed_at, parts)``.

    One short row per file, read from two columns only.
    """
    landings = payloads.filter("landed_at IS NOT NULL").groupBy("file_name", "landed_at").agg(F.count("*").alias("parts"))
    return landings.groupBy("file_name").agg(F.min(F.struct("landed_at", "parts")).alias("first")).select("file_name", "first.*")


def _players(captures: DataFrame, keep=()) -> DataFrame:
    """A row for each player of each payload row, with ``_place`` in its list; all else is worked out once per capture."""
    hours = (F.unix_micros("next_deadline") - F.unix_micros("snapshot_time")) / F.lit(MICROS_PER_HOUR)
    ids = F.array_distinct(F.filter(F.transform("teams", lambda t: t["id"].cast("bigint")), lambda i: i.isNotNull()))
    name = lambda i: F.try_element_at(F.filter("teams", lambda t: t["id"] == i), F.lit(1))["short_name"]
    rows = capture_context(captures).select(
        season_label("snapshot_time").alias("season"), "snapshot_time", utc_date("snapshot_time").alias("snapshot_date"),
        "current_gw", "next_gw", "next_deadline", round_half_even(hours, 2).alias("hours_to_deadline"),
        F.map_from_arrays(ids, F.transform(ids, name)).alias("_clubs"), *keep, F.posexplode("elements").alias("_place", "e"),
    )
    fields = [F.col(f"e.{f}").alias({"id": "element", "team": "team_id"}.get(f, f)) for f in ELEMENT_FIELDS]
    return rows.select(
        *fields, F.try_element_at("_clubs", F.col("e.team").cast("bigint")).alias("team"),
        "season", "snapshot_time", "snapshot_date", "current_gw", "next_gw", "next_deadline", "hours_to_deadline", *keep, "_place",
    )


def flatten_snapshots(payloads: DataFrame, dedupe: bool = True, keep=()) -> DataFrame:
    """One row per (capture, player) with club short name, gameweek context and hours to deadline.

    With ``dedupe`` each file counts once, at its first landing; a stream does
    that with its own state instead.  A capture may be split over several
    payload rows of one landing, of which identical copies count once.
    ``keep`` names payload columns to carry to every player row.

    A payload row lists all players and may be very large, so none is
    shuffled: copies are told apart by their players' rows.
    """
    if not dedupe:
        return _players(payloads, keep).drop("_place")
    firsts = first_landings(payloads)
    landing = ["file_name", "landed_at"]
    alone, split = (payloads.join(F.broadcast(firsts.filter(which)), landing, "left_semi") for which in ("parts = 1", "parts > 1"))
    row = F.struct(*landing, "snapshot_time", F.xxhash64("events", "teams", "elements"))
    distinct = _players(split.withColumn("_row", row), (*keep, "_row")).dropDuplicates(["_row", "_place"]).drop("_row")
    return _players(alone, keep).unionByName(distinct).drop("_place")


def snapshot_health(log: DataFrame) -> DataFrame:
    """Per capture: players listed, not available, below full chance, with news."""
    return log.groupBy("snapshot_time").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.coalesce(F.col("status") != "a", F.lit(True))).alias("flagged"),
        F.count_if(F.col("chance_of_playing_next_round") < 100).alias("doubtful"),
        F.count_if(F.col("news").isNotNull() & (F.col("news") != "")).alias("with_news"),
    )


def landed_captures(payloads: DataFrame) -> DataFrame:
    """Per landed capture: context, players, whether it is a repeat, whether it landed late."""
    # Copies of a landing count once; parts of a capture that is spread over rows add up.
    parts = capture_context(payloads).select(
        "file_name", "landed_at", "snapshot_time", "current_gw", "next_gw", "next_deadline",
        F.size("elements").alias("players"), F.xxhash64("elements").alias("_content"),
    ).distinct()
    per = parts.groupBy("file_name", "landed_at").agg(
        F.min("snapshot_time").alias("snapshot_time"),
        F.min_by(F.struct("current_gw", "next_gw", "next_deadline"), "snapshot_time").alias("_c"),
        F.sum("players").cast("int").alias("players"),
    )
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return per.select(
        "file_name", "landed_at", "snapshot_time",
        F.col("_c.current_gw").alias("current_gw"), F.col("_c.next_gw").alias("next_gw"),
        F.col("_c.next_deadline").alias("next_deadline"), "players",
        (F.row_number().over(w) > 1).alias("repeat"),
        F.coalesce(F.col("landed_at") > F.col("_c.next_deadline"), F.lit(False)).alias("late"),
    )


LAST_CAPTURE_COLUMNS = (
    "season", "next_gw", "element", "snapshot_time", "hours_to_deadline", "status",
    "chance_of_playing_next_round", "news",
)


def last_before_deadline(log: DataFrame) -> DataFrame:
    """As-of selection: per (season, next_gw, element) the capture closest before the deadline.

    Only captures strictly before the deadline qualify; ties go to the later
    capture.  ``row_number() == 1`` lets Spark cut each group early.
    """
    rows = log.filter(F.col("hours_to_deadline") > 0)
    w = Window.partitionBy("season", "next_gw", "element").orderBy(
        F.col("hours_to_deadline").asc(), F.col("snapshot_time").desc()
    )
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*LAST_CAPTURE_COLUMNS)


def classify_absence(panel: DataFrame, pre_deadline: DataFrame) -> DataFrame:
    """Explain zero-minute panel rows by the last pre-deadline status."""
    zero = panel.filter(F.col("minutes") == 0)
    pd = pre_deadline.select(
        F.col("season").alias("_s"), F.col("next_gw").alias("_g"), F.col("element").alias("_e"), "status"
    )
    j = zero.join(
        pd,
        (zero["season"] == F.col("_s")) & (zero["gw"] == F.col("_g")) & (zero["element"].cast("bigint") == F.col("_e")),
        "left",
    )
    reason = (
        F.when(F.col("_e").isNull(), F.lit("unknown"))
        .when(F.col("status").isin(*UNAVAILABLE_STATUSES), F.lit("unavailable"))
        .when(F.col("status") == "a", F.lit("rotated"))
        .when(F.col("status") == "d", F.lit("doubtful"))
        .otherwise(F.lit("unknown"))
    )
    return j.select("season", "element", "fixture", "gw", "status", reason.alias("reason"))


def availability_change(log: DataFrame, hours: int = 24) -> DataFrame:
    """Change in chance of playing since the previous capture and over the last ``hours``.

    Chance is ``chance_of_playing_next_round`` with null read as 100.  The
    24-hour change compares with the player's earliest capture in the
    preceding ``hours`` (inclusive) for the same next gameweek.
    """
    chance = F.coalesce(F.col("chance_of_playing_next_round"), F.lit(100)).cast("int")
    rows = log.select("season", "snapshot_time", "element", "next_gw", chance.alias("chance"))
    w = Window.partitionBy("season", "element").orderBy("snapshot_time")
    secs = F.unix_seconds("snapshot_time")
    wr = (
        Window.partitionBy("season", "element", "next_gw")
        .orderBy(secs).rangeBetween(-hours * 3600, 0)
    )
    first_in_range = F.first("chance").over(wr)
    n_in_range = F.count(F.lit(1)).over(wr)
    prev = F.lag("chance").over(w)
    return rows.select(
        "snapshot_time", "element", "next_gw", "chance",
        prev.alias("prev_chance"),
        (F.col("chance") - prev).alias("delta"),
        F.when(n_in_range > 1, F.col("chance") - first_in_range).alias("delta_24h"),
    )


def feed_anomalies(health: DataFrame, expected_gap_hours: float = 12.0, drop_share: float = 0.5,
                   quiet_run: int = 4) -> DataFrame:
    """Flag captures after a missed slot, with a sharp fall in players, or in a long quiet run.

    Per capture (from ``snapshot_health``): ``gap_hours`` since the previous
    capture and ``missed_captures`` (slots of ``expected_gap_hours`` skipped);
    ``player_drop`` when the count falls below ``drop_share`` of the previous;
    ``quiet_run`` is the length of the current run of captures with nobody
    flagged, and ``long_quiet`` marks runs of at least ``quiet_run``.
    """
    h = health.withColumn("season", season_label("snapshot_time"))
    w = Window.partitionBy("season").orderBy("snapshot_time")
    gap = (F.unix_micros("snapshot_time") - F.unix_micros(F.lag("snapshot_time").over(w))) / F.lit(MICROS_PER_HOUR)
    prev_players = F.lag("players").over(w)
    out = h.select(
        "season", "snapshot_time", "players", "flagged",
        gap.alias("gap_hours"),
        F.greatest(F.lit(0), F.round(gap / expected_gap_hours) - 1).cast("int").alias("missed_captures"),
        F.coalesce(F.col("players") < prev_players * drop_share, F.lit(False)).alias("player_drop"),
        (F.col("flagged") == 0).alias("_quiet"),
    )
    grp = F.sum((~F.col("_quiet")).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = out.withColumn("_grp", grp)
    run = F.when(F.col("_quiet"), F.row_number().over(Window.partitionBy("season", "_grp").orderBy("snapshot_time"))
                 - F.when(F.col("_grp") > 0, 1).otherwise(0)).otherwise(0)
    out = out.withColumn("quiet_run", run.cast("int"))
    return out.select(
        "season", "snapshot_time", "players", "flagged", "gap_hours",
        F.coalesce("missed_captures", F.lit(0)).alias("missed_captures"),
        "player_drop", "quiet_run", (F.col("quiet_run") >= quiet_run).alias("long_quiet"),
    )
