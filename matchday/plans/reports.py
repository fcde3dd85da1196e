"""Reports of the archive job: one function per published table.

Each takes a session and the folder holding the input tables and returns a
DataFrame with the report's columns, in order.  Missing stages are written first.  They are thin
compositions of ``matchday.stages`` and the operators; all the work runs on
Spark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.operators import availability, calendars, cleaning, clubs, features, grain, identity, leakage, profiling, snapshots, start_model
from matchday.plans import stages
from matchday.runtime import rows_read_singly, shared_root

PANEL_KEY = ["season", "element", "fixture"]


# ---- ingest and profiling of the raw archive ----

def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed panel: positions repaired, non-player rows dropped, every column cast."""
    return stages.typed_panel(spark, data_dir)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and for all seasons: raw rows, rows kept by label cleaning, AM rows."""
    return profiling.ingest_summary(stages.raw_archive(spark, data_dir))


def invalid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and label: rows whose position is null or not one of the four, before recoding."""
    return profiling.invalid_labels(stages.raw_archive(spark, data_dir)).select("season", "position", "n")


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null share of every raw column in every season."""
    return profiling.column_coverage(stages.raw_archive(spark, data_dir))


def presence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digit per season showing where each raw column is filled."""
    return profiling.presence_patterns(profiling.column_coverage(stages.raw_archive(spark, data_dir)))


def coercion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty numeric cells that do not parse as numbers, per column."""
    return profiling.coercion_loss(stages.raw_archive(spark, data_dir)).select(
        "column", "non_empty", "parsed", "lost"
    )


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season shape of the typed panel against its expected gameweek count."""
    return profiling.season_profile(stages.typed_panel(spark, data_dir))


def hard_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row verdict of the typed panel's hard checks."""
    return profiling.hard_checks(stages.typed_panel(spark, data_dir))


def missing_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected gameweeks of each season without any row."""
    return profiling.missing_gameweeks(stages.typed_panel(spark, data_dir))


def rescheduled_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures listed under two or more gameweeks before de-duplication."""
    return grain.rescheduled_fixtures(stages.typed_panel(spark, data_dir))


def duplicate_player_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-fixture keys on two or more typed rows."""
    return grain.duplicate_keys(stages.typed_panel(spark, data_dir))


# ---- the fixture panel and its reports ----

def fixture_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (season, element, fixture), latest kickoff kept, with sequence features."""
    return stages.fixture_panel(spark, data_dir)


def multi_fixture_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.multi_fixture_gameweeks(stages.fixture_panel(spark, data_dir))


def double_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.double_gameweeks(stages.fixture_panel(spark, data_dir))


def blank_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.blank_gameweeks(stages.fixture_panel(spark, data_dir))


def mass_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.mass_restarts(stages.fixture_panel(spark, data_dir))


def gameweek_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-gameweek level: counts summed, deadline values from the first fixture."""
    return grain.gameweek_rollup(stages.fixture_panel(spark, data_dir))


# ---- calendars and rest ----

def club_calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.club_calendar(spark, data_dir).select("season", "team", "date", "competition")


def club_rest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The club rest table; fails if a club-date repeats or true rest exceeds league rest."""
    return stages.club_rest(spark, data_dir, strict=True)


def rest_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club-rest rows breaking uniqueness or the rest ordering law (empty when correct)."""
    return calendars.rest_violations(stages.club_rest_unchecked(spark, data_dir))


def unmatched_club_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stages.fixture_panel(spark, data_dir)
    return calendars.unmatched_club_seasons(
        panel, stages.cup_matches(spark, data_dir), stages.club_map(spark, data_dir)
    )


def cup_club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.cup_club_names(stages.cup_matches(spark, data_dir))


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.calendar_load(stages.club_calendar(spark, data_dir))


def rest_blind_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.rest_blind_spot(stages.club_rest(spark, data_dir, strict=False))


def rest_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.rest_crosstab(stages.club_rest(spark, data_dir, strict=False))


def most_affected_clubs(spark: SparkSession, data_dir: str, season: str = "2022-23") -> DataFrame:
    return calendars.most_affected_clubs(stages.club_rest(spark, data_dir, strict=False), season)


def panel_with_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with both rest measures (null outside the covered seasons).

    The rest table is checked to hold one row per club-date, which is what
    guarantees that the left join keeps the panel's row count.
    """
    panel = stages.fixture_panel(spark, data_dir)
    rest = stages.club_rest(spark, data_dir, strict=True)
    out = calendars.attach_rest(panel, rest)
    return out.select(*PANEL_KEY, *calendars.REST_COLUMNS, "calendar_complete")


def gap_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.gap_disagreement(stages.rest_panel(spark, data_dir))


def congestion_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.congestion_exposure(stages.rest_panel(spark, data_dir))


def start_rate_by_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline: start-again rate after a start, per rest bucket, on league-only and full calendars.

    ``started_prev`` is taken over all of a player's rows in the season (one
    window per (season, player_uid)); only then are rows restricted to those
    with both rest measures.
    """
    panel = stages.fixture_panel(spark, data_dir)
    rp = stages.rest_panel(spark, data_dir)
    pm = stages.player_map(spark, data_dir, strict=False)
    rp = identity.attach_identity(rp, pm)
    w = Window.partitionBy("season", "player_uid").orderBy(*grain.player_order())
    s60 = F.col("minutes") >= features.START_MINUTES
    rp = rp.withColumn("started_60", s60).withColumn("started_prev", F.lag(s60).over(w))
    return calendars.start_rate_by_rest(rp)


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stages.fixture_panel(spark, data_dir)
    return features.lineup_changes(panel, stages.club_rest(spark, data_dir, strict=False))


def club_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its club found from the other side's rows, and the club's rest between league matches."""
    return clubs.recover_clubs(stages.fixture_panel(spark, data_dir))


# ---- identity ----

def player_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.player_name_keys(stages.raw_archive(spark, data_dir))


def season_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.season_roster(spark, data_dir)


def name_collision_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.name_collision_triage(stages.season_roster(spark, data_dir))


def player_identity_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player map; fails if a uid is null.

    Uids covering two elements of a season are listed by
    ``identity_assertions``; the staged job can fail on them as well.
    """
    return stages.player_map(spark, data_dir, require_uid=True).select(*identity.PLAYER_MAP_COLUMNS)


def identity_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_violations(stages.player_map_unchecked(spark, data_dir))


def identity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stages.fixture_panel(spark, data_dir)
    roster = stages.season_roster(spark, data_dir)
    pm = stages.player_map(spark, data_dir, strict=False)
    return identity.identity_summary(roster, pm, identity.name_collision_triage(roster))


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.tenure_histogram(stages.player_map(spark, data_dir, strict=False))


def fuzzy_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.fuzzy_name_pairs(stages.player_map(spark, data_dir, strict=False))


def longest_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.longest_careers(stages.player_map(spark, data_dir, strict=False))


def panel_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with ``player_uid`` and ``name_clean``, from the written identified panel."""
    stages.player_map(spark, data_dir, require_uid=True)
    return stages.identified_panel(spark, data_dir).select(*PANEL_KEY, "player_uid", "name_clean")


def split_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Careers that the player id may break in two, for review."""
    return identity.split_careers(stages.player_map(spark, data_dir))


def season_start_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of a new season's feed linked to their careers, before the archive has a row of that season."""
    return stages.season_start_identity(spark, data_dir)


# ---- targets and point-in-time features ----

def label_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_reliability(stages.reliability_flags(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.target_distribution(stages.fixture_panel(spark, data_dir))


def appearance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stages.fixture_panel(spark, data_dir)
    t = features.appearance_targets(panel, stages.reliability_flags(spark, data_dir, panel))
    return t.select(*PANEL_KEY, "started_60", "played", "appearance", "starts_ok", "started_api",
                    "five_subs", "covid_era")


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stages.fixture_panel(spark, data_dir)
    return features.label_agreement(
        features.appearance_targets(panel, stages.reliability_flags(spark, data_dir, panel))
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(stages.identified_panel(spark, data_dir)).select(
        *PANEL_KEY, "player_uid", "xP_lag1", "started_prev", "minutes_prev"
    )


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_form(stages.identified_panel(spark, data_dir)).select(
        *PANEL_KEY, "player_uid", "minutes_avg5", "points_avg5", "start_rate5"
    )


def prior_season_start_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prior_season_start_rate(stages.identified_panel(spark, data_dir))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.baseline_scores(stages.identified_panel(spark, data_dir))


def modelling_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.modelling_table(spark, data_dir)


def feature_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_inventory(stages.modelling_table(spark, data_dir))


def rotation_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the rotation model: what was known at each gameweek's deadline."""
    return stages.rotation_training_set(spark, data_dir)


def start_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each player of every season but the first was to start, learnt from the seasons before."""
    return stages.start_model_backtest(spark, data_dir)


def start_model_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the start model beats naive predictors also for players just back from an absence and doubtful ones."""
    captures = snapshots.last_before_deadline(stages.snapshot_log(spark, data_dir))
    return start_model.compare_segments(stages.start_model_backtest(spark, data_dir), stages.rotation_training_set(spark, data_dir), captures)


def next_gameweek_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who will start in the coming gameweek, from the latest feed and everything played before."""
    return stages.next_gameweek_forecast(spark, data_dir)


# ---- leakage ----

def outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.outcome_correlation(stages.fixture_panel(spark, data_dir))


def gameweek_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.gameweek_first_values(stages.identified_panel(spark, data_dir))


def snapshot_timing_test(spark: SparkSession, data_dir: str) -> DataFrame:
    gw_values = leakage.gameweek_first_values(stages.identified_panel(spark, data_dir))
    return leakage.snapshot_timing(gw_values)


def forecast_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.forecast_by_outcome(stages.fixture_panel(spark, data_dir))


def surprise_absence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.surprise_absence_audit(stages.identified_panel(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the identified panel with rest attached, its timing class and its
    correlation with points."""
    panel = stages.fixture_panel(spark, data_dir)
    rest = stages.club_rest(spark, data_dir, strict=False)
    wide = identity.attach_identity(
        calendars.attach_rest(panel, rest), stages.player_map(spark, data_dir, strict=False)
    )
    return leakage.leakage_audit(wide)


# ---- live feed ----

def snapshot_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.snapshot_log(spark, data_dir)


def capture_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.landed_captures(spark, data_dir)


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_health(stages.snapshot_log(spark, data_dir))


def last_capture_before_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.last_before_deadline(stages.snapshot_log(spark, data_dir))


def absence_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    pre = snapshots.last_before_deadline(stages.snapshot_log(spark, data_dir))
    return snapshots.classify_absence(stages.fixture_panel(spark, data_dir), pre)


def availability_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.availability_change(stages.snapshot_log(spark, data_dir))


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.feed_anomalies(snapshots.snapshot_health(stages.snapshot_log(spark, data_dir)))


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of captures in which a player was flagged, with fixtures missed and minutes on return."""
    return availability.absence_spells(stages.snapshot_log(spark, data_dir), stages.fixture_panel(spark, data_dir))


def availability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often players played and started for each status and stated chance before the deadline."""
    captures = snapshots.last_before_deadline(stages.snapshot_log(spark, data_dir))
    return availability.calibration(captures, stages.fixture_panel(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-gameweeks whose season totals differ between the feed and the archive."""
    return availability.feed_reconciliation(stages.snapshot_log(spark, data_dir), stages.fixture_panel(spark, data_dir))


def return_date_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates announced in the news against the day the player was available again."""
    return availability.return_date_accuracy(stages.snapshot_log(spark, data_dir))


# ---- jobs that write files ----

def _work_dir(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    from matchday.runtime import new_work_dir
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, prefix)


def audit_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The audit tables an analyst reviews by hand, by file name."""
    panel = stages.fixture_panel(spark, data_dir)
    roster = stages.season_roster(spark, data_dir)
    return {
        "name_collision_triage": identity.name_collision_triage(roster),
        "fuzzy_name_pairs": identity.fuzzy_name_pairs(stages.player_map(spark, data_dir)),
        "duplicate_player_fixtures": grain.duplicate_keys(stages.typed_panel(spark, data_dir)),
        "double_gameweeks": grain.double_gameweeks(panel),
        "column_coverage": profiling.column_coverage(stages.raw_archive(spark, data_dir)),
    }


def audit_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each audit table as a headed CSV folder (nulls as ``NA``) and read it back.

    The rows written are counted while writing (an observation on the write
    job, so the table is not computed twice) and must equal the rows read
    back from the files; the job fails otherwise.
    """
    from pyspark.sql import Observation

    from matchday.plans.checks import DataLawError
    from matchday.sources.export import read_csv, write_csv

    root = _work_dir(spark, out_dir, "audit")
    counts = []
    for name, df in audit_tables(spark, data_dir).items():
        obs = Observation(name)
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
        written = obs.get["rows"]
        back = read_csv(spark, f"{root}/{name}").count()
        if back != written:
            raise DataLawError(f"{name}: wrote {written} rows, read back {back}")
        counts.append((name, back))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


SNAPSHOT_FILE_SCHEMA = (
    "snapshot_time timestamp, element bigint, status string, chance_of_playing_next_round int, "
    "news string, hours_to_deadline double"
)


def snapshot_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           gzip_from: str = "2025-11-01", verify: bool = True) -> DataFrame:
    """Write every capture of the snapshot log as its own CSV file and read the folder back.

    Captures taken before ``gzip_from`` are written plain and later ones gzip,
    as when a logger switches format; each append skips captures already on
    disk.  With ``verify`` the rows read back must carry the same content
    fingerprint as the log.
    """
    from matchday.plans.checks import DataLawError, table_fingerprint
    from matchday.sources.snapshot_files import SNAPSHOT_FILE_COLUMNS, append_captures, read_captures

    folder = f"{_work_dir(spark, out_dir, 'captures')}/captures"
    log = stages.snapshot_log(spark, data_dir).select(*SNAPSHOT_FILE_COLUMNS)
    cut = F.to_timestamp(F.lit(gzip_from))
    append_captures(log.filter(F.col("snapshot_time") < cut), folder, gzip=False)
    append_captures(log.filter(F.col("snapshot_time") >= cut), folder, gzip=True)
    back = read_captures(spark, folder, SNAPSHOT_FILE_SCHEMA).select(*SNAPSHOT_FILE_COLUMNS)
    if verify:
        a, b = table_fingerprint(log).first(), table_fingerprint(back).first()
        if tuple(a) != tuple(b):
            raise DataLawError(f"captures read back differ from the log: {tuple(b)} vs {tuple(a)}")
    return back


def snapshot_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the landed captures to a snapshot log week by week; what each week added."""
    from matchday.sources.snapshot_log import append_all_weeks
    return append_all_weeks(stages.payloads(spark, data_dir), _work_dir(spark, out_dir, "snapshot-log"))


def availability_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the feed said about each player and for how long, brought up to date by arrival day.

    The landed states are written once, by arrival day, so that each day reads its own.
    """
    from matchday.sources import availability_history as history
    from matchday.sources.export import read_stage, write_stage
    folder, landed = _work_dir(spark, out_dir, "availability-history"), _work_dir(spark, None, "arrivals")
    with rows_read_singly(spark):
        write_stage(history.arrivals(stages.payloads(spark, data_dir)).hint("rebalance", history.ARRIVED), landed, (history.ARRIVED,))
    history.add_all_days(read_stage(spark, landed), folder)
    return history.read_history(spark, folder)


def stage_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  stop_after: str = "club_rest_build") -> DataFrame:
    """Stop the staged archive job after a stage, restart it, and report rows per stage."""
    from matchday.plans import archive_job
    return archive_job.stage_restart(spark, data_dir, _work_dir(spark, out_dir, "restart"), stop_after)


def season_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the staged archive job if a season or lookup changed since the last run.

    Runs of one data folder share a lasting folder unless ``out_dir`` names another.
    """
    from matchday.plans import archive_job
    lasting = f"{shared_root(spark)}/matchday/refresh/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return archive_job.season_refresh(spark, data_dir, out_dir or lasting)
