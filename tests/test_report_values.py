"""Reports on a few rows each, with every expected value worked out by hand.  All players and clubs are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday.operators import calendars, features, grain, identity, profiling, snapshots

T0 = dt.datetime(2022, 9, 1, 15)


def _day(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def _rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_start_again_rate_per_rest_bucket(spark):
    # (started before, starts now, league rest, true rest)
    rows = [(True, True, 7, 3), (True, False, 7, 3), (True, None, 4, 4), (True, True, 40, 8), (True, True, 5, 5),
            (False, True, 7, 3), (None, True, 7, 3), (True, True, None, 3), (True, True, 7, None)]
    got = calendars.start_rate_by_rest(spark.createDataFrame(rows, "started_prev boolean, started_60 boolean, club_rest_pl int, true_rest int"))
    assert _rows(got.select("measure", "bucket", "rows", "start_pct")) == {
        ("club_rest_pl", "6-7", 2, 50.0), ("club_rest_pl", "4", 1, 0.0), ("club_rest_pl", "8+", 1, 100.0), ("club_rest_pl", "5", 1, 100.0),
        ("true_rest", "<=3", 2, 50.0), ("true_rest", "4", 1, 0.0), ("true_rest", "8+", 1, 100.0), ("true_rest", "5", 1, 100.0)}


def test_profiles_of_the_raw_archive(spark):
    raw = spark.createDataFrame(
        [("2019-20", "1", None, " "), ("2019-20", "abc", None, "NA"), ("2020-21", " 45 ", "x", "3.7"), ("2020-21", "-", "", "1e3")],
        "season string, minutes string, team string, xP string")
    coverage = profiling.column_coverage(raw)
    shares = {(r["column"], r["season"]): r["share"] for r in coverage.collect()}
    assert shares[("minutes", "2019-20")] == 1 and shares[("team", "2020-21")] == 0.5 and shares[("xP", "2019-20")] == 0
    patterns = {r["column"]: r["pattern"] for r in profiling.presence_patterns(coverage).collect()}
    assert (patterns["minutes"], patterns["team"], patterns["xP"]) == ("99-----", "05-----", "09-----")
    assert _rows(profiling.coercion_loss(raw).select("column", "non_empty", "parsed", "lost")) == {("minutes", 4, 2, 2)}


def test_hard_checks(spark):
    rows = [("2022-23", 1, 38, 90, T0), ("2022-23", 2, 38, 91, None), ("2019-20", 1, 38, 90, T0), ("2019-20", 1, None, 0, T0)]
    typed = spark.createDataFrame(rows, "season string, element int, gw int, minutes int, kickoff_time timestamp")
    assert profiling.hard_checks(typed, min_total=100).first().asDict() == {
        "all_gw_ok": False, "any_season_below_floor": True, "max_minutes": 91, "null_kickoffs": 1, "null_gws": 1}


def test_rescheduled_fixtures(spark):
    rows = [("s", 1, 3, _day(0)), ("s", 1, 7, _day(30.5)), ("s", 1, 3, _day(0)), ("s", 2, 3, _day(0)), ("s", 3, None, _day(0)), ("s", 3, 4, _day(1))]
    got = grain.rescheduled_fixtures(spark.createDataFrame(rows, "season string, fixture int, gw int, kickoff_time timestamp"))
    assert _rows(got) == {("s", 1, 2, "3/7", _day(0), _day(30.5), 30.5, 3)}


def test_roster_takes_the_most_frequent_name(spark):
    rows = [("s", 1, "Bo Ax", "Reds", "DEF", 90, 1), ("s", 1, "Bo  Ax", "Blues", "DEF", None, 5), ("s", 1, "Al Ax", "Reds", None, 10, 3),
            ("s", 1, "Al Ax", "Reds", "MID", 0, 2), ("s", 1, "Bo Ax", None, "MID", 0, 9), ("s", 2, None, None, None, None, None)]
    panel = spark.createDataFrame(rows, "season string, element int, name string, team string, position string, minutes int, gw int")
    assert _rows(identity.season_roster(panel)) == {
        ("s", 1, "Al Ax", "al ax", "al_ax", "Blues/Reds", "DEF/MID", 5, 100, 1, 9), ("s", 2, None, None, None, None, None, 1, 0, None, None)}


@pytest.fixture
def careers(spark):
    """Season, element, clean name, key, clubs, positions, minutes, id."""
    rows = [("2020-21", 1, "ann oxley", "ann_oxley", "Reds", "DEF", 10, "ann_oxley__def__reds"), ("2021-22", 2, "ann oxley", "ann_oxley", "Reds/Blues", "DEF/MID", 5, "ann_oxley__mid__blues"),
            ("2020-21", 3, "bo tamsin", "bo_tamsin", "Reds", None, 7, "bo_tamsin"), ("2021-22", 4, "boe tamsin", "boe_tamsin", "Reds", "GK", 7, "boe_tamsin"),
            ("2021-22", 5, "boi tamsin", "boi_tamsin", "Blues", "GK", 7, "boi_tamsin"), ("2022-23", 6, "bo tamsin", "bo_tamsin", "Reds", "FWD", 1, "late"),
            ("2020-21", 7, "cy", "cy", "Greens", "GK", 3, "cy__gk"), ("2021-22", 8, "cy", "cy", "Greens", "FWD", 3, "cy__fwd"), ("2021-22", 9, "cy", "cy", "Greens", "GK", None, "cy__gk")]
    return spark.createDataFrame(rows, "season string, element int, name_clean string, name_key string, team string, position string, total_minutes long, player_uid string")


def test_split_careers(careers):
    assert _rows(identity.split_careers(careers)) == {
        ("ann_oxley__def__reds", "ann_oxley__mid__blues", "2020-21", "2021-22", 0, "suffix"),
        ("bo_tamsin", "boe_tamsin", "2020-21", "2021-22", 1, "spelling")}


def test_career_reports(careers):
    assert _rows(identity.tenure_histogram(careers)) == {(1, 7), (2, 1)}
    longest = [tuple(r) for r in identity.longest_careers(careers, 2).select("player_uid", "seasons", "minutes", "clubs").collect()]
    assert longest == [("cy__gk", 2, 3, "Greens"), ("ann_oxley__def__reds", 1, 10, "Reds")]
    triage = identity.name_collision_triage(careers.withColumns({"name": F.col("name_clean"), "first_gw": F.lit(1), "last_gw": F.lit(9)}))
    assert _rows(identity.identity_summary(careers, careers, triage)) == {
        ("roster_rows", None, 9), ("player_uids", None, 8), ("club_suffixed_uids", None, 2), ("single_season_uids", None, 7),
        ("colliding_keys", None, 1), ("verdict", "REVIEW", 1)}


def test_players_without_a_name_get_an_id(spark):
    rows = [("s", 1, None, None, "DEF"), ("s", 2, None, None, "GK"), ("t", 3, None, None, None), ("s", 4, "solo", "Reds", "GK")]
    roster = spark.createDataFrame(rows, "season string, element int, name_key string, team string, position string")
    got = {r.element: (r.name_key, r.disambiguated) for r in identity.disambiguate_keys(roster).collect()}
    assert got == {1: (None, "__def"), 2: (None, "__gk"), 3: (None, "__unk"), 4: ("solo", "solo")}


def test_absences_are_explained_by_the_last_capture(spark):
    panel = spark.createDataFrame([("s", e, 1, gw, m) for e, gw, m in [(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 0), (6, 1, 9), (1, 2, 0)]],
                                  "season string, element int, fixture int, gw int, minutes int")
    last = spark.createDataFrame([("s", 1, e, s) for e, s in [(1, "i"), (2, "a"), (3, "d"), (4, None), (6, "i")]], "season string, next_gw int, element long, status string")
    got = snapshots.classify_absence(panel, last).select("element", "gw", "reason")
    assert _rows(got) == {(1, 1, "unavailable"), (2, 1, "rotated"), (3, 1, "doubtful"), (4, 1, "unknown"), (5, 1, "unknown"), (1, 2, "unknown")}


def test_feed_anomalies(spark):
    rows = [(0, 100, 0), (0.5, 100, 0), (2, 40, 0), (2.5, 90, 3), (3, 90, 0)]
    health = spark.createDataFrame([(_day(d), p, f) for d, p, f in rows], "snapshot_time timestamp, players long, flagged long")
    got = snapshots.feed_anomalies(health, quiet_run=3).orderBy("snapshot_time").select("gap_hours", "missed_captures", "player_drop", "quiet_run", "long_quiet")
    assert [tuple(r) for r in got.collect()] == [
        (None, 0, False, 1, False), (12.0, 0, False, 2, False), (36.0, 2, True, 3, True), (12.0, 0, False, 0, False), (12.0, 0, False, 1, False)]


def test_baseline_scores(spark):
    rows = [("s", "p", 1, i, _day(i), m, 0.0, 0, False) for i, m in enumerate([90, 90, 0, 90])]
    panel = spark.createDataFrame(rows, "season string, player_uid string, element int, fixture int, kickoff_time timestamp, minutes int, xP double, total_points int, is_restart boolean")
    got = {r.predictor: (r.rows, round(r.log_loss, 4), round(r.brier, 4)) for r in features.baseline_scores(panel).collect()}
    # Outcomes 1, 0, 1; last start says 1, 1, 0; the shares so far say 1, 1, 2/3, clipped to 0.99.
    assert got == {"last_start": (3, 3.0735, 0.6534), "last5": (3, 1.6736, 0.3638), "season_to_date": (3, 1.6736, 0.3638)}


def test_targets_and_regimes(spark):
    rows = [("2019-20", 1, None, 60, 1), ("2020-21", 1, 2, 59, 1), ("2022-23", 1, 3, 0, 0), ("2023-24", 1, 3, None, None), ("2023-24", 2, 4, 90, 0)]
    panel = spark.createDataFrame(rows, "season string, element int, gw int, minutes int, starts int")
    got = features.appearance_targets(panel, features.gameweek_reliability(panel, max_broken=1))
    assert _rows(got.select("season", "element", "started_60", "played", "appearance", "starts_ok", "started_api", "five_subs", "covid_era")) == {
        ("2019-20", 1, True, True, "start", True, True, False, True), ("2020-21", 1, False, True, "cameo", True, True, False, True),
        ("2022-23", 1, False, False, "unused", True, False, True, False), ("2023-24", 1, None, None, None, False, None, True, False),
        ("2023-24", 2, True, True, "start", False, None, True, False)}


def test_lineup_changes(spark):
    starters = {0: (1, 2, 3), 7: (1, 2, 4), 14: (5, 6, 7)}
    rows = [("s", "Reds", e, _day(d), 90) for d, own in starters.items() for e in own] + [("s", "Reds", 9, _day(7), 10)]
    panel = spark.createDataFrame(rows, "season string, team string, element int, kickoff_time timestamp, minutes int")
    rest = spark.createDataFrame([("s", "Reds", _day(d).date(), d == 14) for d in starters], "season string, team string, date date, hidden_fixture boolean")
    assert _rows(features.lineup_changes(panel, rest, heavy=3)) == {(False, 1, 1.0, 0.0), (True, 1, 3.0, 100.0)}


def test_modelling_table_and_its_inventory(spark):
    rows = [("s", "p", 1, 5, 7, 0.5, True, 3.0), ("t", "p", 2, None, 7, 0.5, None, None), ("t", "q", 3, 4, None, 0.5, True, 1.0)]
    panel = spark.createDataFrame(rows, "season string, player_uid string, total_points int, true_rest int, club_rest_pl int, xP_lag1 double, started_60 boolean, xP double")
    base = features.modelling_base(panel)
    assert "xP" not in base.columns and base.count() == 3
    counts = {(r.measure, r.detail): r.value for r in features.feature_inventory(base).collect()}
    assert [counts[m, None] for m in ("rows", "players", "seasons", "rows_with_true_rest", "rows_with_club_rest_pl")] == [3, 2, 2, 2, 2]
    assert counts["columns", "target"] == 1 and counts["columns", "lagged"] == 1 and sum(v for (m, _), v in counts.items() if m == "columns") == 7
