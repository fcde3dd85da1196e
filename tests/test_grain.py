"""Grain repair, sequence features and player-gameweek rollup."""

from __future__ import annotations

import datetime as dt

from matchday.operators import grain

SCHEMA = "season string, element int, fixture int, gw int, minutes int, kickoff_time timestamp, total_points int, value int, team string"


def ts(d, h=15):
    return dt.datetime(2020, 1, d, h)


def rows():
    return [
        # A postponed fixture: the placeholder at the earlier kickoff goes.
        ("2019-20", 1, 10, 5, 0, ts(5), 0, 50, "A"),
        ("2019-20", 1, 10, 7, 90, ts(19), 6, 52, "A"),
        # An exact repeat collapses.
        ("2019-20", 1, 11, 6, 30, ts(12), 2, 51, "A"),
        ("2019-20", 1, 11, 6, 30, ts(12), 2, 51, "A"),
        # A double gameweek for element 2, and a long gap before a restart.
        ("2019-20", 2, 10, 7, 90, ts(19), 3, 60, "A"),
        ("2019-20", 2, 12, 7, 45, ts(21), 1, 60, "A"),
        ("2019-20", 2, 13, 9, 10, dt.datetime(2020, 3, 1, 15), 1, 61, "A"),
        # Null kickoff sorts last; null key parts form their own group.
        ("2019-20", 2, 14, 10, 0, None, 0, 61, "A"),
        ("2019-20", None, 15, 1, 0, ts(1), 0, 40, "B"),
    ]


def test_dedup_keeps_latest_and_is_idempotent(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    once = grain.dedup_latest(df)
    got = {(r.element, r.fixture): (r.gw, r.minutes) for r in once.collect()}
    assert got[(1, 10)] == (7, 90)
    assert once.count() == 7
    assert grain.dedup_latest(once).exceptAll(once).count() == 0
    assert once.exceptAll(grain.dedup_latest(once)).count() == 0


def test_sequence_features(spark):
    panel = grain.fixture_panel(spark.createDataFrame(rows(), SCHEMA))
    got = {(r.element, r.fixture): (r.match_index, r.days_since_prev, r.is_restart) for r in panel.collect()}
    assert got[(2, 10)] == (1, None, False)
    assert got[(2, 12)][0] == 2 and abs(got[(2, 12)][1] - 2.0) < 1e-9
    assert got[(2, 13)][2] is True
    assert got[(2, 14)] == (4, None, False)
    assert got[(None, 15)] == (1, None, False)


def test_rollup_takes_first_fixture_values(spark):
    panel = grain.fixture_panel(spark.createDataFrame(rows(), SCHEMA))
    r = {(x.element, x.gw): x for x in grain.gameweek_rollup(panel, sums=("minutes", "total_points"),
                                                               firsts=("value", "team")).collect()}
    dgw = r[(2, 7)]
    assert dgw.n_fixtures == 2 and dgw.minutes == 135 and dgw.total_points == 4 and dgw.value == 60
    assert dgw.first_kickoff == ts(19) and dgw.last_kickoff == ts(21)


def test_duplicates_and_double_gameweeks(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    dups = {(r.element, r.fixture): r.n for r in grain.duplicate_keys(df).collect()}
    assert dups == {(1, 10): 2, (1, 11): 2}
    panel = grain.fixture_panel(df)
    dg = grain.double_gameweeks(panel).collect()
    assert [(r.gw, r.clubs_doubled, r.fixtures_in_gw, r.players_affected) for r in dg] == [(7, 1, 2, 1)]
