"""Absence spells, calibration and reconciliation against plain loops over made-up players."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from matchday.operators import availability

LOG = ("season string, element bigint, snapshot_time timestamp, status string, current_gw int, minutes int, starts int, total_points int")
PANEL = "season string, element int, fixture int, gw int, kickoff_time timestamp, minutes int, starts int, total_points int"
START = dt.datetime(2025, 8, 1, 6)
SEASON = "2025-26"


def _day(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def test_spells_of_a_player(spark):
    statuses = "a d i . a a . n a i".split()  # the dots stand for captures that don't list the player
    log = [(SEASON, 1, _day(i), None if s == "n" else s, 1, 0, 0, 0) for i, s in enumerate(statuses) if s != "."]
    log += [(SEASON, 2, _day(0), "a", 1, 0, 0, 0)]
    fixtures = [(0.5, 90), (1, 0), (2.5, 0), (3.5, 5), (4, 70), (8, None), (8, 44), (9, 0), (12, 0), (None, 0)]
    panel = [(SEASON, 1, i, 1, None if d is None else _day(d), m, 0, 0) for i, (d, m) in enumerate(fixtures)]
    found = availability.absence_spells(spark.createDataFrame(log, LOG), spark.createDataFrame(panel, PANEL)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        (_day(1), _day(4), "d", 2, 2, 70), (_day(7), _day(8), None, 1, 0, None), (_day(9), None, "i", 1, 2, None)]


def _random_tables(seed: int):
    rng = random.Random(seed)
    log, panel = [], []
    for element in range(1, 30):
        for half_day in range(60):
            if rng.random() < 0.8:
                log.append((SEASON, element, _day(half_day / 2), rng.choice(["a", "a", "a", "i", "d", None]), half_day // 8 + 1,
                            rng.choice([None, 90, 180]), half_day // 20, half_day // 20))
        for fixture in range(8):
            if rng.random() < 0.8:
                panel.append((SEASON, element, fixture, rng.choice([None, fixture + 1, fixture + 1, 3]), _day(fixture * 4 + 0.1), rng.choice([0, 90, None]), rng.choice([0, 1]), 1))
    return log, panel


def test_spells_never_overlap_and_cover_every_flagged_capture(spark):
    log, panel = _random_tables(1)
    spells = availability.absence_spells(spark.createDataFrame(log, LOG), spark.createDataFrame(panel, PANEL)).collect()
    by_player = defaultdict(list)
    for s in spells:
        by_player[s.element].append(s)
    for own in by_player.values():
        own.sort(key=lambda s: s.spell_start)
        assert all(a.spell_end is not None and a.spell_end < b.spell_start for a, b in zip(own, own[1:]))
        for s in own:
            inside = [r for r in panel if r[1] == s.element and r[4] >= s.spell_start and (s.spell_end is None or r[4] < s.spell_end)]
            assert s.fixtures_missed == sum(r[5] == 0 for r in inside)
            later = sorted((r[4], r[2], r[5]) for r in panel if r[1] == s.element and s.spell_end is not None and r[4] >= s.spell_end)
            assert s.return_minutes == (later[0][2] if later else None)
    assert sum(s.captures for s in spells) == sum(r[3] != "a" for r in log)


def test_reconciliation_compares_totals_so_far(spark):
    log, panel = _random_tables(2)
    found = availability.feed_reconciliation(spark.createDataFrame(log, LOG), spark.createDataFrame(panel, PANEL)).collect()
    latest = {}
    for r in sorted(log, key=lambda r: r[2]):
        latest[r[1], r[4]] = r[5:]
    want = set()
    for (element, gw), feed in latest.items():
        if any(r[3] == gw for r in panel):
            so_far = [r for r in panel if r[1] == element and r[3] is not None and r[3] <= gw]
            archive = tuple(sum(r[i] or 0 for r in so_far) for i in (5, 6, 7))
            if feed != archive:
                want.add((SEASON, element, gw, feed[0], archive[0], feed[1], archive[1], feed[2], archive[2]))
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_calibration_counts_player_gameweeks_once(spark):
    captures = spark.createDataFrame(
        [(SEASON, e, 1, s, c) for e, s, c in ((1, "a", None), (2, "a", 100), (3, "d", 75), (4, None, None), (5, "a", None), (6, "a", None))],
        "season string, element bigint, next_gw int, status string, chance_of_playing_next_round int")
    # Player 1 has a double gameweek, player 5 no minutes on record, player 6 no fixture.
    rows = [(1, 0), (1, 90), (2, 0), (3, 30), (4, 60), (5, None)]
    panel = spark.createDataFrame([(SEASON, e, i, 1, _day(1), m, 0, 0) for i, (e, m) in enumerate(rows)], PANEL)
    found = {(r.status, r.chance): tuple(r)[2:] for r in availability.calibration(captures, panel).collect()}
    assert found == {("a", 100): (2, 50.0, 50.0, -50.0), ("d", 75): (1, 100.0, 0.0, 25.0), (None, 100): (1, 100.0, 100.0, 0.0)}


def test_empty_tables(spark):
    log, panel = spark.createDataFrame([], LOG), spark.createDataFrame([], PANEL)
    assert availability.absence_spells(log, panel).count() == availability.feed_reconciliation(log, panel).count() == 0


def test_dates_that_news_announces(spark):
    cases = [
        ("Knock - Expected back 12 Oct", "2025-10-01", "2025-10-12"), ("suspended UNTIL 3 jan", "2025-12-20", "2026-01-03"),
        ("Expected back 28 Dec", "2026-01-02", "2025-12-28"), ("Expected back 2 Jul", "2025-12-31", "2025-07-02"),
        ("Expected back 29 Feb", "2025-08-01", "2024-02-29"), ("Expected back 29 Feb", "2026-03-01", "2028-02-29"),
        ("Expected back 31 Feb. Suspended until 3 Jan", "2025-12-20", None), ("Expected back soon. Suspended until 3 Jan", "2025-12-20", "2026-01-03"),
        ("Expected back 1 January", "2025-12-20", None), ("Expected back  1 Jan", "2025-12-20", None), ("Expected back 123 Jan", "2025-12-20", None),
        ("Expected back 00 Jan", "2025-12-20", None), ("", "2025-12-20", None), (None, "2025-12-20", None),
    ]
    rows = [(i, news, dt.datetime.fromisoformat(f"{taken}T23:30")) for i, (news, taken, _) in enumerate(cases)]
    found = spark.createDataFrame(rows, "i int, news string, snapshot_time timestamp").select("i", availability.announced_return().alias("date")).collect()
    assert {r.i: r.date and r.date.isoformat() for r in found} == {i: date for i, (_, _, date) in enumerate(cases)}


def test_announced_returns_against_the_real_ones(spark):
    said = lambda day: f"Expected back {day} Aug"
    states = [("d", said(5)), ("d", "Knock"), ("i", said(9)), ("i", said(9)), ("d", said(5)), ("a", said(20)), ("i", ""), ("a", ""), ("s", "Suspended until 12 Aug")]
    log = [(SEASON, 1, _day(i), status, news) for i, (status, news) in enumerate(states)] + [(SEASON, 2, _day(0), "a", "")]
    found = availability.return_date_accuracy(spark.createDataFrame(log, "season string, element bigint, snapshot_time timestamp, status string, news string"))
    date = lambda day: dt.date(2025, 8, day)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        (_day(0), date(5), date(5), 2, date(6), 1), (_day(8), date(12), date(12), 0, None, None)]
