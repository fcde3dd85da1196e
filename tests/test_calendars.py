"""Club calendars over several competitions and the two rest measures."""

from __future__ import annotations

import datetime as dt

from matchday.operators import calendars


def d(m, day):
    return dt.date(2022, m, day)


def test_country_tags(spark):
    df = spark.createDataFrame(
        [("Continental League", "eng Northbridge Utd"), ("Continental League", "Porto Ventos pt"),
         ("National Cup", "Harbourside"), ("Continental League", "Real Club"), ("League Cup", "fr Lyon")],
        "Competition_Name string, raw_name string",
    )
    got = {r.raw_name: (r.tag, r.club, r.is_english) for r in calendars.parse_tagged_names(df, "raw_name").collect()}
    assert got["eng Northbridge Utd"] == ("eng", "Northbridge Utd", True)
    assert got["Porto Ventos pt"] == ("pt", "Porto Ventos", False)
    assert got["Harbourside"] == (None, "Harbourside", True)
    assert got["Real Club"] == (None, "Real Club", False)
    assert got["fr Lyon"] == ("fr", "Lyon", False)


def calendar(spark):
    rows = [
        ("2022-23", "A", d(8, 6), "PL"), ("2022-23", "A", d(8, 10), "League Cup"),
        ("2022-23", "A", d(8, 13), "PL"), ("2022-23", "A", d(8, 13), "National Cup"),
        ("2022-23", "A", d(8, 20), "PL"),
        ("2022-23", "B", d(8, 6), "PL"), ("2022-23", "B", d(8, 14), "PL"),
    ]
    return spark.createDataFrame(rows, "season string, team string, date date, competition string")


def test_dual_rest_and_flags(spark):
    rest = {(r.team, r.date): r for r in calendars.club_rest(calendar(spark)).collect()}
    first = rest[("A", d(8, 6))]
    assert first.true_rest is None and first.club_rest_pl is None and first.hidden_fixture is False
    mid = rest[("A", d(8, 13))]
    assert (mid.true_rest, mid.club_rest_pl, mid.hidden_fixture, mid.short_rest_true, mid.rest_overstatement) == (3, 7, True, True, 4)
    last = rest[("A", d(8, 20))]
    assert (last.true_rest, last.club_rest_pl, last.hidden_fixture) == (7, 7, False)
    assert rest[("B", d(8, 14))].club_rest_pl == 8
    assert len(rest) == 5
    assert calendars.rest_violations(calendars.club_rest(calendar(spark))).count() == 0


def test_violations_found(spark):
    bad = spark.createDataFrame(
        [("s", "A", d(8, 6), 9, 7), ("s", "A", d(8, 7), 1, 1), ("s", "A", d(8, 7), 1, 1)],
        "season string, team string, date date, true_rest int, club_rest_pl int",
    )
    kinds = sorted((r.kind, r.n) for r in calendars.rest_violations(bad).collect())
    assert kinds == [("duplicate_club_date", 2), ("rest_order", 1)]


def test_crosstab_is_lower_triangular(spark):
    tab = calendars.rest_crosstab(calendars.club_rest(calendar(spark))).collect()
    order = ["<=3", "4", "5", "6-7", "8+"]
    cols = ["n_le3", "n_4", "n_5", "n_6_7", "n_8plus"]
    for r in tab:
        i = order.index(r.pl_bucket)
        assert all(r[c] is None for c in cols[i + 1:])


def test_attach_rest_keeps_rows(spark):
    panel = spark.createDataFrame(
        [("2022-23", 1, 1, "A", dt.datetime(2022, 8, 13, 23, 30)), ("2022-23", 2, 1, None, dt.datetime(2022, 8, 13, 15)),
         ("2019-20", 3, 1, "A", dt.datetime(2019, 8, 13, 15))],
        "season string, element int, fixture int, team string, kickoff_time timestamp",
    )
    out = calendars.attach_rest(panel, calendars.club_rest(calendar(spark)))
    assert out.count() == 3
    got = {r.element: (r.true_rest, r.calendar_complete) for r in out.collect()}
    assert got == {1: (3, True), 2: (None, True), 3: (None, False)}
