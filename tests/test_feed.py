"""Feed captures: flattening, as-of selection, changes, capture files and streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday.operators import snapshots

PAYLOAD = (
    "file_name string, snapshot_time timestamp, landed_at timestamp, "
    "events array<struct<id:int,is_current:boolean,is_next:boolean,deadline_time:string>>, "
    "teams array<struct<id:bigint,short_name:string>>, "
    "elements array<struct<id:bigint,web_name:string,first_name:string,second_name:string,team:bigint,"
    "element_type:int,status:string,chance_of_playing_this_round:int,chance_of_playing_next_round:int,"
    "news:string,news_added:string,now_cost:int,cost_change_event:int,selected_by_percent:string,form:string,"
    "minutes:int,starts:int,total_points:int,transfers_in_event:int,transfers_out_event:int,ep_this:string,ep_next:string>>"
)


def el(i, status="a", chance=None, news=""):
    return (i, f"P{i}", "F", "S", 1, 2, status, chance, chance, news, None, 50, 0, "1.0", "0", 0, 0, 0, 0, 0, None, "1.0")


def events(next_gw):
    out = []
    for g in (1, 2, 3):
        out.append((g, g == next_gw - 1, g == next_gw, f"2025-08-{8 * g:02d}T17:30:00Z"))
    return out


def t(day, hour=6):
    return dt.datetime(2025, 8, day, hour)


def payloads(spark):
    teams = [(1, "ABC")]
    rows = [
        ("f1", t(7), t(7), events(1), teams, [el(1), el(2, "d", 75)]),
        ("f2", t(7, 18), t(7, 18), events(1), teams, [el(1, "i", 0, "Knock"), el(2, "d", 50)]),
        # Re-landed copy of f2 two days later: ignored.
        ("f2", t(7, 18), t(9, 18), events(1), teams, [el(1, "i", 0, "Knock"), el(2, "d", 50)]),
        # Identical copy in the same landing: counted once.
        ("f3", t(8, 6), t(8, 6), events(1), teams, [el(1, "a"), el(2, "a")]),
        ("f3", t(8, 6), t(8, 6), events(1), teams, [el(1, "a"), el(2, "a")]),
        # After the gw1 deadline: next is gw2.
        ("f4", t(9), t(9), events(2), teams, [el(1), el(2, "s")]),
        # Landed after its own deadline although taken before it.
        ("f5", t(16, 6), t(16, 20), events(2), teams, [el(1, "u"), el(2)]),
        ("f6", t(17), t(17), events(3), teams, [el(1), el(2)]),
    ]
    return spark.createDataFrame(rows, PAYLOAD)


def test_flatten_counts_each_file_once(spark):
    log = snapshots.flatten_snapshots(payloads(spark))
    assert log.count() == 12
    r = log.filter((F.col("element") == 1) & (F.col("snapshot_time") == t(7))).first()
    assert (r.team, r.season, r.current_gw, r.next_gw) == ("ABC", "2025-26", None, 1)
    assert r.hours_to_deadline == 35.5


def test_last_capture_before_deadline(spark):
    best = {(r.next_gw, r.element): r for r in snapshots.last_before_deadline(snapshots.flatten_snapshots(payloads(spark))).collect()}
    assert best[(1, 1)].snapshot_time == t(8, 6) and best[(1, 1)].status == "a"
    assert best[(2, 1)].snapshot_time == t(16, 6) and best[(2, 1)].status == "u"


def test_availability_change(spark):
    ch = {(r.snapshot_time, r.element): r for r in snapshots.availability_change(snapshots.flatten_snapshots(payloads(spark))).collect()}
    r = ch[(t(7, 18), 2)]
    assert (r.chance, r.prev_chance, r.delta, r.delta_24h) == (50, 75, -25, -25)
    assert ch[(t(7), 1)].prev_chance is None and ch[(t(7), 1)].delta_24h is None
    # The first gw2 capture has no earlier capture for gw2 within 24 hours.
    assert ch[(t(9), 2)].delta_24h is None


def _land(spark, df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
