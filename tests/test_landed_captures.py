"""Captures as they land: the growing log, and the health of each capture as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_feed import PAYLOAD, el, events

from matchday import runtime
from matchday.operators import snapshots
from matchday.plans import stages
from matchday.sources import snapshot_log
from matchday.streaming import health


def _at(day: float) -> dt.datetime:
    return dt.datetime(2025, 8, 4) + dt.timedelta(days=day)  # a Monday


@pytest.fixture(scope="module")
def payloads(spark):
    """Made-up captures: one in two parts, copies, one that lands again, a late one, an empty one and a thin one."""
    teams = [(1, "ABC")]
    row = lambda name, taken, landed, ids: (name, _at(taken), _at(landed), events(1), teams, [el(i, "d" if i % 3 == 0 else "a", 75 if i % 3 == 0 else None, "Knock" if i == 3 else "") for i in ids])
    rows = [
        row("a", 0, 0.1, range(10)), row("b", 1, 1.1, range(6)), row("b", 1, 1.1, range(6, 12)), row("b", 1, 1.1, range(6)),
        row("d", 3, 3.1, range(4)), row("c", 2, 3.2, range(9)), row("a", 0, 6.9, range(10)), row("e", 7.5, 7.6, []),
        row("f", 8, 8.1, range(3)), row("b", 1, 9, range(20)), row("g", 8.5, 8.6, range(2)), row("g2", 8.5, 15, range(2, 9)),
    ]
    return spark.createDataFrame(rows, PAYLOAD)


def _files(folder) -> dict:
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in folder.rglob("*.parquet")}


def test_weeks_append_what_is_new_and_a_repeated_week_adds_nothing(spark, payloads, tmp_path):
    folder = str(tmp_path / "log")
    weeks = [dt.date(2025, 8, 4), dt.date(2025, 8, 11), dt.date(2025, 8, 18)]
    first = snapshot_log.append_week(payloads, folder, weeks[0])
    kept = _files(tmp_path / "log")
    assert first == {"week": weeks[0], "files_landed": 4, "files_new": 4, "rows_added": 35, "log_rows": 35}
    found = [tuple(r) for r in snapshot_log.append_all_weeks(payloads, folder).collect()]
    assert found == [(weeks[0], 4, 4, 0, 35), (weeks[1], 4, 3, 5, 40), (weeks[2], 1, 1, 7, 47)]
    assert kept.items() <= _files(tmp_path / "log").items()
    log, whole = snapshot_log.read_log(spark, folder), snapshots.flatten_snapshots(payloads)
    columns = whole.columns
    assert log.select(columns).exceptAll(whole).count() == whole.exceptAll(log.select(columns)).count() == 0


def _expected(payloads) -> dict:
    """Health of every capture, from all landings at once."""
    first: dict = {}
    for r in sorted(payloads.collect(), key=lambda r: r.landed_at):
        name, taken, landed = r.file_name, r.snapshot_time, r.landed_at
        if first.setdefault(name, (taken, landed, {}))[1] == landed:
            first[name][2].update({e.id: e for e in r.elements})
    out = {}
    for taken in {f[0] for f in first.values()}:
        files = [f for f in first.values() if f[0] == taken]
        landed, players = max(f[1] for f in files), {k: e for f in files for k, e in f[2].items()}
        older = [f for f in first.values() if f[0] < taken and f[1] < landed]
        newest = max((f[0] for f in older), default=None)
        prev = None if newest is None else sum(len(f[2]) for f in older if f[0] == newest)
        out[taken] = (landed, len(players), sum(e.status != "a" for e in players.values()), sum((e.chance_of_playing_next_round or 100) < 100 for e in players.values()),
                      sum(e.news != "" for e in players.values()), prev, prev is not None and len(players) < prev / 2)
    return out


def test_the_stored_log_grows_by_new_captures_only(spark, payloads, tmp_path):
    data = str(tmp_path / "data")
    table = f"{data}/snapshot_payloads.parquet"

    def log_matches_all_captures() -> dict:
        log, whole = stages.snapshot_log(spark, data), snapshots.flatten_snapshots(spark.read.parquet(table))
        assert log.schema == whole.schema and log.exceptAll(whole).count() == whole.exceptAll(log).count() == 0
        return {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in log.inputFiles()}
    early = F.col("landed_at") < _at(7)
    payloads.filter(early).write.parquet(table)
    first = log_matches_all_captures()
    assert first == log_matches_all_captures()
    payloads.filter(~early).write.mode("append").parquet(table)
    grown = log_matches_all_captures()
    assert first.items() < grown.items()
    # Without its files of the first days the table is another one.
    payloads.filter(~early).write.mode("overwrite").parquet(table)
    assert not set(log_matches_all_captures()) & set(grown)


def test_a_log_without_captures_has_no_rows(spark, payloads, tmp_path):
    payloads.limit(0).write.parquet(f"{tmp_path}/snapshot_payloads.parquet")
    assert stages.snapshot_log(spark, str(tmp_path)).count() == 0


def test_rows_that_list_all_players_are_not_shuffled(spark, tmp_path, capsys):
    # A made-up capture, split over two rows of which one came twice.
    row = lambda i: f"""SELECT 'a' AS file_name, timestamp'2025-08-01 06:00:00Z' AS snapshot_time, timestamp'2025-08-01 06:01:00Z' AS landed_at,
        array(named_struct('id', 1, 'is_current', false, 'is_next', true, 'deadline_time', '2025-08-02T06:00:00Z')) AS events,
        array(named_struct('id', 7L, 'short_name', 'ABC')) AS teams,
        array(named_struct({", ".join(f"'{f}', {i if f == 'id' else 7}L" for f in snapshots.ELEMENT_FIELDS)})) AS elements"""
    spark.sql(" UNION ALL ".join(row(i) for i in (1, 2, 2))).write.parquet(str(tmp_path / "landed"))
    log = snapshots.flatten_snapshots(spark.read.parquet(str(tmp_path / "landed")))
    log.explain("formatted")
    shuffles = [step for step in capsys.readouterr().out.split("\n\n") if " Exchange" in step.split("\n")[0]]
    assert shuffles and not any("elements#" in step for step in shuffles)
    assert sorted((r["element"], r["team"]) for r in log.collect()) == [(1, "ABC"), (2, "ABC")]


def test_single_rows_are_read_only_within_the_block(spark):
    before = spark.conf.get(runtime.READ_AT_ONCE)
    with runtime.rows_read_singly(spark):
        assert spark.conf.get(runtime.READ_AT_ONCE) == "1"
    assert spark.conf.get(runtime.READ_AT_ONCE) == before
