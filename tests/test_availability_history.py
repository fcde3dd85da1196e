"""The history of feed states after each arrival day, against runs found in a plain loop; captures are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from test_feed import PAYLOAD, el, events

from matchday.sources import availability_history as history

START = dt.datetime(2025, 8, 4, 6)


@pytest.fixture(scope="module")
def payloads(spark):
    """Twenty captures with few states; some players are not listed, some captures land days late, one lands twice."""
    rng = random.Random(5)
    rows = []
    for i in range(20):
        taken = START + dt.timedelta(hours=12 * i)
        listed = [el(p, *rng.choice([("a", None, ""), ("a", None, None), ("d", 75, "Knock")])) for p in range(6) if rng.random() < 0.8]
        rows.append((f"f{i}", taken, taken + dt.timedelta(hours=rng.choice([0, 0, 0, 30, 70])), events(1), [(1, "ABC")], listed))
    rows.append((*rows[2][:2], rows[2][2] + dt.timedelta(days=4), *rows[2][3:]))
    return spark.createDataFrame(rows, PAYLOAD)


def _runs(states) -> set:
    out = set()
    for (season, element), own in groupby(sorted(states, key=lambda r: (r.season, r.element, r.snapshot_time)), lambda r: (r.season, r.element)):
        runs = [(state, [r.snapshot_time for r in run]) for state, run in groupby(own, lambda r: tuple(r[c] for c in history.STATE))]
        for (state, times), following in zip(runs, [*runs[1:], None]):
            out.add((season, element, times[0], following and following[1][0], len(times), *state))
    return out


def test_every_day_equals_the_history_of_all_files_so_far(spark, payloads, tmp_path):
    folder, landed = str(tmp_path / "history"), history.arrivals(payloads).persist()
    states = landed.collect()
    days = sorted({r.arrived for r in states})
    assert any(a.snapshot_time < b.snapshot_time and a.arrived > b.arrived for a in states for b in states)
    for day in days:
        assert history.add_day(landed, folder, day)
        found = history.read_history(spark, folder).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == _runs([r for r in states if r.arrived <= day])
    files = {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    history.add_all_days(landed, folder)
    assert not history.add_day(landed, folder, days[3])
    assert files == {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    middle = history.read_history(spark, folder, days[2]).collect()
    assert set(map(tuple, middle)) == _runs([r for r in states if r.arrived <= days[2]])


def test_a_day_is_not_added_after_later_ones(spark, payloads, tmp_path):
    landed = history.arrivals(payloads)
    first, last = landed.agg(F.min("arrived"), F.max("arrived")).first()
    history.add_day(landed, str(tmp_path), last)
    with pytest.raises(ValueError, match="already covers"):
        history.add_day(landed, str(tmp_path), first)


def test_no_history_yet(spark, tmp_path):
    with pytest.raises(ValueError, match="no history"):
        history.read_history(spark, str(tmp_path / "none"))
