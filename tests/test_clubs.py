"""Clubs found from the other side's rows, against a plain search through made-up fixtures."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from matchday.operators import clubs

PANEL = "season string, element int, fixture int, was_home boolean, opponent_team int, team string, kickoff_time timestamp"
DAY = dt.datetime(2022, 8, 6, 23, 30)


def _rows(season: str, named: bool) -> list[tuple]:
    """Four clubs that play each other; some rows lack a value or name a wrong opponent."""
    rng = random.Random(season)
    rows, fixture = [], 0
    for home in range(1, 5):
        for away in range(1, 5):
            if home != away:
                fixture += 1
                kickoff = DAY + dt.timedelta(days=fixture * 2)
                for club, other in ((home, away), (away, home)):
                    for element in range(club * 10, club * 10 + 5):
                        rows.append((season, element, fixture if rng.random() > 0.03 else None, rng.choice([None] + [club == home] * 20),
                                     rng.choice([None, 1, *[other] * 8]), rng.choice([None, f"Club {club}"]) if named else None,
                                     kickoff if rng.random() > 0.05 else None))
    return rows


def _most(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def test_numbers_names_and_rest(spark):
    rows = _rows("2019-20", False) + _rows("2022-23", True)
    # A fixture with players of one side only, and a row with nothing but its season.
    rows += [("2022-23", 99, 77, True, 3, None, DAY), ("2022-23", None, None, None, None, None, None)]
    number = [_most(o[4] for o in rows if o[0] == r[0] and o[2] == r[2] and o[3] == (not r[3])) if None not in (r[2], r[3]) else None for r in rows]
    expected = []
    for r, club_id in zip(rows, number):
        same = [o for o, n in zip(rows, number) if o[0] == r[0] and n is not None and n == club_id]
        before = [o[6].date() for o in same if o[6] and r[6] and o[6].date() < r[6].date()]
        expected.append((*r[:3], club_id, r[5] or _most(o[5] for o in same), (r[6].date() - max(before)).days if before else None))
    found = [tuple(r) for r in clubs.recover_clubs(spark.createDataFrame(rows, PANEL)).collect()]
    assert Counter(found) == Counter(expected)
    assert {r[4] for r in found if r[0] == "2019-20"} == {None} and any(r[5] for r in found if r[0] == "2019-20")
