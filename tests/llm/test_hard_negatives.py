"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from matchday.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<double>, score string, slot int"


def _expected(rows, anchors, positives=5, negatives=10) -> set[tuple]:
    held = [(i, label, np.array(v)) for i, label, v in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, own, vector in held:
        if anchor % anchors == 0:
            scored = sorted((-int(vector @ v), i, label) for i, label, v in held if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
                fits = [s for s in scored if s[2] != own and 30 * -score <= 100 * -s[0] <= 90 * -score]
                found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)}
    return found


def _found(spark, rows, anchors) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return [tuple(r) for r in hn.hard_negatives(spark, table, F.col("vec_id") % anchors == 0).collect()]


def _made_up(count: int) -> list[tuple]:
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 20, (6, 8))
    rows = [(int(i), int(rng.integers(4)), np.floor(centres[i % 6] + rng.normal(0, 12, 8)).tolist()) for i in rng.permutation(count)]
    common = rows[0][2]
    return [(i, label, common if i % 5 == 1 else v) for i, label, v in rows]


def test_results_match_scoring_everything(spark):
    rows = _made_up(900) + [(1000, None, [1.0] * 8), (1001, 1, None), (1002, 2, [1.0, None] * 4), (1003, 1, [float("nan")] * 8),
                            (1004, 3, [float("inf")] * 8), (1005, 0, [0.0] * 8), (1008, 77, [3.0] * 8), (1012, 1, [0.0] * 8)]
    found = _found(spark, rows, 4)
    assert len(found) == len(set(found)) > 1000 and set(found) == _expected(rows, 4)


def test_several_blocks_of_anchors_and_early_stops_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_VALUES", 300)
    monkeypatch.setattr(hn, "STEP", 16)
    rows = _made_up(400)
    assert set(_found(spark, rows, 3)) == _expected(rows, 3)


def test_walks_end_before_the_list_does():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(c, 1, (2000, 4)) for c in ([90, 0, 0, 0], [0, 90, 0, 0], [0, 0, 90, 0])])
    rows = hn.Rows(np.arange(6000), np.zeros(6000, int), vectors)
    anchors = hn.Rows(np.arange(0, 6000, 100), np.zeros(60, int), vectors[::100])
    anywhere = np.full((60, 1), np.inf)
    search = hn.Search(anchors, hn.direction_groups(anchors.vectors), True, -anywhere, anywhere, 5)
    scored, best = [], search.start()
    add = best.add
    best.add = lambda slot, scores, ids: (scored.append(len(ids)), add(slot, scores, ids))
    search.walk(rows, best)
    exact = np.sort(np.where(anchors.ids[:, None] == rows.ids, -np.inf, anchors.vectors @ vectors.T), axis=1)[:, :-6:-1]
    assert np.allclose(best.scores, exact) and len(scored) < len(search.groups) * 6000 / hn.STEP / 2


def test_shorter_vectors_repeated_ids_and_empty_tables(spark):
    assert _found(spark, [], 1) == [] and _found(spark, [(0, 1, [1.0])], 1) == []
    rows = [(0, 1, [9.0, 1.0]), (1, 1, [10.0]), (2, 2, [5.0, 0.0]), (2, 2, [5.0, 0.0]), (3, 2, [8.5])]
    assert set(_found(spark, rows, 10)) == {(0, 1, 1, 3, 90.0, 76.5), (0, 1, 2, 2, 90.0, 45.0)}


def test_large_whole_numbers_are_scored_exactly(spark):
    # Scores near 10^17, where doubles are 16 apart.
    rows = [(i, label, [1e8 * x + i for x in v]) for i, label, v in _made_up(300)]
    rows = [(i, label, [x // 8 for x in v]) for i, label, v in rows]
    held = [(i, label, [int(x) for x in v]) for i, label, v in rows]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {tuple(r) for r in hn.hard_negatives(spark, table, F.col("vec_id") % 30 == 0, whole=True).collect()}
    expected = set()
    for anchor, own, vector in held:
        if anchor % 30 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in held if i != anchor)
            for s, positive, _ in [x for x in scored if x[2] == own][:5]:
                fits = [x for x in scored if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s]
                expected |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits[:10], 1)}
    assert len(found) > 100 and found == expected
    assert max(r[4] for r in found) > 2**55
