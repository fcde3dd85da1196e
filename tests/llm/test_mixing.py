"""Mixing sources: targets against the rule applied step by step, rates, rounding, and awkward tables."""

from __future__ import annotations

import re

import numpy as np
import pytest

from matchday.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, size string, part string"


def _table(spark, rows):
    """Made-up documents of the given numbers of words; columns named as the operator's own ride along."""
    return spark.createDataFrame([(i, s, None if n is None else " ".join(["word"] * n), "x", "y") for i, (s, n) in enumerate(rows)], SCHEMA)


def _targets(sizes: dict, weights, most) -> dict:
    """Share by weight, stop full sources, and share again what is left until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        level = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        shares = {s: most * sizes[s] if s in full else level * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        above = {s for s in order if s not in full and shares[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return shares
        full |= above


def test_every_source_meets_its_target(spark):
    rng = np.random.default_rng(5)
    rows = [(s, int(n)) for s, many in (("a", 300), ("b", 900), ("é", 40), (None, 30), ("z", 5)) for n in rng.lognormal(4, 1, many)]
    rows += [("b", 77)] * 2500 + [("a", 4000), ("b", None), ("a", 0), ("none", 0)]
    got = mix_sources(spark, _table(spark, rows), (5, 2, 1)).toPandas()
    assert sorted(got.doc_id) == list(range(len(rows)))
    assert got.set_index("doc_id")["size"].sort_index().tolist() == [n or 0 for _, n in rows]
    sizes: dict = {}
    for source, n in rows:
        sizes[source] = sizes.get(source, 0) + (n or 0)
    targets = _targets(sizes, (5, 2, 1), 3)
    for source, want in targets.items():
        own = got[got.source.isna() if source is None else got.source == source]
        assert own.target.tolist() == pytest.approx([want] * len(own)) and set(own.source_size) == {sizes[source]}
        assert own.taken.sum() == pytest.approx(want, rel=0.01, abs=5)
    assert got.copies.between(0, 3).all() and (got.taken == got.copies * got["size"]).all()
    again = mix_sources(spark, _table(spark, rows).repartition(7), (5, 2, 1)).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(got.doc_id, got.copies))


def test_rates_tilt_exponentially_with_length_and_keep_the_length_profile(spark):
    rows = [("a", n) for n in (64, 90, 127, 300) for _ in range(1000)] + [("b", 10_000)] * 100
    got = mix_sources(spark, _table(spark, rows), (1, 4)).toPandas()
    rate = got[got.source == "a"].groupby("size").copies.mean()
    ratio = (got[got.source == "a"].target / got[got.source == "a"].source_size).iloc[0]
    assert np.log(rate[90]) / np.log(rate[64]) == pytest.approx(90 / 64, abs=0.05)
    assert rate[300] == pytest.approx(ratio, abs=0.002)


def test_an_empty_table_and_texts_without_words(spark):
    assert mix_sources(spark, _table(spark, []), (5, 2, 1)).count() == 0
    got = mix_sources(spark, _table(spark, [("a", None), ("b", 0)]), (5, 2, 1)).toPandas()
    assert got.taken.tolist() == [0, 0] and got.target.tolist() == [0, 0]


def test_a_very_long_text_is_counted_whole(spark):
    text = "wörd x \t\r\n" * 400_000
    got = mix_sources(spark, spark.createDataFrame([(1, "a", text), (2, "b", "one two")], "doc_id long, source string, text string"), (1,))
    assert {r.doc_id: r.size for r in got.collect()} == {1: len(re.findall(r"[^\x20\x09-\x0D]+", text)), 2: 2}
