"""A quality classifier made of short readable rules over text statistics.

Shallow trees are boosted on a bounded labelled sample, every path in them
becomes a conjunctive rule such as ``symbol_share > 0.1 AND words > 12``, and
a logistic regression with an L1 penalty keeps the few rules that matter.  The
result compiles to one Spark expression over the statistics, so scoring a
corpus is a projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.shingles import ShingleHasher
from matchday.llm.tables import slices, text_bytes

SLICE_BYTES = 1 << 18
TRAINING_ROWS = 20_000
STATISTICS = ("words", "word_bytes", "distinct_share", "repeat_share", "symbol_share", "upper_share", "digit_share",
              "stop_share", "comma_share", "shout_share", "bar_share", "line_words")


def _classes() -> dict[str, np.ndarray]:
    def of(chars: bytes) -> np.ndarray:
        table = np.zeros(256, np.int32)
        table[list(chars)] = 1
        return table
    return {"symbol": of(b"#*$%&|<>@^~=_{}[]\\/"), "upper": of(bytes(range(65, 91))), "digit": of(bytes(range(48, 58))),
            "stop": of(b".?"), "comma": of(b",;:"), "shout": of(b"!"), "bar": of(b"|"), "line": of(b"\n")}


def text_measures(raw: np.ndarray, bounds: np.ndarray, hasher: ShingleHasher) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all are 0 for a text without words."""
    hashes, first = hasher.words(raw, bounds)
    words = np.diff(first)
    total = np.zeros(len(raw) + 1, np.int64)

    def count(table: np.ndarray) -> np.ndarray:
        np.cumsum(table[raw], out=total[1:])
        return np.diff(total[bounds])
    n = {name: count(table) for name, table in _classes().items()}
    solid = np.maximum(count((~hasher.blank).astype(np.int32)), 1)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[first])
    some = np.maximum(words, 1)
    rows = np.stack([words, solid / some, distinct / some, repeats / some, n["symbol"] / solid, n["upper"] / solid,
                     n["digit"] / solid, n["stop"] / some, n["comma"] / some, n["shout"] / some, n["bar"] / some,
                     words / (n["line"] + 1)], axis=1)
    return np.where(words[:, None] > 0, rows, 0.0)


def _measure() -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(1)
        for part in slices(batches, "text", SLICE_BYTES):
            rows = text_measures(*text_bytes(part.column("text")), hasher)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c) for c in np.ascontiguousarray(rows.T))],
                                             ["doc_id", *STATISTICS])
    return run


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every whole text; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measure(), "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, bound)`` tests and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float

    def column(self) -> Column:
        met = F.lit(True)
        for name, above, bound in self.tests:
            met = met & ((F.col(name) > bound) if above else (F.col(name) <= bound))
        return met


@dataclass(frozen=True)
class RuleModel:
    """The kept rules; their weights and the bias add up to the log-odds of the positive label."""

    bias: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        odds = F.lit(self.bias)
        for rule in self.rules:
            odds = odds + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _paths(binned: np.ndarray, rest: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int,
           path: tuple = ()) -> Iterator[tuple[tuple, np.ndarray]]:
    """Split rows to reduce the squared residual; yield every node's path with its rows."""
    if path:
        yield path, rows
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, None, None)
    mean = rest[rows].mean()
    for f in features:
        n = np.bincount(binned[rows, f], minlength=32).cumsum()[:-1]
        s = np.bincount(binned[rows, f], rest[rows] - mean, minlength=32).cumsum()[:-1]
        gain = np.where((n >= 8) & (len(rows) - n >= 8), s * s * (1 / np.maximum(n, 1) + 1 / np.maximum(len(rows) - n, 1)), 0)
        if gain.max() > best[0]:
            best = gain.max(), f, int(gain.argmax())
    _, f, cut = best
    if f is not None:
        low = binned[rows, f] <= cut
        yield from _paths(binned, rest, rows[low], features, depth - 1, (*path, (int(f), False, cut)))
        yield from _paths(binned, rest, rows[~low], features, depth - 1, (*path, (int(f), True, cut)))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit the ensemble on statistics ``x`` and labels ``y`` in {0, 1}.

    Without both labels present the model is the share of ones for everybody.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(bias, ())
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    odds, found = np.full(len(y), bias), {}
    for _ in range(trees):
        rest = y - 1 / (1 + np.exp(-odds))
        rows = np.flatnonzero(rng.random(len(y)) < 0.6)
        features = rng.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False)
        for path, _ in _paths(binned, rest, rows, features, depth):
            met = np.logical_and.reduce([(binned[:, f] > c) == above for f, above, c in path])
            found.setdefault(np.packbits(met).tobytes(), (path, met))
            if len(path) == depth:
                odds[met] += 0.5 * np.clip(4 * rest[met].mean(), -1, 1)
    paths, design = [p for p, _ in found.values()], np.stack([m for _, m in found.values()], axis=1).astype(np.float32)
    scale = np.maximum(design.std(axis=0), 1e-3)
    weights, bias = _lasso((design - design.mean(axis=0)) / scale, y, penalty)
    weights = weights / scale
    bias -= float(weights @ design.mean(axis=0))
    kept = np.flatnonzero(weights)
    return RuleModel(bias, tuple(
        Rule(tuple((STATISTICS[f], above, float(cuts[f][c])) for f, above, c in paths[k]), float(weights[k])) for k in kept))


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient for logistic loss with an L1 penalty; the bias is free."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 4 * len(x) / (1.05 * float(np.linalg.norm(x @ v)) ** 2)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        new = ahead - rate * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y)) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w[:-1].astype(float), float(w[-1])


def train_on_labels(statistics: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on ``labels(doc_id, label)``, at most ``max_rows`` of them, picked by a hash of their id."""
    # Ids are picked before their statistics are joined, so only the picked rows travel.
    picked = labels.filter("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (statistics.join(picked, "doc_id").select("doc_id", "label", *STATISTICS).toPandas()
            .sort_values(["doc_id", "label", *STATISTICS]).drop(columns="doc_id").to_numpy(float))
    return fit_rules(rows[:, 1:], rows[:, 0])
