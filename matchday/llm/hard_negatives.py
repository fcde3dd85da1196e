"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

Every anchor is compared with all rows, without computing all scores.  Anchors
of similar direction form a group.  For each group, the rows at hand are
sorted once by an upper bound: no member at most ``spread`` away from the
group's centre can meet a row at a smaller angle than the row's angle to the
centre less the spread.  Each member walks that shared list and stops where
the bound proves that nothing further on can enter its result.

Anchors are broadcast in blocks of bounded size, one scan of the table for
each block, so neither the table nor all anchors ever sit in one place.  No
step groups rows by label or by vector, so a very common one does no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace

BLOCK_VALUES = 1 << 20  # vector components in one broadcast block of anchors
STEP = 512  # rows that a walk scores at a time
SLACK = 1e-6  # of the largest possible score; covers rounding in the angles
EXACT = 2.0**53  # doubles hold all whole numbers up to here
LARGEST = np.iinfo(np.int64).max


@dataclass
class Rows:
    """Vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, dimensions: int) -> Rows:
        if isinstance(batch, pa.Table):
            batch = batch.combine_chunks()
        vectors = batch.column("vector")
        if isinstance(vectors, pa.ChunkedArray):
            vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], pa.list_(pa.float64()))
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(),
                   np.asarray(vectors.flatten()).reshape(-1, dimensions))


def direction_groups(vectors: np.ndarray, turns: int = 4) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Spherical k-means: ``(members, unit centre, spread)`` of about as many groups as each has members."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(length > 0, length, 1)[:, None]
    count = max(1, round(len(vectors) ** 0.5))
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(turns):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        norm = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), centres)
    nearest = (unit @ centres.T).argmax(axis=1)
    groups = []
    for k in np.unique(nearest):
        members = np.flatnonzero(nearest == k)
        angles = np.arccos(np.clip(unit[members] @ centres[k], -1, 1))
        groups.append((members, centres[k], float(np.where(length[members] > 0, angles, 0).max())))
    return groups


def inner_products(anchors: np.ndarray, rows: np.ndarray, whole: bool) -> np.ndarray:
    """Scores of all pairs; with ``whole`` as 64-bit integers, those beyond their range as the nearest one."""
    scores = anchors @ rows.T
    if not whole:
        return scores
    if np.abs(anchors).sum(axis=1).max(initial=0) * np.abs(rows).max(initial=0) < EXACT:
        return scores.astype(np.int64)
    # Sums may pass the range on the way: integers wrap around, and back again.
    edge = np.nextafter(float(LARGEST), 0)
    exact = np.clip(anchors, -edge, edge).astype(np.int64) @ np.clip(rows, -edge, edge).astype(np.int64).T
    return np.where(scores >= LARGEST, LARGEST, np.where(scores <= -LARGEST, -LARGEST, exact))


def _ends(dtype: np.dtype) -> tuple:
    """What no score of this type lies below and above."""
    return (-LARGEST, LARGEST) if dtype == np.int64 else (-np.inf, np.inf)


class Best:
    """The ``k`` best rows of each anchor and slot so far; a slot takes scores from ``low`` to ``high``.

    Higher scores come first, equal ones by smaller id.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.slots, self.k, self.high = low.shape[1], k, high
        self.need = low.copy()
        self.none = _ends(low.dtype)[0]
        self.scores = np.full((low.size, k), self.none, low.dtype)
        self.ids = np.full((low.size, k), np.iinfo(np.int64).max)

    def add(self, slot: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        kept = np.unique(slot)
        slot = np.concatenate([np.repeat(kept, self.k), slot])
        scores = np.concatenate([self.scores[kept].ravel(), scores])
        ids = np.concatenate([self.ids[kept].ravel(), ids])
        order = np.lexsort((ids, -scores, slot))
        ranked = slot[order]
        first = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < self.k]
        self.scores[kept], self.ids[kept] = scores[first].reshape(-1, self.k), ids[first].reshape(-1, self.k)
        need = self.need.reshape(-1)
        need[kept] = np.maximum(need[kept], self.scores[kept, -1])


@dataclass
class Search:
    """A block of anchors, its groups, and what each anchor looks for."""

    anchors: Rows
    groups: list[tuple[np.ndarray, np.ndarray, float]]
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    k: int

    def start(self) -> Best:
        return Best(self.low, self.high, self.k)

    def walk(self, rows: Rows, best: Best) -> None:
        """Add to ``best`` what ``rows`` hold for any anchor."""
        reach = np.linalg.norm(self.anchors.vectors, axis=1)
        norm = np.linalg.norm(rows.vectors, axis=1)
        slack = SLACK * norm.max(initial=0)
        for members, centre, spread in self.groups:
            angle = np.arccos(np.clip(rows.vectors @ centre / np.where(norm > 0, norm, 1), -1, 1))
            bound = norm * np.cos(np.maximum(angle - spread, 0)) + slack
            order = np.argsort(-bound)
            for at in range(0, len(order), STEP):
                members = members[reach[members] * bound[order[at]] >= best.need[members].min(axis=1)]
                if not len(members):
                    break
                part = order[at : at + STEP]
                scores = inner_products(self.anchors.vectors[members], rows.vectors[part], self.low.dtype == np.int64)
                fits = (self.anchors.labels[members][:, None] == rows.labels[part]) == self.same_label
                fits &= self.anchors.ids[members][:, None] != rows.ids[part]
                for slot in range(best.slots):
                    found, row = np.nonzero(fits & (scores >= best.need[members, slot, None]) & (scores <= best.high[members, slot, None]))
                    best.add(members[found] * best.slots + slot, scores[found, row], rows.ids[part][row])

    def with_floor(self) -> Search:
        """Raise each lower limit to what the anchors themselves, rows of the table too, already reach."""
        best = self.start()
        self.walk(self.anchors, best)
        self.low = best.need
        return self


def _found(search, dimensions: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = search.value
        best = wanted.start()
        for batch in batches:
            if batch.num_rows:
                wanted.walk(Rows.read(batch, dimensions), best)
        slot, place = np.nonzero(best.scores > best.none)
        yield pa.RecordBatch.from_arrays(
            [pa.array(wanted.anchors.ids[slot // best.slots]), pa.array((slot % best.slots).astype(np.int32)),
             pa.array(best.ids[slot, place]), pa.array(best.scores[slot, place])], ["anchor_id", "slot", "found_id", "score"])
    return run


def _ranked(spark: SparkSession, rows: DataFrame, search: Search, dimensions: int) -> DataFrame:
    """The best rows of every anchor and slot: ``(anchor_id, slot, rank, found_id, score)``."""
    shared = spark.sparkContext.broadcast(search.with_floor())
    score = "long" if search.low.dtype == np.int64 else "double"
    found = rows.mapInArrow(_found(shared, dimensions), f"anchor_id long, slot int, found_id long, score {score}")
    place = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= search.k)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and finite components; an id that repeats keeps its least row."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("vector").cast("array<double>").alias("vector"))
    whole = whole.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, whole: bool = False) -> DataFrame:
    """For each anchor and each of its best same-label rows, the best rows of other labels within a score window.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``; other columns are
    ignored.  A negative's inner product with the anchor lies between
    ``least_percent`` and ``most_percent`` of the positive's, so a positive
    with a negative score has none.  Returns ``(anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)``.

    Scores are doubles.  With ``whole``, for vectors of whole numbers, they
    are exact 64-bit integers, also where doubles would round.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part.  Shorter vectors are filled up with zeros.  An
    anchor alone with its label has no rows; an empty table gives none.
    """
    space = Workspace(spark, "negatives")
    rows = space.store(usable_rows(vectors), "usable")
    anchors = rows.filter(is_anchor)
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows, anchors = (t.withColumn("vector", F.expr(f"concat(vector, array_repeat(0D, {dimensions} - size(vector)))")) for t in (rows, anchors))
    blocks = max(1, -(-anchors.count() * dimensions // BLOCK_VALUES))
    result = f"{space.root}/result"
    for block in range(blocks):
        own = Rows.read(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), dimensions)
        _mine_block(spark, rows, own, dimensions, positives, negatives, (least_percent, most_percent), whole).write.mode("append").parquet(result)
    return spark.read.parquet(result)


def _mine_block(spark: SparkSession, rows: DataFrame, anchors: Rows, dimensions: int, positives: int, negatives: int,
                percent: tuple[int, int], whole: bool) -> DataFrame:
    groups = direction_groups(anchors.vectors) if len(anchors.ids) else []
    lowest, highest = _ends(np.dtype(np.int64 if whole else float))
    anywhere = np.full((len(anchors.ids), 1), highest)
    search = Search(anchors, groups, True, -anywhere, anywhere, positives)
    matches = _ranked(spark, rows, search, dimensions).select("anchor_id", "rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    known = matches.toArrow()
    place = np.argsort(anchors.ids)
    at = place[np.searchsorted(anchors.ids, known.column("anchor_id").to_numpy(), sorter=place)]
    # Slots without a positive take no score at all.
    low, high = np.full((len(anchors.ids), positives), highest), np.full((len(anchors.ids), positives), lowest)
    slot, score = known.column("rank").to_numpy() - 1, known.column("positive_score").to_numpy()
    if whole:
        score = score.astype(object)  # a percentage times a score may need more than 64 bits
        low[at, slot], high[at, slot] = -(-percent[0] * score // 100), percent[1] * score // 100
        compared, negative_score = anchors, F.col("score")
    else:
        low[at, slot], high[at, slot] = percent[0] * score, percent[1] * score
        # A hundredfold anchor makes scores comparable with limits in per cent, without rounding.
        compared, negative_score = Rows(anchors.ids, anchors.labels, 100 * anchors.vectors), F.col("score") / 100
    found = _ranked(spark, rows, Search(compared, groups, False, low, high, negatives), dimensions)
    pairs = spark.createDataFrame(known).withColumn("slot", F.col("rank") - 1).drop("rank")
    return found.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        negative_score.alias("negative_score"))
