"""Finding benchmark passages in documents, exact or lightly edited.

Texts are compared by their letters and digits without case.  By the q-gram
lemma, a passage of ``m`` characters that occurs with at most ``k`` edits
shares at least ``m + 1 - q * (k + 1)`` of its q-grams with the place where it
occurs, all within ``k`` diagonals of each other.  So the search

1.  looks up every q-gram of a document in an index of the benchmark,
2.  counts the hits per passage in overlapping bands of diagonals,
3.  keeps the bands that reach the bound, and
4.  verifies those by an alignment confined to the band.

The benchmark is the query set.  It is handed to the executors in blocks of
bounded size, and each block meets every document once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.shingles import mixed
from matchday.llm.tables import slices

Q = 8
# Below this many letters and digits a passage must occur without an edit, between word boundaries.
EDITABLE = 40
FEWEST_WORDS = 3
SLICE_BYTES = 1 << 18
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
SCHEMA = "doc_id long, item_id long, start int, end int, edits int"


class Folding:
    """Letters and digits in lower case, with the place that each had in the text."""

    def __init__(self):
        self.table = np.arange(0x110000, dtype=np.uint32)
        self.table[: 1 << 16] = 0
        for code in range(1 << 16):
            c = chr(code)
            if c.isalnum():
                low = c.lower()
                self.table[code] = ord(low) if len(low) == 1 else code

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        folded = self.table[codes]
        places = np.flatnonzero(folded)
        return folded[places], places


def q_grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of eight characters."""
    h = codes.astype(np.uint64)
    for span, base in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-span] * np.uint64(base) + h[span:]
    return mixed(h)


def fewest_edits(pattern: np.ndarray, text: np.ndarray, lowest: int, width: int) -> tuple[int, int]:
    """Least edits of ``pattern`` against any part of ``text``, and that part's end.

    Only ``width`` diagonals from ``lowest`` on are filled; character ``i``
    of the pattern meets characters ``lowest + i`` to ``lowest + i + width - 1``.
    """
    slots, far = np.arange(width), len(pattern) + 1
    padded = np.full(len(pattern) + width, 0xFFFFFFFF, np.uint32)
    a, b = max(lowest, 0), min(lowest + len(padded), len(text))
    padded[a - lowest : b - lowest] = text[a:b]
    row = np.where((slots + lowest >= 0) & (slots + lowest <= len(text)), 0, far)
    for i, c in enumerate(pattern):
        step = row + (padded[i : i + width] != c)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum.accumulate(step - slots) + slots
    ends = lowest + len(pattern) + slots
    row = np.where((ends >= 0) & (ends <= len(text)), row, far)
    best = int(row.argmin())
    return int(row[best]), int(ends[best])


class PassageIndex:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]], percent_edits: int):
        self.fold = Folding()
        self.ids, self.passages = [], []
        for item, text in items:
            codes, _ = self.fold(text)
            if len(codes) >= EDITABLE or len(codes) >= Q and len(text.split()) >= FEWEST_WORDS:
                self.ids.append(item)
                self.passages.append(codes)
        sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budget = np.where(sizes < EDITABLE, 0, np.minimum(sizes * percent_edits // 100, (sizes - Q) // Q))
        self.bound = sizes + 1 - Q * (self.budget + 1)
        grams = [q_grams(p) for p in self.passages]
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.longest, self.least = int(sizes.max(initial=0)), int(self.bound.min(initial=1))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, lowest diagonal, width) of every band with enough shared q-grams."""
        if len(codes) < Q or not len(self.grams):
            return
        grams = q_grams(codes)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        if len(at) < self.least:
            return
        low = np.searchsorted(self.grams, grams[at])
        times = np.searchsorted(self.grams, grams[at], side="right") - low
        rank = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        owner = self.owner[rank]
        diagonal = np.repeat(at, times) - self.place[rank] + self.longest
        half = 2 * self.budget[owner] + 1
        for shift in (0, 1):
            keys = owner << 40 | (diagonal + shift * half) // (2 * half)
            key, counts = np.unique(keys, return_counts=True)
            for k in key[counts >= self.bound[key >> 40]].tolist():
                item, band = k >> 40, k & (1 << 40) - 1
                shared = rank[keys == k]
                # A q-gram that the document repeats counts once for each place in the passage.
                if len(np.unique(shared)) < self.bound[item]:
                    continue
                size = int(2 * self.budget[item] + 1)
                yield item, band * 2 * size - shift * size - self.longest, 2 * size

    def regions(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of each passage's best occurrence per band, in characters of the text."""
        codes, places = self.fold(text)
        found = {}
        for item, lowest, width in self.bands(codes):
            passage, k = self.passages[item], int(self.budget[item])
            size, first = len(passage), max(lowest, 0)
            same = codes[first : lowest + width + size].tobytes().find(passage.tobytes())
            if same >= 0 and same % 4 == 0:
                found[item, first + same // 4 + size] = first + same // 4, 0
                continue
            edits, end = fewest_edits(passage, codes, lowest - k, width + 2 * k)
            if edits <= k:
                head = codes[max(end - size - k, 0) : end]
                _, back = fewest_edits(passage[::-1], head[::-1], -k, 2 * k + 1)
                start = end - back
                if edits < found.get((item, end), (0, k + 1))[1]:
                    found[item, end] = start, edits
        for (item, end), (start, edits) in sorted(found.items()):
            if len(self.passages[item]) < EDITABLE and (
                    start and places[start - 1] == places[start] - 1 or end < len(places) and places[end] == places[end - 1] + 1):
                continue
            yield self.ids[item], int(places[start]), int(places[end - 1]) + 1, edits


def _search(items: list[tuple[int, str]], percent_edits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items, percent_edits)
        for part in slices(batches, "text", SLICE_BYTES):
            rows = [(doc, *region) for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    if text for region in index.regions(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.int32()) for i in range(5)],
                ["doc_id", "item_id", "start", "end", "edits"])
    return run


def benchmark_regions(docs: DataFrame, benchmark: DataFrame, percent_edits: int = 10) -> DataFrame:
    """Where passages of ``benchmark(item_id, text)`` occur in ``docs(doc_id, text)``.

    One row ``(doc_id, item_id, start, end, edits)`` per occurrence with edits
    up to ``percent_edits`` of the passage; start and end count characters of
    the original text.  Documents without a passage give no row.  Null texts
    match nothing.  Passages under 40 letters and digits, which chance could
    nearly produce, count only where they occur unedited and as whole words;
    one or two short words alone are no evidence.  A passage listed twice is reported for each listing.
    """
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = texts.mapInArrow(_search([tuple(r) for r in own], percent_edits), SCHEMA)
        found = part if found is None else found.union(part)
    return found
