"""Packing tokenised documents into sequences of a fixed capacity, wasting as little room as possible.

Only the histogram of piece lengths reaches the driver: one count per length,
however large the corpus.  Over it, a configuration linear program asks how
often each pattern (a multiset of lengths that fits a sequence) should be
used.  Multiplicative weights solve it: a length's price falls as it gets
covered, and a knapsack table over the prices yields the best pattern around
every length.  The solution is rounded to whole sequences, and the program is
solved again for the pieces left, as long as that saves sequences over placing
them best-fit.

The resulting plan is a bounded table.  Every piece finds its sequence and
offset from its rank among pieces of equal length, so no task sees more than
a share of one length.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace, slices

SLICE_BYTES = 1 << 20
CACHED_WORDS = 300_000
RANKED_TOGETHER = 50_000
PRICINGS = 3  # knapsack tables for each solution of the program
FEW_PLACED = 0.03
LEAST_PREFERENCE = 0.02


# Characters that no normalizer composes, and that Python lower-cases as tokenizers do.
OTHER_CHARACTERS = re.compile("[^\0-\u024f\u2010-\u2027\u2030-\u205e\u20ac]")
PLAIN_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORDS_A_CALL = 500


def _own_pattern(pattern: str) -> re.Pattern:
    """A tokenizer's split pattern for texts without ``OTHER_CHARACTERS``; re has no letter and number classes."""
    kinds = {"L": "", "N": ""}
    for c in map(chr, range(0x250)):
        if unicodedata.category(c)[0] in kinds:
            kinds[unicodedata.category(c)[0]] += c
    return re.compile(pattern.replace(r"\p{L}", kinds["L"]).replace(r"\p{N}", kinds["N"]).replace(r"\s", "\t-\r \x85\xa0"))


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words over white space.

    Words repeat far more often than texts, so each is encoded once while it
    stays in a bounded cache.  A tokenizer that lower-cases and then splits by
    a pattern is not asked to do so: texts in common characters are split
    here, and new words go to its merge rules many at a time.  The rest of the
    texts, and all texts of other tokenizers, are cut at white space and
    encoded word by word as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.pattern = None
        rules = json.loads(self.tokenizer.to_str())
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (rules["normalizer"] or {}).get("normalizers") == PLAIN_NORMALIZERS and rules["model"].get("end_of_word_suffix") and (
                len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed"):
            self.pattern = _own_pattern(steps[0]["pattern"]["Regex"])
            self.added = [t["content"] for t in rules["added_tokens"]]
            at_blanks = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
            self.merges = Tokenizer.from_str(json.dumps(rules | {
                "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [at_blanks, steps[1]]}}))
            ids = self.merges.get_vocab()
            self.ends_word = np.zeros(max(ids.values()) + 1, bool)
            self.ends_word[[i for token, i in ids.items() if token.endswith(rules["model"]["end_of_word_suffix"])]] = True

    def _split(self, text: str) -> list[str] | None:
        if self.pattern and not OTHER_CHARACTERS.search(text) and not any(t in text for t in self.added):
            return self.pattern.findall(text.lower())
        return None

    def _learn(self, words: list[str]) -> None:
        """Encode plain words joined by blanks; each ends with a token that only ends words."""
        for start in range(0, len(words), WORDS_A_CALL):
            own = words[start : start + WORDS_A_CALL]
            ids = np.array(self.merges.encode_batch_fast([" ".join(own)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.known.update(zip(own, (raw[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        rows = [self._split(t or "") for t in texts]
        self._learn(list(set().union(*filter(None, rows)).difference(self.known)))
        for text, row in zip(texts, rows):
            if row is None:
                # str.split also cuts at the separators 1C-1F, which tokenizers treat as characters.
                text = text or ""
                row = text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split(" ")
                for word in set(row).difference(self.known):
                    self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            yield b"".join(map(self.known.__getitem__, row))


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _pieces(path: str, capacity: int, end_id: int, keep_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), end_id.to_bytes(4, "little")
        for part in slices(batches, "text", SLICE_BYTES):
            found = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    found.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own), own))
            columns = list(zip(*found))
            arrays = [pa.array(c, pa.int64() if i != 1 else pa.int32()) for i, c in enumerate(columns[:5])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                ends = np.cumsum([0, *columns[3]], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns[5]), np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token ids of whole texts plus ``end_id``, cut after every ``capacity`` ids.

    Returns ``(doc_id, piece, start, length, ids_crc32)``, and the ids
    themselves if ``keep_ids``.  A null or blank text is the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer_path, capacity, end_id, keep_ids), schema)


class Knapsack:
    """The most valuable filling of every room with the pieces at hand, each used once at most.

    Lengths come in ascending order, their copies bundled by powers of two.
    ``last`` notes, for each room and number of bundles looked at, the last one
    used, so any filling can be read back.  Its memory grows with the square
    of the capacity: some 20 MB at 2048.
    """

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        copies, kind, self.single = [], [], []
        for i, (length, n) in enumerate(zip(lengths.tolist(), counts.tolist())):
            n, bundle = min(n, capacity // length) - 1, 1
            while n > 0:
                copies.append(min(bundle, n))
                kind.append(i)
                n, bundle = n - bundle, 2 * bundle
            # One piece of each length stands alone and last: patterns are built around it.
            self.single.append(len(copies))
            copies.append(1)
            kind.append(i)
        self.copies, self.kind = np.array(copies), np.array(kind)
        self.rooms = self.copies * lengths[self.kind]
        self.last = np.full((len(copies) + 1, capacity + 1), -1, np.int32)

    def price(self, prices: np.ndarray) -> np.ndarray:
        """Fill the table; returns the best worth of a sequence whose longest piece has each length."""
        best, around = np.zeros(self.capacity + 1), np.empty(len(self.lengths))
        for i, (room, worth, kind) in enumerate(zip(self.rooms.tolist(), (prices[self.kind] * self.copies).tolist(), self.kind.tolist())):
            if i == self.single[kind]:
                around[kind] = worth + best[self.capacity - room]
            filled = best[: self.capacity + 1 - room] + worth
            self.last[i + 1] = self.last[i]
            np.copyto(self.last[i + 1, room:], i, where=filled >= best[room:])
            best[room:] = np.maximum(best[room:], filled)
        return around

    def pattern(self, longest: int) -> np.ndarray:
        """How many pieces of each length the best sequence around ``longest`` holds, as ``(kinds, copies)``."""
        held, i, room = {longest: 1}, self.single[longest], self.capacity - int(self.lengths[longest])
        while (i := int(self.last[i, room])) >= 0:
            kind = int(self.kind[i])
            held[kind] = held.get(kind, 0) + int(self.copies[i])
            room -= int(self.rooms[i])
        return np.array([list(held), list(held.values())])


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns ``(times used, lengths within)`` that hold exactly ``counts`` pieces of each length.

    The program is solved for the pieces that are left, its full sequences are
    taken, and so on.  Long pieces are worth more at first, which saves the
    short ones that fill gaps; the preference falls when few full sequences
    remain.  After each turn the rest could also be placed best-fit; the plan
    returned is the shortest of these, and of equal ones the latest.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [(int(left[capacity]), [capacity])] if left[capacity] else []
    left[capacity] = 0
    shortest, preference, used = plan + _best_fit(left, capacity), 1.0, sum(n for n, _ in plan)
    fewest = sum(n for n, _ in shortest)
    while left.any() and preference > LEAST_PREFERENCE:
        before = left.sum()
        taken = _round_down(_fractional(left, capacity, preference), left, capacity)
        plan, used = plan + taken, used + sum(n for n, _ in taken)
        rest = _best_fit(left, capacity)
        if (total := used + sum(n for n, _ in rest)) <= fewest:
            fewest, shortest = total, plan + rest
        if before - left.sum() <= FEW_PLACED * before:
            preference /= 3
    return shortest


def _fractional(left: np.ndarray, capacity: int, preference: float) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Multiplicative weights over the covering program: ``(times used, lengths, copies)`` of each pattern."""
    lengths = np.flatnonzero(left)
    need, size = left[lengths].astype(float), lengths / capacity
    knapsack, covered, uses = Knapsack(lengths, left[lengths], capacity), np.zeros(len(lengths)), []
    for _ in range(PRICINGS):
        # The room a piece takes is its base price; a length's weight falls as fewer of its pieces are left.
        around = knapsack.price(size * (1 + preference * size + 0.02 * np.exp(4 * ((1 - covered) * need / need.max() - 1))))
        for k in np.flatnonzero((covered < 1) & (around >= 0.97 * around.max()))[::-1].tolist():
            if covered[k] < 1:
                kinds, times = knapsack.pattern(k)
                step = (np.maximum(1 - covered[kinds], 0) * need[kinds] / times).min()
                if step > 0:
                    covered[kinds] += step * times / need[kinds]
                    uses.append((step, lengths[kinds], times))
    return uses


def _round_down(uses: list[tuple[float, np.ndarray, np.ndarray]], left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Take full sequences from ``left``, those with the longest pieces first, each pattern once at least if its pieces are there."""
    taken = []
    for times, lengths, copies in sorted(uses, key=lambda use: -use[1][0]):
        if (lengths * copies).sum() == capacity:
            times = min(max(1, int(times)), int((left[lengths] // copies).min()))
            if times:
                left[lengths] -= times * copies
                taken.append((times, np.repeat(lengths, copies).tolist()))
    return taken


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Place pieces, longest first, where they leave the least room; equal sequences are filled together."""
    open_at: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    has = np.zeros(capacity + 1, bool)

    def put(held: tuple[int, ...], room: int, length: int, each: int, times: int) -> None:
        held, room = held + (length,) * each, room - each * length
        open_at[room][held] = open_at[room].get(held, 0) + times
        has[room] = True
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = length + int(has[length:].argmax())
            held, there = open_at[room].popitem() if has[room] else ((), n)
            room = room if has[room] else capacity
            has[room] = bool(open_at[room])
            # A sequence takes what fits before the next one is looked at.
            each = min(room // length, n)
            times = min(there, n // each)
            put(held, room, length, each, times)
            n -= each * times
            if held and there > times:
                open_at[room][held], has[room] = there - times, True
    return [(n, list(held)) for row in open_at for held, n in row.items()]


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, first offset), by length and rank."""
    rows, ranks, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length in sorted(set(pattern)):
            each = pattern.count(length)
            rows.append((length, ranks.get(length, 0), each, sequence, offset))
            ranks[length] = ranks.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(places: np.ndarray) -> Callable:
    keys = places[:, 0] << 44 | places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)], [*names, "sequence_id", "offset"])
    return run


def assign_sequences(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Pieces in a sequence stand side by side from offset 0.  Lengths must lie
    between 1 and ``capacity``.  An empty table stays empty.
    """
    space = Workspace(spark, "packing")
    pieces = space.store(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    salts = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    first = (salted.groupBy("length", "salt").count()
             .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("place", F.row_number().over(within)).join(first, ["length", "salt"])
              .select(*pieces.columns, (F.col("first") + F.col("place") - 1).alias("rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return ranked.mapInArrow(_placed(_places(pack_lengths(counts, capacity))), schema)
