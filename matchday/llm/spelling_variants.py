"""Groups spelling variants: each rare word under the frequent word one edit away.

Words are maximal runs of Latin letters, compared without the case of A-Z.  To
find neighbours without comparing words pairwise, each task makes all edits of
its words and asks a Bloom filter of the vocabulary which of them may exist.
Only those few are shuffled, to an exact join with the vocabulary that removes
the filter's errors.

The filter is split by word length, as an edit leads to a known length, and
into 64-bit blocks, so a question costs one look into memory.  What is
broadcast is bounded: a vocabulary too large for one filter is dealt into parts
by hash, each with a turn of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.shingles import mixed
from matchday.llm.tables import Workspace, slices

SLICE_BYTES = 1 << 22
COUNTED_WORDS = 100_000  # distinct words that a task counts before it passes them on
FILTER_BLOCKS = 1 << 22  # 64-bit blocks in one broadcast filter, 32 MB
WORDS_A_BLOCK = 2.5
PROBED_WORDS = 512
WORDS_A_TASK = 50_000
_BASE = 0xD6E8FEB86659FD93
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(256)], np.uint64)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _counted(min_length: int) -> Callable:
    word = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches, "text", SLICE_BYTES):
            for text in part.column("text").to_pylist():
                if text:
                    # bytes.lower() changes A-Z alone.
                    counts.update(word.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
            if len(counts) > COUNTED_WORDS:
                yield passed_on(counts)
                counts = Counter()
        yield passed_on(counts)
    return run


def vocabulary(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` for words of at least ``min_length`` letters that occur ``min_count`` times."""
    found = docs.select("text").mapInArrow(_counted(min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of each length: their places, and a row of code points for each."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le"), "<u4").reshape(-1, length)


def _powers(count: int) -> np.ndarray:
    if count <= len(_POWERS):
        return _POWERS[:count]
    row = np.full(count, _BASE, np.uint64)
    row[0] = 1
    return np.cumprod(row, dtype=np.uint64)


@dataclass
class BlockedFilter:
    """A Bloom filter for the words of each length whose hash falls into one of ``parts`` parts."""

    blocks: dict[int, int]  # blocks for each length
    parts: int
    part: int
    bits: dict[int, np.ndarray]

    def place(self, length: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word belongs to this part, its block, and the bits it sets there."""
        key = mixed(sums)
        mask = np.zeros(key.shape, np.uint64)
        for shift in (0, 6, 12, 18, 24):
            mask |= np.uint64(1) << (key >> np.uint64(shift) & np.uint64(63))
        own = (key >> np.uint64(30)) % np.uint64(self.parts) == self.part
        return own, (mixed(key, 5) % np.uint64(self.blocks[length])).astype(np.int64), mask

    def may_hold(self, length: int, sums: np.ndarray) -> np.ndarray:
        own, block, mask = self.place(length, sums)
        return own & (self.bits[length][block] & mask == mask)

    def filled(self, vocabulary: DataFrame) -> BlockedFilter:
        """Set the bits of the vocabulary's words; one row a block reaches the driver."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, _, letters in _by_length(batch.column("word").to_pylist()):
                    own, block, mask = self.place(length, (letters * _powers(length)).sum(axis=1, dtype=np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(own.sum(), length, np.int32)), pa.array(block[own]),
                                                      pa.array(mask[own].view(np.int64))], ["length", "block", "bits"])
        set_bits = (vocabulary.select("word").mapInArrow(run, "length int, block long, bits long")
                    .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
        length, block, bits = (set_bits.column(c).to_numpy() for c in ("length", "block", "bits"))
        held = {n: np.zeros(size, np.uint64) for n, size in self.blocks.items()}
        for n in held:
            held[n][block[length == n]] = bits[length == n].view(np.uint64)
        return BlockedFilter(self.blocks, self.parts, self.part, held)


def _edits(letters: np.ndarray, alphabet: np.ndarray, held: BlockedFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that the filter may hold, as ``(row of the word, code points of the edit)``.

    A pair of words differs by a letter missing in one of them or by one
    letter being larger in one, so leaving letters out and replacing them by
    larger ones meets every pair once.
    """
    count, length = letters.shape
    powers = _powers(length)
    sums = np.zeros((count, length + 1), np.uint64)
    np.cumsum(letters * powers, axis=1, dtype=np.uint64, out=sums[:, 1:])
    for i in range(length):
        if length - 1 in held.blocks:
            shorter = sums[:, i] + (sums[:, -1] - sums[:, i + 1]) * _INVERSE
            # Leaving out either of two equal neighbours gives the same word.
            new = letters[:, i] != letters[:, i - 1] if i else np.ones(count, bool)
            row = np.flatnonzero(new & held.may_hold(length - 1, shorter))
            yield row, np.delete(letters[row], i, axis=1)
        row, letter = np.nonzero(alphabet > letters[:, i, None])
        replaced = sums[row, -1] + (alphabet[letter].astype(np.uint64) - letters[row, i]) * powers[i]
        hit = held.may_hold(length, replaced)
        row, edited = row[hit], letters[row[hit]]
        edited[:, i] = alphabet[letter[hit]]
        yield row, edited


def _probed(shared, alphabet: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PROBED_WORDS):
                part = batch.slice(start, PROBED_WORDS)
                for length, at, letters in _by_length(part.column("word").to_pylist()):
                    for row, edited in _edits(letters, alphabet, shared.value):
                        if len(row):
                            text = edited.astype("<u4").tobytes().decode("utf-32-le")
                            width = edited.shape[1]
                            words = [text[i : i + width] for i in range(0, len(text), width)]
                            own = part.take(pa.array(at[row]))
                            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(words, pa.string())], ["word", "n", "near"])
    return run


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for words one inserted, deleted or replaced letter apart, both ways round.

    ``words(word, n)`` holds each word once and is read several times.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).filter("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint32)
    parts = max(1, -(-int(sum(sizes.values()) / WORDS_A_BLOCK) // FILTER_BLOCKS))
    blocks = {length: int(n / parts / WORDS_A_BLOCK) + 1 for length, n in sizes.items()}
    # Few bytes hold many words, and each word has hundreds of edits: deal them out by number, not by size.
    dealt = words.select("word", "n").repartition(sum(sizes.values()) // WORDS_A_TASK + 1, "word")
    probes = words.limit(0).select("word", "n", F.col("word").alias("near"))
    for part in range(parts):
        shared = spark.sparkContext.broadcast(BlockedFilter(blocks, parts, part, {}).filled(words))
        probes = probes.union(dealt.mapInArrow(_probed(shared, alphabet), "word string, n long, near string"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = probes.join(known, "near").select("word", "n", "near", "near_n")
    swapped = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), swapped)))


def _roots(space: Workspace, forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each chain of forms ends.  Each turn doubles the length of the chains followed."""
    roots, turn = space.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(onward, "root")
        if longer.isEmpty():
            return roots
        turn += 1
        roots = space.store(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{turn}")


def spelling_variants(spark: SparkSession, docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of ``docs(text)`` with its form and root.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  A word's form is its most frequent near word (the first
    in code-point order of several) if that occurs at least ``times`` as
    often; its root ends the chain of forms.  Returns ``(word, form, root, n,
    n_near, form_n)``; words without a form have themselves as root.

    Null and empty texts hold no words; an empty table gives no rows.
    Repeated rows count as often as they occur.  Other columns are ignored.
    """
    space = Workspace(spark, "spelling")
    words = space.store(vocabulary(docs, min_length, min_count), "words")
    near = (near_words(spark, words).groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top")))
    good = -F.col("top.less") >= times * F.col("n")
    near = space.store(near.select("word", "n_near", F.when(good, F.col("top.form")).alias("form"),
                                   F.when(good, -F.col("top.less")).alias("form_n")), "near")
    found = words.join(near, "word", "left").join(_roots(space, near.filter("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
