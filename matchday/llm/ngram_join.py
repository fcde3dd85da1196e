"""Groups of near-duplicate texts: an exact Jaccard join on word shingles by T-occurrence search.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100, and a group is everything that links reach.

A text of ``n`` shingles shares at least ``T = ceil(n * percent / 100)`` with
any partner, so all but ``n - T`` of its inverted lists hold that partner.
This drives every step:

1.  Equal sets fall together by a 128-bit key; one document stands for each.
2.  Of each set's lowest-hashed shingles, enough must occur elsewhere.  This
    drops texts that resemble nothing, usually most of them.  Repeated among
    the rest, it drops texts whose shingles only met dropped ones.
3.  The rest keep only their ``n - T + 1`` shortest inverted lists.  Sharing
    one of those joins texts into a search block.
4.  Each block is searched with DivideSkip: the short lists are merged by
    counting, the long ones are probed by binary search for what the merge
    left, and pairs that reach the required overlap link.

A block is bounded in texts and in shingles.  In a larger family, the texts that
link with a central member are one group already and need no comparison with
each other.  Jaccard distance is a metric, so any further partner of theirs lies
within twice the distance of that member, and only such texts are compared with
them.  This repeats with the texts that are left while it settles many of them;
the last are compared part by part.  Samples only choose the central members:
nothing is capped, every link counts, and no hot list is expanded into pairs.

Null, blank and empty texts have no shingles and stay alone.  Sets so small
that only equality reaches the threshold link by their key alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.components import connected_components
from matchday.llm.shingles import ShingleHasher, set_key
from matchday.llm.tables import Workspace, slices, text_bytes

SLICE_BYTES = 1 << 18
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 1 << 22
FILTER_TURNS = 3
SAMPLED = 64
# How a text takes part in a search block: compared with all, with the others only, or only found by them.
ALL, ASKS, HELD = range(3)


def least_shared(n, percent: int):
    """The fewest shingles that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def _sketches(words: int, percent: int) -> Callable:
    """Set size, set key and lowest-hashed shingles of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for part in slices(batches, "text", SLICE_BYTES):
            keys, sizes, low = [], [], []
            for s in hasher.sets(*text_bytes(part.column("text"))):
                keys.append(set_key(s))
                sizes.append(len(s))
                low.append(s[: 2 * (len(s) - least_shared(len(s), percent)) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(low)],
                ["doc_id", "n", "set_key", "low"])
    return run


def _full_sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for part in slices(batches, "text", SLICE_BYTES):
            sets = [s.view(np.int64) for s in hasher.sets(*text_bytes(part.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                ["doc_id", "n", "tokens"])
    return run


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else [], pa.int64()))


class OccurrenceIndex:
    """Inverted lists over a block of shingle sets, searched with DivideSkip."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(ids, kind="stable")
        self.postings = owner[order]
        self.ends = np.zeros(ids.max() + 2, np.int64)
        np.cumsum(np.bincount(ids), out=self.ends[1:])
        cuts = np.cumsum(self.sizes)[:-1]
        self.rows = np.split(ids, cuts)

    def partners(self, r: int, skip: Callable[[int], bool]) -> Iterator[int]:
        """Sets that reach the required overlap with set ``r``, leaving out those that ``skip`` names."""
        row, n = self.rows[r], self.sizes[r]
        lengths = self.ends[row + 1] - self.ends[row]
        row = row[np.argsort(lengths, kind="stable")]
        need = least_shared(n, self.percent)
        n_long = min(need - 1, int(need / (0.01 * np.log2(lengths.max() + 1) + 1)))
        short, long = row[: n - n_long], np.sort(row[n - n_long :])
        merged = np.concatenate([self.postings[self.ends[x] : self.ends[x + 1]] for x in short])
        found, counts = np.unique(merged, return_counts=True)
        enough = (counts >= need - n_long) & (100 * np.minimum(self.sizes[found], n) >= self.percent * np.maximum(self.sizes[found], n))
        for s, count in zip(found[enough].tolist(), counts[enough].tolist()):
            if s != r and not skip(s):
                other = self.rows[s]
                at = np.minimum(np.searchsorted(other, long), len(other) - 1)
                shared = count + int((other[at] == long).sum())
                if 100 * shared >= self.percent * (n + self.sizes[s] - shared):
                    yield s


def _search(percent: int) -> Callable:
    """Links within each block, leaving out those inside a group that earlier links already joined."""
    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        ids = [r[0] for r in rows]
        index, parent = OccurrenceIndex([r[2] for r in rows], percent), list(range(len(rows)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i
        for r, (_, role, _) in enumerate(rows):
            if role != HELD:
                for s in index.partners(r, lambda s: root(s) == root(r) or role == rows[s][1] == ASKS):
                    parent[root(s)] = root(r)
                    yield ids[r], ids[s]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, mass = [], None, 0

        def emit():
            found = list(links(held))
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        for batch in batches:
            values = batch.column("tokens")
            flat, ends = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
            rows = zip(*(batch.column(c).to_pylist() for c in ("family", "part", "doc_id", "role")))
            for i, (family, part, doc, role) in enumerate(rows):
                if (family, part) != block and (len(held) >= BLOCK_DOCS // 8 or mass >= BLOCK_SHINGLES // 8):
                    yield emit()
                    held, mass = [], 0
                block = family, part
                held.append((doc, role, flat[ends[i] : ends[i + 1]].copy()))
                mass += len(held[-1][2])
        if held:
            yield emit()
    return run


def _with_company(rows: DataFrame, owner: str, percent: int) -> DataFrame:
    """Owners of ``rows(owner, n, low)`` of which enough low shingles also occur with another owner."""
    lone = (rows.select(owner, F.explode("low").alias("token"))
            .groupBy("token").agg(F.min(owner).alias(owner), F.max(owner).alias("other"))
            .filter(F.col(owner) == F.col("other")).groupBy(owner).agg(F.count("*").alias("lone")))
    partner = f"ceil(n * {percent} / 100)"
    shared_at_least = F.expr(f"{partner} - ceil({partner} * {percent} / 100) + 1")
    kept = F.expr(f"least(n, 2 * (n - {partner}) + 1)")
    # Rows that repeat an id are taken together, which keeps whatever each of them needs.
    return (rows.select(owner, "n").distinct().groupBy(owner).agg(F.sum(kept).alias("kept"), F.min(shared_at_least).alias("least"))
            .join(lone, owner, "left").filter(F.col("kept") - F.coalesce("lone", F.lit(0)) >= F.col("least")).select(owner))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80,
                          block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document itself included.  ``doc_id`` is an integer; other columns are
    ignored.  Rows that repeat an id keep their own sets, and links of any of
    them count for the id.  A row without an id joins the group of an equal
    set, or has no component.
    """
    space = Workspace(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = space.store(texts.mapInArrow(_sketches(words, percent), "doc_id long, n long, set_key binary, low array<long>"),
                           "sketches")
    classes = space.store(sketches.filter("n > 0").groupBy("set_key", "n").agg(F.min("doc_id").alias("head")), "classes")

    # Only equality reaches the threshold in sets smaller than this.
    smallest = -(-100 // (100 - percent)) - 1
    # At first, equal sets count as one owner of their shingles; from then on one document stands for them.
    kind = F.xxhash64("set_key", "n").alias("kind")
    met = _with_company(sketches.filter(F.col("n") >= smallest).select(kind, "n", "low"), "kind", percent)
    alike = space.store(classes.select(kind, F.col("head").alias("doc_id")).join(met, "kind").select("doc_id").distinct(), "alike-0")
    for turn in range(1, FILTER_TURNS):
        alike = space.store(_with_company(sketches.join(alike, "doc_id"), "doc_id", percent), f"alike-{turn}")
    sets = space.store(texts.join(alike, "doc_id").mapInArrow(_full_sets(words), "doc_id long, n long, tokens array<long>"),
                       "sets")

    postings = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("df"), F.min("doc_id").alias("hub")).filter("df > 1")
    shortest = Window.partitionBy("doc_id").orderBy("df", "token")
    spare = F.expr(f"n - ceil(n * {percent} / 100) + 1")
    common = F.count("*").over(Window.partitionBy("doc_id"))
    merged = (postings.join(lists, "token")
              .withColumn("place", F.row_number().over(shortest) + F.col("n") - common)
              .filter(F.col("place") <= spare))
    merged = space.store(merged.select("token", "doc_id"), "short-lists")
    meeting = merged.groupBy("token").agg(F.min("doc_id").alias("b"))
    edges = merged.select("token", F.col("doc_id").alias("a")).join(meeting, "token").select("a", "b")
    families = connected_components(spark, edges, space, "families")

    members = space.store(sets.join(families.withColumnsRenamed({"node": "doc_id", "component": "family"}), "doc_id"), "members")
    blocks, known = search_blocks(members, percent, block_docs, block_shingles, space)
    links = (blocks.repartition("family", "part").sortWithinPartitions("family", "part", "doc_id")
             .mapInArrow(_search(percent), "a long, b long").union(known))
    groups = connected_components(spark, links, space, "groups")

    joined = (classes.join(groups.withColumnRenamed("node", "head"), "head", "left")
              .select("set_key", "n", F.coalesce("component", "head").alias("component_id")))
    return (sketches.select("doc_id", "n", "set_key").join(joined, ["set_key", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _common_shingles(percent: int) -> Callable:
    """The shingles that most texts share in the densest part of a family's sample."""
    def near(a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= (2 * percent - 100) * (len(a) + len(b) - shared)

    def run(sample: pa.Table) -> pa.Table:
        sets = [np.array(t, np.int64) for t in sample.column("tokens").to_pylist()]
        densest = max(([s for s in sets if near(r, s)] for r in sets), key=len)
        tokens, counts = np.unique(np.concatenate(densest), return_counts=True)
        return pa.table({"family": sample.column("family")[:1], "common": _lists([tokens[2 * counts > len(densest)]])})
    return run


def search_blocks(members: DataFrame, percent: int, block_docs: int, block_shingles: int,
                  space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Blocks ``(family, part, doc_id, role, tokens)`` to search, and links ``(a, b)`` found on the way.

    Together they join each family's documents just as all its links would.
    """
    def blocks_filled(chosen: Column) -> Column:
        docs, shingles = F.count_if(chosen), F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
        return F.greatest(docs / block_docs, shingles / block_shingles)

    def part_of(parts: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", "n"), parts).cast("int")

    def shared_with(other: str) -> Column:
        return F.size(F.array_intersect("tokens", other))

    def role(of: int | Column) -> Column:
        return (F.lit(of) if isinstance(of, int) else of).alias("role")

    every = F.lit(True)
    sizes = members.groupBy("family").agg(F.count("*").alias("size"), blocks_filled(every).alias("filled"))
    sizes = space.store(sizes.filter("filled > 1"), "large-sizes")
    known = members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    if sizes.isEmpty():
        return members.select("family", F.lit("").alias("part"), "doc_id", role(ALL), "tokens"), known
    blocks = members.join(sizes, "family", "left_anti").select("family", F.lit("").alias("part"), "doc_id", role(ALL), "tokens")
    rest, turn = space.store(members.join(sizes, "family").select("family", "doc_id", "n", "tokens"), "large"), 0
    while not sizes.isEmpty():
        turn += 1
        share = F.least(F.lit(SAMPLED), F.col("size") / F.col("filled")) / F.col("size")
        drawn = F.xxhash64("doc_id", F.lit(turn)) / 2.0**64 + 0.5 < share
        common = rest.join(sizes, "family").filter(drawn).select("family", "tokens").groupBy("family").applyInArrow(
            _common_shingles(percent), "family long, common array<long>")
        likeness = shared_with("common") / (F.col("n") + F.size("common") - shared_with("common"))
        centres = space.store(rest.join(common, "family").groupBy("family").agg(F.max_by(
            F.struct("doc_id", "n", "tokens"), F.struct(likeness, -F.col("doc_id"))).alias("centre")), f"centres-{turn}")

        union = F.col("n") + F.col("centre.n") - F.col("shared")
        compared = space.store(
            rest.join(centres, "family", "left").withColumn("shared", shared_with("centre.tokens"))
            .select("family", "doc_id", "n", "tokens", F.col("centre.doc_id").alias("centre"),
                    F.coalesce(100 * F.col("shared") >= percent * union, F.lit(False)).alias("linked"),
                    F.coalesce(100 * F.col("shared") >= (2 * percent - 100) * union, F.lit(False)).alias("near")), f"compared-{turn}")
        linked, left = F.col("linked"), ~F.col("linked")
        asks = F.col("near") & left
        found = space.store(compared.groupBy("family").agg(
            F.count("*").alias("before"), F.count_if(left).alias("size"), blocks_filled(left).alias("filled"),
            F.ceil(2 * blocks_filled(linked)).cast("int").alias("held_parts"),
            F.ceil(2 * blocks_filled(asks)).cast("int").alias("asking_parts")), f"found-{turn}")
        known = known.union(compared.filter(linked).select("doc_id", "centre"))

        # Each part of the linked texts meets each part of those near enough to have a partner there.
        own, others = part_of(F.when(linked, F.col("held_parts")).otherwise(F.col("asking_parts"))), F.explode(F.sequence(
            F.lit(0), F.when(linked, F.col("asking_parts")).otherwise(F.col("held_parts")) - 1)).alias("other")
        meeting = (compared.filter("linked OR near").join(found.filter("asking_parts > 0"), "family")
                   .select("family", "doc_id", "tokens", "linked", own.alias("own"), others))
        pair = [F.when(linked, F.col(x)).otherwise(F.col(y)) for x, y in (("own", "other"), ("other", "own"))]
        blocks = blocks.union(meeting.select("family", F.concat_ws("-", F.lit(turn), *pair), "doc_id",
                                             role(F.when(linked, HELD).otherwise(ASKS)), "tokens"))

        # Go on where an eighth was settled; elsewhere each part of the texts left meets each other part.
        more = (F.col("filled") > 1) & (8 * F.col("size") < 7 * F.col("before"))
        parts = F.when(F.col("filled") > 1, F.ceil(2 * F.col("filled"))).otherwise(1).cast("int")
        last = (compared.filter(left).join(found.filter(~more), "family")
                .select("family", "doc_id", "tokens", part_of(parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")))
        blocks = blocks.union(last.select(
            "family", F.concat_ws("-", F.lit("last"), F.least("own", "other"), F.greatest("own", "other")), "doc_id",
            role(F.when(F.col("own") == F.col("other"), ALL).when(F.col("own") < F.col("other"), ASKS).otherwise(HELD)), "tokens"))
        sizes = found.filter(more).select("family", "size", "filled")
        rest = compared.filter(left).join(sizes, "family", "left_semi").select("family", "doc_id", "n", "tokens")
    return blocks, known
