"""Mixing text sources to target weights by entropy balancing.

Each source gets a target number of words.  Documents are then taken at rates
that meet the targets while staying as close as possible, in relative entropy,
to taking every document once.  The optimum tilts a document's rate
exponentially with its length, and one number a constraint, the solution of
the convex dual, fixes all rates.  Newton's method finds these numbers from sums
over the whole corpus, all constraints at once.

There is one constraint for every source and band of lengths (each band up to
twice the one below), so that long and short documents keep their shares of a
source.  Rates are rounded to copies along each source, longest documents
first, carrying what is left over to the next document.  Documents longer than
a fiftieth of their source's target come before the others, which are balanced
to what these leave.

Everything after the first scan works on word counts; texts are never shuffled.
Sums are whole numbers, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace

UNIT = 1 << 24  # rates are whole multiples of 1 / UNIT
LONG = 50  # a document is long beyond this fraction of its source's target
RANKED_TOGETHER = 1000
NEAR_ENOUGH = 1e-5
STRATUM = ["part", "band"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``(part, source_size, target)``: all words shared by weight, no source above ``most`` times its size.

    Sources take the weights in turn, in code-point order with null last.
    Words that a full source cannot take go to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sizes.groupBy("part", "source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Sources fill up in the order of their room per weight; the level is the room per weight of those that don't.
    sources = sources.withColumn("room", most * F.col("source_size")).withColumn("full_at", F.col("room") / F.col("weight"))
    filling = Window.orderBy("full_at", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    others = F.sum("weight").over(whole) - F.sum("weight").over(filling)
    full = F.sum("room").over(filling) + F.col("full_at") * others <= F.sum("source_size").over(whole)
    sources = sources.withColumn("full", full)
    level = F.try_divide(F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(whole),
                         F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(whole))
    return sources.select("part", "source_size", F.when(F.col("full"), F.col("room").cast("double"))
                          .otherwise(F.col("weight") * level).alias("target"))


def _rate(tilt: Column, most: int) -> Column:
    """A document's rate in units; lengths are measured in the least length of their band."""
    return F.floor(F.least(F.lit(float(most)), F.exp(tilt * F.col("size") / F.expr("shiftleft(1L, band)"))) * UNIT)


def balanced_rates(space: Workspace, name: str, cells: DataFrame, ratios: DataFrame, most: int) -> DataFrame:
    """``(part, size, rate)`` for every cell of equally long documents of a source.

    ``cells(part, band, size, n)`` counts documents, ``ratios(part, ratio)``
    says how many times a source's words are wanted.
    """
    words = F.col("n").cast("decimal(20,0)") * F.col("size")
    ratio = F.greatest(F.least("ratio", F.lit(float(most))), F.lit(1e-9))
    # A band's lengths lie within one doubling, so its tilt lies between half the ratio's logarithm and the whole.
    edge = F.log(ratio)
    tilts = space.store(
        cells.join(ratios, "part").groupBy(*STRATUM, "ratio").agg(F.sum(words).alias("held"))
        .select(*STRATUM, (F.col("held").cast("double") * ratio).alias("wanted"), F.least(edge, edge / 2).alias("low"),
                F.greatest(edge, edge / 2).alias("high"), F.when(ratio < most, 0.7 * edge).otherwise(edge).alias("tilt")), f"{name}-tilts-0")
    turn = 0
    while True:
        rate = _rate(F.col("tilt"), most)
        slope = F.when(rate < most * UNIT, words * rate * F.col("size")).otherwise(0)
        sums = (cells.join(tilts, STRATUM).groupBy(*tilts.columns)
                .agg((F.sum(words * rate).cast("double") / UNIT).alias("taken"),
                     (F.sum(slope).cast("double") / UNIT / F.expr("shiftleft(1L, band)")).alias("slope")))
        over = F.col("taken") - F.col("wanted")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(over, F.col("slope"))
        near = F.abs(over) <= NEAR_ENOUGH * F.col("wanted") + 1
        turn += 1
        tilts = space.store(
            sums.select(*STRATUM, "wanted", low.alias("low"), high.alias("high"), "tilt", step.alias("step"), near.alias("near"))
            .select(*STRATUM, "wanted", "low", "high", "near", F.when(F.col("near"), F.col("tilt")).when(
                F.col("step").between(F.col("low"), F.col("high")), F.col("step")).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")),
            f"{name}-tilts-{turn}")
        if tilts.filter("NOT near").isEmpty() or turn == 60:
            return cells.join(tilts, STRATUM).select("part", "size", "n", _rate(F.col("tilt"), most).alias("rate"))
        tilts = tilts.drop("near")


def rounded_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """``sizes`` with ``copies``: whole numbers next to the rates that add up to them along each source.

    Documents stand in order of length; each gets the whole copies that the
    running sum of rates passes.  A very common length is ranked in parts.
    """
    split = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / RANKED_TOGETHER))
    dealt = sizes.join(rates, ["part", "size"]).withColumn("split", split)
    before = Window.partitionBy("part").orderBy(F.col("size").desc(), "split").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy("part", "size", "split", "rate").count()
             .select("part", "size", "split", F.coalesce(F.sum(F.col("count") * F.col("rate")).over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("part", "size", "split").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    passed = lambda rank: F.floor((F.col("first") + rank * F.col("rate") + UNIT // 2) / F.lit(UNIT))
    return (dealt.withColumn("place", place).join(first, ["part", "size", "split"])
            .select(*sizes.columns, (passed(F.col("place")) - passed(F.col("place") - 1)).cast("int").alias("copies")))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...], most: int = 3) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, source, text)``.

    Sources share the corpus's number of words by ``weights`` (see
    ``source_targets``); no document is taken more than ``most`` times.
    Returns ``(doc_id, source, size, source_size, target, copies, taken)``,
    sizes and ``taken`` in words; the targets are their source's.

    Texts that are null or hold no word are never taken.  A null source is a
    source of its own.  Rows that share an id are rounded one by one.  A source
    of few long documents comes as near its target as those allow.
    """
    space = Workspace(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    part = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = space.store(docs.select("doc_id", "source", part.alias("part"), size.alias("size")), "sizes")
    targets = space.store(source_targets(sizes, weights, most), "targets")
    band = (F.length(F.bin("size")) - 1).alias("band")
    cells = space.store(sizes.filter("size > 0").groupBy("part", "size").agg(F.count("*").alias("n")).select("part", "size", "n", band)
                        .join(targets, "part").withColumn("long", F.expr(f"{LONG} * shiftleft(1L, band) > target")), "cells")

    long, short = cells.filter("long"), cells.filter("NOT long")
    taken = space.store(rounded_copies(
        sizes, balanced_rates(space, "long", long, targets.select("part", F.try_divide("target", "source_size").alias("ratio")), most)), "long")
    left = (taken.groupBy("part").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("held")))
    ratio = F.try_divide(F.col("target") - F.coalesce("taken", F.lit(0)), F.col("source_size") - F.coalesce("held", F.lit(0)))
    ratios = targets.join(left, "part", "left").select("part", ratio.alias("ratio"))
    rest = rounded_copies(sizes, balanced_rates(space, "short", short, ratios, most))
    empty = sizes.filter("size = 0").withColumn("copies", F.lit(0))
    return (taken.union(rest).union(empty).join(targets, "part")
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
