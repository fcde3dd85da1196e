"""Dealing records into shards of near equal size by sampled splitters.

Records are ordered by a group key and then by their id.  A sample in which
long records weigh more yields quantiles of that order, which cut it into
ranges.  The exact size of every range is then measured, and overfull ranges
are sampled again and subdivided, between groups as long as possible and
inside a group only when the group alone would unbalance a shard.  Finally
the few heavy ranges go to the lightest shards, and neighbouring light ones
fill the shards up.

The driver sees a bounded number of ranges.  Records move once, to the range
that they belong to, so a group with a third of all rows spreads over many
tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace

RANGES_PER_SHARD = 50
SAMPLES_PER_RANGE = 8
WHOLE_GROUP_SHARE = 4
LOWEST = -(1 << 63)


def range_of(group: np.ndarray, record: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many splitters ``(group, record)`` lie at or before each row."""
    place = np.searchsorted(splitters[:, 0], group, side="left")
    for g in np.intersect1d(group, splitters[:, 0]):
        own, rows = splitters[splitters[:, 0] == g, 1], np.flatnonzero(group == g)
        place[rows] += np.searchsorted(own, record[rows], side="right")
    return place


def _ranged(splitters: np.ndarray, columns: dict[str, np.ndarray]) -> Callable:
    """Add the range of every row, and what ``columns`` says of that range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = range_of(batch.column("_group").to_numpy(), batch.column("_record").to_numpy(), splitters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at), *(pa.array(v[at]) for v in columns.values())],
                                             [*batch.schema.names, "_range", *columns])
    return run


def _typed(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])


def _find_splitters(keys: DataFrame, shards: int, total: int) -> tuple[np.ndarray, list]:
    """Splitters, and ``(rows, size)`` of every range between them."""
    fair, splitters = total / shards, np.zeros((0, 2), np.int64)
    most = fair / RANGES_PER_SHARD
    while True:
        ranged = keys.mapInArrow(_ranged(splitters, {}), _typed(keys, "_range long"))
        found = {r["_range"]: r for r in ranged.groupBy("_range").agg(
            F.count("*").alias("rows"), F.sum("_size").alias("size"), F.min("_group").alias("low"), F.max("_group").alias("high")).collect()}
        full = [k for k, r in found.items() if r["rows"] > 1 and r["size"] > (
            2 * most if r["low"] < r["high"] else fair / WHOLE_GROUP_SHARE)]
        drawn = (ranged.filter(F.col("_range").isin(full) & (F.rand(len(splitters)) * most < F.col("_size") * SAMPLES_PER_RANGE))
                 .select("_range", "_group", "_record").toPandas().to_numpy(np.int64)) if full else np.zeros((0, 3), np.int64)
        new = [splitters]
        for k in full:
            own = drawn[drawn[:, 0] == k][:, 1:]
            own = own[np.lexsort((own[:, 1], own[:, 0]))]
            own = own[np.linspace(0, len(own), int(found[k]["size"] / most) + 2)[1:-1].astype(int)] if len(own) else own
            if found[k]["low"] < found[k]["high"]:
                # Cut before a group and, so that a large one stands alone, after it.
                own = np.concatenate([np.stack([g, np.full(len(g), LOWEST)], axis=1) for g in (own[:, 0], own[:, 0] + 1)])
            new.append(own)
        grown = np.unique(np.concatenate(new), axis=0)
        if len(grown) == len(splitters):
            ranges = [(found[k]["rows"], found[k]["size"]) if k in found else (0, 0) for k in range(len(splitters) + 1)]
            return splitters, ranges
        splitters = grown


def deal_ranges(sizes: list[int], shards: int) -> np.ndarray:
    """A shard for every range: heavy ones to the lightest shard, neighbouring light ones to fill up."""
    sizes = np.array(sizes, float)
    fair = sizes.sum() / shards
    load, shard = np.zeros(shards), np.zeros(len(sizes), np.int64)
    heavy = sizes > 2 * fair / RANGES_PER_SHARD
    for k in np.argsort(-sizes, kind="stable")[: heavy.sum()]:
        shard[k] = load.argmin()
        load[shard[k]] += sizes[k]
    room = np.maximum(fair - load, 0)
    light = np.flatnonzero(~heavy)
    middle = np.cumsum(sizes[light]) - sizes[light] / 2
    ends = np.cumsum(room) * (sizes[light].sum() / max(room.sum(), 1e-9))
    shard[light] = np.minimum(np.searchsorted(ends, middle, side="right"), shards - 1)
    return shard


def shard_records(spark: SparkSession, records: DataFrame, record: str, group: F.Column, size: F.Column, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to every record.

    ``record`` names an integer column that orders records; those that repeat
    or lack it stand side by side in any order.  ``group`` is an integer that
    records to be kept together share, ``size`` a positive integer; neither
    may be null.  An empty table stays empty.
    """
    keyed = records.withColumns({"_group": group.cast("long"), "_record": F.coalesce(F.col(record).cast("long"), F.lit(0)), "_size": size.cast("long")})
    keys = Workspace(spark, "sharding").store(keyed.select("_group", "_record", "_size"), "keys")
    splitters, ranges = _find_splitters(keys, shards, keys.agg(F.sum("_size")).first()[0] or 0)
    shard = deal_ranges([size for _, size in ranges], shards)
    first, filled = np.zeros(len(ranges), np.int64), np.zeros(shards, np.int64)
    for k, (rows, _) in enumerate(ranges):
        first[k] = filled[shard[k]]
        filled[shard[k]] += rows
    dealt = keyed.drop("_size").mapInArrow(_ranged(splitters, {"shard": shard.astype(np.int32), "_first": first}),
                                           _typed(keyed.drop("_size"), "_range long, shard int, _first long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_group", "_record"))
    return dealt.withColumn("slot", F.col("_first") + place - 1).select(*records.columns, "shard", "slot")
