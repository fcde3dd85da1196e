"""Connected components of a graph too large for one machine.

Alternates the two star steps: every node hands its larger neighbours to its
smallest one, then its smaller ones.  Each round is a few aggregations and
joins by node, so a hub with very many neighbours is pre-aggregated and its
join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import Workspace


def connected_components(spark: SparkSession, edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)``; the component is its smallest node.

    Loops and repeated edges are ignored.  An empty edge table gives an empty result.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = space.store(edges.filter("a <> b").select(high, low).distinct(), f"{name}-0")
    before, turn = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before, turn = seen, turn + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("m").alias("b"))
        small = small.union(down.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
        now = space.store(small, f"{name}-{turn}")
