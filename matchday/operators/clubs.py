"""The club of a player row that names none, and the rest between league matches that follows from it.

A fixture's rows name the opponent by its number in the season.  The players
of one side therefore carry the number of the other side's club.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.seasons import utc_date

SIDE = ["season", "fixture", "was_home"]
CLUB_COLUMNS = ("season", "element", "fixture", "club_id", "club", "league_rest")


def _most_frequent(counts: DataFrame, keys: list[str], col: str) -> DataFrame:
    """The value of ``col`` with the largest sum of ``n`` per key, ties to the smallest; keys without a value are left out."""
    per_value = counts.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.sum("n").alias("n"))
    return per_value.groupBy(*keys).agg(F.min_by(col, F.struct(-F.col("n"), col)).alias(col))


def recover_clubs(panel: DataFrame) -> DataFrame:
    """Every panel row with its club's number, its club and the days since that club's previous league match.

    ``club_id`` is the opponent that most players of the other side name.
    ``club`` is the row's own, else the one that most rows of the season with
    that number name; a season that names no club has none.  ``league_rest``
    counts from the club's latest earlier match day.  Rows without fixture or
    side have neither number nor rest.

    The panel is read once into counts of a few rows per fixture, from which
    everything else follows, and once more to attach the result.
    """
    day = utc_date("kickoff_time")
    counts = (panel.filter(F.col("fixture").isNotNull() & F.col("was_home").isNotNull())
              .groupBy(*SIDE, "opponent_team", "team", day.alias("day")).agg(F.count("*").alias("n")))
    numbers = (_most_frequent(counts, SIDE, "opponent_team")
               .select("season", "fixture", (~F.col("was_home")).alias("was_home"), F.col("opponent_team").cast("int").alias("club_id")))
    sides = counts.join(numbers, SIDE)
    names = _most_frequent(sides, ["season", "club_id"], "team").withColumnRenamed("team", "named")
    in_order = Window.partitionBy("season", "club_id").orderBy("day")
    rest = (sides.filter(F.col("day").isNotNull()).select("season", "club_id", "day").distinct()
            .withColumn("league_rest", F.datediff("day", F.lag("day").over(in_order))))
    return (
        panel.withColumn("day", day).join(numbers, SIDE, "left").join(names, ["season", "club_id"], "left")
        .join(rest, ["season", "club_id", "day"], "left")
        .withColumn("club", F.coalesce("team", "named")).select(*CLUB_COLUMNS)
    )
