"""What the availability feed said about players, held against what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.seasons import utc_date
from matchday.operators.features import START_MINUTES

PLAYER = ["season", "element"]
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
# News that names the day of a player's return, such as "Expected back 12 Oct".
RETURN_DATE = rf"(?i)(?:Expected back|Suspended until) (\d{{1,2}}) ({'|'.join(MONTHS)})\b"
# 29 February is at most eight years from the next one.
LEAP_GAP = 8


def _fixtures(panel: DataFrame, *columns: str) -> DataFrame:
    """Panel rows with the element typed as in the feed."""
    return panel.select("season", F.col("element").cast("bigint").alias("element"), *columns)


def flagged_spells(log: DataFrame) -> DataFrame:
    """Unbroken runs of a player's captures with a status other than ``a``; a null status counts as flagged.

    A spell ends at the player's next capture with status ``a``; captures
    that don't list the player change nothing.
    """
    in_order = Window.partitionBy(*PLAYER).orderBy("snapshot_time")
    flagged = F.coalesce(F.col("status") != "a", F.lit(True))
    rows = log.select(*PLAYER, "snapshot_time", "status", flagged.alias("flagged"))
    starts = F.col("flagged") & ~F.coalesce(F.lag("flagged").over(in_order), F.lit(False))
    rows = rows.withColumn("starts", starts).withColumn("next_time", F.lead("snapshot_time").over(in_order))
    return (
        rows.withColumn("spell", F.sum(F.col("starts").cast("int")).over(in_order)).filter("flagged")
        .groupBy(*PLAYER, "spell").agg(
            F.min("snapshot_time").alias("spell_start"), F.max_by("next_time", "snapshot_time").alias("spell_end"),
            F.min_by("status", "snapshot_time").alias("first_status"), F.count("*").alias("captures"))
        .drop("spell")
    )


def absence_spells(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Spells in which a player was flagged (see ``flagged_spells``), with what they missed.

    ``fixtures_missed`` counts fixtures without a minute that kicked off
    during the spell, ``return_minutes`` are those of the first fixture after
    it (null if the spell is open or no fixture followed).
    """
    spells = flagged_spells(log)
    played = _fixtures(panel, "fixture", "kickoff_time", "minutes").filter(F.col("kickoff_time").isNotNull())
    kickoff, end = F.col("kickoff_time"), F.col("spell_end")
    missed = (F.col("minutes") == 0) & (kickoff >= F.col("spell_start")) & F.coalesce(kickoff < end, F.lit(True))
    after = F.when(kickoff >= end, F.struct("kickoff_time", F.col("fixture").isNull(), "fixture"))
    return spells.join(played, PLAYER, "left").groupBy(*spells.columns).agg(
        F.count_if(missed).alias("fixtures_missed"), F.min_by("minutes", after).alias("return_minutes"),
    ).select("season", "element", "spell_start", "spell_end", "first_status", "captures", "fixtures_missed", "return_minutes")


def announced_return(news: str = "news", captured: str = "snapshot_time") -> F.Column:
    """The date of return that a capture's news names, null if it names none.

    News gives day and month only; the year is the one that brings the date
    nearest to the day of the capture, ties to the later.
    """
    day, month = (F.regexp_extract(news, RETURN_DATE, group) for group in (1, 2))
    number = F.array_position(F.lit(list(MONTHS)), F.lower(month)).cast("string")
    on = utc_date(captured)

    def in_year(year: F.Column) -> F.Column:
        date = F.concat_ws("-", F.format_string("%04d", year), number, day).try_cast("date")
        return F.when(date.isNotNull(), F.struct(F.abs(F.datediff(date, on)).alias("away"), (-year).alias("later_first"), date.alias("date")))
    years = F.sequence(F.year(on) - LEAP_GAP, F.year(on) + LEAP_GAP)
    return F.when(F.col(news).rlike(RETURN_DATE), F.array_min(F.transform(years, in_year))["date"])


def return_date_accuracy(log: DataFrame) -> DataFrame:
    """Spells for which the news announced a date of return, held against the day the player was available again.

    ``changes`` counts announcements that differ from the one before.
    ``days_late`` is measured from the first, negative for an early return;
    it and ``returned`` are null while the spell is open.
    """
    said = (log.filter(F.col("news").rlike(RETURN_DATE)).select(*PLAYER, "snapshot_time", announced_return().alias("date"))
            .filter(F.col("date").isNotNull()))
    time = F.col("snapshot_time")
    inside = said.join(flagged_spells(log), PLAYER).filter((time >= F.col("spell_start")) & F.coalesce(time < F.col("spell_end"), F.lit(True)))
    place = F.struct("snapshot_time", "date")
    before = F.lag("date").over(Window.partitionBy(*PLAYER, "spell_start").orderBy("snapshot_time", "date"))
    spells = inside.withColumn("changed", F.col("date") != before).groupBy(*PLAYER, "spell_start", "spell_end").agg(
        F.min_by("date", place).alias("first_announced"), F.max_by("date", place).alias("last_announced"),
        F.count_if("changed").alias("changes"))
    returned = utc_date("spell_end")
    return spells.select(*PLAYER, "spell_start", "first_announced", "last_announced", "changes", returned.alias("returned"),
                         F.datediff(returned, "first_announced").alias("days_late"))


def calibration(captures: DataFrame, panel: DataFrame) -> DataFrame:
    """Per status and stated chance of the last capture before a deadline: how many played and started.

    A player-gameweek counts once, however many fixtures it has; a null
    chance means 100.  ``error`` is the share that played less the chance.
    """
    gameweeks = (_fixtures(panel, "gw", "minutes").filter(F.col("minutes").isNotNull()).groupBy(*PLAYER, "gw")
                 .agg(F.max("minutes").alias("most")))
    stated = captures.select(*PLAYER, F.col("next_gw").alias("gw"), "status",
                             F.coalesce("chance_of_playing_next_round", F.lit(100)).cast("int").alias("chance"))
    share = lambda c: 100.0 * F.avg(c.cast("int"))
    found = stated.join(gameweeks, [*PLAYER, "gw"]).groupBy("status", "chance").agg(
        F.count("*").alias("players"), share(F.col("most") > 0).alias("played_pct"), share(F.col("most") >= START_MINUTES).alias("started_pct"))
    return found.withColumn("error", F.col("played_pct") - F.col("chance"))


def feed_reconciliation(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Player-gameweeks whose season totals in the feed differ from the archive's.

    The feed's totals are those of the player's latest capture in a gameweek;
    the archive's are summed up to that gameweek, which the player need not
    have a row in.  Only gameweeks that the archive covers are compared.
    """
    totals = {"minutes": "minutes", "starts": "starts", "points": "total_points"}
    covered = panel.select("season", F.col("gw").alias("current_gw")).distinct()
    feed = (
        log.groupBy(*PLAYER, "current_gw").agg(F.max_by(F.struct(*totals.values()), "snapshot_time").alias("feed"))
        .join(covered, ["season", "current_gw"], "left_semi").withColumnRenamed("current_gw", "gw")
    )
    played = _fixtures(panel, "gw", *totals.values()).filter(F.col("gw").isNotNull()).groupBy(*PLAYER, "gw").agg(
        *[F.sum(c).alias(f"archive_{name}") for name, c in totals.items()])
    # One running sum over both sides: a gameweek without a row of the player still gets the total so far.
    so_far = Window.partitionBy(*PLAYER).orderBy("gw")
    both = feed.unionByName(played, allowMissingColumns=True)
    summed = both.select(*PLAYER, F.col("gw").alias("current_gw"), "feed", *[
        F.coalesce(F.sum(f"archive_{name}").over(so_far), F.lit(0)).cast("bigint").alias(f"archive_{name}") for name in totals])
    pairs = [(F.col(f"feed.{c}").cast("int").alias(f"feed_{name}"), F.col(f"archive_{name}")) for name, c in totals.items()]
    differs = [~F.col(f"feed_{name}").eqNullSafe(F.col(f"archive_{name}")) for name in totals]
    return (summed.filter(F.col("feed").isNotNull()).select(*PLAYER, "current_gw", *[c for pair in pairs for c in pair])
            .filter(differs[0] | differs[1] | differs[2]))
