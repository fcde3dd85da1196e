"""Club calendars over several competitions, and the two rest measures.

League-only rest (days since the previous league match) overstates how rested
a club is when it played a cup match in between.  The calendar joins league
dates with cup dates so both measures come from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.buckets import REST_BUCKETS, rest_bucket
from matchday.functions.seasons import season_from_end_year, utc_date

PRIMARY = "PL"
# Seasons whose cup coverage is complete enough for a full calendar.
CALENDAR_SEASONS = ("2020-21", "2021-22", "2022-23", "2023-24")
# Competitions a club calendar counts, and the domestic ones among them.
CUP_COMPETITIONS = (
    "National Cup", "League Cup", "Continental Champions Cup",
    "Continental League", "Continental Conference", "Continental Super Cup",
)
DOMESTIC_CUPS = ("National Cup", "League Cup")
HOME_COUNTRY_TAG = "eng"
HIDDEN_TOLERANCE_DAYS = 0.5
SHORT_REST_DAYS = 4
REST_CAP_DAYS = 30

# A country tag: 2-3 lower-case letters before the first, or after the last, space.
_TAG_FRONT = r"^[a-z]{2,3}(?=\s)"
_TAG_END = r"(?<=\s)[a-z]{2,3}$"


def parse_tagged_names(df: DataFrame, col: str, competition: str = "Competition_Name") -> DataFrame:
    """Split a 2-3 letter lower-case country tag off the start (else the end) of a club name.

    Adds ``tag``, ``club`` (name without the tag, trimmed) and ``is_english``
    (tag ``eng``, or no tag in a domestic cup).
    """
    c = F.col(col)
    front = F.regexp_extract(c, _TAG_FRONT, 0)
    end = F.regexp_extract(c, _TAG_END, 0)
    tag = F.when(c.rlike(_TAG_FRONT), front).when(c.rlike(_TAG_END), end)
    club = (
        F.when(c.rlike(_TAG_FRONT), F.regexp_replace(c, r"^[a-z]{2,3}\s+", ""))
        .when(c.rlike(_TAG_END), F.regexp_replace(c, r"\s+[a-z]{2,3}$", ""))
        .otherwise(c)
    )
    return (
        df.withColumn("tag", tag)
        .withColumn("club", F.btrim(club))
        .withColumn(
            "is_english",
            F.coalesce(F.col("tag") == HOME_COUNTRY_TAG, F.lit(False))
            | (F.col("tag").isNull() & F.coalesce(F.col(competition).isin(*DOMESTIC_CUPS), F.lit(False))),
        )
    )


def cup_sides(cups: DataFrame, sides=("Home", "Away")) -> DataFrame:
    """One row per club per match (``venue``, ``raw_name``), null dates and clubs dropped."""
    return cup_sides_any_date(cups, sides).filter(F.col("Date").isNotNull())


def cup_club_names(cups: DataFrame) -> DataFrame:
    """Distinct (competition, raw club name) with its parsed tag, club and is_english."""
    names = cup_sides_any_date(cups).select("Competition_Name", "raw_name").distinct()
    return parse_tagged_names(names, "raw_name").select(
        "Competition_Name", "raw_name", "tag", "club", "is_english"
    )


def cup_sides_any_date(cups: DataFrame, sides=("Home", "Away")) -> DataFrame:
    """One row per club per match, whatever the date; null club names dropped."""
    ids = [c for c in cups.columns if c not in sides]
    long = cups.unpivot(ids, list(sides), "venue", "raw_name")
    return long.filter(F.col("raw_name").isNotNull())


def canonicalize(df: DataFrame, col: str, lookup: DataFrame, src: str = "fbref", dst: str = "team",
                 out: str = "team") -> DataFrame:
    """Map a spelling through ``lookup`` (``src`` -> ``dst``); unmapped values are kept."""
    lk = lookup.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct()
    joined = df.join(lk, F.col(col) == F.col("_src"), "left")
    return joined.withColumn(out, F.coalesce("_dst", F.col(col))).drop("_src", "_dst")


def league_dates(panel: DataFrame, seasons=CALENDAR_SEASONS) -> DataFrame:
    """Distinct league club-dates (UTC kickoff date) of the given seasons."""
    return (
        panel.filter(
            F.col("season").isin(*seasons) & F.col("team").isNotNull() & F.col("kickoff_time").isNotNull()
        )
        .select("season", "team", utc_date("kickoff_time").alias("date"), F.lit(PRIMARY).alias("competition"))
        .distinct()
    )


def cup_dates(cups: DataFrame, club_map: DataFrame, seasons=CALENDAR_SEASONS,
              competitions=CUP_COMPETITIONS) -> DataFrame:
    """Cup club-dates of the counted competitions, club names mapped to league names."""
    picked = cups.filter(F.col("Competition_Name").isin(*competitions)).withColumn(
        "season", season_from_end_year("Season_End_Year")
    ).filter(F.col("season").isin(*seasons))
    named = parse_tagged_names(cup_sides(picked), "raw_name")
    mapped = canonicalize(named, "club", club_map)
    return mapped.select(
        "season", "team", F.col("Date").cast("date").alias("date"),
        F.col("Competition_Name").alias("competition"),
    )


def build_calendar(panel: DataFrame, cups: DataFrame, club_map: DataFrame,
                   seasons=CALENDAR_SEASONS) -> DataFrame:
    """League and cup dates of every league club-season, distinct.

    Cup rows are kept only for clubs in the league that season (a semi join
    against the small set of league club-seasons).
    """
    league = league_dates(panel, seasons)
    members = league.select("season", "team").distinct()
    cup = cup_dates(cups, club_map, seasons).join(members, ["season", "team"], "left_semi")
    return league.unionByName(cup).distinct()


def unmatched_club_seasons(panel: DataFrame, cups: DataFrame, club_map: DataFrame,
                           seasons=CALENDAR_SEASONS) -> DataFrame:
    """League club-seasons with no cup match after name mapping."""
    league = league_dates(panel, seasons).select("season", "team").distinct()
    cup = cup_dates(cups, club_map, seasons).select("season", "team").distinct()
    return league.join(cup, ["season", "team"], "left_anti")


def dual_rest(calendar: DataFrame, primary: str = PRIMARY) -> DataFrame:
    """Per primary-competition club-date: days since the previous date in any
    competition (``true_rest``) and since the previous primary date (``club_rest_pl``).

    One window over each club-season's distinct dates computes both: the
    previous primary date is the last non-null primary date before the row.
    """
    dates = calendar.groupBy("season", "team", "date").agg(
        F.bool_or(F.col("competition") == primary).alias("_primary")
    )
    w = Window.partitionBy("season", "team").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_any = F.lag("date").over(w)
    prev_primary = F.last(F.when(F.col("_primary"), F.col("date")), ignorenulls=True).over(before)
    return (
        dates.select(
            "season", "team", "date", "_primary",
            F.datediff("date", prev_any).alias("true_rest"),
            F.datediff("date", prev_primary).alias("club_rest_pl"),
        )
        .filter("_primary")
        .drop("_primary")
    )


def rest_flags(rest: DataFrame, tol: float = HIDDEN_TOLERANCE_DAYS, short: int = SHORT_REST_DAYS) -> DataFrame:
    """``hidden_fixture``, ``short_rest_true`` (false on null) and ``rest_overstatement``."""
    t, p = F.col("true_rest"), F.col("club_rest_pl")
    return rest.select(
        "*",
        F.coalesce(t < p - F.lit(tol), F.lit(False)).alias("hidden_fixture"),
        F.coalesce(t < short, F.lit(False)).alias("short_rest_true"),
        (p - t).alias("rest_overstatement"),
    )


def club_rest(calendar: DataFrame) -> DataFrame:
    """The club rest table: both measures and their flags per league club-date."""
    return rest_flags(dual_rest(calendar))


def rest_violations(rest: DataFrame) -> DataFrame:
    """Rows breaking the club-rest laws: repeated club-dates and true rest above league rest."""
    dup = (
        rest.groupBy("season", "team", "date").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select(F.lit("duplicate_club_date").alias("kind"), "season", "team", "date", "n")
    )
    order = (
        rest.filter(F.col("true_rest") > F.col("club_rest_pl") + F.lit(1e-6))
        .select(F.lit("rest_order").alias("kind"), "season", "team", "date", F.lit(1).cast("bigint").alias("n"))
    )
    return dup.unionByName(order)


REST_COLUMNS = ("true_rest", "club_rest_pl", "hidden_fixture", "short_rest_true", "rest_overstatement")


def attach_rest(panel: DataFrame, rest: DataFrame, seasons=CALENDAR_SEASONS) -> DataFrame:
    """Add both rest measures and flags to every panel row by (season, team, UTC date).

    ``rest`` is unique on its key (checked when it is built), so the left join
    cannot change the row count.  Unmatched rows, and seasons without a full
    calendar, get nulls; ``calendar_complete`` says which seasons are covered.
    """
    r = rest.select(
        F.col("season").alias("_s"), F.col("team").alias("_t"), F.col("date").alias("_d"), *REST_COLUMNS
    )
    joined = panel.join(
        r,
        (panel["season"] == r["_s"]) & (panel["team"] == r["_t"]) & (utc_date(panel["kickoff_time"]) == r["_d"]),
        "left",
    ).drop("_s", "_t", "_d")
    return joined.withColumn("calendar_complete", F.col("season").isin(*seasons))


# ---- reports over the calendar and the club rest table ----

def calendar_load(calendar: DataFrame) -> DataFrame:
    """Per season: min, mean and max matches per club and the busiest club (ties: first name)."""
    per = calendar.groupBy("season", "team").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("season").agg(
        F.min("n").alias("min_matches"),
        F.avg("n").alias("mean_matches"),
        F.max("n").alias("max_matches"),
        F.min_by("team", F.struct((-F.col("n")).alias("neg"), F.col("team"))).alias("busiest"),
    )


def _capped(rest: DataFrame, cap: int = REST_CAP_DAYS) -> DataFrame:
    return rest.filter(
        F.col("true_rest").isNotNull() & F.col("club_rest_pl").isNotNull() & (F.col("club_rest_pl") <= cap)
    )


def rest_blind_spot(rest: DataFrame, cap: int = REST_CAP_DAYS) -> DataFrame:
    """Hidden-fixture counts and mean rest per season, plus an all-seasons row (season null)."""
    return (
        _capped(rest, cap).rollup("season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if("hidden_fixture").alias("hidden"),
            F.avg("club_rest_pl").alias("mean_club_rest_pl"),
            F.avg("true_rest").alias("mean_true_rest"),
            F.avg("rest_overstatement").alias("mean_overstatement"),
        )
        .select(
            "season", "matches", "hidden",
            (F.lit(100.0) * F.col("hidden") / F.col("matches")).alias("hidden_pct"),
            "mean_club_rest_pl", "mean_true_rest", "mean_overstatement",
        )
    )


_BUCKET_COLUMNS = ("n_le3", "n_4", "n_5", "n_6_7", "n_8plus")


def rest_crosstab(rest: DataFrame, cap: int = REST_CAP_DAYS) -> DataFrame:
    """League-only rest bucket x true rest bucket counts (null where empty).

    Pivot values are passed explicitly so Spark does not run a job to find them.
    """
    labels = [label for _, label in REST_BUCKETS]
    tab = (
        _capped(rest, cap)
        .select(rest_bucket("club_rest_pl").alias("pl_bucket"), rest_bucket("true_rest").alias("true_bucket"))
        .groupBy("pl_bucket").pivot("true_bucket", labels).count()
    )
    return tab.select("pl_bucket", *[F.col(f"`{l}`").alias(n) for l, n in zip(labels, _BUCKET_COLUMNS)])


def most_affected_clubs(rest: DataFrame, season: str = "2022-23", k: int = 20) -> DataFrame:
    """Top ``k`` clubs of a season by share of league matches after a hidden cup match."""
    per = (
        rest.filter((F.col("season") == season) & F.col("true_rest").isNotNull() & F.col("club_rest_pl").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if("hidden_fixture").alias("hidden"))
        .withColumn("hidden_pct", F.lit(100.0) * F.col("hidden") / F.col("matches"))
    )
    return per.orderBy(F.col("hidden_pct").desc(), F.col("team").asc()).limit(k)


def gap_disagreement(rest_panel: DataFrame, tol: float = HIDDEN_TOLERANCE_DAYS) -> DataFrame:
    """Rows whose own gap since the last fixture differs from the club's true rest by over ``tol``."""
    rows = rest_panel.filter(F.col("days_since_prev").isNotNull() & F.col("true_rest").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.abs(F.col("days_since_prev") - F.col("true_rest")) > tol).alias("disagree"),
    ).select("rows", "disagree", F.try_divide(F.lit(100.0) * F.col("disagree"), F.col("rows")).alias("disagree_pct"))


def congestion_exposure(rest_panel: DataFrame) -> DataFrame:
    """Per season, player rows on short true rest or after a hidden fixture."""
    rows = rest_panel.filter(F.col("true_rest").isNotNull())
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg(F.col("short_rest_true").cast("int"))).alias("short_pct"),
        (F.lit(100.0) * F.avg(F.col("hidden_fixture").cast("int"))).alias("hidden_pct"),
        F.avg("rest_overstatement").alias("mean_overstatement"),
    )


def start_rate_by_rest(rest_panel: DataFrame, measures=("club_rest_pl", "true_rest")) -> DataFrame:
    """Among rows after a start, the rate of starting again per rest bucket, per measure.

    ``rest_panel`` carries ``started_60`` and ``started_prev``.  The measures
    are unpivoted so one aggregation serves both.
    """
    rows = rest_panel.filter(
        F.coalesce(F.col("started_prev"), F.lit(False))
        & F.col("club_rest_pl").isNotNull() & F.col("true_rest").isNotNull()
    )
    long = rows.select(
        F.coalesce("started_60", F.lit(False)).alias("started"),
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), rest_bucket(m).alias("bucket")) for m in measures
        ])),
    )
    return long.groupBy("measure", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg(F.col("started").cast("int"))).alias("start_pct"),
    )
