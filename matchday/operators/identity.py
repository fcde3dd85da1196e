"""Player identity across seasons.

An ``element`` id is valid for one season only.  A cross-season ``player_uid``
comes from an order-free name key; keys shared by several players get
position (and, where needed, club) suffixes in every season, then hand-set
overrides and alias spellings are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.names import clean_name, key_of_clean, slug

SEP = "__"


def player_name_keys(raw: DataFrame, col: str = "name") -> DataFrame:
    """Every distinct non-null raw name with its clean name and key."""
    names = raw.select(col).filter(F.col(col).isNotNull()).distinct()
    clean = clean_name(col)
    return names.select(F.col(col).alias("name"), clean.alias("name_clean"), key_of_clean(clean).alias("name_key"))


def collapse_distinct(col: str) -> F.Column:
    """Aggregate: sorted distinct non-null values joined by ``/``; null if none."""
    s = F.array_sort(F.collect_set(col))
    return F.when(F.size(s) > 0, F.array_join(s, "/"))


def modal_value(df: DataFrame, keys, col: str) -> DataFrame:
    """Most frequent non-null ``col`` per key; ties go to the smallest value.

    Two partial aggregations (count per value, then ``min_by``), so no group is
    ever gathered in one place.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(col, F.struct((-F.col("_n")).alias("neg"), F.col(col))).alias(col))


def season_roster(panel: DataFrame) -> DataFrame:
    """One row per (season, element) with modal name, name keys, clubs, positions and span."""
    keys = ("season", "element")
    stats = panel.groupBy(*keys).agg(
        collapse_distinct("team").alias("team"),
        collapse_distinct("position").alias("position"),
        F.count(F.lit(1)).alias("appearances"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.min("gw").alias("first_gw"),
        F.max("gw").alias("last_gw"),
    )
    names = modal_value(panel, keys, "name")
    joined = stats.join(names.withColumnsRenamed({"season": "_s", "element": "_e"}),
                        (stats["season"] == F.col("_s")) & stats["element"].eqNullSafe(F.col("_e")), "left")
    clean = clean_name("name")
    return joined.select(
        "season", "element", "name", clean.alias("name_clean"), key_of_clean(clean).alias("name_key"),
        "team", "position", "appearances", "total_minutes", "first_gw", "last_gw",
    )


def _key_groups(roster: DataFrame) -> DataFrame:
    """Per (season, name_key): element count and the flags of the triage."""
    return roster.groupBy("season", "name_key").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count_distinct(F.struct("team")).alias("_teams"),
        F.count_distinct(F.struct("position")).alias("_positions"),
        F.coalesce(F.bool_or(F.col("total_minutes") == 0), F.lit(False)).alias("any_dormant"),
        (F.max("first_gw") <= F.min("last_gw")).alias("ranges_overlap"),
    ).filter("n_elements >= 2")


def name_collision_triage(roster: DataFrame) -> DataFrame:
    """Classify each season's name key shared by several elements.

    Group statistics are aggregated per (season, name_key) and joined back, so
    a very common key is handled by partial aggregation and a skew-aware join
    rather than gathered into one window partition.
    """
    g = _key_groups(roster).select(
        F.col("season").alias("_s"), F.col("name_key").alias("_k"), "n_elements",
        (F.col("_teams") > 1).alias("teams_differ"),
        (F.col("_positions") > 1).alias("positions_differ"),
        "any_dormant", "ranges_overlap",
    )
    joined = roster.join(g, (roster["season"] == g["_s"]) & roster["name_key"].eqNullSafe(g["_k"]), "inner")
    verdict = (
        F.when(F.col("teams_differ") & F.col("positions_differ"), F.lit("SPLIT_club_and_position"))
        .when(F.col("teams_differ"), F.lit("SPLIT_same_position"))
        .when(F.col("any_dormant"), F.lit("MERGE_one_never_played"))
        .when(~F.coalesce(F.col("ranges_overlap"), F.lit(True)), F.lit("MERGE_disjoint_spells"))
        .otherwise(F.lit("REVIEW"))
    )
    return joined.select(
        "season", "element", "name", "name_key", "team", "position", "total_minutes", "first_gw", "last_gw",
        "n_elements", "teams_differ", "positions_differ", "any_dormant", "ranges_overlap", verdict.alias("verdict"),
    )


def disambiguate_keys(roster: DataFrame) -> DataFrame:
    """Add ``collides`` and the suffixed ``disambiguated`` key.

    A key shared by two elements in any season is suffixed with the position in
    every season; if position fails to separate them in some season, with
    position and club.  A player without a name has the empty key.
    """
    names = F.coalesce("name_key", F.lit("")).alias("name_key")
    roster = roster.withColumn("_name_key", F.col("name_key")).withColumn("name_key", names)
    colliding = (
        roster.groupBy("season", "name_key").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        .select(F.col("name_key").alias("_ck")).distinct()
        .withColumn("_collides", F.lit(True))
    )
    ambiguous = (
        roster.groupBy("season", "name_key", "position").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        .select(F.col("name_key").alias("_ak")).distinct()
        .withColumn("_ambiguous", F.lit(True))
    )
    flagged = (
        roster.join(colliding, roster["name_key"].eqNullSafe(colliding["_ck"]), "left")
        .join(ambiguous, roster["name_key"].eqNullSafe(ambiguous["_ak"]), "left")
    )
    collides = F.coalesce(F.col("_collides"), F.lit(False))
    ambiguous_c = F.coalesce(F.col("_ambiguous"), F.lit(False))
    key = (
        F.when(~collides, F.col("name_key"))
        .when(ambiguous_c, F.concat_ws(SEP, F.col("name_key"), slug("position"), slug("team")))
        .otherwise(F.concat_ws(SEP, F.col("name_key"), slug("position")))
    )
    return (flagged.withColumn("collides", collides).withColumn("disambiguated", key)
            .withColumn("name_key", F.col("_name_key")).drop("_ck", "_collides", "_ak", "_ambiguous", "_name_key"))


def resolve_aliases(roster: DataFrame, overrides: DataFrame, aliases: DataFrame) -> DataFrame:
    """``player_uid``: a (season, element) override first, then one alias hop."""
    ov = overrides.select(
        F.col("season").alias("_os"), F.col("element").cast("int").alias("_oe"), F.col("player_uid").alias("_ouid")
    ).distinct()
    al = aliases.select(F.col("variant").alias("_v"), F.col("canonical").alias("_c")).distinct()
    with_ov = roster.join(
        ov, (roster["season"] == F.col("_os")) & (roster["element"] == F.col("_oe")), "left"
    ).withColumn("_uid", F.coalesce("_ouid", "disambiguated"))
    with_al = with_ov.join(al, F.col("_uid") == F.col("_v"), "left")
    return with_al.withColumn("player_uid", F.coalesce("_c", "_uid")).drop("_os", "_oe", "_ouid", "_uid", "_v", "_c")


PLAYER_MAP_COLUMNS = ("season", "element", "name", "name_key", "team", "position", "player_uid")


def player_identity(roster: DataFrame, overrides: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roster to player map: one ``player_uid`` per (season, element)."""
    return resolve_aliases(disambiguate_keys(roster), overrides, aliases)


def identity_violations(player_map: DataFrame) -> DataFrame:
    """Rows breaking the identity laws: null uid, or one uid for two elements in a season."""
    nulls = player_map.filter(F.col("player_uid").isNull()).select(
        F.lit("null_uid").alias("kind"), "season", "element", F.lit(None).cast("string").alias("player_uid"),
        F.lit(1).cast("bigint").alias("n"),
    )
    merged = (
        player_map.filter(F.col("player_uid").isNotNull())
        .groupBy("season", "player_uid").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        .select(F.lit("merged_uid").alias("kind"), "season", F.lit(None).cast("int").alias("element"), "player_uid", "n")
    )
    return nulls.unionByName(merged)


def attach_identity(panel: DataFrame, player_map: DataFrame) -> DataFrame:
    """Add ``player_uid`` and ``name_clean`` by (season, element); the row count is unchanged."""
    m = player_map.select(
        F.col("season").alias("_s"), F.col("element").alias("_e"), "player_uid", "name_clean"
    )
    joined = panel.join(m, (panel["season"] == F.col("_s")) & panel["element"].eqNullSafe(F.col("_e")), "left")
    return joined.drop("_s", "_e")


# ---- reports ----

def identity_summary(roster: DataFrame, player_map: DataFrame, triage: DataFrame) -> DataFrame:
    """Headline counts of the identity step as (measure, detail, value) rows."""
    spark = roster.sparkSession
    none = F.lit(None).cast("string")
    r = roster.agg(F.count(F.lit(1)).alias("v")).select(F.lit("roster_rows").alias("measure"), none.alias("detail"), "v")
    per_uid = player_map.groupBy("player_uid").agg(F.count_distinct("season").alias("ns"))
    u = per_uid.agg(
        F.count(F.lit(1)).alias("uids"),
        F.count_if(F.col("player_uid").contains(SEP) & (F.size(F.split("player_uid", SEP, -1)) == 3)).alias("suffixed"),
        F.count_if(F.col("ns") == 1).alias("single"),
    ).select(F.inline(F.array(
        F.struct(F.lit("player_uids").alias("measure"), none.alias("detail"), F.col("uids").alias("v")),
        F.struct(F.lit("club_suffixed_uids").alias("measure"), none.alias("detail"), F.col("suffixed").alias("v")),
        F.struct(F.lit("single_season_uids").alias("measure"), none.alias("detail"), F.col("single").alias("v")),
    )))
    c = triage.agg(F.count_distinct("name_key").alias("v")).select(
        F.lit("colliding_keys").alias("measure"), none.alias("detail"), "v"
    )
    v = (
        triage.select("season", "name_key", "verdict").distinct()
        .groupBy("verdict").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("verdict").alias("measure"), F.col("verdict").alias("detail"), "v")
    )
    out = r.unionByName(u).unionByName(c).unionByName(v)
    return out.select("measure", "detail", F.col("v").cast("bigint").alias("value"))


def tenure_histogram(player_map: DataFrame) -> DataFrame:
    """Number of players by number of seasons present."""
    per = player_map.groupBy("player_uid").agg(F.count_distinct("season").alias("seasons"))
    return per.groupBy("seasons").agg(F.count(F.lit(1)).alias("players"))


def longest_careers(player_map: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` uids by seasons, then minutes, with every club they played for.

    The player map carries the roster columns (``team``, ``total_minutes``)
    of each (season, element), so one aggregation per uid suffices.
    """
    clubs = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.split(F.col("team"), "/")))))
    per = player_map.groupBy("player_uid").agg(
        F.count_distinct("season").alias("seasons"),
        F.coalesce(F.sum("total_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.array_join(clubs, ", ").alias("clubs"),
    )
    return per.orderBy(F.col("seasons").desc(), F.col("minutes").desc(), F.col("player_uid").asc()).limit(k)


def _segments(length: F.Column, i: F.Column, parts: int):
    """Start (0-based) and length of segment ``i`` when a string of ``length``
    is cut into ``parts`` near-equal pieces, shorter pieces first."""
    base = F.floor(length / parts).cast("int")
    n_short = F.lit(parts) - F.pmod(length, F.lit(parts))
    seg_len = base + F.when(i >= n_short, 1).otherwise(0)
    start = i * base + F.greatest(F.lit(0), i - n_short)
    return start, seg_len


def fuzzy_name_pairs(player_map: DataFrame, max_dist: int = 4) -> DataFrame:
    """Candidate same-person pairs among one-season uids: same block token, edit distance <= ``max_dist``.

    The block (``sn``) is the last ``_`` token of the uid.  Pairs are found
    without enumerating every pair of a block: what precedes that shared
    token, which leaves the distance unchanged, is cut into
    ``max_dist + 1`` segments, and by the pigeonhole principle any string
    within ``max_dist`` edits contains one of them unchanged, shifted by at
    most ``max_dist`` places.  Candidates are generated by an equi-join on
    (block, length, segment number, segment text) and then verified with the
    exact distance, so the result is exact.
    """
    parts = max_dist + 1
    uids = (
        player_map.filter(F.col("player_uid").isNotNull())
        .groupBy("player_uid").agg(F.count_distinct("season").alias("_ns"))
        .filter("_ns = 1")
        .select(F.col("player_uid").alias("uid"), F.substring_index("player_uid", "_", -1).alias("sn"))
        .withColumn("head", F.expr("left(uid, length(uid) - length(sn))"))
        .withColumn("len", F.length("head"))
    )
    i = F.col("i")
    # Indexed side: every segment of every uid.
    idx = uids.select("uid", "head", "sn", "len", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("i"))
    start, seg_len = _segments(F.col("len"), i, parts)
    idx = idx.select(
        F.col("uid").alias("r"), "sn", F.col("len").alias("rlen"), "i",
        F.substring(F.col("head"), start + 1, seg_len).alias("seg"),
    )
    # Probe side: substrings of each uid where a segment of a string of nearby length could sit.
    probe = uids.select(
        F.col("uid").alias("s"), "head", "sn", F.col("len").alias("slen"),
        F.explode(F.sequence(F.col("len") - max_dist, F.col("len") + max_dist)).alias("rlen"),
    ).filter("rlen >= 0")
    probe = probe.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("i"))
    pstart, plen = _segments(F.col("rlen"), i, parts)
    probe = probe.select(
        "s", "head", "sn", "slen", "rlen", "i", plen.alias("plen"),
        F.explode(F.sequence(pstart - max_dist, pstart + max_dist)).alias("p"),
    ).filter((F.col("p") >= 0) & (F.col("p") <= F.col("slen") - F.col("plen")))
    probe = probe.select("s", "sn", "rlen", "i", F.substring(F.col("head"), F.col("p") + 1, F.col("plen")).alias("seg"))
    cand = idx.join(probe, ["sn", "rlen", "i", "seg"]).filter(F.col("r") != F.col("s"))
    pairs = cand.select(
        "sn", F.least("r", "s").alias("a"), F.greatest("r", "s").alias("b")
    ).distinct()
    return (
        pairs.withColumn("dist", F.levenshtein("a", "b", max_dist))
        .filter(F.col("dist") >= 0)
        .select("sn", "a", "b", F.col("dist").cast("int").alias("dist"))
    )


def split_careers(player_map: DataFrame, max_dist: int = 4) -> DataFrame:
    """Pairs of ids that look like one career cut in two: ``a`` ends in a season, ``b`` starts in the next.

    In those two seasons some row of ``a`` and some row of ``b`` share the
    surname (last word of the clean name) and a position, or one has none;
    and their name keys are equal, or within ``max_dist`` edits at a shared
    club.  So pairs meet either by name key or by surname and club, never by
    surname alone.  ``dist`` is the least distance of such rows; ``kind`` is
    ``suffix`` where it is 0, as then only the id's suffix changed.

    ``player_map`` carries the roster's columns.  Nothing is merged.
    """
    seasons = player_map.select("season").distinct().withColumn("_no", F.row_number().over(Window.orderBy("season")))
    span = player_map.groupBy("player_uid").agg(F.min("season").alias("_first"), F.max("season").alias("_last"))
    parts = lambda c: F.split(c, "/")
    rows = player_map.join(span, "player_uid").join(seasons, "season").select(
        "player_uid", "season", "_no", "name_key", F.substring_index("name_clean", " ", -1).alias("surname"),
        parts("position").alias("positions"), parts("team").alias("clubs"), "_first", "_last",
    ).filter("surname <> ''")
    names = ["player_uid", "season", "name_key", "positions"]
    ends = rows.filter("season = _last").select((F.col("_no") + 1).alias("_no"), "surname", "clubs", *[F.col(c).alias(f"{c}_a") for c in names])
    starts = rows.filter("season = _first").select("_no", "surname", "clubs", *[F.col(c).alias(f"{c}_b") for c in names])

    def by_club(side: DataFrame) -> DataFrame:
        return side.select("*", F.explode("clubs").alias("club")).drop("clubs")
    same_key = ends.drop("clubs").withColumn("name_key_b", F.col("name_key_a")).join(starts.drop("clubs"), ["_no", "surname", "name_key_b"])
    same_club = by_club(ends).join(by_club(starts), ["_no", "surname", "club"])
    fits = F.coalesce(F.arrays_overlap("positions_a", "positions_b"), F.lit(True))
    columns = ["player_uid_a", "player_uid_b", "season_a", "season_b"]
    pairs = (
        same_key.filter(fits).select(*columns, F.lit(0).alias("dist"))
        .unionByName(same_club.filter(fits).select(*columns, F.levenshtein("name_key_a", "name_key_b", max_dist).alias("dist")))
        .filter("dist >= 0").groupBy(*columns).agg(F.min("dist").alias("dist"))
    )
    kind = F.when(F.col("dist") == 0, F.lit("suffix")).otherwise(F.lit("spelling"))
    return pairs.select(F.col("player_uid_a").alias("a"), F.col("player_uid_b").alias("b"), F.col("season_a").alias("last_season"),
                        F.col("season_b").alias("first_season"), "dist", kind.alias("kind"))
