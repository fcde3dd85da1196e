"""The archive job's stages, each built from a data folder.

Every function takes a session and the folder holding the input tables and
returns a DataFrame over written stage tables: a stage that is missing is
built and written when it is first asked for, and later ones read its columns
back from Parquet.

Stage order: typed panel -> fixture panel -> club calendar -> club rest ->
roster -> player map -> identified panel -> modelling table.  The snapshot log
is built from the feed captures on its own.
"""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday.operators import calendars, cleaning, features, grain, identity, rotation, season_start, snapshots, start_model
from matchday.plans.checks import DataLawError
from matchday.runtime import rows_read_singly, shared_root
from matchday.sources import archive as src
from matchday.sources import export
from matchday.sources import snapshot_log as feed_log

log = logging.getLogger(__name__)

# Input tables of a data folder.
ARCHIVE = src.ARCHIVE
CUP_MATCHES = src.CUP_MATCHES
CLUB_MAP = src.CLUB_MAP
NAME_ALIASES = src.NAME_ALIASES
UID_OVERRIDES = src.UID_OVERRIDES
SNAPSHOT_PAYLOADS = src.SNAPSHOT_PAYLOADS


INPUT_TABLES = (ARCHIVE, CUP_MATCHES, CLUB_MAP, NAME_ALIASES, UID_OVERRIDES, SNAPSHOT_PAYLOADS)


# What each stored stage is built from; a change elsewhere leaves the stage in place.
STAGE_INPUTS = {
    "archive_ingest": (ARCHIVE,),
    "fixture_panel_build": (ARCHIVE,),
    "season_roster": (ARCHIVE,),
    "club_calendar_build": (ARCHIVE, CUP_MATCHES, CLUB_MAP),
    "club_rest_build": (ARCHIVE, CUP_MATCHES, CLUB_MAP),
    "player_identity_build": (ARCHIVE, NAME_ALIASES, UID_OVERRIDES),
    "panel_with_identity": (ARCHIVE, NAME_ALIASES, UID_OVERRIDES),
    "snapshot_flatten": (SNAPSHOT_PAYLOADS,),
    "capture_context": (SNAPSHOT_PAYLOADS,),
    "rotation_training_set": INPUT_TABLES,
    "start_model_backtest": INPUT_TABLES,
}
# Parts of the package that no stage is built from.
OTHER_CODE = ("llm", "streaming")


def input_fingerprint(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> str:
    """Short hash of each input table's files: their number, sizes and modification times.

    A table in one file takes two calls to the file system.  The files of a
    folder, partitions included, are listed and hashed by Spark without being
    read.  Added, removed or replaced files change the result.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(data_dir.rstrip("/").encode())
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            held, changed = fs.getContentSummary(path), fs.getFileStatus(path).getModificationTime()
            h.update(f"{name}|{held.getLength()}|{held.getFileCount()}|{changed}".encode())
            if fs.getFileStatus(path).isDirectory():
                files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path.toString())
                each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
                h.update(str(files.agg(F.sum(each)).first()[0]).encode())
    return h.hexdigest()[:16]


def code_fingerprint() -> str:
    """Short hash of this package's source, so new code never reuses old stage tables."""
    import pathlib

    global _CODE_FP
    if _CODE_FP is None:
        h = hashlib.sha1()
        root = pathlib.Path(__file__).resolve().parent.parent
        for f in sorted(f for f in root.rglob("*.py") if f.relative_to(root).parts[0] not in OTHER_CODE):
            h.update(f.relative_to(root).as_posix().encode())
            h.update(f.read_bytes())
        _CODE_FP = h.hexdigest()[:8]
    return _CODE_FP


_CODE_FP = None


def stage_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of stage ``name`` for the present state of its inputs, under the session's shared folder."""
    inputs = input_fingerprint(spark, data_dir, STAGE_INPUTS[name])
    return f"{shared_root(spark)}/matchday/stages/{inputs}-{code_fingerprint()}/{name}"


def materialize(spark: SparkSession, data_dir: str, name: str, build, partition_by=("season",),
                store: bool = True, report=None) -> DataFrame:
    """Stage ``name`` read from its written table, written first if it is not complete.

    Stages are written once per state of their own inputs and then reread by
    every report, which cuts lineage (a lost executor recomputes from the
    stage table, not from the raw archive).  ``build`` is called only for a
    missing stage; the stored schema restores column order and types.  With
    ``store`` false (a stage built from a caller's own panel) the DataFrame
    is returned as built.

    ``report`` takes the written table and returns figures about it, kept
    beside the stage (see ``stage_report``).  It may raise: a stage counts as
    complete only once its report is written.
    """
    if not store:
        return build()
    path = stage_dir(spark, data_dir, name)
    if not export.is_complete(spark, f"{path}.report"):
        df = build()
        _write_text(spark, df.schema.json(), f"{path}.schema")
        export.write_stage(df, path, partition_by)
        # Counting a written table reads the footers of its files only.
        written = export.read_stage(spark, path) if df.columns else df
        figures = {"rows": written.count()} | (report(written) if report else {})
        log.info("%s: %s", name, figures)
        _write_text(spark, json.dumps(figures), f"{path}.report")
    schema = StructType.fromJson(json.loads(spark.read.text(f"{path}.schema").first()[0]))
    return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{c}`") for c in schema.names])


def _write_text(spark: SparkSession, text: str, path: str) -> None:
    spark.range(1).select(F.lit(text).alias("value")).write.mode("overwrite").text(path)


def stage_report(spark: SparkSession, data_dir: str, name: str) -> dict:
    """The figures reported when stage ``name`` was written for the present inputs, ``rows`` among them."""
    return json.loads(spark.read.text(f"{stage_dir(spark, data_dir, name)}.report").first()[0])


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as delivered: every column text."""
    return src.read_archive(spark, data_dir)


def build_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive with the hidden raw-row hash, from the raw files."""
    return cleaning.archive_ingest(cleaning.with_row_hash(raw_archive(spark, data_dir)))


def typed_panel(spark: SparkSession, data_dir: str, row_hash: bool = False) -> DataFrame:
    """Labels repaired, non-player rows dropped, every column cast (written stage).

    With ``row_hash`` the hidden hash of the raw row is kept for tie-breaking.
    """
    typed = materialize(spark, data_dir, "archive_ingest", lambda: build_typed(spark, data_dir),
                        report=lambda written: {"rows_before_label_cleaning": raw_archive(spark, data_dir).count()})
    return typed if row_hash else typed.drop(cleaning.ROW_HASH)


def fixture_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (season, element, fixture) with per-player sequence features (written stage)."""
    return materialize(
        spark, data_dir, "fixture_panel_build",
        lambda: grain.fixture_panel(typed_panel(spark, data_dir, row_hash=True), tie=cleaning.ROW_HASH),
        report=lambda written: {"duplicates_removed": typed_panel(spark, data_dir).count() - written.count()},
    )


def cup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, CUP_MATCHES)


def club_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, CLUB_MAP)


def club_calendar(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """League and cup dates of every league club in the calendar-complete seasons (written stage)."""
    own = panel is None
    panel = fixture_panel(spark, data_dir) if own else panel
    return materialize(
        spark, data_dir, "club_calendar_build",
        lambda: calendars.build_calendar(panel, cup_matches(spark, data_dir), club_map(spark, data_dir)),
        store=own,
    )


def club_rest_unchecked(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Both rest measures per league club-date, before the laws are checked (written stage)."""
    return materialize(
        spark, data_dir, "club_rest_build", lambda: calendars.club_rest(club_calendar(spark, data_dir, panel)),
        store=panel is None,
    )


def club_rest(spark: SparkSession, data_dir: str, panel: DataFrame | None = None,
              strict: bool = True) -> DataFrame:
    """The club rest table; with ``strict`` the job fails if a law breaks.

    The check is one small aggregate over the rest table (a few rows per
    club-season), not over the panel.
    """
    rest = club_rest_unchecked(spark, data_dir, panel)
    if strict:
        from matchday.plans.checks import fail_on_rows
        fail_on_rows(calendars.rest_violations(rest), "club rest laws")
    return rest


def rest_panel(spark: SparkSession, data_dir: str, panel: DataFrame | None = None,
               seasons=calendars.CALENDAR_SEASONS) -> DataFrame:
    """Panel rows of the calendar-complete seasons with both rest measures attached."""
    rest = club_rest(spark, data_dir, panel, strict=False)
    panel = fixture_panel(spark, data_dir) if panel is None else panel
    return calendars.attach_rest(panel.filter(F.col("season").isin(*seasons)), rest)


def season_roster(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """One row per (season, element) with name keys, clubs and span (written stage)."""
    own = panel is None
    panel = fixture_panel(spark, data_dir) if own else panel
    return materialize(spark, data_dir, "season_roster", lambda: identity.season_roster(panel), store=own)


def overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, UID_OVERRIDES)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, NAME_ALIASES)


def player_map_unchecked(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Roster with ``player_uid`` before the identity laws are checked."""
    roster = season_roster(spark, data_dir, panel)
    return materialize(
        spark, data_dir, "player_identity_build",
        lambda: identity.player_identity(roster, overrides(spark, data_dir), aliases(spark, data_dir)),
        store=panel is None,
    )


def player_map(spark: SparkSession, data_dir: str, panel: DataFrame | None = None,
               strict: bool = False, require_uid: bool = False) -> DataFrame:
    """One ``player_uid`` per (season, element).

    ``require_uid`` fails the job if any uid is null; ``strict`` also fails
    it if a uid covers two elements of one season.  Elements that share a
    name key in a season without position or club cannot be told apart, so
    the second law needs overrides to hold; ``identity_assertions`` lists
    what breaks it.
    """
    pm = player_map_unchecked(spark, data_dir, panel)
    if strict or require_uid:
        from matchday.plans.checks import fail_on_rows
        bad = identity.identity_violations(pm)
        if not strict:
            bad = bad.filter(F.col("kind") == "null_uid")
        fail_on_rows(bad, "identity laws")
    return pm


def identified_panel(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Fixture panel with ``player_uid`` and ``name_clean`` (written stage).

    The job fails if the written table has another number of rows than the panel.
    """
    own = panel is None
    panel = fixture_panel(spark, data_dir) if own else panel
    pm = player_map(spark, data_dir, None if own else panel, strict=False)

    def same_rows(written: DataFrame) -> dict:
        before, after = panel.count(), written.count()
        if before != after:
            raise DataLawError(f"identified panel has {after} rows, panel {before}")
        return {}
    return materialize(spark, data_dir, "panel_with_identity", lambda: identity.attach_identity(panel, pm),
                       store=own, report=same_rows)


def reliability_flags(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Per (season, gw): rows with a broken starts label and whether the gameweek is ok."""
    panel = fixture_panel(spark, data_dir) if panel is None else panel
    return features.gameweek_reliability(panel)


def modelling_table(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Identity, rest, lags, targets and regime flags; dead columns and raw forecasts dropped.

    Every step attaches columns to the panel without changing its rows: rest
    and reliability flags come from small tables joined by key, identity from
    the player map, lags from one window per (season, player_uid).
    """
    rest = club_rest(spark, data_dir, panel, strict=False)
    pm = player_map(spark, data_dir, panel, strict=False)
    panel = fixture_panel(spark, data_dir) if panel is None else panel
    with_rest = calendars.attach_rest(panel, rest)
    with_id = identity.attach_identity(with_rest, pm)
    lagged = features.lag_features(with_id)
    targets = features.appearance_targets(lagged, reliability_flags(spark, data_dir, panel))
    return features.modelling_base(targets)


# ---- live feed ----

def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, SNAPSHOT_PAYLOADS)


def landed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing of a capture file, with its context (written stage)."""
    with rows_read_singly(spark):
        return materialize(spark, data_dir, "capture_context", lambda: snapshots.landed_captures(payloads(spark, data_dir)))


def snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (capture, player), each landed file counted once (written, by capture date).

    One log serves a data folder until the library's code changes: when
    captures were added, only those are flattened and appended.  A note kept for each state of the
    payload table says which log holds it.  A log is told apart by its first
    capture's content as well, and a table that lost files gets a new one.
    Only one job at a time may add captures.
    """
    landed = payloads(spark, data_dir)
    note = f"{stage_dir(spark, data_dir, 'snapshot_flatten')}.log"
    if not export.is_complete(spark, note):
        first = landed.agg(F.min("landed_at")).first()[0]
        with rows_read_singly(spark):
            content = landed.filter(F.col("landed_at") == F.lit(first)).agg(F.sum(F.xxhash64(*landed.columns).cast("decimal(38,0)"))).first()[0]
        folder = f"{shared_root(spark)}/matchday/logs/{hashlib.sha1(f'{data_dir}|{content}'.encode()).hexdigest()[:16]}-{code_fingerprint()}"
        if not feed_log.append_new(landed, folder):
            folder = f"{folder}-{input_fingerprint(spark, data_dir, (SNAPSHOT_PAYLOADS,))}"
            feed_log.append_new(landed, folder)
        _write_text(spark, folder, note)
    return feed_log.read_log(spark, spark.read.text(note).first()[0], snapshots.flatten_snapshots(landed).schema)


# ---- what is known before each gameweek ----

def rotation_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player fixture with what was known at its gameweek's deadline, known absentees removed (written stage)."""
    panel = identified_panel(spark, data_dir)

    def build() -> DataFrame:
        rest = club_rest(spark, data_dir, strict=False)
        captures = snapshots.last_before_deadline(snapshot_log(spark, data_dir))
        return rotation.training_set(calendars.attach_rest(panel, rest), captures)
    return materialize(
        spark, data_dir, "rotation_training_set", build,
        report=lambda written: {"known_absentees_removed": rotation.played_rows(panel).count() - written.count()})


def start_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start probabilities of every season but the first, each from a model of the seasons before (written stage).

    The report holds log loss and Brier score beside those of the naive predictors.
    """
    training = rotation_training_set(spark, data_dir)

    def scores(written: DataFrame) -> dict:
        rows = start_model.compare_with_naive(written, training).collect()
        return {f"{r['predictor']}_{score}": round(r[score], 4) for r in rows for score in ("log_loss", "brier")}
    return materialize(spark, data_dir, "start_model_backtest", lambda: start_model.backtest(training), report=scores)


def next_gameweek_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start probabilities for the gameweek that the newest capture looks ahead to."""
    captures = snapshots.last_before_deadline(snapshot_log(spark, data_dir))
    season, gw = start_model.coming_gameweek(captures) or ("", 0)
    return start_model.forecast(rotation_training_set(spark, data_dir), identified_panel(spark, data_dir), captures, season, gw)


def season_start_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of the feed's last season linked to careers that the archive's earlier seasons hold.

    A roster row depends on its own season alone, so identities of the earlier
    seasons come from their part of the stored roster.
    """
    log = snapshot_log(spark, data_dir)
    season = log.agg(F.max("season")).first()[0] or ""
    earlier = season_roster(spark, data_dir).filter(F.col("season") < season)
    careers = identity.player_identity(earlier, overrides(spark, data_dir), aliases(spark, data_dir))
    return season_start.link_new_season(log, careers, season).select(*season_start.LINK_COLUMNS)
