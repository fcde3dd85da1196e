"""Stored stages, season files and captures: what is rebuilt, what is refused, what counts once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from matchday.operators import grain, snapshots
from matchday.plans import stages
from matchday.sources import archive


def _land(spark, folder, table, n):
    spark.range(n).selectExpr("'2024-25' AS season", "id AS element").write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_a_stored_stage_is_not_built_again_and_ignores_other_inputs(spark, tmp_path):
    folder, built = str(tmp_path / "data"), []
    _land(spark, folder, "gw_archive", 3)

    def build():
        built.append(1)
        return spark.read.parquet(f"{folder}/gw_archive.parquet").select("element", "season")

    def stage():
        return stages.materialize(spark, folder, "season_roster", build)
    assert stage().columns == ["element", "season"] and stage().count() == 3 and len(built) == 1
    _land(spark, folder, "snapshot_payloads", 2)
    assert stage().count() == 3 and len(built) == 1
    _land(spark, folder, "gw_archive", 2)
    assert stage().count() == 5 and len(built) == 2


def test_a_file_replaced_by_one_of_equal_size_inside_a_partition_changes_the_fingerprint(spark, tmp_path):
    spark.range(3).selectExpr("'2024-25' AS season", "id").write.partitionBy("season").parquet(f"{tmp_path}/gw_archive.parquet")
    before = stages.input_fingerprint(spark, str(tmp_path))
    assert stages.input_fingerprint(spark, str(tmp_path)) == before
    file = next(tmp_path.glob("gw_archive.parquet/season=*/*.parquet"))
    os.utime(file, (file.stat().st_atime, file.stat().st_mtime + 60))
    assert stages.input_fingerprint(spark, str(tmp_path)) != before


def test_season_files_stack_by_name_and_a_missing_one_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,minutes\nAda,90\n")
    (tmp_path / "b.csv").write_text("starts,name\n1,Bo\n")
    paths = {"2023-24": str(tmp_path / "a.csv"), "2024-25": str(tmp_path / "b.csv")}
    rows = {r["name"]: (r["season"], r["minutes"], r["starts"]) for r in archive.read_season_csvs(spark, paths).collect()}
    assert rows == {"Ada": ("2023-24", "90", None), "Bo": ("2024-25", None, "1")}
    with pytest.raises(Exception, match="(?i)path"):
        archive.read_season_csvs(spark, paths | {"2025-26": str(tmp_path / "c.csv")}).count()


def test_gameweeks_without_a_number_keep_their_players(spark):
    rows = [("2024-25", None, "Reds", f, e) for f in (1, 2) for e in (7, 8)] + [("2024-25", None, "Reds", None, 9)]
    panel = spark.createDataFrame(rows, "season string, gw int, team string, fixture int, element long")
    assert [tuple(r) for r in grain.double_gameweeks(panel).collect()] == [("2024-25", None, 1, 2, 2)]


def test_copies_of_a_landing_count_once_and_its_parts_add_up(spark):
    at = dt.datetime(2025, 9, 1, 12)
    event = [(1, True, False, "2025-09-06T10:00:00Z"), (2, False, True, "2025-09-13T10:00:00Z")]
    rows = [("a", at, at, event, [(1,), (2,)]), ("a", at, at, event, [(1,), (2,)]), ("a", at, at, event, [(3,)])]
    payloads = spark.createDataFrame(
        rows, "file_name string, snapshot_time timestamp, landed_at timestamp, "
              "events array<struct<id:int,is_current:boolean,is_next:boolean,deadline_time:string>>, elements array<struct<id:long>>")
    assert [r["players"] for r in snapshots.landed_captures(payloads).collect()] == [3]
