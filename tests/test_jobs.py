"""The staged archive job, its restart and refresh, and the audit export."""

from __future__ import annotations

from matchday.plans import reports
from matchday.sources import export


def test_refresh_rebuilds_only_on_change(spark, sf0001, tmp_path):
    out = str(tmp_path / "refresh")
    first = reports.season_refresh(spark, sf0001, out).collect()
    assert first and all(r.status == "new" and r.rebuilt for r in first)
    second = reports.season_refresh(spark, sf0001, out).collect()
    assert all(r.status == "unchanged" and not r.rebuilt for r in second)


def test_audit_export_counts_match(spark, sf0001, tmp_path):
    out = {r.table_name: r.rows for r in reports.audit_export(spark, sf0001, str(tmp_path / "audit")).collect()}
    assert out["column_coverage"] == reports.column_coverage(spark, sf0001).count()
    assert set(out) == {"name_collision_triage", "fuzzy_name_pairs", "duplicate_player_fixtures", "double_gameweeks",
                        "column_coverage"}
