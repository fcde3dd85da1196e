"""Each report with stated SQL returns exactly what that SQL returns (sf0.01)."""

from __future__ import annotations

import duckdb
import pytest

from frames import assert_same_rows
from matchday.plans import reports
from matchday.plans.oracles import ORACLE_SQL

TABLES = ("gw_archive", "cup_matches", "club_map", "name_aliases", "uid_overrides", "snapshot_payloads")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, duck, sf001, name):
    expected = duck.sql(ORACLE_SQL[name]).df()
    actual = getattr(reports, name)(spark, sf001).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
