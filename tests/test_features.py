"""Point-in-time features: lags, rolling form, prior-season rates and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchday.operators import features

SCHEMA = "season string, player_uid string, element int, fixture int, kickoff_time timestamp, minutes int, xP double, total_points int, is_restart boolean"


def rows():
    k = lambda d: dt.datetime(2022, 9, d, 15)
    return [
        ("2022-23", "p", 1, 1, k(1), 90, 5.0, 6, False),
        ("2022-23", "p", 1, 2, k(8), 20, 4.0, 1, False),
        ("2022-23", "p", 1, 3, k(9), None, 3.0, 0, False),
        ("2022-23", "p", 1, 4, k(10), 70, 2.0, 2, False),
        ("2022-23", "p", 1, 5, k(28), 0, 1.0, 0, True),
        ("2023-24", "p", 9, 1, k(2), 90, 6.0, 8, False),
    ]


def test_lags_reset_each_season_and_ignore_later_rows(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = {(r.season, r.fixture): (r.xP_lag1, r.started_prev, r.minutes_prev) for r in features.lag_features(df).collect()}
    assert got[("2022-23", 1)] == (None, None, None)
    assert got[("2022-23", 2)] == (5.0, True, 90)
    assert got[("2022-23", 4)] == (3.0, None, None)
    assert got[("2023-24", 1)] == (None, None, None)
    changed = df.withColumn("minutes", F.when(F.col("fixture") == 5, 999).otherwise(F.col("minutes")))
    again = {(r.season, r.fixture): (r.xP_lag1, r.started_prev, r.minutes_prev) for r in features.lag_features(changed).collect()}
    assert {k: v for k, v in again.items() if k != ("2022-23", 5)} == {k: v for k, v in got.items() if k != ("2022-23", 5)}


def test_rolling_form_excludes_current_and_restarts(spark):
    got = {(r.season, r.fixture): r for r in features.rolling_form(spark.createDataFrame(rows(), SCHEMA)).collect()}
    assert got[("2022-23", 1)].minutes_avg5 is None
    assert got[("2022-23", 4)].minutes_avg5 == 55.0
    assert abs(got[("2022-23", 4)].start_rate5 - 0.5) < 1e-12
    assert got[("2022-23", 5)].minutes_avg5 is None


def test_prior_season_rate(spark):
    got = {r.season: (r.prior_rate, r.prior_rows) for r in features.prior_season_start_rate(spark.createDataFrame(rows(), SCHEMA)).collect()}
    assert got["2022-23"] == (None, None)
    assert abs(got["2023-24"][0] - 0.5) < 1e-12 and got["2023-24"][1] == 5


def test_baseline_scores_are_bounded(spark):
    out = features.baseline_scores(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {r.predictor for r in out} <= {"last_start", "last5", "season_to_date"}
    for r in out:
        assert 0 <= r.brier <= 1 and r.log_loss >= 0
