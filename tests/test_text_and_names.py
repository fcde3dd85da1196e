"""Strict parsing of archive text, and player-name normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchday.functions.names import clean_name, name_key, slug
from matchday.functions.text import clean_text, parse_bool, parse_double, parse_int, parse_utc_timestamp


def test_numbers_truncate_and_reject_junk(spark):
    cases = {
        "45": 45, " 45 ": 45, "3.7": 3, "-3.7": -3, "12.0": 12, "1e3": 1000, "+7": 7, ".5": 0,
        "abc": None, "-": None, "": None, "NA": None, "1d": None, "NaN": None, "Infinity": None,
        "99999999999": None, "1,000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.i for r in df.select("v", parse_int("v").alias("i")).collect()}
    assert got == cases
    dbl = {r.v: r.d for r in df.select("v", parse_double("v").alias("d")).collect()}
    assert dbl["3.7"] == 3.7 and dbl["99999999999"] == 99999999999.0 and dbl["NaN"] is None


def test_missing_tokens_and_booleans(spark):
    df = spark.createDataFrame([(" NA ",), ("",), (" x ",), ("TRUE",), ("False",), ("yes",), ("1",)], "v string")
    rows = df.select(clean_text("v").alias("c"), parse_bool("v").alias("b")).collect()
    assert [r.c for r in rows] == [None, None, "x", "TRUE", "False", "yes", "1"]
    assert [r.b for r in rows] == [None, None, None, True, False, None, None]


def test_kickoff_layouts_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2021-09-12T14:00:00Z",), ("2021-09-12 14:00:00",), ("2021-09-12",), ("2021-02-30T10:00:00Z",)], "v string"
        )
        got = [r.u for r in df.select(F.unix_seconds(parse_utc_timestamp("v")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2021, 9, 12, 14, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, expected, None, None]


def test_name_key_laws(spark):
    # Made-up names for the test: case, accents, order, spacing and id suffix must not change the key.
    names = ["Jørn Ødervik", "ODERVIK  Jorn", "jorn_odervik_123", " Jørn   Ødervik ", "Ødervik Jørn"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = {r.k for r in df.select(name_key("n").alias("k")).collect()}
    assert keys == {"jorn_odervik"}


def test_special_latin_letters_and_non_latin(spark):
    df = spark.createDataFrame([("Łukasz Straße",), ("Æsir Œuvre Þór",), ("Baek-ho Rim",), ("林白虎",)], "n string")
    rows = df.select(clean_name("n").alias("c"), name_key("n").alias("k")).collect()
    assert rows[0].c == "lukasz strasse"
    assert rows[1].c == "aesir oeuvre thor"
    assert rows[2].k == "baek_ho_rim"
    assert rows[3].c == "" and rows[3].k == ""


def test_slug(spark):
    df = spark.createDataFrame([("Man Utd",), (None,), ("",), ("Nott'm Forest",)], "t string")
    assert [r.s for r in df.select(slug("t").alias("s")).collect()] == ["manutd", "unk", "unk", "nottmforest"]
