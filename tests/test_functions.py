"""Column expressions on values made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmill.functions import is_missing, is_null_like, parse_click_time, utc_date, utc_hour


@pytest.mark.parametrize(
    "text, expected",
    [
        ("11/15/2020 9:07", dt.datetime(2020, 11, 15, 9, 7)),
        ("4/1/2026 07:08", dt.datetime(2026, 4, 1, 7, 8)),
        ("1/1/2026 3:5", dt.datetime(2026, 1, 1, 3, 5)),
        ("04/11/2026 07:58:09", None),
        ("2026-04-11 07:58", None),
        ("02/30/2026 1:00", None),
        ("1/1/2026 24:00", None),
        ("13/1/2026 1:00", None),
        (" 4/1/2026 7:08", None),
        ("4/1/2026  7:08", None),
        ("", None),
        ("N/A", None),
        ("not a time", None),
        (None, None),
    ],
)
def test_parse_click_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_click_time("t").alias("ts")).first()["ts"]
    assert got == expected


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("4/1/2026 07:08",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        epoch = df.select(F.unix_seconds(parse_click_time("t"))).first()[0]
        day = df.select(utc_date(parse_click_time("t"))).first()[0]
        hour = df.select(utc_hour(parse_click_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epoch == int(dt.datetime(2026, 4, 1, 7, 8, tzinfo=dt.timezone.utc).timestamp())
    assert day == dt.date(2026, 4, 1)
    assert hour == 7


def test_three_notions_of_missing(spark):
    values = [None, "", "null", "NULL", "annulled", "Null", " "]
    df = spark.createDataFrame([(v, float("nan")) for v in values], "s string, x double")
    rows = df.select("s", is_missing(df, "s").alias("m"), is_null_like(df, "s").alias("g"),
                     is_missing(df, "x").alias("nan_missing")).collect()
    by = {r["s"]: (r["m"], r["g"]) for r in rows}
    assert by[None] == (True, True)
    assert by[""] == (True, True)
    assert by["null"] == (True, True)
    assert by["NULL"] == (True, True)
    assert by["annulled"] == (False, True)
    assert by["Null"] == (False, False)
    assert by[" "] == (False, False)
    assert not any(r["nan_missing"] for r in rows)
