"""Cleansing operators on click and catalogue rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from clickmill.operators.cleanse import (
    drop_null_keys,
    fill_defaults,
    lowercase_column,
    parse_event_time,
    remove_incomplete_rows,
    split_sparse,
)
from clickmill.plans import load
from clickmill.schemas import CLICK_COLUMNS, CLICK_DEFAULTS, CLICK_LOG_SCHEMA, ITEM_DEFAULTS

CLICK_DDL = (
    "id bigint, event_timestamp string, device_type string, session_id string, visitor_id string, item_id string, "
    "redirection_source string, is_add_to_cart boolean, is_order_placed boolean, source_file string, landed_at timestamp"
)
LANDED = dt.datetime(2026, 4, 2, 0, 0)


def click(id=1, ts="4/1/2026 7:08", dev="ios", s="S1", v="V1", item="P1", src="Google", cart=False, order=False):
    return (id, ts, dev, s, v, item, src, cart, order, "f.csv", LANDED)


def test_null_keys_dropped_but_null_words_kept(spark):
    df = spark.createDataFrame(
        [click(s=None), click(item=None), click(s=""), click(item="null"), click()], CLICK_DDL
    )
    kept = drop_null_keys(df, ["session_id", "item_id"])
    assert sorted((r.session_id, r.item_id) for r in kept.collect()) == [("", "P1"), ("S1", "P1"), ("S1", "null")]


def test_sparse_thresholds_nine_columns(spark):
    # 5 of 9 missing stays, 6 of 9 is rejected; the time text "not a time" counts as missing once parsed.
    five = click(id=None, ts=None, dev="", v="null", src="NULL")
    six = click(id=None, ts="not a time", dev="", v="null", src="NULL", cart=None)
    df = spark.createDataFrame([five, six, six], CLICK_DDL)
    dense, sparse = split_sparse(load.parsed_clicks(df), CLICK_COLUMNS)
    assert dense.count() == 1
    assert sparse.count() == 2  # identical sparse rows are both kept


def test_sparse_thresholds_six_and_five_columns(spark):
    ddl = "a string, b string, c string, d string, e string, f string"
    three = ("k", None, "", "null", "x", "y")
    four = ("k", None, "", "null", "NULL", "y")
    dense, sparse = split_sparse(spark.createDataFrame([three, four], ddl), list("abcdef"))
    assert [tuple(r) for r in dense.collect()] == [three]
    assert [tuple(r) for r in sparse.collect()] == [four]
    ddl5 = "a string, b string, c string, d string, e string"
    dense5, sparse5 = split_sparse(spark.createDataFrame([("k", None, None, None, "x"), ("k", None, None, None, None)], ddl5), list("abcde"))
    assert dense5.count() == 1 and sparse5.count() == 1


def test_remove_incomplete_rows_is_distinct_and_keyless_rows_vanish(spark):
    good = click()
    sparse_keyless = click(s=None, id=None, ts=None, dev=None, v=None, src=None, cart=None, order=None)
    df = load.parsed_clicks(spark.createDataFrame([good, good, good, sparse_keyless], CLICK_DDL))
    complete, sparse = remove_incomplete_rows(df, ["session_id", "item_id"], CLICK_COLUMNS)
    assert complete.count() == 1
    assert sparse.count() == 0


def test_fill_defaults_click_and_item(spark):
    df = load.parsed_clicks(spark.createDataFrame([click(id=None, ts=None, dev=None, src=None, cart=None, order=None, v=None)], CLICK_DDL))
    row = fill_defaults(df, CLICK_DEFAULTS).first()
    assert row.id == -1
    assert row.event_timestamp == dt.datetime(1999, 1, 1)
    assert (row.device_type, row.redirection_source) == ("unknown", "unknown")
    assert (row.is_add_to_cart, row.is_order_placed) == (False, False)
    assert row.visitor_id is None
    items = spark.createDataFrame(
        [("P1", float("nan"), None, "", None, "null"), ("P2", None, "t", "d", 3, "v")],
        "item_id string, item_price double, product_type string, department_name string, vendor_id int, vendor_name string",
    )
    got = {r.item_id: r for r in fill_defaults(items, ITEM_DEFAULTS, nan_as_null=["item_price"]).collect()}
    assert got["P1"].item_price == -1.0 and got["P1"].product_type == "unknown"
    assert got["P1"].department_name == "" and got["P1"].vendor_id == -1 and got["P1"].vendor_name == "null"
    assert got["P2"].item_price == -1.0


def test_lowercase_keeps_spaces_and_unicode(spark):
    df = spark.createDataFrame([(" Google",), ("GOOGLE",), ("Яндекс",), (None,)], "redirection_source string")
    got = [r[0] for r in lowercase_column(df, "redirection_source").collect()]
    assert got == [" google", "google", "яндекс", None]
    again = [r[0] for r in lowercase_column(lowercase_column(df, "redirection_source"), "redirection_source").collect()]
    assert again == got


def test_schema_is_declared(spark):
    assert [f.name for f in CLICK_LOG_SCHEMA.fields][:9] == CLICK_COLUMNS


def test_group_median_matches_statistics(spark):
    import random
    import statistics

    from clickmill.operators.profile import group_median

    rng = random.Random(3)
    rows = [(g, float(rng.randrange(50))) for g in "abc" for _ in range(rng.randrange(1, 40))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in group_median(df, "g", "v").collect()}
    for g in "abc":
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_event_time_in_another_format(spark):
    rows = spark.createDataFrame([("2026-04-09 07:05:30",), ("4/9/2026 7:05",), ("2026-02-30 00:00:00",), (None,)], "t string")
    parsed = parse_event_time(rows, "t", "yyyy-MM-dd HH:mm:ss").select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).collect()
    assert [row[0] for row in parsed] == ["2026-04-09 07:05:30", None, None, None]
