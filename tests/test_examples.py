"""Small worked examples of each stage, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmill import errors
from clickmill.operators.enrich import derive_event_date, join_using, stamp_load_time
from clickmill.operators.quality import assert_no_nulls
from clickmill.plans import load
from clickmill.sources.readers import read_csv_inferred

ITEM_DDL = "item_id string, item_price double, product_type string, department_name string, vendor_id int, vendor_name string"
CLEAN_DDL = (
    "id int, event_timestamp timestamp, device_type string, session_id string, visitor_id string, item_id string, "
    "redirection_source string, is_add_to_cart boolean, is_order_placed boolean"
)


def test_csv_with_missing_time_and_flags(spark, tmp_path):
    path = tmp_path / "clicks.csv"
    path.write_text(
        "id,event_timestamp,device_type,session_id,visitor_id,item_id,redirection_source,is_add_to_cart,is_order_placed\n"
        "1,11/15/2020 15:23,android,S1,V1,P1,Google,false,false\n"
        "2,,ios,S2,V2,P2,Yahoo,true,\n"
        "3,11/15/2020 9:07,web,S3,V3,P3,bing,,\n"
        "4,11/16/2020 1:00,android,S4,V4,P4,google,true,true\n"
    )
    df = read_csv_inferred(spark, str(path))
    types = dict(df.dtypes)
    assert types["event_timestamp"] == "string" and types["is_add_to_cart"] == "boolean"
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 4 and rows[2].event_timestamp is None and rows[3].is_order_placed is None


def test_items_with_an_exact_copy_keep_four(spark):
    items = [("P1", 9.5, "t", "d", 1, "v"), ("P2", 3.0, "t", "d", 2, "w"), ("P3", 1.0, "t", "d", 3, "x"),
             ("P4", 2.0, "t", "d", 4, "y"), ("P4", 2.0, "t", "d", 4, "y")]
    raw = spark.createDataFrame(items, ITEM_DDL).withColumn("source_file", F.lit("f")).withColumn(
        "landed_at", F.current_timestamp()
    )
    cleaned = load.clean_items(raw)
    assert cleaned.kept.count() == 4 and cleaned.duplicates.count() == 0


def test_left_join_keeps_unmatched_clicks_with_null_item_columns(spark):
    ts = dt.datetime(2020, 11, 15, 15, 23)
    clicks = spark.createDataFrame(
        [(i, ts, "ios", f"S{i}", f"V{i}", f"P{i}", "google", False, False) for i in range(1, 5)], CLEAN_DDL
    )
    items = spark.createDataFrame([(f"P{i}", float(i), "t", "d", i, "v") for i in (1, 2, 3, 9)], ITEM_DDL)
    joined = join_using(clicks, items, ["item_id"], "left")
    assert joined.columns[0] == "item_id" and joined.count() == 4
    missing = joined.filter("item_id = 'P4'").first()
    assert all(missing[c] is None for c in ["item_price", "product_type", "department_name", "vendor_id", "vendor_name"])
    assert joined.filter("item_id = 'P9'").count() == 0


def test_event_date_and_one_load_second(spark):
    rows = [(1, dt.datetime(2020, 11, 15, 23, 59)), (2, dt.datetime(2020, 11, 16, 0, 0))]
    df = spark.createDataFrame(rows, "id int, event_timestamp timestamp")
    t = dt.datetime(2021, 1, 2, 3, 4, 5, 999999, tzinfo=dt.timezone.utc)
    out = stamp_load_time(derive_event_date(df), t).collect()
    assert [r.event_d for r in out] == [dt.date(2020, 11, 15), dt.date(2020, 11, 16)]
    assert {r.record_load_ts for r in out} == {dt.datetime(2021, 1, 2, 3, 4, 5)}


def test_null_gate_fails_on_null_item_columns(spark):
    ts = dt.datetime(2020, 11, 15, 15, 23)
    final = spark.createDataFrame(
        [("P1", 1, ts, "ios", "S1", "V1", "google", False, False, None, None, None, None, None)],
        "item_id string, event_id int, event_timestamp timestamp, user_device_type string, session_id string, "
        "visitor_id string, redirection_source string, is_add_to_cart boolean, is_order_placed boolean, "
        "item_price double, product_type string, department_name string, vendor_id int, vendor_name string",
    )
    with pytest.raises(errors.NullValuesError):
        assert_no_nulls(final)
