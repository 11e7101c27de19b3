"""Contract and gates on final-table rows made up for the tests."""

import datetime as dt

import pytest

from clickmill import errors
from clickmill.operators.quality import (
    assert_no_nulls,
    assert_unique,
    conform_to_contract,
    duplicate_keys,
    null_gate_report,
    rows_and_columns_report,
)
from clickmill.schemas import FINAL_CONTRACT

JOINED_DDL = (
    "item_id string, id int, event_timestamp timestamp, device_type string, session_id string, visitor_id string, "
    "redirection_source string, is_add_to_cart boolean, is_order_placed boolean, item_price double, "
    "product_type string, department_name string, vendor_id int, vendor_name string, event_d date, record_load_ts timestamp"
)
TS = dt.datetime(2026, 4, 1, 7, 8)


def joined(visitor="V1", session="S1", item="P1"):
    return (item, 7, TS, "ios", session, visitor, "google", False, True, 9.5, "t", "d", 3, "v", TS.date(), TS)


def test_conform_renames_by_name_and_marks_not_null(spark):
    df = spark.createDataFrame([joined()], JOINED_DDL)
    shuffled = df.select(*reversed(df.columns))
    a = conform_to_contract(df, FINAL_CONTRACT)
    b = conform_to_contract(shuffled, FINAL_CONTRACT)
    assert a.columns == [c for c, _, _ in FINAL_CONTRACT] == b.columns
    assert a.collect() == b.collect()
    nullable = {f.name: f.nullable for f in a.schema.fields}
    assert nullable["visitor_id"] is False and nullable["event_id"] is False and nullable["vendor_id"] is True


def test_conform_raises_on_null_in_not_null_column(spark):
    df = spark.createDataFrame([joined(visitor=None)], JOINED_DDL)
    with pytest.raises(Exception, match="NULL in not-null column visitor_id"):
        conform_to_contract(df, FINAL_CONTRACT).collect()


def test_conform_casts_wrong_types(spark):
    wrong = spark.createDataFrame(
        [("P1", "7", TS, "ios", "S1", "V1", "google", False, True, 9, "t", "d", "3", "v", TS.date(), TS)],
        JOINED_DDL.replace("id int", "id string").replace("item_price double", "item_price int").replace("vendor_id int", "vendor_id string"),
    )
    out = conform_to_contract(wrong, FINAL_CONTRACT)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["event_id"] == "int" and types["item_price"] == "double" and types["vendor_id"] == "int"


def test_null_gate_counts_substrings_and_passes_clean_rows(spark):
    df = spark.createDataFrame([joined(visitor="annulled"), joined(visitor="Null", session="S2")], JOINED_DDL)
    report = {r.column_name: r.n_bad for r in null_gate_report(df, "t").collect()}
    assert report["visitor_id"] == 1 and sum(report.values()) == 1
    with pytest.raises(errors.NullValuesError):
        assert_no_nulls(df)
    assert_no_nulls(df.filter("visitor_id = 'Null'"))


def test_duplicate_gate(spark):
    df = spark.createDataFrame([joined(), joined(), joined(item="P2")], JOINED_DDL)
    dups = duplicate_keys(df, ["session_id", "item_id"]).collect()
    assert [(r.item_id, r.n_rows, r.n_distinct) for r in dups] == [("P1", 2, 1)]
    with pytest.raises(errors.DuplicateKeysError):
        assert_unique(df, ["session_id", "item_id"])
    assert_unique(df.distinct(), ["session_id", "item_id"])


def test_rows_and_columns_report(spark):
    df = spark.createDataFrame([(1, "a")], "id int, Name string")
    rows = rows_and_columns_report({"t": (df, ["id", "name"])}).collect()
    assert sorted((r.column_name, r.present, r.n_rows) for r in rows) == [("id", True, 1), ("name", False, 1)]


def test_combined_gates(spark):
    from clickmill.operators.quality import assert_gates

    clean = spark.createDataFrame([joined(), joined(item="P2")], JOINED_DDL)
    assert_gates(clean, ["session_id", "item_id"])
    with pytest.raises(errors.DuplicateKeysError):
        assert_gates(spark.createDataFrame([joined(), joined()], JOINED_DDL), ["session_id", "item_id"])
    with pytest.raises(errors.NullValuesError):
        assert_gates(spark.createDataFrame([joined(visitor="")], JOINED_DDL), ["session_id", "item_id"])
