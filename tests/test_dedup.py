"""Winner and loser selection on rows made up for the tests."""

import datetime as dt

from clickmill.operators.dedup import keep_one_per_key, rows_not_in, winners
from clickmill.plans import load
from clickmill.schemas import CLICK_KEYS, CLICK_WINNER_ORDER

DDL = (
    "id int, event_timestamp timestamp, device_type string, session_id string, visitor_id string, item_id string, "
    "redirection_source string, is_add_to_cart boolean, is_order_placed boolean"
)
T1 = dt.datetime(2026, 4, 1, 15, 24)
T2 = dt.datetime(2026, 4, 1, 15, 27)


def row(id, ts, src="google", s="S1", item="P1", dev="ios", v="V1", cart=False, order=False):
    return (id, ts, dev, s, v, item, src, cart, order)


def test_latest_wins_and_losers_are_distinct(spark):
    a = row(2, T2)
    b = row(1, T1)
    df = spark.createDataFrame([a, a, b, b, row(5, T1, item="P2")], DDL).distinct()
    kept, lost = keep_one_per_key(df, CLICK_KEYS, CLICK_WINNER_ORDER)
    assert sorted(tuple(r) for r in kept.collect()) == sorted([a, row(5, T1, item="P2")])
    assert [tuple(r) for r in lost.collect()] == [b]


def test_ties_are_broken_the_same_way_under_any_partitioning(spark):
    rows = [row(i % 3, T1, src=f"s{i % 4}", v=None if i % 5 == 0 else f"V{i}") for i in range(40)]
    df = spark.createDataFrame(rows, DDL).distinct()
    expected = sorted(tuple(r) for r in winners(df, CLICK_KEYS, CLICK_WINNER_ORDER).collect())
    for n in (1, 3, 17):
        got = sorted(tuple(r) for r in winners(df.repartition(n), CLICK_KEYS, CLICK_WINNER_ORDER).collect())
        assert got == expected
    # null is lowest: the winner has the greatest id, then device, then a non-null visitor
    assert expected[0][0] == 2


def test_rejects_equal_subtract_and_dedup_is_idempotent(spark):
    rows = [row(i % 4, T1 if i % 2 else T2, s=f"S{i % 3}", item=f"P{i % 2}", src="Search" if i % 3 else "SEARCH") for i in range(30)]
    raw = spark.createDataFrame(rows, DDL)
    filled = load.filled_clicks(raw).distinct()
    kept, lost = keep_one_per_key(filled, CLICK_KEYS, CLICK_WINNER_ORDER)
    assert sorted(lost.collect()) == sorted(filled.subtract(kept).collect())
    again, lost_again = keep_one_per_key(kept, CLICK_KEYS, CLICK_WINNER_ORDER)
    assert sorted(again.collect()) == sorted(kept.collect())
    assert lost_again.count() == 0


def test_rows_differing_only_in_source_case_collapse(spark):
    raw = spark.createDataFrame([row(1, T1, src="Google"), row(1, T1, src="GOOGLE")], DDL)
    kept, lost = keep_one_per_key(load.filled_clicks(raw).distinct(), CLICK_KEYS, CLICK_WINNER_ORDER)
    assert kept.count() == 1 and lost.count() == 0


def test_column_named_rn_is_preserved(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 2, "y")], "key string, rn int, v string")
    got = winners(df, ["key"], ["rn"]).collect()
    assert df.columns == ["key", "rn", "v"] and [tuple(r) for r in got] == [("k", 2, "y")]


def test_rows_not_in_treats_nulls_as_equal(spark):
    left = spark.createDataFrame([("a", None), ("b", 1)], "k string, v int")
    right = spark.createDataFrame([("a", None)], "k string, v int")
    assert [tuple(r) for r in rows_not_in(left, right).collect()] == [("b", 1)]


def test_nan_price_counts_above_every_number(spark):
    items = spark.createDataFrame(
        [("P1", 5.0, "t"), ("P1", float("nan"), "t"), ("P1", None, "t")], "item_id string, item_price double, product_type string"
    )
    got = winners(items, ["item_id"], ["item_price", "product_type"]).first()
    assert got.item_price != got.item_price  # NaN


def test_skew_safe_join_equals_plain_join(spark):
    from clickmill.operators.enrich import hot_keys, join_using, left_join_skew_safe

    clicks = spark.createDataFrame(
        [(f"S{i}", "HOT" if i % 3 else f"P{i % 7}") for i in range(300)] + [("S0", None)], "session_id string, item_id string"
    )
    items = spark.createDataFrame([("HOT", 1.0), ("P1", 2.0), ("P2", 3.0), ("UNUSED", 4.0)], "item_id string, item_price double")
    hot = hot_keys(clicks, "item_id", 0.1)
    assert hot == ["HOT"]
    got = left_join_skew_safe(clicks, items, "item_id", hot).collect()
    want = join_using(clicks, items, ["item_id"], "left").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
