"""A lasting final table: merges, refreshes and erasures can be repeated or interrupted."""

import datetime as dt
import os

import pytest

from clickmill import errors
from clickmill.plans import incremental, load, upkeep
from clickmill.schemas import  FINAL_CONTRACT
from clickmill.sources.dated_table import DatedTable
from compare import assert_same_rows

CASES = [
    (incremental.final_table_incremental_merge, incremental.FINAL_TABLE_INCREMENTAL_MERGE_SQL),
    (upkeep.final_table_catalog_refresh, upkeep.FINAL_TABLE_CATALOG_REFRESH_SQL),
    (upkeep.erase_visitors, upkeep.ERASE_VISITORS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_full_loads(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql)


def at(day, hour=0):
    return dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)


def clicks(spark, rows):
    """Made-up raw clicks: (id, day, session, visitor, item)."""
    full = [(i, f"4/{day}/2026 1:00", "web", session, visitor, item, "ads", False, False)
            for i, day, session, visitor, item in rows]
    return spark.createDataFrame(full, "id long, event_timestamp string, device_type string, session_id string,"
                                 " visitor_id string, item_id string, redirection_source string, is_add_to_cart boolean,"
                                 " is_order_placed boolean")


def items(spark, rows):
    full = [(item, price, "toy", "kids", 7, "maker") for item, price in rows]
    return spark.createDataFrame(full, "item_id string, item_price double, product_type string, department_name string,"
                                 " vendor_id int, vendor_name string")


def rows(table):
    return sorted((r.session_id, r.item_id, r.event_id, r.event_d.day, r.item_price, r.record_load_ts.day)
                  for r in table.read().collect())


def files(table):
    return {os.path.dirname(path): path for path in table.read().inputFiles()}


def test_only_changed_dates_are_written_and_a_stopped_job_can_be_repeated(spark, tmp_path, monkeypatch):
    table = upkeep.final_table_at(spark, str(tmp_path), FINAL_CONTRACT)
    first = clicks(spark, [(1, 1, "s1", "v1", "a"), (2, 2, "s2", "v2", "a"), (3, 3, "s3", "v3", "b")])
    catalog = items(spark, [("a", 5.0)])
    clean = load.clean_items(catalog).kept
    upkeep.write_first_load(table, load.final_rows(load.clean_clicks(first).kept, clean, at(10), FINAL_CONTRACT))
    loaded, before = rows(table), files(table)
    assert loaded == [("s1", "a", 1, 1, 5.0, 10), ("s2", "a", 2, 2, 5.0, 10), ("s3", "b", 3, 3, -1.0, 10)]

    # A later click moves s2 to another date; an older one changes nothing.
    later = clicks(spark, [(4, 4, "s2", "v2", "a"), (0, 1, "s3", "v3", "b")])
    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            upkeep.merge_clicks(table, later, clean, FINAL_CONTRACT, at(11))
    assert rows(table) == loaded and files(table) == before
    for load_day in (11, 12):
        upkeep.merge_clicks(table, later, clean, FINAL_CONTRACT, at(load_day))
        assert rows(table) == [("s1", "a", 1, 1, 5.0, 10), ("s2", "a", 4, 4, 5.0, 11), ("s3", "b", 3, 3, -1.0, 10)]
    after = files(table)
    assert len(after) == 3 and len(after.items() & before.items()) == 2

    # Item b lands; a lower price of a loses.
    more = catalog.unionByName(landed := items(spark, [("b", 9.0), ("a", 1.0)]))
    for load_day in (13, 14):
        upkeep.refresh_items(table, more, landed, FINAL_CONTRACT, at(load_day))
        assert rows(table)[2] == ("s3", "b", 3, 3, 9.0, 13)
        assert rows(table)[:2] == [("s1", "a", 1, 1, 5.0, 10), ("s2", "a", 4, 4, 5.0, 11)]
    assert len(files(table).items() & after.items()) == 2


def test_a_failed_gate_leaves_the_table(spark, tmp_path):
    table = upkeep.final_table_at(spark, str(tmp_path), FINAL_CONTRACT)
    clean = load.clean_items(items(spark, [("a", 5.0)])).kept
    good = load.clean_clicks(clicks(spark, [(1, 1, "s1", "v1", "a")])).kept
    upkeep.write_first_load(table, load.final_rows(good, clean, at(10), FINAL_CONTRACT))
    loaded = rows(table)
    with pytest.raises(errors.LoadError):
        upkeep.merge_clicks(table, clicks(spark, [(2, 1, "s2", None, "a")]), clean, FINAL_CONTRACT, at(11))
    assert rows(table) == loaded


def test_table_without_rows(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), spark.createDataFrame([], "d date, n int").schema, "d")
    assert table.read().count() == 0
    table.commit(table.stage(spark.sql("SELECT DATE'2026-04-01' AS d, 1 AS n")))
    assert table.read().count() == 1
    table.commit(table.stage(table.read().limit(0)))
    assert table.read().count() == 0
