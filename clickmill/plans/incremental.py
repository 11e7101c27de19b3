"""Incremental loads: merge later-landed clicks, change feeds, and date reprocessing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import parse_click_time, timestamp_literal
from clickmill.functions.times import CLICK_TIME_FORMAT
from clickmill.operators.quality import assert_gates, conform_to_contract
from clickmill.plans import load
from clickmill.plans.sql_base import stage_sql, stages_over
from clickmill.plans.tables import Inputs
from clickmill.plans.upkeep import final_table_at, merge_clicks, write_first_load
from clickmill.schemas import CLICK_COLUMNS, CLICK_KEYS, FINAL_KEYS
from clickmill.sources.sinks import write_partitioned
from clickmill.sources.workspace import stage_parquet

# Landing instant that splits the click log into an earlier load and an increment.
DEFAULT_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
# Further forms of event time that a backfill accepts: with seconds, and with the year first.
ADDED_TIME_FORMATS = ("M/d/yyyy H:m:s", "yyyy-M-d H:m")
# Event dates rebuilt by the reprocessing job unless others are given.
DEFAULT_REPROCESS_DAYS = (dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(1999, 1, 1))


def landed_before(raw_clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return raw_clicks.filter(F.col("landed_at") < timestamp_literal(cutoff))


def landed_from(raw_clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return raw_clicks.filter(F.col("landed_at") >= timestamp_literal(cutoff))


def final_table_incremental_merge(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    first_load_ts: dt.datetime | None = None,
    merge_ts: dt.datetime | None = None,
) -> DataFrame:
    """Load clicks landed before ``cutoff``, then merge the later-landed clicks as an upsert.

    The first load is stamped ``first_load_ts`` (default: the cutoff) and
    changed or new rows of the merge ``merge_ts`` (default: the inputs' landing
    watermark).  Both are gated before they are committed.
    """
    inputs = Inputs(spark, folder)
    table = final_table_at(spark, load.work_folder(spark, "final-table"), inputs.contract)
    first_clicks = load.clean_clicks(landed_before(inputs.raw_clicks, cutoff)).kept
    write_first_load(table, load.final_rows(first_clicks, inputs.items.kept, first_load_ts or cutoff, inputs.contract))
    later = landed_from(inputs.raw_clicks, cutoff)
    merge_clicks(table, later, inputs.items.kept, inputs.contract, merge_ts or inputs.load_time)
    return conform_to_contract(table.read(), inputs.contract, enforce_not_null=True)


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str], show_old: Sequence[str] = ()) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``old`` (insert) or whose columns differ (update).

    The old values of the columns ``show_old`` follow the change, as ``old_<column>``.
    """
    compare = [c for c in new.columns if c not in keys]
    old_side = old.select(*[F.col(c).alias(f"__old_{c}") for c in old.columns])
    on = [new[k] == old_side[f"__old_{k}"] for k in keys]
    joined = new.join(old_side, on, "left")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    change = F.when(F.col(f"__old_{keys[0]}").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    shown = [F.col(f"__old_{c}").alias(f"old_{c}") for c in show_old]
    return joined.select(change.alias("change"), *shown, *new.columns).filter(F.col("change").isNotNull())


def final_table_changes(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Final rows inserted or updated when the clicks landed from ``cutoff`` on arrive."""
    inputs = Inputs(spark, folder)
    old_clicks = load.clean_clicks(landed_before(inputs.raw_clicks, cutoff)).kept
    # Both loads have the same catalogue, so a final row changes only where its click does.
    changes = change_feed(old_clicks, inputs.clicks.kept, CLICK_KEYS)
    return load.final_rows(changes, inputs.items.kept, None, [("change", "string", False), *inputs.contract])


def backfill_time_formats(spark: SparkSession, folder: str, added: Sequence[str] = ADDED_TIME_FORMATS) -> DataFrame:
    """Final rows that a reload inserts or updates when it also accepts event times in the ``added`` formats.

    Only keys with a click whose time is now readable can change, so both loads
    run over the clicks of these keys alone.
    """
    inputs = Inputs(spark, folder)
    clicks = inputs.raw_clicks.select(*CLICK_COLUMNS)
    readable = F.coalesce(*[parse_click_time("event_timestamp", time_format) for time_format in added]).isNotNull()
    touched = clicks.filter(readable).select(*CLICK_KEYS).distinct()
    clicks = stage_parquet(clicks.join(touched, CLICK_KEYS, "left_semi"), "clicks-to-reload")
    items = stage_parquet(inputs.items.kept, "clean-items")
    old, new = (
        load.final_rows(load.clean_clicks(clicks, formats).kept, items, None, inputs.contract)
        for formats in ([CLICK_TIME_FORMAT], [CLICK_TIME_FORMAT, *added]))
    return change_feed(old, new, FINAL_KEYS, show_old=["event_timestamp"])


def reprocess_days(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    days: Sequence[dt.date],
) -> DataFrame:
    """Replace the partitions of ``days`` in a date-partitioned catalog table with ``rows`` of those days.

    The rows of those days are staged once as Parquet in the work folder and
    gated there.  Each day is then replaced with a static partition overwrite
    from the staged files, so a day that now has no rows is emptied too; other
    partitions are not touched.  Returns the table's rows of those days.
    """
    chosen = load.stage(rows.filter(F.col("event_d").isin(list(days))), load.work_folder(spark, "reprocess"))
    assert_gates(chosen, FINAL_KEYS, table_name=table)
    columns = [c for c in rows.columns if c != "event_d"]
    view = f"__reprocess_{abs(hash(table))}"
    chosen.createOrReplaceTempView(view)
    try:
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (event_d = DATE'{day.isoformat()}') "
                f"SELECT {', '.join(columns)} FROM {view} WHERE event_d = DATE'{day.isoformat()}'"
            )
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table).filter(F.col("event_d").isin(list(days)))


def create_partitioned_final(spark: SparkSession, rows: DataFrame, table: str, location: str) -> None:
    """Write final rows partitioned by event_d and register them as a catalog table at ``location``."""
    write_partitioned(rows, location, "event_d", spread=("session_id", "item_id"))
    columns = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "event_d"
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}, event_d date) USING parquet PARTITIONED BY (event_d) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def reprocess_event_days(
    spark: SparkSession,
    folder: str,
    table: str,
    days: Sequence[dt.date] = DEFAULT_REPROCESS_DAYS,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the final rows of ``days`` from all input into a date-partitioned table.

    The load time defaults to the inputs' landing watermark.  Returns the
    table's rows of those days, in contract column order.
    """
    inputs = Inputs(spark, folder)
    rows = load.final_rows(inputs.clicks.kept, inputs.items.kept, load_ts or inputs.load_time, inputs.contract)
    after = reprocess_days(spark, rows, table, days)
    return conform_to_contract(after, inputs.contract, enforce_not_null=False)


# Reference SQL (DuckDB) of the incremental jobs.
_OLD_STAGES = stages_over(
    "old_", "(SELECT * FROM click_log WHERE landed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00')"
)
FINAL_TABLE_CHANGES_SQL = stage_sql(", " + _OLD_STAGES + """
SELECT CASE WHEN o.session_id IS NULL THEN 'insert' ELSE 'update' END AS change, n.*
FROM final_rows n LEFT JOIN old_final_rows o USING (session_id, item_id)
WHERE o.session_id IS NULL OR (n.item_id, n.event_id, n.event_timestamp, n.user_device_type, n.visitor_id,
  n.redirection_source, n.is_add_to_cart, n.is_order_placed, n.item_price, n.product_type, n.department_name,
  n.vendor_id, n.vendor_name, n.event_d) IS DISTINCT FROM (o.item_id, o.event_id, o.event_timestamp,
  o.user_device_type, o.visitor_id, o.redirection_source, o.is_add_to_cart, o.is_order_placed, o.item_price,
  o.product_type, o.department_name, o.vendor_id, o.vendor_name, o.event_d)
""")
FINAL_TABLE_INCREMENTAL_MERGE_SQL = stage_sql(", " + _OLD_STAGES + """
SELECT n.*, CASE WHEN o.session_id IS NOT NULL AND NOT ((n.item_id, n.event_id, n.event_timestamp,
  n.user_device_type, n.visitor_id, n.redirection_source, n.is_add_to_cart, n.is_order_placed, n.item_price,
  n.product_type, n.department_name, n.vendor_id, n.vendor_name, n.event_d) IS DISTINCT FROM (o.item_id,
  o.event_id, o.event_timestamp, o.user_device_type, o.visitor_id, o.redirection_source, o.is_add_to_cart,
  o.is_order_placed, o.item_price, o.product_type, o.department_name, o.vendor_id, o.vendor_name, o.event_d))
  THEN TIMESTAMP '2026-05-01 00:00:00' ELSE (SELECT t FROM load_time) END AS record_load_ts
FROM final_rows n LEFT JOIN old_final_rows o USING (session_id, item_id)
""")
BACKFILL_TIME_FORMATS_SQL = stage_sql(", " + stages_over("new_", "click_log").replace(
    "THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M') END",
    """THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M:%S')
    WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
    THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M') END""") + """
SELECT CASE WHEN o.session_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.event_timestamp AS old_event_timestamp, n.*
FROM new_final_rows n LEFT JOIN final_rows o USING (session_id, item_id)
WHERE o.session_id IS NULL OR EXISTS (SELECT n.* EXCEPT SELECT o.*)
""")
REPROCESS_EVENT_DAYS_SQL = stage_sql("""
SELECT * FROM final_table WHERE event_d IN (DATE '2026-04-01', DATE '2026-04-02', DATE '1999-01-01')
""")
