"""Jobs exposing each stage of the load as a table, one function per stage.

Every job takes a Spark session and a folder of input tables and returns a lazy
DataFrame; the jobs that write (reject tables, final table, exports) do so into
a fresh folder under ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import dedup
from clickmill.operators.cleanse import (
    cast_columns,
    drop_null_keys,
    fill_defaults,
    lowercase_column,
    parse_event_time,
    split_sparse,
)
from clickmill.operators.enrich import derive_event_date, join_using
from clickmill.operators.quality import assert_gates, conform_to_contract, rows_and_columns_report
from clickmill.plans import load
from clickmill.plans.sql_base import stage_sql
from clickmill.plans.tables import Inputs
from clickmill.schemas import (
    CLICK_COLUMNS,
    CLICK_DEFAULTS,
    CLICK_KEYS,
    CLICK_TYPES,
    CLICK_WINNER_ORDER,
    FINAL_KEYS,
    FINAL_TABLE,
    ITEM_COLUMNS,
    ITEM_KEYS,
    ITEM_WINNER_ORDER,
    JOIN_KEY,
    REJECT_TABLES,
)
from clickmill.sources.sinks import JdbcSink, ParquetSink, TableSink, write_partitioned
from clickmill.sources.workspace import stage_parquet

# An in-process Derby database: visible only to this JVM, for local runs.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:clickmill;create=true"
EMBEDDED_JDBC_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def read_raw_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed click row with the declared eleven columns."""
    return Inputs(spark, folder).raw_clicks


def read_raw_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed catalogue row with the declared eight columns."""
    return Inputs(spark, folder).raw_items


def parse_event_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw clicks with the event time text parsed to a timestamp."""
    return parse_event_time(Inputs(spark, folder).raw_clicks)


def cast_raw_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw clicks cast leniently to the declared types (id int, parsed time)."""
    return cast_columns(Inputs(spark, folder).raw_clicks, CLICK_TYPES)


def lowercase_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw clicks with the traffic source lower-cased, spaces kept."""
    return lowercase_column(Inputs(spark, folder).raw_clicks, "redirection_source")


def clicks_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click rows whose session and item keys are both non-null."""
    return drop_null_keys(Inputs(spark, folder).raw_clicks, CLICK_KEYS)


def items_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalogue rows whose item_id is non-null."""
    return drop_null_keys(Inputs(spark, folder).raw_items, ITEM_KEYS)


def sparse_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed click rows with at least six of nine cells missing: the click null-reject table."""
    return Inputs(spark, folder).clicks.sparse


def sparse_items(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed catalogue rows with at least four of six cells missing: the item null-reject table."""
    return Inputs(spark, folder).items.sparse


def complete_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, non-sparse click rows made distinct, before defaults."""
    dense, _ = split_sparse(load.keyed_clicks(Inputs(spark, folder).raw_clicks), CLICK_COLUMNS)
    return dense.distinct()


def complete_items(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, non-sparse catalogue rows made distinct, before defaults."""
    dense, _ = split_sparse(load.keyed_items(Inputs(spark, folder).raw_items), ITEM_COLUMNS)
    return dense.distinct()


def clicks_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Complete click rows with defaults for SQL nulls (source not lower-cased)."""
    return fill_defaults(complete_clicks(spark, folder), CLICK_DEFAULTS)


def items_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Complete catalogue rows with defaults for nulls and NaN prices."""
    return load.filled_items(complete_items(spark, folder))


def clean_clicks(spark: SparkSession, folder: str, sink: TableSink | None = None) -> DataFrame:
    """Write the two click reject tables; return the latest clean click per (session_id, item_id)."""
    work = load.work_folder(spark, "clean-clicks")
    return load.write_click_rejects(Inputs(spark, folder).raw_clicks, sink or ParquetSink(f"{work}/tables"), work)


def clean_items(spark: SparkSession, folder: str, sink: TableSink | None = None) -> DataFrame:
    """Write the two catalogue reject tables; return one clean catalogue row per item_id."""
    work = load.work_folder(spark, "clean-items")
    return load.write_item_rejects(Inputs(spark, folder).raw_items, sink or ParquetSink(f"{work}/tables"), work)


def superseded_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct click versions that lost to their key's winner: the click duplicate-reject table."""
    return Inputs(spark, folder).clicks.duplicates


def conflicting_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue versions that lost to their item's winner: the item duplicate-reject table."""
    return Inputs(spark, folder).items.duplicates


def clicks_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Top one click per (session_id, item_id) by event time, over keyed parsed rows, uncleaned."""
    keyed = load.keyed_clicks(Inputs(spark, folder).raw_clicks)
    return dedup.winners(keyed, CLICK_KEYS, CLICK_WINNER_ORDER)


def items_one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per item_id by a fixed order, over keyed rows, uncleaned."""
    keyed = load.keyed_items(Inputs(spark, folder).raw_items)
    return dedup.winners(keyed, ITEM_KEYS, ITEM_WINNER_ORDER)


def clicks_join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean clicks left-joined to clean items on exact item_id; unmatched item columns null."""
    inputs = Inputs(spark, folder)
    return join_using(inputs.clicks.kept, inputs.items.kept, [JOIN_KEY], "left")


def fill_unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    """The left join with item defaults for clicks whose item is unknown."""
    inputs = Inputs(spark, folder)
    item_columns = [name for name in ITEM_COLUMNS if name != JOIN_KEY]
    return load.joined_rows(inputs.clicks.kept, inputs.items.kept).select(*CLICK_COLUMNS, *item_columns)


def join_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean clicks and clean items joined under each join type, tagged ``join_type``.

    Right and full outer joins are built as the left or inner join plus the
    items no click refers to.  Those items come from an anti-join against the
    clicks' distinct item ids (a map-side combined aggregate), so the hot item's
    clicks never meet in one task the way they would in an outer join that
    adaptive execution cannot split.  Each join is written by itself: in one plan,
    a task would run all of them and hold their sorted rows at once.
    """
    inputs = Inputs(spark, folder)
    clicks = stage_parquet(inputs.clicks.kept.select("item_id", "session_id"), "clicks-to-join")
    items = stage_parquet(inputs.items.kept.select("item_id", "item_price"), "items-to-join")
    inner = stage_parquet(clicks.join(items, ["item_id"], "inner"), "inner-join")
    left = stage_parquet(clicks.join(items, ["item_id"], "left"), "left-join")
    unclicked = stage_parquet(items.join(clicks.select("item_id").distinct(), ["item_id"], "left_anti"), "unclicked-items").select(
        "item_id", F.lit(None).cast("string").alias("session_id"), "item_price"
    )
    semi = stage_parquet(clicks.join(items.select("item_id"), ["item_id"], "left_semi"), "semi-join")
    anti = stage_parquet(clicks.join(items.select("item_id"), ["item_id"], "left_anti"), "anti-join")
    no_price = F.lit(None).cast("double").alias("item_price")
    parts = {
        "inner": inner,
        "left": left,
        "right": inner.unionByName(unclicked),
        "full": left.unionByName(unclicked),
        "semi": semi.select("item_id", "session_id", no_price),
        "anti": anti.select("item_id", "session_id", no_price),
    }
    out = None
    for tag, df in parts.items():
        tagged = df.select(F.lit(tag).alias("join_type"), "item_id", "session_id", "item_price")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def derive_event_date_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean clicks with ``event_d``, the UTC date of the event time."""
    return derive_event_date(Inputs(spark, folder).clicks.kept)


def stamp_load_time_table(spark: SparkSession, folder: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Final rows with ``record_load_ts``; the load time defaults to the inputs' landing watermark."""
    inputs = Inputs(spark, folder)
    ts = load_ts or inputs.load_time
    return load.final_rows(inputs.clicks.kept, inputs.items.kept, ts, inputs.contract)


def conform_final_schema(spark: SparkSession, folder: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Final rows with the contract's names, order, types and not-null marks enforced."""
    inputs = Inputs(spark, folder)
    ts = load_ts or inputs.load_time
    rows = load.final_rows(inputs.clicks.kept, inputs.items.kept, ts, inputs.contract)
    return conform_to_contract(rows, inputs.contract, enforce_not_null=True)


def check_rows_and_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per input and required column: whether the column exists, and the input's row count."""
    inputs = Inputs(spark, folder)
    clicks = spark.read.parquet(inputs.path("click_log"))
    items = spark.read.parquet(inputs.path("item_catalog"))
    return rows_and_columns_report({"click_log": (clicks, CLICK_COLUMNS), "item_catalog": (items, ITEM_COLUMNS)})


def build_final_table(spark: SparkSession, folder: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Run the whole load into Parquet tables under the work folder; return the final table.

    The load time defaults to the inputs' landing watermark, so a rerun writes
    the same five tables.
    """
    inputs = Inputs(spark, folder)
    sink = ParquetSink(load.work_folder(spark, "load"))
    return load.run_load(
        spark,
        inputs.path("click_log"),
        inputs.path("item_catalog"),
        inputs.path("table_contract"),
        sink,
        load_ts=load_ts or inputs.load_time,
    )


def write_reject_tables(spark: SparkSession, folder: str, sink=None) -> DataFrame:
    """Write the four reject tables (replacing earlier contents) and count each read back."""
    sink = sink or ParquetSink(load.work_folder(spark, "rejects"))
    clean_clicks(spark, folder, sink)
    clean_items(spark, folder, sink)
    counts = [
        sink.read(spark, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in REJECT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _gated_final(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Final rows staged once in the work folder, gated, then marked with the contract's not-null columns."""
    rows = load.final_rows(inputs.clicks.kept, inputs.items.kept, inputs.load_time, inputs.contract)
    staged = load.stage(rows, load.work_folder(spark, name))
    assert_gates(staged, FINAL_KEYS, table_name=FINAL_TABLE)
    return conform_to_contract(staged, inputs.contract, enforce_not_null=True)


def overwrite_table_load(
    spark: SparkSession,
    folder: str,
    url: str = EMBEDDED_JDBC_URL,
    options: dict[str, str] | None = None,
    table: str = FINAL_TABLE,
) -> DataFrame:
    """Write the final rows to a database table by overwrite, twice, and read the table back."""
    inputs = Inputs(spark, folder)
    sink = JdbcSink(url, options if options is not None else EMBEDDED_JDBC_OPTIONS)
    rows = _gated_final(spark, inputs, "final-jdbc")
    for _ in range(2):
        sink.overwrite(rows, table)
    back = sink.read(spark, table, "event_d", load.event_days(rows))
    return conform_to_contract(back, inputs.contract, enforce_not_null=False)


def partitioned_final_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the final rows as Parquet, one folder per event_d, and count rows per folder."""
    inputs = Inputs(spark, folder)
    target = target or load.work_folder(spark, "export")
    rows = _gated_final(spark, inputs, "final-export")
    write_partitioned(rows, target, "event_d", spread=("session_id", "item_id"))
    back = spark.read.parquet(target)
    return back.groupBy("event_d").agg(F.count(F.lit(1)).alias("n_rows"))


# Reference SQL (DuckDB) of the stage jobs above.
READ_RAW_CLICKS_SQL = "SELECT * FROM click_log"
READ_RAW_ITEMS_SQL = "SELECT * FROM item_catalog"
CLICKS_WITH_KEYS_SQL = "SELECT * FROM click_log WHERE session_id IS NOT NULL AND item_id IS NOT NULL"
ITEMS_WITH_KEYS_SQL = "SELECT * FROM item_catalog WHERE item_id IS NOT NULL"
PARSE_EVENT_TIME_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M') END AS event_timestamp,
       device_type, session_id, visitor_id, item_id, redirection_source, is_add_to_cart, is_order_placed,
       source_file, landed_at
FROM click_log
"""
CAST_RAW_CLICKS_SQL = r"""
SELECT TRY_CAST(id AS INTEGER) AS id,
       CASE WHEN regexp_full_match(event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M') END AS event_timestamp,
       device_type, session_id, visitor_id, item_id, redirection_source, is_add_to_cart, is_order_placed,
       source_file, landed_at
FROM click_log
"""
LOWERCASE_SOURCE_SQL = """
SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, lower(redirection_source) AS redirection_source,
       is_add_to_cart, is_order_placed, source_file, landed_at
FROM click_log
"""
SPARSE_CLICKS_SQL = stage_sql("SELECT * FROM sparse_clicks")
SPARSE_ITEMS_SQL = stage_sql("SELECT * FROM sparse_items")
COMPLETE_CLICKS_SQL = stage_sql("SELECT * FROM complete_clicks")
COMPLETE_ITEMS_SQL = stage_sql("SELECT * FROM complete_items")
CLICKS_FILLED_SQL = stage_sql("SELECT * FROM clicks_filled")
ITEMS_FILLED_SQL = stage_sql("SELECT * FROM items_filled")
CLEAN_CLICKS_SQL = stage_sql("SELECT * FROM clean_clicks")
CLEAN_ITEMS_SQL = stage_sql("SELECT * FROM clean_items")
SUPERSEDED_CLICKS_SQL = stage_sql("SELECT * FROM superseded_clicks")
CONFLICTING_ITEMS_SQL = stage_sql("SELECT * FROM conflicting_items")
CLICKS_JOIN_ITEMS_SQL = stage_sql("SELECT * FROM clicks_join_items")
FILL_UNMATCHED_ITEMS_SQL = stage_sql("""
SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source, is_add_to_cart,
       is_order_placed, item_price, product_type, department_name, vendor_id, vendor_name
FROM joined_filled
""")
DERIVE_EVENT_DATE_SQL = stage_sql("SELECT *, CAST(event_timestamp AS DATE) AS event_d FROM clean_clicks")
FINAL_TABLE_SQL = stage_sql("SELECT * FROM final_table")
CLICKS_LATEST_PER_KEY_SQL = stage_sql("""
SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source, is_add_to_cart, is_order_placed
FROM keyed_clicks
QUALIFY row_number() OVER (PARTITION BY session_id, item_id ORDER BY
  event_timestamp DESC NULLS LAST, id DESC NULLS LAST, device_type DESC NULLS LAST, visitor_id DESC NULLS LAST,
  redirection_source DESC NULLS LAST, is_add_to_cart DESC NULLS LAST, is_order_placed DESC NULLS LAST) = 1
""")
ITEMS_ONE_PER_KEY_SQL = stage_sql("""
SELECT * FROM keyed_items
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY
  item_price DESC NULLS LAST, product_type DESC NULLS LAST, department_name DESC NULLS LAST,
  vendor_id DESC NULLS LAST, vendor_name DESC NULLS LAST) = 1
""")
JOIN_BY_TYPE_SQL = stage_sql("""
SELECT 'inner' AS join_type, c.item_id, c.session_id, i.item_price FROM clean_clicks c JOIN clean_items i USING (item_id)
UNION ALL SELECT 'left', item_id, c.session_id, i.item_price FROM clean_clicks c LEFT JOIN clean_items i USING (item_id)
UNION ALL SELECT 'right', item_id, c.session_id, i.item_price FROM clean_clicks c RIGHT JOIN clean_items i USING (item_id)
UNION ALL SELECT 'full', item_id, c.session_id, i.item_price FROM clean_clicks c FULL JOIN clean_items i USING (item_id)
UNION ALL SELECT 'semi', item_id, session_id, CAST(NULL AS DOUBLE) FROM clean_clicks c
  WHERE EXISTS (SELECT 1 FROM clean_items i WHERE i.item_id = c.item_id)
UNION ALL SELECT 'anti', item_id, session_id, CAST(NULL AS DOUBLE) FROM clean_clicks c
  WHERE NOT EXISTS (SELECT 1 FROM clean_items i WHERE i.item_id = c.item_id)
""")
CHECK_ROWS_AND_COLUMNS_SQL = """
SELECT 'click_log' AS table_name, c AS column_name, true AS present, (SELECT count(*) FROM click_log) AS n_rows
FROM (VALUES ('id'), ('event_timestamp'), ('device_type'), ('session_id'), ('visitor_id'), ('item_id'),
             ('redirection_source'), ('is_add_to_cart'), ('is_order_placed')) v(c)
UNION ALL
SELECT 'item_catalog', c, true, (SELECT count(*) FROM item_catalog)
FROM (VALUES ('item_id'), ('item_price'), ('product_type'), ('department_name'), ('vendor_id'), ('vendor_name')) v(c)
"""
WRITE_REJECT_TABLES_SQL = stage_sql("""
SELECT 'clickstream_null_table' AS table_name, count(*) AS n_rows FROM sparse_clicks
UNION ALL SELECT 'error_table_duplicate_clickstream', count(*) FROM superseded_clicks
UNION ALL SELECT 'item_null_table', count(*) FROM sparse_items
UNION ALL SELECT 'error_table_duplicate_item', count(*) FROM conflicting_items
""")
PARTITIONED_FINAL_EXPORT_SQL = stage_sql("SELECT event_d, count(*) AS n_rows FROM final_rows GROUP BY event_d")
