"""Keep a written final table up to date: later clicks, catalogue deltas, erased visitors.

Each job finds the rows that change and rewrites only the dates that hold them, in
one commit after the gates.  A job that stops before its commit has changed nothing,
and one that is repeated finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill.functions import timestamp_literal, whole_seconds
from clickmill.operators.dedup import rows_not_in, winners
from clickmill.operators.prefilter import split_by_match
from clickmill.operators.quality import assert_gates, conform_to_contract, contract_type
from clickmill.plans import load
from clickmill.plans.sql_base import stage_sql, stages_over
from clickmill.plans.tables import Inputs
from clickmill.schemas import (
    CLICK_COLUMNS,
    CLICK_DUPLICATE_TABLE,
    CLICK_KEYS,
    CLICK_NULL_TABLE,
    CLICK_WINNER_ORDER,
    FINAL_KEYS,
    FINAL_RENAMES,
    FINAL_TABLE,
    ITEM_COLUMNS,
    JOIN_KEY,
)
from clickmill.sources.dated_table import DatedTable
from clickmill.sources.sinks import ParquetSink, TableSink
from clickmill.sources.workspace import stage_parquet, work_folder

Contract = Sequence[tuple[str, str, bool]]

#: When the catalogue is split into a first load and a delta, and the load times of both runs.
CATALOG_CUTOFF = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
FIRST_LOAD_TS = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
SECOND_LOAD_TS = dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)


def final_table_at(spark: SparkSession, root: str, contract: Contract) -> DatedTable:
    """The lasting final table under ``root``, in files per event date."""
    schema = T.StructType([T.StructField(name, contract_type(kind)) for name, kind, _ in contract])
    return DatedTable(spark, root, schema, "event_d")


def click_form(final: DataFrame) -> DataFrame:
    """The nine click columns of final rows (contract names mapped back)."""
    return final.select(*[F.col(FINAL_RENAMES.get(c, c)).alias(c) for c in CLICK_COLUMNS])


def write_first_load(table: DatedTable, rows: DataFrame) -> None:
    """Gate rows and make them the whole table."""
    folder = table.stage(rows)
    assert_gates(table.staged(folder), FINAL_KEYS, table_name=FINAL_TABLE)
    table.commit(folder)


def changed_rows(rebuilt: DataFrame, old: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Rows of ``rebuilt`` that ``old`` lacks or has otherwise, stamped with ``load_ts``, and their old date."""
    compare = [column for column in rebuilt.columns if column not in FINAL_KEYS]
    before = old.select(*FINAL_KEYS, F.struct(*compare).alias("before"))
    changed = rebuilt.join(before, FINAL_KEYS, "left").filter(~F.struct(*compare).eqNullSafe(F.col("before")))
    return changed.select(
        *rebuilt.columns, timestamp_literal(whole_seconds(load_ts)).alias("record_load_ts"),
        F.col("before.event_d").alias("old_d"))


def apply_changes(table: DatedTable, changes: DataFrame, contract: Contract) -> None:
    """Put changed rows into the table and take their keys' old rows out, in one commit.

    ``changes`` has the contract's columns and ``old_d``, the date that the key's row
    had (null if it is new).  A row without an ``event_d`` only removes its key.  All
    rows of a key lie in the dates that are rewritten, so gating those is enough.
    """
    changes = stage_parquet(changes, "final-changes")
    dates = changes.select(F.explode(F.array("event_d", "old_d")).alias("day")).filter("day IS NOT NULL").distinct()
    days = {row.day for row in dates.collect()}
    if not days:
        return
    names = [name for name, _, _ in contract]
    candidates, untouched = split_by_match(table.read(days).select(*names), changes, FINAL_KEYS)
    kept = candidates.join(changes.select(*FINAL_KEYS), FINAL_KEYS, "left_anti").select(*names)
    folder = table.stage(kept.unionByName(changes.filter("event_d IS NOT NULL").select(*names)), untouched)
    assert_gates(table.staged(folder), FINAL_KEYS, table_name=FINAL_TABLE)
    table.commit(folder, days)


def merge_clicks(
    table: DatedTable, raw_clicks: DataFrame, clean_items: DataFrame, contract: Contract, load_ts: dt.datetime
) -> None:
    """Upsert later-landed clicks into the table.

    The increment is cleaned like a full load.  A key's new winner is the greater of
    its row in the table and the increment's winner (the winner order is a maximum,
    so this equals a full rebuild).
    """
    increment = stage_parquet(load.clean_clicks(raw_clicks).kept, "click-increment")
    candidates, _ = split_by_match(table.read(), increment, FINAL_KEYS)
    old = stage_parquet(candidates.join(increment.select(*CLICK_KEYS), FINAL_KEYS, "left_semi"), "touched-rows")
    best = winners(click_form(old).unionByName(increment), CLICK_KEYS, CLICK_WINNER_ORDER)
    rebuilt = load.final_rows(best, clean_items, None, contract)
    apply_changes(table, changed_rows(rebuilt, old, load_ts), contract)


def refresh_items(
    table: DatedTable, raw_items: DataFrame, landed: DataFrame, contract: Contract, load_ts: dt.datetime
) -> None:
    """Bring the item values of the table up to date after the catalogue rows ``landed`` came.

    Only items that landed are cleaned again, from all their rows in ``raw_items``,
    and only their clicks are compared.
    """
    touched = stage_parquet(landed.filter(F.col(JOIN_KEY).isNotNull()).select(JOIN_KEY).distinct(), "landed-items")
    items = load.clean_items(raw_items.join(touched, JOIN_KEY, "left_semi")).kept
    values = [column for column in ITEM_COLUMNS if column != JOIN_KEY]
    now, before = F.struct(*[F.col(f"now.{c}") for c in values]), F.struct(*[F.col(f"row.{c}") for c in values])
    candidates, _ = split_by_match(table.read(), touched, [JOIN_KEY])
    changed = candidates.alias("row").join(items.alias("now"), JOIN_KEY).filter(~now.eqNullSafe(before))
    stamp = timestamp_literal(whole_seconds(load_ts))
    columns = [stamp.alias(name) if name == "record_load_ts" else F.col(JOIN_KEY) if name == JOIN_KEY
               else F.col(f"{'now' if name in values else 'row'}.{name}") for name, _, _ in contract]
    apply_changes(table, changed.select(*columns, F.col("row.event_d").alias("old_d")), contract)


def erase_clicks(
    table: DatedTable, rejects: TableSink, erased: Column, clean_items: DataFrame, contract: Contract, load_ts: dt.datetime
) -> None:
    """Take the clicks for which ``erased`` holds out of the final table and both click reject tables.

    Where an erased row was the winner of its key, the best version left among the
    superseded ones takes its place.  ``erased`` is a condition on click columns;
    rows for which it is null stay.  The final table is written first: the reject
    tables can be mended from it if the job stops in between.
    """
    spark, stays = clean_items.sparkSession, ~F.coalesce(erased, F.lit(False))
    gone = stage_parquet(table.read().filter(~stays), "erased-rows")
    superseded = stage_parquet(rejects.read(spark, CLICK_DUPLICATE_TABLE).filter(stays), "superseded-clicks")
    heirs = winners(superseded.join(gone.select(*CLICK_KEYS), CLICK_KEYS, "left_semi"), CLICK_KEYS, CLICK_WINNER_ORDER)
    rebuilt = changed_rows(load.final_rows(heirs, clean_items, None, contract), gone, load_ts)
    without = gone.join(heirs.select(*CLICK_KEYS), FINAL_KEYS, "left_anti").select(*FINAL_KEYS, F.col("event_d").alias("old_d"))
    apply_changes(table, rebuilt.unionByName(without, allowMissingColumns=True), contract)
    current, _ = split_by_match(click_form(table.read()), superseded, CLICK_COLUMNS)
    rejects.overwrite(rows_not_in(superseded, current), CLICK_DUPLICATE_TABLE)
    rejects.overwrite(stage_parquet(rejects.read(spark, CLICK_NULL_TABLE).filter(stays), "sparse-clicks"), CLICK_NULL_TABLE)


def final_table_catalog_refresh(
    spark: SparkSession, folder: str, cutoff: dt.datetime = CATALOG_CUTOFF, first_load_ts: dt.datetime = FIRST_LOAD_TS,
    refresh_ts: dt.datetime = SECOND_LOAD_TS,
) -> DataFrame:
    """Load with the catalogue landed before ``cutoff``, then bring the written table up to date with the rest."""
    inputs = Inputs(spark, folder)
    table = final_table_at(spark, work_folder(spark, "final-table"), inputs.contract)
    early = F.col("landed_at") < timestamp_literal(cutoff)
    items = load.clean_items(inputs.raw_items.filter(early)).kept
    write_first_load(table, load.final_rows(inputs.clicks.kept, items, first_load_ts, inputs.contract))
    refresh_items(table, inputs.raw_items, inputs.raw_items.filter(~early), inputs.contract, refresh_ts)
    return conform_to_contract(table.read(), inputs.contract, enforce_not_null=True)


def erase_visitors(
    spark: SparkSession, folder: str, ending: str = "77", first_load_ts: dt.datetime = FIRST_LOAD_TS,
    erase_ts: dt.datetime = SECOND_LOAD_TS,
) -> DataFrame:
    """Load everything, then erase all visitors whose id has this ending, as if they had never clicked."""
    inputs = Inputs(spark, folder)
    work = work_folder(spark, "erasure")
    table, rejects = final_table_at(spark, f"{work}/final", inputs.contract), ParquetSink(f"{work}/rejects")
    clicks = load.write_click_rejects(inputs.raw_clicks, rejects, work)
    write_first_load(table, load.final_rows(clicks, inputs.items.kept, first_load_ts, inputs.contract))
    erase_clicks(table, rejects, F.col("visitor_id").endswith(ending), inputs.items.kept, inputs.contract, erase_ts)
    return conform_to_contract(table.read(), inputs.contract, enforce_not_null=True)


# Reference SQL (DuckDB): two full loads, compared row by row.
_STAMPED = """
SELECT n.*, CASE WHEN {same} THEN TIMESTAMP '2026-06-15 00:00:00' ELSE TIMESTAMP '2026-06-16 00:00:00' END AS record_load_ts
FROM {new} n LEFT JOIN {old} o USING (session_id, item_id)
"""
_SAME = "o.session_id IS NOT NULL AND " + " AND ".join(
    f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in [
        "event_id", "event_timestamp", "user_device_type", "visitor_id", "redirection_source", "is_add_to_cart",
        "is_order_placed", "item_price", "product_type", "department_name", "vendor_id", "vendor_name"])
FINAL_TABLE_CATALOG_REFRESH_SQL = stage_sql(
    ", " + stages_over("old_", "click_log", "(SELECT * FROM item_catalog WHERE landed_at < TIMESTAMPTZ '2026-04-15 00:00:00+00')")
    + _STAMPED.format(same=_SAME, new="final_rows", old="old_final_rows"))
ERASE_VISITORS_SQL = stage_sql(
    ", " + stages_over("left_", "(SELECT * FROM click_log WHERE visitor_id IS NULL OR visitor_id NOT LIKE '%77')")
    + _STAMPED.format(same=_SAME, new="left_final_rows", old="final_rows"))
