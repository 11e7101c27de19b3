"""The load: clean clicks and items, join, conform, gate and write five tables.

::

    clicks -> parse time -> drop keyless -> split sparse -> fill -> lower-case -> one per key --+
    items  ---------------> drop keyless -> split sparse -> fill --------------> one per key --+
                                                                                                v
    final table <- gates <- conform to contract <- date, load time <- fill unmatched <- left join

Transformations are lazy; :func:`run_load` is the one command that acts.  It
writes the four reject tables, stages the final rows as Parquet in the work
folder, runs the gates on the staged files and only then overwrites the final
table, so a failed gate leaves the previous final table in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill import errors
from clickmill.functions import is_missing, parse_click_time
from clickmill.functions.times import CLICK_TIME_FORMAT
from clickmill.operators.cleanse import (
    cast_columns,
    drop_null_keys,
    fill_defaults,
    lowercase_column,
    split_sparse,
)
from clickmill.operators.dedup import lost, placed, winners, won
from clickmill.operators.enrich import (
    HOT_SHARE,
    derive_event_date,
    fill_unmatched,
    hot_keys,
    left_join_skew_safe,
    stamp_load_time,
)
from clickmill.operators.quality import assert_gates, conform_to_contract
from clickmill.schemas import (
    CLICK_COLUMNS,
    CLICK_DEFAULTS,
    CLICK_DUPLICATE_TABLE,
    CLICK_KEYS,
    CLICK_LOG_SCHEMA,
    CLICK_NULL_TABLE,
    CLICK_TYPES,
    CLICK_WINNER_ORDER,
    FINAL_CONTRACT,
    FINAL_KEYS,
    FINAL_TABLE,
    ITEM_CATALOG_SCHEMA,
    ITEM_COLUMNS,
    ITEM_DEFAULTS,
    ITEM_DUPLICATE_TABLE,
    ITEM_KEYS,
    ITEM_NULL_TABLE,
    ITEM_WINNER_ORDER,
    JOIN_KEY,
    SPARSE_SHARE,
)
from clickmill.sources.readers import read_declared, read_table_contract
from clickmill.sources.sinks import TableSink
from clickmill.sources.workspace import work_folder


@dataclass
class Cleaned:
    """Kept rows of one input, its two reject sets, and the distinct rows of which one per key is kept."""

    kept: DataFrame
    sparse: DataFrame
    duplicates: DataFrame
    versions: DataFrame


def _cleaned(filled: DataFrame, sparse: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Cleaned:
    # Dealt by key, the rows are made distinct and placed without another shuffle.  Winners are
    # taken after it too: before it, each task would sort its whole share of the files.
    dealt = filled.repartition(*keys)
    versions = placed(dealt.distinct(), keys, order)
    return Cleaned(winners(dealt, keys, order), sparse, lost(versions), versions)


def parsed_clicks(raw_clicks: DataFrame, time_formats: Sequence[str] = (CLICK_TIME_FORMAT,)) -> DataFrame:
    """The nine click columns with ``id`` as int and the event time parsed."""
    return cast_columns(raw_clicks.select(*CLICK_COLUMNS), CLICK_TYPES, time_formats=time_formats)


def keyed_clicks(raw_clicks: DataFrame, time_formats: Sequence[str] = (CLICK_TIME_FORMAT,)) -> DataFrame:
    """Parsed clicks whose session and item keys are both present."""
    return drop_null_keys(parsed_clicks(raw_clicks, time_formats), CLICK_KEYS)


def raw_sparse_condition(raw_clicks: DataFrame) -> Column:
    """The sparse-row test on raw click columns, judging the time and id as parsed.

    An unparseable time or an id outside 32 bits counts as missing, exactly as
    after :func:`parsed_clicks`; the raw values themselves are left untouched.
    """
    terms = []
    for c in CLICK_COLUMNS:
        if c == "event_timestamp":
            missing = parse_click_time(c).isNull()
        elif c == "id":
            missing = F.col(c).try_cast(CLICK_TYPES["id"]).isNull()
        else:
            missing = is_missing(raw_clicks, c)
        terms.append(F.when(missing, F.lit(1)).otherwise(F.lit(0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total > F.lit(SPARSE_SHARE * len(CLICK_COLUMNS))


def filled_clicks(dense_clicks: DataFrame) -> DataFrame:
    """Defaults for nulls, then the source lower-cased."""
    return lowercase_column(fill_defaults(dense_clicks, CLICK_DEFAULTS), "redirection_source")


def clean_clicks(raw_clicks: DataFrame, time_formats: Sequence[str] = (CLICK_TIME_FORMAT,)) -> Cleaned:
    """Clean the click log.

    Parse times, drop keyless rows, set sparse rows aside, fill defaults,
    lower-case the source, and keep the latest row per (session, item).  The
    whole-row distinct runs once, after filling: winners are the same as with a
    distinct before filling, and the losers must be distinct after it anyway.
    """
    dense, sparse = split_sparse(keyed_clicks(raw_clicks, time_formats), CLICK_COLUMNS)
    return _cleaned(filled_clicks(dense), sparse, CLICK_KEYS, CLICK_WINNER_ORDER)


def keyed_items(raw_items: DataFrame) -> DataFrame:
    """The six catalogue columns of rows whose item_id is present."""
    return drop_null_keys(raw_items.select(*ITEM_COLUMNS), ITEM_KEYS)


def filled_items(dense_items: DataFrame) -> DataFrame:
    """Item defaults for nulls, and for NaN prices."""
    return fill_defaults(dense_items, ITEM_DEFAULTS, nan_as_null=["item_price"])


def clean_items(raw_items: DataFrame) -> Cleaned:
    """Clean the catalogue: drop keyless rows, set sparse rows aside, fill, keep one per item."""
    dense, sparse = split_sparse(keyed_items(raw_items), ITEM_COLUMNS)
    return _cleaned(filled_items(dense), sparse, ITEM_KEYS, ITEM_WINNER_ORDER)


def joined_rows(clicks: DataFrame, items: DataFrame, hot: Sequence | None = None) -> DataFrame:
    """Clean clicks left-joined to clean items on item_id, unmatched items filled."""
    return fill_unmatched(left_join_skew_safe(clicks, items, JOIN_KEY, hot))


def final_rows(
    clicks: DataFrame,
    items: DataFrame,
    load_ts: dt.datetime | None,
    contract: Sequence[tuple[str, str, bool]] = FINAL_CONTRACT,
    hot: Sequence | None = None,
    enforce_not_null: bool = False,
) -> DataFrame:
    """The final table's rows: join, fill, date, load time, contract order and types.

    With ``load_ts`` None the ``record_load_ts`` column is left out.
    """
    dated = derive_event_date(joined_rows(clicks, items, hot))
    if load_ts is None:
        contract = [c for c in contract if c[0] != "record_load_ts"]
        return conform_to_contract(dated, contract, enforce_not_null=enforce_not_null)
    stamped = stamp_load_time(dated, load_ts)
    return conform_to_contract(stamped, contract, enforce_not_null=enforce_not_null)


def read_business_columns(spark: SparkSession, path, schema: T.StructType, columns: list[str], fmt: str,
                          options: dict[str, str] | None = None) -> DataFrame:
    """Read the columns that the load uses, whatever else the files hold.

    In text files a cell that is not of its column's type, such as ``null`` in a
    flag column, is missing.
    """
    used = T.StructType([field for field in schema.fields if field.name in columns])
    return read_declared(spark, path, used, columns, fmt=fmt, options=options, lenient=fmt == "csv")


def read_clicks(spark: SparkSession, path, fmt: str = "parquet") -> DataFrame:
    """Read landed clicks with declared types; refuses empty input and missing columns."""
    return read_declared(spark, path, CLICK_LOG_SCHEMA, CLICK_COLUMNS, fmt=fmt)


def read_items(spark: SparkSession, path, fmt: str = "parquet") -> DataFrame:
    """Read the landed catalogue with declared types; refuses empty input and missing columns."""
    return read_declared(spark, path, ITEM_CATALOG_SCHEMA, ITEM_COLUMNS, fmt=fmt)


def landing_watermark(*frames: DataFrame) -> dt.datetime:
    """The latest ``landed_at`` over the inputs, cut to seconds: a repeatable load time."""
    latest = None
    for df in frames:
        value = df.agg(F.max(F.unix_seconds("landed_at"))).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    if latest is None:
        raise errors.EmptyInputError("inputs carry no landing time")
    return dt.datetime.fromtimestamp(latest, dt.timezone.utc)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet at ``path`` and read them back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_rejects(cleaned: Cleaned, tables: Sequence[str], sink: TableSink, work: str) -> DataFrame:
    """Replace the sparse-row and duplicate tables of one input, named by ``tables``; returns the kept rows.

    The distinct cleaned rows feed several outputs.  They are written once under
    ``work``, with their places, which cuts their lineage and survives the loss of
    the executors that computed them.
    """
    versions = stage(cleaned.versions, f"{work}/versions")
    sink.overwrite(cleaned.sparse, tables[0])
    sink.overwrite(lost(versions), tables[1])
    return won(versions)


def write_click_rejects(
    raw_clicks: DataFrame, sink: TableSink, work: str, time_formats: Sequence[str] = (CLICK_TIME_FORMAT,)
) -> DataFrame:
    """Clean the click log, replace its two reject tables and return the clean clicks."""
    tables = [CLICK_NULL_TABLE, CLICK_DUPLICATE_TABLE]
    return write_rejects(clean_clicks(raw_clicks, time_formats), tables, sink, f"{work}/clicks")


def write_item_rejects(raw_items: DataFrame, sink: TableSink, work: str) -> DataFrame:
    """Clean the catalogue, replace its two reject tables and return the clean items."""
    tables = [ITEM_NULL_TABLE, ITEM_DUPLICATE_TABLE]
    return write_rejects(clean_items(raw_items), tables, sink, f"{work}/items")


def run_load(
    spark: SparkSession,
    click_path,
    item_path,
    contract_path: str | None,
    sink: TableSink,
    load_ts: dt.datetime | None = None,
    fmt: str = "parquet",
    hot_share: float = HOT_SHARE,
    read_options: dict[str, str] | None = None,
    time_formats: Sequence[str] = (CLICK_TIME_FORMAT,),
) -> DataFrame:
    """Run the whole load and return the final table as written.

    Writes, in order: ``clickstream_null_table``, ``error_table_duplicate_clickstream``,
    ``item_null_table``, ``error_table_duplicate_item`` (each replaced, even when
    empty), then ``final_table`` only if the null gate (all columns) and the
    duplicate gate (session_id, item_id) pass.  ``load_ts`` defaults to one reading
    of the clock.  Every write is an overwrite, so a rerun after a stop leaves the
    same five tables.  Intermediate tables go to a fresh folder under
    ``spark.checkpoint.dir``.  The files need only the business columns;
    ``read_options`` go to Spark's reader of ``fmt``, for example ``multiLine`` for
    CSV cells with line breaks.  An event time may have any of ``time_formats``.
    """
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc)
    raw_clicks = read_business_columns(spark, click_path, CLICK_LOG_SCHEMA, CLICK_COLUMNS, fmt, read_options)
    raw_items = read_business_columns(spark, item_path, ITEM_CATALOG_SCHEMA, ITEM_COLUMNS, fmt, read_options)
    contract = read_table_contract(spark, contract_path) if contract_path else FINAL_CONTRACT
    work = work_folder(spark, "load")

    click_winners = write_click_rejects(raw_clicks, sink, work, time_formats)
    item_winners = write_item_rejects(raw_items, sink, work)

    hot = hot_keys(click_winners, JOIN_KEY, hot_share)
    rows = final_rows(click_winners, item_winners, load_ts, contract, hot)
    staged = stage(rows, f"{work}/final")
    assert_gates(staged, FINAL_KEYS, table_name=FINAL_TABLE)
    sink.overwrite(conform_to_contract(staged, contract, enforce_not_null=True), FINAL_TABLE)
    return conform_to_contract(sink.read(spark, FINAL_TABLE, "event_d", event_days(staged)), contract, enforce_not_null=False)


def event_days(final: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first and last event date of final rows, leaving out undated rows; None without any."""
    undated = CLICK_DEFAULTS["event_timestamp"].date()
    first, last = final.filter(F.col("event_d") != F.lit(undated)).agg(F.min("event_d"), F.max("event_d")).first()
    return (first, last) if first else None
