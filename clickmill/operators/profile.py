"""Profiles of the raw inputs: how cells are missing, what fails to parse, how files and versions differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill.functions import is_missing, parse_click_time, utc_date
from clickmill.functions.cells import MISSING_WORDS


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, SQL nulls, exact ``''`` and exact ``'null'``/``'NULL'``, and their sum.

    One aggregate over the table, then one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        is_text = isinstance(df.schema[c].dataType, T.StringType)
        aggs.append(F.count_if(col.isNull()).alias(f"n_null_{i}"))
        aggs.append((F.count_if(col == F.lit("")) if is_text else F.lit(0).cast("bigint")).alias(f"n_blank_{i}"))
        words = [w for w in MISSING_WORDS if w]
        aggs.append((F.count_if(col.isin(words)) if is_text else F.lit(0).cast("bigint")).alias(f"n_null_word_{i}"))
    row = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_null_{i}").alias("n_null"),
            F.col(f"n_blank_{i}").alias("n_blank"),
            F.col(f"n_null_word_{i}").alias("n_null_word"),
        )
        for i, c in enumerate(columns)
    ]
    out = row.select("n_rows", F.explode(F.array(*items)).alias("s"))
    return out.select(
        "s.column_name",
        "n_rows",
        "s.n_null",
        "s.n_blank",
        "s.n_null_word",
        (F.col("s.n_null") + F.col("s.n_blank") + F.col("s.n_null_word")).alias("n_missing"),
    )


def unparsed_time_values(raw_clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null time texts that do not parse, with their rows and keyed rows."""
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    bad = raw_clicks.filter(F.col("event_timestamp").isNotNull() & parse_click_time("event_timestamp").isNull())
    return bad.groupBy("event_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(keyed).alias("n_keyed")
    )


def source_spellings(raw_clicks: DataFrame) -> DataFrame:
    """Each raw spelling of the traffic source with its lower-cased form and row count."""
    return (
        raw_clicks.filter(F.col("redirection_source").isNotNull())
        .groupBy(F.col("redirection_source").alias("raw_spelling"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lower("raw_spelling").alias("redirection_source"), "raw_spelling", "n_rows")
    )


def late_arrivals(raw_clicks: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, rows with a parsed time, rows a day or more late, and the worst delay."""
    ts = parse_click_time("event_timestamp")
    delay = F.unix_seconds("landed_at") - F.unix_seconds(ts)
    return (
        raw_clicks.select(utc_date("landed_at").alias("landed_d"), ts.alias("ts"), delay.alias("delay"))
        .groupBy("landed_d")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("ts").alias("n_timed"),
            F.count_if(F.col("delay") >= 86400).alias("n_late"),
            F.max(F.floor(F.col("delay") / 60)).cast("bigint").alias("max_delay_minutes"),
        )
    )


def file_quality(raw_clicks: DataFrame, sparse: Column, keys: Sequence[str]) -> DataFrame:
    """Per landed file: rows, keyless rows, sparse rows, keyed rows with unparseable time, landing span.

    ``sparse`` tells on the raw columns whether a row has too many missing cells.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    bad_time = F.col("event_timestamp").isNotNull() & parse_click_time("event_timestamp").isNull()
    return raw_clicks.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~keyed).alias("null_key"),
        F.count_if(keyed & sparse).alias("sparse"),
        F.count_if(keyed & bad_time).alias("bad_time"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def repeat_views(complete_clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys viewed two or more times among distinct complete rows, with first/last view and carts."""
    return (
        complete_clicks.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min("event_timestamp").alias("first_view"),
            F.max("event_timestamp").alias("last_view"),
            F.count_if(F.col("is_add_to_cart")).alias("carts"),
        )
        .filter(F.col("views") >= 2)
    )


def price_spread(complete_items: DataFrame) -> DataFrame:
    """Items whose complete versions carry two or more distinct prices (null and NaN ignored)."""
    price = F.when(~F.isnan("item_price"), F.col("item_price"))
    return (
        complete_items.groupBy("item_id")
        .agg(
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.count_distinct(price).alias("n_prices"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .filter(F.col("n_prices") >= 2)
    )


def vendor_name_conflicts(raw_items: DataFrame) -> DataFrame:
    """Vendor ids named in two or more exact ways, with the sorted names and the rows counted.

    Names are first made distinct per vendor with map-side combining, so a
    vendor with many rows sends only its distinct names to one task.
    """
    usable = raw_items.filter(F.col("vendor_id").isNotNull() & ~is_missing(raw_items, "vendor_name"))
    per_name = usable.groupBy("vendor_id", "vendor_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy("vendor_id")
        .agg(F.sort_array(F.collect_list("vendor_name")).alias("names"), F.sum("n").cast("bigint").alias("n_rows"))
        .filter(F.size("names") >= 2)
    )


def group_median(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group``; an even count gives the mean of the two middle values.

    Values are first counted per (group, value) with map-side combining; a
    running count over each group's distinct values, sorted with spilling,
    then finds the middle positions.  No group's values are held in memory
    at once.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = counts.select(
        group, value, F.sum("c").over(running).alias("upto"), F.sum("c").over(whole).alias("n")
    )
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    middle = ranked.groupBy(group).agg(
        F.min(F.when(F.col("upto") > lo, F.col(value))).alias("lo_value"),
        F.min(F.when(F.col("upto") > hi, F.col(value))).alias("hi_value"),
    )
    return middle.select(group, ((F.col("lo_value") + F.col("hi_value")) / 2).alias(name))
