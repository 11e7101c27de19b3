"""Data-quality reports over the raw inputs and the load's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import profile
from clickmill.operators.cleanse import (
    cast_columns,
    drop_null_keys,
    fill_defaults,
    lowercase_column,
    sparse_condition,
)
from clickmill.operators.dedup import null_safe_equal_on
from clickmill.operators.funnel import orphan_items
from clickmill.operators.history import daily_values, latest_version, version_history
from clickmill.operators.quality import duplicate_keys
from clickmill.operators.quality import null_gate_report as gate_report
from clickmill.plans import load
from clickmill.plans.sql_base import stage_sql
from clickmill.plans.steps import complete_clicks, complete_items
from clickmill.plans.tables import Inputs
from clickmill.schemas import (
    CLICK_COLUMNS,
    CLICK_DEFAULTS,
    CLICK_KEYS,
    CLICK_TYPES,
    FINAL_TABLE,
    ITEM_COLUMNS,
    ITEM_DEFAULTS,
    ITEM_KEYS,
    ITEM_WINNER_ORDER,
)
from clickmill.sources.sinks import ParquetSink, TableSink
from clickmill.sources.workspace import stage_parquet, work_folder

REASON_NULL_KEY = "null_key"
REASON_SPARSE = "sparse"
REASON_KEPT = "kept"
REASON_SUPERSEDED = "superseded"
QUARANTINE_TABLE = "click_quarantine"


def null_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null-gate counts per column of the raw click log and of the final table."""
    inputs = Inputs(spark, folder)
    raw = gate_report(inputs.raw_clicks.select(*CLICK_COLUMNS), "click_log")
    final = gate_report(inputs.final(with_load_time=True), FINAL_TABLE)
    return raw.unionByName(final)


def duplicate_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of keyed raw clicks occurring in two or more rows, with rows and distinct rows."""
    inputs = Inputs(spark, folder)
    keyed = drop_null_keys(inputs.raw_clicks.select(*CLICK_COLUMNS), CLICK_KEYS)
    return duplicate_keys(keyed, CLICK_KEYS)


def reject_reasons(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Label raw click rows ``null_key``, ``sparse``, ``kept`` or ``superseded``.

    A keyed, non-sparse row is kept when its cleaned form equals its key's
    winner.  That test is a left join on all nine cleaned columns against the
    winners (one row each), partitioned by whole rows rather than by the key.
    """
    raw_cols = raw.columns
    side = raw.select(*[F.col(c).alias(f"__raw_{c}") for c in raw_cols], *CLICK_COLUMNS)
    parsed = cast_columns(side, CLICK_TYPES)
    flagged = parsed.withColumn("__sparse", sparse_condition(parsed, CLICK_COLUMNS))
    keyed = F.col(CLICK_KEYS[0]).isNotNull() & F.col(CLICK_KEYS[1]).isNotNull()
    restore = [F.col(f"__raw_{c}").alias(c) for c in raw_cols]

    dropped = flagged.filter(~keyed | F.col("__sparse")).select(
        *restore, F.when(~keyed, F.lit(REASON_NULL_KEY)).otherwise(F.lit(REASON_SPARSE)).alias("reason")
    )
    candidates = lowercase_column(
        fill_defaults(flagged.filter(keyed & ~F.col("__sparse")), CLICK_DEFAULTS), "redirection_source"
    )
    marked = winners.withColumn("__winner", F.lit(True))
    joined = candidates.join(marked, null_safe_equal_on(candidates, marked, CLICK_COLUMNS), "left")
    labelled = joined.select(
        *restore,
        F.when(marked["__winner"], F.lit(REASON_KEPT)).otherwise(F.lit(REASON_SUPERSEDED)).alias("reason"),
    )
    return dropped.unionByName(labelled)


def reject_reason_log(spark: SparkSession, folder: str, sink: TableSink | None = None) -> DataFrame:
    """Every raw click row, copies included, with its fate in the load.

    Rows that the load does not keep also replace the table ``click_quarantine``.
    """
    inputs = Inputs(spark, folder)
    labelled = stage_parquet(reject_reasons(inputs.raw_clicks, inputs.clicks.kept), "reject-reasons")
    sink = sink or ParquetSink(work_folder(spark, "quarantine"))
    sink.overwrite(labelled.filter(F.col("reason") != REASON_KEPT), QUARANTINE_TABLE)
    return labelled


def orphan_item_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Item ids of clean clicks missing from the clean catalogue, with their traffic."""
    inputs = Inputs(spark, folder)
    return orphan_items(inputs.clicks.kept, inputs.items.kept)


def raw_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw click column is missing: SQL nulls, empty strings and null-words."""
    return profile.missing_profile(Inputs(spark, folder).raw_clicks, CLICK_COLUMNS)


def unparsed_time_values(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time texts that do not parse, with their row and keyed-row counts."""
    return profile.unparsed_time_values(Inputs(spark, folder).raw_clicks, CLICK_KEYS)


def repeat_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Session-item keys with two or more distinct complete rows, before deduplication."""
    return profile.repeat_views(complete_clicks(spark, folder), CLICK_KEYS)


def catalog_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose complete catalogue versions disagree on price."""
    return profile.price_spread(complete_items(spark, folder))


def vendor_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids the catalogue names in more than one exact way."""
    return profile.vendor_name_conflicts(Inputs(spark, folder).raw_items)


def source_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic-source spellings and the lower-cased source each collapses into."""
    return profile.source_spellings(Inputs(spark, folder).raw_clicks)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows, timed rows, rows a day or more late, and the worst delay."""
    return profile.late_arrivals(Inputs(spark, folder).raw_clicks)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed click file: rows, keyless, sparse and unparseable-time rows, landing span."""
    clicks = Inputs(spark, folder).raw_clicks
    return profile.file_quality(clicks, load.raw_sparse_condition(clicks), CLICK_KEYS)


def _usable_items(inputs: Inputs) -> DataFrame:
    """Keyed, non-sparse catalogue rows with defaults, keeping ``landed_at``."""
    keyed = drop_null_keys(inputs.raw_items.select(*ITEM_COLUMNS, "landed_at"), ITEM_KEYS)
    flagged = keyed.withColumn("__sparse", sparse_condition(keyed, ITEM_COLUMNS))
    dense = flagged.filter(~F.col("__sparse")).drop("__sparse")
    return fill_defaults(dense, ITEM_DEFAULTS, nan_as_null=["item_price"])


def item_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently landed usable version of each item."""
    return latest_version(_usable_items(Inputs(spark, folder)), ITEM_KEYS, ITEM_WINNER_ORDER)


def item_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price and attribute history of each item as validity intervals."""
    return version_history(_usable_items(Inputs(spark, folder)), "item_id", ITEM_COLUMNS, ITEM_WINNER_ORDER)


def item_price_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The price in force at the end of each day, per item, for joining clicks to the price of their day."""
    last_day = Inputs(spark, folder).load_time.date()
    return daily_values(item_version_history(spark, folder), "item_id", "item_price", last_day, "price_d")


def catalog_price_outliers(spark: SparkSession, folder: str, k: float = 5.0) -> DataFrame:
    """Clean items whose price is more than ``k`` median absolute deviations from the department median."""
    items = Inputs(spark, folder).items.kept.filter(F.col("item_price") >= 0)
    med = profile.group_median(items, "department_name", "item_price", "med")
    with_med = items.join(med, "department_name").withColumn("dev", F.abs(F.col("item_price") - F.col("med")))
    mad = profile.group_median(with_med, "department_name", "dev", "mad")
    scored = with_med.join(mad, "department_name")
    return scored.filter(
        (F.col("mad") > 0) & (F.abs(F.col("item_price") - F.col("med")) > F.lit(k) * F.col("mad"))
    ).select("item_id", "department_name", "item_price", "med", "mad")


def load_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering and leaving each stage of one load: the audit row a load keeps beside its tables.

    One row per (table_name, step, stage).  The raw, keyed and sparse counts of
    each input come from a single aggregate over it; the later stages are one
    count each over the lazily built frames, which share their shuffles.
    """
    inputs = Inputs(spark, folder)
    raw_c = inputs.raw_clicks
    keyed_c = F.col("session_id").isNotNull() & F.col("item_id").isNotNull()
    first_c = raw_c.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keyed_c).alias("keyed"),
        F.count_if(keyed_c & load.raw_sparse_condition(raw_c)).alias("sparse"),
    )
    raw_i = inputs.raw_items
    keyed_i = F.col("item_id").isNotNull()
    first_i = raw_i.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keyed_i).alias("keyed"),
        F.count_if(keyed_i & sparse_condition(raw_i.select(*ITEM_COLUMNS), ITEM_COLUMNS)).alias("sparse"),
    )

    def counted(df: DataFrame, table: str, step: int, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit(step).alias("step"), F.lit(stage).alias("stage"), "n_rows"
        )

    def stacked(row: DataFrame, table: str) -> DataFrame:
        parts = [
            F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(name).alias("n_rows"))
            for i, name in enumerate(["raw", "keyed", "sparse"])
        ]
        return row.select(F.lit(table).alias("table_name"), F.explode(F.array(*parts)).alias("s")).select(
            "table_name", "s.step", "s.stage", "s.n_rows"
        )

    final = inputs.final()
    parts = [
        stacked(first_c, "click_log"),
        counted(complete_clicks(spark, folder), "click_log", 4, "complete"),
        counted(inputs.clicks.duplicates, "click_log", 5, "superseded"),
        counted(inputs.clicks.kept, "click_log", 6, "clean"),
        stacked(first_i, "item_catalog"),
        counted(complete_items(spark, folder), "item_catalog", 4, "complete"),
        counted(inputs.items.duplicates, "item_catalog", 5, "conflicting"),
        counted(inputs.items.kept, "item_catalog", 6, "clean"),
        counted(final, "final_table", 7, "final"),
        counted(
            inputs.clicks.kept.join(inputs.items.kept.select("item_id"), "item_id", "left_anti"),
            "final_table", 8, "unmatched_item",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("step", F.col("step").cast("int"))


# Reference SQL (DuckDB) of the reports above.
_TEXT_BAD = "({c} IS NULL OR {c} = '' OR contains({c}, 'null') OR contains({c}, 'NULL'))"
_CLICK_TEXT = ["event_timestamp", "device_type", "session_id", "visitor_id", "item_id", "redirection_source"]
_FINAL_TEXT = [
    "item_id", "user_device_type", "session_id", "visitor_id", "redirection_source",
    "product_type", "department_name", "vendor_name",
]


def _gate_rows(table: str, source: str, columns: list[str], text: list[str]) -> str:
    parts = []
    for c in columns:
        bad = _TEXT_BAD.format(c=c) if c in text else f"{c} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {bad}) AS n_bad, "
            f"count(*) AS n_rows FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_GATE_REPORT_SQL = stage_sql(
    _gate_rows("click_log", "click_log", CLICK_COLUMNS, _CLICK_TEXT)
    + "\nUNION ALL\n"
    + _gate_rows(
        "final_table",
        "final_table",
        [
            "item_id", "event_id", "event_timestamp", "user_device_type", "session_id", "visitor_id",
            "redirection_source", "is_add_to_cart", "is_order_placed", "item_price", "product_type",
            "department_name", "vendor_id", "vendor_name", "event_d", "record_load_ts",
        ],
        _FINAL_TEXT,
    )
)
DUPLICATE_GATE_REPORT_SQL = """
WITH k AS (SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source,
                  is_add_to_cart, is_order_placed
           FROM click_log WHERE session_id IS NOT NULL AND item_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM k)
SELECT session_id, item_id, n_rows, n_distinct FROM
  (SELECT session_id, item_id, count(*) AS n_rows FROM k GROUP BY ALL) a
  JOIN (SELECT session_id, item_id, count(*) AS n_distinct FROM d GROUP BY ALL) b USING (session_id, item_id)
WHERE n_rows > 1
"""
REJECT_REASON_LOG_SQL = stage_sql(r"""
, raw AS (
  SELECT c.*,
    TRY_CAST(c.id AS INTEGER) AS p_id,
    CASE WHEN regexp_full_match(c.event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(c.event_timestamp, '%m/%d/%Y %H:%M') END AS p_ts
  FROM click_log c
), scored AS (
  SELECT *,
    (CASE WHEN p_id IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_ts IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN device_type IS NULL OR device_type IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN session_id IS NULL OR session_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN visitor_id IS NULL OR visitor_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN item_id IS NULL OR item_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN redirection_source IS NULL OR redirection_source IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN is_add_to_cart IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN is_order_placed IS NULL THEN 1 ELSE 0 END) AS n_missing
  FROM raw
)
SELECT s.id, s.event_timestamp, s.device_type, s.session_id, s.visitor_id, s.item_id, s.redirection_source,
       s.is_add_to_cart, s.is_order_placed, s.source_file, s.landed_at,
  CASE WHEN s.session_id IS NULL OR s.item_id IS NULL THEN 'null_key'
       WHEN s.n_missing >= 6 THEN 'sparse'
       WHEN EXISTS (SELECT 1 FROM clean_clicks w WHERE w.session_id = s.session_id AND w.item_id = s.item_id
                    AND w.id = coalesce(s.p_id, -1)
                    AND w.event_timestamp = coalesce(s.p_ts, TIMESTAMP '1999-01-01 00:00:00')
                    AND w.device_type = coalesce(s.device_type, 'unknown')
                    AND w.visitor_id IS NOT DISTINCT FROM s.visitor_id
                    AND w.redirection_source = lower(coalesce(s.redirection_source, 'unknown'))
                    AND w.is_add_to_cart = coalesce(s.is_add_to_cart, false)
                    AND w.is_order_placed = coalesce(s.is_order_placed, false)) THEN 'kept'
       ELSE 'superseded' END AS reason
FROM scored s
""".replace("\n, raw AS", ", raw AS", 1))
ORPHAN_ITEM_CLICKS_SQL = stage_sql("""
SELECT item_id, count(*) AS clicks, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE is_order_placed) AS orders
FROM clean_clicks WHERE item_id NOT IN (SELECT item_id FROM clean_items) GROUP BY item_id
""")
RAW_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (
        f"count(*) FILTER (WHERE {c} = '') AS n_blank, count(*) FILTER (WHERE {c} IN ('null', 'NULL')) AS n_null_word, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('', 'null', 'NULL')) AS n_missing "
        if c in _CLICK_TEXT
        else f"0 AS n_blank, 0 AS n_null_word, count(*) FILTER (WHERE {c} IS NULL) AS n_missing "
    )
    + "FROM click_log"
    for c in CLICK_COLUMNS
)
UNPARSED_TIME_VALUES_SQL = stage_sql("""
SELECT c.event_timestamp, count(*) AS n_rows,
       count(*) FILTER (WHERE c.session_id IS NOT NULL AND c.item_id IS NOT NULL) AS n_keyed
FROM click_log c
WHERE c.event_timestamp IS NOT NULL
  AND NOT (regexp_full_match(c.event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
           AND try_strptime(c.event_timestamp, '%m/%d/%Y %H:%M') IS NOT NULL)
GROUP BY c.event_timestamp
""")
REPEAT_VIEW_COUNTS_SQL = stage_sql("""
SELECT session_id, item_id, count(*) AS views, min(event_timestamp) AS first_view,
       max(event_timestamp) AS last_view, count(*) FILTER (WHERE is_add_to_cart) AS carts
FROM complete_clicks GROUP BY session_id, item_id HAVING count(*) >= 2
""")
CATALOG_PRICE_SPREAD_SQL = stage_sql("""
SELECT item_id, min(p) AS min_price, max(p) AS max_price, count(DISTINCT p) AS n_prices, count(*) AS n_versions
FROM (SELECT item_id, CASE WHEN NOT isnan(item_price) THEN item_price END AS p FROM complete_items)
GROUP BY item_id HAVING count(DISTINCT p) >= 2
""")
VENDOR_NAME_CONFLICTS_SQL = """
SELECT vendor_id, list_sort(list_distinct(list(vendor_name))) AS names, count(*) AS n_rows
FROM item_catalog
WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL AND vendor_name NOT IN ('', 'null', 'NULL')
GROUP BY vendor_id HAVING count(DISTINCT vendor_name) >= 2
"""
SOURCE_SPELLINGS_SQL = """
SELECT lower(redirection_source) AS redirection_source, redirection_source AS raw_spelling, count(*) AS n_rows
FROM click_log WHERE redirection_source IS NOT NULL GROUP BY redirection_source
"""
LATE_ARRIVAL_REPORT_SQL = r"""
WITH t AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_d, timezone('UTC', landed_at) AS landed,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M') END AS ts
  FROM click_log)
SELECT landed_d, count(*) AS n_rows, count(ts) AS n_timed,
       count(*) FILTER (WHERE landed >= ts + INTERVAL 24 HOUR) AS n_late,
       CAST(max(floor(epoch(landed - ts) / 60)) AS BIGINT) AS max_delay_minutes
FROM t GROUP BY landed_d
"""
FILE_QUALITY_REPORT_SQL = stage_sql(r"""
, raw AS (
  SELECT c.*, TRY_CAST(c.id AS INTEGER) AS p_id,
    CASE WHEN regexp_full_match(c.event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(c.event_timestamp, '%m/%d/%Y %H:%M') END AS p_ts
  FROM click_log c
), scored AS (
  SELECT *, session_id IS NOT NULL AND item_id IS NOT NULL AS keyed,
    (CASE WHEN p_id IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_ts IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN device_type IS NULL OR device_type IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN session_id IS NULL OR session_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN visitor_id IS NULL OR visitor_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN item_id IS NULL OR item_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN redirection_source IS NULL OR redirection_source IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN is_add_to_cart IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN is_order_placed IS NULL THEN 1 ELSE 0 END) AS n_missing
  FROM raw
)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE NOT keyed) AS null_key,
       count(*) FILTER (WHERE keyed AND n_missing >= 6) AS sparse,
       count(*) FILTER (WHERE keyed AND event_timestamp IS NOT NULL AND p_ts IS NULL) AS bad_time,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM scored GROUP BY source_file
""")
_USABLE_ITEMS = """
, usable AS (
  SELECT item_id,
         CASE WHEN item_price IS NULL OR isnan(item_price) THEN -1.0 ELSE item_price END AS item_price,
         coalesce(product_type, 'unknown') AS product_type, coalesce(department_name, 'unknown') AS department_name,
         coalesce(vendor_id, -1) AS vendor_id, coalesce(vendor_name, 'unknown') AS vendor_name, landed_at
  FROM (SELECT *,
    (CASE WHEN item_price IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN item_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN product_type IS NULL OR product_type IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN department_name IS NULL OR department_name IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN vendor_id IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN vendor_name IS NULL OR vendor_name IN ('', 'null', 'NULL') THEN 1 ELSE 0 END) AS n_missing
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE n_missing < 4
)"""
ITEM_LATEST_VERSION_SQL = stage_sql(_USABLE_ITEMS + """
SELECT * FROM usable
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY landed_at DESC, item_price DESC, product_type DESC,
  department_name DESC, vendor_id DESC, vendor_name DESC) = 1
""")
ITEM_VERSION_HISTORY_SQL = stage_sql(_USABLE_ITEMS + """
, ordered AS (
  SELECT *, lag(item_price) OVER w AS p0, lag(product_type) OVER w AS t0, lag(department_name) OVER w AS d0,
         lag(vendor_id) OVER w AS v0, lag(vendor_name) OVER w AS n0, row_number() OVER w AS rn
  FROM usable
  WINDOW w AS (PARTITION BY item_id ORDER BY landed_at, item_price, product_type, department_name, vendor_id, vendor_name)
), starts AS (
  SELECT item_id, item_price, product_type, department_name, vendor_id, vendor_name, landed_at AS valid_from
  FROM ordered
  WHERE rn = 1 OR item_price IS DISTINCT FROM p0 OR product_type IS DISTINCT FROM t0
     OR department_name IS DISTINCT FROM d0 OR vendor_id IS DISTINCT FROM v0 OR vendor_name IS DISTINCT FROM n0
)
SELECT *, lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from, item_price, product_type,
         department_name, vendor_id, vendor_name) AS valid_to,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from, item_price, product_type,
         department_name, vendor_id, vendor_name) IS NULL AS is_current
FROM starts
""")
ITEM_PRICE_HISTORY_DAILY_SQL = f"""
WITH v AS ({ITEM_VERSION_HISTORY_SQL}),
last_day AS (SELECT max(landed_at)::DATE AS d
             FROM (SELECT landed_at FROM click_log UNION ALL SELECT landed_at FROM item_catalog)),
days AS (SELECT unnest(generate_series((SELECT min(valid_from)::DATE FROM v), (SELECT d FROM last_day),
                                       INTERVAL 1 DAY))::DATE AS price_d)
SELECT item_id, price_d, item_price
FROM v JOIN days ON valid_from < price_d + 1 AND (valid_to IS NULL OR valid_to >= price_d + 1)
"""
CATALOG_PRICE_OUTLIERS_SQL = stage_sql("""
, priced AS (SELECT * FROM clean_items WHERE item_price >= 0),
m AS (SELECT department_name, median(item_price) AS med FROM priced GROUP BY 1),
d AS (SELECT p.*, m.med FROM priced p JOIN m USING (department_name)),
a AS (SELECT department_name, median(abs(item_price - med)) AS mad FROM d GROUP BY 1)
SELECT item_id, department_name, item_price, med, mad FROM d JOIN a USING (department_name)
WHERE mad > 0 AND abs(item_price - med) > 5 * mad
""")
LOAD_STAGE_COUNTS_SQL = stage_sql("""
SELECT 'click_log' AS table_name, 1 AS step, 'raw' AS stage, (SELECT count(*) FROM click_log) AS n_rows
UNION ALL SELECT 'click_log', 2, 'keyed', (SELECT count(*) FROM keyed_clicks)
UNION ALL SELECT 'click_log', 3, 'sparse', (SELECT count(*) FROM sparse_clicks)
UNION ALL SELECT 'click_log', 4, 'complete', (SELECT count(*) FROM complete_clicks)
UNION ALL SELECT 'click_log', 5, 'superseded', (SELECT count(*) FROM superseded_clicks)
UNION ALL SELECT 'click_log', 6, 'clean', (SELECT count(*) FROM clean_clicks)
UNION ALL SELECT 'item_catalog', 1, 'raw', (SELECT count(*) FROM item_catalog)
UNION ALL SELECT 'item_catalog', 2, 'keyed', (SELECT count(*) FROM keyed_items)
UNION ALL SELECT 'item_catalog', 3, 'sparse', (SELECT count(*) FROM sparse_items)
UNION ALL SELECT 'item_catalog', 4, 'complete', (SELECT count(*) FROM complete_items)
UNION ALL SELECT 'item_catalog', 5, 'conflicting', (SELECT count(*) FROM conflicting_items)
UNION ALL SELECT 'item_catalog', 6, 'clean', (SELECT count(*) FROM clean_items)
UNION ALL SELECT 'final_table', 7, 'final', (SELECT count(*) FROM final_rows)
UNION ALL SELECT 'final_table', 8, 'unmatched_item',
  (SELECT count(*) FROM clean_clicks WHERE item_id NOT IN (SELECT item_id FROM clean_items))
""")
