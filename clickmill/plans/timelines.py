"""Reports that follow items, sessions and visitors through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import timestamp_literal, utc_date
from clickmill.operators.cleanse import split_sparse
from clickmill.operators.distinct_counts import daily_sketches, distinct_over_days
from clickmill.operators.enrich import fill_unmatched
from clickmill.operators.ranks import with_rows_below
from clickmill.operators.timelines import join_as_of, peak_open
from clickmill.plans import load
from clickmill.plans.reports import ITEM_VERSION_HISTORY_SQL, item_version_history
from clickmill.plans.sql_base import stage_sql
from clickmill.plans.tables import Inputs
from clickmill.schemas import CLICK_COLUMNS, CLICK_DEFAULTS, ITEM_COLUMNS, JOIN_KEY
from clickmill.sources.workspace import stage_parquet


def clicks_with_item_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean click with its item's price and attributes as they were when the click happened.

    A version that another one replaced at the instant it landed was never in
    force.  Clicks on unknown items, undated clicks and clicks older than the
    item's first version get the item defaults.
    """
    clicks = stage_parquet(Inputs(spark, folder).clicks.kept, "clean-clicks")
    versions = item_version_history(spark, folder).filter("valid_to IS NULL OR valid_to > valid_from")
    values = [column for column in ITEM_COLUMNS if column != JOIN_KEY]
    return fill_unmatched(join_as_of(clicks, versions, JOIN_KEY, "event_timestamp", "valid_from", values))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The most sessions open at the same time, per device and hour.

    A session is open on a device from its first to its last event there.
    """
    rows, _ = split_sparse(load.keyed_clicks(Inputs(spark, folder).raw_clicks), CLICK_COLUMNS)
    device = F.coalesce("device_type", F.lit(CLICK_DEFAULTS["device_type"])).alias("device_type")
    sessions = rows.filter("event_timestamp IS NOT NULL").groupBy("session_id", device).agg(
        F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"))
    return peak_open(sessions, "device_type", "start", "end").withColumnRenamed("peak", "peak_sessions")


def visitor_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """One mergeable summary of the visitors of each department and day."""
    inputs = Inputs(spark, folder)
    rows = load.joined_rows(inputs.clicks.kept, inputs.items.kept).filter(
        F.col("event_timestamp") != timestamp_literal(CLICK_DEFAULTS["event_timestamp"]))
    dated = rows.select("department_name", utc_date("event_timestamp").alias("event_d"), "visitor_id")
    return daily_sketches(dated, "department_name", "event_d", "visitor_id")


def rolling_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """About how many visitors each department had in the 7 and 30 days up to each day.

    The daily summaries are written once; both spans are answered from them.
    """
    summaries = stage_parquet(visitor_sketches(spark, folder), "visitor-sketches")
    return distinct_over_days(
        summaries, "department_name", "event_d", {"visitors_7d_est": 7, "visitors_30d_est": 30})


def orders_by_touch_source(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value per traffic source: of the visitor's first touch, and of the order itself.

    A visitor without an id or a dated click counts by the order's own source.
    """
    inputs = Inputs(spark, folder)
    rows = stage_parquet(load.joined_rows(inputs.clicks.kept, inputs.items.kept), "joined-rows")
    undated = timestamp_literal(CLICK_DEFAULTS["event_timestamp"])
    touch = F.struct("event_timestamp", "id", "session_id", "item_id")
    firsts = rows.filter(F.col("visitor_id").isNotNull() & (F.col("event_timestamp") != undated)).groupBy("visitor_id").agg(
        F.min_by("redirection_source", touch).alias("first_source"))
    orders = rows.filter("is_order_placed").join(firsts, "visitor_id", "left")
    value = F.when(F.col("item_price") >= 0, F.col("item_price")).otherwise(0.0)
    credits = F.explode(F.array(
        F.struct(F.coalesce("first_source", "redirection_source").alias("source"), F.lit(True).alias("first")),
        F.struct(F.col("redirection_source").alias("source"), F.lit(False).alias("first")))).alias("credit")
    credited = orders.select(credits, value.alias("value"))
    first = F.col("credit.first")
    return credited.groupBy(F.col("credit.source").alias("redirection_source")).agg(
        F.count_if(first).alias("first_touch_orders"), F.count_if(~first).alias("last_touch_orders"),
        F.sum(F.when(first, F.col("value")).otherwise(0.0)).alias("first_touch_value"),
        F.sum(F.when(~first, F.col("value")).otherwise(0.0)).alias("last_touch_value"))


def visitor_value_segments(spark: SparkSession, folder: str, scores: int = 5) -> DataFrame:
    """Buying visitors scored from 1 to ``scores`` by how recently, how often and for how much they ordered.

    A score is the visitor's place among all buyers in equal steps; equal values have equal scores.
    """
    inputs = Inputs(spark, folder)
    orders = load.joined_rows(inputs.clicks.kept, inputs.items.kept).filter("is_order_placed AND visitor_id IS NOT NULL")
    value = F.sum(F.when(F.col("item_price") >= 0, F.col("item_price")).otherwise(0.0))
    buyers = stage_parquet(orders.groupBy("visitor_id").agg(
        F.max("event_timestamp").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.round(value, 2).alias("order_value"),
    ).withColumn("last_micros", F.unix_micros("last_order")), "buyers")
    total = buyers.count()
    scored = buyers
    for column, score in (("last_micros", "recency_score"), ("orders", "frequency_score"), ("order_value", "value_score")):
        scored = with_rows_below(scored, column, score).withColumn(
            score, (F.floor(F.col(score) * scores / F.lit(total)) + 1).cast("int"))
    return scored.select("visitor_id", "last_order", "orders", "order_value", "recency_score", "frequency_score", "value_score")


# Reference SQL (DuckDB): the plain range joins that the jobs above avoid.
CLICKS_WITH_ITEM_AT_EVENT_TIME_SQL = stage_sql(f"""
, versions AS ({ITEM_VERSION_HISTORY_SQL})
SELECT c.*, coalesce(v.item_price, -1.0) AS item_price, coalesce(v.product_type, 'unknown') AS product_type,
       coalesce(v.department_name, 'unknown') AS department_name, coalesce(v.vendor_id, -1) AS vendor_id,
       coalesce(v.vendor_name, 'unknown') AS vendor_name
FROM clean_clicks c LEFT JOIN versions v ON c.item_id = v.item_id
  AND timezone('UTC', v.valid_from) <= c.event_timestamp
  AND (v.valid_to IS NULL OR timezone('UTC', v.valid_to) > c.event_timestamp)
""")
PEAK_CONCURRENT_SESSIONS_SQL = stage_sql("""
, sessions AS (
  SELECT session_id, coalesce(device_type, 'unknown') AS device_type, min(event_timestamp) AS s, max(event_timestamp) AS e
  FROM complete_clicks WHERE event_timestamp IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour_start FROM sessions
), instants AS (
  SELECT DISTINCT device_type, hour_start, greatest(s, hour_start) AS at FROM hours
), counted AS (
  SELECT i.device_type, i.hour_start, i.at, count(*) AS n
  FROM instants i JOIN hours h ON h.device_type = i.device_type AND h.hour_start = i.hour_start AND i.at BETWEEN h.s AND h.e
  GROUP BY ALL
)
SELECT device_type, hour_start, max(n) AS peak_sessions FROM counted GROUP BY ALL
""")
ORDERS_BY_TOUCH_SOURCE_SQL = stage_sql("""
, firsts AS (
  SELECT visitor_id, redirection_source AS first_source FROM joined_filled
  WHERE visitor_id IS NOT NULL AND event_timestamp <> TIMESTAMP '1999-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY event_timestamp, id, session_id, item_id) = 1
), orders AS (
  SELECT redirection_source AS last_source, coalesce(first_source, redirection_source) AS first_source,
         CASE WHEN item_price >= 0 THEN item_price ELSE 0 END AS value
  FROM joined_filled LEFT JOIN firsts USING (visitor_id) WHERE is_order_placed
)
SELECT redirection_source, sum(f)::BIGINT AS first_touch_orders, sum(l)::BIGINT AS last_touch_orders,
       sum(f * value) AS first_touch_value, sum(l * value) AS last_touch_value
FROM (SELECT first_source AS redirection_source, 1 AS f, 0 AS l, value FROM orders
      UNION ALL SELECT last_source, 0, 1, value FROM orders) GROUP BY 1
""")
VISITOR_VALUE_SEGMENTS_SQL = stage_sql("""
, buyers AS (
  SELECT visitor_id, max(event_timestamp) AS last_order, count(*) AS orders,
         round(sum(CASE WHEN item_price >= 0 THEN item_price ELSE 0 END), 2) AS order_value
  FROM joined_filled WHERE is_order_placed AND visitor_id IS NOT NULL GROUP BY visitor_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_value) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers
""")
