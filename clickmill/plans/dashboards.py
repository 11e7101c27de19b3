"""Traffic, conversion and retention reports over the final table's rows.

Each job reads the inputs, builds the final rows (without the load time) and
aggregates them; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import approx, funnel
from clickmill.operators.sequence import item_transitions
from clickmill.plans.steps import complete_clicks
from clickmill.plans.sql_base import stage_sql
from clickmill.plans.tables import Inputs

# Seed of the repeatable final-table sample.
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01


def _final(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).final()


def daily_click_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: events, sessions, visitors, carts, orders and order value."""
    return funnel.daily_summary(_final(spark, folder))


def department_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, distinct items and order value per department and day."""
    return funnel.department_daily_orders(_final(spark, folder))


def vendor_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, orders and conversion rates per vendor."""
    return funnel.vendor_funnel(_final(spark, folder))


def source_device_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Session-level funnel per traffic source and device."""
    return funnel.source_device_funnel(_final(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per session with its furthest funnel stage."""
    return funnel.session_summary(_final(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cart sessions that never ordered, with their carted value."""
    return funnel.cart_abandonment(_final(spark, folder))


def top_items_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The five most ordered items in each department."""
    return funnel.top_items_per_department(_final(spark, folder), 5)


def funnel_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts and orders for every combination of department, device and source."""
    return funnel.funnel_cube(_final(spark, folder))


def visitor_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: first and last seen, sessions, views and orders."""
    return funnel.visitor_summary(_final(spark, folder))


def hourly_traffic_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Share of traffic by device for each UTC hour of the day."""
    return funnel.hourly_device_share(_final(spark, folder))


def rolling_7day_department_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per department per day with a trailing seven-day total."""
    return funnel.rolling_department_orders(_final(spark, folder), 7)


def weekly_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohort retention of visitors by first-visit week."""
    return funnel.weekly_retention(_final(spark, folder))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors per day, with exact event counts."""
    return approx.approx_daily_visitors(_final(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per department of the clean catalogue."""
    return approx.approx_price_quantiles(Inputs(spark, folder).items.kept)


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with at least one percent of all final rows, with their counts."""
    return approx.heavy_hitters(_final(spark, folder), "item_id", 0.01)


def stratified_final_sample(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable one percent sample of final rows; each department keeps about one percent."""
    return approx.bernoulli_sample(_final(spark, folder), SAMPLE_FRACTION, seed, ["session_id", "item_id"])


def _timed_complete_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return complete_clicks(spark, folder).filter(F.col("event_timestamp").isNotNull())


def session_item_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered items each session viewed, repeats included.

    Sorting the collected (time, id, item) structs per session gives the order
    without a window over the whole session.
    """
    clicks = _timed_complete_clicks(spark, folder)
    steps = F.struct("event_timestamp", "id", "item_id")
    return clicks.groupBy("session_id").agg(
        F.transform(F.sort_array(F.collect_list(steps)), lambda s: s["item_id"]).alias("path"),
        F.count(F.lit(1)).alias("views"),
    )


def next_item_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often viewers move from one item to a different next item within a session."""
    return item_transitions(_timed_complete_clicks(spark, folder))


# Reference SQL (DuckDB) of the reports above.
DAILY_CLICK_SUMMARY_SQL = stage_sql("""
SELECT event_d, count(*) AS events, count(DISTINCT session_id) AS sessions, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE is_add_to_cart) AS carts, count(*) FILTER (WHERE is_order_placed) AS orders,
       coalesce(sum(item_price) FILTER (WHERE is_order_placed AND item_price >= 0), 0.0) AS order_value
FROM final_rows GROUP BY event_d
""")
DEPARTMENT_DAILY_ORDERS_SQL = stage_sql("""
SELECT event_d, department_name, count(*) AS orders, count(DISTINCT item_id) AS items,
       coalesce(sum(item_price) FILTER (WHERE item_price >= 0), 0.0) AS order_value
FROM final_rows WHERE is_order_placed GROUP BY event_d, department_name
""")
VENDOR_FUNNEL_SQL = stage_sql("""
SELECT vendor_id, min(vendor_name) AS vendor_name, count(*) AS views,
       count(*) FILTER (WHERE is_add_to_cart) AS carts, count(*) FILTER (WHERE is_order_placed) AS orders,
       count(*) FILTER (WHERE is_add_to_cart) / count(*) AS cart_rate,
       count(*) FILTER (WHERE is_order_placed) / count(*) AS order_rate
FROM final_rows GROUP BY vendor_id
""")
SOURCE_DEVICE_FUNNEL_SQL = stage_sql("""
SELECT redirection_source, user_device_type, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE is_add_to_cart) AS cart_sessions,
       count(DISTINCT session_id) FILTER (WHERE is_order_placed) AS order_sessions
FROM final_rows GROUP BY redirection_source, user_device_type
""")
SESSION_FUNNEL_SQL = stage_sql("""
SELECT session_id, min(visitor_id) AS visitor_id, count(*) AS items,
       count(*) FILTER (WHERE is_add_to_cart) AS carted, count(*) FILTER (WHERE is_order_placed) AS ordered,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       CASE WHEN count(*) FILTER (WHERE is_order_placed) > 0 THEN 'ordered'
            WHEN count(*) FILTER (WHERE is_add_to_cart) > 0 THEN 'carted' ELSE 'viewed' END AS stage
FROM final_rows GROUP BY session_id
""")
CART_ABANDONMENT_SQL = stage_sql("""
, s AS (
  SELECT session_id, min(event_d) AS event_d, bool_or(is_add_to_cart) AS carted, bool_or(is_order_placed) AS ordered,
         coalesce(sum(item_price) FILTER (WHERE is_add_to_cart AND item_price >= 0), 0.0) AS cart_value
  FROM final_rows GROUP BY session_id)
SELECT event_d, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT ordered) AS abandoned,
       coalesce(sum(cart_value) FILTER (WHERE NOT ordered), 0.0) AS abandoned_value,
       count(*) FILTER (WHERE NOT ordered) / count(*) AS rate
FROM s WHERE carted GROUP BY event_d
""")
TOP_ITEMS_PER_DEPARTMENT_SQL = stage_sql("""
, o AS (SELECT department_name, item_id, count(*) AS orders FROM final_rows WHERE is_order_placed GROUP BY ALL)
SELECT department_name, CAST(rank AS INTEGER) AS rank, item_id, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY orders DESC, item_id ASC) AS rank FROM o)
WHERE rank <= 5
""")
FUNNEL_CUBE_SQL = stage_sql("""
SELECT department_name, user_device_type, redirection_source,
       CAST(grouping(department_name, user_device_type, redirection_source) AS INTEGER) AS level,
       count(*) AS views, count(*) FILTER (WHERE is_add_to_cart) AS carts,
       count(*) FILTER (WHERE is_order_placed) AS orders
FROM final_rows GROUP BY CUBE (department_name, user_device_type, redirection_source)
""")
VISITOR_FIRST_LAST_SEEN_SQL = stage_sql("""
SELECT visitor_id,
       min(event_timestamp) FILTER (WHERE event_timestamp <> TIMESTAMP '1999-01-01 00:00:00') AS first_seen,
       max(event_timestamp) FILTER (WHERE event_timestamp <> TIMESTAMP '1999-01-01 00:00:00') AS last_seen,
       count(DISTINCT session_id) AS sessions, count(*) AS views, count(*) FILTER (WHERE is_order_placed) AS orders
FROM final_rows GROUP BY visitor_id
""")
HOURLY_TRAFFIC_BY_DEVICE_SQL = stage_sql("""
, h AS (SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, user_device_type, count(*) AS events
        FROM final_rows WHERE event_timestamp <> TIMESTAMP '1999-01-01 00:00:00' GROUP BY ALL)
SELECT hour, user_device_type, events, events / sum(events) OVER (PARTITION BY hour) AS share FROM h
""")
ROLLING_7DAY_DEPARTMENT_ORDERS_SQL = stage_sql("""
, f AS (SELECT * FROM final_rows WHERE event_d <> DATE '1999-01-01'),
span AS (SELECT department_name, min(event_d) AS lo, max(event_d) AS hi FROM f GROUP BY 1),
days AS (SELECT department_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_d FROM span),
o AS (SELECT department_name, event_d, count(*) FILTER (WHERE is_order_placed) AS orders FROM f GROUP BY 1, 2),
j AS (SELECT d.department_name, d.event_d, coalesce(o.orders, 0) AS orders FROM days d LEFT JOIN o USING (department_name, event_d))
SELECT department_name, event_d, orders,
       sum(orders) OVER (PARTITION BY department_name ORDER BY event_d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7d
FROM j
""")
WEEKLY_VISITOR_RETENTION_SQL = stage_sql("""
, a AS (SELECT DISTINCT visitor_id, CAST(date_trunc('week', event_d) AS DATE) AS week FROM final_rows
        WHERE event_d <> DATE '1999-01-01'),
c AS (SELECT visitor_id, min(week) AS cohort_week FROM a GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS visitors, z.cohort_size
FROM a JOIN c USING (visitor_id) JOIN z USING (cohort_week) GROUP BY c.cohort_week, week_offset, z.cohort_size
""")
SESSION_ITEM_PATHS_SQL = stage_sql("""
SELECT session_id, list(item_id ORDER BY event_timestamp, id NULLS FIRST, item_id) AS path, count(*) AS views
FROM complete_clicks WHERE event_timestamp IS NOT NULL GROUP BY session_id
""")
NEXT_ITEM_TRANSITIONS_SQL = stage_sql("""
, s AS (SELECT session_id, item_id AS from_item,
               lead(item_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, id NULLS FIRST, item_id) AS to_item
        FROM complete_clicks WHERE event_timestamp IS NOT NULL)
SELECT from_item, to_item, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM s WHERE to_item IS NOT NULL AND from_item <> to_item GROUP BY 1, 2
""")
