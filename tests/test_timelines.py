"""Values in force, peaks and rolling distinct counts against plain Python and SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickmill.operators.distinct_counts import daily_sketches, distinct_over_days
from clickmill.operators.timelines import join_as_of, peak_open
from clickmill.plans import incremental, timelines
from compare import assert_same_rows, data_dir, duckdb_rows
from clickmill.plans.sql_base import stage_sql

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def after(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (timelines.clicks_with_item_at_event_time, timelines.CLICKS_WITH_ITEM_AT_EVENT_TIME_SQL),
    (timelines.peak_concurrent_sessions, timelines.PEAK_CONCURRENT_SESSIONS_SQL),
    (timelines.orders_by_touch_source, timelines.ORDERS_BY_TOUCH_SOURCE_SQL),
    (timelines.visitor_value_segments, timelines.VISITOR_VALUE_SEGMENTS_SQL),
    (incremental.backfill_time_formats, incremental.BACKFILL_TIME_FORMATS_SQL),
], ids=["clicks_with_item_at_event_time", "peak_concurrent_sessions", "orders_by_touch_source", "visitor_value_segments",
        "backfill_time_formats"])
def test_jobs(spark, scale, job, sql):
    assert assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_as_of_join_over_blocks(spark):
    """Made-up events and versions, many at the edges of hourly blocks and at equal times."""
    rng = random.Random(1)
    versions = [(key, after(30 * step), f"{key}{step}") for key in "ab" for step in rng.sample(range(2, 60), 12)]
    events = [(n, rng.choice(["a", "b", "c", None]), after(30 * rng.randrange(64))) for n in range(500)]
    joined = join_as_of(
        spark.createDataFrame(events, "n int, key string, at timestamp"),
        spark.createDataFrame(versions, "key string, since timestamp, value string"), "key", "at", "since", ["value"], 3600)
    expected = {n: max(((since, value) for owner, since, value in versions if owner == key and since <= at),
                       default=(0, None))[1] for n, key, at in events}
    assert {row.n: row.value for row in joined.collect()} == expected
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_peaks_with_quiet_hours(spark):
    """Made-up spans of minutes; one lasts for hours in which nothing else happens."""
    rng = random.Random(2)
    spans = [("x", s, s + rng.choice([0, 5, 60, 90])) for s in rng.choices(range(600), k=80)] + [("y", 10, 800), ("y", 800, 800)]
    rows = [(device, after(s), after(e)) for device, s, e in spans]
    found = peak_open(spark.createDataFrame(rows, "d string, s timestamp, e timestamp"), "d", "s", "e")
    expected = {}
    for device, *_ in spans:
        for minute in range(840):
            count = sum(d == device and s <= minute <= e for d, s, e in spans)
            if count:
                hour = after(minute // 60 * 60).replace(tzinfo=None)
                expected[device, hour] = max(count, expected.get((device, hour), 0))
    as_text = found.select("d", F.date_format("hour_start", "yyyy-MM-dd HH").alias("h"), "peak")
    assert {(r.d, r.h): r.peak for r in as_text.collect()} == {
        (d, hour.strftime("%Y-%m-%d %H")): count for (d, hour), count in expected.items()}


def test_rolling_visitors_are_close_to_exact_counts(spark, sf001):
    exact_sql = stage_sql("""
    , seen AS (SELECT DISTINCT department_name, event_timestamp::DATE AS day, visitor_id FROM joined_filled
               WHERE visitor_id IS NOT NULL AND event_timestamp <> TIMESTAMP '1999-01-01 00:00:00'),
    days AS (SELECT department_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_d
             FROM seen GROUP BY 1)
    SELECT department_name, event_d,
      (SELECT count(DISTINCT visitor_id) FROM seen s WHERE s.department_name = d.department_name
        AND s.day BETWEEN d.event_d - 6 AND d.event_d),
      (SELECT count(DISTINCT visitor_id) FROM seen s WHERE s.department_name = d.department_name
        AND s.day BETWEEN d.event_d - 29 AND d.event_d)
    FROM days d""")
    exact = {tuple(row[:2]): row[2:] for row in duckdb_rows(sf001, exact_sql)[1]}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in timelines.rolling_distinct_visitors(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(found[key], counts):
            assert abs(estimate - count) <= (2 if count < 100 else 0.03 * count)


def test_spans_of_any_length_with_empty_days(spark):
    """Made-up visits: visitor n comes on day n * n and every visitor on the last day."""
    first = dt.date(2026, 1, 1)
    rows = [("g", first + dt.timedelta(days=n * n), f"v{n}") for n in range(6)]
    rows += [("g", first + dt.timedelta(days=30), f"v{n}") for n in range(6)] + [("g", first, None)]
    spans = {f"d{n}": n for n in (1, 2, 3, 5, 11, 31, 40)}
    sketches = daily_sketches(spark.createDataFrame(rows, "g string, day date, visitor string"), "g", "day", "visitor")
    found = distinct_over_days(sketches, "g", "day", spans).collect()
    assert len(found) == 31
    for row in found:
        for name, span in spans.items():
            seen = {v for _, day, v in rows if v and row.day - dt.timedelta(days=span) < day <= row.day}
            assert row[name] == len(seen), (row.day, name)
