"""Join clicks to items, fill unmatched items, and add the date and load time.

The click-to-item join is an equi-join on ``item_id``.  Clicks are heavily
skewed by item (one item can hold a large share of all clicks), so
:func:`left_join_skew_safe` sends the hot items through a broadcast join whose
build side is bounded by construction and joins the rest normally, where AQE
may still pick a broadcast when the measured catalogue side is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions import timestamp_literal, utc_date, whole_seconds
from clickmill.operators.cleanse import fill_defaults
from clickmill.schemas import ITEM_DEFAULTS

# A key is hot when it holds at least this share of the left side's rows.  At
# most 1 / HOT_SHARE keys can qualify, which bounds the broadcast of their rows.
HOT_SHARE = 0.001
JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Values of ``key`` holding at least ``share`` of the rows.

    One aggregate with map-side combining; the total is the sum of the per-key
    counts, taken as a scalar subquery.  At most ``1 / share`` values can
    qualify, so the collected list has a proven bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    bound = int(1 / share) + 1
    rows = (
        counts.filter((F.col("n") >= F.lit(share) * total) & F.col(key).isNotNull())
        .select(key)
        .limit(bound)
        .collect()
    )
    return [r[0] for r in rows]


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on same-named keys: keys first, then the other left and right columns."""
    return left.join(right, list(keys), how)


def left_join_skew_safe(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence | None = None
) -> DataFrame:
    """Left outer join on ``key`` that keeps hot keys out of the shuffle.

    ``right`` must hold at most one row per key (the clean catalogue does).
    Rows of the ``hot`` keys are joined against a broadcast of the matching right
    rows, at most ``len(hot)`` of them; the remaining rows are joined normally.
    The output has the columns of :func:`join_using`.
    """
    if not hot:
        return join_using(left, right, [key], "left")
    hot_list = list(hot)
    is_hot = F.col(key).isin(hot_list)
    hot_right = right.filter(is_hot)
    hot_part = join_using(left.filter(is_hot), F.broadcast(hot_right), [key], "left")
    cold_part = join_using(left.filter(~is_hot | F.col(key).isNull()), right.filter(~is_hot), [key], "left")
    return hot_part.unionByName(cold_part)


def fill_unmatched(joined: DataFrame, defaults: Mapping[str, object] = ITEM_DEFAULTS) -> DataFrame:
    """Give clicks without a catalogue row the item defaults."""
    return fill_defaults(joined, defaults)


def derive_event_date(df: DataFrame, ts_column: str = "event_timestamp", name: str = "event_d") -> DataFrame:
    """Append the UTC calendar date of the event time."""
    return df.withColumn(name, utc_date(ts_column))


def stamp_load_time(df: DataFrame, load_ts: dt.datetime, name: str = "record_load_ts") -> DataFrame:
    """Append one load time, cut to whole seconds, to every row."""
    return df.withColumn(name, timestamp_literal(whole_seconds(load_ts)))
