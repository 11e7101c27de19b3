"""Catalogue versions over landing time: latest usable version and validity intervals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions import utc_date
from clickmill.operators.dedup import winners


def latest_version(items: DataFrame, keys: Sequence[str], tie_order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``landed_at``, ties by ``tie_order`` descending."""
    return winners(items, keys, ["landed_at", *tie_order])


def version_history(items: DataFrame, key: str, columns: Sequence[str], tie_order: Sequence[str]) -> DataFrame:
    """Validity intervals of each key's versions (slowly changing dimension, type 2).

    Rows are ordered per key by ``landed_at`` then ``tie_order`` ascending;
    consecutive rows with equal ``columns`` are one version.  A version is valid
    from its first row's landing until the next version's start.  The windows
    partition by item, whose rows are its landed versions.
    """
    order = [F.col("landed_at").asc()] + [F.col(c).asc_nulls_first() for c in tie_order]
    w = Window.partitionBy(key).orderBy(*order)
    values = [c for c in columns if c != key]
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("landed_at").over(w).isNull() & (F.row_number().over(w) == 1)
    marked = items.withColumn("__new", first | changed)
    starts = marked.filter(F.col("__new")).select(*columns, F.col("landed_at").alias("valid_from"), *[])
    w2 = Window.partitionBy(key).orderBy(F.col("valid_from").asc(), *[F.col(c).asc_nulls_first() for c in tie_order])
    return starts.withColumn("valid_to", F.lead("valid_from").over(w2)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def daily_values(history: DataFrame, key: str, value: str, last_day: dt.date, day: str) -> DataFrame:
    """One row per key and UTC day with the ``value`` in force at the end of that day.

    ``history`` is what :func:`version_history` returns.  Each version lists its
    own days, so no calendar is joined; current versions run to ``last_day``.
    A version that another one replaces on the day it starts has no day.
    """
    first = utc_date("valid_from")
    last = F.coalesce(F.date_sub(utc_date("valid_to"), 1), F.lit(last_day))
    return history.filter(first <= last).select(key, F.explode(F.sequence(first, last)).alias(day), value)
