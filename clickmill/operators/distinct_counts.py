"""Distinct counts over any span of days, from one small summary per group and day.

A summary is a HyperLogLog sketch.  Sketches can be merged, and merging one twice
changes nothing, so any span is the union of two spans of a power of two days that
may overlap.  Those are built by doubling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sketches of 2**16 registers: a standard error of 0.4 %, at most 64 KB each.
LOG_REGISTERS = 16


def daily_sketches(rows: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """Per group and day with rows: a ``sketch`` of the distinct values; nulls are not counted."""
    return rows.filter(F.col(value).isNotNull()).groupBy(by, day).agg(
        F.hll_sketch_agg(value, F.lit(LOG_REGISTERS)).alias("sketch"))


def _merged(one: Column, other: Column) -> Column:
    """The union of two sketches, of which each may be missing."""
    return F.coalesce(F.hll_union(one, other), one, other)


def distinct_over_days(sketches: DataFrame, by: str, day: str, spans: Mapping[str, int]) -> DataFrame:
    """Per group and day, from the group's first day to its last: distinct values in the days that end there.

    ``spans`` maps the name of each column to its number of days.
    """
    calendar = sketches.groupBy(by).agg(F.min(day).alias("first"), F.max(day).alias("last")).select(
        by, F.explode(F.sequence("first", "last")).alias(day))
    days = calendar.join(sketches, [by, day], "left").withColumnRenamed("sketch", "last_1")
    ordered = Window.partitionBy(by).orderBy(day)
    size = 1
    while 2 * size <= max(spans.values()):
        days = days.withColumn(
            f"last_{2 * size}", _merged(F.col(f"last_{size}"), F.lag(f"last_{size}", size).over(ordered)))
        size *= 2
    counts = []
    for name, span in spans.items():
        half = 1 << (span.bit_length() - 1)
        ends = F.col(f"last_{half}")
        whole = _merged(ends, F.lag(ends, span - half).over(ordered)) if span > half else ends
        counts.append(F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("bigint").alias(name))
    return days.select(by, day, *counts)
