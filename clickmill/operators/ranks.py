"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are ranked within so many ranges of about equal size.
RANGES = 200


def with_rows_below(df: DataFrame, column: str, into: str) -> DataFrame:
    """Add how many rows have a strictly smaller number in ``column``, which must not be null.

    Estimated quantiles only cut the values into ranges; counts of the ranges
    below and a running count within each give the exact number.
    """
    cuts = df.agg(F.percentile_approx(column, [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<double>")
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "range", F.size(F.filter(cuts, lambda cut: cut < F.col(column))))
    below, total = {}, 0
    for held in values.groupBy("range").agg(F.sum("rows").alias("rows")).orderBy("range").collect():
        below[held["range"]], total = total, total + held["rows"]
    before = F.array(*[F.lit(below.get(i, 0)).cast("bigint") for i in range(RANGES)])
    smaller = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(column, (F.get(before, F.col("range")) + F.coalesce(F.sum("rows").over(smaller), F.lit(0))).alias(into))
    return df.join(ranked, column)
