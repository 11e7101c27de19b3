"""What each traffic source adds: orders that would be lost without it.

Visits form a Markov chain over sources, in which an order or the last visit ends a
journey.  The chain is solved by joins of its transition table with itself: after k
of them all journeys of up to 2**k steps are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.sources.workspace import stage_parquet

#: Journeys that are still under way count for less than this when the solution ends.
TOLERANCE = 1e-12


def with_previous(rows: DataFrame, key: str, block: str, place: str, value: str) -> DataFrame:
    """Add ``previous``: the ``value`` of the row before, by ``place``, of the same key.

    ``block`` must rise with ``place``.  Each block is ordered by itself and linked to the
    one before, so a key with very many rows is spread over tasks.
    """
    ends = rows.groupBy(key, block).agg(F.max_by(value, place).alias("end"))
    ends = ends.withColumn("before_block", F.lag("end").over(Window.partitionBy(key).orderBy(block))).drop("end")
    within = F.lag(value).over(Window.partitionBy(key, block).orderBy(place))
    return rows.withColumn("within", within).join(ends, [key, block]).withColumn(
        "previous", F.coalesce("within", "before_block")).drop("within", "before_block")


def _product(one: DataFrame, other: DataFrame) -> DataFrame:
    """The matrix product of two tables (row, col, value)."""
    right = other.select(F.col("row").alias("col"), F.col("col").alias("to"), F.col("value").alias("factor"))
    return one.join(right, "col").groupBy("row", F.col("to").alias("col")).agg(
        F.sum(F.col("value") * F.col("factor")).alias("value"))


def expected_visits(steps: DataFrame) -> DataFrame:
    """How often a journey that is at ``row`` comes to ``col``, this time included, as (row, col, value).

    ``steps`` holds the chances to go from one source to another.  The result has a
    row for each pair of sources that are linked, so it suits chains of thousands of
    sources, not of millions.
    """
    sources = steps.select("row").union(steps.select("col")).distinct()
    visits = stage_parquet(sources.select("row", F.col("row").alias("col"), F.lit(1.0).alias("value")), "visits")
    power = stage_parquet(steps, "steps")
    while True:
        visits = stage_parquet(visits.unionByName(_product(power, visits)).groupBy("row", "col").agg(
            F.sum("value").alias("value")), "visits")
        under_way = power.groupBy("row").agg(F.sum("value").alias("value")).agg(F.max("value")).first()[0]
        if not under_way or under_way < TOLERANCE:
            return visits
        power = stage_parquet(_product(power, power), "steps")


def removal_effects(touches: DataFrame) -> DataFrame:
    """Per source: ``removal_effect``, the share of orders lost without it, and ``orders_lost``.

    ``touches`` holds ``visitor``, ``block``, ``place``, ``source`` and ``ordered``; see
    :func:`with_previous`.  Without orders there are no rows.
    """
    touches = stage_parquet(touches.withColumn("touch", F.struct("source", "ordered")), "touches")
    linked = stage_parquet(with_previous(touches, "visitor", "block", "place", "touch").select(
        F.when(~F.col("previous.ordered"), F.col("previous.source")).alias("row"), F.col("source").alias("col"))
        .groupBy("row", "col").agg(F.count(F.lit(1)).alias("n")), "source-steps")
    ends = stage_parquet(touches.groupBy(F.col("source").alias("row")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if("ordered").alias("orders")), "source-ends")
    # A source that no journey leads on from takes part with a chance of 0.
    steps = linked.join(ends, "row").select("row", "col", (F.col("n") / F.col("all")).alias("value"))
    steps = steps.unionByName(ends.select("row", F.col("row").alias("col"), F.lit(0.0).alias("value")))
    visits = expected_visits(steps.groupBy("row", "col").agg(F.sum("value").alias("value")))

    starts = linked.filter("row IS NULL").select(F.col("col").alias("row"), "n")
    begun = starts.agg(F.sum("n")).scalar()
    reaching = visits.join(starts, "row").groupBy(F.col("col").alias("source")).agg(
        (F.sum(F.col("value") * F.col("n")) / begun).alias("visits"))
    ordering = visits.join(ends.select(F.col("row").alias("col"), (F.col("orders") / F.col("all")).alias("chance")), "col")
    ordering = ordering.groupBy(F.col("row").alias("source")).agg(F.sum(F.col("value") * F.col("chance")).alias("order"))
    returning = visits.filter("row = col").select(F.col("row").alias("source"), F.col("value").alias("again"))
    # Orders of journeys through a source: the chance to come there at all, times that to order from there on.
    through = reaching.join(returning, "source").join(ordering, "source").select(
        "source", (F.col("visits") / F.col("again") * F.col("order")).alias("through"))
    orders = ends.agg(F.sum("orders")).scalar()
    overall = starts.join(ordering.withColumnRenamed("source", "row"), "row").agg(F.sum(F.col("n") * F.col("order"))).scalar()
    effect = F.col("through") / (overall / begun)
    return through.filter(orders > 0).select(
        "source", effect.alias("removal_effect"), (effect * orders).alias("orders_lost"))
