"""Rows that depend on what came before them in time: values in force, and things open at once.

Both operators cut time into blocks and carry the state at the end of one block
into the next.  So a key with a large share of all rows is spread over as many
tasks as it has blocks, and no range join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
HOUR = 3600


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, valid_from: str, values: Sequence[str],
    block_seconds: int = DAY,
) -> DataFrame:
    """Each event with the ``values`` of its key's last version that began at or before the event.

    Events without such a version get nulls.  Versions of one key must begin at
    different times.  The events are read twice, so they should be staged.
    """
    def block(time: str):
        return F.floor(F.unix_seconds(time) / block_seconds).alias("block")

    version = F.struct(*values)
    started = versions.select(F.col(key).alias("key"), F.col(valid_from).alias("at"), block(valid_from), version.alias("version"))
    # What each block of a key with events begins with: the last version of the blocks before it.
    closing = started.groupBy("key", "block").agg(F.max_by("version", "at").alias("version"))
    busy = events.select(F.col(key).alias("key"), block(event_time)).distinct().withColumn("busy", F.lit(True))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.join(busy, ["key", "block"], "full").select(
        "key", "block", "busy", F.last("version", ignorenulls=True).over(earlier).alias("version")
    ).filter("busy AND version IS NOT NULL")

    # Within a block: the version carried in, then versions and events by time, versions first.
    moments = events.select(
        F.col(key).alias("key"), block(event_time), F.lit(1).alias("rank"), F.col(event_time).alias("at"),
        F.struct(*events.columns).alias("event"))
    moments = moments.unionByName(started.withColumn("rank", F.lit(1)), allowMissingColumns=True).unionByName(
        opening.drop("busy").withColumn("rank", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("key", "block").orderBy(
        "rank", "at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = moments.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return known.filter("event IS NOT NULL").select("event.*", "version.*")


def peak_open(spans: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """Per ``by`` and UTC hour with anything open: hour_start and ``peak``, the most spans open at one instant.

    Spans hold both their ends.  Starts and ends are first counted per instant, so
    later steps see no more rows than there are instants.
    """
    moments = F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col(end).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
    instants = spans.select(by, moments.alias("m")).groupBy(by, "m.at").agg(
        F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    instants = instants.withColumn("hour", F.floor(F.unix_seconds("at") / HOUR))
    within = Window.partitionBy(by, "hour").orderBy("at")
    # What ends at an instant is still open there.
    running = instants.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(within) + F.col("closed"))
    hours = running.groupBy(by, "hour").agg(
        F.max("open").alias("rise"), F.sum(F.col("opened") - F.col("closed")).alias("change"))
    over_hours = Window.partitionBy(by).orderBy("hour")
    carried = hours.withColumn("after", F.sum("change").over(over_hours)).withColumn("next", F.lead("hour").over(over_hours))
    before = F.col("after") - F.col("change")
    # Hours in which nothing opens or closes keep what the hour before them left open.
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1),
                   F.sequence(F.col("hour") + 1, F.col("next") - 1)).otherwise(F.array().cast("array<bigint>"))
    own = F.array(F.struct("hour", F.greatest(before, before + F.col("rise")).alias("peak")))
    listed = F.concat(own, F.transform(quiet, lambda hour: F.struct(hour.alias("hour"), F.col("after").alias("peak"))))
    return carried.select(by, F.explode(listed).alias("h")).select(
        by, F.timestamp_seconds(F.col("h.hour") * HOUR).alias("hour_start"), F.col("h.peak").alias("peak"))
