"""Ordered steps within sessions: from each viewed item to the next one.

A session is cut into blocks of one hour of event time.  Steps inside a block
come from a window over the block, and the last row of a block steps to the
first row of the session's next block, so no task has to hold a whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_transitions(clicks: DataFrame) -> DataFrame:
    """Per (from_item, to_item): consecutive steps within sessions where the item changes.

    ``clicks`` holds session_id, item_id, event_timestamp and id; steps are
    ordered by event time, then id (NULL first), then item_id.  Returns
    ``transitions`` (steps over all sessions) and ``sessions`` (distinct
    sessions with the step).
    """
    rows = clicks.select(
        "session_id", "item_id", F.date_trunc("hour", "event_timestamp").alias("block"),
        F.struct("event_timestamp", "id", "item_id").alias("place"),
    )
    blocks = rows.groupBy("session_id", "block").agg(F.min("place").alias("first"))
    by_session = Window.partitionBy("session_id").orderBy("block")
    following = blocks.select(
        F.col("session_id").alias("of_session"), F.col("block").alias("of_block"),
        F.lead("first.item_id").over(by_session).alias("next_block_item"),
    )
    within = Window.partitionBy("session_id", "block").orderBy("place")
    same_block = (F.col("session_id") == F.col("of_session")) & F.col("block").eqNullSafe(F.col("of_block"))
    steps = rows.withColumn("next_item", F.lead("item_id").over(within)).join(following, same_block).select(
        "session_id", F.col("item_id").alias("from_item"), F.coalesce("next_item", "next_block_item").alias("to_item"))
    pairs = steps.filter(F.col("to_item").isNotNull() & (F.col("from_item") != F.col("to_item")))
    return pairs.groupBy("from_item", "to_item").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")
    )
