"""Item graphs built from the final table and the click paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.graph import co_view_pairs, connected_components, pagerank
from clickmill.plans.dashboards import next_item_transitions
from clickmill.plans.sql_base import stage_sql
from clickmill.plans.tables import Inputs


def item_co_views(spark: SparkSession, folder: str) -> DataFrame:
    """Item pairs viewed in the same session, shared by at least two sessions."""
    return co_view_pairs(Inputs(spark, folder).final().select("session_id", "item_id"), 2)


def item_co_view_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of the co-view graph, labelled by their least item id."""
    edges = item_co_views(spark, folder)
    labels = connected_components(edges, "item_a", "item_b")
    return labels.select(F.col("node").alias("item_id"), F.col("label").alias("component"))


def item_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of items in the item-to-item navigation graph, weighted by transitions."""
    edges = next_item_transitions(spark, folder)
    ranks = pagerank(edges, "from_item", "to_item", "transitions")
    return ranks.select(F.col("node").alias("item_id"), "rank")


ITEM_CO_VIEWS_SQL = stage_sql("""
, si AS (SELECT DISTINCT session_id, item_id FROM final_rows)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS sessions
FROM si a JOIN si b ON a.session_id = b.session_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 2
""")
