"""Item graphs: co-views, connected components and PageRank, as iterated DataFrame jobs.

Iterative jobs cut their lineage with ``checkpoint()``, which writes to the
session's ``spark.checkpoint.dir`` (shared storage on a cluster), so a lost
executor costs a few rounds, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.sources.workspace import ensure_checkpoint_dir, stage_parquet

# A session's items are dealt to this many blocks, so that its pairs are listed by several tasks.
ITEM_BLOCKS = 4
# Every so many rounds ranks are written to shared storage; a plan grows twofold with each round that is not.
ROUNDS_KEPT = 3


def co_view_pairs(session_items: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Unordered item pairs seen in the same session, shared by at least ``min_sessions`` sessions.

    ``session_items`` holds (session_id, item_id).  Items seen in fewer than
    ``min_sessions`` sessions cannot be in a reported pair and are removed
    first.  Sessions meet themselves by session and block of items, so the
    pairs of a long session are spread over tasks.
    """
    pairs_in = session_items.select("session_id", "item_id").distinct()
    frequent = pairs_in.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_sessions)
    # Written once to the work folder: both sides of the self-join read it.
    kept = stage_parquet(pairs_in.join(frequent.select("item_id"), "item_id", "left_semi"), "session-items")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(ITEM_BLOCKS - 1))).alias("block")
    one = kept.select("session_id", F.col("item_id").alias("item_a"), every_block)
    own_block = F.pmod(F.hash("item_id"), F.lit(ITEM_BLOCKS)).alias("block")
    other = kept.select("session_id", F.col("item_id").alias("item_b"), own_block)
    return (
        one.join(other, ["session_id", "block"]).filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node with the least node id of its connected component.

    Min-label propagation over the undirected edges, with pointer jumping
    (each node adopts its label's label) so long chains collapse in a
    logarithmic number of rounds.  Stops when no label changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    )
    both = both.filter(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).select(
        F.col("a").alias("node"), "label"
    ).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "a"), "a").groupBy("b").agg(F.min("label").alias("offer"))
        step = labels.join(offers.withColumnRenamed("b", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"
        ).checkpoint()
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    return labels


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-6,
) -> DataFrame:
    """PageRank over weighted directed edges; out-weights are normalised per node.

    The rank of nodes without out-edges is spread evenly over all nodes, so
    ranks sum to 1.  Iterates until the largest relative change of a rank is
    below ``tol``.  Without edges there are no ranks.

    Nodes are numbered.  Edges lie with the node they leave and ranks with their own
    node, dealt alike, so that a round shuffles only what nodes receive.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = stage_parquet(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")), "rank-edges")
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    ends = e.select(F.col("src").alias("name")).union(e.select(F.col("dst").alias("name"))).distinct()
    # Written once: a second run could number the nodes in another order.
    nodes = stage_parquet(ends.join(out.withColumnRenamed("src", "name"), "name", "left").select(
        F.monotonically_increasing_id().alias("node"), "name", "out_w"), "rank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
    leaving = nodes.select(F.col("name").alias("src"), F.col("node").alias("from"), "out_w")
    reached = nodes.select(F.col("name").alias("dst"), F.col("node").alias("to"))
    norm = e.join(leaving, "src").join(reached, "dst").select("from", "to", (F.col("w") / F.col("out_w")).alias("p")).repartition(
        parts, "from").persist()
    ranks = nodes.select("node", F.col("out_w").isNull().alias("dangles"), F.lit(1.0 / n).alias("rank")).repartition(
        parts, "node").persist()
    dangling = ranks.filter("dangles").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for step in count(1):
        received = norm.join(ranks.select(F.col("node").alias("from"), "rank"), "from").groupBy(F.col("to").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = ranks.join(received, "node", "left").select(
            "node", "dangles", F.col("rank").alias("old"),
            (F.lit((1 - damping) / n + damping * dangling / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        new = new.checkpoint() if step % ROUNDS_KEPT == 0 else new.persist()
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangles"), F.col("rank"))), F.lit(0.0))).first()
        ranks.unpersist()
        ranks = new
        if change is not None and change < tol:
            break
    named = stage_parquet(ranks.join(nodes, "node").select(F.col("name").alias("node"), "rank"), "ranks")
    ranks.unpersist()
    norm.unpersist()
    return named
