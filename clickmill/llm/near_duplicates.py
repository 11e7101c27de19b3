"""Group near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles; documents are linked when the Jaccard
similarity of their sets reaches a threshold.  Candidates come from trees.  In
each tree a document branches to the child named by its own minwise tokens;
similar documents mostly take the same branch.  Independent trees are repeated
until a link of 80 % or more is missed less than once in ten million.  Small nodes
are compared on full sets.  The documents of a large node, such as pages of one
template, are dealt to blocks and first compared within their block and with a few
pivots that all blocks have.  Documents that this connects need no further
comparison with each other, so near copies of one page cost no more than their
number.  For links between the groups that remain, documents branch once more, by
each of their rarest shingles; this loses no link.

Documents with equal sets are joined first and enter the trees as one.  A node
reports only the links that hold its groups together, so its output is never
larger than its number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.words import mix, shingle_set, signed, text_column
from clickmill.operators.graph import connected_components
from clickmill.sources.workspace import stage_parquet

TREES = 16
#: Minwise tokens of a document: two for each tree.
TOKENS = 2 * TREES
#: A node is compared when it is within both bounds; they keep its sets under some 50 MB.
NODE_DOCUMENTS = 2000
NODE_SHINGLES = 4_000_000
#: Documents of a large node that all its blocks are compared with.
PIVOTS = 16
#: A shingle is rare if at most so many documents of large nodes hold it.
RARE = 200
#: Shingles are counted by their hash in so many buckets; a shared bucket only makes a shingle seem less rare.
BUCKETS = 1 << 20

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` hash functions, the least hash of the set, as 32 bits."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at: at + 4096, None] * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set's size, 128-bit fingerprint and minwise tokens."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_pylist()
            sizes, marks, tokens = [], [], []
            for doc, text in zip(ids, text_column(batch, "text")):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                # An empty set is equal to no other, so its own key stands for it.
                marks.append((int(signed(shingles.sum(keepdims=True))[0]),
                              int(signed(mix(shingles * np.uint64(5)).sum(keepdims=True))[0]))
                             if len(shingles) else (doc, 0))
                tokens.append(minwise_tokens(shingles))
            offsets = np.arange(0, TOKENS * len(ids) + 1, TOKENS, dtype=np.int32)
            values = np.concatenate(tokens) if tokens else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), *(pa.array([m[i] for m in marks], pa.int64())
                                                                     for i in (0, 1)),
                 pa.ListArray.from_arrays(offsets, values)], ["doc", "size", "mark", "mark2", "tokens"])

    return docs.mapInArrow(described, "doc bigint, size bigint, mark bigint, mark2 bigint, tokens array<int>")


def _by_size(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members (node, doc) of nodes that are ready to be compared, and the nodes that are too large.

    Nodes whose documents are all of one ``group`` have nothing left to find.
    """
    nodes = members.groupBy("node").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("size").alias("shingles"),
        F.sum(F.xxhash64("doc") % F.lit(1 << 40)).alias("content"),
        (F.min("group") < F.max("group")).alias("open"),
    ).filter("open").drop("open")
    nodes = stage_parquet(nodes, "tree-node-sizes")
    fits = (F.col("docs") <= NODE_DOCUMENTS) & (F.col("shingles") <= NODE_SHINGLES)
    # Nodes with the same documents need one comparison only.
    small = nodes.filter(fits).groupBy("docs", "shingles", "content").agg(F.min("node").alias("node"))
    return members.join(small.select("node"), "node").select("node", "doc"), nodes.filter(~fits).select("node")


def _tree_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Branch all sets down the trees and compare the documents of each node; returns links (src, dst)."""
    roots = F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.get("tokens", F.lit(2 * t)), F.get("tokens", F.lit(2 * t + 1))) for t in range(TREES)
    ]))
    members = stage_parquet(sets.select(roots.alias("node"), "doc", "size", F.col("doc").alias("group")), "tree-nodes")
    ready, large = _by_size(members)
    if large.isEmpty():
        return _links(docs, ready, words, percent)
    crowded = stage_parquet(members.join(large, "node").drop("group"), "crowded-nodes")
    texts = stage_parquet(docs.join(crowded.select("doc").distinct(), "doc"), "crowded-documents")
    near = stage_parquet(_links(texts, _pivot_blocks(crowded), words, percent).distinct(), "links-to-pivots")
    labels = connected_components(near).select(F.col("node").alias("doc"), "label")
    groups = stage_parquet(crowded.select("doc").distinct().join(labels, "doc", "left").select(
        "doc", F.coalesce("label", "doc").alias("group")), "pivot-groups")
    branches = stage_parquet(_rare_branches(texts, words, percent).join(groups, "doc"), "rare-shingles")
    rare = branches.select(F.explode("nodes").alias("node"), "doc", "size", "group")
    rare_ready, rare_large = _by_size(rare)
    # Links without a common rare shingle are left; both ends have a value of "plain" and one has true.
    left = crowded.join(branches.filter("plain IS NOT NULL").select("doc", "group", "plain"), "doc")
    left = left.unionByName(rare.join(rare_large, "node").withColumn("plain", F.lit(True)))
    leaves = ready.unionByName(rare_ready).unionByName(_block_pairs(left))
    return near.unionByName(_links(docs, leaves, words, percent))


def _blocks(members: Column) -> Column:
    """How many blocks these documents of a node need, so that two blocks fit into one comparison."""
    documents, shingles = F.count(F.when(members, 1)), F.sum(F.when(members, F.col("size")))
    return F.ceil(2 * F.greatest(documents / NODE_DOCUMENTS, shingles / NODE_SHINGLES)).cast("int")


def _pivot_blocks(members: DataFrame) -> DataFrame:
    """Deal each node's documents to blocks and add the node's pivots to all of them; returns (node, doc)."""
    number = F.xxhash64("doc")
    counts = members.groupBy("node").agg(_blocks(F.lit(True)).alias("blocks"))
    dealt = members.join(counts, "node").select(
        F.xxhash64("node", F.pmod(number, F.col("blocks")).cast("int")).alias("node"), "doc")
    # Pivots take at most half of a comparison, however long the documents are.
    pivots = members.filter(F.col("size") * 2 * PIVOTS <= NODE_SHINGLES).groupBy(
        "node", F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(PIVOTS)).alias("pivot")
    ).agg(F.min(F.struct(number, "doc"))["doc"].alias("doc"))
    everywhere = pivots.join(counts, "node").select(
        "node", "doc", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return dealt.unionByName(everywhere.select(F.xxhash64("node", "block").alias("node"), "doc"))


def _rare_branches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its size, a node for each of its rarest shingles, and whether it is plain.

    With shingles ordered from rare to common, linked sets share one among the first
    ``100 - percent`` per cent of each, plus one.  If that one is common, they share no
    rare shingle at all, so the rare ones of both must fit into the part in which
    linked sets may differ, and one of the two is plain: its rare shingles take at
    most half of that part.  ``plain`` is null if the first shingles are all rare.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in text_column(batch, "text"):
                np.add.at(found, shingle_set(text, words) % np.uint64(BUCKETS), 1)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "docs"])

    counts = texts.mapInArrow(counted, "bucket bigint, docs bigint").groupBy("bucket").agg(
        F.sum("docs").alias("docs")).filter("docs > 1").toArrow()
    holders = np.ones(BUCKETS, np.int64)
    holders[counts["bucket"].to_numpy()] = counts["docs"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(holders)

    def branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, plain = [], [], []
            for text in text_column(batch, "text"):
                shingles = shingle_set(text, words)
                held = shared.value[shingles % np.uint64(BUCKETS)]
                size, rare = len(shingles), int((held <= RARE).sum())
                first = np.argsort(held, kind="stable")[: size * (100 - percent) // 100 + 1]
                sizes.append(size)
                nodes.append(signed(shingles[first[(held[first] > 1) & (held[first] <= RARE)]]))
                plain.append(2 * percent * rare <= (100 - percent) * (size - rare) if rare < len(first) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.list_(pa.int64())),
                 pa.array(plain, pa.bool_())], ["doc", "size", "nodes", "plain"])

    return texts.mapInArrow(branched, "doc bigint, size bigint, nodes array<bigint>, plain boolean")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal each node's documents to blocks and make a node of every two blocks that may hold a link.

    One of the two must be plain, and documents of the node's largest group are
    not compared with each other.
    """
    largest = members.groupBy("node", "group").agg(F.count(F.lit(1)).alias("docs")).groupBy("node").agg(
        F.max(F.struct("docs", "group"))["group"].alias("largest"))
    members = members.join(largest, "node").withColumn("inside", F.col("group") == F.col("largest"))
    kinds = [(plain, inside) for plain in (True, False) for inside in (True, False)]
    is_kind = [(F.col("plain") == plain) & (F.col("inside") == inside) for plain, inside in kinds]
    counts = members.groupBy("node").agg(F.array(*map(_blocks, is_kind)).alias("blocks"))
    dealt = members.join(counts, "node")

    def names(kind: int) -> Column:
        """Blocks of all kinds are numbered in turn."""
        last = F.get("blocks", F.lit(kind)) * len(kinds) + kind - len(kinds)
        return F.when(last >= 0, F.sequence(F.lit(kind), last, F.lit(len(kinds)))).otherwise(F.array().cast("array<int>"))

    own, reach = F.lit(None), F.lit(None)
    for kind, (plain, inside) in enumerate(kinds):
        partners = [names(i) for i, (p, n) in enumerate(kinds) if (plain or p) and not (inside and n)]
        own = F.when(is_kind[kind], F.lit(kind)).otherwise(own)
        reach = F.when(is_kind[kind], F.concat(*partners)).otherwise(reach)
    number = F.pmod(F.xxhash64("doc"), F.get("blocks", own)).cast("int")
    pairs = dealt.select("node", "doc", (number * len(kinds) + own).alias("own"), F.explode(reach).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set it is connected to by links of ``percent`` similarity or more."""
    count, sizes = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(count), sizes)
    shared = np.bincount(column) > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((count, count), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        held = np.zeros((count, min(4096, int(column[-1]) + 1 - first)), np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    both = common.astype(np.int64)
    linked = both * 100 >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    labels = np.arange(count)
    while True:
        least = np.where(linked, labels, count).min(axis=1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _links(docs: DataFrame, leaves: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of every node on full sets; returns links (src, dst) that connect its groups."""
    wanted = leaves.groupBy("doc").agg(F.collect_set("node").alias("nodes"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("doc").to_pylist(), text_column(batch, "text"), batch.column("nodes").to_pylist())
            for doc, text, nodes in rows:
                shingles = shingle_set(text, words).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array([doc] * len(nodes), pa.int64()),
                     pa.array([shingles] * len(nodes), pa.binary())], ["node", "doc", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(members: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            members.sort()
            ids = np.array([doc for doc, _ in members], np.int64)
            labels = linked_groups([np.frombuffer(data, np.uint64) for _, data in members], percent)
            moved = labels != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["src", "dst"])

        node, members = None, []
        rows = chain.from_iterable(
            zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()) for b in batches)
        for at, doc, data in rows:
            if at != node and members:
                yield from found(members)
                members = []
            node = at
            members.append((doc, data))
        if members:
            yield from found(members)

    shipped = docs.join(wanted, "doc").select("doc", "text", "nodes").mapInArrow(
        sets, "node bigint, doc bigint, shingles binary")
    return shipped.repartition("node").sortWithinPartitions("node").mapInArrow(compared, "src bigint, dst bigint")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: key, n_shingles, component_id and kept.

    Two documents are linked if they share at least ``percent`` of their
    ``words``-word shingles (A-Z lower-cased); ``component_id`` is the smallest key
    that links lead to and ``kept`` marks the document that has it.  ``key`` must be
    an integer that names one text; exact repeats of a row have equal results, so
    all of them are kept or none.  A text with fewer words is one shingle; null
    texts and texts without words are linked with nothing and kept.  An empty table
    gives an empty one.  Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    described = stage_parquet(_describe(rows, words), "shingle-sets")
    marks = ["mark", "mark2", "size"]
    classes = described.groupBy(*marks).agg(F.min("doc").alias("first"))
    firsts = described.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi").filter("size > 0")
    firsts = stage_parquet(firsts.select("doc", "size", "tokens"), "distinct-sets")
    links = stage_parquet(_tree_links(rows, firsts, words, percent).distinct(), "links")
    groups = connected_components(links)
    grouped = classes.join(groups.select(F.col("node").alias("first"), "label"), "first", "left").select(
        *marks, F.coalesce("label", "first").alias("component_id"))
    return described.select("doc", *marks).join(grouped, marks).select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), "component_id",
        (F.col("doc") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, words=3, percent=85)
