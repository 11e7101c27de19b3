"""Find lines that an earlier document already has, give or take a few characters.

Two lines within ``edits`` edits of each other share at least one of ``edits + 1``
segments of one of them, at nearly the same place.  Each distinct line therefore
lists its segments in an index and probes it with the substrings that could be
another line's segment, given both lengths; what meets is verified by edit
distance.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sources.workspace import stage_parquet

EDITS = 2
#: Shorter lines say too little for a difference of a few characters to be a slip; only equal ones are repeats.
MIN_CHARS = 20
#: Texts of compared lines are picked out without a shuffle up to this many lines (some 16 MB of numbers).
BROADCAST_LINES = 1_000_000


def _segment(length: Column | int, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of a segment: an even split, with the longer segments last."""
    parts = edits + 1
    size, longer = F.floor(length / parts), length % parts
    shorter = parts - longer
    start = size * number + F.greatest(F.lit(number) - shorter, F.lit(0)) + 1
    return start.cast("int"), (size + (F.lit(number) >= shorter).cast("int")).cast("int")


def _index_keys(text: Column, length: Column, edits: int) -> Column:
    keys = []
    for number in range(edits + 1):
        start, size = _segment(length, number, edits)
        keys.append(F.xxhash64(length, F.lit(number), F.substring(text, start, size)))
    return F.array(*keys)


def _probe_keys(text: Column, length: Column, edits: int) -> Column:
    """Keys under which a line of equal length or up to ``edits`` fewer characters may be listed."""
    keys = []
    for fewer in range(edits + 1):
        other = length - fewer
        for number in range(edits + 1):
            start, size = _segment(other, number, edits)
            # Edits before the segment shift it one way, edits behind it must make up the length.
            low = max(-number, fewer - (edits - number))
            high = min(number, fewer + (edits - number))
            keys += [F.xxhash64(other, F.lit(number), F.substring(text, start + shift, size))
                     for shift in range(low, high + 1)]
    return F.array_distinct(F.array(*keys))


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Distinct lines that have an earlier near-equal line: line_hash, line, first_seen, earlier_hash.

    Lines are ordered by the smallest document key that holds them, then by hash.
    A line is listed if one before it differs by at most ``edits`` insertions,
    deletions or substitutions and both have ``min_chars`` characters or more.
    Blank lines, null texts and empty tables give nothing.
    """
    lines = docs.select(F.col(key).alias("doc"), F.explode(F.split(F.col(text), "\n")).alias("line"))
    lines = lines.filter(F.char_length("line") >= min_chars).filter(F.col("line").rlike(r"\S"))
    seen = stage_parquet(lines.groupBy("line").agg(F.min("doc").alias("first_seen")).withColumn(
        "line_hash", F.xxhash64("line")), "distinct-lines")
    order = F.struct("first_seen", "line_hash")
    length = F.char_length("line")
    index = seen.select(F.explode(_index_keys(F.col("line"), length, edits)).alias("segment"), order.alias("one"))
    probes = seen.select(F.explode(_probe_keys(F.col("line"), length, edits)).alias("segment"), order.alias("other"))
    # The longer line of a pair finds the shorter, whichever came first.
    pairs = probes.join(index, "segment").filter("one != other").select(
        F.greatest("one", "other")["line_hash"].alias("line_hash"),
        F.least("one", "other")["line_hash"].alias("earlier_hash")).distinct()
    pairs = stage_parquet(pairs, "line-pairs")
    wanted = stage_parquet(pairs.select("line_hash").union(pairs.select("earlier_hash")).distinct(), "compared-lines")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = stage_parquet(seen.join(wanted, "line_hash", "left_semi"), "compared-texts")
    earlier = texts.select(F.col("line_hash").alias("earlier_hash"), F.col("line").alias("earlier_line"))
    close = pairs.join(texts, "line_hash").join(earlier, "earlier_hash").filter(
        F.levenshtein("line", "earlier_line", edits) >= 0)
    return close.groupBy("line_hash", "line", "first_seen").agg(F.min("earlier_hash").alias("earlier_hash"))


def mark_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Per document: key, n_lines, and the places (from 0) of lines that repeat an earlier one.

    ``equal_lines`` holds lines that also occur in a document with a smaller key
    or further up, ``near_lines`` those that are near-equal to an earlier line
    only.  Blank lines never count as repeats.  A null text has no lines; rows
    with equal keys are taken as one document.
    """
    near = repeated_lines(docs, key, text, edits, min_chars).select("line_hash", F.lit(True).alias("near"))
    lines = docs.select(F.col(key).alias("doc"), F.posexplode_outer(F.split(F.col(text), "\n")).alias("at", "line"))
    worded = F.col("line").rlike(r"\S")
    lines = lines.select("doc", "at", F.when(worded, F.xxhash64("line")).alias("line_hash"))
    # Equal lines of one document fall together first, so a line that every document has stays spread out.
    own = lines.groupBy("doc", "line_hash").agg(F.sort_array(F.collect_list("at")).alias("places"))
    blank = own.filter("line_hash IS NULL").select("doc", F.size("places").alias("n"), F.array().cast("array<int>").alias(
        "equal"), F.array().cast("array<int>").alias("near"))
    own = own.filter("line_hash IS NOT NULL")
    first = own.groupBy("line_hash").agg(F.min("doc").alias("first_doc"))
    # One row for each line on this side, so a line that most documents have can be split among tasks.
    judged = own.join(first.join(near, "line_hash", "left"), "line_hash")
    original = F.col("first_doc") == F.col("doc")
    repeats = F.when(original, F.slice("places", F.lit(2), F.size("places"))).otherwise(F.col("places"))
    edited = F.when(original & F.col("near"), F.slice("places", 1, 1)).otherwise(F.array().cast("array<int>"))
    counted = judged.select("doc", F.size("places").alias("n"), repeats.alias("equal"), edited.alias("near"))
    return counted.unionByName(blank).groupBy("doc").agg(
        F.sum("n").alias("n_lines"), F.sort_array(F.flatten(F.collect_list("equal"))).alias("equal_lines"),
        F.sort_array(F.flatten(F.collect_list("near"))).alias("near_lines")).withColumnRenamed("doc", key)


def drop_lines(text: Column, places: Column) -> Column:
    """A text without the lines at these places."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda line, at: ~F.array_contains(places, at)), "\n")


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its lines repeat an earlier line exactly or nearly."""
    return mark_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
