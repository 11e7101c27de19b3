"""Remove passages that an earlier document already holds, down to the word.

A passage is a run of at least ``window`` words.  Any such run that two
documents share contains a whole block of the first document's fixed,
non-overlapping blocks, and the second document holds the same words at some
offset.  Therefore:

1.  Every document's blocks are indexed, and every rolling window of a block's
    length is probed against the index.  Both sides stand for themselves by an
    anchor, the smallest hash of an eight-word run inside the window.
    Neighbouring windows share their anchor, which leaves a tenth of the probes.
2.  Around the hits, whole ``window``-word runs are compared by hash with the
    smallest document that holds them.
3.  Runs that an earlier document holds are extended to maximal repeats by
    joining those that touch, and cut out.

Equal texts are looked up once, for the first document that has them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.words import signed, text_column, window_hashes, word_hashes

WINDOW = 50
ANCHOR = 8


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each rolling block of half a window, for a text with these word hashes."""
    block = (window + 1) // 2
    least = window_hashes(hashes, min(ANCHOR, block))
    width, done = block - min(ANCHOR, block) + 1, 1
    while done < width and len(least):
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def _anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """One row per text and distinct anchor: anchor, mark, and whether it stands for an indexed block."""
    block = (window + 1) // 2

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, marks, indexed = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
            for mark, text in zip(batch.column("mark").to_pylist(), text_column(batch, "text")):
                words = text.split()
                if len(words) < window:
                    continue
                rolling = anchors(word_hashes(words), window)
                found.append(np.unique(rolling))
                marks.append(np.full(len(found[-1]), mark, np.int64))
                indexed.append(np.isin(found[-1], rolling[::block]))
            arrays = [signed(np.concatenate(found)), np.concatenate(marks), np.concatenate(indexed)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["anchor", "mark", "indexed"])

    return texts.mapInArrow(made, "anchor bigint, mark bigint, indexed boolean")


def _near_hits(hashes: np.ndarray, hits: np.ndarray, window: int) -> np.ndarray:
    """Which ``window``-word runs hold a block whose anchor is a hit."""
    hit = np.isin(signed(anchors(hashes, window)), hits)
    sums = np.concatenate([[0], np.cumsum(hit)])
    count = len(hashes) - window + 1
    return sums[-count:] > sums[:count]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: key, n_words, n_removed and kept_text, the words left over joined by one space.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller key; repeats inside one document stay.  ``key`` must
    be an integer; rows with equal keys count as one document and do not remove
    each other's words.  A null text has no words, an empty table gives an empty one.  Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    marked = rows.select("doc", F.xxhash64("text").alias("mark"), F.md5("text").alias("digest"))
    first = marked.groupBy("mark", "digest").agg(F.min("doc").alias("first"))
    copies = marked.join(first, ["mark", "digest"]).filter("doc > first").select("doc", "mark")

    found = _anchor_rows(rows.select(F.xxhash64("text").alias("mark"), "text"), window)
    index = found.filter("indexed").groupBy("anchor").agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    hits = found.join(index, "anchor").filter("low != mark OR high != mark")
    hits = hits.groupBy("mark").agg(F.collect_set("anchor").alias("hits"))
    hits = hits.join(first, "mark").groupBy(F.col("first").alias("doc")).agg(F.flatten(F.collect_list("hits")).alias("hits"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            held = batch.column("hits")
            for i, (doc, text) in enumerate(zip(batch.column("doc").to_pylist(), text_column(batch, "text"))):
                hashes = word_hashes(text.split()) if held[i].is_valid else ()
                if len(hashes) < window:
                    continue
                near = _near_hits(hashes, held[i].values.to_numpy(), window)
                runs.append(np.unique(signed(window_hashes(hashes, window))[near]))
                owners.append(np.full(len(runs[-1]), doc, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(runs)), pa.array(np.concatenate(owners))], ["run", "doc"])

    # An outer join, like the last one, so that both use the same shuffled texts.
    near = rows.join(hits, "doc", "left").select("doc", "text", "hits").mapInArrow(windows, "run bigint, doc bigint")
    earliest = near.groupBy("run").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low != high")
    repeated = near.join(earliest, "run").filter("low < doc").select("doc", "run")
    repeated = repeated.unionByName(copies, allowMissingColumns=True).groupBy("doc").agg(
        F.collect_set("run").alias("runs"), F.collect_set("mark").alias("copied"))
    # No runs are listed for a copy of a whole earlier text: every run of it is a repeat.
    runs = F.when(F.array_contains("copied", F.xxhash64("text")), F.array().cast("array<bigint>")).when(
        F.size("runs") > 0, F.col("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            held = batch.column("runs")
            for i, text in enumerate(text_column(batch, "text")):
                words = text.split()
                totals.append(len(words))
                if held[i].is_valid and len(words) >= window:
                    runs = held[i].values.to_numpy()
                    again = np.full(len(words) - window + 1, True)
                    if len(runs):
                        again = np.isin(signed(window_hashes(word_hashes(words), window)), runs)
                    covered = np.cumsum(np.pad(again.astype(np.int64), (0, window))
                                        - np.pad(again.astype(np.int64), (window, 0)))[: len(words)] > 0
                    words = [word for word, gone in zip(words, covered.tolist()) if not gone]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept_text"])

    schema = "doc bigint, n_words bigint, n_removed bigint, kept_text string"
    return rows.join(repeated, "doc", "left").select("doc", "text", runs.alias("runs")).mapInArrow(cut, schema).withColumnRenamed(
        "doc", key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of an earlier one, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
