"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Both tokenizers cut a text's bytes; where both cut, a group of tokens ends.  Finding
the common cuts means merging two sorted lists of token ends.  The merge is divided
like a path through a grid: a binary search on each diagonal tells how far both
lists have come after so many steps.  So all pieces have the same number of steps,
however the tokens lie in documents, and each is merged by itself.  Groups that
reach over the edge of a piece are closed by the next piece.

All pairs of an A and a B token of one group are linked.  The number of documents
that hold a pair of ids linked is a translation table between the vocabularies.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickmill.llm.vocabulary import tokenizer_file
from clickmill.sources.workspace import work_folder

#: Steps of a piece of the merge.
PIECE_STEPS = 1 << 16
#: Text of the documents that share a list of linked pairs; a longer document has one of its own.
CHUNK_BYTES = 2_000_000
#: Parquet holds back, and a reader loads, a whole row group.  It looks at the size of one only after 100 rows unless
#: told otherwise, and rows of some megabytes would make that a gigabyte.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Words that a worker remembers before it starts afresh; about 100 MB.
MAX_WORDS = 300_000


def cuts_on_diagonals(one: np.ndarray, other: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many entries of ``one`` are among the first ``steps`` of the merged lists, equal ones of ``one`` first."""
    low, high = np.maximum(0, steps - len(other)), np.minimum(steps, len(one))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(steps), bool)
        taken[unsure] = one[middle[unsure]] <= other[(steps - middle)[unsure] - 1]
        low, high = np.where(unsure & taken, middle + 1, low), np.where(unsure & ~taken, middle, high)
    return low


def common_ends(one: np.ndarray, other: np.ndarray, piece: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly rising lists, each after an entry that both have."""
    steps = np.append(np.arange(0, len(one) + len(other), piece), len(one) + len(other))
    of_one = cuts_on_diagonals(one, other, steps)
    of_other = steps - of_one
    found = []
    for first, last, start, stop in zip(of_one, of_one[1:], of_other, of_other[1:]):
        # Of two equal entries the second may be the first of the next piece.
        ends = other[start: stop + 1]
        places = np.searchsorted(ends, one[first:last])
        both = np.flatnonzero(places < len(ends))
        both = both[ends[places[both]] == one[first + both]]
        found.append((first + both + 1, start + places[both] + 1))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _byte_level_entries(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, where visible bytes stand for themselves and others follow 255."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(0x100)} - {*visible})
    byte = {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}
    with open(path) as file:
        ids = json.load(file)["model"]["vocab"]
    entries = [b""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        if all(character in byte for character in token):
            entries[number] = bytes(byte[character] for character in token)
    return entries


def _piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(pieces)]


class WordTokens(dict):
    """The ids of texts under a byte-level BPE file (A) and a SentencePiece model (B).

    No token of either joins text across a single space before a visible character, so
    words are encoded apart.  As a dict this remembers the ids of words, packed as
    32-bit integers, and None for words that their tokens do not spell.
    """

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(byte_level)
        self._tokenizer.encode_special_tokens = True
        self._model = SentencePieceProcessor(model_file=pieces)
        self.entries = _byte_level_entries(byte_level), _piece_entries(self._model)
        inner = any(re.search(r"[^ ] \S", entry.decode(errors="replace")) for entries in self.entries for entry in entries)
        self._uneven = re.compile(r"(?s)." if inner else r"^ | (?:\s|\Z)")

    def _encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """The ids of texts that each follow a space."""
        spaced = [" " + text for text in texts]
        ours = (found.ids for found in self._tokenizer.encode_batch_fast(spaced, add_special_tokens=False))
        for text, *sides in zip(spaced, ours, self._model.encode(texts, num_threads=1)):
            spelled = all(b"".join(map(entries.__getitem__, ids)) == text.encode()
                          for entries, ids in zip(self.entries, sides))
            yield tuple(np.array(ids, np.int32).tobytes() for ids in sides) if spelled else None

    def of_texts(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of each text on both sides; none for empty texts and those that their tokens do not spell."""
        split = [None if self._uneven.search(text) else text.split(" ") for text in texts]
        if len(self) > MAX_WORDS:
            self.clear()
        new = list(set(chain.from_iterable(filter(None, split))) - self.keys())
        self.update(zip(new, self._encode(new)))
        for text, words in zip(texts, split):
            found = list(map(self.__getitem__, words)) if words else list(self._encode([text]))
            yield tuple(map(b"".join, zip(*found))) if text and None not in found else (b"", b"")


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: str):
        self._tokens = WordTokens(byte_level, pieces)
        self.entries = self._tokens.entries
        self._sizes = [np.fromiter(map(len, entries), np.int64, len(entries)) for entries in self.entries]
        # Each id followed by what comes after it in the list of groups: more of its side, or the next side or group.
        self._written = [np.array([f"{number}{mark}" for mark in marks for number in range(len(entries))], object)
                         for entries, marks in zip(self.entries, (",|", ",;"))]

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """For each text its numbers of tokens, groups and links and a digest of its groups; the links of all, in turn."""
        sides = list(zip(*self._tokens.of_texts([text or "" for text in texts.to_pylist()])))
        counts = [np.fromiter(map(len, side), np.int64, len(side)) // 4 for side in sides]
        ids = [np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in sides]
        # Texts lie end to end, so the end of a text is an end on both sides.
        cuts = common_ends(*(np.cumsum(size[side]) for size, side in zip(self._sizes, ids)))
        widths = [np.diff(cut, prepend=0) for cut in cuts]
        group = np.repeat(np.arange(len(cuts[0])), widths[0])
        # Each A token is linked with all B tokens of its group.
        links = widths[1][group]
        behind = np.cumsum(links)
        theirs = np.arange(links.sum()) + np.repeat((cuts[1] - widths[1])[group] - behind + links, links)
        ends = np.cumsum(counts[0])
        total = np.concatenate([[0], behind])
        closed = np.concatenate([[0], np.searchsorted(cuts[0], ends, side="right")])
        return {
            "n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(closed),
            "n_links": total[ends] - total[ends - counts[0]], "digests": self._digests(ids, cuts, widths, ends, closed, group),
            "links": np.repeat(ids[0], links) * len(self.entries[1]) + ids[1][theirs],
        }

    def _digests(self, ids, cuts, widths, ends, closed, group) -> list[str]:
        words = np.empty(len(ids[0]) + len(ids[1]), object)
        last = [np.zeros(len(side), np.int64) for side in ids]
        for flags, cut, written in zip(last, cuts, self._written):
            flags[cut - 1] = len(written) // 2
        words[np.arange(len(ids[0])) + (cuts[1] - widths[1])[group]] = self._written[0][ids[0] + last[0]]
        words[np.arange(len(ids[1])) + np.repeat(cuts[0], widths[1])] = self._written[1][ids[1] + last[1]]
        places = np.concatenate([[0], (cuts[0] + cuts[1])])[closed]
        return [hashlib.sha256("".join(words[first:stop])[:-1].encode()).hexdigest() if first < stop else ""
                for first, stop in zip(places, places[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _chunks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts, as first place and number, of about ``CHUNK_BYTES``."""
    first = held = 0
    for at, size in enumerate(sizes):
        if held and held + size > CHUNK_BYTES:
            yield first, at - first
            first, held = at, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes) - first


def align_chunks(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align all texts; one row for some megabytes of documents.

    ``pairs`` lists the distinct pairs of ids that are linked in the chunk, as
    A id * size of vocabulary B + B id, and ``pair_docs`` how many of its documents
    hold each; ``links`` holds the place in ``pairs`` of every link, document by
    document, as 32-bit integers.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = [len(value.as_buffer() or b"") for value in batch.column(1).cast(pa.binary())]
            for part in (batch.slice(*run) for run in _chunks(sizes)):
                found = aligner.align(part.column(1))
                coded = pa.array(found["links"]).dictionary_encode()
                listed, places = coded.dictionary, coded.indices.to_numpy()
                owner = np.repeat(np.arange(part.num_rows), found["n_links"])
                held = pa.array(owner * len(listed) + places).unique().to_numpy() % max(len(listed), 1)
                counts = [pa.array([found[name]], pa.list_(pa.int64())) for name in ("n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column(0)], pa.list_(part.column(0).type)), *counts,
                     pa.array([found["digests"]], pa.list_(pa.string())), pa.array([listed.to_numpy()], pa.list_(pa.int64())),
                     pa.array([np.bincount(held, minlength=len(listed))], pa.list_(pa.int64())),
                     pa.array([places.astype(np.int32).tobytes()], pa.binary())],
                    ["chunk", "keys", "n_a", "n_b", "n_groups", "n_links", "digests", "pairs", "pair_docs", "links"])
                number += 1

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"chunk bigint, keys array<{dict(docs.dtypes)[key]}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>,"
              " n_links array<bigint>, digests array<string>, pairs array<bigint>, pair_docs array<bigint>, links binary")
    folder = work_folder(docs.sparkSession, "aligned-chunks")
    rows.mapInArrow(aligned, schema).write.option("compression", "zstd").options(**LARGE_ROWS).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def count_pairs(chunks: DataFrame, pieces: int) -> DataFrame:
    """Per linked pair of ids: pair, a_id, b_id, ``docs`` that hold it, and whether no pair of its A id has more.

    ``pieces`` is the size of vocabulary B; an A id has at most so many pairs.
    """
    held = chunks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("held")).groupBy(
        F.col("held.pairs").alias("pair")).agg(F.sum("held.pair_docs").alias("docs"))
    a_id = F.floor(F.col("pair") / pieces)
    counted = held.select("pair", a_id.alias("a_id"), F.pmod("pair", F.lit(pieces)).alias("b_id"), "docs")
    return counted.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a_id")))


def align_documents(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``byte_level`` and ``pieces`` are the paths, on every worker, of a byte-level BPE
    file and a SentencePiece model.  ``n_best`` counts links whose pair is the most
    frequent of its A id, ``count_sum`` adds up the documents that hold each link's
    pair.  Texts that are null or empty, or that their tokens do not spell, have no
    tokens: all numbers are 0 and the digest is an empty text.  Repeated rows count
    as documents of their own; other columns are not read.
    """
    chunks = align_chunks(docs, byte_level, pieces, key, text)
    size = SentencePieceProcessor(model_file=pieces).get_piece_size()
    counts = count_pairs(chunks, size).select("pair", "docs", "best")
    wanted = chunks.select(F.col("chunk").alias("asked_by"), F.posexplode("pairs").alias("place", "pair")).join(
        counts, "pair")
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def judged(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("place")
        links = np.frombuffer(documents.column("links")[0].as_buffer(), np.int32)
        numbers = {name: documents.column(name)[0].values for name in names}
        ends = np.cumsum(numbers["n_links"].to_numpy())
        sums = []
        for column in (pairs.column("best").cast(pa.int64()), pairs.column("docs")):
            behind = np.concatenate([[0], np.cumsum(column.to_numpy()[links])]).astype(np.int64)
            sums.append(np.diff(behind[ends], prepend=0))
        return pa.table({"key": documents.column("keys")[0].values, **numbers, "n_best": sums[0], "count_sum": sums[1],
                         "groups_sha256": documents.column("digests")[0].values})

    schema = ", ".join([f"key {dict(docs.dtypes)[key]}", *(f"{name} bigint" for name in [*names, "n_best", "count_sum"]),
                        "groups_sha256 string"])
    described = chunks.select("chunk", "keys", *names, "digests", "links").groupBy("chunk")
    return described.cogroup(wanted.groupBy("asked_by")).applyInArrow(judged, schema).withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model correspond in each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
