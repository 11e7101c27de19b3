"""Write documents as compressed token-id files and read them back in parallel.

One task writes one file of consecutive documents.  A file is a sequence of
shards; each shard starts with a frequency table that its blocks share.  A
block holds whole documents, is encoded by itself and carries a checksum:

    shard:  length of table (u4), table, blocks
    block:  documents (u4), ids (u4), crc32 of the rest (u4), document lengths (u4 each), encoded ids

The list of blocks, with their places, is a Parquet table beside the files.
Readers take blocks from it in any order, on any number of tasks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm.rans import FrequencyTable
from clickmill.llm.storage import locate, new_file
from clickmill.llm.vocabulary import tokenizer_file
from clickmill.sources.workspace import work_folder

#: Ids after which a shard or block is closed at the next end of a document.
SHARD_IDS = 4_000_000
BLOCK_IDS = 200_000
#: Distinct words that are joined to one text for the tokenizer.
WORDS_AT_ONCE = 20_000
#: Texts that may hold a space before something else than a visible character, or the mark that separates words here.
UNEVEN = r"\x00| (?:[\s\v\x{85}\pZ]|\z)"


class WordEncoder:
    """Encodes texts with the tokenizers library, once for each distinct word of a batch.

    Byte-level tokenizers never join text across a single space before a visible
    character, and a token holds that space only as its first character.  So words
    can be encoded apart from their texts, many in a row, and told apart again.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _each(self, words: pa.Array) -> list[np.ndarray]:
        """The ids of each word; all but the first words of texts begin with a space."""
        ids = self._ids("".join(words.to_pylist()))
        begins = np.flatnonzero(self._opens[ids])
        if len(begins) == len(words) and not begins[0]:
            return [ids, np.diff(begins, append=len(ids))]
        apart = list(map(self._ids, words.to_pylist()))
        return [np.concatenate(apart), np.fromiter(map(len, apart), np.int64, len(apart))]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text is empty."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(uneven, "", texts), " ", "\0 "), "\0")
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary, coded.indices.to_numpy()
        # First words of texts come last, so that they do not break up the others.
        order = pc.array_sort_indices(pc.invert(pc.starts_with(words, " ")).cast(pa.int8()))
        later = pc.sum(pc.starts_with(words, " ")).as_py() or 0
        words = words.take(order)
        cuts = [*range(0, later, WORDS_AT_ONCE), *range(later, len(words)), len(words)]
        encoded = [self._each(words[first:last]) for first, last in zip(cuts, cuts[1:])]
        if not encoded:
            return
        ids, sizes = map(np.concatenate, zip(*encoded))
        starts = np.cumsum(sizes) - sizes
        rank = np.empty(len(words), np.int64)
        rank[order.to_numpy()] = np.arange(len(words))
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        for text, is_uneven, first, last in zip(texts, uneven.to_pylist(), [0, *ends], ends):
            if is_uneven:
                yield self._ids(text.as_py())
                continue
            used = rank[places[first:last]]
            lengths = sizes[used]
            after = np.cumsum(lengths)
            yield ids[np.arange(after[-1]) + np.repeat(starts[used] - after + lengths, lengths)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _shard(documents: list[np.ndarray]) -> tuple[bytes, list[tuple[int, bytes]]]:
    """A frequency table and the blocks it encodes, each with its number of ids."""
    joined = np.concatenate(documents)
    table = FrequencyTable.of(np.bincount(joined))
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    ends = np.cumsum(lengths)
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_IDS)) + 1), len(documents)]
    blocks = []
    for first, last in zip(cuts, cuts[1:]):
        if first < last:
            ids = joined[ends[first] - lengths[first]: ends[last - 1]]
            rest = lengths[first:last].astype("<u4").tobytes() + table.encode(ids)
            blocks.append((len(ids), struct.pack("<3I", last - first, len(ids), zlib.crc32(rest)) + rest))
    return table.to_bytes(), blocks


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    order_by: Column | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Encode every text, append ``end_id`` to it, and write all ids under ``folder``.

    Documents are written in ascending order of ``order_by``, or as they lie if
    it is None.  A null text is empty and becomes ``end_id`` alone; repeated
    rows are written as often as they come; other columns are not read.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every worker.
    Returns the table of blocks, which :func:`read_token_files` takes.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if order_by is not None:
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), order_by.alias("place"))
        rows = rows.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    key_type = dict(docs.dtypes)[key]
    columns = ["path", "part", "block", "table_at", "at", "size", "ids", "keys"]
    schema = (f"path string, part int, block int, table_at bigint, at bigint, size bigint, ids bigint,"
              f" keys array<{key_type}>")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, block = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        path, out = None, None
        keys, documents, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal path, out, block, held
            if not documents:
                return
            if out is None:
                path = new_file(folder, part, ".tokens")
                store, inner = locate(path)
                out = store.open_output_stream(inner)
            table, blocks = _shard(documents)
            table_at, taken, listed = out.tell(), 0, []
            out.write(struct.pack("<I", len(table)) + table)
            for ids, data in blocks:
                count = struct.unpack_from("<I", data)[0]
                listed.append((path, part, block, table_at, out.tell(), len(data), ids, keys[taken: taken + count]))
                out.write(data)
                taken, block = taken + count, block + 1
            documents.clear()
            keys.clear()
            held = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*listed), kinds)], columns)

        kinds = None
        for batch in batches:
            kinds = kinds or [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.list_(batch.column(0).type)]
            for key, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                keys.append(key)
                documents.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= SHARD_IDS:
                    yield from flush()
        yield from flush()
        if out is not None:
            out.close()

    listing = f"{folder}/blocks"
    rows.mapInArrow(write, schema).write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


@lru_cache(maxsize=8)
def _table(path: str, at: int) -> FrequencyTable:
    store, inner = locate(path)
    with store.open_input_file(inner) as file:
        file.seek(at)
        return FrequencyTable.from_bytes(file.read(struct.unpack("<I", file.read(4))[0]))


def read_block(path: str, table_at: int, at: int, size: int) -> Iterator[np.ndarray]:
    """The ids of each document of one block; raises if the block is damaged."""
    store, inner = locate(path)
    with store.open_input_file(inner) as file:
        file.seek(at)
        data = file.read(size)
    count, total, checksum = struct.unpack_from("<3I", data)
    if zlib.crc32(data[12:]) != checksum:
        raise ValueError(f"damaged block at {at} in {path}")
    lengths = np.frombuffer(data, "<u4", count, 12)
    ids = _table(path, table_at).decode(data[12 + 4 * count:], total)
    return iter(np.split(ids, np.cumsum(lengths)[:-1]))


def read_token_files(blocks: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each written document: key, start, n_tokens and ids_crc32, all taken from the files.

    ``start`` counts the ids of all documents written before it.  Blocks are
    spread over tasks whatever file they lie in.
    """
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("part_ids"))
    before = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before"))
    within = Window.partitionBy("part").orderBy("block")
    placed = blocks.join(before, "part").withColumn("start", F.col("before") + F.sum("ids").over(within) - F.col("ids"))
    key_type = dict(blocks.dtypes)["keys"].removeprefix("array<").removesuffix(">")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for ids in read_block(row["path"], row["table_at"], row["at"], row["size"])]
                lengths, sums = (np.array(x, np.int64) for x in zip(*found))
                starts = row["start"] + np.cumsum(lengths) - lengths
                keys = pa.array(row["keys"], batch.schema.field("keys").type.value_type)
                yield pa.RecordBatch.from_arrays(
                    [keys, *map(pa.array, (starts, lengths, sums))], ["key", "start", "n_tokens", "ids_crc32"])

    # A stated number of tasks, some ten blocks each: by the size of the list Spark would choose far too few.
    spread = placed.repartition(blocks.count() // 10 + 1, "path", "at").select("path", "table_at", "at", "size", "start", "keys")
    schema = f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return spread.mapInArrow(read, schema).withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in ``doc_id`` order, read them back and describe each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    blocks = write_token_files(docs, work_folder(spark, "token-files"), tokenizer_file(), order_by=F.col("doc_id"))
    return read_token_files(blocks)
