"""Encode texts as SentencePiece ids and decode them again.

A byte-pair encoding has a useful property: every prefix of a text ends in one
certain token, whatever follows, and an encoding is right exactly if all its
neighbouring tokens are.  So one pass over a text fills a table with the last
token of each prefix: of all pieces that end at a place (an automaton lists
them), it is the one that leaves the token before it as it is.  The ids are then
read off backwards, from the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickmill.llm.vocabulary import tokenizer_file

SPACE = "▁"
#: Words and pairs of tokens that a worker remembers before it starts afresh; about 150 MB.
MAX_WORDS = 300_000
MAX_PAIRS = 500_000
#: Longer words hardly come again, so they are not remembered.
MAX_WORD_CHARS = 64
NEVER = float("-inf")
#: Words with the spaces before them, and texts in which a word may have other than one.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNEVEN = re.compile(f"^ |  | \\Z|{SPACE}")
#: Texts that are held as ids at a time; each list of them goes to Spark at once.
ROWS_AT_ONCE = 500


class PackedTokens(dict):
    """The id of each piece as a 32-bit integer; for a character without a piece, the ids of its bytes."""

    def __init__(self, model: SentencePieceProcessor):
        self._bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._bytes)):
            raise ValueError("the model has no pieces for single bytes")
        super().__init__((model.id_to_piece(i), np.int32(i).tobytes()) for i in range(model.get_piece_size()))

    def __missing__(self, character: str) -> bytes:
        return np.array([self._bytes[byte] for byte in character.encode()], np.int32).tobytes()


class PieceEncoder(dict):
    """Encodes texts as the sentencepiece library does with a BPE model that has byte fallback.

    As a dict it remembers the ids of words, packed as 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        characters = set("".join(self._scores))
        self._packed = PackedTokens(model)
        # Words can be encoded apart if no piece goes on with a space after another character.
        self._apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._scores)
        self._growths: dict[str, list[tuple[float, str, str]]] = {}
        self._follows: set[tuple[str, str]] = set()
        self._clashes: set[tuple[str, str]] = set()
        self._automaton = Automaton()
        for piece in {*characters, *self._scores}:
            if len(self._growth(piece)[-1][1]) == len(piece):
                self._automaton.add_word(piece, (len(piece), piece))
        self._automaton.make_automaton()

    def _growth(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges that build a piece: the score of each, and the parts at both ends before it."""
        if piece not in self._growths:
            parts, steps = list(piece), []
            while True:
                score, at = max(((self._scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                                default=(NEVER, 0))
                steps.append((score, parts[0], parts[-1]))
                if score == NEVER:
                    break
                parts[-at: 2 - at] = [parts[-at] + parts[1 - at]]
            self._growths[piece] = steps
        return self._growths[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens both come about, and no merge ever joins parts of the two."""
        one, other = iter(self._growth(left)), iter(self._growth(right))
        (left_score, _, end), (right_score, start, _) = next(one), next(other)
        while True:
            meeting = self._scores.get(end + start, NEVER)
            # The best merge comes first; of equals, the leftmost.
            if meeting > left_score and meeting >= right_score:
                return False
            if left_score == right_score == NEVER:
                return True
            if left_score >= right_score:
                left_score, _, end = next(one)
            else:
                right_score, start, _ = next(other)

    def _fits(self, before: str | None, piece: str) -> bool:
        """Whether a piece can follow the token before it, if there is one."""
        if len(self._follows) + len(self._clashes) > MAX_PAIRS:
            self._follows.clear()
            self._clashes.clear()
        fits = not before or self._stay_apart(before, piece)
        (self._follows if fits else self._clashes).add((before, piece))
        return fits

    def __missing__(self, word: str) -> bytes:
        # The last token of each prefix, by the place of its last character; the empty prefix comes at the end.
        # None stands for a character that is in no piece: it is a token of its own that nothing joins.
        last: list[str | None] = [None] * len(word) + [""]
        follows, clashes = self._follows, self._clashes
        for at, (size, piece) in self._automaton.iter(word):
            if last[at] is None:
                pair = last[at - size], piece
                if pair in follows or (pair not in clashes and self._fits(*pair)):
                    last[at] = piece
        tokens, at = [], len(word) - 1
        while at >= 0:
            token = last[at] or word[at]
            tokens.append(self._packed[token])
            at -= len(token)
        packed = b"".join(reversed(tokens))
        if len(word) <= MAX_WORD_CHARS:
            if len(self) > MAX_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def packed(self, text: str) -> bytes:
        """All ids of a text, as 32-bit integers."""
        if not text:
            return b""
        if not self._apart:
            words = [SPACE + text.replace(" ", SPACE)]
        elif UNEVEN.search(text):
            words = WORD.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ROWS_AT_ONCE) for batch in batches for first in range(0, batch.num_rows, ROWS_AT_ONCE))


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", end: bool = True) -> DataFrame:
    """Per row of ``docs``: key and ``piece_ids``, the ids of the whole text.

    ``model`` is the path, on every worker, of a BPE model with byte fallback that
    leaves texts as they are but for spaces.  With ``end`` the model's end id
    comes last.  A null text counts as empty and has no other ids.  Texts of any
    length are encoded whole; repeated rows and keys stay as they are, other
    columns are not read, and an empty table gives an empty table.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        last = np.array([_model(model).eos_id()] if end else [], np.int32).tobytes()
        for batch in _slices(batches):
            packed = [encoder.packed(text) + last for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = np.frombuffer(b"".join(packed), np.int32)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["key", "piece_ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(docs.dtypes)[key]}, piece_ids array<int>"
    return rows.mapInArrow(encoded, schema).withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "piece_ids") -> DataFrame:
    """Per row: key, the ids and ``decoded``, the text that the model gives for them.

    Null or empty ids give an empty text.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _model(model)
        for batch in _slices(batches):
            texts = [processor.decode(row) if row else "" for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    schema = f"key {dict(encoded.dtypes)[key]}, ids array<int>, decoded string"
    return rows.mapInArrow(decoded, schema).withColumnsRenamed({"key": key, "ids": ids})


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; returns its number of ids and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(docs, model), model)
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
