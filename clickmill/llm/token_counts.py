"""Count byte-level BPE tokens with a finite-state transducer compiled from the vocabulary.

Reading a piece of text symbol by symbol, only a few facts decide how it is
tokenized: which token starts are still open (the text since then begins some
token), which token ended before each, and how many tokens that was ago.  These
facts are the transducer's state.  Each transition carries the change in the
number of tokens, so a piece's count is the sum along its path.  States are
compiled when a text first reaches them.

A long text is read in chunks.  A chunk's entry state is unknown, but every
entry state leads to the same state after the chunk's first sure break, so its
state map is three values: the head before that break, the count between the
breaks, and the tail left open after the last.  Maps compose associatively and
are combined pairwise, like a prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm.vocabulary import tokenizer_file

CHUNK_CHARS = 1 << 16
#: Transitions and word counts that a worker keeps before it starts afresh; about 200 MB.
MAX_TRANSITIONS = 200_000
MAX_WORDS = 500_000
#: A new piece always starts at a single space before a visible character.
BREAK = re.compile(r"(?= \S)")


class Transducer:
    """Counts the tokens of one piece; ``vocabulary`` and ``merge`` describe the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        # The vocabulary as a tree: for each node its children by symbol and, under "", its token.
        self._tree: list[dict] = [{}]
        for token in tokenizer.get_vocab(with_added_tokens=False):
            node = 0
            for symbol in token:
                if symbol not in self._tree[node]:
                    self._tree[node][symbol] = len(self._tree)
                    self._tree.append({})
                node = self._tree[node][symbol]
            self._tree[node][""] = token
        self._adjacent: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state lists its open starts: (node of the tree, token before, tokens since).
        self._states = [((0, "", 0),)]
        self._numbers = {self._states[0]: 0}
        self._moves: dict[tuple[int, str], tuple[int, int]] = {}

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether the tokenizer leaves the two tokens as they are when they meet."""
        known = self._adjacent.get((before, token))
        if known is None:
            if len(self._adjacent) > MAX_TRANSITIONS:
                self._adjacent.clear()
            made = [t.value for t in self._model.tokenize(before + token)]
            known = self._adjacent[before, token] = made == ([before, token] if before else [token])
        return known

    def _compile(self, number: int, symbol: str) -> tuple[int, int]:
        tree = self._tree
        grown = [(tree[node][symbol], before, since) for node, before, since in self._states[number]
                 if symbol in tree[node]]
        last, gain = next(
            (tree[node][""], since + 1) for node, before, since in grown
            if "" in tree[node] and self._may_follow(before, tree[node][""])
        )
        state = (*((node, before, since - gain) for node, before, since in grown
                   if len(tree[node]) > ("" in tree[node])), (0, last, 0))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        move = self._moves[number, symbol] = (self._numbers[state], gain)
        return move

    def count(self, piece: str) -> int:
        if len(self._moves) > MAX_TRANSITIONS:
            self._reset()
        state = total = 0
        moves = self._moves
        for symbol in piece:
            state, gain = moves.get((state, symbol)) or self._compile(state, symbol)
            total += gain
        return total


class StateMap(NamedTuple):
    """What a chunk does to any entry state; ``tail`` is None if the chunk has no sure break."""

    head: str
    count: int
    tail: str | None


class TokenCounter(dict):
    """Token counts of whole texts, equal to the tokenizer's own encoding without special tokens added.

    As a dict it remembers the counts of words, that is of texts between sure breaks.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._transducer = Transducer(self._tokenizer)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        parts = self._special.split(word)
        pieces = (piece for part in parts if part
                  for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(part))
        self[word] = count = len(parts) - 1 + sum(map(self._transducer.count, pieces))
        return count

    def _closed(self, text: str) -> int:
        """Tokens of a text whose ends are sure breaks."""
        return sum(map(self.__getitem__, BREAK.split(text)))

    def state_map(self, chunk: str) -> StateMap:
        head, *middle = BREAK.split(chunk)
        tail = middle.pop() if middle else None
        return StateMap(head, sum(map(self.__getitem__, middle)), tail)

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        if left.tail is None:
            return StateMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return StateMap(left.head, left.count, left.tail + right.head)
        return StateMap(left.head, left.count + self._closed(left.tail + right.head) + right.count, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        maps = [self.state_map(text[at: at + chunk_chars]) for at in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i: i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum(self._closed(m.head) + m.count + self._closed(m.tail or "") for m in maps)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_bytes and n_tokens of the whole text.

    ``tokenizer`` is the path, on every worker, of a byte-level BPE tokenizer
    file.  A null text counts as empty and has no tokens; repeated rows and
    keys stay as they are; other columns are not read.
    """
    schema = f"key {dict(docs.dtypes)[key]}, n_bytes bigint, n_tokens bigint"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64())
            counts = pa.array([counter.count(t) if t else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, schema).withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > limit)
