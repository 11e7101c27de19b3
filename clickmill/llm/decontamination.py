"""Find training documents that contain benchmark items, through a BM25 index of the items.

Every passage of every document is a query against the index.  Impacts are
divided by the score an item gets from its own text, so one threshold serves
short and long items.  Block-max WAND skips the items whose upper bound stays
below the threshold.  What it retrieves is then verified: the five-word
shingles of the item's question and answer must occur in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.words import text_column, window_hashes, word_hashes

#: Items in one index, which every worker holds in memory (some 200 MB); more items are searched in rounds.
INDEX_ITEMS = 50_000
BLOCK_ITEMS = 32
SHINGLE = 5
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
K1, B = 1.2, 0.75


class Match(NamedTuple):
    item: Any
    first_word: int
    score: float
    question_overlap: float
    answer_overlap: float


def _shingles(words: list[bytes]) -> np.ndarray:
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE, len(words)) or 1))


class ItemIndex:
    """Postings of items with normalised BM25 impacts, searched passage by passage."""

    def __init__(self, items: list[tuple[Any, bytes, bytes]], threshold: float, overlap: float):
        """``items`` holds (key, question, answer); items without words are left out."""
        split = [(key, WORDS.findall(q.lower()), WORDS.findall(a.lower())) for key, q, a in items]
        split = [item for item in split if item[1] or item[2]]
        self.threshold, self.overlap = threshold, overlap
        self.keys = [key for key, _, _ in split]
        self.parts = [(_shingles(q), _shingles(a), min(SHINGLE, len(q)), min(SHINGLE, len(a))) for _, q, a in split]
        counts = [Counter(q + a) for _, q, a in split]
        lengths = [sum(c.values()) for c in counts]
        self.stride = max(lengths, default=1)
        found = Counter(term for c in counts for term in c)
        self.terms = {term: number for number, term in enumerate(found)}
        usual = sum(lengths) / max(1, len(lengths))
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in found]
        telling: list[list[tuple[int, float]]] = [[] for _ in found]
        self.needed = np.zeros(len(split))
        for item, (count, length) in enumerate(zip(counts, lengths)):
            impacts = {
                term: math.log(1 + (len(split) - found[term] + 0.5) / (found[term] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * length / usual))
                for term, n in count.items()
            }
            own, covered = sum(impacts.values()), 0.0
            for term, impact in sorted(impacts.items(), key=lambda x: (-x[1], x[0])):
                ids, values = self.postings[self.terms[term]]
                ids.append(item)
                values.append(impact / own)
                # The strongest terms; all others together cannot lift an item over the threshold.
                if covered < 0.8:
                    telling[self.terms[term]].append((item, impact / own))
                    covered += impact / own
            self.needed[item] = threshold - (1 - covered) - 1e-9
        self.best = [max(values) for _, values in self.postings]
        self.block_best = [self._block_maxima(*posting) for posting in self.postings]
        sizes = np.array([0, *map(len, telling)], np.int64)
        self._telling_from = np.cumsum(sizes)
        flat = [x for terms in telling for x in terms]
        self._telling_items = np.array([item for item, _ in flat], np.int64)
        self._telling_impacts = np.array([impact for _, impact in flat])

    @staticmethod
    def _block_maxima(ids: list[int], values: list[float]) -> dict[int, float]:
        maxima: dict[int, float] = {}
        for item, value in zip(ids, values):
            block = item // BLOCK_ITEMS
            maxima[block] = max(value, maxima.get(block, 0.0))
        return maxima

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage with these terms: block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # current item, place in the posting, term
        hits = []

        def advance(cursor: list, target: int) -> None:
            ids = self.postings[cursor[2]][0]
            while cursor[1] < len(ids) and ids[cursor[1]] < target:
                cursor[1] += 1
            cursor[0] = ids[cursor[1]] if cursor[1] < len(ids) else math.inf

        while True:
            cursors = sorted(c for c in cursors if c[0] < math.inf)
            bound, pivot = 0.0, None
            for at, cursor in enumerate(cursors):
                bound += self.best[cursor[2]]
                if bound >= self.threshold:
                    pivot = at
                    break
            if pivot is None:
                return hits
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead, block = cursors[: pivot + 1], item // BLOCK_ITEMS
            if sum(self.block_best[c[2]].get(block, 0.0) for c in ahead) < self.threshold:
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
                for cursor in ahead:
                    advance(cursor, min((block + 1) * BLOCK_ITEMS, following))
                continue
            for cursor in ahead:
                advance(cursor, item)
            score = sum(self.postings[c[2]][1][c[1]] for c in ahead if c[0] == item)
            if score >= self.threshold:
                hits.append((item, score))
            for cursor in ahead:
                advance(cursor, item + 1)

    def _promising(self, terms: np.ndarray) -> np.ndarray:
        """Passages in which some item's strongest terms alone leave the threshold in reach."""
        at = np.flatnonzero(terms >= 0)
        sizes = (self._telling_from[1:] - self._telling_from[:-1])[terms[at]]
        if not sizes.sum():
            return np.empty(0, np.int64)
        steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = np.repeat(self._telling_from[terms[at]], sizes) + steps
        slots, items = np.repeat(at // self.stride, sizes), self._telling_items[places]
        keys, group = np.unique(slots * len(self.keys) + items, return_inverse=True)
        sums = np.bincount(group, self._telling_impacts[places])
        # A passage is two slots long; add what the next slot has of the same item.
        following = np.searchsorted(keys, keys + len(self.keys)).clip(max=len(keys) - 1)
        after = np.where(keys[following] == keys + len(self.keys), sums[following], 0.0)
        slots, items = keys // len(self.keys), keys % len(self.keys)
        needed = self.needed[items]
        # An item may begin in the slot before its strongest terms, with words that many items have.
        before = (slots[sums >= needed] - 1).clip(min=0)
        return np.unique(np.concatenate([slots[sums + after >= needed], before]))

    def matches(self, text: bytes) -> list[Match]:
        """The verified items of a whole text, each where it scores best."""
        if not self.keys:
            return []
        words = WORDS.findall(text.lower())
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        found: dict[int, Match] = {}
        for slot in self._promising(terms):
            first = int(slot) * self.stride
            passage = slice(first, first + 2 * self.stride)
            hits = self.search(set(terms[passage][terms[passage] >= 0].tolist()))
            hashes = word_hashes(words[passage]) if hits else None
            for item, score in hits:
                overlaps = []
                for shingles, size in zip(self.parts[item][:2], self.parts[item][2:]):
                    overlaps.append(float(np.isin(shingles, window_hashes(hashes, size)).mean()) if size else 1.0)
                sizes = [len(part) for part in self.parts[item][:2]]
                if min(overlaps) >= 0.5 and np.average(overlaps, weights=sizes) >= self.overlap and (
                        item not in found or score > found[item].score):
                    found[item] = Match(self.keys[item], first, score, *overlaps)
        return list(found.values())


def _indexes(
    items: DataFrame, key: str, question: str, answer: str | None, threshold: float, overlap: float
) -> Iterator[Broadcast]:
    """Indexes over all items, one after another, each of at most some ``INDEX_ITEMS``."""
    if answer is None:
        words = F.split(F.trim(F.coalesce(F.col(question), F.lit(""))), r"\s+")
        half = F.ceil(F.size(words) / 2).cast("int")
        parts = [F.array_join(F.slice(words, 1, half), " "), F.array_join(F.slice(words, half + 1, F.size(words)), " ")]
    else:
        parts = [F.coalesce(F.col(question), F.lit("")), F.coalesce(F.col(answer), F.lit(""))]
    rows = items.select(F.col(key).alias("key"), parts[0].alias("question"), parts[1].alias("answer")).distinct()
    rounds = max(1, math.ceil(rows.count() / INDEX_ITEMS))
    for number in range(rounds):
        part = rows.filter(F.pmod(F.xxhash64("key", "question"), F.lit(rounds)) == number).orderBy("key", "question")
        index = ItemIndex([(r.key, r.question.encode(), r.answer.encode()) for r in part.toLocalIterator()],
                          threshold, overlap)
        yield items.sparkSession.sparkContext.broadcast(index)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    threshold: float = 0.6,
    overlap: float = 0.8,
) -> DataFrame:
    """One row for each document and the benchmark item it contains.

    ``threshold`` is the part of an item's own BM25 score that a passage must
    reach, ``overlap`` the part of its shingles that must occur there, with at
    least half of the question's and half of the answer's.  Without an
    ``answer`` column the second half of the question text counts as the answer.
    Null or empty texts and items without words match nothing; repeated
    documents are reported once for each row; an empty table gives no rows.
    Columns: key, item key, first_word of the passage, score, question_overlap,
    answer_overlap.
    """
    kinds = dict(docs.dtypes)[key], dict(items.dtypes)[item_key]
    schema = (f"key {kinds[0]}, item {kinds[1]}, first_word bigint, score double, question_overlap double,"
              " answer_overlap double")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def matched_by(index: Broadcast) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matched = [(key, *match) for key, text in zip(batch.column(0).to_pylist(), text_column(batch, "text"))
                           for match in index.value.matches(text)]
                if matched:
                    names = ["key", "item", "first_word", "score", "question_overlap", "answer_overlap"]
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(matched, columns=names), preserve_index=False)

        return rows.mapInArrow(found, schema)

    found = map(matched_by, _indexes(items, item_key, question, answer, threshold, overlap))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"key": key, "item": item_key})


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    threshold: float = 0.6,
    overlap: float = 0.8,
) -> DataFrame:
    """The documents, with all their columns, in which :func:`find_leaks` finds no item; needs no shuffle."""
    def without(docs: DataFrame, index: Broadcast) -> DataFrame:
        @F.pandas_udf("boolean")
        def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([not (value and index.value.matches(value.encode())) for value in batch], dtype=bool)

        return docs.filter(clean(F.col(text)))

    for index in _indexes(items, item_key, question, answer, threshold, overlap):
        docs = without(docs, index)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how well it matches."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
