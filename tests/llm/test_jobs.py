"""Each job over whole tables against a plain Python version of what it returns."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from clickmill.llm import (
    decontamination, line_quality, near_duplicates, quality_classifier, repeated_passages, token_counts, token_files,
    warc,
)

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_line_quality(spark, folder, texts):
    found = rows(line_quality.document_line_quality(spark, folder))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i: i + 5])].append(i)
        covered = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        assert found[doc][:6] == expected, doc
        assert not (failed and found[doc][6])


def test_line_quality_keeps_good_documents(spark, folder):
    found = rows(line_quality.document_line_quality(spark, folder))
    labels = rows(spark.read.parquet(f"{folder}/labels.parquet"))
    verdicts = {0: [], 1: []}
    for doc, (quality, _) in labels.items():
        if quality is not None and doc in found and not found[doc][5]:
            verdicts[quality].append(found[doc][6])
    assert sum(verdicts[1]) > 0.99 * len(verdicts[1])
    assert sum(verdicts[0]) < 0.5 * len(verdicts[0])


def test_token_counts(spark, folder, texts, tokenizer):
    found = rows(token_counts.document_token_counts(spark, folder))
    for doc, text in texts.items():
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert found[doc] == (len(text.encode()), count, count > 1024)


def test_token_files(spark, folder, texts, tokenizer):
    found = rows(token_files.document_token_files(spark, folder))
    assert found.keys() == texts.keys()
    start = 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[doc] == (start, len(ids), zlib.crc32(packed))
        start += len(ids)


def test_quality_scores_on_held_out_labels(spark, folder, texts):
    found = rows(quality_classifier.document_quality_scores(spark, folder))
    assert found.keys() == texts.keys()
    labels = rows(spark.read.parquet(f"{folder}/labels.parquet"))
    right = []
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and labels.get(doc, (None,))[0] is not None:
            right.append(predicted == labels[doc][0])
    assert len(right) > 50 and sum(right) > 0.95 * len(right)


def test_near_duplicates(spark, folder, texts):
    found = rows(near_duplicates.near_duplicate_documents(spark, folder))
    sets, holders = {}, defaultdict(list)
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    common = Counter(pair for docs in holders.values() for pair in itertools.combinations(sorted(docs), 2))
    group = {doc: doc for doc in texts}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for (a, b), both in common.items():
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    assert found == {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in texts}


def test_repeated_passages(spark, folder, texts):
    found = rows(repeated_passages.documents_without_repeats(spark, folder))
    first, split = {}, {doc: WORD.findall(text) for doc, text in texts.items()}
    for doc in sorted(texts):
        for i in range(len(split[doc]) - 49):
            first.setdefault(tuple(split[doc][i: i + 50]), doc)
    expected = {}
    for doc, words in split.items():
        gone = {i + j for i in range(len(words) - 49) if first[tuple(words[i: i + 50])] < doc for j in range(50)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert found == expected


def test_leaked_documents(spark, folder, texts):
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_documents(spark, folder).collect()}
    expected = set()
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        if item.text and len(item.text.split()) > 4:
            expected |= {(doc, item.item_id) for doc, text in texts.items() if item.text in text}
    assert expected and expected <= found
    assert len(found) <= 1.2 * len(expected)


def test_page_archives(spark, folder):
    found = rows(warc.page_archives(spark, folder))
    payloads = {row.page_id: (row.html or "").encode()
                for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    expected = {}
    for page, payload in payloads.items():
        again = len(payload) >= 100 and first[payload] != page
        expected[page] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                          first[payload] if again else None)
    assert found == expected
