"""Token alignment against a plain walk over both lists of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from clickmill.llm import alignment
from clickmill.llm.vocabulary import tokenizer_file

# Made-up texts with odd spaces, special strings, split characters and a text that its pieces do not spell.
TEXTS = [
    None, "", " ", "one", "one two  three ", "a▁b", "\n\n a\tb\r\n", "x\x00 y", "<|endoftext|> a</s><s>", "naïve 東京 😀😀 ｶ①",
    "word " * 3000 + "end", "1234567.89", "one",
]


def expected_rows(texts):
    """Rows by the definition: all tokens, groups and links one by one."""
    library = Tokenizer.from_file(tokenizer_file())
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    characters = {}
    for byte in range(256):  # the tokenizer itself tells which character stands for a byte
        shown = byte if 33 <= byte < 127 or 161 <= byte < 173 or byte > 173 else None
        characters[chr(shown) if shown else chr(256 + sum(c > chr(255) for c in characters))] = byte
    groups = {}
    for doc, text in texts.items():
        groups[doc] = []
        if not text:
            continue
        ours = [(i, bytes(characters[c] for c in library.id_to_token(i)))
                for i in library.encode(" " + text, add_special_tokens=False).ids]
        theirs = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
        whole = (" " + text).encode()
        if b"".join(b for _, b in ours) != whole or b"".join(b for _, b in theirs) != whole:
            continue
        at = [0, 0]
        group = ([], [])
        while ours or theirs:
            side = 0 if ours and (at[0] <= at[1] or not theirs) else 1
            number, data = (ours, theirs)[side].pop(0)
            at[side] += len(data)
            group[side].append(number)
            if at[0] == at[1]:
                groups[doc].append(group)
                group = ([], [])
    held = Counter()
    for found in groups.values():
        held.update({(a, b) for one, other in found for a in one for b in other})
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    rows = {}
    for doc, found in groups.items():
        links = [(a, b) for one, other in found for a in one for b in other]
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in found)
        rows[doc] = (
            sum(len(one) for one, _ in found), sum(len(other) for _, other in found), len(found), len(links),
            sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if found else "")
    return rows


def test_common_ends_in_pieces():
    rng = random.Random(4)
    for _ in range(300):
        one, other = (np.array(sorted(rng.sample(range(60), rng.randrange(40))), np.int64) for _ in range(2))
        places = alignment.common_ends(one, other, rng.randrange(1, 9))
        common = np.intersect1d(one, other)
        assert one[places[0] - 1].tolist() == other[places[1] - 1].tolist() == common.tolist()


def test_odd_texts_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 30)
    rows = [(n, text, "x", [n]) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, links string, pairs array<int>").repartition(2)
    found = alignment.align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected_rows(dict(enumerate(TEXTS)))
    empty = alignment.align_documents(docs.limit(0), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    assert empty.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {row[0]: tuple(row)[1:] for row in alignment.aligned_documents(spark, folder).collect()}
    assert found == expected_rows(texts)
