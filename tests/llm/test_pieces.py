"""Encoding and decoding give what the sentencepiece library gives."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from clickmill.llm.pieces import decode_pieces, document_pieces, encode_pieces
from clickmill.llm.vocabulary import tokenizer_file

# Made-up texts with odd spaces, special strings, unknown characters and a long text without spaces.
TEXTS = [
    None, "", " ", "   ", "one", " one", "one two  three   ", "a▁b ▁", "▁", "\n\n a\tb\r\n", "x\x00 y", "<s> a</s> <unk><0x41>",
    "naïve 東京 😀😀 ｶ①", "word " * 5000 + "end", "aaaaaaaaaaaaaaab" * 2000, "The the THE", "1234567.89",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_odd_and_random_texts(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = TEXTS + ["".join(rng.choice("aab nthe re\n1é▁") for _ in range(rng.randrange(30))) for _ in range(2000)]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 7))) for _ in range(3000)]
    rows = [(n, text, "x", [n]) for n, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, piece_ids array<int>")
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "") + [library.eos_id()]
        assert row.piece_ids == ids, texts[row.doc_id]
        assert row.decoded == library.decode(ids)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert decode_pieces(encode_pieces(docs, model), model).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, model, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    library = SentencePieceProcessor(model_file=model)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {row[0]: tuple(row)[1:] for row in document_pieces(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        ids = library.encode(text) + [library.eos_id()]
        assert found[doc] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                              hashlib.sha256(library.decode(ids).encode()).hexdigest())
