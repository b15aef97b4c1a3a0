"""Encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from quarry.llm.pieces import Encoder, decode, decode_lists, load_vocabulary, piece_report

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(MODEL)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def ids_of(encoder, text):
    return memoryview(encoder.encode(text)).cast("i").tolist()


ODD = [
    "", " ", "  ", "\n", "\n\n a", " leading", "trailing ", "a  b   c", " " * 37 + "x", " " * 40, "▁", "a▁b ▁ c",
    "\t\r\n", "\0", "日本語のテキスト", "é́ \U0001F600\U0001F600", "<s> </s> <unk> <0x0A>", "x" * 5000,
    "ab" * 700 + " " * 100 + "\n" * 50, "aaaaaaaaaaaaa", "1234567890" * 5, "https://example.org/a?b=c&d=%20",
]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(encoder, vocabulary, library, text):
    ids = ids_of(encoder, text)
    assert ids == library.encode(text)
    assert decode(ids, vocabulary) == library.decode(ids)


def test_random_texts(encoder, vocabulary, library):
    draw = random.Random(5)
    letters = ["ab ", "the in\n", "01 .,", " \n▁", "aeiou tnsr", "".join(map(chr, range(32, 0x250))), "xyz日本\U0001F600 "]
    for _ in range(4000):
        text = "".join(draw.choices(draw.choice(letters), k=draw.randrange(60)))
        assert ids_of(encoder, text) == library.encode(text)


def test_joined_pieces(encoder, library):
    """Pieces of the vocabulary side by side, which a greedy choice often gets wrong."""
    draw, pieces = random.Random(6), list(load_vocabulary(MODEL).ids)
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 8))).replace("▁", " ")
        assert ids_of(encoder, text) == library.encode(text)


def test_decodes_any_ids(vocabulary, library):
    draw = random.Random(7)
    for _ in range(4000):
        ids = draw.choices(range(draw.choice([300, 32_000])), k=draw.randrange(8))
        assert decode(ids, vocabulary) == library.decode(ids)


def test_decoding_many_texts_needs_little_memory(vocabulary):
    """Beside the ids and the texts, only the ids of one text may lie in memory as Python numbers."""
    ids = pa.array(np.full(500_000, vocabulary.ids["a"], np.int32))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, 500_001, 500, dtype=np.int32)), ids)
    tracemalloc.start()
    try:
        texts = decode_lists(lists, vocabulary)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts.to_pylist() == ["a" * 500] * 1000
    assert peak < 3_000_000


def expected(library, text):
    ids = library.encode(text or "")
    digests = (",".join(map(str, ids)), library.decode(ids))
    return (len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in digests))


def test_report_equals_library(documents, texts, library):
    got = {row.doc_id: tuple(row)[1:] for row in piece_report(documents, MODEL).collect()}
    assert got == {doc_id: expected(library, text) for doc_id, text in texts}


def test_odd_rows(odd_documents, library):
    got = sorted(map(repr, (tuple(row) for row in piece_report(odd_documents, MODEL).collect())))
    rows = odd_documents.select("doc_id", "text").collect()
    assert got == sorted(repr((row.doc_id, *expected(library, row.text))) for row in rows)
    assert piece_report(odd_documents.limit(0), MODEL).count() == 0
