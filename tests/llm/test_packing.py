import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import best_fit, empty_underfull, pack_documents, tokenize_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(rows, lengths):
    """Every token is placed once; sequences are gapless and hold at most 1,024 tokens."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, length in lengths.items():
        own = sorted(pieces[doc_id])
        assert [p for p, _, _ in own] == list(range(-(-length // 1024)))
        assert [s for _, s, _ in own] == [sum(n for _, _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, _, n in own) == length
        assert all(n == 1024 for _, _, n in own[1:])
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    return len(sequences)


def test_documents_are_whole_and_sequences_nearly_full(spark, documents, texts, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    lengths = {doc_id: len(plain.encode(text or "", add_special_tokens=False).ids) + 1 for doc_id, text in texts}
    used = check_sequences(pack_documents(documents, vocabulary).collect(), lengths)
    assert used <= 1.005 * sum(lengths.values()) / 1024


def test_ids_equal_the_plain_tokenizer(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    texts = ["", None, "a<|endoftext|>b", " \n\t é \U0001F600 don't 12½", " " * 1_500_000 + "x", "word " * 3_000]
    rows = tokenize_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), vocabulary).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((r.piece, r.token_ids) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(i for _, i in own), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_exchanges_empty_sequences():
    lengths = np.array([6, 5, 4, 3, 2])
    assert len(empty_underfull([[0, 3], [1, 4], [2]], lengths, 10)) == 2
    pick = random.Random(1)
    for _ in range(200):
        capacity = pick.choice([10, 50])
        lengths = np.array([pick.randrange(1, capacity) for _ in range(pick.randrange(1, 60))])
        start = best_fit(lengths, capacity)
        end = empty_underfull([list(b) for b in start], lengths, capacity)
        assert sorted(p for b in end for p in b) == list(range(len(lengths)))
        assert all(lengths[b].sum() <= capacity for b in end)
        assert len(end) <= len(start)


def test_odd_rows(spark, odd_documents, vocabulary):
    rows = pack_documents(odd_documents, vocabulary).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, None}
    assert pack_documents(odd_documents.limit(0), vocabulary).count() == 0
