import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language_model import (
    distinct_pairs,
    follow_probabilities,
    hash_texts,
    run_text_scores,
    score_texts,
    single_words,
)
from quarry.llm.words import hash_all_words, split_words

END = b""


def words(text):
    return [*(text or "").encode().lower().split(), END]


def test_base_scores_equal_plain_counts_and_the_model_beats_them(spark, sf001, texts):
    counts = Counter()
    for doc_id, text in texts:
        if zlib.crc32(str(doc_id).encode()) % 7 != 2:
            counts.update(words(text))
    total = sum(counts.values())
    found = {r.doc_id: r for r in run_text_scores(spark, sf001).collect()}
    assert len(found) == len(texts)
    held_out = []
    for doc_id, text in texts:
        own, row = words(text), found[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.train_tokens == total
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert row.base_score == pytest.approx(base)
        if row.held_out:
            held_out.append((row.score, row.base_score))
    assert sum(s for s, _ in held_out) > 0.9 * sum(b for _, b in held_out)
    assert sum(s > b for s, b in held_out) > 0.8 * len(held_out)


def test_probabilities_sum_to_one():
    random = np.random.default_rng(4)
    counts = random.poisson(random.gamma(0.3, 20, (12, 12)))
    counts[3] = 0
    house, dish = np.indices(counts.shape).reshape(2, -1)
    own, back = follow_probabilities(house, dish, counts.ravel())
    single = np.array([50, 9, 1, 1, 1, 2, 2, 3, 7, 8, 9, 7, 0])  # the last one is any new word
    base = single_words(single, 100, 12, 0.4)
    assert base.sum() == pytest.approx(1)
    follow = (own + back * base[dish]).reshape(12, 12)
    assert (follow > 0).all()
    assert follow.sum(axis=1) + back.reshape(12, 12)[:, 0] * base[12] == pytest.approx(np.ones(12))


def test_frequent_words_have_a_restaurant_for_each_class_of_earlier_words():
    texts = [b"a the x", b"b the x", b"c the x", b"d the x", b"e the x", b"the x", b"the x"]
    words, _ = hash_texts(texts)
    the, x = hash_all_words([b"the x"])[0]
    plain = distinct_pairs(words, 5, np.zeros((0, 2), np.uint64))[2][words == x]
    split = distinct_pairs(words, 5, np.array([[the, 1000]], np.uint64))[2][words == x]
    assert len(set(plain)) == 1
    assert len(set(split)) == 6 and split[5] == split[6]


def test_order_of_frequent_words_counts(spark):
    rows = [(i, "a b " * 30) for i in range(50)] + [(100, "a b a b a b"), (101, "b b b a a a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert score[100] > score[101] + 2


def test_odd_rows(spark, odd_documents):
    rows = score_texts(odd_documents, F.col("doc_id") == 5).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_tokens == 1 for r in rows if r.doc_id in (2, 3, 4))
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(odd_documents.limit(0), F.lit(False)).count() == 0
    assert score_texts(odd_documents, F.lit(True)).filter("n_known = 0").count() == odd_documents.count()


def test_hashes_tell_words_apart_wherever_they_stand(texts):
    """Equal hashes exactly for equal words, also for words longer than what is hashed at once."""
    long = b"ab" * 60_000
    own = [(text or "").encode() for _, text in texts] + [b"", b" \t ", b"A a\x0bB\x0cb", long + b" x " + long, long + b"a"]
    hashes, lengths = hash_all_words(own)
    cut = [split_words(text) for text in own]
    assert lengths.tolist() == [len(words) for words in cut]
    pairs = set(zip(hashes.tolist(), [word for words in cut for word in words], strict=True))
    assert len(pairs) == len({word for _, word in pairs}) == len({value for value, _ in pairs})
    assert hash_all_words([])[0].tolist() == []
