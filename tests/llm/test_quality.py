import random
import re
from collections import Counter

from quarry.llm.quality import keep_good, quality_report


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, duplicates, len(repeated)


def test_counts_equal_plain_counts(spark, documents, texts):
    found = {r.doc_id: r for r in quality_report(documents).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        counts = plain_counts(text)
        row = found[doc_id]
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_labelled_documents_are_told_apart(spark, sf001, documents):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality_report(documents).join(labels, "doc_id").filter("n_words >= 50")
    right = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert right.get((0, True), 0) <= 0.05 * right[0, False]
    assert right.get((1, False), 0) <= 0.02 * right[1, True]


def test_thresholds_follow_the_source(spark):
    """Texts full of symbols are usual in one source and stand out in the other."""
    pick = random.Random(2)

    def text(share):
        return " ".join(f"w{pick.randrange(10**6)}" + "#" * (pick.random() < share) for _ in range(80))

    rows = [(i, text(0.9), "en", "code") for i in range(400)] + [(400 + i, text(0.0), "en", "news") for i in range(400)]
    rows += [(800, text(0.9), "en", "news"), (801, text(0.9), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_report(docs).filter("not kept").collect()} == {800}


def test_many_poor_texts_do_not_raise_the_threshold(spark):
    """Nearly half of a source is full of symbols."""
    pick = random.Random(3)

    def text(symbols):
        return " ".join(f"w{pick.randrange(10**5, 10**6)}" + "#" * symbols for _ in range(80))

    rows = [(i, text(5 if i % 20 < 9 else 0), "en", "web") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_report(docs).filter("not kept").collect()} == {i for i in range(600) if i % 20 < 9}


def test_odd_rows(spark, odd_documents):
    assert quality_report(odd_documents).count() == odd_documents.count()
    kept = keep_good(odd_documents)
    assert kept.schema == odd_documents.schema
    assert keep_good(odd_documents.limit(0)).count() == 0
    assert all(r.text for r in kept.collect())
