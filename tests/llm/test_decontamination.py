import hashlib
import re

from quarry.llm import decontamination
from quarry.llm.decontamination import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items):
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for first in range(len(own) - size + 1) if own else ():
            windows.setdefault(tuple(own[first : first + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc_id, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for first in range(len(own) - size + 1):
                owners = windows.get(tuple(own[first : first + size]))
                if owners:
                    hit.update(range(first, first + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc_id, len(own), len(hit), len(found), digest, bool(hit)


def compare(spark, documents, items):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    found = contamination_report(docs, spark.createDataFrame(items, "item_id string, text string"))
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == sorted(plain_search(documents, items), key=str)
    return rows


def test_equals_plain_search(spark, texts, sf001):
    items = [tuple(map(str, r)) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    assert sum(row[-1] for row in compare(spark, texts, items)) > 5


ITEMS = [
    ("a", " ".join(f"w{i}" for i in range(14))), ("b", "Short é item"), ("c", "one"), ("d", None),
    ("e", "..."), ("a2", " ".join(f"w{i}" for i in range(14))), ("f", "x x x x x x x x x x x x"),
]
DOCUMENTS = [
    (1, "pre " + "-".join(f"W{i}" for i in range(2, 12)) + " post"), (2, "SHORT É item short é item"),
    (3, "One, two"), (4, None), (5, ""), (6, "x " * 30), (7, "w0 w1 w2"), (7, "one"), (8, "short é"),
]


def test_short_items_repeats_and_nulls(spark):
    compare(spark, DOCUMENTS, ITEMS)


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    whole = decontamination.pattern_blocks
    monkeypatch.setattr(decontamination, "pattern_blocks", lambda items, **_: whole(items, block_words=12))
    compare(spark, DOCUMENTS, ITEMS)


def test_clean_documents_stay_as_they_are(spark, odd_documents):
    none = spark.createDataFrame([], "item_id string, text string")
    kept = drop_contaminated(odd_documents, none)
    assert kept.schema == odd_documents.schema
    assert kept.count() == odd_documents.count()
    item = spark.createDataFrame([("a", "another text under a used id")], "item_id string, text string")
    assert drop_contaminated(odd_documents, item).count() == odd_documents.count() - 1
