import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import EIGHT_SHARDS, NINE_SHARDS, draw_shard, shard_documents


def test_slots_are_gapless_and_only_the_new_shard_gains(spark, documents, texts):
    rows = shard_documents(documents, EIGHT_SHARDS, NINE_SHARDS).collect()
    content = dict(texts)
    slots = defaultdict(list)
    for row in rows:
        data = (content[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert len(rows) == len(texts) and set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shares_follow_the_weights_and_moves_stay_below_the_changed_node(spark):
    before = {"r0": {"a": {"s0": (0, 1.0)}, "b": {"s1": (1, 1.0)}}, "r1": {"c": {"s2": (2, 2.0)}}}
    after = {"r0": {"a": {"s0": (0, 1.0)}, "b": {"s1": (1, 1.0)}}, "r1": {"c": {"s2": (2, 4.0)}}}
    ids = spark.range(40_000)
    rows = ids.select(draw_shard(F.col("id"), before).alias("x"), draw_shard(F.col("id"), after).alias("y")).collect()
    shares = Counter(r.x for r in rows)
    assert [shares[s] / len(rows) for s in range(3)] == pytest.approx([0.25, 0.25, 0.5], abs=0.02)
    assert all(r.x == r.y or r.y == 2 for r in rows)


def test_odd_rows(spark, odd_documents):
    rows = shard_documents(odd_documents, EIGHT_SHARDS, NINE_SHARDS).collect()
    assert len(rows) == odd_documents.count()
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert {r["size"] for r in rows if r.doc_id in (2, 3)} == {1}
    assert shard_documents(odd_documents.limit(0), EIGHT_SHARDS, NINE_SHARDS).count() == 0
