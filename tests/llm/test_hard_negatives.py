"""Hard negatives against a search through all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining
from quarry.llm.hard_negatives import falling_sums, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, values string, block int"


def plain_search(rows, is_anchor):
    """Every anchor against every row."""
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    found = set()
    for anchor_id, (label, anchor) in usable.items():
        if not is_anchor(anchor_id):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, values)), other, own == label)
            for other, (own, values) in usable.items()
            if other != anchor_id
        )
        for score, positive, _ in [row for row in scored if row[2]][:5]:
            near = [row for row in scored if not row[2] and 80 * -score <= 100 * -row[0] <= 100 * -score]
            for rank, (other_score, negative, _) in enumerate(near[:5], 1):
                found.add((anchor_id, positive, rank, negative, -score, -other_score))
    return found


def mined(df, every):
    rows = hard_negatives(df, F.col("vec_id") % every == 0).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(row) for row in rows}


@pytest.fixture(scope="module")
def embeddings(spark, sf001):
    return spark.read.parquet(f"{sf001}/embeddings.parquet")


def test_equals_plain_search(embeddings, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 200)
    monkeypatch.setattr(mining, "ANCHORS", 20)
    monkeypatch.setattr(mining, "SCORED", 8)
    rows = [(row.vec_id, row.embedding, row.label) for row in embeddings.collect()]
    expected = plain_search(rows, lambda vec_id: vec_id % 10 == 0)
    assert expected and mined(embeddings, 10) == expected


def test_odd_rows(spark):
    """Ties, repeated ids, vectors of different lengths, nulls and values that are not finite."""
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-2, 3, 6).astype(float).tolist(), i % 3) for i in range(150)]
    rows += [(3, [1.0] * 6, 0), (3, [1.0] * 6, 0), (200, [1.0, 1.0], 1), (201, [], 1), (202, None, 1), (203, [1.0], None)]
    rows += [(204, [float("nan")] * 6, 1), (205, [float("inf")] * 6, 1), (206, [None] * 6, 1), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame([(*row, "own", 7) for row in rows], SCHEMA)
    expected = plain_search(rows, lambda vec_id: vec_id % 5 == 0)
    assert expected and mined(df, 5) == expected


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], SCHEMA), 5) == set()
    assert mined(spark.createDataFrame([(0, None, 1, "", 1)], SCHEMA), 5) == set()


def test_cells_come_by_falling_sums():
    draw = np.random.default_rng(4)
    first, second = draw.normal(size=7), draw.normal(size=5)
    walked = list(falling_sums(first, second))
    assert [total for total, _, _ in walked] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in walked}) == 35
