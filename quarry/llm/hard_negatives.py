"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

The search is exact and runs on an inverted multi-index. Vectors are cut in half, and each half
has a codebook, so a pair of codes names a cell. For an anchor, a code's bound is the score of its
centre plus the most that any vector of that code can add. A heap walks through the cells by
falling sums of their two bounds and stops once no later cell can change what was found.

Rows are dealt into blocks by hash, and every block of anchors meets every block of rows; a task
never holds more than one of each. The best rows of all blocks are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

SCALE = 256
CODES = 16
# Rows that codebooks are fitted on at most. They only shape the cells; every row is indexed.
FITTED = 4096
ROWS, ANCHORS = 1 << 14, 1 << 13
# Rows of neighbouring cells that are scored at once.
SCORED = 1 << 11
FOUND = "anchor_id long, key long, found_id long, score long"
ANY = (-(1 << 62), 1 << 62)


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``vec_id, label, values``: one row per id, components as whole 256ths. Rows without an id,
    label or vector or with a component that is null or not finite are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    values = F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", values.alias("values"))).alias("row"))
    return one.select(F.col("vec_id").cast("long"), F.col("row.label").cast("long").alias("label"), "row.values")


def codebook(points: np.ndarray, codes: int, steps: int = 10) -> np.ndarray:
    """Centres of up to ``codes`` clusters, by k-means."""
    random = np.random.default_rng(1)
    centres = points[random.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(steps):
        nearest = nearest_codes(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_codes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def falling_sums(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of places in two lists with the sum of their values, largest sums first."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    one, two = first[rows].tolist(), second[columns].tolist()
    heap = [(-one[0] - two[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(rows[i]), int(columns[j])
        if j + 1 < len(two):
            heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))


class Cells:
    """The rows of one block by cell, and how far they lie from the centres of their codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, books: list[np.ndarray]):
        self.half, self.books = books[0].shape[1], books
        halves = values[:, : self.half], values[:, self.half :]
        codes = [nearest_codes(points, book) for points, book in zip(halves, books, strict=True)]
        self.reach = [np.zeros(len(book)) for book in books]
        for points, book, code, reach in zip(halves, books, codes, self.reach, strict=True):
            np.maximum.at(reach, code, np.linalg.norm(points - book[code], axis=1))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Upper bound of the scores, first and last row of the cells that have rows."""
        halves = anchor[: self.half], anchor[self.half :]
        bounds = [book @ half + np.linalg.norm(half) * reach for book, half, reach in zip(self.books, halves, self.reach)]
        for bound, i, j in falling_sums(*bounds):
            cell = i * len(self.books[1]) + j
            if self.starts[cell] < self.starts[cell + 1]:
                yield bound, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same: bool, ranges: list[tuple[int, int]], most: int):
        """For each range of scores, the best ``most`` rows in it as ``(-score, id)``, among those
        of the anchor's own label or of all others."""
        best: list[list[tuple[int, int]]] = [[] for _ in ranges]
        needed = [low for low, _ in ranges]
        waiting, size = [], 0

        def score() -> None:
            rows = np.concatenate([np.arange(*span) for span in waiting])
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)]
            scores = np.rint(self.values[rows] @ anchor).astype(np.int64)
            for at, (_, high) in enumerate(ranges):
                inside = np.flatnonzero((scores >= needed[at]) & (scores <= high))
                if len(inside):
                    new = zip((-scores[inside]).tolist(), self.ids[rows[inside]].tolist())
                    best[at] = heapq.nsmallest(most, [*best[at], *new])
                    if len(best[at]) == most:
                        needed[at] = -best[at][-1][0]

        for bound, start, stop in self.by_bound(anchor):
            # Scores are whole numbers, so half a point covers all rounding of the bound.
            if bound + 0.5 < min(needed):
                break
            waiting.append((start, stop))
            size += stop - start
            if size >= SCORED:
                score()
                waiting, size = [], 0
        if waiting:
            score()
        return best


def best_in_ranges(index: DataFrame, anchors: DataFrame, books: list[np.ndarray], same: bool, most: int) -> DataFrame:
    """``anchor_id, key, found_id, score, rank``: for every anchor and each of its ``ranges(key,
    low, high)``, the ``most`` best rows with a score in it; ties by smaller id."""
    def numbers(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).to_numpy()

    def vectors(table: pa.Table) -> np.ndarray:
        flat = table.column("values").combine_chunks().flatten().to_numpy()
        return flat.reshape(table.num_rows, -1).astype(np.float64)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            cells = Cells(numbers(rows, "vec_id"), numbers(rows, "label"), vectors(rows), books)
            wanted = zip(numbers(asked, "vec_id").tolist(), numbers(asked, "label").tolist(), vectors(asked), asked.column("ranges"))
            for anchor_id, label, anchor, ranges in wanted:
                ranges = ranges.as_py()
                results = cells.search(anchor_id, label, anchor, same, [(r["low"], r["high"]) for r in ranges], most)
                for own, result in zip(ranges, results, strict=True):
                    found += [(anchor_id, own["key"], found_id, -score) for score, found_id in result]
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        return pa.table(list(map(pa.array, columns)), names=["anchor_id", "key", "found_id", "score"])

    blocks = index.agg(F.max("block")).first()[0] or 0
    groups = anchors.count() // ANCHORS
    own_group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups + 1)).alias("group")
    rows = index.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups).cast("long"))))
    asked = anchors.select("*", own_group).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks).cast("long"))))
    asked = asked.toDF(*asked.columns)  # both sides come from one table
    found = rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a condition on ``vec_id``. An
    anchor's positives are the best rows of its label. For each, the negatives are the best rows
    of other labels that score at most as high and at least ``percent`` / 100 of it. A score is the
    inner product of the vectors, components being whole 256ths; ties go to the smaller id. Scores
    are exact below 2**53.

    See ``whole_vectors`` for rows that take no part. Of rows with one id, that with the smallest
    label and vector counts. Shorter vectors are filled with zeros. Positives with a negative score
    have no negatives. An empty table gives no rows.
    """
    vectors = checkpoint(whole_vectors(rows, vector))
    n, length = vectors.agg(F.count("*"), F.max(F.size("values"))).first()
    length = max(length or 0, 2)
    index = vectors.select(
        "vec_id",
        "label",
        F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("values"))).alias("values"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n // ROWS + 1)).alias("block"),
    )
    sample = index.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(FITTED).select("values").toArrow()
    points = np.array(sample.column("values").to_pylist() or [[0] * length], dtype=np.float64)
    books = [codebook(half, CODES) for half in np.split(points, [length // 2], axis=1)]

    def ranges(*found: Column) -> Column:
        return F.struct(*[value.cast("long").alias(name) for name, value in zip(("key", "low", "high"), found, strict=True)])

    anchors = index.filter(is_anchor).drop("block")
    everything = F.array(ranges(F.lit(0), *map(F.lit, ANY))).alias("ranges")
    alike = best_in_ranges(index, anchors.select("*", everything), books, same=True, most=positives)
    alike = checkpoint(alike.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # The least whole score that is not below the given share.
    low = F.expr(f"({percent} * positive_score + 99) div 100")
    asked = (
        alike.filter("positive_score >= 0")
        .groupBy("anchor_id")
        .agg(F.collect_list(ranges(F.col("positive_id"), low, F.col("positive_score"))).alias("ranges"))
    )
    anchors = anchors.join(asked, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    others = best_in_ranges(index, anchors, books, same=False, most=negatives)
    return others.withColumnRenamed("key", "positive_id").join(alike, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
