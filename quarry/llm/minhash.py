"""MinHash signatures, colliding candidates and exact links between sets of word runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import WordHashes, mix, shingles, split_words
from quarry.session import checkpoint

BINS = 256
GROUP_BLOCK = 1_000
BROADCAST_ROWS = 2_000_000

# For each bin, all bins in a random order of its own: an empty bin copies the first filled one.
_DONORS = np.random.default_rng(7).permuted(
    np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1
)
_FACTORS = np.random.default_rng(8).integers(1 << 63, size=BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def tune_bands(similarity: float, rows: int, missed: float) -> int:
    """Bands of ``rows`` values with which a pair of that similarity is missed at most with
    probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def signature(members: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of sorted distinct hashes: the least value of each of 256 bins.

    Empty bins are densified: each copies the first filled bin in its own random order, so
    two sets agree in any position with the probability of their Jaccard similarity.
    """
    bins = (members >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    values = np.zeros(BINS, dtype=np.uint64)
    values[filled] = members[first]
    if len(filled) < BINS:
        is_empty = np.ones(BINS, dtype=bool)
        is_empty[filled] = False
        empty = np.flatnonzero(is_empty)
        nearest = _DONORS[empty[:, None], filled].argmin(axis=1)
        values[empty] = values[filled[nearest]]
    return values


def minima(members: np.ndarray, length: int) -> np.ndarray:
    """Classic MinHash: the least value under each of ``length`` multiplications. For sets of
    up to some hundred members this is faster than filling empty bins."""
    return (members[:, None] * _FACTORS[:length]).min(axis=0)


def band_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values, for one signature or a table of them."""
    keys = np.arange(bands, dtype=np.uint64)
    banded = values[..., : bands * rows].reshape(*values.shape[:-1], bands, rows)
    for row in range(rows):
        keys = mix(keys + banded[..., row])
    return keys.view(np.int64)


def set_key(members: np.ndarray) -> int:
    """A signed 64-bit key of the whole set; equal sets have equal keys."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes())).view(np.int64))


def colliding_groups(sets: DataFrame) -> DataFrame:
    """``node, group`` for the sets of ``sets(node, bands)`` that may be similar.

    Every set in a bucket is joined to the bucket's least set only, a star instead of all
    pairs; similar sets that share any bucket end up in one group. Sets without a partner are
    left out.
    """
    keys = sets.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    stars = keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(stars).withColumnRenamed("component", "group")


def split_groups(groups: DataFrame, block: int = GROUP_BLOCK) -> DataFrame:
    """Spread large groups: add ``left, right``, the pair of blocks to compare, to ``groups``.

    A group of up to ``block`` sets stays whole. A larger one is cut into blocks, and its sets
    are repeated so that any two of them meet in one pair of blocks.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return (
        groups.join(sizes, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("group", "node", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of similar pairs, one fewer than sets.

    Each set reached is compared with all sets not yet reached, so no similar pair is left
    unconnected, while pairs inside a connected group are not listed.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    marked = np.zeros(int(ids.max()) + 1, dtype=bool)
    waiting = np.ones(len(sets), dtype=bool)
    open_ids, open_owner, left = ids, owner, len(sets)
    links: list[tuple[int, int]] = []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            hub = reached.pop()
            own = ids[ends[hub] - sizes[hub] : ends[hub]]
            marked[own] = True
            common = np.bincount(open_owner[marked[open_ids]], minlength=len(sets))
            marked[own] = False
            similar = waiting & (100 * common >= percent * (sizes + sizes[hub] - common))
            new = np.flatnonzero(similar).tolist()
            waiting[new] = False
            links += [(hub, other) for other in new]
            reached += new
            if 2 * int(waiting.sum()) < left:
                left = int(waiting.sum())
                still = waiting[open_owner]
                open_ids, open_owner = open_ids[still], open_owner[still]
    return links


def exact_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b`` between sets of ``members(group, left, right, node, text)`` whose Jaccard
    similarity over runs of ``size`` words is at least ``percent`` / 100, confirmed on the full
    sets. Texts that do not belong to their ``node`` (repeated ids) are skipped."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, current, nodes = WordHashes(), None, {}

        def links() -> pa.RecordBatch:
            keys = np.array(list(nodes), dtype=np.int64)
            pairs = np.array(spanning_links(list(nodes.values()), percent), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(keys[pairs[:, i]]) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            groups = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for at, group in enumerate(groups):
                if group != current:
                    if len(nodes) > 1:
                        yield links()
                    current, nodes = group, {}
                node = batch.column(3)[at].as_py()
                if node not in nodes:
                    members = shingles(hashes.of(split_words(batch.column(4)[at].as_py())), size)
                    if set_key(members) == node:
                        nodes[node] = members
        if len(nodes) > 1:
            yield links()

    keys = ("group", "left", "right")
    dealt = members.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.select(*keys, "node", F.col("text").cast("binary")).mapInArrow(compare, "a long, b long")


def key_lists(keys: list[np.ndarray]) -> pa.ListArray:
    """A list column of 64-bit keys."""
    ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.array([], np.int64)])))


def similar_sets(
    sets: DataFrame, texts: Callable[[DataFrame], DataFrame], size: int, percent: int
) -> DataFrame:
    """``node, component`` for the sets of ``sets(node, bands, ...)`` with a similar partner.

    ``texts`` joins the text of each node to a table that has the other columns of ``sets``;
    only sets that must be compared are asked for, and few enough of them are broadcast.
    """
    groups = split_groups(colliding_groups(sets)).join(sets.drop("bands"), "node")
    groups = checkpoint(groups)
    wanted = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups
    return connected_components(exact_links(texts(wanted), size, percent))
