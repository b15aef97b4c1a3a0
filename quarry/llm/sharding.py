"""Assign documents to shards by weighted draws down a tree of regions, racks and shards.

At every level each child draws a pseudo-random number from the key and the child's name,
scaled by the child's weight, and the smallest draw wins. A child receives keys in proportion
to its weight, and raising one child's weight moves keys into that child only: nothing moves
between the others. A new region with one shard thus takes rows only into that shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint, read_table

# A tree is a mapping from names to subtrees; a leaf is a pair (shard number, weight).
Tree = Mapping[str, "Tree | tuple[int, float]"]

EIGHT_SHARDS: Tree = {
    "region-0": {
        "rack-0": {"shard-0": (0, 1.0), "shard-1": (1, 1.0)},
        "rack-1": {"shard-2": (2, 1.0), "shard-3": (3, 1.0)},
    },
    "region-1": {
        "rack-2": {"shard-4": (4, 1.0), "shard-5": (5, 1.0)},
        "rack-3": {"shard-6": (6, 1.0), "shard-7": (7, 1.0)},
    },
}
NINE_SHARDS: Tree = {**EIGHT_SHARDS, "region-2": {"rack-4": {"shard-8": (8, 1.0)}}}


def weight(node: Tree | tuple[int, float]) -> float:
    """A leaf's own weight, or the sum over all leaves below."""
    return float(node[1]) if isinstance(node, tuple) else sum(map(weight, node.values()))


def draw_shard(key: Column, tree: Tree | tuple[int, float], path: str = "") -> Column:
    """The shard number that ``key`` draws. Equal keys draw equal shards, nulls included.
    Children of weight zero never win."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = {name: child for name, child in tree.items() if weight(child) > 0}
    if len(children) == 1:
        ((name, child),) = children.items()
        return draw_shard(key, child, f"{path}/{name}")
    draws = []
    for at, (name, child) in enumerate(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight(child))).alias("draw"), F.lit(at).alias("at")))
    winner = F.least(*draws)["at"]
    chosen = None
    for at, (name, child) in enumerate(children.items()):
        below = draw_shard(key, child, f"{path}/{name}")
        chosen = F.when(winner == at, below) if chosen is None else chosen.when(winner == at, below)
    return chosen


def number_within(df: DataFrame, group: str, slot: str) -> DataFrame:
    """Number the rows of each ``group`` gaplessly from 0 without gathering a group.

    Rows are numbered inside each stored partition, and each partition starts where the
    group's earlier partitions end. ``df`` must be checkpointed, so its partitions are fixed.
    """
    placed = df.withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    counts = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_part").orderBy("_row")
    numbered = placed.withColumn("_at", F.row_number().over(inside) - 1)
    joined = numbered.join(
        starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    )
    return joined.withColumn(slot, (F.col("_start") + F.col("_at")).cast("long")).drop(
        "_part", "_row", "_at", "_group", "_of", "_start"
    )


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Shard, slot inside the shard, and the shard in the ``grown`` tree, per document.

    Only ``doc_id`` and ``text`` are read. ``doc_id`` alone decides the shard, so equal texts
    may lie apart and repeated ids lie together. ``size`` is the text's UTF-8 length plus 1; a
    null text counts as empty. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        draw_shard(F.col("doc_id"), tree).alias("shard"),
        draw_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_within(checkpoint(placed), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def run_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of eight, and its shard once a ninth is added."""
    docs = read_table(spark, data_dir, "documents", parse_heavy=False)
    return shard_documents(docs, EIGHT_SHARDS, NINE_SHARDS)
