"""Sign a dataset with Merkle trees, so that any single document can be proved unchanged.

Every document becomes a leaf, a digest of its fields. The leaves of a source, in order of their
ids, form a tree in which up to three neighbours share a parent; the roots of all sources, in
order, form another tree in the same way, whose root signs the whole dataset. A document's proof
lists the digests beside its own on the way to the root. Whoever has a copy of the document, the
proof and the root can check the copy without any other document.

Rows are sorted and numbered without gathering a source in one task. On each level, lag and lead
columns at fixed offsets, masked by a node's slot and the length of its run, supply its siblings,
and the first child of every run makes the parent. Proofs then pass from the roots down.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Nodes that a window holds at most; a multiple of ARITY, so no run is cut.
BLOCK = 3**9
ROW_BITS = 33
PATH = "array<struct<before: binary, after: binary>>"


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def as_text(digests: Column) -> Column:
    """Lower-case hexadecimal text, the form in which digests are hashed again."""
    return F.lower(F.hex(digests))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for a null, so that
    no two different rows are hashed as the same text."""
    def framed(value: Column) -> Column:
        data = value.cast("string").cast("binary")
        size = F.concat(F.octet_length(data).cast("string"), F.lit(":")).cast("binary")
        return F.coalesce(F.concat(size, data), F.lit(b"-"))

    return digest(F.concat(*map(framed, fields)))


def number_leaves(leaves: DataFrame, order: Sequence[Column], tree: str) -> DataFrame:
    """Add ``tree, at, size`` to sorted ``leaves``: a number for each value of the column ``tree``
    that ascends with it, the leaf's place there from 0, and the number of leaves there.

    Partitions hold ranges of the sorted rows, so a value with very many rows has several. Only
    the counts per partition and value are gathered by value.
    """
    ordered = checkpoint(leaves.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ordered.select(
        F.struct("*").alias("leaf"),
        F.col(tree).alias("value"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1).alias("row"),
    )
    spans = checkpoint(placed.groupBy("value", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")))
    # One row for each partition.
    parts = spans.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    whole = Window.partitionBy("value")
    spans = spans.join(parts, "part").select(
        F.col("value").alias("_value"),
        F.col("part").alias("_part"),
        "start",
        F.min(F.col("start") + F.col("first")).over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    same = F.col("value").eqNullSafe(F.col("_value")) & (F.col("part") == F.col("_part"))
    at = F.col("start") + F.col("row") - F.col("tree")
    return placed.join(spans, same).select("leaf.*", "tree", at.alias("at"), "size")


def link_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node of ``nodes(tree, at, size, node)`` in
    its run of up to three."""
    near = Window.partitionBy("tree", F.expr(f"at div {BLOCK}")).orderBy("at")
    slot = F.col("at") % ARITY
    length = F.least(F.lit(ARITY), F.col("size") - F.col("at") + slot)

    def side(step, offsets: Sequence[int], inside) -> Column:
        found = [F.when(inside(offset), step("node", offset).over(near)) for offset in offsets]
        return F.concat(*[F.coalesce(node, F.lit(b"")) for node in found])

    return nodes.withColumns(
        {
            "before": side(F.lag, range(ARITY - 1, 0, -1), lambda offset: slot >= offset),
            "after": side(F.lead, range(1, ARITY), lambda offset: slot + offset < length),
        }
    )


def climb(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves(tree, at, size, node, ...)``, with siblings."""
    levels = [checkpoint(link_siblings(leaves))]
    widest = levels[0].agg(F.max("size")).first()[0] or 1
    while widest > 1:
        parents = levels[-1].filter((F.col("size") > 1) & (F.col("at") % ARITY == 0)).select(
            "tree",
            F.expr(f"at div {ARITY}").alias("at"),
            F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
            digest(as_text(F.concat("node", "after"))).alias("node"),
        )
        levels.append(checkpoint(link_siblings(parents)))
        widest = -(-widest // ARITY)
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, node``: the single node that is left of each tree."""
    return reduce(DataFrame.union, [level.filter("size = 1").select("tree", "node") for level in levels])


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the columns ``known`` and ``path``: those of its tree in
    ``tops(tree, known, path)``, with the node's own siblings and those above it put before."""
    tops = tops.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_at"), "known", "path")
    above = None
    for level in reversed(levels):
        roots = level.filter("size = 1").join(tops, F.col("tree") == F.col("_tree")).drop("_tree", "_at")
        found = roots
        if above is not None:
            below = level.filter("size > 1").join(
                above, (F.col("tree") == F.col("_tree")) & (F.expr(f"at div {ARITY}") == F.col("_at"))
            )
            own = F.array(F.struct("before", "after"))
            found = below.withColumn("path", F.concat(own, "path")).drop("_tree", "_at").union(roots)
        above = found.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "known", "path")
    return found


def sign_documents(docs: DataFrame, fields: Sequence[str] = FIELDS, received: Column | None = None) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, path`` of every row, digests as binary.

    ``path`` lists, from the leaf to the root, the digests ``before`` and ``after`` the node in its
    run, several of them joined. ``received`` is a leaf digest of each row's copy, kept under that
    name. Nulls are values of their own and come first, for sources as for ids; rows with equal ids
    are ordered by their leaves. Columns outside ``fields`` don't count. An empty table gives no rows.
    """
    leaves = checkpoint(
        docs.select(
            "doc_id",
            "source",
            leaf_digest([F.col(name) for name in fields]).alias("node"),
            (F.lit(None).cast("binary") if received is None else received).alias("received"),
        )
    )
    # The last part spreads rows that are equal in all else.
    order = [F.col("source"), F.col("doc_id"), F.col("node"), F.monotonically_increasing_id()]
    levels = climb(number_leaves(leaves, order, "source"))
    subroots = tree_roots(levels).withColumn("all", F.lit(0)).withColumnRenamed("tree", "of")
    upper = climb(number_leaves(subroots, [F.col("of")], "all"))
    top = tree_roots(upper).select("tree", F.col("node").alias("known"), F.array().cast(PATH).alias("path"))
    tops = descend(upper, top).select(
        F.col("of").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("known").alias("root")).alias("known"), "path"
    )
    signed = descend(levels, tops)
    columns = ["doc_id", "source", F.col("node").alias("leaf"), "known.subroot", "known.root", "path"]
    return signed.select(*columns, *(["received"] if received is not None else []))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(as_text(F.concat(beside["before"], node, beside["after"]))))


def check_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Sign ``docs`` and check, by the proofs alone, each row's copy, whose text is in ``copied_text``.

    Per row: ``doc_id, leaf, subroot, root, proof_sha256`` (digest of all digests of the path),
    ``folded_root`` (where the copy's leaf leads) and ``verified`` (it is the root), as text.
    """
    copy = [F.col(copied_text if name == "text" else name) for name in FIELDS]
    signed = sign_documents(docs, received=leaf_digest(copy))
    beside = F.transform("path", lambda step: F.concat(as_text(step["before"]), as_text(step["after"])))
    folded = signed.withColumn("folded", fold(F.col("received"), F.col("path")))
    return folded.select(
        "doc_id",
        *[as_text(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")],
        F.sha2(F.concat_ws("", beside).cast("binary"), 256).alias("proof_sha256"),
        as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
