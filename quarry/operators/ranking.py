"""Keyed selection operators: first row per key, and maximum with all its ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (ties by the other columns).

    Written as a ``min`` over a struct that leads with the order columns, so the work is a
    partial aggregation: each task reduces its rows per key before the shuffle, and a key
    holding a large share of the rows never piles up unsorted in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_best._o{list(order).index(c)}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out)


def max_with_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest non-null ``value``.

    The maximum is a one-row aggregate; joining it back broadcasts exactly one row, so the
    grouped input stays distributed instead of funnelling through a single-partition window.
    """
    top = df.agg(F.max(value).alias("_top"))
    return df.join(F.broadcast(top), F.col(value) == F.col("_top")).drop("_top")
