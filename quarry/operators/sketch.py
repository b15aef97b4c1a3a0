"""Heavy hitters in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_counts(df: DataFrame, column: str, k: int, capacity: int = 65_536) -> DataFrame:
    """Top ``k`` values of ``column`` with their counts.

    Spark's frequent-items sketch names the candidates, a fixed number whatever the input,
    and one more pass counts them exactly. Each task keeps at most ``capacity`` counters. A
    value can be missed only if it makes up less than about 1 / ``capacity`` of the rows.
    Returns ``(column, estimate)`` ordered by estimate descending then value ascending.
    """
    present = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    candidates = min(10 * k, capacity)
    sketch = present.agg(F.expr(f"approx_top_k(`{column}`, {candidates}, {capacity})").alias("top"))
    named = sketch.select(F.explode("top").alias("top")).select(F.col("top.item").alias(column))
    counts = present.join(F.broadcast(named), column, "left_semi").groupBy(column)
    return counts.agg(F.count(F.lit(1)).alias("estimate")).orderBy(F.desc("estimate"), F.asc(column)).limit(k)
