"""Carry a table's own columns past an operator that adds columns of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as the struct ``doc``; ``select("doc.*")`` gives them back,
    whatever their names."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
