"""Operators for nested records: flattening, exploding lists, renaming and JSON packing.

Two representations are supported:

* Spark structs (records read with a schema): ``flatten_structs`` and ``explode_records``
  walk the schema on the driver and issue one ``select``/``explode`` per level, so the
  work stays in code-generated projections.
* Schema-free JSON held as ``VARIANT``: ``json_leaves`` turns each record into
  ``(path, value)`` rows by descending into objects, level by level, with map explodes.
  This form sees per-record types, which a merged schema cannot show.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def _leaves(dtype: T.StructType, prefix: list[str]) -> list[list[str]]:
    out = []
    for f in dtype.fields:
        path = prefix + [f.name]
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            out.extend(_leaves(f.dataType, path))
        else:
            out.append(path)
    return out


def _get(path: list[str]) -> Column:
    c = F.col(quote(path[0]))
    for p in path[1:]:
        c = c.getField(p)
    return c


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten struct columns at any depth into ``a.b.c`` columns; lists stay whole and the
    row count is unchanged."""
    paths = _leaves(df.schema, [])
    return df.select(*[_get(p).alias(sep.join(p)) for p in paths])


def explode_records(
    df: DataFrame,
    record_path: Sequence[str],
    meta: Sequence[str] = (),
    record_prefix: str | None = None,
    meta_prefix: str | None = None,
    sep: str = ".",
    position: str | None = None,
) -> DataFrame:
    """One row per element of the list at ``record_path``, flattened and prefixed, followed by
    the ``meta`` parent fields (dotted paths) repeated for each element.

    Each list on the path is exploded in turn; an absent, null or empty list gives no row.
    ``position`` names an optional column with the element's 0-based position in its list.
    """
    metas = [(m, _get(m.split("."))) for m in meta]
    cur = df.select(*[c.alias(f"__meta{i}") for i, (_, c) in enumerate(metas)], _get([record_path[0]]).alias("__node"))
    for step in list(record_path[1:]) + [None]:
        dtype = cur.schema["__node"].dataType
        if isinstance(dtype, T.ArrayType):
            cols = [c for c in cur.columns if c != "__node"]
            cur = cur.select(*cols, F.posexplode("__node").alias("__pos", "__node"))
            if step is None and position:
                cur = cur.withColumnRenamed("__pos", position)
            else:
                cur = cur.drop("__pos")
        if step is not None:
            cur = cur.withColumn("__node", F.col("__node").getField(step))
    node_type = cur.schema["__node"].dataType
    rp = record_prefix or ""
    if isinstance(node_type, T.StructType):
        elem_cols = [_get(["__node"] + p).alias(rp + sep.join(p)) for p in _leaves(node_type, [])]
    else:
        elem_cols = [F.col("__node").alias(rp + (record_path[-1] if not rp else "0"))]
    mp = meta_prefix or ""
    extra = [position] if position and position in cur.columns else []
    return cur.select(*extra, *elem_cols, *[F.col(f"__meta{i}").alias(mp + m) for i, (m, _) in enumerate(metas)])


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove every column whose name starts with ``prefix``."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def clean_column_names(df: DataFrame, delete: Sequence[str] = (), last_segment: bool = False,
                       sep: str = ".") -> DataFrame:
    """Rename columns by deleting the given substrings, or by keeping the last ``sep``
    segment. Raises when two new names collide, ignoring case."""
    new = []
    for c in df.columns:
        n = c
        for s in delete:
            n = n.replace(s, "")
        if last_segment:
            n = n.split(sep)[-1]
        new.append(n)
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        key = n.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} would both be named {n!r}")
        seen[key] = old
    return df.toDF(*new)


# --------------------------------------------------------------------------- VARIANT records

# Joins the names of a path where names may hold dots.
MEMBER = "\x1f"

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, array or object;
    NULL for JSON null or a missing value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", "string")
        .when(kind.startswith("DECIMAL") | kind.isin(*NUMBER_KINDS), "number")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise(F.lower(kind))
    )


def as_object(value: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_list(value: Column) -> Column:
    """A VARIANT list as ``array<variant>``; a lone object counts as a one-element list;
    NULL (no elements) for JSON null, absent or scalar values."""
    arr = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(arr, F.when(as_object(value).isNotNull(), F.array(value)))


@contextmanager
def last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """JSON parsed into VARIANT by expressions that are built inside keeps the last value of a key
    that an object repeats; such an object would else give null as a whole."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _leaves_to_depth(df: DataFrame, value_col: str, keys: list[str], depth: int, sep: str) -> DataFrame:
    cur = df.select(*keys, F.explode(as_object(F.col(value_col))).alias("path", "value"))
    for _ in range(depth):
        obj = as_object(F.col("value"))
        children = F.when(
            obj.isNotNull(),
            F.transform(
                F.map_entries(obj),
                lambda e: F.struct(F.concat(F.col("path"), F.lit(sep), e["key"]).alias("path"), e["value"].alias("value")),
            ),
        ).otherwise(F.array(F.struct(F.col("path").alias("path"), F.col("value").alias("value"))))
        cur = cur.select(*keys, F.explode(children).alias("_c")).select(*keys, "_c.path", "_c.value")
    return cur


def json_leaves(df: DataFrame, value_col: str, keys: Sequence[str], sep: str = ".") -> DataFrame:
    """``(keys..., path, value)`` rows for a column of JSON objects held as VARIANT.

    A member whose value is an object is replaced by its members, with paths joined by ``sep``;
    any other value (lists included, JSON null included) is a leaf at its path. An empty
    object has no members and so leaves no path. Each level is one ``explode`` in the same
    stage. The number of levels follows the data: it starts at 4 and doubles while a check
    still finds an object among the leaves.
    """
    keys, depth = list(keys), 4
    while True:
        leaves = _leaves_to_depth(df, value_col, keys, depth, sep)
        if leaves.where(as_object(F.col("value")).isNotNull()).limit(1).count() == 0:
            return leaves
        depth *= 2


def variant_text(value: Column) -> Column:
    """Text of a VARIANT value: a string as is, JSON null as NULL, anything else as JSON."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def member_path(*members: str) -> str:
    """A VARIANT path selecting the given object members in turn."""
    return "$" + "".join("['" + m.replace("'", "\\'") + "']" for m in members)


def member_columns(value: Column, paths: Iterable[str]) -> list[Column]:
    """One text column for each leaf path whose names are joined by ``MEMBER``, named with dots, in
    order of the names. Paths that look alike then, since a name has a dot, share a column."""
    named: dict[str, list[Column]] = {}
    for path in sorted(paths):
        members = path.split(MEMBER)
        text = variant_text(F.try_variant_get(value, member_path(*members), "variant"))
        named.setdefault(".".join(members), []).append(text)
    return [F.coalesce(*named[name]).alias(name) for name in sorted(named)]


def pack_json(obj: Column, keys: Sequence[str]) -> Column:
    """One compact JSON object text holding every key of ``keys`` in code point order: the
    member's value as JSON, or null when the object lacks it (or is not an object)."""
    parts, members = [], as_object(obj)
    for k in sorted(keys):
        member = F.try_element_at(members, F.lit(k))
        val = F.coalesce(F.to_json(member), F.lit("null"))
        parts.append(F.concat(F.lit(json.dumps(k, ensure_ascii=False) + ":"), val))
    if not parts:
        return F.lit("{}")
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
