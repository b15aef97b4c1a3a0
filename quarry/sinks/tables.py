"""Table writers: replace, create-if-missing, idempotent keyed insert and key layout.

Tables are Parquet folders addressed by path. Every writer raises on failure instead of
reporting success, and returns what it wrote read back from storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ranking import first_per_key


def write_replace(df: DataFrame, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``'s schema and rows.

    ``column_types`` optionally overrides the stored type of named columns (a cast on write).
    Writing twice leaves the same table as writing once.
    """
    out = df
    if column_types:
        out = df.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c)
                          for c in df.columns])
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       column_types: dict[str, str] | None = None) -> DataFrame:
    """Replace a relational table with ``df``'s schema and rows through JDBC.

    The table is dropped and created again from the DataFrame's schema; ``column_types``
    gives database types for named columns (``createTableColumnTypes``). List and map
    columns must be serialised to text first, as most databases have no such types.
    Returns the table read back.
    """
    props = dict(properties or {})
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items()))
    writer.jdbc(url, table, properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=props)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with ``schema`` unless one exists; stored rows are kept.

    The ``ignore`` save mode writes only when nothing is stored at ``path`` yet.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def keyed_table_name(path: str) -> str:
    """Catalog name under which the keyed table stored at ``path`` is registered."""
    return "keyed_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def ensure_keyed_table(spark: SparkSession, path: str, schema: T.StructType, key: str,
                       buckets: int = 64) -> str:
    """Create (or re-register) the table at ``path`` bucketed by ``key``; stored rows are kept.

    The table is a Parquet table in the session catalog, ``CLUSTERED BY`` its key, over the
    files at ``path``. Because its rows are already hash-partitioned by key, the keyed
    anti-join of every later load shuffles only the new rows, not the stored table.
    Returns the catalog name.
    """
    name = keyed_table_name(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def insert_ignore(
    rows: DataFrame,
    path: str,
    key: str,
    order: Sequence[str],
    schema: T.StructType,
    buckets: int = 64,
) -> tuple[int, DataFrame]:
    """Append the rows whose ``key`` is not yet stored; the first row per key by ``order`` wins.

    Stored rows always win over new ones, so loading the same input again adds nothing and
    loading it in pieces, in order, gives the same table. The table is bucketed by ``key``
    (see ``ensure_keyed_table``). Returns the number of rows written and the table read
    back. Assumes a single writer per table.
    """
    spark = rows.sparkSession
    name = ensure_keyed_table(spark, path, schema, key, buckets)
    stored = spark.table(name).select(key)
    firsts = first_per_key(rows.select(*schema.fieldNames(), *[c for c in order if c not in schema.fieldNames()]),
                           [key], order)
    fresh = firsts.join(stored, key, "left_anti").select(*schema.fieldNames())
    obs = Observation("insert_ignore")
    fresh.observe(obs, F.count(F.lit(1)).alias("written")).write.insertInto(name)
    written = obs.get.get("written", 0) or 0
    spark.catalog.refreshTable(name)
    return int(written), spark.table(name)


def layout_table(df: DataFrame, key: str, location_root: str, fingerprint: str) -> DataFrame:
    """A copy of ``df`` laid out by ``key`` (see ``write_layout_by_key``), built once per
    version of the input and reused from the session catalog afterwards.

    ``fingerprint`` identifies the input version (for example the digest of its files);
    the table is registered only after a successful write.
    """
    spark = df.sparkSession
    name = "layout_" + "".join(ch if ch.isalnum() else "_" for ch in f"{key}_{fingerprint}")
    if not spark.catalog.tableExists(name):
        (df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite")
         .option("path", f"{location_root.rstrip('/')}/{name}").saveAsTable(name))
    return spark.table(name)


def write_layout_by_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted by ``key`` so filters on it skip data.

    Values are stored unchanged (NULL and junk keys included); each file and row group then
    covers a narrow key range, which Parquet min/max statistics use to skip reads.
    """
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
