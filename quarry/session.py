"""Session helpers: where tables come from and where jobs may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Inputs read as fewer partitions than this (and than the cores) are spread before
# parsing; above it, the scan's own split gives enough parallelism and a redistribution
# would only add a shuffle.
SPREAD_MAX_PARTITIONS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that the scan splits into only a few partitions.

    A small table in one file with one row group is read by a single task, which would
    leave every core but one idle during per-row parsing. Such inputs are redistributed
    round-robin over ``min(cores, SPREAD_MAX_PARTITIONS)`` partitions, a bounded shuffle of
    a small table. Larger inputs, already split by the scan, are returned unchanged, so no
    shuffle is added at scale. Filters and column pruning applied later are still pushed
    below the redistribution to the scan.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_MAX_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, data_dir: str, name: str, parse_heavy: bool = True) -> DataFrame:
    """Read one raw Parquet table. Tables whose rows are parsed further (raw lines and
    documents) are spread over all cores when small (see ``spread``); tables queried by
    plain filters and aggregates (``parse_heavy=False``) are read as they are split.
    Projections and filters applied later reach the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if parse_heavy else df


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and job outputs go here so that they survive the loss of an executor.
    A local session without the setting gets a fresh temporary folder; a cluster session
    without it is refused, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-shared-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
