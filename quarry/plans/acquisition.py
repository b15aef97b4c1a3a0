"""Incremental acquisition of adverse-event archives.

A manifest lists archive URLs; an extraction log records, per URL, whether an earlier run
extracted it. A run skips URLs already extracted, expands the archives fetched for the
others, writes every member as a document under the URL's landing place and appends one
log row per attempted URL. One bad archive never stops the rest, and a second run right
after retries only the failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_work_dir, read_table
from quarry.sources.archives import manifest_worklist, pending_partitions, scan_zip_members

LOG_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("json_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def landing_key(url) -> F.Column:
    """Folder name of a URL's landing place: its JSON name plus a digest of the full URL,
    so two URLs ending in the same file name never share a place."""
    zip_name = F.substring_index(url, "/", -1)
    return F.concat(F.replace(zip_name, F.lit(".zip"), F.lit("")), F.lit("-"), F.substring(F.sha2(url, 256), 1, 12))


def archive_ingest(manifests: DataFrame, blobs: DataFrame, log_path: str, landing_dir: str) -> DataFrame:
    """Run one incremental extraction; returns ``(url, status, n_members)`` per worklist URL.

    ``status`` is ``done_before`` for URLs the log already has as ``ok``, ``extracted`` when
    the fetched archive expanded into members (``n_members`` of them), else ``failed``.
    Extracted members are written as text documents under
    ``landing_dir/key=<landing key>/member_name=<member>``, and the log at ``log_path``
    gets one ``ok`` or ``error`` row per attempted URL.
    """
    spark = manifests.sparkSession
    work = manifest_worklist(manifests)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    pending = pending_partitions(work, log)
    members = scan_zip_members(blobs.join(pending.select("url"), "url", "left_semi"))
    stage = f"{landing_dir}/_members"
    members.write.mode("overwrite").parquet(stage)
    members = spark.read.parquet(stage)

    good = members.where(F.col("error").isNull())
    # Dynamic overwrite: extracting a URL again replaces its documents instead of adding
    # copies, and leaves every other URL's documents as they are.
    (good.select(landing_key(F.col("url")).alias("key"), "member_name", "content")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key", "member_name").text(f"{landing_dir}/documents"))

    per_url = members.groupBy("url").agg(
        F.count_if(F.col("error").isNull()).alias("n_ok"), F.max("error").alias("error"),
    )
    attempted = pending.join(per_url, "url", "left").select(
        "url",
        F.when(F.col("n_ok") > 0, "extracted").otherwise("failed").alias("status"),
        F.when(F.col("n_ok") > 0, F.col("n_ok").cast("int")).alias("n_members"),
        F.coalesce("error", F.when(F.col("n_ok").isNull(), F.lit("archive not fetched"))).alias("error"),
    )
    attempted_path = f"{landing_dir}/_attempted"
    attempted.write.mode("overwrite").parquet(attempted_path)
    attempted = spark.read.parquet(attempted_path)

    log_rows = attempted.select(
        "url",
        F.localtimestamp().alias("extracted_at"),
        F.concat(F.lit(f"{landing_dir}/documents/key="), landing_key(F.col("url"))).alias("json_path"),
        F.when(F.col("status") == "extracted", "ok").otherwise("error").alias("status"),
        F.when(F.col("status") == "extracted", F.lit(None).cast("string")).otherwise(F.col("error")).alias("error"),
    )
    log_rows.write.mode("append").parquet(log_path)

    # Decided from the staged attempts, not from the log: the log now also holds this run.
    done = work.join(attempted.select("url"), "url", "left_anti").select(
        "url", F.lit("done_before").alias("status"), F.lit(None).cast("int").alias("n_members")
    )
    return done.unionByName(attempted.select("url", "status", "n_members"))


def start_log(existing: DataFrame, log_path: str) -> None:
    """Initialise a writable extraction log from an existing one."""
    existing.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(log_path)


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def run_manifest_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive URLs listed by the manifests, with archive and document names."""
    return manifest_worklist(read_table(spark, data_dir, "manifest_docs"))


def run_pending_partitions(spark, data_dir):
    """Work items not yet extracted successfully by an earlier run."""
    return pending_partitions(run_manifest_worklist(spark, data_dir), read_table(spark, data_dir, "extract_log"))


def run_scan_zip_members(spark, data_dir):
    """Every member of the latest fetched archive of each URL, or an error row."""
    return scan_zip_members(read_table(spark, data_dir, "archive_blobs"))


def run_archive_ingest(spark, data_dir):
    """Whole acquisition run; status and member count per manifest URL."""
    work = new_work_dir(spark, "archive_ingest")
    log_path = f"{work}/extract_log"
    start_log(read_table(spark, data_dir, "extract_log"), log_path)
    return archive_ingest(read_table(spark, data_dir, "manifest_docs"), read_table(spark, data_dir, "archive_blobs"),
                          log_path, f"{work}/landing")
