"""Structured Streaming forms of the incremental loads.

Each stream reads raw rows from files landing in a folder (Parquet files with the columns
of the raw table) and keeps its progress in a checkpoint folder, so a stopped stream
restarts where it left off. Files are taken in arrival (modification time) order.

* Stateless validation (``market_split_stream``) writes to the exactly-once file sink.
* The ticket load uses ``foreachBatch``: within a micro-batch the first row per key is
  chosen by source order, and an anti-join against the stored table stands for "already
  stored", so a replayed batch adds nothing.
* The market store keeps one entry per record id in the streaming state store, so a
  micro-batch costs in proportion to its own lines however large the store grows.
* The report stream writes each micro-batch's outputs to a ``batch_id`` folder of their own,
  so replaying a batch rewrites exactly its own rows.

A micro-batch takes all waiting files, up to ``MAX_FILES``: each has a fixed cost, which a
backlog of many small files would otherwise pay once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import market, reports, tickets
from quarry.sinks.tables import ensure_keyed_table
from quarry.sources.json_documents import parse_documents, result_elements, results_status

MAX_FILES = 1000
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LINES_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _source(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _run(writer, checkpoint_dir: str, until_done: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if until_done else w.trigger(processingTime="10 seconds")
    return w.start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing an earlier attempt."""
    folder = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# --------------------------------------------------------------------------- tickets


def ticket_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  max_files: int = MAX_FILES, until_done: bool = True) -> StreamingQuery:
    """Load ticket feed files as they arrive into ``out_dir/ticket_sales``.

    Each micro-batch is validated, its rejects set aside with reasons in
    ``out_dir/rejected``, and its first accepted line per ticket id appended unless the id
    is already stored.
    """
    table = f"{out_dir}/ticket_sales"
    ensure_keyed_table(spark, table, tickets.TICKET_SCHEMA, "ticket_id")

    def load(batch: DataFrame, batch_id: int) -> None:
        coerced = tickets.coerce_rows(tickets.scan_csv_positional(batch))
        staged = _write_batch(coerced, f"{out_dir}/_staged", batch_id)
        _write_batch(staged.where(~F.col("accepted")).select("feed_file", "line_no", "reasons"),
                     f"{out_dir}/rejected", batch_id)
        tickets.load_ticket_sales(staged, table)

    src = _source(spark, landing_dir, LINES_SCHEMA, max_files)
    return _run(src.writeStream.foreachBatch(load), checkpoint_dir, until_done)


# --------------------------------------------------------------------------- market feed


def market_split_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files: int = MAX_FILES, until_done: bool = True) -> StreamingQuery:
    """Validate feed lines continuously; accepted and rejected lines go to the file sink at
    ``out_dir`` partitioned by ``accepted``. Every line lands in exactly one partition."""
    src = _source(spark, landing_dir, LINES_SCHEMA, max_files)
    split = market.split_feeds(src)
    writer = split.writeStream.format("parquet").option("path", out_dir).partitionBy("accepted")
    return _run(writer, checkpoint_dir, until_done)


def read_market_split(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(market.SPLIT_SCHEMA).parquet(out_dir).select(*market.SPLIT_COLUMNS)


class StreamGroup:
    """Streaming queries started together and awaited or stopped together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def market_store_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files: int = MAX_FILES, until_done: bool = True) -> StreamGroup:
    """Maintain the trade and quote store from the live feed.

    Two queries over the same files. One writes accepted lines of unknown record types to
    ``out_dir/rejected_type`` (file sink). The other keeps, in the streaming state store, one
    entry per record id: its first occurrence by (feed file, line) and the times of the first
    and the latest micro-batch that held it. All lines of a micro-batch have the same time, so a
    record is new exactly when both are equal; only those rows are appended to the store. A
    copy re-sent days later finds its id in the state, so each micro-batch costs in
    proportion to its own lines, not to the size of the store. The state is kept on disk
    (RocksDB), since it grows with the store.

    Store rows are written under ``feed_date / record_type / batch_id`` with dynamic
    overwrite, so a replayed micro-batch rewrites its own rows and nothing else.
    """
    src = _source(spark, landing_dir, LINES_SCHEMA, max_files)
    split = market.split_feeds(src)
    good = F.col("accepted") & F.col("record_type").isin(*market.RECORD_TYPES)
    wrong = F.col("accepted") & ~F.col("record_type").isin(*market.RECORD_TYPES)

    # Exploding a conditional array keeps the choice in the projection, where the line is
    # parsed once; a filter would be pushed below it and parse again.
    rejects = split.select(F.explode(F.when(wrong, F.array(F.struct("feed_file", "line_no", "line")))).alias("r")).select("r.*")
    reject_query = _run(
        rejects.writeStream.format("parquet").option("path", f"{out_dir}/rejected_type"),
        f"{checkpoint_dir}/rejected_type", until_done,
    )

    occurrence = F.struct("feed_file", "line_no", "event_time", "record_type", "symbol", "price")
    firsts = split.withColumn("read_at", F.current_timestamp()).groupBy(F.when(good, F.col("record_id")).alias("record_id")).agg(
        F.min(F.when(good, occurrence)).alias("first"),
        F.min(F.when(good, F.col("read_at"))).alias("first_batch"),
        F.max(F.when(good, F.col("read_at"))).alias("latest_batch"),
    )
    store = f"{out_dir}/store"

    def store_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first").isNotNull() & (F.col("first_batch") == F.col("latest_batch")))
        rows = new.select(
            "record_id", F.col("first.event_time").alias("event_time"), F.col("first.symbol").alias("symbol"),
            F.col("first.price").alias("price"), market.feed_date(F.col("first.feed_file")).alias("feed_date"),
            F.col("first.record_type").alias("record_type"), F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("feed_date", "record_type", "batch_id").parquet(store))

    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        store_query = _run(firsts.writeStream.outputMode("update").foreachBatch(store_new),
                           f"{checkpoint_dir}/store", until_done)
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    return StreamGroup([reject_query, store_query])


def read_market_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store kept by ``market_store_stream``, in the end-of-day store's columns."""
    return (spark.read.schema(market.STORE_SCHEMA).option("basePath", f"{out_dir}/store")
            .parquet(f"{out_dir}/store").select(*market.STORE_COLUMNS))


# --------------------------------------------------------------------------- reports


def report_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  max_files: int = MAX_FILES, until_done: bool = True) -> StreamingQuery:
    """Normalise report documents as files arrive.

    Per micro-batch: failed documents (invalid, or without a ``results`` list) go to
    ``out_dir/documents_failed``; patient, reaction and raw drug rows are appended under
    ``out_dir/patient``, ``out_dir/reaction`` and ``out_dir/drug_raw``.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        docs = _write_batch(parse_documents(batch, as_text=reports.WRITTEN_NUMBERS), f"{out_dir}/_documents", batch_id)
        failed = docs.select("file_name", "status").join(results_status(docs), "file_name", "left").where(
            (F.col("status") != "ok") | (F.col("results_status") != "ok"))
        _write_batch(failed, f"{out_dir}/documents_failed", batch_id)
        records = _write_batch(result_elements(docs).where("is_object").select(*reports.KEYS, "record_json"),
                               f"{out_dir}/_records", batch_id)
        _write_batch(reports.patient_table(records), f"{out_dir}/patient", batch_id)
        _write_batch(reports.reaction_table(records), f"{out_dir}/reaction", batch_id)
        entries = reports.drug_entries(records).select(
            *reports.KEYS, "drug_pos", "safetyreportid", F.to_json("entry").alias("entry_json"))
        _write_batch(entries, f"{out_dir}/drug_raw", batch_id)

    src = _source(spark, landing_dir, DOCUMENTS_SCHEMA, max_files)
    return _run(src.writeStream.foreachBatch(load), checkpoint_dir, until_done)


def read_stream_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table appended by ``report_stream``, without its ``batch_id`` column."""
    return spark.read.option("basePath", f"{out_dir}/{name}").parquet(f"{out_dir}/{name}").drop("batch_id")


def read_stream_drugs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The drug table of the stream so far, with the fields and ``openfda`` keys seen until now."""
    raw = read_stream_table(spark, out_dir, "drug_raw").withColumn("entry", F.try_parse_json("entry_json"))
    return reports.drug_columns(raw)
