"""A store of adverse-event reports that keeps the latest version of each, and safety signals on it.

A refresh adds report files and fetched archives, in any order and any portions. All received
records are kept by source, so loading a source again replaces its records instead of adding to
them; the report, patient, drug and reaction tables then hold the latest version of each report.
Every refresh writes a folder of its own and is listed once it is complete, so readers see the four
tables of one refresh together, also after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strict_integer, unicode_strip
from quarry.plans.reports import (
    WRITTEN_NUMBERS,
    drug_table,
    patient_table,
    reaction_table,
    report_table,
)
from quarry.session import new_work_dir, read_table
from quarry.sinks.tables import ensure_table, write_replace
from quarry.sources.archives import scan_zip_members
from quarry.sources.json_documents import list_elements, parse_documents, result_elements, results_status

REFRESHES = T.StructType([T.StructField("refresh", T.LongType())])
RECORD = "struct<safetyreportid: string, safetyreportversion: string, patient: struct<drug: string, reaction: string>>"
SUMMARY = ["safetyreportid", "source", "record_pos", "safetyreportversion", "n_records", "n_drugs", "n_reactions"]


def latest_refresh(spark: SparkSession, store_dir: str) -> str | None:
    """Folder of the last complete refresh; none for a new store."""
    last = ensure_table(spark, f"{store_dir}/refreshes", REFRESHES).agg(F.max("refresh")).first()[0]
    return last and f"{store_dir}/{last}"


def received_documents(files: DataFrame, archives: DataFrame, out_dir: str) -> DataFrame:
    """``file_name, status, results_text`` of all report files and archive members, the latter
    named ``url#member``. What cannot be read is listed in ``problems`` under ``out_dir``."""
    members = write_replace(scan_zip_members(archives), f"{out_dir}/members")
    name = F.concat("url", F.lit("#"), "member_name")
    both = files.select("file_name", "body").union(members.where("error IS NULL").select(name, "content"))
    docs = write_replace(parse_documents(both, as_text=WRITTEN_NUMBERS), f"{out_dir}/documents")
    problems = (
        members.where("error IS NOT NULL").select(F.col("url").alias("source"), F.col("error").alias("problem"))
        .union(docs.where("status != 'ok'").select("file_name", F.lit("not a JSON object")))
        .union(results_status(docs).where("results_status != 'ok'").select("file_name", F.lit("no list of results")))
    )
    write_replace(problems, f"{out_dir}/problems")
    return docs


def entry_count(entries: Column) -> Column:
    return F.coalesce(F.size(list_elements(entries)), F.lit(0)).cast("long")


def read_records(docs: DataFrame) -> DataFrame:
    """The records of parsed documents with their id, version and numbers of entries."""
    records = result_elements(docs).where("is_object").select(F.col("file_name").alias("source"), "record_pos", "record_json")
    read = records.withColumn("r", F.from_json("record_json", RECORD))
    return read.select(
        "source", "record_pos", "r.safetyreportid", "r.safetyreportversion",
        entry_count(F.col("r.patient.drug")).alias("n_drugs"),
        entry_count(F.col("r.patient.reaction")).alias("n_reactions"),
        "record_json",
    )


def latest_versions(received: DataFrame) -> DataFrame:
    """The record of each report with the largest version number, then the last by source and
    position, and how many records the report has. Only ids and places are shuffled by report."""
    version = strict_integer(F.col("safetyreportversion"), "decimal(38,0)", spaces=False)
    place = F.struct(version.alias("version"), "source", "record_pos")
    last = received.where("safetyreportid IS NOT NULL").groupBy("safetyreportid").agg(
        F.max(place).alias("last"), F.count(F.lit(1)).alias("n_records")
    )
    return received.join(last.select("last.source", "last.record_pos", "n_records"), ["source", "record_pos"])


def refresh_reports(files: DataFrame, archives: DataFrame, store_dir: str) -> DataFrame:
    """Add report files and archives to the store; returns one row per report in it.

    ``files`` is ``(file_name, body)``, ``archives`` is ``(url, fetched_at, content)``. Running again
    changes nothing, and any order or portions of the same input give the same tables. Under the
    refresh's folder lie ``report``, ``patient``, ``drug`` and ``reaction``, the ``latest`` records they
    come from, all ``received`` ones, those ``set_aside`` for lack of an id, and ``problems``.
    """
    spark = files.sparkSession
    before = latest_refresh(spark, store_dir)
    number = int(before.rsplit("/", 1)[1]) + 1 if before else 1
    out_dir = f"{store_dir}/{number}"
    docs = received_documents(files, archives, out_dir)
    received = read_records(docs)
    if before:
        loaded = docs.select(F.col("file_name").alias("source"))
        received = received.unionByName(spark.read.parquet(f"{before}/received").join(loaded, "source", "left_anti"))
    received = write_replace(received, f"{out_dir}/received")
    write_replace(received.where("safetyreportid IS NULL"), f"{out_dir}/set_aside")
    latest = write_replace(latest_versions(received), f"{out_dir}/latest")
    records = latest.select(F.col("source").alias("file_name"), "record_pos", "record_json")
    tables = {"report": report_table, "patient": patient_table, "drug": drug_table, "reaction": reaction_table}
    for name, table in tables.items():
        write_replace(table(records), f"{out_dir}/{name}")
    spark.createDataFrame([(number,)], REFRESHES).write.mode("append").parquet(f"{store_dir}/refreshes")
    return latest.select(*SUMMARY)


def drug_reaction_signals(latest: DataFrame) -> DataFrame:
    """How often each drug and reaction occur in one report, and the proportional reporting ratio:
    the reaction's share among reports with the drug over its share among all others.

    ``latest`` has ``record_json``, one row per report. Names are compared in upper case without
    surrounding white space, and count once a report. The ratio is null where no other report has
    the reaction. Pairs are counted in each task before they are shuffled, a frequent drug included.
    """
    def names(entries: Column, member: str) -> Column:
        found = F.transform(list_elements(entries), lambda e: unicode_strip(F.upper(F.from_json(e, f"{member} string")[member])))
        return F.array_distinct(F.filter(found, lambda name: name != ""))

    read = F.from_json("record_json", RECORD)
    cases = latest.select(read.alias("r")).select(
        names(F.col("r.patient.drug"), "medicinalproduct").alias("drugs"),
        names(F.col("r.patient.reaction"), "reactionmeddrapt").alias("reactions"),
    )
    total = latest.count()

    def counted(by: str, name: str, n: str) -> DataFrame:
        return cases.select(F.explode(by).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias(n))

    pairs = (
        cases.select(F.explode("drugs").alias("medicinalproduct"), "reactions")
        .select("medicinalproduct", F.explode("reactions").alias("reactionmeddrapt"))
        .groupBy("medicinalproduct", "reactionmeddrapt")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    joined = pairs.join(counted("drugs", "medicinalproduct", "n_drug"), "medicinalproduct").join(
        counted("reactions", "reactionmeddrapt", "n_reaction"), "reactionmeddrapt"
    )
    others = F.try_divide(F.col("n_reaction") - F.col("n_cases"), F.lit(total) - F.col("n_drug"))
    ratio = F.try_divide(F.col("n_cases") / F.col("n_drug"), others)
    return joined.select("medicinalproduct", "reactionmeddrapt", "n_cases", "n_drug", "n_reaction", ratio.alias("prr"))


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def run_refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report files, then add the fetched archives; one row per stored report."""
    store = new_work_dir(spark, "report_store")
    files, archives = read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "archive_blobs")
    refresh_reports(files, archives.limit(0), store)
    return refresh_reports(files.limit(0), archives, store)


def run_drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions reported with each drug, over the latest versions of all reports."""
    store = new_work_dir(spark, "report_store")
    refresh_reports(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "archive_blobs"), store)
    return drug_reaction_signals(spark.read.parquet(f"{latest_refresh(spark, store)}/latest"))
