"""Third-party ticket sales: validate headerless CSV lines, load them idempotently into
``ticket_sales`` and report the best-selling events.

Raw input is the ``ticket_feed`` table of ``(feed_file, line_no, line)``. Files are loaded
in ascending ``feed_file`` order (byte order) and lines in ``line_no`` order, and the first
accepted line of a ticket id wins; a stored ticket is never replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import (
    iso_date,
    reasons,
    strict_decimal,
    strict_integer,
    unicode_strip,
    yyyymmdd,
)
from quarry.operators.ranking import max_with_ties
from quarry.session import new_work_dir, read_table, spread
from quarry.sinks.tables import ensure_keyed_table, insert_ignore, keyed_table_name
from quarry.sources.csv_lines import scan_csv_positional as _scan_positional

# The ten fields of a ticket line, in file order.
TICKET_FIELDS = [
    "ticket_id", "trans_date", "event_id", "event_name", "event_date", "event_type",
    "event_city", "customer_id", "price", "num_tickets",
]

# Stored schema of ticket_sales; the text columns are cut to 50, 10 and 20 characters.
TICKET_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("trans_date", T.IntegerType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_city", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("num_tickets", T.IntegerType()),
])
TEXT_LIMITS = {"event_name": 50, "event_type": 10, "event_city": 20}

LOAD_ORDER = ["feed_file", "line_no"]

NO_SALES_MESSAGE = "No ticket sales in the past month."
REPORT_HEADING = "Here are the most popular tickets in the past month:"

DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 12, 0, 0)


def scan_csv_positional(feed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Ticket lines as ten text columns (see ``quarry.sources.csv_lines``)."""
    return _scan_positional(feed, TICKET_FIELDS, keep_line=keep_line)


def coerce_rows(raw: DataFrame) -> DataFrame:
    """Convert each scanned line to typed fields, or reject it with the failed field names.

    A line with fewer than ten fields is rejected for ``field_count`` alone. Rejected rows
    carry NULL in every typed column; ``line`` is kept when the input has it.
    """
    short = F.col("num_tickets").isNull()
    parsed = {
        "ticket_id": strict_integer("ticket_id", "bigint"),
        "trans_date": iso_date("trans_date"),
        "event_id": strict_integer("event_id", "bigint"),
        "event_name": F.substring("event_name", 1, TEXT_LIMITS["event_name"]),
        "event_date": iso_date("event_date"),
        "event_type": F.substring("event_type", 1, TEXT_LIMITS["event_type"]),
        "event_city": F.substring("event_city", 1, TEXT_LIMITS["event_city"]),
        "customer_id": strict_integer("customer_id", "bigint"),
        "price": strict_decimal("price", 10, 2),
        "num_tickets": strict_integer("num_tickets", "int"),
    }
    staged = raw.select(
        *[c for c in raw.columns if c not in TICKET_FIELDS],
        *[parsed[n].alias(f"_p_{n}") for n in TICKET_FIELDS],
        short.alias("_short"),
    )
    why = F.when(F.col("_short"), F.array(F.lit("field_count"))).otherwise(
        reasons([(n, F.col(f"_p_{n}").isNull()) for n in TICKET_FIELDS])
    )
    staged = staged.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0)
    typed = [
        F.when(F.col("accepted"), F.col(f"_p_{n}")).alias(n) for n in TICKET_FIELDS
    ]
    typed[1] = F.when(F.col("accepted"), yyyymmdd("_p_trans_date")).alias("trans_date")
    keep = [c for c in raw.columns if c not in TICKET_FIELDS]
    return staged.select(*keep, "accepted", "reasons", *typed)


def rejected_lines(coerced: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and reasons; ``coerced`` must have kept ``line``."""
    return coerced.where(~F.col("accepted")).select("feed_file", "line_no", "reasons", "line")


def accepted_rows(coerced: DataFrame) -> DataFrame:
    return coerced.where(F.col("accepted"))


def ticket_sales_of(coerced: DataFrame) -> DataFrame:
    """What loading ``coerced`` into an empty ``ticket_sales`` table stores: the first
    accepted line per ticket id in load order.

    Rejected lines are left out inside the aggregation (their candidate is NULL, which
    ``min`` skips) rather than by a filter: a filter would be pushed below the parsing
    projection and re-evaluate the line parsing once per referenced field.
    """
    acc = F.col("accepted")
    packed = F.when(acc, F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(LOAD_ORDER)],
                                  *[F.col(c) for c in TICKET_FIELDS]))
    best = coerced.groupBy(F.when(acc, F.col("ticket_id")).alias("_key")).agg(F.min(packed).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select(*[F.col(f"_best.{c}").alias(c) for c in TICKET_FIELDS])


def load_ticket_sales(coerced: DataFrame, table_path: str) -> tuple[int, DataFrame]:
    """Append first-seen ticket ids of ``coerced`` to the table at ``table_path``."""
    return insert_ignore(accepted_rows(coerced), table_path, "ticket_id", LOAD_ORDER, TICKET_SCHEMA)


def load_audit(coerced: DataFrame, written: int) -> DataFrame:
    """Rows read, rejected, skipped as duplicate keys and written for one load.

    ``read = rejected + duplicate + written``; all four rows are always present.
    """
    spark = coerced.sparkSession
    counts = coerced.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(~F.col("accepted")).alias("rejected")
    ).first()
    read, rejected = int(counts["read"]), int(counts["rejected"])
    duplicate = read - rejected - written
    rows = [("ticket_sales", "read", read), ("ticket_sales", "rejected", rejected),
            ("ticket_sales", "duplicate", duplicate), ("ticket_sales", "written", written)]
    return spark.createDataFrame(rows, "table_name string, stage string, rows bigint")


def _recent(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales of events dated from one calendar month before ``as_of`` onwards.

    The cutoff keeps the time of day (a day missing in the earlier month clamps to its last
    day), and an event date counts from its midnight; later dates have no upper bound.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 1 MONTH")
    return sales.where(F.col("event_date").cast("timestamp_ntz") >= cutoff)


def popular_events(sales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every event name tied for the largest ticket total since ``as_of`` minus a month."""
    totals = _recent(sales, as_of).groupBy("event_name").agg(F.sum("num_tickets").cast("bigint").alias("total_sold"))
    return max_with_ties(totals, "total_sold").orderBy("event_name")


def popular_events_ci(sales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``popular_events`` with names grouped ignoring case and surrounding white space,
    as a case-insensitive store groups them; each group shows its smallest trimmed spelling."""
    trimmed = _recent(sales, as_of).select(unicode_strip("event_name").alias("_name"), "num_tickets")
    totals = trimmed.groupBy(F.lower("_name").alias("_group")).agg(
        F.min("_name").alias("event_name"), F.sum("num_tickets").cast("bigint").alias("total_sold")
    )
    return max_with_ties(totals, "total_sold").select("event_name", "total_sold").orderBy("event_name")


def popular_events_text(popular: DataFrame) -> DataFrame:
    """One-row report message listing the winners by name, or a fixed sentence."""
    winners = popular.agg(F.sort_array(F.collect_list("event_name")).alias("names"))
    body = F.concat_ws("\n", F.lit(REPORT_HEADING), F.transform("names", lambda n: F.concat(F.lit("- "), n)))
    return winners.select(F.when(F.size("names") == 0, F.lit(NO_SALES_MESSAGE)).otherwise(body).alias("report"))


def ticket_key_conflicts(coerced: DataFrame) -> DataFrame:
    """Ticket ids whose accepted lines carry more than one distinct set of values."""
    versions = coerced.groupBy(*TICKET_FIELDS).agg(F.count_if("accepted").alias("_n")).where(F.col("_n") > 0)
    return (
        versions.groupBy("ticket_id")
        .agg(F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def rejects_by_reason(coerced: DataFrame) -> DataFrame:
    """Rejected ticket lines per feed file and reason, most frequent first; a line with
    several failed fields counts once under each."""
    rej = coerced.select("feed_file", F.explode(F.when(~F.col("accepted"), F.col("reasons"))).alias("reason"))
    return (rej.groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy("feed_file", F.desc("lines"), "reason"))


def ticket_etl(feed: DataFrame, table_path: str, rejects_path: str,
               as_of: dt.datetime = DEFAULT_AS_OF) -> dict:
    """The whole ticket job.

    Creates ``ticket_sales`` if missing, validates the feed, sets rejected lines aside with
    their text and reasons, appends only new ticket ids, audits the counts and reports the most
    popular events. Rejects, audit and report text are stored under ``rejects_path``. A failed load is recorded and the report still runs over what the
    table holds. Running it again over the same feed writes nothing new.
    """
    spark = feed.sparkSession
    ensure_keyed_table(spark, table_path, TICKET_SCHEMA, "ticket_id")
    coerced = coerce_rows(scan_csv_positional(feed, keep_line=True))
    staged_path = f"{rejects_path}/_staged"
    coerced.write.mode("overwrite").parquet(staged_path)
    staged = spread(spark.read.parquet(staged_path))
    rejected_lines(staged).write.mode("append").parquet(f"{rejects_path}/rejected")
    error = None
    try:
        written, table = load_ticket_sales(staged, table_path)
    except Exception as exc:  # a failed load is recorded; the report still runs
        written, error = 0, repr(exc)
        spark.createDataFrame([(error,)], "error string").write.mode("append").parquet(f"{rejects_path}/load_errors")
        table = spark.table(keyed_table_name(table_path))
    audit = load_audit(staged, written)
    audit.write.mode("append").parquet(f"{rejects_path}/audit")
    popular = popular_events(table, as_of)
    report = popular_events_text(popular)
    report.write.mode("overwrite").text(f"{rejects_path}/report")
    return {
        "popular": popular,
        "report": report,
        "audit": audit,
        "error": error,
    }


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "ticket_feed")


def run_scan_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket feed lines as ten text fields named by position."""
    return scan_csv_positional(_feed(spark, data_dir))


def run_coerce_rows(spark, data_dir):
    """Ticket lines typed field by field, each accepted or rejected with the fields that failed;
    rejected lines are stored with their text in the run's folder."""
    coerced = coerce_rows(scan_csv_positional(_feed(spark, data_dir), keep_line=True))
    rejected_lines(coerced).write.parquet(f"{new_work_dir(spark, 'coerce_rows')}/rejected")
    return coerced.drop("line")


def run_insert_ignore(spark, data_dir):
    """ticket_sales after loading the whole feed into an empty table; first line per ticket id wins."""
    coerced = coerce_rows(scan_csv_positional(_feed(spark, data_dir)))
    _, table = load_ticket_sales(coerced, f"{new_work_dir(spark, 'insert_ignore')}/ticket_sales")
    return table


def run_load_audit(spark, data_dir):
    """Lines read, rejected, skipped as duplicate ids and written by one full ticket load."""
    work = new_work_dir(spark, "load_audit")
    coerced = coerce_rows(scan_csv_positional(_feed(spark, data_dir)))
    written, _ = load_ticket_sales(coerced, f"{work}/ticket_sales")
    load_audit(coerced, written).write.parquet(f"{work}/load_audit")  # stays with the load
    return spark.read.parquet(f"{work}/load_audit")


def _sales(spark, data_dir):
    return ticket_sales_of(coerce_rows(scan_csv_positional(_feed(spark, data_dir))))


def run_popular_events(spark, data_dir):
    """Best-selling event names since one month before the report time, all ties kept."""
    return popular_events(_sales(spark, data_dir))


def run_popular_events_ci(spark, data_dir):
    """Best-selling events with names grouped ignoring case and surrounding spaces."""
    return popular_events_ci(_sales(spark, data_dir))


def run_popular_events_text(spark, data_dir):
    """The popular-events report rendered as one message."""
    return popular_events_text(popular_events(_sales(spark, data_dir)))


def run_ticket_key_conflicts(spark, data_dir):
    """Ticket ids sent more than once with differing values."""
    return ticket_key_conflicts(coerce_rows(scan_csv_positional(_feed(spark, data_dir))))


def run_ticket_rejects_by_reason(spark, data_dir):
    """Rejected ticket lines per feed file and failed field."""
    return rejects_by_reason(coerce_rows(scan_csv_positional(_feed(spark, data_dir))))


def run_ticket_etl(spark, data_dir):
    """Whole ticket job: create, validate, load idempotently, audit, report popular events."""
    work = new_work_dir(spark, "ticket_etl")
    out = ticket_etl(_feed(spark, data_dir), f"{work}/ticket_sales", f"{work}/quarantine")
    return out["popular"]
