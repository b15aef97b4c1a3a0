"""Line parsing, ticket validation, the keyed load and the popular-events report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.text import csv_fields, strict_decimal, strict_integer, iso_date, iso_timestamp_ntz
from quarry.plans import tickets

FEED_SCHEMA = "feed_file string, line_no int, line string"


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_csv_fields_quotes_empty_and_short(spark):
    df = spark.createDataFrame([('a,"b, c",,"d""e",',), ('x',), (' ',), ('"",z',)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["a", "b, c", "", 'd"e', ""], ["x"], [" "], ["", "z"]]


def test_strict_parsers(spark):
    df = spark.createDataFrame([(" 12 ", "12.5", "2026-02-30", "2026-03-02 09:30:01.5")], "a string, b string, c string, d string")
    r = df.select(
        strict_integer("a"), strict_integer("b"), strict_decimal("b", 10, 2), strict_decimal(F.lit("1.005"), 10, 2),
        strict_decimal(F.lit("123456789.1"), 10, 2), iso_date("c"), iso_date(F.lit("2026-3-01")),
        iso_timestamp_ntz("d"), iso_timestamp_ntz(F.lit("2026-03-02 25:00:00")),
    ).first()
    assert r[0] == 12 and r[1] is None and r[2] == Decimal("12.50") and r[3] == Decimal("1.01")
    assert r[4] is None and r[5] is None and r[6] is None
    assert r[7] == dt.datetime(2026, 3, 2, 9, 30, 1, 500000) and r[8] is None


# Made-up ticket lines for the tests, with odd rows: short, long, bad values, quoted names.
LINES = [
    ("f1.csv", 1, '1,2026-04-01,10,"Fair, Big",2026-04-20,Music,Town,5,10.00,3'),
    ("f1.csv", 2, '2,2026-04-01,11,Expo,2026-04-20,Music,Town,5,$35.00,three'),
    ("f1.csv", 3, '3,2026-04-01,11,Expo'),
    ("f1.csv", 4, ''),
    ("f1.csv", 5, '1,2026-04-02,10,Other,2026-04-21,Music,Town,5,10.00,9'),
    ("f1.csv", 6, '4,2026-02-30,11,Expo,2026-04-20,Music,Town,5,1.5,2,extra,extra'),
    ("f2.csv", 1, '4,2026-04-01,11,Expo,2026-04-20,Music,Town,5,1.5,2,extra,extra'),
    ("f2.csv", 2, '5,2026-04-01,12,' + 'N' * 60 + ',2026-03-15,Theatre-And-More,Some Very Long City Name,7,2,1'),
]


def test_scan_and_coerce(spark):
    raw = tickets.scan_csv_positional(feed(spark, LINES))
    assert raw.count() == 7
    rows = {(r.feed_file, r.line_no): r for r in tickets.coerce_rows(raw).collect()}
    assert rows[("f1.csv", 1)].accepted and rows[("f1.csv", 1)].event_name == "Fair, Big"
    assert rows[("f1.csv", 1)].trans_date == 20260401
    assert rows[("f1.csv", 2)].reasons == ["price", "num_tickets"] and rows[("f1.csv", 2)].ticket_id is None
    assert rows[("f1.csv", 3)].reasons == ["field_count"]
    assert rows[("f1.csv", 6)].reasons == ["trans_date"]
    long = rows[("f2.csv", 2)]
    assert long.accepted and len(long.event_name) == 50 and long.event_type == "Theatre-An"
    assert long.event_city == "Some Very Long City " and long.price == Decimal("2.00")


def test_insert_ignore_first_wins_and_reruns(spark, scratch):
    coerced = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, LINES)))
    path = f"{scratch}/ticket_sales"
    written, table = tickets.load_ticket_sales(coerced, path)
    got = {r.ticket_id: r for r in table.collect()}
    assert written == 3 and sorted(got) == [1, 4, 5]
    assert got[1].num_tickets == 3  # first line of id 1 wins over the later one
    assert got[4].trans_date == 20260401  # the invalid line of id 4 does not block the valid one
    again, table2 = tickets.load_ticket_sales(coerced, path)
    assert again == 0 and table2.count() == table.count()


def test_split_load_equals_whole_load(spark, scratch):
    whole = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, LINES)))
    tickets.load_ticket_sales(whole, f"{scratch}/a")
    first = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, [r for r in LINES if r[0] == "f1.csv"])))
    second = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, [r for r in LINES if r[0] == "f2.csv"])))
    tickets.load_ticket_sales(first, f"{scratch}/b")
    tickets.load_ticket_sales(second, f"{scratch}/b")
    a = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/a").collect())
    b = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/b").collect())
    assert a == b
    assert sorted(tuple(r) for r in tickets.ticket_sales_of(whole).collect()) == a


def test_load_audit_law(spark, scratch):
    coerced = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, LINES)))
    written, _ = tickets.load_ticket_sales(coerced, f"{scratch}/t")
    audit = {r.stage: r.rows for r in tickets.load_audit(coerced, written).collect()}
    assert audit == {"read": 7, "rejected": 3, "duplicate": 1, "written": 3}


def sales(spark, rows):
    schema = "event_name string, event_date date, num_tickets int"
    return spark.createDataFrame(rows, schema)


def test_popular_events_cutoff_ties_and_future(spark):
    as_of = dt.datetime(2026, 3, 31, 12, 0, 0)  # one month earlier clamps to 2026-02-28 12:00
    df = sales(spark, [
        ("A", dt.date(2026, 2, 28), 100),   # midnight before the 12:00 cutoff: excluded
        ("B", dt.date(2026, 3, 1), 5),
        ("C", dt.date(2026, 12, 1), 5),     # future events count
        ("B", dt.date(2026, 3, 2), 1),
        ("C", dt.date(2026, 3, 2), 1),
    ])
    got = [tuple(r) for r in tickets.popular_events(df, as_of).collect()]
    assert got == [("B", 6), ("C", 6)]
    text = tickets.popular_events_text(tickets.popular_events(df, as_of)).first().report
    assert text == "Here are the most popular tickets in the past month:\n- B\n- C"


def test_popular_events_empty_and_case_insensitive(spark):
    as_of = dt.datetime(2026, 4, 15, 12, 0, 0)
    empty = sales(spark, [("A", dt.date(2026, 1, 1), 3)])
    assert tickets.popular_events(empty, as_of).count() == 0
    assert tickets.popular_events_text(tickets.popular_events(empty, as_of)).first().report == \
        "No ticket sales in the past month."
    mixed = sales(spark, [("Expo", dt.date(2026, 4, 1), 2), (" expo ", dt.date(2026, 4, 1), 2),
                          ("EXPO", dt.date(2026, 4, 1), 1), ("Fair", dt.date(2026, 4, 1), 4)])
    assert [tuple(r) for r in tickets.popular_events_ci(mixed, as_of).collect()] == [("EXPO", 5)]
    assert [tuple(r) for r in tickets.popular_events(mixed, as_of).collect()] == [("Fair", 4)]


def test_key_conflicts(spark):
    coerced = tickets.coerce_rows(tickets.scan_csv_positional(feed(spark, LINES)))
    got = [tuple(r) for r in tickets.ticket_key_conflicts(coerced).collect()]
    assert got == [(1, 2, 2)]


def test_ticket_etl_rerun_is_idempotent(spark, scratch):
    lines = feed(spark, LINES)
    as_of = dt.datetime(2026, 4, 15, 12, 0, 0)
    first = tickets.ticket_etl(lines, f"{scratch}/sales", f"{scratch}/q1", as_of)
    rows1 = [tuple(r) for r in first["popular"].collect()]
    audit1 = {r.stage: r.rows for r in first["audit"].collect()}
    rejected = spark.read.parquet(f"{scratch}/q1/rejected").collect()
    text = {(r.feed_file, r.line_no): r.line for r in lines.collect()}
    assert rejected and all(r.line == text[r.feed_file, r.line_no] and r.reasons for r in rejected)
    assert spark.read.parquet(f"{scratch}/q1/audit").count() == 4
    stored = [r.value for r in spark.read.text(f"{scratch}/q1/report", wholetext=True).collect()]
    assert [text.strip() for text in stored] == [first["report"].first().report]
    second = tickets.ticket_etl(lines, f"{scratch}/sales", f"{scratch}/q2", as_of)
    rows2 = [tuple(r) for r in second["popular"].collect()]
    audit2 = {r.stage: r.rows for r in second["audit"].collect()}
    assert first["error"] is None and rows1 == rows2 == [("Fair, Big", 3)]
    assert audit1["written"] == 3 and audit2["written"] == 0
    assert audit2["duplicate"] == audit1["duplicate"] + audit1["written"]
    assert spark.read.parquet(f"{scratch}/sales").count() == 3
    rejected = spark.read.parquet(f"{scratch}/q1/rejected")
    assert rejected.count() == 3 and set(rejected.columns) >= {"line", "reasons"}
    report = first["report"].first().report
    assert report == "Here are the most popular tickets in the past month:\n- Fair, Big"
