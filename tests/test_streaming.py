"""Streams stop and restart from saved progress without losing or repeating input."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.plans import reports, tickets
from quarry.sources.json_documents import report_records
from quarry.streaming import loads


def land(folder: str, name: str, rows: list[tuple], columns: list[str], order: int) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(columns)})
    if "line_no" in columns:
        table = table.set_column(columns.index("line_no"), "line_no", table.column("line_no").cast(pa.int32()))
    path = os.path.join(folder, f"{order:04d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


# Made-up ticket files; the second re-sends ticket 1 with other values and adds a bad line.
T1 = [("s_000.csv", 1, "1,2026-04-01,10,Expo,2026-04-20,Music,Town,5,10.00,3"),
      ("s_000.csv", 2, "2,2026-04-01,10,Expo,2026-04-20,Music,Town,5,10.00,1")]
T2 = [("s_001.csv", 1, "1,2026-04-02,10,Expo,2026-04-21,Music,Town,5,10.00,9"),
      ("s_001.csv", 2, "3,2026-04-02,10,Expo,2026-04-21,Music,Town,5,oops,1")]
COLS = ["feed_file", "line_no", "line"]


def test_ticket_stream_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, "a", T1, COLS, 0)
    loads.ticket_stream(spark, landing, out, ckpt).awaitTermination()
    land(landing, "b", T2, COLS, 1)
    loads.ticket_stream(spark, landing, out, ckpt).awaitTermination()
    loads.ticket_stream(spark, landing, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ticket_sales").collect())
    batch = spark.createDataFrame(T1 + T2, "feed_file string, line_no int, line string")
    want = sorted(tuple(r) for r in tickets.ticket_sales_of(tickets.coerce_rows(tickets.scan_csv_positional(batch))).collect())
    assert got == want and [r[0] for r in got] == [1, 2]
    assert got[0][-1] == 3
    assert spark.read.parquet(f"{out}/rejected").count() == 1


# Made-up feed files; the second day re-sends record 1 and carries a late record.
M1 = [("2026-03-02/a.csv", 1, "1,2026-03-02 09:30:00,T,AAA,1.00"),
      ("2026-03-02/a.csv", 2, "2,2026-03-02 09:30:00,X,AAA,1.00")]
M2 = [("2026-03-03/a.csv", 1, "1,2026-03-02 09:30:00,T,AAA,1.00"),
      ("2026-03-03/a.csv", 2, "3,2026-03-02 15:00:00,Q,BBB,2.00"),
      ("2026-03-03/a.csv", 3, "garbage")]


# Made-up documents; the second brings new drug fields and openfda keys.
R1 = [("a.json", '{"results": [{"safetyreportid": "1", "patient": {"drug": [{"name": "A", "openfda": {"x": ["1"]}}]}}]}')]
R2 = [("b.json", '{"results": [{"safetyreportid": "2", "patient": {"drug": {"dose": 1.5, "openfda": {"y": "2"}}}}]}'), ("c.json", "{")]


def test_report_stream_drugs_equal_the_batch_table(spark, scratch):
    for order, files in enumerate([R1, R2]):
        land(f"{scratch}/in", "", files, ["file_name", "body"], order)
        loads.report_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    want = reports.drug_table(report_records(spark.createDataFrame(R1 + R2, "file_name string, body string"), reports.WRITTEN_NUMBERS))
    got = loads.read_stream_drugs(spark, f"{scratch}/out")
    assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect()) and got.count() == 2


def test_waiting_files_share_a_micro_batch(spark, scratch):
    """A backlog of files costs one micro-batch, and the first occurrence within it still wins."""
    for order, (lines, sales, files) in enumerate([(M1, T1, R1), (M2, T2, R2)]):
        land(f"{scratch}/market", "", lines, COLS, order)
        land(f"{scratch}/tickets", "", sales, COLS, order)
        land(f"{scratch}/reports", "", files, ["file_name", "body"], order)
    loads.market_store_stream(spark, f"{scratch}/market", f"{scratch}/m", f"{scratch}/ck/m").awaitTermination()
    loads.market_split_stream(spark, f"{scratch}/market", f"{scratch}/s", f"{scratch}/ck/s").awaitTermination()
    loads.ticket_stream(spark, f"{scratch}/tickets", f"{scratch}/t", f"{scratch}/ck/t").awaitTermination()
    loads.report_stream(spark, f"{scratch}/reports", f"{scratch}/r", f"{scratch}/ck/r").awaitTermination()
    for query in ("m/store", "m/rejected_type", "s", "t", "r"):
        assert [name for name in os.listdir(f"{scratch}/ck/{query}/commits") if name.isdigit()] == ["0"]
    store = loads.read_market_store(spark, f"{scratch}/m").orderBy("record_id").collect()
    assert [(row.record_id, str(row.feed_date)) for row in store] == [(1, "2026-03-02"), (3, "2026-03-03")]
    sales = spark.read.parquet(f"{scratch}/t/ticket_sales").orderBy("ticket_id").collect()
    assert [(row.ticket_id, row.num_tickets) for row in sales] == [(1, 3), (2, 1)]
    assert loads.read_stream_table(spark, f"{scratch}/r", "patient").count() == 2
