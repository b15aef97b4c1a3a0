"""Manifest work lists, restart filtering, archive expansion and the incremental ingest."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from quarry.plans.acquisition import LOG_SCHEMA, archive_ingest, start_log

BASE = "https://archive.example.test/p"  # made-up archive host for the tests


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def manifests(spark):
    m1 = {"results": {"drug": {"event": {"partitions": [{"file": f"{BASE}/a/x.json.zip"}, {"file": f"{BASE}/b/x.json.zip"}]}}}}
    m2 = {"results": {"drug": {"event": {"partitions": [{"file": f"{BASE}/a/x.json.zip"}, {"file": f"{BASE}/c/y.json.zip"},
                                                         {"file": None}, {"display_name": "no file"}]}}}}
    rows = [(dt.datetime(2026, 1, 1), json.dumps(m1)), (dt.datetime(2026, 1, 2), json.dumps(m2)),
            (dt.datetime(2026, 1, 3), "{not json")]
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, body string")


def blobs(spark):
    rows = [
        (f"{BASE}/a/x.json.zip", dt.datetime(2026, 1, 1), _zip({"x.json": '{"results": []}'})),
        (f"{BASE}/b/x.json.zip", dt.datetime(2026, 1, 1), _zip({"x.json": "{}", "x-b.json": "[]"})),
        (f"{BASE}/b/x.json.zip", dt.datetime(2025, 1, 1), b"corrupt older copy"),
        (f"{BASE}/c/y.json.zip", dt.datetime(2026, 1, 1), b"PK\x03\x04 cut short"),
    ]
    return spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, content binary")


def test_ingest_is_incremental(spark, scratch):
    log_path = f"{scratch}/log"
    start_log(spark.createDataFrame([], LOG_SCHEMA), log_path)
    rows = archive_ingest(manifests(spark), blobs(spark), log_path, f"{scratch}/landing").collect()
    assert len(rows) == len({r.url for r in rows})
    first = {r.url: (r.status, r.n_members) for r in rows}
    assert first == {f"{BASE}/a/x.json.zip": ("extracted", 1), f"{BASE}/b/x.json.zip": ("extracted", 2),
                     f"{BASE}/c/y.json.zip": ("failed", None)}
    docs = spark.read.text(f"{scratch}/landing/documents").count()
    assert docs == 3
    second = {r.url: r.status for r in
              archive_ingest(manifests(spark), blobs(spark), log_path, f"{scratch}/landing2").collect()}
    assert second == {f"{BASE}/a/x.json.zip": "done_before", f"{BASE}/b/x.json.zip": "done_before",
                      f"{BASE}/c/y.json.zip": "failed"}
    log = spark.read.parquet(log_path)
    assert log.where("status = 'ok'").count() == 2 and log.where("status = 'error'").count() == 2
