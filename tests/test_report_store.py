"""The report store in different loading orders, and signals against plain counts."""

import io
import json
import zipfile

import pytest

from quarry.plans.report_store import latest_refresh, refresh_reports
from quarry.plans.reports import WRITTEN_NUMBERS, drug_entries, drug_table, patient_table, report_table
from quarry.sources.json_documents import report_records

TABLES = ["report", "patient", "drug", "reaction"]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("report_files", "archive_blobs")]


@pytest.fixture(scope="module")
def loaded(inputs, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    return store, rows(refresh_reports(*inputs, store))


def rows(df):
    return sorted(map(repr, df.collect()))


def contents(spark, store):
    folder = latest_refresh(spark, store)
    return {name: rows(spark.read.parquet(f"{folder}/{name}")) for name in TABLES}


def entries(record, name):
    found = (record.get("patient") or {}).get(name) or []
    return [found] if isinstance(found, dict) else found


def test_order_and_reruns_change_nothing(spark, inputs, loaded, tmp_path):
    files, archives = inputs
    store = str(tmp_path)
    refresh_reports(files.limit(0), archives, store)
    refresh_reports(files.where("length(file_name) % 2 = 0"), archives.limit(0), store)
    assert rows(refresh_reports(files, archives.limit(0), store)) == loaded[1]
    assert contents(spark, store) == contents(spark, loaded[0])
    assert rows(refresh_reports(files, archives, store)) == loaded[1]


def test_no_json_value_is_lost(spark):
    """Repeated keys, keys with dots, lone objects and numbers as they are written (made-up records)."""
    drug = '{"name":"A","name":"B","dose.mg":1,"openfda":{"route":["x"]}}'
    texts = [
        f'{{"safetyreportid":10003301.50,"a.b":1,"patient":{{"drug":[{drug},{{"name":"C"}},{{"dose":{{"mg":2}}}}]}}}}',
        f'{{"safetyreportid":"7","a":{{"b":2}},"safetyreportid":"8","patient":{{"drug":{drug}}}}}',
    ]
    files = spark.createDataFrame([("f", '{"results":[' + ",".join(texts) + "]}")], "file_name string, body string")
    records = report_records(files, WRITTEN_NUMBERS)
    assert [row.safetyreportid for row in patient_table(records).orderBy("record_pos").collect()] == ["10003301.50", "8"]
    drugs = drug_table(records).orderBy("record_pos", "drug_pos").collect()
    assert [row.name for row in drugs] == ["B", "C", None, "B"]
    assert [row["dose.mg"] for row in drugs] == ["1", None, "2", "1"]
    assert [row["a.b"] for row in report_table(records).orderBy("record_pos").collect()] == ["1", "2"]
    assert drug_entries(records).count() == 4


def test_reports_what_cannot_be_read(spark, tmp_path):
    """Made-up documents: cut short, without results, without an id, and a broken archive."""
    files = spark.createDataFrame([("cut", '{"results": ['), ("none", "{}"), ("ok", '{"results": [{"a": 1}, {"safetyreportid": "1"}]}')],
                                  "file_name string, body string")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("m.json", '{"results": [{"safetyreportid": "1", "safetyreportversion": "2"}]}')
    archives = spark.createDataFrame([("u1", 1, packed.getvalue()), ("u2", 1, b"junk")], "url string, fetched_at long, content binary")
    found = refresh_reports(files, archives, str(tmp_path)).collect()
    assert [tuple(row) for row in found] == [("1", "u1#m.json", 0, "2", 2, 0, 0)]
    folder = latest_refresh(spark, str(tmp_path))
    assert {row.source for row in spark.read.parquet(f"{folder}/problems").collect()} == {"cut", "none", "u2"}
    assert spark.read.parquet(f"{folder}/set_aside").count() == 1
