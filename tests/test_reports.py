"""Nested report documents: validity, unwrapping, normalised tables and field profiles."""

from __future__ import annotations

import json

import pandas as pd

from quarry.operators.nested import clean_column_names, explode_records, flatten_structs
from quarry.plans import reports
from quarry.sources.json_documents import report_records, scan_json_documents, unwrap_results

# Made-up adverse-event records for the tests, including odd shapes: a record without a
# patient, a null summary, a lone reaction object, numbers and strings in one field.
R1 = {"safetyreportid": "1", "serious": "1", "sender": {"type": "2"},
      "patient": {"patientonsetage": "54", "patientweight": 65.0, "summary": {"narrativeincludeclinical": "n1"},
                  "drug": [{"medicinalproduct": "A", "openfda": {"brand_name": ["Ä"], "route": ["ORAL"]}},
                           {"medicinalproduct": "B"}],
                  "reaction": [{"reactionmeddrapt": "x", "reactionmeddraversionpt": "26.1"},
                               {"reactionmeddrapt": "y", "reactionoutcome": "1"}]}}
R2 = {"safetyreportid": "2", "serious": "1", "sender": {"type": "2"},
      "patient": {"patientonsetage": 54, "summary": None, "drug": None,
                  "reaction": {"reactionmeddrapt": "z"}}}
R3 = {"safetyreportid": 3, "serious": "2", "sender": {"type": "2"}}
DOCS = [
    ("d1.json", json.dumps({"meta": {}, "results": [R1, R2]})),
    ("d2.json", json.dumps({"meta": {}, "results": [R3, "not an object"]})),
    ("d3.json", '{"meta": {}, "results": [{"safetyreportid": "9"'),
    ("d4.json", json.dumps({"meta": {}})),
    ("d5.json", json.dumps({"meta": {}, "results": []})),
]


def files(spark):
    return spark.createDataFrame(DOCS, "file_name string, body string")


def test_documents_and_unwrap(spark):
    status = {r.file_name: r.status for r in scan_json_documents(files(spark)).collect()}
    assert status == {"d1.json": "ok", "d2.json": "ok", "d3.json": "invalid", "d4.json": "ok", "d5.json": "ok"}
    got = sorted(tuple(r) for r in unwrap_results(files(spark)).collect())
    assert got == [("d1.json", 0, "1"), ("d1.json", 1, "2"), ("d2.json", 0, "3"), ("d2.json", 1, None)]


def test_patient_and_reaction_tables(spark):
    recs = report_records(files(spark))
    pat = {(r.file_name, r.record_pos): r for r in reports.patient_table(recs).collect()}
    assert len(pat) == 3
    p1, p2, p3 = pat[("d1.json", 0)], pat[("d1.json", 1)], pat[("d2.json", 0)]
    assert (p1.patientonsetage, p1.patientweight, p1.summary) == ("54", "65.0", "n1")
    assert (p2.patientonsetage, p2.summary) == ("54", None)
    assert p3.safetyreportid == "3" and p3.patientonsetage is None
    rx = sorted(tuple(r) for r in reports.reaction_table(recs).collect())
    assert rx == [("d1.json", 0, 0, "x", "26.1", None, "1"), ("d1.json", 0, 1, "y", None, "1", "1"),
                  ("d1.json", 1, 0, "z", None, None, "2")]


def test_drug_table_and_packed_openfda(spark):
    recs = report_records(files(spark))
    drugs = reports.drug_table(recs)
    assert drugs.columns == ["file_name", "record_pos", "drug_pos", "medicinalproduct", "safetyreportid", "openfda"]
    got = sorted(tuple(r) for r in drugs.collect())
    assert got == [
        ("d1.json", 0, 0, "A", "1", '{"brand_name":["Ä"],"route":["ORAL"]}'),
        ("d1.json", 0, 1, "B", "1", '{"brand_name":null,"route":null}'),
    ]
    for r in got:
        json.loads(r[-1])


def test_profiles(spark):
    recs = report_records(files(spark))
    mixed = sorted(tuple(r) for r in reports.mixed_type_columns(recs).collect())
    assert ("patient.patientonsetage", "number", 1) in mixed and ("patient.patientonsetage", "string", 1) in mixed
    assert ("safetyreportid", "number", 1) in mixed and ("safetyreportid", "string", 2) in mixed
    verdicts = {r.column_name: r.verdict for r in reports.column_type_report(recs).collect()}
    assert verdicts["patient.summary"] == "all_null" and verdicts["patient.drug"] == "array"
    assert verdicts["patient.reaction"] == "array" and verdicts["patient.reaction.reactionmeddrapt"] == "string"
    const = {r.column_name for r in reports.constant_columns(recs).collect()}
    assert "sender.type" in const and "patient.summary" in const and "serious" not in const
    assert "patient.drug" not in const


def test_report_table_drops_constants_keeps_id(spark):
    recs = report_records(files(spark))
    cols = reports.report_table(recs).columns
    assert "safetyreportid" in cols and "serious" in cols
    assert "sender.type" not in cols and not any(c.startswith("patient") for c in cols)


def test_struct_operators_match_pandas(spark, scratch):
    recs = report_records(files(spark)).where("record_pos = 0 AND file_name = 'd1.json'")
    structs = reports.records_as_structs(recs, f"{scratch}/json")
    flat = clean_column_names(flatten_structs(structs), delete=["record."])
    want = pd.json_normalize([R1], max_level=None)
    for c in ["safetyreportid", "sender.type", "patient.patientonsetage", "patient.summary.narrativeincludeclinical"]:
        assert c in flat.columns and str(flat.first()[c]) == str(want[c][0])
    drugs = explode_records(structs, ["record", "patient", "drug"], meta=["record.safetyreportid"],
                            record_prefix="drug.", position="drug_pos")
    assert drugs.count() == len(R1["patient"]["drug"])
    assert "drug.openfda.brand_name" in drugs.columns and "record.safetyreportid" in drugs.columns


def test_nested_etl_counts(spark, scratch):
    counts = {r.table_name: r.rows for r in reports.nested_etl(files(spark), f"{scratch}/etl").collect()}
    assert counts == {"report": 3, "patient": 3, "drug": 2, "reaction": 3}
    failed = {r.file_name for r in spark.read.parquet(f"{scratch}/etl/documents_failed").collect()}
    assert failed == {"d3.json", "d4.json"}


def test_nested_profile_levels(spark, scratch):
    prof = reports.nested_profile(report_records(files(spark)), f"{scratch}/preview")
    rows = {(r.level, r.column_name): r for r in prof.collect()}
    assert rows[("drug", "medicinalproduct")].percent_missing == 0.0
    assert rows[("drug", "openfda.route")].percent_missing == 50.0
    assert rows[("reaction", "reactionoutcome")].percent_missing == 200 / 3
    assert rows[("report", "patient.summary")].verdict == "all_null"


def test_column_renames_refuse_collisions(spark):
    import pytest as _pytest

    df = spark.createDataFrame([(1, 2, 3)], "`drug.a` int, `b.drug.c` int, `x.A` int")
    assert clean_column_names(df, delete=["drug."]).columns == ["a", "b.c", "x.A"]
    with _pytest.raises(ValueError):
        clean_column_names(df, last_segment=True)  # 'a' and 'A' collide ignoring case
    from quarry.operators.nested import drop_by_prefix

    assert drop_by_prefix(df, "drug.").columns == ["b.drug.c", "x.A"]


def test_nested_etl_replaces_and_fails_loudly(spark, scratch, tmp_path):
    import pytest as _pytest

    out = f"{scratch}/etl2"
    first = sorted(map(tuple, reports.nested_etl(files(spark), out).collect()))
    second = sorted(map(tuple, reports.nested_etl(files(spark), out).collect()))
    assert first == second
    assert spark.read.parquet(f"{out}/patient").count() == 3
    blocked = tmp_path / "not_a_folder"
    blocked.write_text("x")
    with _pytest.raises(Exception):
        reports.nested_etl(files(spark), str(blocked))


def test_json_leaves_adaptive_depth(spark):
    from pyspark.sql import functions as F

    from quarry.operators.nested import json_leaves

    # made-up document nested ten objects deep
    doc = '{"a": ' * 10 + '1' + '}' * 10
    df = spark.createDataFrame([(1, doc)], "k int, j string").select("k", F.try_parse_json("j").alias("v"))
    deep = [r.path for r in json_leaves(df, "v", ["k"]).collect()]
    assert deep == [".".join(["a"] * 10)]


def test_numbers_are_kept_as_written(spark):
    # Made-up report with numbers that a JSON reader would write differently.
    body = (r'{"results": [{"safetyreportid": "1", "patient": {"patientweight": 70.50, "patientonsetage":12345678.9,'
            r' "summary": {"narrativeincludeclinical": "said \"patientweight\": 1.50, then"},'
            r' "reaction": [{"reactionmeddrapt": "x", "reactionmeddraversionpt": 23.10}]}}]}')
    rows = spark.createDataFrame([("a.json", body), ("b.json", '{"results": [{"patientweight": 07}]}')],
                                 "file_name string, body string")
    records = report_records(rows, reports.WRITTEN_NUMBERS)
    (patient,) = reports.patient_table(records).collect()
    assert (patient.patientweight, patient.patientonsetage) == ("70.50", "12345678.9")
    assert patient.summary == 'said "patientweight": 1.50, then'
    assert reports.reaction_table(records).first().reactionmeddraversionpt == "23.10"
