"""Inputs that are rare but valid, or nearly valid, must neither stop a job nor lose rows."""

import json

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import csv_fields
from quarry.operators.nested import json_leaves, pack_json
from quarry.plans.reports import reaction_table
from quarry.plans.tournament import load_table, tournament_load
from quarry.sources.json_documents import scan_json_documents, unwrap_results



def test_quoted_fields_of_any_length(spark):
    long = 'x""y' * 250_000
    row = spark.createDataFrame([(f'a,"{long}",b',)], "line string").select(csv_fields("line").alias("f")).first()
    assert [len(f) for f in row.f] == [1, 750_000, 1]


def records(spark, *bodies):
    rows = [("f", at, body) for at, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, record_pos int, record_json string")


def test_every_reaction_element_gives_a_row(spark):
    reactions = [{"reactionmeddrapt": "a"}, "text", 5, None, {"reactionmeddrapt": "b"}]
    found = reaction_table(records(
        spark,
        json.dumps({"safetyreportid": "1", "patient": {"reaction": reactions}}),
        json.dumps({"safetyreportid": "2", "patient": {"reaction": {"reactionmeddrapt": "c"}}}),
        json.dumps({"safetyreportid": "3", "patient": {"reaction": []}}),
        json.dumps({"safetyreportid": "4", "patient": {"reaction": "none"}}),
    )).collect()
    assert sorted((r.safetyreportid, r.reaction_pos, r.reactionmeddrapt) for r in found if r.reactionmeddrapt) == [
        ("1", 0, "a"), ("1", 4, "b"), ("2", 0, "c"),
    ]
    assert len(found) == 6


@pytest.mark.parametrize("body", ["{'results': []}", '{"results": NaN}', '{"results": Infinity}'])
def test_only_standard_json_is_valid(spark, body):
    files = spark.createDataFrame([("f", body), ("g", '{"results": []}')], "file_name string, body string")
    assert {r.file_name: r.status for r in scan_json_documents(files).collect()} == {"f": "invalid", "g": "ok"}


def test_numeric_ids_are_written_as_decimals(spark):
    ids = ["10003301.0", "12", "1.50", '"1.0"', '"1E5"', "100", "null"]
    body = '{"results": [' + ", ".join(f'{{"safetyreportid": {i}}}' for i in ids) + "]}"
    found = unwrap_results(spark.createDataFrame([("f", body)], "file_name string, body string")).orderBy("record_pos")
    assert [r.safetyreportid for r in found.collect()] == ["10003301", "12", "1.5", "1.0", "1E5", "100", None]


def test_objects_are_flattened_at_any_depth(spark):
    deep = 1
    for level in range(12):
        deep = {f"k{level}": deep}
    rows = spark.createDataFrame([(1, json.dumps(deep))], "k int, j string").select("k", F.parse_json("j").alias("v"))
    assert [r.path for r in json_leaves(rows, "v", ["k"]).collect()] == [".".join(f"k{i}" for i in reversed(range(12)))]


def test_packed_keys_may_hold_quotes(spark):
    rows = spark.createDataFrame([('{"it\'s": 1, "b": null}',)], "j string")
    packed = rows.select(pack_json(F.parse_json("j"), ["it's", "b", "c"]).alias("p")).first().p
    assert packed == '{"b":null,"c":null,"it\'s":1}'


def test_tables_of_any_kind_are_loaded(spark, scratch):
    lines = {
        "coach_mast/1.csv": ["coach_id,coach_name", '1,"A, B"'],
        "team_coaches/1.csv": ["team_id,coach_id"],
        "other/1.csv": ["a,b", "1,2"],
        "other/2.csv": ["a,c", "3,4"],
    }
    rows = [(path, at + 1, line) for path, own in lines.items() for at, line in enumerate(own)]
    files = spark.createDataFrame(rows, "path string, line_no int, line string")
    counts = {r.table_name: r.rows for r in tournament_load(files, scratch).collect()}
    assert counts == {"coach_mast": 1, "team_coaches": 0, "other": 2}
    assert load_table(files, "coach_mast").first().coach_name == "A, B"
    assert spark.read.parquet(f"{scratch}/team_coaches").columns == ["team_id", "coach_id"]
    assert {(r.a, r.b, r.c) for r in spark.read.parquet(f"{scratch}/other").collect()} == {(1, 2, None), (3, None, 4)}
