"""Changes between versions of a report, against multisets compared in Python."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from quarry.plans.reports import drug_table, records_as_structs
from quarry.sources.json_documents import mark_numbers, report_records, unmark_numbers

ARCHIVES = "url string, fetched_at timestamp, content binary"


class Number(str):
    """A number as written."""


def shown(value):
    """JSON text with sorted keys and numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{shown(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(shown, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def values(record):
    found = Counter()

    def visit(path, value):
        if isinstance(value, dict) and path not in ("patient.drug", "patient.reaction"):
            for name, inner in value.items():
                visit(f"{path}.{name}".lstrip("."), inner)
            return
        for item in value if isinstance(value, list) else [value]:
            if item is not None:
                found[path, str(item) if isinstance(item, str) else shown(item)] += 1

    visit("", record)
    return found


def plain_changes(bodies):
    reports = defaultdict(list)
    for source, body in bodies:
        try:
            results = json.loads(body, parse_int=Number, parse_float=Number)["results"]
        except (ValueError, KeyError, TypeError):
            continue
        for at, record in enumerate(results if isinstance(results, list) else []):
            if isinstance(record, dict) and record.get("safetyreportid") is not None:
                version = record.get("safetyreportversion") or ""
                reports[str(record["safetyreportid"])].append((int(version) if version.isdigit() else -1, source, at, values(record)))
    out = Counter()
    for own, versions in reports.items():
        versions.sort(key=lambda v: v[:3])
        for before, after in zip(versions, versions[1:]):
            for change, counts in (("removed", before[3] - after[3]), ("added", after[3] - before[3])):
                for (path, text), n in counts.items():
                    out[own, after[1], after[2], path, change, text] += n
    return out


# Made-up reports: number spellings, a lone drug, repeated values, nulls and a dropped object.
FIRST = (
    '{"results": [{"safetyreportid": "7", "safetyreportversion": "1", "w": 70.50, "s": "say \\"5\\": 1.0, ",'
    ' "l": ["a", "a", null, 1.0], "o": {"p": null, "q": true}, "patient": {"drug": {"n": 1.50, "a": "x"}}}]}'
)
SECOND = (
    '{"results": [{"safetyreportid": 7, "safetyreportversion": 2, "w": 70.5, "s": "say \\"5\\": 1.0, ",'
    ' "l": ["a", 1.0, "b"], "o": {}, "patient": {"drug": [{"a": "x", "n": 1.50}, {"a": "y"}]}}]}'
)


def test_marked_numbers_come_back(spark):
    texts = ['{"a":[1,-2.50,3e5],"b":"7, 8","c":{"d":0}}', '{"a":007,"b":1}', "5", "", '{"a":"\\\\","b":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("m", mark_numbers(F.col("t")))
    rows = df.select("t", "m", unmark_numbers(F.col("m")).alias("back")).collect()
    assert all(row.back == row.t for row in rows)
    assert rows[0].m.count("\ue000") == 4 and "\ue000" not in rows[1].m


def test_lone_drug_objects_stay_entries(spark, scratch):
    files = spark.createDataFrame([("b", FIRST), ("a", SECOND)], "file_name string, body string")
    records = report_records(files)
    structs = records_as_structs(records, f"{scratch}/json")
    assert structs.select(F.sum(F.size("record.patient.drug"))).first()[0] == 3 == drug_table(records).count()
