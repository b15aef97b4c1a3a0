"""Readers for JSON documents stored one per row, and for the records under ``results``.

A report document is ``{"meta": {...}, "results": [record, ...]}``. The document is parsed
with Spark's JSON reader (``from_json``) with ``results`` read as raw text, so a document
whose ``results`` is not a list is still a valid document. Records are then kept as their
compact JSON text; each consumer parses only the fields it needs, with text leaves, which
keeps every value as written (numbers included) and lets one field be a string in one
record and a number in another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The body is parsed inside brackets, as a list: a valid document is then a list of exactly
# one object, and trailing text or a second value after the object makes the parse fail
# or the list longer, which a plain object parse would silently ignore.
DOCUMENT_LIST_SCHEMA = "array<struct<results: string>>"

# Accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def list_elements(text: Column) -> Column:
    """The elements of a JSON list as an array of their texts, whatever their kinds; a lone
    object counts as a one-element list, anything else as NULL."""
    listed = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).when(text.startswith("["), text)
    return F.from_json(listed, "array<string>")


def _object_text(body: Column) -> Column:
    """True when the text, without surrounding white space, opens and closes an object."""
    return body.rlike(r"(?s)^\s*\{.*\}\s*$")


def numbers_as_text(body: Column, members: Sequence[str]) -> Column:
    """JSON text in which the numbers of the named members are strings, digit for digit; the
    JSON reader would write 70.50 as 70.5. Inside a string, quotes are escaped, so the pattern
    of a member cannot match there."""
    named = "|".join(members)
    return F.regexp_replace(body, rf'(?<!\\)"({named})"\s*+:\s*+({NUMBER})(?=\s*+[,}}])', '"$1":"$2"')


# A private-use character that opens the strings made from numbers.
NUMBER_MARK = "\ue000"


def mark_numbers(body: Column) -> Column:
    """JSON text in which every number is a string that holds ``NUMBER_MARK`` and its digits as
    written. Each match starts where the last one ended and passes over whole strings, so digits
    inside strings stay; after a number that JSON does not allow, nothing is changed."""
    before = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
    return F.regexp_replace(body, rf"(?s)\G({before})({NUMBER})(?=\s*+[,}}\]])", f'$1"{NUMBER_MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """Text of a string, or of a JSON value, with the numbers of ``mark_numbers`` as written."""
    inside = F.regexp_replace(text, rf'"{NUMBER_MARK}({NUMBER})"', "$1")
    return F.regexp_replace(inside, rf"^{NUMBER_MARK}(?={NUMBER}$)", "")


def list_lone_objects(record: Column, members: dict[str, Column]) -> Column:
    """The JSON text ``record`` with the named members, whose texts are given, as lists of one
    where they are lone objects."""
    for name, text in members.items():
        lone = F.concat(F.lit(f'"{name}":'), text)
        listed = F.concat(F.lit(f'"{name}":['), text, F.lit("]"))
        record = F.when(text.startswith("{"), F.replace(record, lone, listed)).otherwise(record)
    return record


def parse_documents(files: DataFrame, name_col: str = "file_name", body_col: str = "body",
                    as_text: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``(file_name, status, results_text)``.

    ``status`` is ``ok`` when the body, ignoring surrounding white space, is exactly one JSON
    value whose top level is an object, and ``invalid`` otherwise (truncated text, a top-level
    array or scalar, trailing text). ``results_text`` is the raw text of the top-level
    ``results`` value. Each body is parsed once. Numbers of the members ``as_text`` become strings.
    """
    body = numbers_as_text(F.col(body_col), as_text) if as_text else F.col(body_col)
    doc = F.from_json(F.concat(F.lit("["), body, F.lit("]")), DOCUMENT_LIST_SCHEMA, STRICT_JSON)
    parsed = files.select(F.col(name_col).alias("file_name"), doc.alias("_doc"),
                          _object_text(F.col(body_col)).alias("_obj"))
    ok = (F.size("_doc") == 1) & F.get(F.col("_doc"), 0).isNotNull() & F.col("_obj")
    return parsed.select(
        "file_name",
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.when(ok, F.get(F.col("_doc"), 0).getField("results")).alias("results_text"),
    )


def scan_json_documents(files: DataFrame) -> DataFrame:
    """``(file_name, status)`` for every input row, ``ok`` or ``invalid``."""
    return parse_documents(files).select("file_name", "status")


def results_status(docs: DataFrame) -> DataFrame:
    """Per valid document, whether its ``results`` is a list (``ok``) or not (``failed``:
    absent, null or another kind of value)."""
    is_list = F.col("results_text").startswith("[")
    return docs.where(F.col("status") == "ok").select(
        "file_name", F.when(is_list, F.lit("ok")).otherwise(F.lit("failed")).alias("results_status")
    )


def result_elements(docs: DataFrame) -> DataFrame:
    """``(file_name, record_pos, record_json, is_object)`` for every element of every valid
    document's ``results`` list; ``record_json`` is the element's compact JSON text."""
    # Documents without a results list explode to no rows; a filter here would be pushed
    # below the document parse and parse every body a second time.
    listed = F.when((F.col("status") == "ok") & F.col("results_text").startswith("["),
                    F.from_json("results_text", "array<string>"))
    elems = docs.select("file_name", F.posexplode(listed).alias("record_pos", "record_json"))
    return elems.select(
        "file_name", "record_pos", "record_json",
        F.coalesce(F.col("record_json").startswith("{"), F.lit(False)).alias("is_object"),
    )


def unwrap_results(files: DataFrame) -> DataFrame:
    """``(file_name, record_pos, safetyreportid)`` for every element under ``results``.

    ``safetyreportid`` is the element's id as text, NULL when absent, null, or when the
    element is not an object; a number is written in its shortest decimal form. Repeated ids
    are kept.
    """
    elems = result_elements(parse_documents(files))
    rid = F.from_json("record_json", "struct<safetyreportid: string>").safetyreportid
    # The JSON reader writes 10003301.0 as 1.0003301E7.
    decimal = F.regexp_replace(rid.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    is_number = F.col("record_json").rlike('"safetyreportid":-?[0-9]') & rid.rlike("[.E]")
    rid = F.when(is_number, F.coalesce(decimal, rid)).otherwise(rid)
    return elems.select("file_name", "record_pos", F.when(F.col("is_object"), rid).alias("safetyreportid"))


def report_records(files: DataFrame, as_text: Sequence[str] = ()) -> DataFrame:
    """The object elements of ``results`` in valid documents:
    ``(file_name, record_pos, record_json)``; ``as_text`` as in ``parse_documents``."""
    return result_elements(parse_documents(files, as_text=as_text)).where("is_object").select("file_name", "record_pos", "record_json")
