"""Adverse-event reports: normalise nested JSON documents into relational tables and profile
their fields.

Raw input is the ``report_files`` table of ``(file_name, body)``, one JSON document per row:
``{"meta": {...}, "results": [record, ...]}``. A record carries report fields, and a
``patient`` object holding ``drug`` and ``reaction`` lists. The jobs produce:

* ``patient``  - one row per record, nine fixed patient fields as text;
* ``drug``     - one row per ``patient.drug`` entry, its fields, the report id and its
  ``openfda`` attributes packed into one JSON object;
* ``reaction`` - one row per ``patient.reaction`` entry (a lone object counts as one);
* ``report``   - the flattened record without ``patient.*`` fields and without columns
  that are constant over the whole input (the report id is always kept).

Documents are parsed once; records are kept as JSON text, staged in the shared folder, and
each table parses only what it needs. Fields may be a string in one record and a number in
another; values are kept as text, numbers as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nested import (
    MEMBER,
    as_list,
    as_object,
    clean_column_names,
    drop_by_prefix,
    explode_records,
    flatten_structs,
    json_leaves,
    last_of_repeated_keys,
    member_columns,
    pack_json,
)
from quarry.operators.profile import (
    column_type_report as _column_type_report,
    constant_paths,
    path_constancy,
    drop_constant_columns as _drop_constant_columns,
    missing_percentage as _missing_percentage,
    mixed_type_columns as _mixed_type_columns,
    typed_leaves,
)
from quarry.session import checkpoint, new_work_dir, read_table, spread
from quarry.sinks.tables import write_replace
from quarry.sources.json_documents import (
    list_elements,
    list_lone_objects,
    parse_documents,
    report_records,
    result_elements,
    results_status,
    scan_json_documents as _scan_json_documents,
    unwrap_results as _unwrap_results,
)

KEYS = ["file_name", "record_pos"]

# The patient table's value columns, in order.
PATIENT_COLUMNS = [
    "safetyreportid", "patientonsetage", "patientonsetageunit", "patientweight", "patientsex",
    "patientagegroup", "summary", "patientdeathdateformat", "patientdeathdate",
]

# Record fields read as text leaves: a JSON string as is, a number as written, a boolean as
# true/false, an object or list as its compact JSON text.
RECORD_TEXT_SCHEMA = (
    "struct<safetyreportid: string, patient: struct<"
    "patientonsetage: string, patientonsetageunit: string, patientweight: string, patientsex: string, "
    "patientagegroup: string, summary: struct<narrativeincludeclinical: string>, "
    "patientdeath: struct<patientdeathdateformat: string, patientdeathdate: string>, "
    "drug: string, reaction: string>>"
)

REACTION_COLUMNS = ["reactionmeddrapt", "reactionmeddraversionpt", "reactionoutcome"]
# Members whose numbers the tables show as written.
WRITTEN_NUMBERS = [
    "safetyreportid", "safetyreportversion", "patientonsetage", "patientonsetageunit", "patientweight", "patientsex", "patientagegroup",
    "narrativeincludeclinical", "patientdeathdateformat", "patientdeathdate", *REACTION_COLUMNS,
]
REACTION_SCHEMA = "struct<" + ", ".join(f"{c}: string" for c in REACTION_COLUMNS) + ">"


def _record_fields(records: DataFrame) -> DataFrame:
    return records.select(*KEYS, F.from_json("record_json", RECORD_TEXT_SCHEMA).alias("r"), "record_json")


def patient_table(records: DataFrame) -> DataFrame:
    """One row per record with the nine patient fields; absent keys give NULL."""
    r = _record_fields(records)
    p = F.col("r.patient")
    return r.select(
        *KEYS,
        F.col("r.safetyreportid").alias("safetyreportid"),
        p.patientonsetage.alias("patientonsetage"),
        p.patientonsetageunit.alias("patientonsetageunit"),
        p.patientweight.alias("patientweight"),
        p.patientsex.alias("patientsex"),
        p.patientagegroup.alias("patientagegroup"),
        p.summary.narrativeincludeclinical.alias("summary"),
        p.patientdeath.patientdeathdateformat.alias("patientdeathdateformat"),
        p.patientdeath.patientdeathdate.alias("patientdeathdate"),
    )


def reaction_table(records: DataFrame) -> DataFrame:
    """One row per reaction entry: its three fields as text, then the report id. A lone
    object counts as a one-element list; absent, null or empty lists give no rows. An element
    that is not an object gives a row without reaction fields."""
    r = _record_fields(records)
    entries = list_elements(F.col("r.patient.reaction"))
    ex = r.select(*KEYS, F.col("r.safetyreportid").alias("safetyreportid"),
                  F.posexplode(entries).alias("reaction_pos", "_element"))
    ex = ex.withColumn("e", F.from_json("_element", REACTION_SCHEMA))
    return ex.select(*KEYS, "reaction_pos", *[F.col(f"e.{c}").alias(c) for c in REACTION_COLUMNS], "safetyreportid")


def drug_entries(records: DataFrame) -> DataFrame:
    """``(file_name, record_pos, drug_pos, safetyreportid, entry)`` per ``patient.drug``
    element, the entry as VARIANT; a lone object counts as a one-element list. Of a key that an
    entry repeats, the last value counts."""
    r = _record_fields(records)
    texts = r.select(*KEYS, F.col("r.safetyreportid").alias("safetyreportid"),
                     F.posexplode(list_elements(F.col("r.patient.drug"))).alias("drug_pos", "_entry"))
    with last_of_repeated_keys(records.sparkSession):
        return texts.select(*KEYS, "safetyreportid", "drug_pos", F.try_parse_json("_entry").alias("entry"))


def openfda_keys(entries: DataFrame) -> list[str]:
    """Every key of the ``openfda`` objects over all drug entries (a small distinct set)."""
    keys = entries.select(F.explode(F.map_keys(as_object(F.try_variant_get("entry", "$.openfda", "variant")))).alias("k"))
    return sorted(r.k for r in keys.distinct().collect())


def pack_openfda(entries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per drug entry with its ``openfda`` attributes as one JSON object holding
    every key seen in the input, in code point order; NULL for keys the entry lacks."""
    ks = openfda_keys(entries) if keys is None else keys
    openfda = F.try_variant_get("entry", "$.openfda", "variant")
    return entries.select(*KEYS, "drug_pos", "safetyreportid", pack_json(openfda, ks).alias("openfda"))


def drug_table(records: DataFrame) -> DataFrame:
    """One row per drug entry: its flattened fields (nested names keep their dots), the
    report id, then the packed ``openfda`` object.

    One distinct over the entries' leaf paths gives both the field columns and the
    ``openfda`` keys (its members appear as ``openfda.<key>`` paths).
    """
    return drug_columns(drug_entries(records))


def drug_columns(entries: DataFrame) -> DataFrame:
    """The drug table's rows from the entries that ``drug_entries`` gives."""
    leaves = json_leaves(entries, "entry", [*KEYS, "drug_pos"], MEMBER)
    found = [r.path for r in leaves.select("path").distinct().collect()]
    paths = [p for p in found if p.split(MEMBER)[0] != "openfda"]
    ks = sorted({p.split(MEMBER)[1] for p in found if p.startswith(f"openfda{MEMBER}")})
    openfda = F.try_variant_get("entry", "$.openfda", "variant")
    return entries.select(
        *KEYS, "drug_pos",
        *member_columns(F.col("entry"), paths),
        "safetyreportid", pack_json(openfda, ks).alias("openfda"),
    )


def listed_entries(record_json: Column) -> Column:
    """The record's JSON text with a lone drug or reaction object as a list of one."""
    patient = F.from_json(record_json, RECORD_TEXT_SCHEMA).patient
    return list_lone_objects(record_json, {"drug": patient.drug, "reaction": patient.reaction})


def record_variants(records: DataFrame) -> DataFrame:
    with last_of_repeated_keys(records.sparkSession):
        return records.select(*KEYS, F.try_parse_json("record_json").alias("v"))


def record_leaves(records: DataFrame, sep: str = ".") -> DataFrame:
    """Typed leaf rows ``(file_name, record_pos, path, value, value_type)`` of every record."""
    return typed_leaves(json_leaves(record_variants(records), "v", KEYS, sep))


def report_table(records: DataFrame) -> DataFrame:
    """Flattened records without ``patient.*`` fields and without columns constant over the
    whole input; ``safetyreportid`` is always kept.

    One aggregation over the leaf rows gives, per path, whether it is constant; the kept
    paths (a short list, bounded by the schema) are then read from each record directly,
    so building the wide table needs no shuffle.
    """
    leaves = record_leaves(records, MEMBER).where(F.substring_index("path", MEMBER, 1) != "patient")
    n = records.count()
    flags = path_constancy(leaves, n).collect()
    keep = [r.path for r in flags if r.path == "safetyreportid" or not r.constant]
    return record_variants(records).select(*KEYS, *member_columns(F.col("v"), keep))


def mixed_type_columns(records: DataFrame) -> DataFrame:
    """Record fields whose non-null values come in two or more JSON types, with counts."""
    return _mixed_type_columns(record_leaves(records))


def column_type_report(records: DataFrame) -> DataFrame:
    """A type verdict for every record field: all_null, mixed, or its one JSON type."""
    return _column_type_report(record_leaves(records))


def constant_columns(records: DataFrame) -> DataFrame:
    """Record fields holding one value in every record, null counting as a value."""
    n = records.count()
    if n == 0:
        return records.sparkSession.createDataFrame([], "column_name string")
    return constant_paths(record_leaves(records), n)


def report_id_duplicates(patients: DataFrame) -> DataFrame:
    """Report ids held by two or more records, with record and file counts.

    Counted per (id, file) first, so a heavily repeated id is reduced before the shuffle.
    """
    per_file = patients.where(F.col("safetyreportid").isNotNull()).groupBy("safetyreportid", "file_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_file.groupBy("safetyreportid")
        .agg(F.sum("_n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_records") >= 2)
    )


def preview_records(patients: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records in document order."""
    return patients.select(*KEYS, "safetyreportid").orderBy(*KEYS).limit(n)


def missing_percentage(patients: DataFrame) -> DataFrame:
    """Share of NULLs per patient value column, largest first."""
    return _missing_percentage(patients, PATIENT_COLUMNS)


PROFILE_LEVELS = ["report", "drug", "reaction"]


def profile_entries(records: DataFrame) -> DataFrame:
    """``(level, file_name, record_pos, pos, e)``: every record at level ``report`` and each
    of its ``patient.drug`` and ``patient.reaction`` entries at their levels (a lone object
    counts as one entry), all from a single parse of the record."""
    rv = record_variants(records)
    entry = "struct<level: string, pos: int, e: variant>"
    none = F.array().cast(f"array<{entry}>")

    def level(name: str, path: str):
        lst = as_list(F.try_variant_get("v", path, "variant"))
        tagged = F.transform(lst, lambda e, i: F.struct(F.lit(name).alias("level"), i.alias("pos"), e.alias("e")))
        return F.coalesce(tagged, none)

    own = F.array(F.struct(F.lit("report").alias("level"), F.lit(0).alias("pos"), F.col("v").alias("e")))
    every = F.concat(own, level("drug", "$.patient.drug"), level("reaction", "$.patient.reaction"))
    return rv.select(*KEYS, F.explode(every).alias("x")).select("x.level", *KEYS, "x.pos", "x.e")


def nested_profile(records: DataFrame, preview_dir: str | None = None) -> DataFrame:
    """Missing percentages and type verdicts of every path at report, drug and reaction level.

    Records are parsed once into entries of all three levels, checkpointed; one aggregation
    then profiles every (level, path), and the row count of each level (three rows) is
    joined back. Each level's five-row preview is written under ``preview_dir`` when given.
    """
    entries = checkpoint(profile_entries(records))
    if preview_dir:
        previews = [
            entries.where(F.col("level") == name).orderBy(*KEYS, "pos").limit(5)
            for name in PROFILE_LEVELS
        ]
        preview = previews[0].unionByName(previews[1]).unionByName(previews[2])
        preview.select("level", *KEYS, "pos", F.to_json("e").alias("entry")).write.mode("overwrite").parquet(preview_dir)
    sizes = entries.groupBy("level").agg(F.count(F.lit(1)).alias("_rows"))
    typed = typed_leaves(json_leaves(entries, "e", ["level", *KEYS, "pos"]))
    per_path = typed.groupBy("level", "path").agg(
        F.count_if(F.col("value_type").isNotNull()).alias("_present"),
        F.count_distinct("value_type").alias("_types"),
        F.min("value_type").alias("_single"),
    )
    joined = per_path.join(F.broadcast(sizes), "level")
    verdict = (F.when(F.col("_types") == 0, F.lit("all_null")).when(F.col("_types") > 1, F.lit("mixed"))
               .otherwise(F.col("_single")))
    return joined.select(
        "level", F.col("path").alias("column_name"),
        ((F.col("_rows") - F.col("_present")).cast("double") * 100.0 / F.col("_rows").cast("double")).alias(
            "percent_missing"),
        verdict.alias("verdict"),
    )


# --------------------------------------------------------------------------- struct form


def records_as_structs(records: DataFrame, stage_dir: str) -> DataFrame:
    """Records as Spark structs, with the schema inferred over the whole input.

    Records are staged as JSON lines ``{"file_name", "record_pos", "record"}`` and read back
    with the JSON reader; fields with conflicting types across records are read as text. A lone
    drug or reaction object becomes a list of one first, so that both stay lists for all records.
    """
    head = F.regexp_replace(F.to_json(F.struct(*KEYS)), r"\}$", "")
    line = F.concat(head, F.lit(',"record":'), listed_entries(F.col("record_json")), F.lit("}"))
    records.select(line.alias("value")).write.mode("overwrite").text(stage_dir)
    spark = records.sparkSession
    return spark.read.option("samplingRatio", 1.0).json(stage_dir).select(*KEYS, "record")


def flattened_reports(structs: DataFrame) -> DataFrame:
    """Flattened records with ``file_name`` and ``record_pos`` first; field names without
    the ``record.`` prefix."""
    return clean_column_names(flatten_structs(structs), delete=["record."])


def nested_etl(files: DataFrame, out_dir: str) -> DataFrame:
    """The whole nested job: parse documents once, then replace the report, patient, drug and
    reaction tables under ``out_dir``. Returns ``(table_name, rows)`` per written table.

    Invalid documents and documents without a ``results`` list are written to
    ``documents_failed``. A failing write raises.
    """
    spark = files.sparkSession
    docs_path = f"{out_dir}/_documents"
    parse_documents(files, as_text=WRITTEN_NUMBERS).write.mode("overwrite").parquet(docs_path)
    docs = spark.read.parquet(docs_path)
    failed = docs.select("file_name", "status").join(results_status(docs), "file_name", "left").where(
        (F.col("status") != "ok") | (F.col("results_status") != "ok")
    )
    failed.write.mode("overwrite").parquet(f"{out_dir}/documents_failed")
    staged_path = f"{out_dir}/_records"
    result_elements(docs).where("is_object").select(*KEYS, "record_json").write.mode("overwrite").parquet(staged_path)
    records = spread(spark.read.parquet(staged_path))
    tables = {
        "report": report_table(records),
        "patient": patient_table(records),
        "drug": drug_table(records),
        "reaction": reaction_table(records),
    }
    counts = []
    for name, df in tables.items():
        # The rows written are counted while writing, in the write's own final stage.
        obs = Observation(f"rows_{name}")
        write_replace(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def _files(spark, data_dir):
    return read_table(spark, data_dir, "report_files")


def _records(spark, data_dir):
    return report_records(_files(spark, data_dir))


def _written_records(spark, data_dir):
    return report_records(_files(spark, data_dir), WRITTEN_NUMBERS)


def run_scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report file checked to be one JSON object document."""
    return _scan_json_documents(_files(spark, data_dir))


def run_unwrap_results(spark, data_dir):
    """Records under ``results``; documents whose ``results`` is missing or not a list are
    written as failures to the run's folder."""
    files = _files(spark, data_dir)
    docs = parse_documents(files)
    results_status(docs).where(F.col("results_status") == "failed").write.parquet(
        f"{new_work_dir(spark, 'unwrap_results')}/failed")
    return _unwrap_results(files)


def run_patient_table(spark, data_dir):
    """One row per report record with the nine patient fields as text."""
    return patient_table(_written_records(spark, data_dir))


def run_reaction_table(spark, data_dir):
    """One row per reaction entry of each report record."""
    return reaction_table(_written_records(spark, data_dir))


def run_drug_table(spark, data_dir):
    """One row per drug entry of each report record, with packed openfda attributes."""
    return drug_table(_written_records(spark, data_dir))


def run_pack_json(spark, data_dir):
    """Each drug entry's openfda attributes as one JSON object over every key seen."""
    return pack_openfda(drug_entries(_written_records(spark, data_dir)))


def run_report_table(spark, data_dir):
    """Flattened report records without patient fields and without constant columns."""
    return report_table(_records(spark, data_dir))


def run_mixed_type_columns(spark, data_dir):
    """Record fields whose values come in more than one JSON type, with counts."""
    return mixed_type_columns(_records(spark, data_dir))


def run_column_type_report(spark, data_dir):
    """A type verdict for every record field."""
    return column_type_report(_records(spark, data_dir))


def run_constant_columns(spark, data_dir):
    """Record fields holding one value in every record."""
    return constant_columns(_records(spark, data_dir))


def run_report_id_duplicates(spark, data_dir):
    """Report ids carried by more than one record, with record and file counts."""
    return report_id_duplicates(patient_table(_written_records(spark, data_dir)))


def run_preview_records(spark, data_dir):
    """The first five report records in document order."""
    return preview_records(patient_table(_written_records(spark, data_dir)))


def run_missing_percentage(spark, data_dir):
    """Share of missing values per patient column, largest first."""
    return missing_percentage(patient_table(_written_records(spark, data_dir)))


def run_nested_profile(spark, data_dir):
    """Missing shares and type verdicts of every field at report, drug and reaction level."""
    work = new_work_dir(spark, "nested_profile")
    return nested_profile(_records(spark, data_dir), f"{work}/preview")


def run_nested_etl(spark, data_dir):
    """Whole nested job: replace the report, patient, drug and reaction tables; rows per table."""
    return nested_etl(_files(spark, data_dir), new_work_dir(spark, "nested_etl"))


def _structs(spark, data_dir):
    return records_as_structs(_records(spark, data_dir), f"{new_work_dir(spark, 'records')}/json")


def run_flatten_structs(spark, data_dir):
    """Report records flattened into dotted columns, lists kept whole."""
    return flattened_reports(_structs(spark, data_dir))


def run_explode_records(spark, data_dir):
    """One row per drug entry, flattened and prefixed, with parent fields repeated."""
    return explode_records(_structs(spark, data_dir), ["record", "patient", "drug"],
                           meta=["file_name", "record_pos", "record.safetyreportid"],
                           record_prefix="drug.", position="drug_pos")


def run_drop_by_prefix(spark, data_dir):
    """Flattened records without the patient fields."""
    return drop_by_prefix(flattened_reports(_structs(spark, data_dir)), "patient.")


def run_clean_column_names(spark, data_dir):
    """Drug entries with the drug. and record. parts removed from column names."""
    flat = explode_records(_structs(spark, data_dir), ["record", "patient", "drug"],
                           meta=["file_name", "record_pos", "record.safetyreportid"], record_prefix="drug.",
                           position="drug_pos")
    return clean_column_names(drop_by_prefix(flat, "drug.openfda."), delete=["drug.", "record."])


def run_drop_constant_columns(spark, data_dir):
    """Flattened records with single-valued columns removed."""
    return _drop_constant_columns(flattened_reports(_structs(spark, data_dir)), keep=[*KEYS, "safetyreportid"])
