"""CSV readers over tables of raw lines.

Raw feeds arrive as rows of ``(file, line_no, line)``. These readers tokenise the lines with
a JVM regular expression, so a line never leaves the executor's code-generated pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import csv_fields, field
from quarry.session import checkpoint


def scan_csv_positional(
    lines: DataFrame,
    names: Sequence[str],
    file_col: str = "feed_file",
    line_no_col: str = "line_no",
    line_col: str = "line",
    keep_line: bool = False,
) -> DataFrame:
    """Headerless CSV lines to string columns named by position.

    Empty lines are skipped; every other line (spaces only included) gives one row. Field k
    goes to ``names[k]``; missing fields are NULL, extra fields are ignored, an empty field
    is the empty string, and nothing is trimmed. ``keep_line`` adds the line itself.
    """
    own = [file_col, line_no_col, *([line_col] if keep_line else [])]
    parsed = lines.where(F.col(line_col) != "").select(*own, csv_fields(line_col).alias("_fields"))
    return parsed.select(
        *own,
        *[field(F.col("_fields"), i).alias(n) for i, n in enumerate(names)],
    )


def headered_rows(files: DataFrame, path_prefix: str | None = None) -> DataFrame:
    """Pair every data line of headered CSV files with its file's header.

    Input rows are ``(path, line_no, line)`` with line 1 of each file holding the header.
    Output rows are ``(path, line_no, header array<string>, fields array<string>)``, with
    empty fields as NULL and lines whose fields are all empty dropped.

    The header side holds one row per file, so adaptive execution broadcasts it when the
    number of files is small and falls back to a shuffle join otherwise.
    """
    src = files
    if path_prefix is not None:
        src = src.where(F.col("path").startswith(path_prefix))
    headers = src.where(F.col("line_no") == 1).select(
        F.col("path").alias("_hpath"),
        F.transform(csv_fields("line"), lambda h: F.trim(h)).alias("header"),
    )
    data = src.where(F.col("line_no") > 1).select(
        "path",
        "line_no",
        F.transform(csv_fields("line"), lambda f: F.nullif(f, F.lit(""))).alias("fields"),
    )
    # Lines whose fields are all empty explode to nothing. A filter on the parsed fields
    # would be pushed below the parsing and parse every line twice, on the scan's side.
    keep = F.when(F.exists("fields", lambda f: f.isNotNull()), F.array(F.col("fields")))
    data = data.select("path", "line_no", F.explode(keep).alias("fields"))
    return data.join(headers, data.path == headers._hpath, "inner").select(
        "path", "line_no", "header", "fields"
    )


def typed_columns(
    header_col: str,
    fields_col: str,
    columns: Sequence[str],
    types: Mapping[str, T.DataType],
) -> list:
    """Columns looked up by name in each row's header and converted to their types.

    Integers and dates that do not convert become NULL; strings are kept as written.
    """
    out = []
    for name in columns:
        pos = F.array_position(F.col(header_col), F.lit(name))
        raw = F.when(pos > 0, F.get(F.col(fields_col), (pos - 1).cast("int")))
        dtype = types[name]
        if isinstance(dtype, T.StringType):
            value = raw
        elif isinstance(dtype, T.DateType):
            value = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), raw.try_cast("date"))
        else:
            value = raw.try_cast(dtype.simpleString())
        out.append(value.alias(name))
    return out


def headered_lines(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``df`` as lines of headered CSV files, in the form that ``headered_rows`` reads:
    ``path, line_no, line``, one file per partition, named ``<table>/<table>-<number>.csv``.

    Fields with a comma or quote are quoted, with quotes doubled; nulls are empty. An empty table
    gives one file with a header alone. Line breaks inside a field are not supported.
    """
    def written(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",]'), quoted).otherwise(text)

    names = df.sparkSession.range(1).select(*[F.lit(name).alias(name) for name in df.columns])
    header = names.select(F.concat_ws(",", *map(written, map(F.col, df.columns)))).first()[0]
    rows = checkpoint(df.select(F.concat_ws(",", *[written(F.col(name)) for name in df.columns]).alias("line")))
    numbered = rows.select(
        F.spark_partition_id().alias("file"),
        (F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 2).cast("int").alias("line_no"),
        "line",
    )
    first = df.sparkSession.range(1).select(F.lit(0).alias("file")).union(numbered.select("file")).distinct()
    headers = first.select("file", F.lit(1).alias("line_no"), F.lit(header).alias("line"))
    path = F.concat(F.lit(f"{table}/{table}-"), F.lpad(F.col("file").cast("string"), 5, "0"), F.lit(".csv"))
    return headers.union(numbered).select(path.alias("path"), "line_no", "line")
