"""Column expressions for strict parsing of text fields.

All of them are built from JVM-side Spark functions, so they stay inside whole-stage code
generation. Each parser returns NULL when its input does not convert, so callers can turn
a NULL next to a non-NULL input into a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field followed by the comma that ends it: either a double-quoted field with
# doubled quotes inside, or any run of non-comma characters. The line gets a trailing
# comma appended, so every match consumes at least one character and fields stay aligned.
# The possessive quantifiers keep the matcher from recursing, so fields may be of any length.
CSV_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*),'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line) -> Column:
    """Split a CSV line into its fields (comma separator, double-quote quoting).

    A quoted field loses its enclosing quotes and has each doubled quote turned into one.
    Empty fields are kept as empty strings; an empty line gives one empty field.
    """
    raw = F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field(fields: Column, index: int) -> Column:
    """0-based field access that gives NULL past the end of the array."""
    return F.get(fields, index)


def strict_integer(text, type_name: str = "bigint", spaces: bool = True, sign: bool = True) -> Column:
    """Parse an integer written as decimal digits, optionally signed and space-padded.

    Out-of-range values give NULL, as does anything else (fractions, letters, exponents).
    """
    t = _col(text)
    sp = r"\s*" if spaces else ""
    sg = "[+-]?" if sign else ""
    ok = t.rlike(f"^{sp}{sg}[0-9]+{sp}$")
    return F.when(ok, F.trim(t, F.lit(" \t\n\r\f\u000b")).try_cast(type_name))


def strict_decimal(text, precision: int, scale: int, spaces: bool = True, sign: bool = True) -> Column:
    """Parse plain decimal notation (digits, optionally a point and at least one digit).

    The value is rounded half away from zero to ``scale`` places; a value whose integer
    part does not fit ``precision - scale`` digits gives NULL.
    """
    t = _col(text)
    sp = r"\s*" if spaces else ""
    sg = "[+-]?" if sign else ""
    ok = t.rlike(f"^{sp}{sg}[0-9]+(\\.[0-9]+)?{sp}$")
    return F.when(ok, F.trim(t, F.lit(" \t\n\r\f\u000b")).try_cast(f"decimal({precision},{scale})"))


def iso_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` naming a real calendar date; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def iso_timestamp_ntz(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits.

    The result is a timestamp without time zone; impossible dates and times give NULL.
    """
    t = _col(text)
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def yyyymmdd(date_col) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def unicode_strip(text) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
