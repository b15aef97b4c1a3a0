"""Find and mask personal data with SQL functions only.

Patterns propose spans, checks confirm them (value ranges, digit counts, the Luhn and mod-97
checksums), and words shortly before a span raise its score. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import whole_row
from quarry.session import read_table


@dataclass(frozen=True)
class Kind:
    """``pattern`` never retries inside a run of its own characters, so matching takes time
    in proportion to the text. ``needs`` is a character without which nothing can match."""

    name: str
    pattern: str
    context: str
    needs: str | None = None
    replacement: str = ""


EMAIL_NAME = r"[A-Za-z0-9._%+-]"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{EMAIL_NAME})){EMAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?i)\b(e-?mail|mail|contact|write|kontakt|correo|courriel)\b",
        needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"(?i)\b(ip|host|server|address|login)\b", needs="."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+", r"(?i)\b(card|visa|mastercard|credit|karte|tarjeta|carte)\b"),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"(?i)\b(phone|call|tel|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
        needs="+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        r"(?i)\b(iban|account|konto|cuenta|compte|bank)\b",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
# Arrays are folded and texts are cut in runs of this many findings: a fold copies its result at
# each step, so over the whole array it would take time with the square of the findings.
RUN = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_runs(values: Column) -> Column:
    """The array cut into arrays of ``RUN`` elements, the last one possibly shorter."""
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(RUN)))
    return F.coalesce(F.transform(starts, lambda at: F.slice(values, at, RUN)), F.array())


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of integers, ``join`` over all up to it; ``join`` must be associative."""

    def over(items: Column) -> Column:
        def step(done: Column, item: Column) -> Column:
            before = F.get(done, F.size(done) - 1)
            return F.concat(done, F.array(F.coalesce(join(before, item), item)))

        return F.aggregate(items, F.array().cast("array<int>"), step)

    def joined(runs: Column) -> Column:
        return let(
            over(F.transform(runs, lambda run: F.element_at(run, -1))),
            lambda ends: F.flatten(F.transform(runs, lambda run, i: let(
                F.get(ends, i - 1), lambda before: F.transform(run, lambda v: F.coalesce(join(before, v), v))
            ))),
        )

    return let(let(values, lambda known: F.transform(in_runs(known), over)), joined)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        values, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 when divided by 97: its first four
    characters go to the end and letters count as 10 to 35."""
    turned = F.concat(F.substring(account, 5, 1000), F.substring(account, 1, 4))
    return (
        F.aggregate(
            F.split(turned, ""),
            F.lit(0),
            lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(
                rest * 100 + F.ascii(c) - 55
            )
            % 97,
        )
        == 1
    )


def confirmed(kind: str, value: Column) -> Column:
    """The check that turns a proposed span into a finding."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{small}(?:\.{small}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        plain = F.replace(value, F.lit(" "), F.lit(""))
        return F.when(F.length(plain).between(15, 34), mod_97(plain)).otherwise(False)
    return F.lit(True)


def _located(text: Column, kind: Kind, order: int, found: Column) -> Column:
    """Positions of ``found``: the texts between the matches tell how far apart they lie."""
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.struct(
        F.char_length(gap).alias("length"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail")
    ))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        gap["length"].alias("gap"), gap["tail"].alias("tail"), value.alias("value"), F.char_length(value).alias("length")
    ))

    def span(pair: Column, end: Column) -> Column:
        return F.struct(
            (end - pair["length"]).alias("start"), F.lit(order).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), pair["value"].alias("value"),
            F.when(pair["tail"].rlike(kind.context), 0.9).otherwise(0.6).alias("score"),
        )

    def spans(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda pair: pair["gap"] + pair["length"]), lambda a, b: a + b)
        return F.zip_with(pairs, ends, span)

    return F.filter(let(pairs, spans), lambda span: confirmed(kind.name, span["value"]))


def find_personal_data(docs: DataFrame, column: str = "findings") -> DataFrame:
    """Add the array ``column`` of (start, rank, end, kind, value, score), by start, then kind.

    Start and end count code points, end exclusive. The score is 0.6, or 0.9 if a word that
    announces the kind stands in the 40 characters before the span. Matches of one kind never
    overlap; matches of different kinds may. A null or empty text has no findings. An existing
    column of that name is replaced; all others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    proposed = {}
    for kind in KINDS:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        proposed[f"_{kind.name}"] = F.when(F.contains(text, F.lit(kind.needs)), matches) if kind.needs else matches
    located = [
        F.when(F.size(f"_{kind.name}") > 0, _located(text, kind, order, F.col(f"_{kind.name}")))
        for order, kind in enumerate(KINDS)
    ]
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>")
    return (
        docs.withColumns(proposed)
        .withColumn(column, F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in located])))
        .drop(*proposed)
    )


def mask(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by its kind in angle brackets; of findings that
    overlap, the one that starts first hides the others, whose remainders are removed too."""

    def pieces(ends: Column) -> Column:
        marked = F.transform(findings, lambda span, i: F.struct(
            F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("after"), span["start"].alias("start"), span["kind"].alias("kind")
        ))
        masked = F.transform(let(marked, in_runs), lambda run: let(
            F.struct(run[0]["after"].alias("at"), F.element_at(run, -1)["start"].alias("end")), lambda part: let(
                # The stretch of text that this run of findings covers, cut out once.
                F.substring(text, part["at"] + 1, F.greatest(part["end"] - part["at"], F.lit(0))),
                lambda near: F.array_join(F.transform(run, lambda m: F.concat(
                    F.substring(near, m["after"] - part["at"] + 1, F.greatest(m["start"] - m["after"], F.lit(0))),
                    F.when(m["start"] >= m["after"], F.concat(F.lit("<"), F.upper(m["kind"]), F.lit(">"))).otherwise(""),
                )), ""),
            ),
        ))
        rest = F.substring(text, F.element_at(ends, -1) + 1, F.char_length(text))
        return F.concat(F.array_join(masked, ""), rest)

    ends = running(F.transform(findings, lambda span: span["end"]), F.greatest)
    return F.when(F.size(findings) > 0, let(ends, pieces)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with personal data masked in ``text``; ``n_chars``, if present, follows it."""
    found = find_personal_data(docs.select(whole_row(docs), "text"))
    changed = F.size("findings") > 0
    masked = found.withColumn("text", mask(F.col("text"), F.col("findings")))
    own = {name: F.col(f"doc.`{name}`") for name in docs.columns}
    own["text"] = F.col("text")
    if "n_chars" in own:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        own["n_chars"] = F.when(changed, length).otherwise(own["n_chars"])
    return masked.select(*[column.alias(name) for name, column in own.items()])


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the findings in each document."""
    found = find_personal_data(docs.select("doc_id", "text"), "findings").select("doc_id", "findings")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card, phone and account numbers in every document."""
    return personal_data_report(read_table(spark, data_dir, "documents"))
