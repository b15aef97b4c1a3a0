"""Drop poor documents by thresholds that follow each language's and source's own texts.

Cheap counts describe every document. Their quantiles are kept as mergeable sketches per
language and source; the threshold of a measure lies well beyond the group's usual texts. It
follows from the lower half of the group alone, so that poor texts do not raise it as long as
they are fewer than half. Groups with few documents use the merged sketches of
their language, or of the whole collection.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quarry.llm.rows import whole_row
from quarry.session import checkpoint, read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP = 200
SPREADS = 4.0
BROADCAST_GROUPS = 100_000

# Measures judged by adaptive thresholds, with the least distance kept from the usual texts.
MEASURES = {"symbol_share": 0.05, "repeated_lines": 0.4, "repeated_words": 0.3}

SYMBOLS = b"#*$%&|<>"
COUNTS = pa.struct(
    [
        (name, pa.int64())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    ]
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside, covered = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            inside += start + 3 - max(start, covered)
            covered = start + 3
    return inside


def count_text(text: str) -> dict[str, int]:
    data = text.encode()
    words = data.split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - spaces,
        "n_symbols": sum(data.count(symbol) for symbol in SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(lines),
    }


@F.arrow_udf(from_arrow_type(COUNTS))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of each text; all zero for a null or empty text."""
    return pa.array([count_text(text.as_py() or "") for text in texts], COUNTS)


def _measures(counts: str) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def fails_fixed_rules(counts: str) -> Column:
    """Too short, or mostly repetition."""
    n_words, n_repeat = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)


def adaptive_thresholds(counted: DataFrame, counts: str, min_group: int = MIN_GROUP) -> DataFrame:
    """``_lang, _source, limits`` for every language and source of ``counted``.

    Documents that fail the fixed rules do not shape the thresholds. A group with fewer than
    ``min_group`` others takes its language's thresholds, a small language those of all.
    """
    usable = ~fails_fixed_rules(counts)
    by_source = checkpoint(
        counted.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
            F.count(F.when(usable, 1)).alias("n"),
            *[
                F.kll_sketch_agg_double(F.when(usable, measure)).alias(name)
                for name, measure in _measures(counts).items()
            ],
        )
    )

    def merged(*keys: str) -> DataFrame:
        return by_source.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
        )

    def limits(groups: DataFrame, name: str, least: int) -> DataFrame:
        def limit(measure: str, margin: float) -> Column:
            low, middle = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.5))
            high = 2 * middle - low  # where the upper quartile lies if both halves spread alike
            return high + F.greatest(SPREADS * (high - low), F.lit(margin))

        every = F.struct(*[limit(m, margin).alias(m) for m, margin in MEASURES.items()])
        keys = [c for c in ("_lang", "_source") if c in groups.columns]
        return groups.select(*keys, F.when(F.col("n") >= least, every).alias(name))

    by_lang = limits(merged("_lang"), "of_lang", min_group).withColumnRenamed("_lang", "_of")
    whole = limits(merged(), "of_all", 1).first()["of_all"]
    of_all = F.struct(*[F.lit(whole[m] if whole else None).cast("double").alias(m) for m in MEASURES])
    return (
        limits(by_source, "of_source", min_group)
        .join(by_lang, F.col("_lang").eqNullSafe(F.col("_of")), "left")
        .select("_lang", "_source", F.coalesce("of_source", "of_lang", of_all).alias("_limits"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add the struct ``counts`` and the booleans ``base_failed`` and ``kept`` to documents
    with ``text``, ``lang`` and ``source``.

    Null languages and sources are groups of their own. Null and empty texts have no words
    and fail. Equal rows are judged alike. Existing columns of these names are replaced.
    """
    docs = docs.drop("counts", "base_failed", "kept")
    counted = docs.withColumn("counts", text_counts.asNondeterministic()("text"))
    limits = checkpoint(adaptive_thresholds(counted, "counts"))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    joined = counted.join(
        limits,
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    beyond = [
        F.coalesce(measure > F.col(f"_limits.{name}"), F.lit(False))
        for name, measure in _measures("counts").items()
    ]
    return joined.withColumn("base_failed", fails_fixed_rules("counts")).withColumn(
        "kept", ~(F.col("base_failed") | beyond[0] | beyond[1] | beyond[2])
    ).drop("_lang", "_source", "_limits")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge_quality(docs.select(whole_row(docs), "text", "lang", "source"))
    return judged.filter("kept").select("doc.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document."""
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"counts.{name}" for name in names], "base_failed", "kept")


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
