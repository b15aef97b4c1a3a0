"""Find test-set passages in training documents with a multi-pattern word search.

Every run of ten consecutive words of a test item is a pattern. The search moves along a
document by several words at a time: a shift table tells, for the last few words under the
window, how far the next possible pattern end is. Where the shift is zero, the patterns with
that ending are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quarry.llm.rows import whole_row
from quarry.session import checkpoint, read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 2_000_000

# Words are runs of ASCII letters and digits (A-Z lower-cased) and of all non-ASCII characters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words without punctuation; none for a null text."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternTable:
    """Shift table and suffix buckets for patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(3, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[str]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.length))
        owners = self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern, [])
        if not owners or owners[-1] != item:
            owners.append(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """First word of every occurrence, with the items that hold the pattern."""
        length, block, shifts = self.length, self.block, self.shifts
        furthest = length - block + 1
        end, last = length, len(words)
        while end <= last:
            suffix = tuple(words[end - block : end])
            shift = shifts.get(suffix, furthest)
            if shift:
                end += shift
                continue
            here = words[end - length : end]
            for pattern, owners in self.buckets[suffix].items():
                if pattern[0] == here[0] and list(pattern) == here:
                    yield end - length, owners
            end += 1


def pattern_blocks(
    benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> Iterator[list[PatternTable]]:
    """Search tables over the test items, each list holding about ``block_words`` words.

    An item with fewer words than a window is one pattern; an item without words is none.
    """
    tables: dict[int, PatternTable] = {}
    held = blocks = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = plain_words(text)
        length = min(window, len(words))
        if not words or item is None:
            continue
        table = tables.setdefault(length, PatternTable(length))
        for first in range(len(words) - length + 1):
            table.add(tuple(words[first : first + length]), item)
        held += len(words)
        if held >= block_words:
            yield list(tables.values())
            tables, held, blocks = {}, 0, blocks + 1
    if held or not blocks:
        yield list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def find_test_passages(
    docs: DataFrame, benchmark: DataFrame, column: str = "leaks", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``column``: the number of words, the word spans inside occurrences, the item ids.

    Spans are numbered from 0, both ends included, merged and in order; item ids are distinct
    and sorted. Test items are read in blocks of about ``block_words`` words. A benchmark of one
    block is searched as part of the caller's query. For each further block the result so far is
    written to a checkpoint first, so that a worker never holds two blocks, whatever their number;
    larger blocks take more memory and fewer passes. Null texts have no words. Items with a null id
    are ignored. Other columns are kept.
    """
    context = docs.sparkSession.sparkContext
    found, names = docs, []
    for tables in pattern_blocks(benchmark, block_words=block_words):
        if names:
            found = checkpoint(found)
        names.append(f"_leaks_{len(names)}")
        search = _search(context.broadcast(tables))
        found = found.withColumn(names[-1], search(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))
    result = F.col(names[0]) if len(names) == 1 else _join_blocks()(*names)
    return found.withColumn(column, result).drop(*names)


def _search(tables) -> Column:
    @F.arrow_udf(from_arrow_type(RESULT))
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = plain_words(text.as_py())
            spans, items = [], set()
            for table in tables.value:
                for first, owners in table.search(words):
                    spans.append((first, first + table.length - 1))
                    items.update(owners)
            out.append(_result(len(words), spans, items))
        return pa.array(out, RESULT)

    return search.asNondeterministic()  # so that a later filter does not repeat the search


def _join_blocks() -> Column:
    @F.arrow_udf(from_arrow_type(RESULT))
    def join(*blocks: pa.Array) -> pa.Array:
        out = []
        for row in zip(*(b.to_pylist() for b in blocks), strict=True):
            spans = [(s["first"], s["last"]) for part in row for s in part["hits"]]
            out.append(_result(row[0]["n_words"], spans, {i for part in row for i in part["items"]}))
        return pa.array(out, RESULT)

    return join


def _result(n_words: int, spans: list[tuple[int, int]], items: set[str]) -> dict:
    hits = [{"first": first, "last": last} for first, last in merged(spans)]
    return {"n_words": n_words, "hits": hits, "items": sorted(items)}


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words inside test passages and a digest of the items found, per document."""
    leaks = find_test_passages(docs.select("doc_id", "text"), benchmark, "leaks")
    n_hit = F.aggregate("leaks.hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return leaks.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.size("leaks.hits") > 0).alias("contaminated"),
    )


def run_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set passages in every document."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark", parse_heavy=False),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test passage, with their own columns."""
    found = find_test_passages(docs.select(whole_row(docs), "text"), benchmark, "leaks")
    return found.filter(F.size("leaks.hits") == 0).select("doc.*")
