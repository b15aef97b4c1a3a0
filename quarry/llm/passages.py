"""Find passages that repeat across documents, so that one copy of each can stay.

Paragraphs are compared by MinHash: colliding paragraphs are joined, their exact Jaccard
similarity is checked, and similar ones form components. A passage copied into the middle of
other text shares no paragraph with its copies; it is found by equal windows of words, placed
where the text itself decides, so that the copies are cut alike. The outer windows are then
widened word by word, as far as other documents go on alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.minhash import (
    BROADCAST_ROWS,
    band_keys,
    key_lists,
    minima,
    set_key,
    similar_sets,
    tune_bands,
)
from quarry.llm.words import WordHashes, distinct, hash_all_words, mix, runs, split_words
from quarry.session import new_work_dir, read_table

SHINGLE = 5
PERCENT = 80
ROWS = 5
BANDS = tune_bands(PERCENT / 100, ROWS, missed=1e-3)
MIN_PARAGRAPH = 40
# Copies of 51 or more words in a row always share a window: 30 + 22 - 1. Chosen windows start
# at most 22 words apart, so those of one copy overlap and at most 21 words remain at its ends.
WINDOW = 30
SPACING = 22
REST = SPACING - 1


def sign_paragraphs(docs: DataFrame, min_words: int = MIN_PARAGRAPH) -> DataFrame:
    """``doc_id, line, start, end, node, bands`` of every line with ``min_words`` words or more;
    ``start`` and ``end`` count the document's words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, places, nodes, signed = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    lines = [split_words(line) for line in (text.as_py() or b"").split(b"\n")]
                    if max(map(len, lines)) < min_words:
                        continue
                    keys, end = runs(hashes.of(list(chain(*lines))), SHINGLE), 0
                    for line, words in enumerate(lines):
                        start, end = end, end + len(words)
                        if len(words) >= min_words:
                            members = distinct(keys[start : end - SHINGLE + 1])
                            rows.append(row)
                            places.append((line, start, end))
                            nodes.append(set_key(members))
                            signed.append(minima(members, BANDS * ROWS))
                bands = band_keys(np.array(signed, np.uint64).reshape(-1, BANDS * ROWS), BANDS, ROWS)
                lines, starts, ends = np.array(places, dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        *map(pa.array, (lines, starts, ends)),
                        pa.array(nodes, pa.int64()),
                        key_lists(list(bands)),
                    ],
                    names=["doc_id", "line", "start", "end", "node", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sign, f"doc_id {kind}, line long, start long, end long, node long, bands array<long>"
    )


def window_keys(hashes: np.ndarray) -> np.ndarray:
    """Key of every run of ``WINDOW`` words."""
    return runs(runs(hashes, 5), WINDOW // 5, step=5)


def anchored_windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the chosen windows: the least key of any ``SPACING`` in a row."""
    keys = window_keys(hashes)
    if not len(keys):
        return np.array([], np.int64), keys
    around = np.lib.stride_tricks.sliding_window_view(keys, min(SPACING, len(keys)))
    chosen = np.zeros(len(keys), dtype=bool)
    chosen[around.argmin(axis=1) + np.arange(len(around))] = True
    return np.flatnonzero(chosen), keys[chosen]


def word_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, node`` of the chosen windows of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, lengths = hash_all_words([text.as_py() or b"" for text in part.column(1)])
                found = [anchored_windows(own) for own in np.split(words, np.cumsum(lengths)[:-1])]
                rows = np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found])
                starts = np.concatenate([starts for starts, _ in found])
                keys = np.concatenate([keys for _, keys in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *map(pa.array, (starts, starts + WINDOW, keys))],
                    names=["doc_id", "start", "end", "node"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        cut, f"doc_id {kind}, start long, end long, node long"
    )


def open_sides(shared: DataFrame) -> DataFrame:
    """``doc_id, start, node, side, alike``: the shared windows before (side -1) or after (1) which the
    copies may go on alike for some words.

    Where every copy of a window has the same shared window next to it, at the same distance,
    that neighbour covers the words between them, and the side is closed. Copies with one ``alike``
    have the same ``REST`` words on that side: the shared windows that cover these words are the same.
    """
    order = Window.partitionBy("doc_id").orderBy("start", "node")

    def neighbour(towards: Callable[[str], Column]) -> Column:
        gap = F.abs(towards("start").over(order) - F.col("start"))
        return F.when(gap <= WINDOW, F.xxhash64(gap, towards("node").over(order)))

    def is_open(side: str) -> Column:
        return (F.count(side) < F.count("*")) | (F.min(side) < F.max(side))

    placed = shared.select("doc_id", "start", "node", neighbour(F.lag).alias("before"), neighbour(F.lead).alias("after"))
    sides = placed.groupBy("node").agg(is_open("before").alias("before"), is_open("after").alias("after"))

    place, by_start = F.struct("start", "node"), Window.partitionBy("doc_id").orderBy("start")

    def covering(near: Column, far: Column) -> Column:
        distances = [near["start"] - F.col("start"), far["start"] - F.col("start")]
        words = F.xxhash64(*distances, near["node"], far["node"])
        return F.when(F.abs(far["start"] - near["start"]) <= WINDOW, words).otherwise(F.xxhash64("doc_id", "start"))

    reach = REST - 1 + WINDOW
    around = shared.select(
        "doc_id",
        "start",
        "node",
        F.min(place).over(by_start.rangeBetween(1 - REST, 0)).alias("near_before"),
        F.max(place).over(by_start.rangeBetween(-reach, -REST)).alias("far_before"),
        F.max(place).over(by_start.rangeBetween(0, REST - 1)).alias("near_after"),
        F.min(place).over(by_start.rangeBetween(REST, reach)).alias("far_after"),
    )
    both = F.array(*[
        F.when(F.col(name), F.struct(F.lit(side).alias("side"), covering(F.col(f"near_{name}"), F.col(f"far_{name}")).alias("alike")))
        for side, name in ((-1, "before"), (1, "after"))
    ])
    return (
        around.join(small(stored(sides.filter("before or after"))), "node")
        .select("doc_id", "start", "node", F.explode(F.array_compact(both)).alias("open"))
        .select("doc_id", "start", "node", "open.*")
    )


def words_beyond(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``first_id, last_id, node, side, alike, keys`` for the windows of ``wanted(doc_id, windows)``: one
    key for each of up to ``REST`` more words on that side, of all words from the window to there."""
    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, lengths = hash_all_words([text.as_py() or b"" for text in part.column(1)])
                ends, lists = np.cumsum(lengths), part.column(2)
                rows = np.repeat(np.arange(len(lengths)), lists.value_lengths().to_numpy(zero_copy_only=False))
                starts, nodes, sides, alike, last_ids = lists.flatten().flatten()
                places, keys = starts.to_numpy() + (ends - lengths)[rows], nodes.to_numpy().view(np.uint64)
                # Under a repeated id, a window may belong to another text.
                own = np.flatnonzero(places + WINDOW <= ends[rows])
                own = own[window_keys(words)[places[own]] == keys[own]]
                rows, places, side = rows[own], places[own], sides.to_numpy()[own]
                more = np.arange(1, REST + 1)
                beyond = np.where(side[:, None] > 0, places[:, None] + WINDOW - 1 + more, places[:, None] - more)
                inside = ((ends - lengths)[rows, None] <= beyond) & (beyond < ends[rows, None])
                beyond = np.where(inside, beyond, 0)
                chain, key = np.empty(beyond.shape, np.uint64), mix(keys[own] + (side + 2).astype(np.uint64))
                for step in range(REST):
                    chain[:, step] = key = mix(key) + words[beyond[:, step]]
                offsets = np.cumsum([0, *inside.sum(axis=1)], dtype=np.int32)
                taken = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows)),
                        *(column.take(taken) for column in (last_ids, nodes, sides, alike)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(mix(chain[inside]).view(np.int64))),
                    ],
                    names=["first_id", "last_id", "node", "side", "alike", "keys"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(wanted, "doc_id")
        .mapInArrow(widen, f"first_id {kind}, last_id {kind}, node long, side int, alike long, keys array<long>")
    )


def longest_shared(beyond: DataFrame) -> DataFrame:
    """``node, side, alike, more, first_doc_id``: how many ``more`` words of ``words_beyond`` are shared with
    each first document. Rows that begin alike are sorted next to each other; of these, only ids and the
    number of words shared with the row before are held."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = [], np.zeros((1, REST + 1), np.int64)

        def ends() -> pa.RecordBatch:
            *names, first, last, size, common = map(np.concatenate, zip(*held, strict=True))
            longer, has_longer, found = first.copy(), np.zeros(len(first), dtype=bool), []
            for more in range(REST, 0, -1):
                starts = np.flatnonzero(common < more)
                lengths = np.diff(starts, append=len(first))
                least, greatest = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
                owner, shared = np.repeat(least, lengths), np.repeat(least < greatest, lengths) & (size >= more)
                new = np.flatnonzero(shared & ~(has_longer & (longer == owner)))
                found.append((*(name[new] for name in names), np.full(len(new), more, np.int32), owner[new]))
                longer[shared], has_longer = owner[shared], has_longer | shared
            *columns, owners = map(np.concatenate, zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(owners, id_type)], names=["node", "side", "alike", "more", "first_doc_id"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            *names, first, last = (batch.column(at).to_numpy(zero_copy_only=False) for at in range(5))
            id_type, lists = batch.column(3).type, batch.column(5)
            size = lists.value_lengths().to_numpy(zero_copy_only=False)
            # The last column tells rows from the empty one before the first.
            keys, inside = np.zeros((len(size), REST + 1), np.int64), np.arange(REST + 1) < size[:, None]
            keys[inside], keys[:, REST] = lists.flatten().to_numpy(), size
            rows = np.concatenate([before, keys])
            both = inside[:, :REST] & (np.arange(REST) < rows[:-1, REST:])
            common = (both & (rows[1:, :REST] == rows[:-1, :REST])).sum(axis=1)
            before, columns = rows[-1:], (*names, first, last, size, common)
            begins = np.flatnonzero(common == 0)
            if len(begins):
                held.append(tuple(column[: begins[-1]] for column in columns))
                if sum(len(part[0]) for part in held):
                    yield ends()
                held, columns = [], tuple(column[begins[-1] :] for column in columns)
            held.append(columns)
        if held:
            yield ends()

    kind = beyond.schema["first_id"].dataType.simpleString()
    dealt = beyond.withColumn("next", F.get("keys", F.lit(0))).repartition("next").sortWithinPartitions("next", "keys")
    return dealt.select("node", "side", "alike", "first_id", "last_id", "keys").mapInArrow(
        compare, f"node long, side int, alike long, more int, first_doc_id {kind}"
    )


def widest_copies(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The shared places that reach beyond the shared ``windows``, as ``_shared`` gives them.

    Copies that go on alike for ``REST`` words are looked at once, in their first document. Sorted
    by their further words, those that share any number of them lie together. For each first
    document only the longest place is returned, since it holds the shorter ones.
    """
    same = ["node", "side", "alike"]
    sides = stored(open_sides(windows))
    kinds = sides.groupBy(same).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_id"))
    wanted = stored(
        kinds.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", *same, "last_id")).alias("windows"))
    )
    if (wanted.agg(F.sum(F.size("windows"))).first()[0] or 0) <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    reached = longest_shared(words_beyond(docs, wanted).filter("size(keys) > 0"))
    start = F.col("start") - F.when(F.col("side") < 0, F.col("more")).otherwise(0)
    end = F.col("start") + WINDOW + F.when(F.col("side") > 0, F.col("more")).otherwise(0)
    return sides.join(small(stored(reached)), same).select(
        "doc_id", "first_doc_id", start.alias("start"), end.alias("end"), "node"
    )


def stored(df: DataFrame) -> DataFrame:
    """The table written to the shared folder, where it takes much less room than a checkpoint."""
    path = new_work_dir(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small(df: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, to be sent to all tasks when it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _shared(places: DataFrame, key: str) -> DataFrame:
    """The places whose key occurs in several documents, with the least document id."""
    alike = Window.partitionBy(key)
    return (
        places.select("doc_id", "start", "end", key)
        .withColumns({"first_doc_id": F.min("doc_id").over(alike), "_last": F.max("doc_id").over(alike)})
        .filter("first_doc_id < _last")
        .select("doc_id", "first_doc_id", "start", "end", key)
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, first_doc_id, removed`` for every passage of ``docs(doc_id, text)``
    that other documents hold too.

    ``start`` and ``end`` count words from 0, end exclusive. ``first_doc_id`` is the least id
    of a document with the passage; there it stays, elsewhere it is to be removed. Paragraphs
    of 40 words or more count from a Jaccard similarity of 0.8 over runs of five words; inside
    other text, copies of 51 or more words in a row are always found, from their first word to
    their last. Where a later document goes on like a copy for longer than the first one does,
    the rest counts as a passage of its own. Repetition inside one document, null texts and null ids are left alone.
    """
    docs = docs.filter("doc_id is not null")
    paragraphs = stored(sign_paragraphs(docs))
    sets = paragraphs.groupBy("node").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.first("bands").alias("bands")
    )
    sets = stored(sets.select("node", "bands", F.col("first.doc_id").alias("first_id"), "first.line"))

    def texts(wanted: DataFrame) -> DataFrame:
        joined = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("first_id"))
        return joined.withColumn("text", F.get(F.split("text", "\n", -1), F.col("line").cast("int")))

    components = similar_sets(sets, texts, SHINGLE, PERCENT)
    clustered = paragraphs.drop("bands").join(components, "node", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    windows = stored(_shared(word_windows(docs), "node"))
    places = _shared(clustered, "component").union(windows).union(widest_copies(docs, windows))

    # Overlapping and touching places with one origin are one passage.
    before = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (
        places.withColumn("_new", starts_new)
        .withColumn("_passage", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "first_doc_id", "_passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed"))
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that several documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
