"""Near-duplicate documents by one-permutation MinHash with densification.

Documents with equal sets of word runs are one node. Nodes that share a band of their
signatures form candidate groups through star-shaped edges; inside the groups, links are
confirmed on the full sets, and documents joined by chains of links form one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.minhash import (
    BROADCAST_ROWS,
    band_keys,
    key_lists,
    set_key,
    signature,
    similar_sets,
    tune_bands,
)
from quarry.llm.rows import whole_row
from quarry.llm.words import WordHashes, shingles, split_words
from quarry.session import checkpoint, read_table

PERCENT = 80
ROWS = 6
BANDS = tune_bands(PERCENT / 100, ROWS, missed=3e-6)


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, node, bands`` per document; a text without words has no node."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, nodes, bands = [], [], []
            for text in batch.column(1):
                members = shingles(hashes.of(split_words(text.as_py() or b"")), size)
                counts.append(len(members))
                nodes.append(set_key(members) if len(members) else None)
                bands.append(band_keys(signature(members), BANDS, ROWS) if len(members) else np.array([], np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), key_lists(bands)],
                names=["doc_id", "n_shingles", "node", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, node long, bands array<long>"
    )


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    A document's set holds its distinct runs of ``size`` lower-cased words, or the whole text
    if it has fewer. Documents are linked from a Jaccard similarity of 0.8. The component id
    is the smallest document id reachable over links; the document with that id is kept.
    Null texts and texts without words are linked with nothing and kept. Rows with one id
    are judged by their own texts. A pair at exactly 0.8 is missed with probability 3e-6.
    """
    signed = checkpoint(sign_documents(docs, size))
    sets = signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    sets = checkpoint(sets)

    def texts(wanted: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))

    components = similar_sets(sets, texts, size, PERCENT)
    placed = sets.select("node", "first_id").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = placed.join(least, "component").select("node", "component_id")
    return signed.drop("bands").join(of_node, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """One document of every component, with its own columns: the first in table order.

    Rows count one by one, so rows with one id, or equal rows, are duplicates of each other
    like any others. ``docs`` must give its rows in the same order when read twice, as files
    and checkpoints do.
    """
    numbered = docs.select(whole_row(docs), F.monotonically_increasing_id().alias("row"))
    judged = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), size)
    extra = checkpoint(judged.filter(~F.col("kept")).select(F.col("doc_id").alias("row")))
    extra = F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra
    return numbered.join(extra, "row", "left_anti").select("doc.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and verdict of every document, over runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)
