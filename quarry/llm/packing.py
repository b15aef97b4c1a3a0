"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into whole-sequence pieces; only the first piece
may be shorter. The short pieces are packed best-fit first, and a local search then moves
and swaps pieces between underfull sequences, always raising the sum of squared fills, until
sequences run empty. Pieces are packed in blocks of bounded size, so no task sees all of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint, read_table

CAPACITY = 1024
END_TOKEN = 2
BLOCK_PIECES = 16_384

# Split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary given as the text of its JSON file.

    tiktoken encodes several times faster than tokenizers with the same ids; texts that
    its pattern matcher gives up on (millions of spaces) go to tokenizers itself.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self.fast = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self.plain = Tokenizer.from_str(vocabulary)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.plain.encode(text, add_special_tokens=False).ids


def tokenize_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
    id_column: str = "doc_id",
) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the last piece
    ending with ``end_token``. ``start`` counts the document's ids before the piece. A null
    or empty text is one piece holding the end token alone. Other columns are not read.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, numbers, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*bpe.encode(text or ""), end_token], dtype="<u4")
                    cut = (len(tokens) - 1) % capacity + 1
                    edges = [0, *range(cut, len(tokens) + 1, capacity)]
                    for number, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(end - start)
                        ids.append(tokens[start:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=[id_column, "piece", "start", "length", "token_ids"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col("text").cast("string")).mapInArrow(
        pieces,
        f"`{id_column}` {kind}, piece int, start long, length long, token_ids binary",
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest open bin that still has room for it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    bins: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(piece)
        if room > length:
            by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins


def _best_exchange(source: list[int], target: list[int], room: int, lengths: np.ndarray):
    """The exchange that fills ``target`` best: one or two pieces of ``source`` for none or
    one of ``target``. Returns the tokens gained and the pieces that change places."""
    give = [(int(lengths[a]), (a,)) for a in source]
    give += [
        (int(lengths[a] + lengths[b]), (a, b))
        for i, a in enumerate(source)
        for b in source[i + 1 :]
    ]
    take = [(0, ()), *((int(lengths[b]), (b,)) for b in target)]
    sent = np.array([g[0] for g in give])[:, None]
    back = np.array([t[0] for t in take])[None, :]
    gain = sent - back
    gain[gain > room] = 0
    if len(source) > 1:
        pairs = np.array([len(g[1]) == 2 for g in give])
        gain[pairs, 0] = 0  # two pieces go against one; a plain move takes one piece
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    return int(gain[i, j]), give[i][1], take[j][1]


def empty_underfull(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchange pieces between underfull bins until no more bins can be emptied.

    The emptiest bin gives its pieces away: every exchange moves tokens from it into a
    fuller bin, which raises the sum of squared fills, so the search ends. It also ends as
    soon as the free room left is less than one bin, when fewer bins cannot hold the pieces.
    """
    fills = np.array([int(lengths[b].sum()) for b in map(np.array, bins)], dtype=np.int64)
    underfull = set(np.flatnonzero(fills < capacity).tolist())
    while len(underfull) > 1 and sum(capacity - int(fills[b]) for b in underfull) >= capacity:
        source = min(underfull, key=lambda b: (fills[b], b))
        underfull.remove(source)
        moved = True
        while moved and bins[source]:
            moved = False
            for target in sorted(underfull, key=lambda b: (-fills[b], b)):
                gained, give, take = _best_exchange(
                    bins[source], bins[target], capacity - int(fills[target]), lengths
                )
                if gained <= 0 or fills[target] + gained <= fills[source]:
                    continue
                bins[source] = [p for p in bins[source] if p not in give] + list(take)
                bins[target] = [p for p in bins[target] if p not in take] + list(give)
                fills[source] -= gained
                fills[target] += gained
                moved = True
                if fills[target] == capacity:
                    underfull.remove(target)
                if not bins[source]:
                    break
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie gaplessly from offset 0 and never exceed ``capacity``.
    Sequence ids are unique, not consecutive. The other columns are kept; an empty table
    gives an empty table. Equal rows are separate pieces.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    short = F.col("length") < capacity
    blocks = max(1, -(-pieces.filter(short).count() // block_pieces))
    place = F.monotonically_increasing_id()
    numbered = pieces.withColumn("_place", place)
    row_in_part = F.col("_place").bitwiseAND((1 << 33) - 1)
    part = F.shiftrightunsigned("_place", 33)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        lengths = block["length"].to_numpy()
        bins = empty_underfull(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        for members in bins:
            at = np.array(members)
            sequence[at] = block["_place"].iloc[members[0]]
            offset[at] = np.cumsum(lengths[at]) - lengths[at]
        return pd.DataFrame({"_place": block["_place"], "sequence_id": sequence, "offset": offset})

    packed = (
        numbered.filter(short)
        .select("_place", "length", (F.pmod(row_in_part + part, F.lit(blocks))).alias("_block"))
        .repartition(blocks, "_block")  # a given number is not merged into fewer tasks
        .groupBy("_block")
        .applyInPandas(pack, "_place long, sequence_id long, offset long")
    )
    whole = numbered.filter(~short).withColumn("offset", F.lit(0).cast("long"))
    whole = whole.withColumnRenamed("_place", "sequence_id")
    return numbered.filter(short).join(packed, "_place").drop("_place").unionByName(whole)


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenise and pack documents; each piece carries the CRC-32 of its ids, not the ids."""
    pieces = tokenize_pieces(docs, vocabulary_path)
    checked = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checked).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
