"""Encode and decode texts with the pieces of a SentencePiece byte-pair model.

The library merges the best-scored neighbours of a text until no piece fits. The same result is
found here from left to right: an automaton lists the pieces that start at each character, the
longest is tried first, and it stands if merging it again together with the piece before gives
just these two. Where nothing stands, the last piece gives way to a shorter one, and the position
is marked, so that no other way leads there again.

Texts are cut where no piece of the vocabulary can lie across, such as before a space, and the
parts met often are remembered with their ids.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from quarry.session import read_table

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
NEVER = float("inf")
# Parts of a text that a task remembers, and their greatest length.
REMEMBERED, SHORT = 1 << 18, 64


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model: ids and ranks (least first) of the ordinary ones, the ids of these that start with
    a space, ids of the 256 bytes, and the bytes that each id stands for, by id."""

    ids: dict[str, int]
    ranks: dict[str, float]
    spaced: set[int]
    byte_ids: list[int]
    written: list[bytes]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file. Only byte-pair models with bytes for unknown characters and texts
    taken as they are can be used; others are refused."""
    with open(path, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    rules, piece = model.normalizer_spec, model_format.ModelProto.SentencePiece
    own_rules = rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.denormalizer_spec.precompiled_charsmap
    kinds = {entry.type for entry in model.pieces}
    if (
        model.trainer_spec.model_type != model_format.TrainerSpec.BPE
        or not (model.trainer_spec.byte_fallback and rules.add_dummy_prefix and rules.escape_whitespaces)
        or own_rules
        or kinds & {piece.USER_DEFINED, piece.UNUSED}
    ):
        raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")
    ordinary = {entry.piece: at for at, entry in enumerate(model.pieces) if entry.type == piece.NORMAL}
    named = {entry.piece: at for at, entry in enumerate(model.pieces) if entry.type == piece.BYTE}
    written = {piece.CONTROL: b"", piece.UNKNOWN: UNKNOWN_TEXT.encode()}
    return Vocabulary(
        ids=ordinary,
        ranks={text: -model.pieces[at].score for text, at in ordinary.items()},
        spaced={at for text, at in ordinary.items() if text.startswith(SPACE)},
        byte_ids=[named[f"<0x{byte:02X}>"] for byte in range(256)],
        written=[
            bytes([int(entry.piece[3:5], 16)])
            if entry.type == piece.BYTE
            else written.get(entry.type, entry.piece.replace(SPACE, " ").encode())
            for entry in model.pieces
        ],
    )


def part_pattern(pieces: list[str]) -> re.Pattern[str]:
    """Matches the parts of a text between which no piece can lie: spaces with the characters after
    them, as long as these occur in pieces together, directly or through others."""
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return re.compile(r"(?s).+")
    together: list[set[str]] = []
    for letters in {frozenset(piece.lstrip(SPACE)) for piece in pieces} - {frozenset()}:
        met = [group for group in together if not group.isdisjoint(letters)]
        together = [group for group in together if group.isdisjoint(letters)] + [set(letters).union(*met)]
    together.sort(key=len, reverse=True)  # the letters that most parts consist of are tried first
    runs = "|".join("[" + "".join(map(re.escape, sorted(group))) + "]+" for group in together)
    return re.compile(rf"(?s){SPACE}*(?:{runs})|{SPACE}+|." if runs else "(?s).")


class Remembered(dict):
    """Results of a function, kept for keys up to a length, and forgotten when there are many."""

    def __init__(self, find: Callable, longest: int = SHORT):
        super().__init__()
        self.find, self.longest = find, longest

    def __missing__(self, key):
        value = self.find(key)
        if len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Finds the ids of texts, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = Remembered(self.find)
        self.halves = Remembered(self.last_merge)
        self.pairs = Remembered(self.stand)
        # The next shorter piece that a piece starts with; none for a single character.
        self.shorter = Remembered(self.next_shorter)
        self.matches = ahocorasick.Automaton()
        longer = [text for text in vocabulary.ids if len(text) > 1]
        for text in longer:
            self.matches.add_word(text, len(text))
        self.matches.make_automaton()
        self.most = max(map(len, longer), default=1)
        self.parts = part_pattern(longer)

    def forget(self) -> None:
        """Free what is remembered. It refers back to the encoder, so it would outlive it for long, beside
        that of the next encoder in the same process."""
        for remembered in (self.known, self.halves, self.pairs, self.shorter):
            remembered.clear()

    def last_merge(self, piece: str) -> list[str]:
        """The two parts that make a piece last when its best-ranked neighbours are merged, the
        leftmost of equals first; none if they never come to that."""
        parts, rank = list(piece), self.vocabulary.ranks.get
        ranks = [rank(left + right, NEVER) for left, right in zip(parts, parts[1:])]
        while len(parts) > 2:
            at = ranks.index(min(ranks))
            if ranks[at] == NEVER:
                return []
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return parts

    def stand(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbours come out again when their text is merged anew.

        Their merges are undone from the last to the first. At every moment, the parts that meet at
        the border must not have made a piece of better rank than the merge that came next.
        """
        (left, right), halves, rank, limit = pair, self.halves, self.vocabulary.ranks.get, NEVER
        if not halves[right]:
            return False
        while left:
            if rank(left + right, NEVER) < limit:
                return False
            made_left = rank(left) if len(left) > 1 else -1
            made_right = rank(right) if len(right) > 1 else -1
            if made_left > made_right:
                limit, left = made_left, halves[left][1]
            elif made_right >= 0:
                limit, right = made_right + 0.5, halves[right][0]  # of equals, the left one merges first
            else:
                break
        return True

    def longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a place, or the character there."""
        for last, size in self.matches.iter_long(text, at, min(at + self.most, len(text))):
            return text[at : last + 1] if last - size + 1 == at else text[at]
        return text[at]

    def next_shorter(self, piece: str) -> str:
        piece = piece[:-1]
        while len(piece) > 1 and piece not in self.vocabulary.ids:
            piece = piece[:-1]
        return piece

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters without a piece stay alone."""
        failed, found, before, at = bytearray(len(text) + 1), [], "", 0
        pairs, shorter, piece = self.pairs, self.shorter, self.longest(text, 0)
        while True:
            while piece and (failed[at + len(piece)] or not pairs[before, piece]):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                before, at = piece, at + len(piece)
                if at == len(text):
                    return found
                piece = self.longest(text, at)
            else:
                failed[at] = 1
                last = found.pop()
                before, at = found[-1] if found else "", at - len(last)
                piece = shorter[last]

    def find(self, part: str) -> bytes:
        ids, of = [], self.vocabulary.ids
        for piece in self.split(part):
            if piece in of:
                ids.append(of[piece])
            else:
                ids += [self.vocabulary.byte_ids[byte] for byte in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.parts.findall(SPACE + text.replace(" ", SPACE))))


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a list of ids. The space that encoding puts before a text is taken away; each
    byte that is no UTF-8 gives U+FFFD. Ids without a text part the bytes on their sides."""
    written = vocabulary.written
    runs = [b"".join(run) for has_text, run in groupby(map(written.__getitem__, ids), bool) if has_text]
    text = "".join(run.decode(errors="each-byte") for run in runs)
    return text[next((own for own in ids if written[own]), None) in vocabulary.spaced :]


def encode_column(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of a text as ``array<int>``; a null or empty text has none."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        try:
            for texts in batches:
                packed = [encoder.encode(text.as_py()) for text in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        finally:
            encoder.forget()

    return encode(text)


def decode_lists(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids. Ids become Python numbers for one text at a time, since these
    take ten times the room."""
    ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
    texts = [decode(ids[start:end].tolist(), vocabulary) for start, end in zip([0, *ends], ends)]
    return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)


def decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of ``array<int>`` ids; null for null."""
    @F.arrow_udf("string")
    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode_lists(lists, vocabulary)

    return decode_all(ids)


def piece_report(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text: the number of its ids, the
    digest of their decimal forms, comma-joined, and that of the text they decode to. Null and
    empty texts have no ids. Other columns are not read."""
    vocabulary = load_vocabulary(model_path)
    encoded = docs.select("doc_id", encode_column(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", "ids", decode_column(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and decoded text of every document under the 32,000-piece model."""
    docs = read_table(spark, data_dir, "documents")
    return piece_report(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
