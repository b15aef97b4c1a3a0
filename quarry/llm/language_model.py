"""Score texts with a hierarchical Pitman-Yor language model learnt from the collection.

Words are customers of restaurants: every word of the training texts has a restaurant for the
words that follow it. Words that occur more than ``ROOM`` times have several, told apart by the
word before them, so that no restaurant outgrows a task. Restaurants are dealt into blocks by
hash. Those of a block share a parent, which backs off to one restaurant of all single words.
Gibbs sweeps in each block sample how the customers sit at tables, and the predictive
probabilities are averaged over the samples. After every context, the probabilities of all words
of the training texts and of one event "any new word" sum to 1.

Nothing that grows with the collection is gathered, apart from the list of words that need several
restaurants, at most one for every ``ROOM`` words of text. Batches of texts ask the blocks about
their own distinct words and pairs, and get one answer for each, in the order asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import hash_all_words, mix
from quarry.session import new_work_dir, read_table

SWEEPS, BURN_IN = 12, 4
STRENGTH = 1.0
# Occurrences after which a word gets one more restaurant.
ROOM = 1 << 21
# Bytes of text for each block of restaurants.
BLOCK_BYTES = 1 << 24
# Neighbouring texts that ask together: at most 2**12.
BATCH_BITS = 12
END = np.uint64(0x632BE59BD9B4E019)  # stands for the end of a text among the hashes of words
LOW, HALF = np.uint64(0xFFFFFFFF), np.uint64(32)
ASK = "block long, batch long, keys binary, n binary"


def discount(ones: float, twos: float) -> float:
    """The usual estimate from the numbers of things seen once and twice."""
    return min(max(ones / (ones + 2 * twos), 0.05), 0.95) if ones else 0.5


def seat(
    customers: np.ndarray, rest: np.ndarray, share: np.ndarray, off: float, random: np.random.Generator
) -> np.ndarray:
    """Tables taken when the customers of each dish sit down one after another.

    ``share`` is the dish's probability in the parent, ``rest`` the strength and the discounts of all
    tables with other dishes. With i customers at t tables of the dish, the next opens a table with
    probability pull / (pull + i - off * t), where pull is (rest + off * t) * share. Late customers, up to a sixteenth of those seated, are drawn
    together, so the time grows with the logarithm of the largest dish.
    """
    tables = (customers > 0).astype(np.int64)
    open_, seated = np.flatnonzero(customers > 1), 1
    while len(open_):
        together = max(1, seated // 16)
        step = np.minimum(together, customers[open_] - seated)
        own = off * tables[open_]
        pull = (rest[open_] + own) * share[open_]
        chance = pull / (pull + seated - own)
        tables[open_] += random.binomial(step, np.clip(chance, 0, 1))
        seated += together
        open_ = open_[customers[open_] > seated]
    return tables


def follow_probabilities(
    house: np.ndarray, dish: np.ndarray, customers: np.ndarray, sweeps: int = SWEEPS, burn_in: int = BURN_IN, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """``own, back`` per pair of a restaurant and a dish, both numbered from 0: the dish has
    probability ``own + back * base`` there, ``base`` being its estimate as a single word.

    A Gibbs sweep reseats every dish of every restaurant given all other tables and the parent;
    each table sends one customer to the parent, whose dishes are then reseated. While seating,
    the share of a dish in the block stands for ``base``.
    """
    random = np.random.default_rng(seed)
    size = STRENGTH + np.bincount(house, customers)
    usual = np.bincount(dish, customers) / max(customers.sum(), 1)
    off = discount((customers == 1).sum(), (customers == 2).sum())
    tables, shared = (customers > 0).astype(np.int64), usual
    above = (usual > 0).astype(np.int64)
    own, back = np.zeros(len(house)), np.zeros(len(size))
    for sweep in range(sweeps):
        others = np.bincount(house, tables)[house] - tables
        tables = seat(customers, STRENGTH + off * others, shared[dish], off, random)
        sent = np.bincount(dish, tables).astype(np.int64)
        above_off = discount((sent == 1).sum(), (sent == 2).sum())
        above = seat(sent, STRENGTH + above_off * (above.sum() - above), usual, above_off, random)
        kept = (sent - above_off * above) / (STRENGTH + sent.sum())
        rest = (STRENGTH + above_off * above.sum()) / (STRENGTH + sent.sum())
        shared = kept + rest * usual
        if sweep >= burn_in:
            down = (STRENGTH + off * np.bincount(house, tables)) / size
            own += (customers - off * tables) / size[house] + down[house] * kept[dish]
            back += down * rest
    return own / (sweeps - burn_in), back[house] / (sweeps - burn_in)


def single_words(n: np.ndarray, total: int, distinct: int, off: float) -> np.ndarray:
    """Probability of words that occur ``n`` times in the restaurant of all single words, where
    each has one table; any new word, with ``n`` 0, opens another."""
    return np.where(n > 0, n - off, STRENGTH + off * distinct) / (STRENGTH + total)


def to_bytes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def hash_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by an end, and the texts' lengths."""
    words, lengths = hash_all_words([text or b"" for text in texts])
    return np.insert(words, np.cumsum(lengths), END), lengths + 1


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> HALF) * np.uint64(blocks)) >> HALF


def distinct_words(words: np.ndarray, blocks: int, _: None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block and key of each distinct word, by block, and where each word stands among them."""
    keys, place = np.unique(words, return_inverse=True)
    return block_of(keys, blocks), keys, place


def distinct_pairs(words: np.ndarray, blocks: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for pairs of a context and a word; half of a key tells the context, half the word.

    ``often`` has a row ``hash, restaurants`` for each word with several, sorted by hash.
    """
    before = np.concatenate([[END], words[:-1]])
    context = mix(before)
    if len(often):
        at = np.minimum(np.searchsorted(often[:, 0], before), len(often) - 1)
        split = np.flatnonzero((often[at, 0] == before) & (before != END))
        earlier = np.concatenate([[END], before[:-1]])[split]
        context[split] = mix(before[split] + mix(earlier) % often[at[split], 1])
    pairs = mix(context) + words
    by_pair = np.argsort(pairs)
    new = np.diff(pairs[by_pair], prepend=~pairs[by_pair[:1]]) != 0
    first, place = by_pair[new], np.empty(len(pairs), dtype=np.int64)
    place[by_pair] = np.cumsum(new) - 1
    block, keys = block_of(context[first], blocks), (context[first] << HALF) | (words[first] & LOW)
    order = np.lexsort((keys, block))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return block[order], keys[order], rank[place]


def ask(docs: DataFrame, blocks: int, distinct, often: np.ndarray | None = None) -> DataFrame:
    """One row per batch of texts and block: the distinct keys, and how often each occurs in the
    training texts of the batch."""
    def rows(number: int, held_out: list[bool], texts: list[bytes | None]) -> pa.RecordBatch:
        words, lengths = hash_texts(texts)
        block, keys, place = distinct(words, blocks, often)
        trained = np.repeat(~np.array(held_out), lengths)
        n = np.bincount(place[trained], minlength=len(keys)).astype(np.uint64)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        stops = [*starts[1:], len(keys)]
        steps = [np.diff(keys[a:b], prepend=np.uint64(0)) for a, b in zip(starts, stops, strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block[starts].astype(np.int64)),
                pa.array(np.full(len(starts), number)),
                pa.array([to_bytes(step) for step in steps], pa.binary()),
                pa.array([to_bytes(n[a:b]) for a, b in zip(starts, stops, strict=True)], pa.binary()),
            ],
            names=["block", "batch", "keys", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held_out, texts = None, [], []
        for batch in batches:
            for own, held, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own != number and texts:
                    yield rows(number, held_out, texts)
                    held_out, texts = [], []
                number = own
                held_out.append(held)
                texts.append(text)
        if texts:
            yield rows(number, held_out, texts)

    return docs.select("batch", "held_out", "text").mapInArrow(count, ASK)


def merge(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a block with their counts, the place of each asked key among them, and
    where the askers' keys end."""
    keys = [from_bytes(data, np.uint64).cumsum(dtype=np.uint64) for data in asked.column("keys").to_pylist()]
    n = np.concatenate([from_bytes(data, np.uint64) for data in asked.column("n").to_pylist()])
    ends = np.cumsum([len(own) for own in keys])[:-1]
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(place, n).astype(np.int64), place, ends


def answer_words(asked: pa.Table) -> pa.Table:
    """Counts of the asked words; the first row also has the totals and frequent words of the block."""
    keys, n, place, ends = merge(asked)
    many = n >= ROOM
    often = np.stack([keys[many], 1 + n[many].astype(np.uint64) // np.uint64(ROOM)], axis=1)
    rest = [0] * (asked.num_rows - 1)
    return pa.table(
        {
            "batch": asked.column("batch"),
            "block": asked.column("block"),
            "answer": pa.array([to_bytes(part) for part in np.split(n[place], ends)], pa.binary()),
            "tokens": pa.array([int(n.sum()), *rest], pa.int64()),
            "words": pa.array([int((n > 0).sum()), *rest], pa.int64()),
            "once": pa.array([int((n == 1).sum()), *rest], pa.int64()),
            "twice": pa.array([int((n == 2).sum()), *rest], pa.int64()),
            "often": pa.array([often.tobytes(), *[b""] * len(rest)], pa.binary()),
        }
    )


def answer_pairs(asked: pa.Table) -> pa.Table:
    """Binary logarithms of ``own`` and ``back`` of the asked pairs, in half precision."""
    keys, n, place, ends = merge(asked)
    house = np.unique(keys >> HALF, return_inverse=True)[1]
    dish = np.unique(keys & LOW, return_inverse=True)[1]
    with np.errstate(divide="ignore"):
        logs = np.log2(np.stack(follow_probabilities(house, dish, n), axis=1)).astype(np.float16)
    parts = np.split(logs[place], ends)
    return pa.table(
        {
            "batch": asked.column("batch"),
            "block": asked.column("block"),
            "answer": pa.array([to_bytes(part) for part in parts], pa.binary()),
        }
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text`` and must give the same rows in the same order when
    read twice, as files and checkpoints do. Per row: ``doc_id, held_out, n_tokens`` (words
    and one end), ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (add-one estimate of single tokens), ``score`` and ``perplexity`` per token.
    Null and empty texts hold the end alone. A null ``held_out`` counts as false.
    """
    spark = docs.sparkSession
    batch = F.shiftrightunsigned(F.monotonically_increasing_id(), BATCH_BITS)
    docs = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("binary").alias("text"),
        batch.alias("batch"),
    )
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    path = f"{new_work_dir(spark, 'word_counts')}/answers"
    answer = "batch long, block long, answer binary"
    ask(docs, blocks, distinct_words).groupBy("block").applyInArrow(
        answer_words, f"{answer}, tokens long, words long, once long, twice long, often binary"
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "words", "once", "twice")]
    total, distinct, once, twice = counts.agg(*sums).first()
    often = b"".join(bytes(row[0]) for row in counts.filter(F.octet_length("often") > 0).select("often").collect())
    often = np.frombuffer(often, np.uint64).reshape(-1, 2)
    often = often[np.argsort(often[:, 0])]
    follow = ask(docs, blocks, distinct_pairs, often).groupBy("block").applyInArrow(answer_pairs, answer)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = hash_texts(texts.column("text").to_pylist())
        answers = answers.sort_by("block")
        of_words = answers.filter(pc.invert(answers.column("paired"))).column("answer").to_pylist()
        of_pairs = answers.filter(answers.column("paired")).column("answer").to_pylist()
        n = np.concatenate([from_bytes(data, np.int64) for data in of_words])[distinct_words(words, blocks)[2]]
        logs = np.concatenate([from_bytes(data, np.uint32).view(np.float16).reshape(-1, 2) for data in of_pairs])
        own, back = np.exp2(logs[distinct_pairs(words, blocks, often)[2]].astype(np.float64)).T
        base, single = (n + 1) / (total + distinct + 1), single_words(n, total, distinct, discount(once, twice))
        starts = np.cumsum(lengths) - lengths
        scores = np.add.reduceat(np.log10(own + back * single), starts)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "held_out": texts.column("held_out"),
                "n_tokens": pa.array(lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(lengths), total), pa.int64()),
                "base_score": pa.array(np.add.reduceat(np.log10(base), starts)),
                "score": pa.array(scores),
                "perplexity": pa.array(10 ** (-scores / lengths)),
            }
        )

    answers = counts.select("batch", "block", "answer", F.lit(False).alias("paired")).union(
        follow.select("*", F.lit(True))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInArrow(
            score,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, perplexity double",
        )
    )


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a seventh of them, chosen by id, is held out of training."""
    docs = read_table(spark, data_dir, "documents", parse_heavy=False)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(docs, fold == 2)
