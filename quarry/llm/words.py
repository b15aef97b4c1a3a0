"""Words of a text and stable hashes of them, shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers of the usual avalanche mix (splitmix64).
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Maximal runs without ASCII white space, A-Z lower-cased, other letters kept."""
    return text.lower().split()


class WordHashes(dict):
    """64-bit hash per word; remembers the words met so far, up to ``limit`` of them."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def runs(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash of every run of ``size`` values that lie ``step`` apart, in text order."""
    last = len(hashes) - (size - 1) * step
    if last <= 0:
        return hashes[:0]
    out = np.full(last, np.uint64(size), dtype=np.uint64)
    for offset in range(0, size * step, step):
        out = mix(out + _STEP) + hashes[offset : offset + last]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The values without repeats, sorted."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    return distinct(runs(hashes, min(size, len(hashes)))) if len(hashes) else hashes


# A random number for each byte, the same for both cases of a letter; white space separates words.
_BYTES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_IS_SOLID = np.ones(256, dtype=bool)
_IS_SOLID[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once; a longer word is still hashed whole.
_AT_ONCE = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, np.uint64(base), dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _AT_ONCE), _powers(pow(_BASE, -1, 1 << 64), 2 * _AT_ONCE)


def hash_all_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text.

    The words are those of ``split_words``, but no word is cut out: running sums of the bytes, each
    times a power of its place, give every word's polynomial, which is then moved to place 0.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    solid = _IS_SOLID[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    hashes, word = np.empty(len(starts), dtype=np.uint64), 0
    while word < len(starts):
        first = starts[word]
        last = max(word + 1, int(np.searchsorted(stops, first + _AT_ONCE, side="right")))
        size = stops[last - 1] - first
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size + 1), _DOWN)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data[first : first + size]] * up[:size], out=sums[1:])
        own = starts[word:last] - first
        hashes[word:last] = (sums[stops[word:last] - first] - sums[own]) * down[own]
        word = last
    ends = np.cumsum([len(text) + 1 for text in texts])
    return mix(hashes), np.diff(np.searchsorted(starts, ends), prepend=0)
