"""64-bit hashes of the words of many texts at once, computed by numpy over their bytes.

A word's hash is a polynomial over its bytes modulo 2^64, taken from one running
sum over the whole buffer, so no Python object is made per word.  Equal words have
equal hashes in every task and every run; two different words (or shingles) share a
hash with a probability of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Inverse of BASE modulo 2^64 (BASE is odd).
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One pseudo-random value per byte.
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next batch."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of `h` over all 64 bits (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def table_of(separators: bytes) -> np.ndarray:
    """Truth table over byte values: which bytes belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def hash_words(texts: Sequence[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (n + 1 of them)."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = word_bytes[buffer]
    inside[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = False
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[buffer] * _power(BASE, len(buffer)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(INVERSE, len(buffer))[starts]
                 + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words (across text borders too)."""
    n = max(0, len(words) - length + 1)
    runs = np.full(n, length, np.uint64)
    for k in range(length):
        runs = runs * BASE + words[k:k + n]
    return mix(runs)


def hash_runs_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hashes of `hash_runs` for the runs that begin at `starts` alone."""
    runs = np.full(len(starts), length, np.uint64)
    for k in range(length):
        runs = runs * BASE + words[starts + k]
    return mix(runs)


def chunks(texts: Sequence[bytes | None], size: int = 1 << 21) -> Iterator[slice]:
    """Slices of consecutive texts of about `size` bytes, one text at least."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or b"")
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
