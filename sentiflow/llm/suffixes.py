"""Two-stage suffix sorting of a byte buffer, and equal beginnings of neighbouring suffixes.

Only suffixes that are smaller than their successor are compared directly.  All others
follow from a scan over the buckets of first bytes in ascending order: the suffix before an
already placed one goes to the next free place of its own bucket.  numpy scans a bucket at
a time.  Suffixes are ordered by their first `DEPTH` bytes; that is all that is ever asked.
"""

from __future__ import annotations

import numpy as np

DEPTH = 56


def smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """For each place, whether its suffix is smaller than the one that starts a byte later."""
    step = np.diff(data.astype(np.int16), append=data[-1:])
    places = np.where(step != 0, np.arange(len(data)), len(data))
    following = np.minimum.accumulate(places[::-1])[::-1]       # next place where the byte changes
    return np.append(step, 1)[following] > 0


def sorted_suffixes(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the `wanted` suffixes (and of some after them) in suffix order.

    `data` must end in `DEPTH` zero bytes that are not wanted.
    """
    small = smaller_than_successor(data)
    places = np.arange(len(data))
    next_small = np.minimum.accumulate(np.where(small, places, len(data) - 1)[::-1])[::-1]
    # A larger suffix is placed through its successors, down to the next one sorted directly.
    ends = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    cover = np.zeros(len(data) + 1, np.int32)
    np.add.at(cover, ends, 1)
    np.add.at(cover, next_small[ends] + 1, -1)
    needed = wanted | (np.cumsum(cover[:-1]) > 0)

    direct = np.flatnonzero(needed & small)
    room = np.concatenate([data, np.zeros(DEPTH, np.uint8)])
    heads = np.lib.stride_tricks.sliding_window_view(room, DEPTH)[direct]
    direct = direct[np.lexsort(heads.view(">u8").astype(np.uint64).T[::-1])]
    del heads
    borders = np.searchsorted(data[direct], np.arange(257))

    follow = needed & ~small
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(placed: np.ndarray, byte: int) -> np.ndarray:
        """Place the suffixes before `placed`; return those of the same bucket."""
        before = placed[placed > 0] - 1
        before = before[follow[before]]
        first = data[before]
        same = before[first == byte]
        before, first = before[first > byte], first[first > byte]
        if len(before):
            by_byte = np.argsort(first, kind="stable")
            before, first = before[by_byte], first[by_byte]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, cuts):
                buckets[data[part[0]]].append(part)
        order.append(placed)
        return same

    for byte in range(256):
        wave = np.concatenate([*buckets[byte], np.zeros(0, np.int64)])
        buckets[byte] = []
        while len(wave):
            wave = scan(wave, byte)
        scan(direct[borders[byte]:borders[byte + 1]], byte)
    return np.concatenate(order)


def same_as_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of `order` has its first `length` bytes in common with the one before."""
    same = np.zeros(len(order), bool)
    heads = np.lib.stride_tricks.sliding_window_view(data, length)
    for start in range(1, len(order), 1 << 18):
        end = min(len(order), start + (1 << 18))
        part = heads[order[start - 1:end]]
        same[start:end] = (part[1:] == part[:-1]).all(axis=1)
    return same
