"""Elias-Fano coding of rising 64-bit keys, searched many at a time with numpy.

A key is split into high and low bits. Low bits are packed; high bits are
written in unary as one bit string in which a 1 stands for a key and a 0 for a
step to the next high part. The number of keys ahead of every ``SPAN``-th high
part is kept, so that a search starts close to its bucket.
"""

from __future__ import annotations

import numpy as np

SPAN = 8
ONE, U64 = np.uint64(1), np.uint64


def pack(keys: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold ``keys``: strictly rising, each under ``universe``."""
    n = len(keys)
    low = min(56, max(0, (universe // max(1, n)).bit_length() - 1))
    high = (keys >> U64(low)).astype(np.int64)
    buckets = ((universe - 1) >> low) + 1
    ones = high + np.arange(n)
    words = np.zeros((n + buckets) // 64 + 3, np.uint64)
    np.bitwise_or.at(words, ones >> 6, ONE << (ones & 63).astype(np.uint64))
    rest = keys & U64((1 << low) - 1)
    lows = np.zeros(n * low // 64 + 3, np.uint64)
    at = np.arange(n) * low
    shift = (at & 63).astype(np.uint64)
    np.bitwise_or.at(lows, at >> 6, rest << shift)
    over = (at & 63) + low > 64
    np.bitwise_or.at(lows, (at[over] >> 6) + 1, rest[over] >> (U64(64) - shift[over]))
    return {"shape": np.array([n, low, buckets]), "high": words, "low": lows,
            "ahead": np.searchsorted(high, np.arange(0, buckets + SPAN, SPAN)).astype(np.uint32)}


def _window(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 64 bits from bit ``at`` on."""
    shift = (at & 63).astype(np.uint64)
    k = at >> 6
    return (words[k] >> shift) | ((words[k + 1] << (U64(63) - shift)) << ONE)


def find(coded: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key, or -1 if it is absent."""
    n, low, buckets = coded["shape"].tolist()
    out = np.full(len(keys), -1, np.int64)
    if not n or not len(keys):
        return out
    high = (keys >> U64(low)).astype(np.int64)
    rest = keys & U64((1 << low) - 1)
    live = np.flatnonzero(high < buckets)
    high, rest = high[live], rest[live]
    span = high // SPAN
    at = coded["ahead"][span].astype(np.int64) + span * SPAN
    skip = high - span * SPAN
    # Move past as many zeros as high parts lie between the noted one and the key's.
    todo = np.flatnonzero(skip)
    while len(todo):
        zeros = ~_window(coded["high"], at[todo])
        count = np.bitwise_count(zeros).astype(np.int64)
        want = skip[todo]
        inside = count >= want
        for k in range(1, SPAN):
            more = want > k
            zeros = np.where(more & inside, zeros & (zeros - ONE), zeros)
        bit = np.bitwise_count((zeros & (~zeros + ONE)) - ONE).astype(np.int64)
        at[todo] += np.where(inside, bit + 1, 64)
        skip[todo] = np.where(inside, 0, want - count)
        todo = todo[~inside]
    # The bucket's keys are the ones that follow.
    place, mask = at - high, U64((1 << low) - 1)
    while len(live):
        here = (coded["high"][at >> 6] >> (at & 63).astype(np.uint64)) & ONE == ONE
        live, rest, at, place = live[here], rest[here], at[here], place[here]
        value = _window(coded["low"], place * low) & mask
        hit = value == rest
        out[live[hit]] = place[hit]
        on = value < rest
        live, rest, at, place = live[on], rest[on], at[on] + 1, place[on] + 1
    return out
