"""Interleaved range asymmetric numeral system (rANS) over numpy arrays.

A frame of ids shares one static frequency table. Its ids are cut into blocks
that are coded on their own: within a block, ``LANES`` coder states take turns,
and every ``STRIDE`` rounds the states are noted as a checkpoint from which
decoding can begin. All blocks (encoding) and all stretches between checkpoints
(decoding) advance together, one numpy step for each round.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 64
STRIDE = 512
BLOCK = LANES * STRIDE * 4
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
HEAD = struct.Struct("<IIII")


# Ids below this are counted and looked up in a table that they index.
INDEXED = 1 << 22


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order and how often each occurs."""
    if not len(ids) or ids.max() >= INDEXED:
        return np.unique(ids, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    return symbols, counts[symbols]


def _places(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where each id stands among ``symbols``, which hold them all."""
    if symbols[-1] >= INDEXED:
        return np.searchsorted(symbols, ids)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    return place[ids]


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, their frequencies scaled to sum to ``2**bits``, and bits.

    Every id keeps a frequency of 1 at least; the rounding error goes to the
    most frequent ids."""
    symbols, counts = _distinct(ids)
    bits = min(24, max(12, int(len(symbols)).bit_length() + 3))
    total = 1 << bits
    scaled = np.maximum(1, counts * total // max(1, counts.sum()))
    order = np.argsort(-scaled, kind="stable")
    excess = int(scaled.sum()) - total
    if excess < 0:
        scaled[order[0]] -= excess
    for k in order:
        if excess <= 0:
            break
        cut = min(excess, int(scaled[k]) - 1)
        scaled[k] -= cut
        excess -= cut
    return symbols.astype(np.uint32), scaled.astype(np.uint32), bits


def pack_table(symbols: np.ndarray, scaled: np.ndarray, bits: int) -> bytes:
    gaps = np.diff(symbols, prepend=np.uint32(0)).astype("<u4")
    return struct.pack("<II", bits, len(symbols)) + zlib.compress(gaps.tobytes() + scaled.astype("<u4").tobytes(), 1)


def unpack_table(data: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    bits, n = struct.unpack_from("<II", data)
    both = np.frombuffer(zlib.decompress(data[8:]), "<u4")
    return np.cumsum(both[:n], dtype=np.uint32), both[n:], bits


def encode(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> list[bytes]:
    """One byte string for each block of ``ids``, each with its checksum."""
    symbols, scaled, bits = table
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK)
    rounds = -(-min(len(ids), BLOCK) // LANES)
    rounds = -(-rounds // STRIDE) * STRIDE if blocks > 1 else rounds
    filler = int(np.argmax(scaled))
    place = np.full(blocks * rounds * LANES, filler, np.int64)
    place[:len(ids)] = _places(symbols, ids)
    place = place.reshape(blocks, rounds, LANES)
    freq = scaled.astype(np.uint64)
    start = np.cumsum(freq) - freq
    limit = freq << np.uint64(63 - bits)
    shift = np.uint64(bits)
    x = np.full((blocks, LANES), LOW, np.uint64)
    words = np.empty((blocks, rounds, LANES), np.uint32)
    sent = np.empty((blocks, rounds, LANES), bool)
    marks = []
    for r in range(rounds - 1, -1, -1):
        s = place[:, r]
        f = freq[s]
        full = x >= limit[s]
        words[:, r] = x.astype(np.uint32)
        sent[:, r] = full
        x = np.where(full, x >> HALF, x)
        q = x // f
        x = (q << shift) + (x - q * f) + start[s]
        if r % STRIDE == 0:
            marks.append(x)
    states = np.stack(marks[::-1], 1)
    out = []
    for b in range(blocks):
        n = min(BLOCK, len(ids) - b * BLOCK)
        sizes = np.add.reduceat(sent[b].sum(1), np.arange(0, rounds, STRIDE)).astype("<u4")
        body = sizes.tobytes() + states[b].astype("<u8").tobytes() + words[b][sent[b]].astype("<u4").tobytes()
        out.append(HEAD.pack(n, rounds, len(sizes), zlib.crc32(body)) + body)
    return out


def decode(blocks: list[bytes], table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of ``blocks`` end to end; raises ValueError on a damaged block."""
    symbols, scaled, bits = table
    if not blocks:
        return np.zeros(0, np.uint32)
    states, streams, lengths, counts = [], [], [], []
    for data in blocks:
        n, rounds, marks, crc = HEAD.unpack_from(data)
        if zlib.crc32(memoryview(data)[HEAD.size:]) != crc:
            raise ValueError("a block of ids does not match its checksum")
        at = HEAD.size
        sizes = np.frombuffer(data, "<u4", marks, at)
        states.append(np.frombuffer(data, "<u8", marks * LANES, at + 4 * marks).reshape(marks, LANES))
        streams.append(np.frombuffer(data, "<u4", -1, at + 4 * marks + 8 * marks * LANES))
        lengths.append(sizes)
        counts.append((n, rounds, marks))
    x = np.concatenate(states).astype(np.uint64)
    stream = np.append(np.concatenate(streams), np.uint32(0)).astype(np.uint64)
    sizes = np.concatenate(lengths).astype(np.int64)
    at = np.cumsum(sizes) - sizes
    slots = np.repeat(np.arange(len(symbols)), scaled)
    freq = scaled.astype(np.uint64)
    base = np.arange(1 << bits, dtype=np.uint64) - (np.cumsum(freq) - freq)[slots]
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    steps = max(min(STRIDE, rounds) for _, rounds, _ in counts)
    found = np.empty((len(x), steps, LANES), np.uint32)
    for r in range(steps):
        slot = x & mask
        s = slots[slot]
        found[:, r] = s
        x = freq[s] * (x >> shift) + base[slot]
        need = x < LOW
        order = np.cumsum(need, 1)
        word = stream[np.minimum(at[:, None] + order - 1, len(stream) - 1)]
        x = np.where(need, (x << HALF) | word, x)
        at = at + order[:, -1]
    out, unit = [], 0
    for n, rounds, marks in counts:
        out.append(symbols[found[unit:unit + marks, :min(steps, rounds)].reshape(-1)[:n]])
        unit += marks
    return np.concatenate(out)
