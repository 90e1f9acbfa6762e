"""Shared helpers of the text operators: reading text columns of Arrow batches
as byte arrays, word boundaries and word hashes, and small column expressions.

Words are maximal runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = "\t\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_fold(column: str, folds: int) -> Column:
    """A row's fold: CRC-32 of the id written as text, modulo ``folds``. Rows
    without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def slices(batches, max_bytes: int = 6 << 20):
    """Cut record batches so that each holds about ``max_bytes`` of ``text`` at
    most (one text at least), which bounds the memory of whatever follows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one
    offset more than texts). A null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; all other bytes stay."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word crosses a text's edge."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_BLANK[data]
    first = np.empty(len(data), bool)
    first[0] = True
    first[1:] = ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = True
    last = np.empty(len(data), bool)
    last[-1] = True
    last[:-1] = ~inside[1:]
    last[edges - 1] = True
    return np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                prefix: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts if prefix is None else np.minimum(ends - starts, prefix)
    at = np.zeros(len(starts), np.int64)
    np.cumsum(sizes[:-1], out=at[1:])
    place = np.arange(int(sizes.sum())) - np.repeat(at, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    h = np.add.reduceat(_LETTER[data[place + np.repeat(starts, sizes)]] * powers[place], at)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
