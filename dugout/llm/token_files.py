"""Token files: documents as token ids, entropy-coded in ascending id order.

A token file set is a Parquet dataset of frames. A frame holds whole documents
(about a million ids), one frequency table that all its blocks share, and the
blocks that ``range_coder`` makes of the ids. Frames follow the documents'
order by (``shard``, ``frame``); ``before`` counts the shard's ids ahead of a
frame. Any frame, and any stretch between two checkpoints of it, is decoded
without its neighbours, and every block carries a checksum.
"""

from __future__ import annotations

import functools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm import range_coder
from dugout.llm.texts import read_documents, slices
from dugout.session import scratch_path

FRAME_TOKENS = 1 << 20
END_ID = 0
FRAMES = ("shard INT, frame INT, before BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
          "symbols BINARY, blocks ARRAY<BINARY>")


class ByteBpe:
    """The tokenizers library on texts, with a bounded memory of past pieces.

    A byte-level BPE never joins a word and the one space before it with what
    comes before or after, and treats other white space likewise, so each
    distinct piece of a text is encoded only once. Texts with special strings,
    or with signs that only Python takes for white space, go to the library whole."""

    # A word up to ASCII punctuation other than an apostrophe, else all up to white space.
    PIECE = re.compile(r" ?(?:[^\W_]++(?=[\s!-&(-/:-@\[-`{-~]|\Z)|\S+)|\s+(?!\S)|\s+")
    MOST = 16_000_000  # characters remembered

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.odd = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        vocab = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocab.values()) + 1, np.int64)  # bytes of each token: its name has a letter for each
        self.width[[*vocab.values()]] = [*map(len, vocab)]
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Those that begin with a space stay apart in one text,
        so many go to the library together and are parted by their bytes."""
        spaced = [p for p in pieces if p[0] == " " and not p[-1].isspace()]
        others = [p for p in pieces if p[0] != " " or p[-1].isspace()]
        self.known.update(zip(others, self._ids(others)))
        ids = b"".join(self._ids(["".join(spaced[k:k + 1000]) for k in range(0, len(spaced), 1000)]))
        ends = np.cumsum(self.width[np.frombuffer(ids, "<u4")])
        edge = 4 * np.searchsorted(ends, np.cumsum([0, *(len(p.encode()) for p in spaced)]), "right")
        self.known.update(zip(spaced, (ids[a:b] for a, b in zip(edge.tolist(), edge[1:].tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.held > self.MOST:
            self.known.clear()
            self.held = 0
        odd = [any(s in t for s in self.odd) for t in texts]
        pieces = [[] if o else self.PIECE.findall(t) for t, o in zip(texts, odd)]
        new = list(set().union(*pieces) - self.known.keys())
        self._learn(new)
        self.held += sum(map(len, new))
        whole = iter(self._ids([t for t, o in zip(texts, odd) if o]))
        return [next(whole) if o else b"".join(map(self.known.__getitem__, p)) for p, o in zip(pieces, odd)]


@functools.cache
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker, which thus share its memory."""
    return ByteBpe(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append id 0 to each, and write the file set to ``path``.

    A null text counts as empty; documents without an id come first; rows of
    equal ids follow each other in the order of their texts' hashes. An empty
    table gives an empty file set. Other columns are ignored."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    order = ("id", F.xxhash64("text"))

    def frames(batches):
        bpe, shard = byte_bpe(definition.value), TaskContext.get().partitionId()
        frame = before = size = 0
        held: list[tuple[int | None, bytes]] = []
        for batch in slices(batches):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc, data in zip(batch.column("id").to_pylist(), ids):
                held.append((doc, data))
                size += len(data) // 4 + 1
                if size >= FRAME_TOKENS:
                    yield one_frame(shard, frame, before, held)
                    frame, before, size, held = frame + 1, before + size, 0, []
        if held:
            yield one_frame(shard, frame, before, held)

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(frames, FRAMES).write.parquet(path)


def one_frame(shard: int, frame: int, before: int, held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    end = np.array([END_ID], "<u4").tobytes()
    ids = np.frombuffer(b"".join(part for _, data in held for part in (data, end)), "<u4")
    table = range_coder.frequency_table(ids)
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "frame": pa.array([frame], pa.int32()),
        "before": pa.array([before], pa.int64()),
        "doc_ids": pa.array([[doc for doc, _ in held]], pa.list_(pa.int64())),
        "lengths": pa.array([[len(data) // 4 + 1 for _, data in held]], pa.list_(pa.int64())),
        "symbols": pa.array([range_coder.pack_table(*table)], pa.binary()),
        "blocks": pa.array([range_coder.encode(ids, table)], pa.list_(pa.binary())),
    })


def read_frame(symbols: bytes, blocks: list[bytes]) -> np.ndarray:
    """All ids of one frame."""
    return range_coder.decode(blocks, range_coder.unpack_table(symbols))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    frames = spark.read.schema(FRAMES).parquet(path)
    return _with_start(frames, frames.mapInArrow(
        lambda batches: _decoded(batches, lambda data: data, pa.binary()),
        "shard INT, doc_id BIGINT, at BIGINT, n_tokens BIGINT, ids BINARY"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set and return doc_id, start, n_tokens and ids_crc32, the
    CRC-32 of the document's decoded ids."""
    frames = spark.read.schema(FRAMES).parquet(path)
    return _with_start(frames, frames.mapInArrow(
        lambda batches: _decoded(batches, zlib.crc32, pa.int64()),
        "shard INT, doc_id BIGINT, at BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"))


def _decoded(batches, digest, kind):
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = memoryview(read_frame(row["symbols"], row["blocks"]).astype("<u4").tobytes())
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts + row["before"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                pa.array([digest(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], kind),
            ], ["shard", "doc_id", "at", "n_tokens", "value"])


def _with_start(frames: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the place within a shard by that within the file set. The window
    runs over one row for each shard, that is, for each task of the writer."""
    sizes = (frames.select("shard", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
             .groupBy("shard").agg(F.sum("n").alias("n")))
    ahead = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("ahead"))
    start = (F.col("at") + F.col("ahead")).alias("start")
    return docs.join(ahead, "shard").select("doc_id", start, "n_tokens", docs.columns[-1])


def token_file_index(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token files, read them back, and return where each
    document's ids lie, how many there are, and their CRC-32."""
    path = scratch_path(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_documents(spark, folder), path, tokenizer_file)
    return token_index(spark, path)
