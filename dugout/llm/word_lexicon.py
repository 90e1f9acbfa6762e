"""BPE encoding through a lexicon automaton.

Frequent words and their token ids are compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the outputs along a word's
path add up to its entry in the table of ids. Tasks map the file into memory
and look up all new words of a batch together, one letter at a time. Words
outside the lexicon are merged exactly as the tokenizer file says, so results
never depend on which words the lexicon holds.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.mapped import SharedFolder, open_arrays, write_arrays
from dugout.llm.texts import read_documents, slices
from dugout.session import scratch_path

# A word is frequent if it is at least one in this many, so that at most this
# many words can be in the lexicon.
RARITY = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level BPE vocabularies use for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE with word ends, defined by a tokenizers JSON text."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model = whole["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + suffix] for c in letters])
        # What each pair merges to, by the pair's key; a merge's rank is its place in the file.
        self.size = max(vocab.values()) + 1
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys)
        self.keys, self.results = keys[self.ranks], pairs[self.ranks, 2]
        # Whether every merge comes after all that make its parts, as in trained files.
        made = np.full(self.size, -1)
        made[pairs[:, 2]] = np.arange(len(pairs))
        self.orderly = bool((made[pairs[:, :2]] < np.arange(len(pairs))[:, None]).all())
        self.added = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.names = {i: name for name, i in (*vocab.items(), *self.added.items())}
        pattern = next(p["pattern"]["Regex"] for p in whole["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self.split = regex.compile(pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def words(self, text: str) -> list[str]:
        """The text cut at white space and around special strings."""
        if self.marks and "<|" in text:
            text = self.marks.sub(r" \1 ", text)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, signs to the tokenizer
            return regex.findall(r"\P{White_Space}+", text)
        return text.split()

    @staticmethod
    def normal(word: str) -> str:
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return word.lower()

    def merged(self, words: list[str]) -> list[bytes]:
        """Ids of normalised words, as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(w) for w in words]
        pieces = [p.encode() for x in split for p in x]
        if not pieces:
            return [b""] * len(words)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids, ends = self.inner[data], np.cumsum(sizes) - 1
        ids[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), [*map(len, split)])
        ids, piece = self._merge(ids, np.repeat(np.arange(len(pieces)), sizes))
        edge = 4 * np.searchsorted(owner[piece], np.arange(len(words) + 1))
        found = ids.astype("<u4").tobytes()
        return [found[a:b] for a, b in zip(edge.tolist(), edge[1:].tolist())]

    def _merge(self, ids: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within all pieces at once: in every round, each piece merges its
        pair of the lowest rank, from the left."""
        none, settled = len(self.keys), []
        while len(ids) and none:
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.full(len(ids), none)
            rank[:-1] = np.where((self.keys[at] == key) & (piece[:-1] == piece[1:]), self.ranks[at], none)
            start = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(ids)))
            hit = np.flatnonzero((rank == best) & (best < none))
            if self.orderly:  # of pairs that overlap, such as in "aaa", every other one
                first = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(first, append=len(hit)))) % 2 == 0]
            else:
                hit = hit[np.diff(piece[hit], prepend=-1) > 0]
            ids[hit] = self.results[at[hit]]
            over = best == none
            settled.append((ids[over], piece[over]))
            live = ~over
            live[hit + 1] = False
            ids, piece = ids[live], piece[live]
        ids, piece = (np.concatenate(x) for x in zip((ids, piece), *settled))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]


def compile_lexicon(entries: dict[bytes, bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of ``entries`` (words and their ids, both
    as bytes) as arrays.

    States are numbered; an arc's key is its state times 256 plus its letter,
    and keys rise. ``skip`` is the number of words that sort before those
    through the arc, so that the skips of a path add up to the word's place."""
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    sizes: list[int] = []

    def settled(node) -> int:
        final, arcs = node
        shape = (final, tuple(arcs))
        if shape not in register:
            register[shape] = len(states)
            states.append(shape)
            sizes.append(final + sum(sizes[t] for _, t in arcs))
        return register[shape]

    def close(path: list, depth: int) -> None:
        while len(path) > depth + 1:
            letter, node = path.pop()
            path[-1][1][1].append((letter, settled(node)))

    path, before = [(0, [False, []])], b""
    words = sorted(entries)
    for word in words:
        common = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        close(path, common)
        path += [(letter, [False, []]) for letter in word[common:]]
        path[-1][1][0] = True
        before = word
    close(path, 0)
    root = settled(path[0][1])
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(states):
        ahead = int(final)
        for letter, target in arcs:
            keys.append(state << 8 | letter)
            targets.append(target)
            skips.append(ahead)
            ahead += sizes[target]
    ids = [entries[w] for w in words]
    return {
        "root": np.array([root]), "final": np.array([f for f, _ in states], bool),
        "arc": np.array(keys, np.int64), "target": np.array(targets, np.int32), "skip": np.array(skips, np.int32),
        "edge": np.cumsum([0, *map(len, ids)]) // 4, "ids": np.frombuffer(b"".join(ids), "<u4"),
    }


def look_up(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Each word's place in the lexicon, or -1."""
    out = np.full(len(words), -1, np.int64)
    if not words or not len(lexicon["arc"]):
        return out
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    start = np.cumsum(size) - size
    live, state, place = np.arange(len(words)), np.full(len(words), lexicon["root"][0]), np.zeros(len(words), np.int64)
    depth = 0
    while len(live):
        done = size[live] == depth
        ended = done & lexicon["final"][state]
        out[live[ended]] = place[ended]
        live, state, place = live[~done], state[~done], place[~done]
        key = state << 8 | data[start[live] + depth]
        arc = np.minimum(np.searchsorted(lexicon["arc"], key), len(lexicon["arc"]) - 1)
        there = lexicon["arc"][arc] == key
        live, arc = live[there], arc[there]
        state, place = lexicon["target"][arc].astype(np.int64), place[there] + lexicon["skip"][arc]
        depth += 1
    return out


class LexiconEncoder:
    """Encodes and decodes texts by lexicon and merges, remembering the words
    of recent batches up to a bound."""

    MOST = 300_000

    def __init__(self, bpe: WordBpe, lexicon: dict[str, np.ndarray]):
        self.bpe, self.lexicon, self.known = bpe, lexicon, {}

    def _learn(self, words: list[str]) -> None:
        normal = [self.bpe.normal(w) for w in words]
        place = look_up(self.lexicon, [w.encode() for w in normal])
        edge, ids = 4 * self.lexicon["edge"], self.lexicon["ids"].tobytes()
        unseen = iter(self.bpe.merged([w for w, k in zip(normal, place) if k < 0]))
        for word, k in zip(words, place.tolist()):
            self.known[word] = ids[edge[k]:edge[k + 1]] if k >= 0 else next(unseen)
            if word in self.bpe.added:
                self.known[word] = np.array([self.bpe.added[word]], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.MOST:
            self.known.clear()
        words = [self.bpe.words(t) for t in texts]
        self._learn(list(set().union(*words) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: bytes) -> str:
        """The names of the tokens, separated by spaces: the file has no decoder."""
        return " ".join(map(self.bpe.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def build_lexicon(docs: DataFrame, tokenizer_file: str, text_column: str = "text",
                  rarity: int = RARITY) -> SharedFolder:
    """Count the words of all texts and write the lexicon of the frequent ones."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "lexicon")
    word = F.explode(F.split(F.lower(F.col(text_column)), r"\s+")).alias("word")
    docs.select(word).filter("word <> ''").groupBy("word").count().write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    with open(tokenizer_file, encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    words = sorted({bpe.normal(r.word) for r in counts.filter(F.col("count") * rarity >= total).select("word").collect()})
    write_arrays(f"{folder}/files/words", compile_lexicon(dict(zip((w.encode() for w in words), bpe.merged(words)))))
    return SharedFolder(spark, f"{folder}/files")


def bpe_round_trip(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Encode each text and decode it again: the id, ids (binary, little-endian
    unsigned 32-bit integers), n_tokens, and digests of ids and decoded text.

    A null or blank text has no tokens. Rows of equal ids stay apart; other
    columns are ignored. The frequent words are counted over ``docs`` first."""
    files = build_lexicon(docs, tokenizer_file, text_column)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches):
        encoder = LexiconEncoder(WordBpe(definition.value), open_arrays(files.file("words")))
        for batch in slices(batches):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids]),
            ], ["id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.select(id_column).dtypes)[id_column]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        encoded, f"id {kind}, ids BINARY, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    ).withColumnRenamed("id", id_column)


def bpe_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded texts of all documents."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_round_trip(read_documents(spark, folder), tokenizer_file).drop("ids")
