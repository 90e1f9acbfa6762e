"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its
beginnings, so that inflected and compound forms share what is learned. Filters
of one to three words slide over the text, each keeps its strongest response,
and a logistic layer joins them. The network is trained in numpy on all labelled
texts: a few thousand of both kinds give it a start, from which every partition
of texts trains a copy, and the copies' weighted mean is the result. A fifth of
the texts is kept aside. They set a threshold for each language, and scores are
shifted so that every language's threshold is ``THRESHOLD``; the language is
guessed from the text's words. A language with under three toxic or three other
texts aside has the threshold of all languages together.
"""

from __future__ import annotations

import copy
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.texts import (lower_ascii, read_documents, slices, text_bytes, text_fold, word_bounds,
                              word_hashes)

BEGINNINGS = (4, 5, 6, 7, None)
BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
TOXIC, CLEAN = 2000, 4000  # texts of the start, in the mean at most
STEPS = 800  # of the start
TEXTS_PER_COPY = 10_000
BATCH = 32
RATE = 0.05
THRESHOLD = 0.3


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, and how many words each text has."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets)
    rows = [(word_hashes(data, starts, ends, k) * np.uint64(2 * i + 1)) >> np.uint64(49) for i, k in enumerate(BEGINNINGS)]
    return np.stack(rows, 1).astype(np.uint16), np.diff(np.searchsorted(starts, offsets))


class Network:
    """Embeddings, filters and output weights, with Adagrad steps."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.words = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.4, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.array([-2.0], np.float32)
        self.past = [np.full_like(p, 1e-6) for p in self.parts()]

    def parts(self) -> list[np.ndarray]:
        return [self.words, *self.filters, self.out, self.bias]

    def responses(self, rows: np.ndarray, sizes: np.ndarray):
        """Word vectors, filter responses with texts padded to the widest filter
        by zeros, and the strongest response of each text."""
        pad = max(WIDTHS) - 1
        slots = sizes + pad
        begin = np.cumsum(slots) - slots
        place = np.arange(len(rows)) + np.repeat(np.arange(len(sizes)) * pad, sizes)
        x = np.zeros((int(slots.sum()) + pad, DIMENSIONS), np.float32)
        total = self.words[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            total += self.words[rows[:, k]]
        x[place] = total
        n = len(x) - pad
        found = np.concatenate([sum(x[k:n + k] @ f[k] for k in range(len(f))) for f in self.filters], 1)
        return x, place, begin, found, np.maximum.reduceat(found, begin, axis=0)

    def scores(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log-odds of each text."""
        return np.maximum(self.responses(rows, sizes)[-1], 0) @ self.out + self.bias

    def start(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """``STEPS`` steps over texts that fit in memory, in shuffled order."""
        rng = np.random.default_rng(1)
        weight = class_weights(labels.mean())[labels]
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-STEPS * BATCH // len(texts)))])
        for k in range(0, STEPS * BATCH, BATCH):
            part = order[k:k + BATCH]
            self.step(np.concatenate([texts[i] for i in part]), np.array([len(texts[i]) for i in part]),
                      labels[part], weight[part])

    def step(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        x, place, begin, found, top = self.responses(rows, sizes)
        pooled = np.maximum(top, 0)
        error = ((1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels) * weight / len(sizes)).astype(np.float32)
        back = error[:, None] * self.out * (top > 0)
        row_of = np.full(len(x), -1)
        row_of[place] = np.arange(len(rows))
        strongest = np.stack([a + found[a:b].argmax(0) for a, b in zip(begin, np.append(begin[1:], len(found)))])
        grads, touched, moves = [], [], []
        for f, weights in enumerate(self.filters):
            own = slice(f * FILTERS, (f + 1) * FILTERS)
            grads.append(np.zeros_like(weights))
            for k in range(len(weights)):
                at = strongest[:, own] + k
                grads[f][k] = np.einsum("tcd,tc->dc", x[at], back[:, own])
                used = (row_of[at] >= 0) & (back[:, own] != 0)
                touched.append(row_of[at][used])
                moves.append((back[:, own, None] * weights[k].T)[used])
        touched = rows[np.concatenate(touched)].ravel()
        if len(touched):
            order = np.argsort(touched, kind="stable")
            unique, first = np.unique(touched[order], return_index=True)
            g = np.add.reduceat(np.concatenate(moves)[order // rows.shape[1]], first)
            self.past[0][unique] += g * g
            self.words[unique] -= RATE * g / np.sqrt(self.past[0][unique])
        for p, g, h in zip(self.parts()[1:], (*grads, error @ pooled, error.sum(keepdims=True)), self.past[1:]):
            h += g * g
            p -= RATE * g / np.sqrt(h)


def class_weights(share: float) -> np.ndarray:
    """Weights of other and toxic texts that make both kinds count the same."""
    return 0.5 / np.maximum([1 - share, share], 1e-3)


class ToxicityModel(NamedTuple):
    network: Network
    languages: np.ndarray  # log-odds of each word row for each language
    shifts: np.ndarray  # what moves each language's threshold to THRESHOLD

    def language(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes)
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[rows[:, 0]], 0)])
        return (sums[ends] - sums[ends - sizes]).argmax(1)

    def probabilities(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.network.scores(rows, sizes) + self.shifts[self.language(rows, sizes)])))


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float | None:
    """The log-odds that part toxic texts from others with the best F1: halfway
    between the neighbours. Of each score, ``texts`` have it and ``toxic`` of
    them are toxic. None if there are too few of either kind."""
    if toxic.sum() < 3 or (texts - toxic).sum() < 3:
        return None
    scores, where = np.unique(-scores, return_inverse=True)
    hits, taken = (np.cumsum(np.bincount(where, n)) for n in (toxic, texts))
    k = int((2 * hits / (taken + hits[-1])).argmax())
    after = scores[k + 1] if k + 1 < len(scores) else scores[k] + 1
    return -float(scores[k] + after) / 2


def first_network(docs: DataFrame, known: DataFrame, sizes: dict[int, int], key: str) -> Network | None:
    """A network to start from. Its texts are drawn by ids and labels alone; then
    only they are fetched, where they lie."""
    share = F.when(F.col("toxic") == 1, min(1.0, TOXIC / sizes[1])).otherwise(min(1.0, CLEAN / sizes[0]))
    drawn = known.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))

    def prepared(batches):
        for batch in slices(batches):
            rows, sizes = features_of(batch.column("text"))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([rows[b - n:b].astype("<u2").tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                ["toxic", "rows"])

    found = (docs.join(F.broadcast(drawn.select(key, "toxic")), key).select("text", "toxic")
             .mapInArrow(prepared, "toxic INT, rows BINARY").collect())
    if len({r.toxic for r in found}) < 2:
        return None
    found.sort(key=lambda r: (zlib.crc32(r.rows), r.toxic))  # the order in which rows arrive doesn't matter
    network = Network()
    network.start([np.frombuffer(r.rows, "<u2").reshape(-1, len(BEGINNINGS)) for r in found], np.array([r.toxic for r in found]))
    return network


def learn_all(docs: DataFrame, known: DataFrame, sizes: dict[int, int], names: list[str], network: Network,
              key: str) -> np.ndarray:
    """Train ``network`` on all texts of ``docs`` that are ``known``. Returns how
    often each word row occurs in each language.

    Every partition trains a copy, in an order given by the ids. Copies and counts
    are added up in pieces, so that no task holds those of all partitions.
    """
    parts = -(-sum(sizes.values()) // TEXTS_PER_COPY)
    weights = class_weights(sizes[1] / sum(sizes.values()))
    spoken = {name: k for k, name in enumerate(names)}
    shared = docs.sparkSession.sparkContext.broadcast(network)
    piece = 4096

    def trained(batches):
        own, learnt, counts = copy.deepcopy(shared.value), 0, np.zeros((len(names), BUCKETS))
        for batch in slices(batches, 2 << 20):
            rows, sizes = features_of(batch.column("text"))
            ends = np.cumsum(sizes)
            toxic = batch.column("toxic").to_numpy()
            lang = np.array([spoken[name] for name in batch.column("lang").to_pylist()])
            np.add.at(counts.ravel(), np.repeat(lang, sizes) * BUCKETS + rows[:, 0], 1)
            for k in range(0, len(sizes), BATCH):
                n = sizes[k:k + BATCH]
                own.step(rows[ends[k] - n[0]:ends[k + len(n) - 1]], n, toxic[k:k + BATCH], weights[toxic[k:k + BATCH]])
            learnt += len(sizes)
        if learnt:
            values = np.concatenate([[learnt], *(p.ravel() * float(learnt) for p in own.parts()), counts.ravel()])
            cuts = range(0, len(values), piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(cuts)), pa.int32()), pa.array([values[k:k + piece].tobytes() for k in cuts], pa.binary())],
                ["piece", "numbers"])

    def added(table):
        total = sum(np.frombuffer(b.as_py()) for b in table.column("numbers"))
        return pa.table({"piece": table.column("piece")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    rows = (docs.repartition(parts, key).join(known.select(key, "toxic").repartition(parts, key).hint("shuffle_hash"), key)
            .sortWithinPartitions(F.xxhash64(key, F.lit("order")), F.xxhash64("text"), "toxic").select("text", "toxic", "lang")
            .mapInArrow(trained, "piece INT, numbers BINARY")
            .groupBy("piece").applyInArrow(added, "piece INT, numbers BINARY").collect())
    values = np.concatenate([np.frombuffer(r.numbers) for r in sorted(rows, key=lambda r: r.piece)])
    at = 1
    for p in network.parts():
        p[...] = (values[at:at + p.size] / values[0]).reshape(p.shape)
        at += p.size
    return values[at:].reshape(len(names), BUCKETS).T


def thresholds(docs: DataFrame, known: DataFrame, names: list[str], network: Network, key: str) -> np.ndarray:
    """The best threshold of each language over all texts of ``docs`` that are
    ``known``. Log-odds are counted in steps of a hundredth."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches):
        for batch in slices(batches, 2 << 20):
            odds = np.clip(shared.value.scores(*features_of(batch.column("text"))), -100, 100)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("lang"), pa.array(np.rint(odds * 100).astype(np.int32))], [key, "lang", "odds"])

    found = (docs.select(key, "lang", "text").mapInArrow(scored, f"`{key}` {dict(docs.dtypes)[key]}, lang STRING, odds INT")
             .join(known.select(key, "toxic"), key).groupBy("lang", "odds")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect())
    odds, toxic, texts = np.array([(r.odds, r.toxic, r.texts) for r in found], float).reshape(-1, 3).T
    lang = np.array([r.lang for r in found])
    overall = best_threshold(odds / 100, toxic, texts) or 0.0
    own = [best_threshold(odds[lang == n] / 100, toxic[lang == n], texts[lang == n]) for n in names]
    return np.array([overall if t is None else t for t in own])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel | None:
    """Learn from all ``docs`` (key, text, lang) that ``labels`` (key, toxic) mark
    by 0 or 1. None if there are no labelled texts of both kinds.

    With under three toxic or three other texts aside or left, none is kept aside:
    all are learnt from, and thresholds are set on them too.
    """
    docs = docs.filter(F.col("text").isNotNull()).select(key, "text", F.coalesce("lang", F.lit("")).alias("lang"))
    aside = F.pmod(F.xxhash64(key, F.lit("aside")), F.lit(5)) == 4
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("toxic"))
    groups = (labels.join(docs.select(key, "lang"), key).groupBy("toxic", "lang", aside.alias("aside"))
              .agg(F.count("*").alias("n")).collect())
    sizes = {(t, a): sum(r.n for r in groups if (r.toxic, r.aside) == (t, a)) for t in (0, 1) for a in (False, True)}
    names = sorted({r.lang for r in groups})
    learnt, kept = (docs.filter(~aside), labels.filter(~aside)), (docs.filter(aside), labels.filter(aside))
    if min(sizes.values()) < 3:
        learnt = kept = docs, labels
        sizes = {(t, False): sizes[t, False] + sizes[t, True] for t in (0, 1)}
    sizes = {t: sizes[t, False] for t in (0, 1)}
    network = first_network(*learnt, sizes, key) if min(sizes.values()) else None
    if network is None:
        return None
    counts = learn_all(*learnt, sizes, names, network, key) + 1
    network.past = []
    shifts = np.log(THRESHOLD / (1 - THRESHOLD)) - thresholds(*kept, names, network, key)
    return ToxicityModel(network, np.log(counts / counts.sum(0)), shifts)


def score(docs: DataFrame, model: ToxicityModel | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, score (0 to 1) and predicted (1 from ``THRESHOLD`` on). Null texts count
    as empty and score like any text without words; without a model all score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in slices(batches, 2 << 20):
            rows, sizes = features_of(batch.column("text"))
            p = shared.value.probabilities(rows, sizes) if shared.value else np.zeros(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(p.astype(float)), pa.array((p >= THRESHOLD).astype(np.int32))],
                [*keep, "score", "predicted"])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(
        scored, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score DOUBLE, predicted INT"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of three quarters of the labelled ones
    (all but fold 2 of 4), marking those of the remaining fold."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", (text_fold("doc_id", 4) == 2).alias("held_out"))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return score(docs, train(docs.filter(~F.col("held_out")), labels), ("doc_id", "held_out"))
