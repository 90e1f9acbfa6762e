"""Language identification by sparse logistic regression on letter n-grams.

Texts become TF-IDF vectors of hashed letter pairs and triples. Document
frequencies are counted over all training rows. The weights are learned by
follow-the-regularised-leader with an elastic-net penalty on a sample: of each
language an equal part of ``SAMPLE`` texts in the mean, but ``LEAST`` at least, or all
it has. So every language is learned, however rare. A temperature fitted on texts kept aside turns
scores into probabilities.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents, slices, text_fold

SIZE = 1 << 14
SAMPLE, LEAST = 6000, 100
EPOCHS = 3
RATE, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"


@functools.cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def counts_of(texts: list[str | None], rows: int = 64):
    """Blocks of (counts of hashed n-grams for each text, whether it has letters)."""
    is_letter = letters()
    for first in range(0, len(texts), rows):
        low = [" " + (t or "").lower() + " " for t in texts[first:first + rows]]
        codes = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = codes * is_letter[codes]
        sizes = np.fromiter(map(len, low), np.int64, len(low))
        row = np.repeat(np.arange(len(low), dtype=np.int64) * SIZE, sizes)
        found = np.zeros(len(low) * SIZE, np.int64)
        mixed = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        some = (codes[:-1] | codes[1:]) > 0
        found += np.bincount((row[:-1] + (mixed >> np.uint32(18)))[some], minlength=len(found))
        mixed = mixed[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        some = codes[1:-1] > 0
        found += np.bincount((row[1:-1] + (mixed >> np.uint32(18)))[some], minlength=len(found))
        yield found.reshape(-1, SIZE), np.add.reduceat(codes > 0, np.cumsum(sizes) - sizes) > 0


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors with logarithmic term frequencies."""
    x = np.log1p(counts.astype(np.float32)) * rarity
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)


class LanguageModel(NamedTuple):
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(weighted(counts, self.rarity) @ self.weights / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each n-gram occurs, and last the number of texts."""
    def counted(batches):
        total = np.zeros(SIZE + 1, np.int64)
        for batch in slices(batches):
            for counts, _ in counts_of(batch.column("text").to_pylist()):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "n"])

    found = np.zeros(SIZE + 1)
    for r in docs.select("text").mapInArrow(counted, "gram BIGINT, n BIGINT").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        found[r.gram] = r.n
    return found


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights by FTRL-proximal: one step for each text, zero wherever a weight's
    evidence stays under the L1 penalty."""
    z, n = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))
    solve = lambda z, n: np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / RATE + L2))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, x = rows[k]
            w = solve(z[at], n[at])
            error = softmax(x @ w)
            error[labels[k]] -= 1
            g = x[:, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / RATE * w
            n[at] = more
    return solve(z, n)


def train(docs: DataFrame, language: str = "lang", key: str = "doc_id") -> LanguageModel | None:
    """Learn from ``text`` and ``language`` of all rows that have both."""
    docs = docs.filter(F.col("text").isNotNull() & F.col(language).isNotNull())
    frequency = document_frequencies(docs)
    total = frequency[-1]
    rarity = np.log((1 + total) / (1 + frequency[:-1])).astype(np.float32) + 1

    def vectors(batches):
        for batch in slices(batches):
            counts = np.concatenate([c for c, _ in counts_of(batch.column("text").to_pylist())])
            at = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([a.astype("<u2").tobytes() for a in at], pa.binary()),
                 pa.array([c[a].astype("<u4").tobytes() for c, a in zip(counts, at)], pa.binary())],
                ["label", "grams", "counts"])

    sizes = {r.label: r.n for r in docs.groupBy(F.col(language).alias("label")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    each = max(LEAST, SAMPLE / len(sizes))
    share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, each / n))))[F.col(language)]
    drawn = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    rows = (docs.filter(drawn).select("text", F.col(language).alias("label"))
            .mapInArrow(vectors, "label STRING, grams BINARY, counts BINARY").collect())
    rows.sort(key=lambda r: (r.label, r.grams, r.counts))
    languages = sorted({r.label for r in rows})
    if not languages:
        return None
    labels = np.array([languages.index(r.label) for r in rows])
    sparse = []
    for r in rows:
        at = np.frombuffer(r.grams, "<u2").astype(np.int64)
        sparse.append((at, weighted(np.frombuffer(r.counts, "<u4")[None], rarity[at])[0].astype(float)))
    aside = (np.arange(len(rows)) - np.searchsorted(labels, labels)) % 5 == 4  # never a language's only text
    weights = follow_the_leader([s for s, a in zip(sparse, aside) if not a], labels[~aside], len(languages))
    scores = np.array([sparse[k][1] @ weights[sparse[k][0]] for k in np.flatnonzero(aside)]).reshape(-1, len(languages))
    chosen = labels[aside]
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(chosen)), chosen] + 1e-12).sum()
    temperature = min(np.geomspace(0.05, 5, 60), key=loss) if len(chosen) else 1.0
    return LanguageModel(languages, rarity, weights.astype(np.float32), float(temperature))


def predict(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, lang_pred and score (the probability of that language). Null texts
    and texts without a letter are ``und`` with score 0; so are all without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        model = shared.value
        for batch in slices(batches):
            names, scores = [], []
            for counts, any_letter in counts_of(batch.column("text").to_pylist()):
                p = model.probabilities(counts) if model else np.zeros((len(counts), 1))
                best = p.argmax(1)
                names += [model.languages[b] if ok and model else UNKNOWN for b, ok in zip(best, any_letter)]
                scores += np.where(any_letter, p.max(1), 0.0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names), pa.array(scores)], [*keep, "lang_pred", "score"])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(
        predicted, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "lang_pred STRING, score DOUBLE"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model of four fifths of
    them (all but fold 0 of 5), marking those it has not seen."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", (text_fold("doc_id", 5) == 0).alias("held_out"))
    return predict(docs, train(docs.filter(~F.col("held_out"))), ("doc_id", "held_out"))
