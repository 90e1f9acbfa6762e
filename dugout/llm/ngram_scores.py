"""N-gram language model in Elias-Fano tries, and document scores from it.

Training counts n-grams of whole texts in the tasks that read them and deals
the counts out by first word, those of frequent first words by the second word too,
so that no group grows with one word. Each group becomes one trie file in the shared
folder with a level for each length. Monotone pointers say where an entry's
children lie in the next level. A child's key is its place among them as the
next word's hash foretells it, so keys rise evenly along the level and a child
is found by a short successor search within its context. Levels carry quantised
discounted probabilities and back-off weights. Scoring tasks map the files and look up all n-grams of a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm import elias_fano
from dugout.llm.mapped import SharedFolder, open_arrays, write_arrays
from dugout.llm.texts import (lower_ascii, read_documents, slices, text_bytes, text_fold, word_bounds,
                              word_hashes)
from dugout.session import scratch_path

# The longest n-grams: 2 or 3.
ORDER = 3
DISCOUNT = 0.75
# Log10 of probabilities and weights is kept in steps of this size, one byte each.
STEP = 1 / 32
BEGIN, END = np.uint64(1), np.uint64(2)
HALF = np.uint64(32)
FLUSH = 2_000_000
# Text for each trie file, and texts in the sample that shows which first words are frequent.
GROUP_BYTES = 64 << 20
SAMPLE = 4000


def token_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's tokens with a begin and an end mark around them,
    end to end, and how many each text has with both marks."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets)
    first = np.searchsorted(starts, offsets[:-1])
    words = np.diff(np.append(first, len(starts)))
    out = np.empty(len(starts) + 2 * len(words), np.uint64)
    begin = np.cumsum(words + 2) - (words + 2)
    inner = np.ones(len(out), bool)
    inner[begin] = inner[begin + words + 1] = False
    out[begin], out[begin + words + 1] = BEGIN, END
    out[inner] = np.maximum(word_hashes(data, starts, ends), np.uint64(3))
    return out, words + 2


def following(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The next ``ORDER - 1`` tokens of each token as 32 bits each, 0 past the text's end."""
    short = np.maximum(tokens >> HALF, np.uint64(1))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(tokens)) - 1
    one = np.where(left >= 1, np.append(short[1:], np.uint64(0)), np.uint64(0))
    if ORDER < 3:
        return one << HALF
    two = np.where(left >= 2, np.append(short[2:], np.zeros(2, np.uint64))[:len(tokens)], np.uint64(0))
    return one << HALF | two


def summed(first: np.ndarray, tail: np.ndarray, counts: np.ndarray):
    """Sort by (first, tail) and add up equal pairs."""
    order = np.lexsort((tail, first))
    first, tail = first[order], tail[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (tail[1:] != tail[:-1])
    at = np.flatnonzero(new)
    return first[at], tail[at], np.add.reduceat(counts[order], at, dtype=np.int64)


class Layout:
    """How n-grams are dealt out to ``groups``: by their first word, or by their
    first two if the first is one of ``split`` (sorted hashes)."""

    def __init__(self, groups: int, split: np.ndarray):
        self.groups, self.split = groups, split

    def places(self, first: np.ndarray) -> np.ndarray:
        """Each word's place in ``split``, or -1."""
        if not len(self.split):
            return np.full(len(first), -1)
        at = np.minimum(np.searchsorted(self.split, first), len(self.split) - 1)
        return np.where(self.split[at] == first, at, -1)

    def group_of(self, first: np.ndarray, tail: np.ndarray) -> np.ndarray:
        second = np.where(self.places(first) >= 0, tail >> HALF, np.uint64(0))
        return ((first + second) % np.uint64(self.groups)).astype(np.int64)


def plan_layout(docs: DataFrame) -> Layout:
    """A group for each ``GROUP_BYTES`` of text, and two at least for each shuffle
    partition of the session, as a task holds one at a time.

    About ``SAMPLE`` texts show which words start over a quarter of a group's
    share of all n-grams. They decide only where n-grams lie, never a score."""
    spark = docs.sparkSession
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), (size or 0) // GROUP_BYTES)

    def frequent(batches):
        for batch in slices(batches):
            words, counts = np.unique(token_rows(batch.column("text"))[0], return_counts=True)
            total = counts.sum()
            often = counts * 8 * groups > total
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words[often], np.uint64(0)).view(np.int64)), pa.array(np.append(counts[often], total))],
                ["word", "n"])

    some = docs.select("text").sample(min(1.0, SAMPLE / max(1, rows)), seed=0)
    counts = some.mapInArrow(frequent, "word BIGINT, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("word") == 0, F.col("n"))).over(Window.partitionBy())
    found = counts.withColumn("total", total).filter(F.col("n") * 4 * groups > F.col("total")).filter("word <> 0").collect()
    return Layout(groups, np.sort(np.array([r.word for r in found], np.int64).view(np.uint64)))


def count_ngrams(docs: DataFrame, layout: Layout) -> DataFrame:
    """Packed n-gram counts: for each task and group, first words, the two
    words after them, and counts."""
    def packed(first, tail, counts):
        first, tail, counts = summed(first, tail, counts)
        group = layout.group_of(first, tail)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(layout.groups + 1))
        used = np.flatnonzero(np.diff(cuts))
        cut = lambda a: [a[order[cuts[g]:cuts[g + 1]]].tobytes() for g in used]
        firsts, runs = [], []
        for g in used:
            values, sizes = np.unique(first[order[cuts[g]:cuts[g + 1]]], return_counts=True)
            firsts.append(values.tobytes())
            runs.append(sizes.astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(x, pa.binary()) for x in
                                           (firsts, runs, cut(tail), cut(counts.astype(np.uint32))))],
            ["group", "first", "runs", "tail", "counts"])

    def counted(batches):
        held, size = [], 0
        for batch in slices(batches):
            tokens, sizes = token_rows(batch.column("text"))
            held.append((tokens, following(tokens, sizes)))
            size += len(tokens)
            if size >= FLUSH:
                yield packed(*map(np.concatenate, zip(*held)), np.ones(size, np.int64))
                held, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*held)), np.ones(size, np.int64))

    return docs.select("text").mapInArrow(
        counted, "group INT, first BINARY, runs BINARY, tail BINARY, counts BINARY")


def quantised(values: np.ndarray) -> np.ndarray:
    """Log10 in whole steps, rounded down so that no probability is overstated."""
    return np.clip(np.ceil(-np.log10(values) / STEP - 1e-9), 0, 255).astype(np.uint8)


def child_key(pointers: np.ndarray, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A child's key: the range of its parent's children, scaled by the hash of
    the child's word."""
    start = pointers[parents].astype(np.uint64)
    return (start << HALF) + words * (pointers[parents + 1] - start)


def build_trie(first: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Levels of one group from its sorted distinct n-grams."""
    arrays: dict[str, np.ndarray] = {}
    keys, owner = first, None
    del first  # the arrays of a frequent word are large; none is held longer than needed
    for level in (1, 2, 3):
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(new)
        total = np.add.reduceat(counts, at) if len(at) else np.zeros(0, np.int64)
        if level == 1:
            arrays["count"], coded, universe = total, keys[at], 1 << 64
        else:
            parents = len(arrays[f"weight{level - 1}"])
            of = owner[at]
            seen = np.bincount(of, total, parents)
            kinds = np.bincount(of, minlength=parents)
            pointers = arrays[f"children{level - 1}"] = np.concatenate([[0], np.cumsum(kinds)]).astype(np.uint32)
            coded, universe = child_key(pointers, of, keys[at] & np.uint64(0xFFFFFFFF)), max(1, len(at)) << 32
            arrays[f"weight{level - 1}"] = quantised(np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0))
            arrays[f"share{level}"] = quantised((total - DISCOUNT) / seen[of])
        arrays |= {f"{name}{level}": a for name, a in elias_fano.pack(coded, universe).items()}
        if level == 3:
            break
        arrays[f"weight{level}"] = np.zeros(len(at), np.uint8)
        place = np.cumsum(new) - 1
        word = tail >> HALF if level == 1 else tail & np.uint64(0xFFFFFFFF)
        real = word > 0
        owner, tail, counts, word = place[real], tail[real], counts[real], word[real]
        del keys, place, coded, new, real
        keys = owner.astype(np.uint64) << HALF | word
    return arrays


class NgramModel:
    """Where the trie files lie, the totals of the training tokens, and over all
    files how often each split first word occurs and how many words follow it."""

    def __init__(self, files: SharedFolder | None, layout: Layout, groups: set[int], tokens: int, types: int,
                 counts: np.ndarray, kinds: np.ndarray):
        self.files, self.layout, self.groups, self.tokens, self.types = files, layout, groups, tokens, types
        self.counts, self.kinds = counts, kinds


def train(docs: DataFrame) -> NgramModel:
    """Count the n-grams of ``text`` over all rows and write the tries."""
    spark = docs.sparkSession
    layout = plan_layout(docs)
    folder = scratch_path(spark, "ngram-model")

    def built(key, table):
        group = key[0].as_py()
        parts = [[np.frombuffer(x.as_py(), kind) for x in table.column(name)]
                 for name, kind in (("first", "<u8"), ("runs", "<u4"), ("tail", "<u8"), ("counts", "<u4"))]
        first, tail, counts = summed(np.concatenate([np.repeat(f, r) for f, r in zip(parts[0], parts[1])]),
                                     np.concatenate(parts[2]), np.concatenate(parts[3]))
        del parts
        words = first[np.append(True, first[1:] != first[:-1])]
        trie = build_trie(first, tail, counts)
        write_arrays(f"{folder}/{group}", trie)
        count, kinds, place = trie["count"], np.diff(trie["children1"].astype(np.int64)), layout.places(words)
        split = place >= 0
        whole = ~split & (words != BEGIN)
        return pa.table({"group": np.full(1 + split.sum(), group), "place": np.append(-1, place[split]),
                         "n": np.append(count[whole].sum(), count[split]), "kinds": np.append(whole.sum(), kinds[split])})

    made = {r.place: r for r in count_ngrams(docs, layout).groupBy("group").applyInArrow(
        built, "group BIGINT, place BIGINT, n BIGINT, kinds BIGINT").groupBy("place").agg(
        F.sum("n").alias("n"), F.sum("kinds").alias("kinds"),
        F.collect_set(F.when(F.col("place") < 0, F.col("group"))).alias("groups")).collect()}
    rest = made.pop(-1, None)
    counts, kinds = np.zeros((2, len(layout.split)), np.int64)
    for place, r in made.items():
        counts[place], kinds[place] = r.n, r.kinds
    words = layout.split != BEGIN
    return NgramModel(SharedFolder(spark, folder) if rest else None, layout, set(rest.groups) if rest else set(),
                      (rest.n if rest else 0) + int(counts[words].sum()),
                      (rest.kinds if rest else 0) + int((counts[words] > 0).sum()), counts, kinds)


def look_up(model: NgramModel, tries: dict, tokens: np.ndarray, sizes: np.ndarray):
    """For each token: its count, its discounted share after one and after two
    words, and the weights that contexts ending with it give to shorter ones."""
    n = len(tokens)
    tail = following(tokens, sizes)
    count = np.zeros(n, np.int64)
    share = np.zeros((2, n))
    weight = np.ones((2, n))
    group = model.layout.group_of(tokens, tail)
    split = model.layout.places(tokens)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(model.layout.groups + 1))
    real = lambda codes: 10.0 ** (-STEP * codes)
    for g in model.groups:
        at = order[cuts[g]:cuts[g + 1]]
        if not len(at):
            continue
        if g not in tries:
            whole = open_arrays(model.files.file(str(g)))
            levels = [{k: whole[f"{k}{level}"] for k in ("shape", "high", "low", "ahead")} for level in (1, 2, 3)]
            tries[g] = whole, levels
        whole, levels = tries[g]
        place = elias_fano.find(levels[0], tokens[at])
        at, place = at[place >= 0], place[place >= 0]
        count[at], weight[0, at] = whole["count"][place], real(whole["weight1"][place])
        for level in range(2, ORDER + 1):
            word = tail[at] >> HALF if level == 2 else tail[at] & np.uint64(0xFFFFFFFF)
            pointers = whole[f"children{level - 1}"]
            some = (word > 0) & (pointers[place + 1] > pointers[place])
            at, place, word = at[some], place[some], word[some]
            found = elias_fano.find(levels[level - 1], child_key(pointers, place, word))
            at, place = at[found >= 0], found[found >= 0]
            share[level - 2, at + level - 1] = real(whole[f"share{level}"][place])
            if level == 2:
                weight[1, at + 1] = real(whole["weight2"][place])
    # A file knows its own part of a split word; shares and weights are of the whole.
    at = np.flatnonzero(split >= 0)
    at = at[model.counts[split[at]] > 0]
    whole = model.counts[split[at]]
    inner = at + 1 < n
    share[0, at[inner] + 1] *= count[at[inner]] / whole[inner]
    count[at], weight[0, at] = whole, DISCOUNT * model.kinds[split[at]] / whole
    return count, share, weight


def score(docs: DataFrame, model: NgramModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score whole texts: n_tokens (words and the end), n_known, train_tokens,
    base_score (single tokens only) and score, both log10 probabilities.

    A null text is an empty one: just its end is scored. Columns of ``keep``
    are carried along; all others are ignored."""
    tokens_all, floor = model.tokens, model.tokens + 0.5 * (model.types + 1)

    def scored(batches):
        tries: dict = {}
        for batch in slices(batches):
            tokens, sizes = token_rows(batch.column("text"))
            count, share, weight = look_up(model, tries, tokens, sizes)
            single = (count + 0.5) / floor
            after = lambda w: np.append(1.0, w[:-1])
            two = share[0] + after(weight[0]) * single
            three = share[1] + after(weight[1]) * two
            begin = np.cumsum(sizes) - sizes
            second = begin + 1
            three[second] = two[second]  # only the begin mark stands before the first token
            single[begin] = three[begin] = 1.0
            count[begin] = 0
            values = [sizes - 1, np.add.reduceat((count > 0).astype(np.int64), begin),
                      np.full(len(sizes), tokens_all), np.add.reduceat(np.log10(single), begin),
                      np.add.reduceat(np.log10(three), begin)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *map(pa.array, values)],
                [*keep, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(
        scored, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "n_tokens BIGINT, n_known BIGINT, "
                           "train_tokens BIGINT, base_score DOUBLE, score DOUBLE"]))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them (all but fold 1
    of 5), marking those that the model has not seen."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", (text_fold("doc_id", 5) == 1).alias("held_out"))
    return score(docs, train(docs.filter(~F.col("held_out"))), ("doc_id", "held_out"))
