"""The corpus pipeline stage by stage and as a whole, and the folds of the models.

All texts are made up for the tests, the credentials among them too.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dugout.llm import language_id, ngram_scores, toxicity

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
WORDS = ("river stone market winter garden letter window bridge morning paper train village music "
         "doctor island summer kitchen forest travel history teacher engine silver number").split()
ITEM = "A baker fills seven trays with warm rolls and sells half of them before the bell rings at noon"


def prose(seed, size=60):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(size // 10)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty clean texts, and one or more rows for each stage to act on."""
    rows = [(k, prose(k), "en", "web") for k in range(60)]
    rows += [(100, prose(3), "en", "web"), (101, prose(4), None, None),
             (102, "same words again and again " * 40, "en", "web"), (103, None, None, None), (104, "", "en", None),
             (105, f"{prose(105)} {ITEM}. {prose(106)}", "en", "web"),
             (106, f'{prose(107)}\npassword = "Zk39x-mQ71vB-tt20"\n{prose(108)}', "en", "web")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id BIGINT, text STRING").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(0, 60, 2)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{path}/labels.parquet")
    return path


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("stage, gone", [
    (corpus_pipeline.quality, {102, 103, 104}),
    (corpus_pipeline.near_duplicates, {100, 101, 104}),
    (corpus_pipeline.benchmark_leaks, {105}),
    (corpus_pipeline.secrets, set())])
def test_stages_drop_what_they_name_and_keep_the_rest_whole(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(docs) - ids(left) == gone
    texts = {r.doc_id: r.text for r in docs.collect()}
    changed = {r.doc_id for r in left.collect() if r.text != texts[r.doc_id]}
    assert changed == ({106} if stage is corpus_pipeline.secrets else set())


def test_the_whole_run_encodes_what_all_stages_kept(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(60), 106}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for k in range(60):
        want = np.array(library.encode(prose(k), add_special_tokens=False).ids, "<u4")
        assert rows[k].n_tokens == len(want)
        assert rows[k].ids_sha256 == hashlib.sha256(want.tobytes()).hexdigest()


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS), folder).count() == 0


@pytest.mark.parametrize("scores, folds, held", [
    (ngram_scores.held_out_scores, 5, 1), (language_id.document_languages, 5, 0), (toxicity.document_toxicity, 4, 2)])
def test_held_out_rows_follow_the_checksum_of_the_id(spark, folder, scores, folds, held):
    rows = scores(spark, folder).select("doc_id", "held_out").collect()
    assert len(rows) == 67
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
