"""The digest index: which copies stay, over one and several loads."""

import hashlib
import os

from dugout.llm.digest_index import deduplicate

SCHEMA = "doc_id bigint, text string, keep_id string"


def load(spark, rows, folder):
    found = deduplicate(spark.createDataFrame(rows, SCHEMA), folder, buckets=4)
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_largest_id_of_equal_texts_stays(spark, workdir):
    texts = {1: "One Text", 2: "one text", 3: "ÉTÉ", 4: "été", 5: None, 6: "", 7: "x " * 200_000, 8: "one  text"}
    found = load(spark, [(i, t, "other") for i, t in texts.items()], os.path.join(workdir, "index"))
    keep = {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7, 8: 8}
    lower = {1: "one text", 2: "one text", 3: "ÉtÉ", 4: "été", 5: "", 6: "", 7: texts[7], 8: texts[8]}
    size = {i: list(keep.values()).count(k) for i, k in keep.items()}
    assert found == sorted(
        ((i, keep[i], size[i], i == keep[i], hashlib.sha256(lower[i].encode()).hexdigest()) for i in texts), key=str)


def test_later_loads_meet_what_is_stored(spark, workdir):
    folder = os.path.join(workdir, "index")
    first = load(spark, [(5, "a", None), (4, "A", None), (3, "b", None)], folder)
    second = load(spark, [(9, "a", None), (8, "c", None), (7, "c", None)], folder)
    assert [r[:4] for r in second] == [(7, 8, 2, False), (8, 8, 2, True), (9, 5, 1, False)]
    # A load that is repeated gets the same answer and stores nothing.
    assert load(spark, [(5, "a", None), (4, "A", None), (3, "b", None)], folder) == first
    assert spark.read.parquet(folder).count() == 3


def test_many_copies_and_repeated_rows(spark, workdir):
    rows = [(i, "same", None) for i in range(5_000)] + [(7_000, "once", None)] * 2 + [(None, "no id", None)]
    found = load(spark, rows, os.path.join(workdir, "index"))
    assert len(found) == len(rows)
    assert [r[0] for r in found if r[3]] == [4_999, 7_000, 7_000, None]
    assert {r[2] for r in found if r[1] == 4_999} == {5_000}


def test_no_documents(spark, workdir):
    assert load(spark, [], os.path.join(workdir, "index")) == []
