"""Repair of conversations: cheapest edits against an exhaustive search, odd rows, digests."""

import hashlib
import heapq
import random
import re

from dugout.llm.turn_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def exhaustive(rows):
    """Every edit sequence in order of cost, then letters, until one is legal."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", turns):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", turns):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, turns + role))
        if at < len(rows):
            fault, role = divmod(rows[at], 4)
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, turns))
            if fault < 2:
                heapq.heappush(heap, (cost + fault, audit + "K", at + 1, turns + "suax"[role]))
                for new in "ua":
                    heapq.heappush(heap, (cost + 2 + fault, audit + "R", at + 1, turns + new))


def test_edits_are_the_cheapest_and_first_in_letter_order():
    rng = random.Random(5)
    for size in range(6):
        for _ in range(60):
            rows = bytes(rng.randrange(16) for _ in range(size))
            cost, audit = cheapest_edits(rows)
            assert (cost, audit.decode()) == exhaustive(rows)


def test_a_very_long_conversation_is_searched_in_few_rounds():
    cost, audit = cheapest_edits(bytes([1, 2, 0, 14] * 30_000))
    assert len(audit) >= 120_000 and cost == 3 * 60_000


def report(spark, rows):
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    return {r["conv_id"]: r.asDict() for r in found.collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    # Invented turns; the column named audit must not get in the way.
    found = report(spark, [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi!", "x"),
        (2, 0, "system", "Be kind.", None), (2, 1, "user", "Why", None), (2, 4, "user", "So?", None),
        (3, None, None, None, None), (3, None, "user", "\t\n", None),
        (4, 7, "user", "Same.", None), (4, 7, "user", "Same.", None), (4, 8, "tool", "Done.", None),
        (None, 1, "assistant", "Alone.", None)])
    assert len(found) == 5
    assert (found[1]["audit"], found[1]["cost"], found[1]["illegal"]) == ("KK", 0, 0)
    assert found[1]["repaired_sha256"] == digest("user:Hello.", "assistant:Hi!")
    assert found[2] | {"repaired_sha256": 0} == {
        "conv_id": 2, "gaps": 2, "blank": 0, "duplicate": 0, "truncated": 1, "illegal": 1, "cost": 3,
        "audit": "KKR", "repaired_sha256": 0}
    assert found[2]["repaired_sha256"] == digest("system:Be kind.", "user:Why", "assistant:So?")
    assert (found[3]["blank"], found[3]["gaps"], found[3]["audit"]) == (2, 0, "DD")
    assert found[3]["repaired_sha256"] == digest()
    assert (found[4]["duplicate"], found[4]["illegal"], found[4]["audit"]) == (1, 2, "KDR")
    assert found[None]["audit"] == "IK" and found[None]["repaired_sha256"] == digest("user:", "assistant:Alone.")


def test_one_conversation_may_hold_most_rows(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", None) for t in range(30_000)]
    rows += [(c, 0, "user", "Hello.", None) for c in range(2, 50)]
    found = report(spark, rows)
    assert found[1]["audit"] == "K" * 30_000 and found[1]["cost"] == 0
    assert found[1]["repaired_sha256"] == digest(*(f"{r}:{x}" for _, _, r, x, _ in rows[:30_000]))
    assert {found[c]["cost"] for c in range(2, 50)} == {2}


def test_no_rows(spark):
    assert report(spark, []) == {}
