"""Repair of conversations whose turns are missing, blank, repeated or cut off.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in alternation, ending with the assistant. The cheapest
edits that get there are found by iterative-deepening A*: depth-first search
in letter order under a cost bound that rises until a path is accepted. States
that failed are remembered with the budget they had left, so none is searched
twice in vain. The estimate of the remaining cost is the exact cost of an
easier task, in which a conversation may end after any turn; it is at most
four short, so five bounds suffice whatever the length.

Edits, each with a letter of the ``audit``: D deletes a turn (3), I inserts an
empty user or assistant turn (2), K keeps a turn (0), R gives a turn the other
role (2). Blank and repeated turns must go; a turn that ends without ``.``,
``!`` or ``?`` costs 1 more if it stays.

Texts are only streamed through a task, in order; the search holds some thirty
bytes for each turn of one conversation, whose audit is one value anyway.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dugout.llm.texts import BLANKS

DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = b"DIKR"
COSTS = (3, 2, 0, 2)
# Where a conversation stands: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
# Row codes are the role (system, user, assistant, other) plus four times the fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
NO_ROW = 16

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reply(state: int) -> int:
    """The user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def _steps(state: int, row: int) -> list[tuple[int, int, int]]:
    """Edits possible at a row, as (letter, cost, next state)."""
    insert = (INSERT, COSTS[INSERT], _reply(state))
    if row == NO_ROW:
        return [insert]
    fault, role = divmod(row, 4)
    steps = [(DELETE, COSTS[DELETE], state), insert]
    if fault in (SOUND, TRUNCATED):
        turn = role + 1
        if turn == _reply(state) or (turn == SYSTEM and state == START):
            steps.append((KEEP, COSTS[KEEP] + fault, turn))
        steps.append((REROLE, COSTS[REROLE] + fault, _reply(state)))
    return steps


STEPS = [[_steps(state, row) for row in range(NO_ROW + 1)] for state in range(4)]


def _least_costs(rows: bytes) -> np.ndarray:
    """For each row and state, the least cost of all edits from there on if a
    conversation may end after any turn. Four values a row."""
    least = np.zeros((len(rows) + 1, 4), np.int32)
    after, seen = (0, 0, 0, 0), {}
    for at in range(len(rows) - 1, -1, -1):
        # Only differences between states matter, and few of them ever occur.
        low = min(after)
        key = (rows[at], *(x - low for x in after))
        if key not in seen:
            on = [min(cost + key[1 + to] for letter, cost, to in STEPS[state][rows[at]] if letter != INSERT)
                  for state in range(4)]
            one = [min(on[s], COSTS[INSERT] + on[_reply(s)]) for s in range(4)]
            seen[key] = [min(on[s], COSTS[INSERT] + one[_reply(s)]) for s in range(4)]
        after = tuple(low + x for x in seen[key])
        least[at] = after
    return least


def cheapest_edits(rows: bytes) -> tuple[int, bytes]:
    """Cost and letters of the cheapest edits of one conversation's row codes;
    of equally cheap ones, the first in letter order."""
    least = _least_costs(rows).ravel().tolist() if len(rows) < 100_000 else _least_costs(rows).ravel()
    failed = bytearray(len(least))
    bound = int(least[START])
    while True:
        path = _search(rows, least, failed, bound)
        if path is not None:
            return bound, path.translate(bytes.maketrans(bytes(range(4)), LETTERS))
        bound += 1


def _search(rows: bytes, least, failed: bytearray, bound: int) -> bytearray | None:
    """The first accepted path of ``bound`` at most. ``failed`` holds, for each
    row and state, one more than the slack with which a search from there failed."""
    size, at, state, left, first = len(rows), 0, START, bound, 0
    path, states = bytearray(), bytearray()
    while at < size or state not in ENDS:
        for letter, cost, to in STEPS[state][rows[at] if at < size else NO_ROW]:
            if letter < first:
                continue
            place = 4 * (at + (letter != INSERT)) + to
            slack = left - cost - least[place]
            if slack >= 0 and failed[place] <= slack:
                path.append(letter)
                states.append(state)
                at, state, left, first = place // 4, to, left - cost, 0
                break
        else:
            failed[4 * at + state] = left - least[4 * at + state] + 1
            if not path:
                return None
            letter, state = path.pop(), states.pop()
            at -= letter != INSERT
            left += next(c for x, c, _ in STEPS[state][rows[at] if at < size else NO_ROW] if x == letter)
            first = letter + 1
    return path


def _summary(rows: np.ndarray, turns: np.ndarray) -> tuple:
    """Faults, cheapest edits and audit of one conversation. ``turns`` are its
    turn numbers in order, without nulls."""
    roles, faults = rows % 4 + 1, np.bincount(rows // 4, minlength=4)
    before, now = roles[:-1], roles[1:]
    legal = ((now == USER) & (before != USER) & (before < 4)) | ((now == ASSISTANT) & (before == USER))
    gaps = int(turns[-1]) - int(turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
    cost, audit = cheapest_edits(rows.tobytes())
    return (gaps, int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]),
            int(len(now) - np.count_nonzero(legal)), cost, audit.decode())


def _summaries(batches):
    """Conversation id and summary of each conversation in a stream of ordered rows."""
    conv, rows, turns = None, [], []
    for batch in batches:
        codes = batch.column("code").to_numpy(zero_copy_only=False).astype(np.uint8)
        turn = batch.column("turn")
        real = turn.is_valid().to_numpy(zero_copy_only=False)
        number = turn.fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(batch.column("place").to_numpy(zero_copy_only=False) == 1).tolist()
        cuts = [0, *starts, batch.num_rows]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i:
                if rows:
                    yield conv, *_summary(np.concatenate(rows), np.concatenate(turns))
                conv, rows, turns = batch.column("conv_id")[a].as_py(), [], []
            rows.append(codes[a:b])
            turns.append(number[a:b][real[a:b]])
    if rows:
        yield conv, *_summary(np.concatenate(rows), np.concatenate(turns))


class _Repaired:
    """SHA-256 of a repaired conversation, whose rows arrive one by one."""

    def __init__(self, audit: str):
        self.audit, self.done, self.state, self.lines = audit, 0, START, 0
        self.digest = hashlib.sha256()

    def _edit(self, role: str, text: str) -> None:
        letter = self.audit[self.done]
        self.done += 1
        if letter == "D":
            return
        if letter == "K":
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        else:
            self.state = _reply(self.state)
            role = "user" if self.state == USER else "assistant"
        self.digest.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines += 1

    def inserts(self) -> None:
        while self.audit[self.done:self.done + 1] == "I":
            self._edit("", "")

    def row(self, role: str, text: str) -> None:
        self.inserts()
        self._edit(role, text)


def _digests(batches):
    """Conversation id, summary and digest from a stream in which the summary of
    each conversation comes before its rows."""
    head = repaired = None
    for batch in batches:
        convs, audits, roles, texts = (
            batch.column(c) for c in ("conv_id", "audit", "role", "text"))
        audits, roles, texts = audits.to_pylist(), roles.to_pylist(), texts.to_pylist()
        for i, audit in enumerate(audits):
            if audit is None:
                repaired.row(roles[i], texts[i])
                continue
            if head:
                repaired.inserts()
                yield *head, repaired.digest.hexdigest()
            head = (convs[i].as_py(), *(batch.column(c)[i].as_py() for c in COUNTS), audit)
            repaired = _Repaired(audit)
    if head:
        repaired.inserts()
        yield *head, repaired.digest.hexdigest()


def _stream(rows: DataFrame, find, schema: StructType) -> DataFrame:
    """``find`` over the record batches of each task; it yields tuples of ``schema``."""
    fields = [(f.name, to_arrow_type(f.dataType)) for f in schema]

    def run(batches):
        found = find(b for b in batches if b.num_rows)
        while some := list(itertools.islice(found, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(zip(*some), fields)], [n for n, _ in fields])

    return rows.mapInArrow(run, schema)


def _row_code(role: Column, text: Column, copy: Column) -> Column:
    """A row's role and first fault in one number."""
    shown = F.rtrim(F.translate(text, BLANKS, " " * len(BLANKS)))
    fault = (F.when(shown == "", BLANK).when(copy > 1, DUPLICATE)
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (kind + 4 * fault).cast("int")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. A null
    role or text counts as one space, and a null turn comes before all others.
    Rows of the same turn are taken by role and text; of repeated rows the first
    is no duplicate. A role counts by its first letter (s, u or a).

    Returns conv_id; gaps, the turn numbers missing between the first and last;
    the number of blank, duplicate and truncated rows (a row's first fault
    counts) and of illegal neighbours (not system-user, user-assistant or
    assistant-user); cost and audit of the edits; and repaired_sha256, the
    digest of the repaired ``role:text`` lines. No rows give an empty result.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    whole = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce(F.col("role"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text"), F.lit(" ")).alias("text"))
    # Both windows find the rows of a conversation together after one shuffle.
    placed = (whole.repartition("conv_id")
              .withColumn("copy", F.row_number().over(
                  Window.partitionBy("conv_id", "role", "text").orderBy(order[0])))
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("conv_id").orderBy(*order, "copy"))))
    codes = placed.select("conv_id", "turn", "place",
                          _row_code(F.col("role"), F.col("text"), F.col("copy")).alias("code"))
    report = StructType([rows.schema["conv_id"], *(StructField(c, LongType()) for c in COUNTS),
                         StructField("audit", StringType())])
    audits = _stream(codes.sortWithinPartitions("conv_id", "place"), _summaries, report)
    both = audits.unionByName(whole, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    return _stream(ordered, _digests, StructType([*report, StructField("repaired_sha256", StringType())]))
