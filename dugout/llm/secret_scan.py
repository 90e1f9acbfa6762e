"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

Beside three patterns, texts are read as source or configuration: every
assignment gives a name and a value, constants are followed to the literal they
stand for, and literals are scored by the names they reach and by how random
they look. A literal that is harmless where it is written is thus still found
when a later line hands it to a password.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents, slices

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "named")

# How much a part of a name says that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 3, "apikey": 3,
             "credential": 3, "credentials": 3, "private": 2, "auth": 2, "signing": 2, "encryption": 2, "access": 1, "api": 1,
             "key": 1, "salt": 1}
MIN_SCORE = 5.0
MIN_LITERAL = 8
# Characters kept of each end of a value, to tell stubs and key headers.
EDGE = 200
KEY_HEADER = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
STUBS = re.compile(r"(?i)^(?:change_?me|your[_-].*|example.*|placeholder|none|null|true|false|x{4,}|\*+|<.*>|\$\{.*\}|%\(.*\)s)$")

SIGN = re.compile(r":=|=>|=(?!=)|:(?![:/])")
# Literals that may run over several lines: three quotes, backticks, and indented blocks after | or >.
LONG_VALUE = re.compile(
    r'''[ \t]*(?:"""((?:[^"\\]|\\.|"(?!""))*)"""|''' r"""'''((?:[^'\\]|\\.|'(?!''))*)'''|"""
    r'''`((?:[^`\\]|\\.)*)`|[|>][+-]?[ \t]*\n([ \t]+)(\S[^\n]*(?:\n\4[^\n]*|\n[ \t]*(?=\n))*))''', re.S)
# A list of quoted literals, which are judged one by one.
LIST, ITEM = re.compile(r"[ \t]*[\[(]\s*"), re.compile(r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')\s*,?\s*""")
VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z_][A-Za-z0-9_.]*)(?![A-Za-z0-9+/=-])|([A-Za-z0-9+/_.=-]+))""")
PLUS = re.compile(r"[ \t]*\+")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
NAME_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")


class Secret(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the part to hide begins


def name_before(text: str, end: int) -> str:
    """The name that ends before an assignment sign, quotes and blanks aside."""
    while end and text[end - 1] in " \t":
        end -= 1
    if end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and text[start - 1] in NAME_LETTERS:
        start -= 1
    return text[start:end]


class Value:
    """What a name stands for: the literals written in its assignment, the values
    of the constants used there, and the letters and both ends of the whole.
    Constants are shared, not copied, so names that grow by themselves stay cheap."""

    def __init__(self):
        self.spans: list[tuple[int, int]] = []
        self.constants: list[Value] = []
        self.letters: Counter = Counter()
        self.edges = ""

    def add(self, letters: Counter, edges: str) -> None:
        for c, n in letters.items():
            self.letters[c] += n
        if self.letters.total() > 1e15:  # only the shares matter for values that double again and again
            self.letters = Counter({c: n / 1e6 for c, n in self.letters.items()})
        edges = self.edges + edges
        self.edges = edges if len(edges) <= 2 * EDGE else edges[:EDGE] + edges[-EDGE:]

    def literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.spans.append((start, end))
            self.add(Counter(text[start:end]), text[start:end])

    def take_spans(self) -> list[tuple[int, int]]:
        """The literals that make up the value, through all constants; each is
        given out once only."""
        found, left = [], [self]
        while left:
            value = left.pop()
            found += value.spans
            left += value.constants
            value.spans, value.constants = [], []
        return found


def assignments(text: str):
    """(name, value) in order, constants followed to what was assigned before."""
    constants: dict[str, Value] = {}
    inside = 0  # end of the last long literal; none is looked for within another
    for sign in SIGN.finditer(text):
        name = name_before(text, sign.start())
        if not name:
            continue
        value, at = Value(), sign.end()
        if at >= inside and (m := LONG_VALUE.match(text, at)):
            inside = m.end()
            value.literal(text, *m.span(m.lastindex))
            constants[name] = value
            yield name, value
            continue
        if m := LIST.match(text, at):
            at = m.end()
            while m := ITEM.match(text, at):
                item, at = Value(), m.end()
                item.literal(text, *m.span(m.lastindex))
                yield name, item
            continue
        while m := VALUE.match(text, at):
            if m[3] is None:
                value.literal(text, *m.span(m.lastindex))
            elif m[3] in constants:
                value.constants.append(constants[m[3]])
                value.add(constants[m[3]].letters, constants[m[3]].edges)
            joined = PLUS.match(text, m.end())
            if not joined:
                break
            at = joined.end()
        if value.letters:
            constants[name] = value
            yield name, value


def sensitivity(name: str) -> int:
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    return sum(SENSITIVE.get(p, 0) for p in {*parts, *map("".join, zip(parts, parts[1:]))})


def randomness(letters: Counter) -> float:
    """Bits of each character, from the literal's own letter counts."""
    n = letters.total()
    return -sum(c / n * math.log2(c / n) for c in letters.values())


def is_secret(name: str, value: Value) -> bool:
    if KEY_HEADER.match(value.edges):
        return True
    weight = min(3, sensitivity(name))
    return weight > 0 and value.letters.total() >= MIN_LITERAL and (weight == 3 or " " not in value.letters) \
        and not STUBS.match(value.edges) and weight + randomness(value.letters) >= MIN_SCORE


def named_literals(text: str) -> set[tuple[int, int]]:
    found = set()
    for name, value in assignments(text):
        if is_secret(name, value):
            found.update(value.take_spans())
    return found


def find_secrets(text: str) -> list[Secret]:
    """All secrets by start, then kind. Literals that a pattern covers already
    are not listed again."""
    found = [Secret(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [Secret(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        found.sort()
        starts, ends = [s.start for s in found], list(accumulate((s.end for s in found), max))
        for a, b in named_literals(text):
            before = bisect_right(starts, a)
            if not before or ends[before - 1] < b:
                found.append(Secret(a, 3, b, a))
    return sorted(found)


def redacted(text: str, secrets: list[Secret], mark: str = "<secret>") -> str:
    """The text with every secret value replaced by ``mark``."""
    out, at = [], 0
    for a, b in sorted((s.value, s.end) for s in secrets):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def listed(secrets: list[Secret]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in secrets)


def scan_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: how many secrets each pattern found, the
    digest of their places, and ``spans`` with all places (kind:start:end in
    characters). A null text counts as empty; other columns are ignored."""
    def scanned(batches):
        for batch in slices(batches):
            found = [find_secrets(t or "") for t in batch.column("text").to_pylist()]
            counts = [[sum(s.kind == k for s in x) for x in found] for k in range(3)]
            base = [hashlib.sha256(listed([s for s in x if s.kind < 3]).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()),
                 pa.array(map(listed, found), pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = dict(docs.select(id_column).dtypes)[id_column]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scanned, f"id {kind}, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, "
                                    "base_sha256 STRING, spans STRING").withColumnRenamed("id", id_column)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by a mark."""
    def hidden(batches):
        for batch in slices(batches):
            texts = [t and redacted(t, find_secrets(t)) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(hidden, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_texts(read_documents(spark, folder))
