"""Secret scanning: known shapes of credentials, and literals that are assigned to sensitive names.

Assignments in source code and configuration files are read as pairs of a name
and a literal. A literal reached through another name (``k = "..."`` and later
``password = k``) counts under both names. Each literal is scored by how random
it looks and, if it is made of words, by how sensitive its names are.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retestlens.llm.batches import pieces

KINDS = ("assign", "access", "hex", "literal")

KEYWORDS = "(password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")

#: Name parts that make an assigned literal sensitive, and how much if it is made of words.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "pass": 0.7,
    "secret": 1.0,
    "token": 0.9,
    "apikey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "private": 0.6,
    "auth": 0.6,
    "key": 0.5,
    "salt": 0.5,
}

# Spaces, names and types may be of any length. Each repeat is possessive and stops at the next sign, so long lines take linear time.
INSIDE = r"""(?:[^=:\n"'\[\]<>]|::)"""
BRACKETS = rf"(?:[\[<](?:{INSIDE}|[\[<](?:{INSIDE}|[\[<]{INSIDE}*+[\]>])*+[\]>])*+[\]>])"
# A type as in ``password: str | None = ...``, ``PASSWORD: &'static str = ...`` or ``password string = ...``.
TYPE = rf"""[&*]?+(?:'\w++[ \t]++)?+(?:\[\w*+\])?+[A-Za-z_](?:[\w.]|::)*+{BRACKETS}?+(?:\[\])*+[?!]?+"""
AFTER_COLON = rf"[ \t]*+:[ \t]*+(?P<type>{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+)"
AFTER_SPACE = r"[ \t]++(?:[Aa]s[ \t]++)?+(?:[Ss]tring|\[\]byte)"
# An unspaced sign before a bare word is part of a value, as in ``password: abc=def``.
TYPED = rf"""(?:{AFTER_COLON}|{AFTER_SPACE})(?:[ \t]++:?=(?![=>])|:?=(?=[ \t]*+["']))"""

SIGN = "(?:=>|:=|=|:)"
NO_VALUE = r"\s`,;(){}\[\]<>$"  # what no value begins with

PAIR = re.compile(
    rf"""(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)["'\]]*+(?:\[\w*+\])*+(?:{TYPED}|[ \t]*+{SIGN})[ \t]*+"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)++)"|'(?P<single>(?:[^'\\\n]|\\.)++)'|"""
    rf"""(?P<bare>[^"'{NO_VALUE}]++))""",
    re.ASCII,
)
NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
DIGIT_INSIDE = re.compile("[A-Za-z][0-9]+[A-Za-z]")

#: Texts without one of these need no closer look: every match of ``PAIR`` holds a sign and the start of a value.
MAY_HOLD = rf"(?i:{KEYWORDS})|AKIA|[0-9a-f]{{32}}|{SIGN}[ \t]*[^{NO_VALUE}]"


class Span(NamedTuple):
    """Code points from ``start`` up to ``end``; the secret itself begins at ``value``."""

    start: int
    end: int
    kind: str
    value: int


def name_weight(name: str) -> float:
    parts = [p.lower() for p in NAME_PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in parts + joined), default=0.0)


def randomness(literal: str) -> float:
    """From 0 for words and placeholders to 1: bits per character, against those of a random base-64 text of that length."""
    if len(literal) < 8 or " " in literal or literal.isalpha() and (literal.islower() or literal.isupper()):
        return 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in map(literal.count, set(literal)))
    return min(1.0, bits / math.log2(min(n, 40)))


def made_of_words(literal: str) -> bool:
    """Whether it reads like an identifier or a phrase: no digits inside words, and these not too short."""
    parts = NAME_PART.findall(literal)
    return not DIGIT_INSIDE.search(literal) and sum(map(len, parts)) >= 2.5 * len(parts)


def sensitive_literals(text: str, min_score: float) -> list[Span]:
    """Literals whose randomness reaches ``min_score``, if they are made of words after taking it times the best name weight."""
    constants: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    for m in PAIR.finditer(text):
        kind = m.lastgroup
        place = m.span(kind)
        if kind == "bare" and NAME.fullmatch(m[kind]) and m[kind] in constants:
            place = constants[m[kind]]
        constants[m["name"]] = place
        # In ``note: password = ...`` the name stands where a type would.
        if weight := max(name_weight(m["name"]), name_weight(m["type"] or "")):
            best[place] = max(best.get(place, 0.0), weight)
    found = []
    for (a, b), weight in best.items():
        score = randomness(text[a:b])
        if score >= min_score and (weight * score >= min_score or not made_of_words(text[a:b])):
            found.append(Span(a, b, "literal", a))
    return found


def find_secrets(text: str, min_score: float = 0.6) -> list[Span]:
    """All spans by start and kind. A scored literal is left out where a known shape already covers part of it."""
    spans = [Span(*m.span(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [Span(*m.span(), "access", m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [Span(*m.span(), "hex", m.start()) for m in HEX.finditer(text)]
    known = sorted((s.start, s.end) for s in spans)
    at = 0
    for s in sorted(sensitive_literals(text, min_score)):
        while at < len(known) and known[at][1] <= s.start:
            at += 1
        if at == len(known) or known[at][0] >= s.end:
            spans.append(s)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with the secret part of each span, overlapping ones together, replaced by ``mark``."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: s.value):
        if s.value >= done:
            out += [text[done : s.value], mark]
        done = max(done, s.end)
    return "".join(out) + text[done:]


def _candidates(texts: pa.Array):
    """The place and text of each entry that may hold a secret."""
    hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, MAY_HOLD), False))
    return zip(hits.to_pylist(), texts.take(hits).to_pylist())


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.6) -> DataFrame:
    """One row per input row: its id, counts by kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start
    and then in the order of ``KINDS``; ``base_sha256`` is the digest of that list without scored
    literals. Null and empty texts have none; repeated rows are judged one by
    one; texts of any length are read whole; other columns are ignored.
    """
    rows = docs.select(id_col, text_col)
    counts = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    schema = T.StructType([rows.schema[0], *counts, T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    told = lambda spans: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
    none = (*[0] * len(KINDS), sha256(b"").hexdigest(), "")

    def scan(batches):
        for piece in pieces(batches, text_col):
            out = [none] * piece.num_rows
            for i, text in _candidates(piece.column(1)):
                if spans := find_secrets(text, min_score):
                    kinds = [s.kind for s in spans]
                    base = told(s for s in spans if s.kind != "literal")
                    out[i] = (*map(kinds.count, KINDS), sha256(base.encode()).hexdigest(), told(spans))
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, zip(*out))], names=schema.names)

    return rows.mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", min_score: float = 0.6, mark: str = "[REDACTED]") -> DataFrame:
    """The same rows and columns with every secret that :func:`scan_secrets` finds replaced in the text."""
    place = docs.columns.index(text_col)

    def clean(batches):
        for piece in pieces(batches, text_col):
            texts = piece.column(place)
            changed = {i: redact(t, s, mark) for i, t in _candidates(texts) if (s := find_secrets(t, min_score))}
            if changed:
                old = texts.to_pylist()
                texts = pa.array([changed.get(i, t) for i, t in enumerate(old)], texts.type)
                piece = piece.set_column(place, piece.schema.field(place), texts)
            yield piece

    return docs.mapInArrow(clean, docs.schema)
