"""Secrets in source code, configuration and prose.

Three plain patterns find values that look like secrets by themselves. On top of them,
source code and configuration are read as assignments: names are paired with the literals
they get, names that are assigned another name take over its literal, and a literal is
scored by how sensitive the names are that it reaches and by how random it looks. Elements
of XML name their content, and a password in a URL needs no name.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_texts

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

DELIMITER = re.compile("[:=]")
# What stands before a value: name =, name:, "name": and name :=, also with a type as in
# name: type =, type name = and name type =.
TARGET = re.compile(
    r"""(?<![\w.-])["']?([A-Za-z_][\w.-]{0,80})["']?"""
    r"""(?:(?:[ \t]*[?!]?:[ \t]*|[ \t]+)(?:&(?:'\w{1,40}[ \t]+)?|\*)?([A-Za-z_][\w.]{0,80}(?:[\[<][^="\n]{0,80}[\]>]|\[\])?)"""
    r"""(?:[ \t]*\|[ \t]*[\w.]{1,80}){0,4}[?!*]?(?=[ \t]*:?=[ \t]*[A-Za-z]{0,2}["'`]))?"""
    r"""[ \t]*(?::=|=>|[:=])[ \t]*"""
)
# String literals, with the prefixes that some languages put before them. No part of one is
# read twice, so a long one takes linear time.
STRING = re.compile(
    r"[A-Za-z]{0,2}(?:\"{3}(.+?)\"{3}|'{3}(.+?)'{3}"
    r"""|"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|`([^`\n]++)`)""", re.S
)
PLAIN = re.compile(r"[\w+/.=~-]+")
CALL = re.compile(r"(?:new[ \t]+)?([A-Za-z_][\w.:]{0,200})\(")
BETWEEN_ARGUMENTS = re.compile(r"""[^"'`()=:\n]*+""")
# Calls whose first argument names what to look up.
LOOKUP = re.compile("get|env|read|load|fetch|find|lookup|query|param|config", re.I)
# The value to take if the one before is missing.
OTHERWISE = re.compile(r"[^\S\n]*\)?[^\S\n]*(?:\bor\b|\|\||\?\?|\?:)[^\S\n]*")
# A value that has the next line to itself, as YAML allows.
NEXT_LINE = re.compile(r"""(?:[|>][+-]?)?[ \t]*\r?\n[ \t]+(?=(?:"[^"\n]*"|'[^'\n]*'|[\w+/.=~-]+)[ \t]*\r?(?:\n|\Z))""")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]{0,80})(?:\s[^<>]*+)?>([^<>]++)</\1>")
URL_PASSWORD = re.compile(r"://[^\s:/@\"']{0,200}:([^\s:/@\"'<>{}$]{1,500})@")
NAME = re.compile(r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
API_KEY = re.compile("api[_.-]?key", re.I)
# Weights of the parts of a sensitive name.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "auth": 1, "key": 1, "api": 1, "access": 1, "private": 2, "signing": 1,
    "encryption": 1, "bearer": 2,
}
MIN_SCORE = 4.0
MIN_LITERAL = 8


def name_weight(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PARTS.findall(API_KEY.sub("_apikey_", name)))


def randomness(literal: str) -> float:
    """0 to 2: bits per character of the literal's own distribution, halved, for
    literals that mix letters and digits. Of a literal with spaces its longest part is
    judged if it is most of the literal, as in a key between its header and footer."""
    if " " in literal:
        part = max(literal.split(" "), key=len)
        if 2 * len(part) <= len(literal):
            return 0.0
        literal = part
    if literal.isalpha() or literal.isdigit():
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    return min(2.0, bits / 2)


def lines_with_delimiter(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each line that holds `=` or `:`."""
    at = DELIMITER.search(text)
    while at:
        start, end = text.rfind("\n", 0, at.start()) + 1, text.find("\n", at.start())
        end = len(text) if end < 0 else end
        yield start, end
        at = DELIMITER.search(text, end)


def values_at(text: str, at: int) -> Iterator[tuple[int, int]]:
    """Spans of the literals and names that the expression at `at` may give: a string, a plain
    value, the strings handed to a call, and what stands in for a missing value."""
    if following := NEXT_LINE.match(text, at):
        at = following.end()
    while True:
        if string := STRING.match(text, at):
            yield string.span(string.lastindex)
            at = string.end()
        elif call := CALL.match(text, at):
            at, strings = call.end(), []
            while True:
                at = BETWEEN_ARGUMENTS.match(text, at).end()
                if not (string := STRING.match(text, at)):
                    break
                strings.append(string.span(string.lastindex))
                at = string.end()
            yield from strings[1:] if LOOKUP.search(call[1]) else strings
        elif plain := PLAIN.match(text, at):
            at = plain.end()
            # A name with a stand-in is looked up elsewhere.
            if not OTHERWISE.match(text, at):
                yield plain.span()
        else:
            return
        if not (otherwise := OTHERWISE.match(text, at)):
            return
        at = otherwise.end()


def assignments(text: str, start: int, end: int) -> Iterator[tuple[tuple[str, ...], int, int]]:
    """(names, start and end of the value) for what is assigned in a line of `text`."""
    for target in TARGET.finditer(text, start, end):
        # Name and type stand in either order, so both count as names.
        names = (target[1], NAME.match(target[2])[0]) if target[2] else (target[1],)
        for value in values_at(text, target.end()):
            yield names, *value


def literals(text: str, pairs: list[tuple[tuple[str, ...], int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of the literals that reach sensitive names."""
    values: dict[str, tuple[int, int]] = {}
    weights: dict[tuple[int, int], int] = {}
    for names, *span in pairs:
        span = tuple(span)
        # A name of at most 81 characters may be that of a constant: take over its literal.
        if span[1] - span[0] <= 81 and text[span[0] - 1 : span[0]] not in ('"', "'", "`"):
            span = values.get(text[slice(*span)], span)
        for name in names:
            values[name] = span
            weights[span] = max(weights.get(span, 0), name_weight(name))
    for (start, end), weight in weights.items():
        if weight and end - start >= MIN_LITERAL and weight + randomness(text[start:end]) >= MIN_SCORE:
            yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) in code points, in order."""
    found, pairs = [], []
    for start, end in lines_with_delimiter(text):
        # No match of these two crosses a line.
        found += [_span(m, 0) for m in ASSIGN.finditer(text, start, end) if len(m[2]) >= MIN_ASSIGNED]
        pairs += assignments(text, start, end)
    if "</" in text:
        pairs += [((m[1],), *m.span(2)) for m in ELEMENT.finditer(text)]
    if "AKIA" in text:
        found += [_span(m, 1) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [_span(m, 2) for m in HEX.finditer(text)]
    spans = set(literals(text, pairs))
    if "://" in text:
        spans |= {m.span(1) for m in URL_PASSWORD.finditer(text)}
    found += [(start, 3, end) for start, end in spans]
    return sorted(found)


def _span(match: re.Match, kind: int) -> tuple[int, int, int]:
    return match.start(), kind, match.end()


def _joined(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per input row with an array of (kind, start, end) structs.

    Positions are code points, ends exclusive; a null or empty text has no spans.
    Repeated rows each get a row; other columns are ignored.
    """
    def each(doc_id, text):
        return doc_id, [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text or "")]

    return map_texts(_texts(docs), "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>", lambda: each)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the pattern spans, and all spans as text, per document."""
    def each(doc_id, text):
        found = find_secrets(text or "")
        counts = Counter(kind for _, kind, _ in found)
        base = _joined([x for x in found if x[1] < 3])
        return (
            doc_id, counts[0], counts[1], counts[2], hashlib.sha256(base.encode()).hexdigest(),
            _joined(found), counts[3],
        )

    return map_texts(
        _texts(docs),
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
        " spans string, n_literal bigint",
        lambda: each,
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
