"""Secrets in source code, configuration and prose.

Fixed patterns find credential assignments, cloud access ids and long hex runs.
A small lexer then reads the lines that assign something, turns them into
name-literal pairs, follows names that stand for earlier literals, and scores
each literal by how sensitive its target's name is and how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillroll.llm.texts import map_texts

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.I | re.A
)
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
HEX = re.compile(r"[0-9a-f]{24,}+")

#: name (target), an assignment operator, then a quoted or bare value
PAIR = re.compile(
    r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]*+[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;()\[\]{}]++))""", re.A
)
#: a whole value from its first character: up to the closing quote, or a bare word
VALUE = re.compile(
    r"""(?<=")(?:[^"\\\n]|\\.)*+(?=")|(?<=')(?:[^'\\\n]|\\.)*+(?=')|(?<!["'])[^\s"',;()\[\]{}]++"""
)
OPERATOR = re.compile(r"[:=]")
#: the next string of a joined literal, from the closing quote of the one before
JOINED = re.compile(r"""["'][ \t]*+(?:\+[ \t]*+)?(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')""")
#: names and values of forms that take several lines or no operator, by what their text must hold:
#: triple-quoted strings, elements of a markup language, and indented blocks
BLOCKS = {
    '"""': re.compile(r'''([A-Za-z_$][\w.$-]*+)[ \t]*+=[ \t]*+"""(.*?)"""''', re.A | re.S),
    "'''": re.compile(r"""([A-Za-z_$][\w.$-]*+)[ \t]*+=[ \t]*+'''(.*?)'''""", re.A | re.S),
    "</": re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>([^<>]++)</\1>", re.A),
    ":": re.compile(r"^[ \t]*+(?:- )?([A-Za-z_][\w.-]*+):[ \t]*+[|>][+-]?[ \t]*+\n((?:[ \t]++\S[^\n]*+(?:\n|\Z))++)", re.A | re.M),
}
#: how strongly a word in a target's name speaks for a secret
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.9, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "auth": 0.6, "bearer": 0.8, "private": 0.5, "access": 0.4,
    "api": 0.4, "key": 0.5, "signing": 0.5, "salt": 0.4,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy|xxx|\*\*\*|\$\{|^<.*>$|^(true|false|none|null)$", re.I)
MIN_SCORE = 0.5

DDL = "doc_id bigint, secrets array<struct<kind:string, start:int, end:int, name:string, score:double>>"


def name_score(name: str) -> float:
    """0 to 1: how much an assignment target's name suggests a secret."""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower())
    return min(1.0, sum(NAME_WEIGHTS.get(w, 0.0) for w in set(words)))


def literal_score(value: str) -> float:
    """0 to 1: length and bits per character against those of random text."""
    if len(value) < 6 or PLACEHOLDER.search(value) or " " in value.strip():
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, bits / 3.5) * min(1.0, 0.4 + 0.3 * mixed)


def assignments(text: str) -> Iterator[tuple[int, str, tuple[int, int, str], bool]]:
    """(place, target name, literal, whether it is a bare word) of everything that is
    assigned in a text. A literal has its start, end and value."""
    at = 0
    while operator := OPERATOR.search(text, at):
        begin = text.rfind("\n", 0, operator.start()) + 1
        at = text.find("\n", operator.start())
        at = len(text) if at < 0 else at
        for m in PAIR.finditer(text, begin, at):
            group = next(g for g in (2, 3, 4) if m[g] is not None)
            start, end, value = *m.span(group), m[group]
            while group != 4 and value and (more := JOINED.match(text, end, at)):
                end, value = more.end() - 1, value + (more[1] or more[2] or "")
            yield m.start(), m[1], (start, end, value), group == 4
    for mark, form in BLOCKS.items():
        for m in form.finditer(text) if mark in text else ():
            if value := m[2].strip():
                start = m.start(2) + m[2].index(value)
                yield m.start(1), m[1], (start, start + len(value), "".join(map(str.strip, value.splitlines()))), False


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, target name, score) of the literals that reach a target
    whose name and value together look like a secret."""
    literals: dict[str, tuple[int, int, str]] = {}
    best: dict[tuple[int, int], tuple[str, float]] = {}
    for _, name, literal, bare in sorted(assignments(text), key=lambda a: a[0]):
        if bare:  # a bare word may be the name of an earlier literal
            literal = literals.get(literal[2], literal)
        literals[name] = literal
        score = name_score(name)
        if score and (score := score * literal_score(literal[2])) >= MIN_SCORE:
            best[literal[:2]] = max(best.get(literal[:2], ("", 0.0)), (name, score), key=lambda x: x[1])
    return [(s, e, name, score) for (s, e), (name, score) in best.items()]


def secrets_in(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """(kind, start, end, target name, score) by start, in code points.

    A fixed pattern may end inside a value; the whole value then follows as a
    literal of its own."""
    found, literals = [], {}
    if any(word in (low := text.lower()) for word in SENSITIVE):
        for m in ASSIGNED.finditer(text):
            if len(m[1]) >= 6:
                found.append(("assign", *m.span(), None, 1.0))
                value = VALUE.match(text, m.start(1))
                quoted = text[m.start(1) - 1] in "\"'"
                if value and value.end() > m.end() and (quoted or literal_score(value[0]) >= MIN_SCORE):
                    literals[value.span()] = (re.match(r"\w+", m[0])[0], 1.0)
    del low
    if "AKIA" in text:
        found += [("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    known = [(s, e) for _, s, e, _, _ in found]
    literals |= {(s, e): (name, round(score, 4)) for s, e, name, score in assigned_literals(text)}
    for (s, e), (name, score) in literals.items():
        if not any(a <= s and e <= b for a, b in known):
            found.append(("literal", s, e, name, score))
    order = {"assign": 0, "access": 1, "hex": 2, "literal": 3}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of spans with
    kind (assign, access, hex; literal for values that none of these covers whole),
    start and end in code points, the target's name and a score.

    A null or empty text has no secrets. Rows are judged one by one, so repeated
    rows repeat in the result. Other columns are ignored."""
    def start():
        return lambda key, text: [(key, [dict(zip(("kind", "start", "end", "name", "score"), s)) for s in secrets_in(text)])]

    return map_texts(docs, start, DDL, id_col, text_col)
