"""Personal data found by labelers that vote, without labelled examples.

Patterns propose spans. For each span several labelers vote yes, no or nothing:
its format, a gazetteer of reserved or made-up values, and the words before it.
Expectation-maximisation estimates how reliable each labeler is from how they
agree over the whole corpus, and a logistic classifier learns the resulting
probabilities from the votes and the kind of span. Spans of the four base kinds
(email, ip, card, phone) always count; the classifier decides on the others.

Votes take few distinct values, so the corpus is reduced to one count per vote
pattern (at most ``len(KINDS) * 3 ** len(LABELERS)``) before models are fitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Each pattern starts with a character class, which the search skips to quickly,
# and then looks back past that character, so a long run is read only once.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NATIONAL_PHONE = re.compile(
    r"[(0-9](?<![\w+)-][(0-9])(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])", re.A
)
NATIONAL_ID = re.compile(r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])", re.A)
ACCOUNT = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_phone", "national_id", "account")
LABELERS = ("format", "gazetteer", "context", "counter_context")
CONTEXT = {
    "email": r"mail|contact|write to", "ip": r"\bip\b|host|address|server", "card": r"card|visa|credit|pay",
    "phone": r"phone|tel\b|call|mobile|fax", "national_phone": r"phone|tel\b|call|mobile|fax",
    "national_id": r"ssn|social security|national id", "account": r"iban|account|bank",
}
CONTEXT = {kind: re.compile(words, re.I) for kind, words in CONTEXT.items()}
COUNTER_CONTEXT = re.compile(r"version|\bv\.?$|isbn|order no|part no|serial|invoice|section|figure", re.I)
CONTEXT_CHARS = 40

DDL = "doc_id bigint, candidates array<struct<kind:string, start:int, end:int, pattern:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of name@domain, each found from its @ so that long runs of
    letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid_account(text: str) -> bool:
    """The ISO 7064 check (remainder 1 modulo 97) of international account numbers."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", s, e) for s, e in emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits(m[0])) <= 15:
                yield "phone", *m.span()


def proposals(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every candidate, kind by kind in KINDS order. The
    further kinds are proposed only where no base span lies."""
    found = list(base_spans(text))
    taken = [(s, e) for _, s, e in found]
    for kind, pattern in (("national_phone", NATIONAL_PHONE), ("national_id", NATIONAL_ID), ("account", ACCOUNT)):
        for m in pattern.finditer(text):
            if not any(s < m.end() and m.start() < e for s, e in taken):
                found.append((kind, *m.span()))
    return found


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """1 for personal, -1 against, 0 for no opinion, one vote per labeler."""
    value, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    number = digits(value)
    if kind == "email":
        form = 1 if re.search(r"\.[A-Za-z]{2,}$", value) else -1
        listed = -1 if value.lower().startswith(("noreply@", "no-reply@", "git@")) else 0
    elif kind == "ip":
        form, listed = 0, -1 if value.startswith(("0.", "127.", "255.")) else 1
    elif kind == "card":
        form, listed = (1 if value[0] in "23456" else -1), -1 if len(set(number)) < 4 else 0
    elif kind == "national_id":
        form, listed = (-1 if value[:3] in ("000", "666") or value[0] == "9" else 1), -1 if len(set(number)) < 3 else 0
    elif kind == "account":
        form, listed = (1 if valid_account(value) else -1), 0
    else:
        form, listed = 1, -1 if len(set(number)) < 4 else 0
    return form, listed, int(bool(CONTEXT[kind].search(before))), -int(bool(COUNTER_CONTEXT.search(before)))


def pattern_code(kind: str, vote: tuple[int, ...]) -> int:
    code = KINDS.index(kind)
    for v in vote:
        code = 3 * code + v + 1
    return code


PATTERNS = {pattern_code(k, v): (k, v) for k in KINDS for v in product((-1, 0, 1), repeat=len(LABELERS))}


def candidates_in(text: str) -> list[tuple[str, int, int, int]]:
    return [(k, s, e, pattern_code(k, votes(k, text, s, e))) for k, s, e in proposals(text)]


def label_reliabilities(seen: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The probability that spans with a vote pattern are personal data, by
    expectation-maximisation over the labelers' confusion rates. ``seen`` counts
    the spans of each pattern."""
    codes = sorted(seen)
    n = np.array([seen[c] for c in codes], float)
    vote = np.array([PATTERNS[c][1] for c in codes])
    p = np.clip(0.5 + 0.2 * vote.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        prior = np.clip((n @ p + 1) / (n.sum() + 2), 0.01, 0.99)
        log_odds = np.full(len(codes), np.log(prior / (1 - prior)))
        for j in range(vote.shape[1]):
            for v in (-1, 0, 1):
                rows = vote[:, j] == v
                # Pseudo-counts hold the belief that a labeler is right more often than not.
                yes = ((n * p)[rows].sum() + (2 + v)) / (n @ p + 6)
                no = ((n * (1 - p))[rows].sum() + (2 - v)) / (n @ (1 - p) + 6)
                log_odds[rows] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(codes, p.tolist()))


def span_features(code: int) -> np.ndarray:
    kind, vote = PATTERNS[code]
    return np.array([1.0, *(kind == k for k in KINDS), *vote, *(v == 0 for v in vote)], float)


def train_classifier(seen: dict[int, int], steps: int = 30) -> np.ndarray:
    """Ridge-penalised logistic weights fitted to the estimated probabilities,
    by Newton steps over the pattern counts."""
    target = label_reliabilities(seen)
    x = np.array([span_features(c) for c in seen])
    y, n = np.array([target[c] for c in seen]), np.array([seen[c] for c in seen], float)
    n = n / n.sum() * 1000
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (p - y)) + weights
        curvature = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights -= np.linalg.solve(curvature, gradient)
    return weights


def accepted_patterns(candidates: DataFrame) -> list[int]:
    """The vote patterns that count as personal data: every base kind, and what
    the classifier trained on this corpus accepts."""
    counts = candidates.select(F.explode("candidates.pattern").alias("pattern")).groupBy("pattern").count()
    seen = {r["pattern"]: r["count"] for r in counts.toLocalIterator()}
    if not seen:
        return []
    weights = train_classifier(seen)
    return [c for c in seen if PATTERNS[c][0] in BASE_KINDS or span_features(c) @ weights > 0]


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    def start():
        names = ("kind", "start", "end", "pattern")
        return lambda key, text: [(key, [dict(zip(names, c)) for c in candidates_in(text)])]

    return map_texts(docs, start, DDL, id_col, text_col)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``personal``, an array of spans with
    kind, start and end in code points, kind by kind and then by start.

    A null or empty text has none. Repeated rows repeat in the result, and other
    columns are ignored."""
    found = candidate_spans(docs, id_col, text_col).checkpoint()
    accepted = F.array(*map(F.lit, accepted_patterns(found))).cast("array<int>")
    keep = F.filter("candidates", lambda c: F.array_contains(accepted, c["pattern"]))
    return found.select("doc_id", F.transform(keep, lambda c: F.struct(c["kind"], c["start"], c["end"])).alias("personal"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping
    spans are replaced together, under the kind that starts first."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced by its kind, such
    as ``[EMAIL]``. Every other column, a null text and the row count stay."""
    accepted = frozenset(accepted_patterns(candidate_spans(docs, id_col, text_col)))

    @F.pandas_udf("string")
    def clean(texts):
        import pandas as pd

        def one(text):
            return text if text is None else redact(text, [c[:3] for c in candidates_in(text) if c[3] in accepted])

        return pd.Series([one(t) for t in texts], index=texts.index, dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col).cast("string")))
