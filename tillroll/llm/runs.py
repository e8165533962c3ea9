"""Periodic runs: stretches of words that repeat with a period, such as a phrase
that a generator got stuck on.

Every run contains a longest Lyndon word that starts in it and has the run's
period, under the order of the words or under its reverse. The first phase of
Baier's suffix sorter groups suffixes by exactly these words, so it gives the
Lyndon array of each order without sorting suffixes. Each Lyndon word is then
extended to both sides by longest common extensions. Those come from tables of
equal substrings of 1, 2, 4, ... words, which are exact (no hashes).

A document is searched as a whole in one task. Before that, words are left out
whose three-word sequences occur fewer than three times in the document: a run
of four periods and six words has none of those, so no run is lost or cut.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.texts import map_texts

DDL = "doc_id bigint, n_words bigint, runs array<struct<start:bigint, length:bigint, period:bigint>>, collapsed string"
#: a run has at least this many words and this many periods
MIN_WORDS, MIN_PERIODS = 6, 4


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Groups of suffixes are taken from the largest to the smallest. Each suffix of
    a group lengthens the nearest suffix before it whose group is still to come:
    that one moves to a new group, directly above its old one."""
    letters = sorted(set(ranks))
    place = {letter: g for g, letter in enumerate(letters)}
    group = [place[r] for r in ranks]
    members: list[set[int]] = [set() for _ in letters]
    for i, g in enumerate(group):
        members[g].add(i)
    length = [1] * len(letters)
    lower, upper = list(range(-1, len(letters) - 1)), [*range(1, len(letters)), -1]

    # Slot i + 1 stands for position i. It names itself while its suffix waits, else a slot before it.
    waiting = list(range(len(ranks) + 1))
    result = [0] * len(ranks)
    current = len(letters) - 1
    while current >= 0:
        size = length[current]
        for i in members[current]:
            waiting[i + 1] = i
            result[i] = size
        times: dict[int, int] = {}
        for i in members[current]:
            j = i
            while waiting[j] != j:
                waiting[j] = j = waiting[waiting[j]]
            if j:
                times[j - 1] = times.get(j - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in times.items():
            moves.setdefault((count, group[j]), []).append(j)
        # The last group put above an old one ends up closest to it, so high counts go first.
        for (count, old), suffixes in sorted(moves.items(), reverse=True):
            new, above = len(members), upper[old]
            members[old].difference_update(suffixes)
            members.append(set(suffixes))
            length.append(length[old] + count * size)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
            for j in suffixes:
                group[j] = new
        current = lower[current]
    return result


def equal_substrings(codes: np.ndarray) -> list[np.ndarray]:
    """Table k names the substring of 2**k words at each position, equal ones alike."""
    tables, width = [codes], 1
    while 2 * width <= len(codes):
        last = tables[-1].astype(np.int64)
        pairs = last[:-width] * (int(last.max()) + 1) + last[width:]
        tables.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    return tables


def extensions(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For positions a < b: how many words agree from there on, and how many before."""
    n = len(tables[0])
    after, before = np.zeros_like(a), np.zeros_like(a)
    for k in reversed(range(len(tables))):
        names, width = tables[k], 1 << k
        fits = np.flatnonzero(b + after + width <= n)
        fits = fits[names[a[fits] + after[fits]] == names[b[fits] + after[fits]]]
        after[fits] += width
        fits = np.flatnonzero(a - before - width >= 0)
        fits = fits[names[a[fits] - before[fits] - width] == names[b[fits] - before[fits] - width]]
        before[fits] += width
    return after, before


def runs_of(codes: np.ndarray) -> np.ndarray:
    """Rows of start, length and period, sorted, of every run in ``codes``."""
    ranks = codes.tolist()
    found = []
    tables = equal_substrings(codes)
    for order in (ranks, [-r for r in ranks]):
        start, period = np.arange(len(codes)), np.array(lyndon_lengths(order), dtype=np.int64)
        inside = start + period < len(codes)
        after, before = np.zeros_like(start), np.zeros_like(start)
        after[inside], before[inside] = extensions(tables, start[inside], (start + period)[inside])
        # A last Lyndon word that ends the text has no words after it, but may have some before.
        ends = ~inside
        if ends.any():
            _, before[ends] = extensions(tables, start[ends], (start + period)[ends])
        found.append(np.stack([start - before, before + period + after, period], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * rows[:, 2])]
    return np.unique(rows[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def may_repeat(codes: np.ndarray) -> np.ndarray:
    """Marks the words of every sequence of three that occurs three times or more."""
    n = len(codes)
    pairs = np.unique(codes[:-1] * n + codes[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * n + codes[2:], return_inverse=True, return_counts=True)
    frequent = counts[which] >= 3
    marked = np.zeros(n, dtype=bool)
    for shift in range(3):
        marked[shift:n - 2 + shift] |= frequent
    return marked


def word_runs(words: list[bytes]) -> np.ndarray:
    """Start, length and period of every run of ``words``, by start, then period."""
    none = np.empty((0, 3), dtype=np.int64)
    if len(words) < MIN_WORDS:
        return none
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    marked = may_repeat(codes)
    if not marked.any():
        return none
    # Each stretch left out becomes one word of its own, which nothing equals.
    first = np.flatnonzero(~marked & np.concatenate([[True], marked[:-1]]))
    codes[first] = len(seen) + np.arange(len(first))
    marked[first] = True
    kept = np.flatnonzero(marked)
    rows = runs_of(np.unique(codes[kept], return_inverse=True)[1])
    rows[:, 0] = kept[rows[:, 0]]
    return rows


def find_runs(docs: DataFrame) -> DataFrame:
    """Every periodic run of every document and its text without the repetitions.

    Words are what stands between spaces, tabs and line breaks, numbered from 0. A
    run is a stretch with smallest period ``period`` (words so far apart are equal)
    of at least 4 periods and 6 words, which no word next to it continues.
    ``collapsed`` has the words that no run holds after its first period, joined by
    single spaces. ``runs`` is sorted by start, then period.

    One row per row of ``docs`` (doc_id, text); other columns are ignored. A null or
    empty text has no words, no runs and an empty ``collapsed``. Repeated rows stay."""

    def start():
        def per_text(doc_id, text):
            words = text.encode().split()
            rows = word_runs(words)
            if len(rows):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, rows[:, 0] + rows[:, 2], 1)
                np.add.at(depth, rows[:, 0] + rows[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            runs = [{"start": s, "length": n, "period": p} for s, n, p in rows.tolist()]
            collapsed = b" ".join([words[i] for i in kept] if runs else words)
            yield doc_id, len(words), runs, collapsed.decode()

        return per_text

    return map_texts(docs, start, DDL)
