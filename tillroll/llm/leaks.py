"""Test items that leaked into a corpus, also with small edits.

Items and documents are reduced to lower-case words with single spaces. An item
of n bytes may differ by k = n / 20 edits. Cut into k + 1 pieces, at least
one piece must then occur unchanged, so a search for all pieces at once (an
Aho-Corasick automaton) finds every place worth checking. There, Myers'
bit-parallel algorithm computes the least edit distance of the whole item. Items too
short for an edit also occur inside other words, so they count only as whole words.

Items are the stated query set: they travel to the executors in blocks of fixed
size, each of which scans all documents.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts

# ASCII letters and digits and all bytes of other characters stay; the rest is space.
KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese: words follow each other without spaces
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCK_CHARS = 8_000_000
DDL = "doc_id bigint, item_id bigint, edits int, start int, end int"


def folded(text: str) -> bytes:
    """The UTF-8 bytes of the lower-case text, one character for each given one,
    with spaces in place of punctuation."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    return low.encode("utf-8", "replace").translate(KEPT)


def plain(text: str) -> str:
    """Lower-case words with single spaces, one character per UTF-8 byte."""
    reduced = folded(text).strip()
    while b"  " in reduced:
        reduced = reduced.replace(b"  ", b" ")
    return reduced.decode("latin-1")


def places_in(text: str) -> np.ndarray:
    """For every character of ``plain(text)``, its position in ``text``."""
    raw = folded(text)
    codes = np.frombuffer(raw, np.uint8)
    characters = np.cumsum(codes & 0xC0 != 0x80) - 1
    blank = codes == 32
    kept = ~(blank & np.concatenate([[True], blank[:-1]]))
    return characters[kept]


def word_border(reduced: str, at: int) -> bool:
    """Whether a word may start or end at ``at`` in a text reduced by ``plain``."""
    before, after = (x.encode("latin-1").decode("utf-8", "ignore") for x in (reduced[max(0, at - 4):at], reduced[at:at + 4]))
    sides = before[-1:] + after[:1]
    return len(sides) < 2 or any(unicodedata.category(c)[0] not in "LMN" or UNSPACED.match(c) for c in sides)


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, piece) of ``edits + 1`` pieces of nearly equal length."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(edits, end) of the substring of ``text`` nearest to ``item`` by edit
    distance, the first of equals, or None when it has over ``most`` edits. Bits
    of whole-number words hold one column of the distance table."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    ones, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits, best = ones, 0, len(item), (most + 1, 0)
    for at, c in enumerate(text, 1):
        x = places.get(c, 0) | minus
        diagonal = ((plus + (x & plus)) ^ plus | x) & ones
        right_minus = plus & diagonal
        right_plus = minus | ones & ~(plus | diagonal)
        edits += bool(right_plus & top) - bool(right_minus & top)
        if edits < best[0]:
            best = (edits, at)
        x = right_plus << 1 & ones
        minus = x & diagonal
        plus = right_minus << 1 & ones | ones & ~(x | diagonal)
    return best if best[0] <= most else None


def leak_finder(items: list[tuple[int, str]], error_rate: float):
    """A function from a text to its (item id, edits, start, end) matches; the
    span is in code points of the text as given. Items too short for an edit match as
    whole words only."""
    import ahocorasick

    if not items:  # an empty automaton cannot search
        return lambda text: []
    automaton = ahocorasick.Automaton()
    budgets, at_piece = [], {}
    for i, (_, item) in enumerate(items):
        budgets.append(int(len(item) * error_rate))
        for offset, piece in pieces(item, budgets[i]):
            at_piece.setdefault(piece, []).append((i, offset))
    for piece, uses in at_piece.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()

    def find(text: str) -> list[tuple[int, int, int, int]]:
        reduced, found, checked = plain(text), {}, set()
        for last, (size, uses) in automaton.iter(reduced):
            for i, offset in uses:
                item, budget = items[i][1], budgets[i]
                if not budget:
                    if i not in found and word_border(reduced, last + 1 - size) and word_border(reduced, last + 1):
                        found[i] = (0, last + 1)
                    continue
                window = (last + 1 - size - offset) // (budget + 1)  # one check serves the next budget + 1 places
                if (i, window) in checked:
                    continue
                checked.add((i, window))
                first = window * (budget + 1)
                low = max(0, first - budget)
                match = best_match(item, reduced[low:first + len(item) + 2 * budget], budget)
                if match and (i not in found or (match[0], low + match[1]) < found[i]):
                    found[i] = (match[0], low + match[1])
        if not found:
            return []
        at = places_in(text)
        rows = []
        for i, (edits, end) in found.items():
            start = max(0, end - len(items[i][1]))
            rows.append((items[i][0], edits, int(at[start]), int(at[end - 1]) + 1))
        return sorted(rows)

    return find


def find_leaks(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item found in it: ``doc_id``, ``item_id``,
    ``edits`` of the best match, and where it starts (exact when no characters were
    added or lost) and ends, in code points.

    An item may have ``error_rate`` edits a byte of its reduced UTF-8 text. One too
    short for a single edit would often match by chance, so it matches as whole words
    only. Null or empty texts match nothing. Items with equal text all match; repeated documents
    repeat in the result."""
    spark = docs.sparkSession
    queries = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string")).where(
        F.col(item_text_col).isNotNull()
    )

    def scan(block: list[tuple[int, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)  # at most BLOCK_CHARS characters and one item

        def start():
            find = leak_finder(sent.value, error_rate)
            return lambda key, text: [(key, *match) for match in find(text)]

        return map_texts(docs, start, DDL, id_col, text_col)

    scans, block, size = [], [], 0
    for item_id, text in queries.toLocalIterator():
        if reduced := plain(text):
            block.append((item_id, reduced))
            size += len(reduced)
        if size >= BLOCK_CHARS:
            scans.append(scan(block))
            block, size = [], 0
    if block or not scans:
        scans.append(scan(block))
    return reduce(DataFrame.union, scans)


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a test item. Documents without an
    id stay; all columns stay."""
    leaked = find_leaks(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti")
