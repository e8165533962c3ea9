"""Byte-level BPE: texts to token ids and back to bytes.

The merges run as recursive DuckDB queries inside Spark tasks. Each different
word of a task is a few rows of position and token. A round joins neighbours with
the merge table and contracts every word's pair of lowest rank, the leftmost one
first, until no word has a pair left. Decoding joins ids with the vocabulary and
aggregates the bytes in token order.

Two exact shortcuts keep very long words small. Words are cut where no token of
the vocabulary spans the border. Equal pairs of a word are contracted in the same
round, unless their token could take part in a merge of a lower rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import arrow_schema

#: how a text is split before merging: contractions, letters, digits, other signs, white space
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: words a task remembers, bytes of words merged in one query, and characters of the texts encoded together
REMEMBERED, MERGED_AT_ONCE, HELD = 400_000, 200_000, 4_000_000

ENCODED = "doc_id bigint, token_ids array<int>"
DECODED = "doc_id bigint, token_ids array<int>, decoded binary"

# Positions rise over all words and no pair spans two words, so one order serves every word.
MERGE = """
WITH RECURSIVE parts AS (
    SELECT word, 0 AS round, pos, token FROM bytes
    UNION ALL
    SELECT word, round + 1, pos, CASE WHEN contracted THEN merged ELSE token END
    FROM (
        WITH pairs AS MATERIALIZED (
            SELECT p.*, m.merged, m.alone, (m.merged::BIGINT << 32) + pos AS pair
            FROM (
                SELECT *, CASE WHEN lead(word) OVER in_order = word THEN lead(token) OVER in_order END AS following
                FROM parts WINDOW in_order AS (ORDER BY pos)
            ) p LEFT JOIN merges m ON m.lhs = p.token AND m.rhs = p.following
        ), best AS (
            SELECT word, min(pair) AS best FROM pairs GROUP BY word HAVING min(pair) IS NOT NULL
        ), chosen AS (
            SELECT *, coalesce(merged = best >> 32, false) AND CASE
                WHEN alone THEN pair = best
                ELSE (nth - coalesce(max(CASE WHEN merged = best >> 32 THEN NULL ELSE nth END) OVER so_far, 0)) % 2 = 1
            END AS contracted
            FROM (SELECT *, row_number() OVER (ORDER BY pos) AS nth FROM pairs JOIN best USING (word))
            WINDOW so_far AS (ORDER BY pos ROWS UNBOUNDED PRECEDING)
        )
        SELECT *, coalesce(lag(contracted) OVER (ORDER BY pos), false) AS swallowed FROM chosen
    ) WHERE NOT swallowed
)
SELECT word, list(token ORDER BY pos) AS tokens
FROM parts SEMI JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""

DECODE = """
SELECT doc, string_agg(hex, '' ORDER BY pos), count(hex) = count(*)
FROM ids LEFT JOIN vocabulary USING (token) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def open_database():
    """A DuckDB database in this task's memory."""
    import duckdb

    return duckdb.connect(config={"threads": 1, "memory_limit": "700MB"})


class Encoder:
    """Merges the words of one task, each different word once."""

    def __init__(self, ranks_path: str):
        import regex

        self.ranks = read_ranks(ranks_path)
        self.byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, list[int]] = {}
        self.db = open_database()
        self.load_merges()

    @cached_property
    def inner_pairs(self) -> np.ndarray:
        """Marks each two neighbouring bytes (256 * first + second) that a token holds."""
        inside = np.zeros(65536, dtype=bool)
        for token in self.ranks:
            for a, b in zip(token, token[1:]):
                inside[256 * a + b] = True
        return inside

    def load_merges(self) -> None:
        ranks, rows = self.ranks, []
        for token, merged in ranks.items():
            for cut in range(1, len(token)):
                lhs, rhs = ranks.get(token[:cut]), ranks.get(token[cut:])
                if lhs is not None and rhs is not None:
                    rows.append((lhs, rhs, merged))
        lhs, rhs, merged = np.array(rows or [(-1, -1, -1)], dtype=np.int32).T
        # Tokens that a merge of a lower rank can take up are contracted one at a time.
        early = np.union1d(lhs[merged < lhs], rhs[merged < rhs])
        table = pa.table({"lhs": lhs, "rhs": rhs, "merged": merged, "alone": np.isin(merged, early)})
        self.db.register("merge_rows", table)
        self.db.execute("CREATE TABLE merges AS FROM merge_rows")

    def pieces(self, word: bytes) -> list[bytes]:
        """``word`` cut wherever no token spans the border."""
        codes = np.frombuffer(word, dtype=np.uint8).astype(np.int32)
        cuts = (np.flatnonzero(~self.inner_pairs[256 * codes[:-1] + codes[1:]]) + 1).tolist()
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def merge(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """The tokens of each piece, merged in groups of bounded size."""
        at = 0
        while at < len(pieces):
            end, size = at, 0
            while end < len(pieces) and (end == at or size + len(pieces[end]) <= MERGED_AT_ONCE):
                size += len(pieces[end])
                end += 1
            lengths = [len(p) for p in pieces[at:end]]
            codes = np.frombuffer(b"".join(pieces[at:end]), dtype=np.uint8)
            word = np.repeat(np.arange(end - at, dtype=np.int32), lengths)
            rows = pa.table({"word": word, "pos": np.arange(size, dtype=np.int32), "token": self.byte_ids[codes]})
            self.db.register("bytes", rows)
            yield from self.db.sql(MERGE).to_arrow_table().column("tokens").to_pylist()
            at = end

    def learn(self, words: set[str]) -> None:
        """Adds the tokens of ``words`` to those known. A word that is a token stays whole."""
        cut: dict[str, list[bytes]] = {}
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = [self.ranks[raw]]
            else:
                cut[word] = self.pieces(raw)
        pieces = list({p for parts in cut.values() for p in parts})
        tokens = dict(zip(pieces, self.merge(pieces)))
        for word, parts in cut.items():
            self.known[word] = [t for p in parts for t in tokens[p]]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The tokens of each text; new words of all texts are merged together."""
        split = [self.split(text) for text in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        self.learn(new)
        return ([t for word in text for t in self.known[word]] for text in split)


class Decoder:
    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self.db = open_database()
        self.db.register("names", pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS FROM names")

    def decode(self, lists: pa.ListArray) -> list[bytes]:
        """The bytes of each list of tokens."""
        tokens = lists.flatten()
        self.db.register("ids", pa.table({"doc": pc.list_parent_indices(lists), "pos": np.arange(len(tokens)), "token": tokens}))
        found = self.db.execute(DECODE).fetchall()
        texts = [b""] * len(lists)
        for doc, text, known in found:
            if not known:
                raise ValueError("a token id is not in the vocabulary")
            texts[doc] = bytes.fromhex(text)
        return texts


def groups(column: pa.Array, size: int) -> Iterator[list]:
    """Neighbouring values of a column, together up to ``size`` characters or
    tokens, a larger one alone."""
    held, total = [], 0
    for value in column:
        length = len(value.as_py() or "") if pa.types.is_string(value.type) else len(value) if value.is_valid else 0
        if held and total + length > size:
            yield held
            held, total = [], 0
        held.append(value)
        total += length
    if held:
        yield held


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the ``token_ids`` of every whole text, without special tokens.

    ``ranks_path`` is a ``tiktoken`` rank file that every executor can read. Other
    columns are ignored and repeated rows stay. A null or empty text has no tokens."""
    schema = arrow_schema(ENCODED)

    def run(batches):
        encoder = Encoder(ranks_path)
        for batch in batches:
            at = 0
            for texts in groups(batch.column(1), HELD):
                tokens = [np.array(t, dtype=np.int32) for t in encoder.encode([t.as_py() or "" for t in texts])]
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(tokens, schema.field(1).type)], schema=schema)
                at += len(texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the ``decoded`` bytes. No tokens, or null,
    give no bytes. An id that the vocabulary lacks fails the task."""
    schema = arrow_schema(DECODED)

    def run(batches):
        decoder = Decoder(ranks_path)
        for batch in batches:
            at = 0
            for tokens in groups(batch.column(1), HELD // 4):
                size = len(tokens)
                ids, lists = batch.column(0).slice(at, size), batch.column(1).slice(at, size)
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(decoder.decode(lists), pa.binary())], schema=schema)
                at += size

    return encoded.select(F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")).mapInArrow(run, DECODED)
