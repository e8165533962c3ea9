"""Removes passages that already stand in an earlier document, byte by byte.

Every string of ``length`` bytes that also starts in a document with a smaller id
is cut out. Matches come from longest-previous-factor arrays: suffixes in sorted
order, where the previous and next suffix of a smaller document tell how much of
a text stands earlier. A corpus has too many suffixes to sort, so only those that
can repeat are:

1. Each string of ``length`` bytes holds an anchor: its 24-byte substring of least
   hash. Equal strings have equal anchors, about one every 14 bytes.
2. Anchors that occur in one document only are dropped. They travel as packed
   numbers; copies within one batch of documents meet there and travel no further.
3. The strings around the remaining anchors meet by anchor. Those equal to an
   earlier one are repeats; suffix order decides on the rest.
4. Each document joins its repeated spans and loses them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import BYTE_CODES, mix
from tillroll.llm.texts import arrow_schema, record_batch

GRAM = 24
SEGMENT = 4_000_000
SORTED_AT_ONCE = 500_000
HASH_BYTES = 6
ANCHOR_DDL = "bucket int, known boolean, hashes binary, docs binary"
SHARED_DDL = "doc_id bigint, anchor bigint"
PASSAGE_DDL = "bucket int, anchors binary, docs binary, starts binary, sizes binary, passages binary"
SPAN_DDL = "doc_id bigint, start bigint, end bigint"
RESULT_DDL = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
    "removed array<struct<start:bigint, end:bigint>>"
)


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last) per anchor: the windows of ``length`` bytes that start
    from first to last have this anchor. Together they are all windows of ``raw``."""
    out = []
    for at in range(0, max(1, len(raw) - length + 1), SEGMENT):
        codes = np.frombuffer(raw, np.uint8)[at:at + SEGMENT + length - 1]
        if len(codes) < length:
            break
        letters = BYTE_CODES[codes]
        # The hash of 24 bytes from hashes of 3, 6, 12: each doubling shifts one half.
        grams = letters[:-2] + letters[1:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
        for size, factor in ((3, 0x165667B19E3779F9), (6, 0xD6E8FEB86659FD93), (12, 0xA0761D6478BD642F)):
            grams = grams[:-size] * np.uint64(factor) + (grams[size:] ^ (grams[size:] >> np.uint64(29)))
        grams = mix(grams)
        least = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
        reach, width = 1, length - GRAM + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        place = (least[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        out.append((grams[place] >> np.uint64(64 - 8 * HASH_BYTES), first + at, last + at))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def packed_hashes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked_hashes(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def anchor_batches(texts: DataFrame, length: int, buckets: int, flush: int = 1_500_000) -> DataFrame:
    """Packed anchors by bucket. ``known`` ones occur in several documents of one
    batch; of the others, and once for each known one, the smallest document asks
    whether other batches have the anchor too."""
    schema = arrow_schema(ANCHOR_DDL)

    def packed(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        different = np.concatenate([[True], docs[1:] != docs[:-1]]) | new
        hashes, docs, new = hashes[different], docs[different], new[different]
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group] > 1
        rows = []
        for known, chosen in ((False, new), (True, several)):
            h, d = hashes[chosen], docs[chosen]
            bucket = (h % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((d, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if end > start:
                    part = order[start:end]
                    rows.append((b, known, packed_hashes(h[part]), d[part].tobytes()))
        return record_batch(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = anchors(raw.as_py(), length)[0] if key is not None else ()
                if len(hashes):
                    held.append((hashes, np.full(len(hashes), key, np.int64)))
                    size += len(hashes)
                if size >= flush:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield packed(*map(np.concatenate, zip(*held)))

    return texts.mapInArrow(run, ANCHOR_DDL)


def shared_anchors(batches_of_anchors: DataFrame) -> DataFrame:
    """(document, anchor) for anchors that occur in several documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(hashes.view(np.int64))], ["doc_id", "anchor"])

        rows = ((r.column(0)[i].as_py(), r.column(1)[i].as_py(), r.column(2)[i].as_py(), r.column(3)[i].as_py())
                for r in batches for i in range(r.num_rows))
        for _, bucket in groupby(rows, lambda r: r[0]):
            asked = []
            for _, known, hashes, docs in bucket:
                hashes, docs = unpacked_hashes(hashes), np.frombuffer(docs, np.int64)
                if known:
                    yield out(hashes, docs)
                else:
                    asked.append((hashes, docs))
            hashes, docs = map(np.concatenate, zip(*asked))
            order = np.argsort(hashes, kind="stable")
            hashes, docs = hashes[order], docs[order]
            same = hashes[1:] == hashes[:-1]
            several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            yield out(hashes[several], docs[several])

    return batches_of_anchors.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, SHARED_DDL)


def squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def restored(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(raw, decompressed_size=8 * n, codec="zstd", asbytes=True), np.int64)


def passages(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """The strings around shared anchors, packed by bucket. ``texts`` has doc_id,
    raw and anchors (an array, or null for none). Of equal strings in one batch only
    the smallest document's travels; rows without passages hold the others' spans."""
    schema = arrow_schema(PASSAGE_DDL)

    def packed(rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple]:
        anchor, doc, start = (np.array(x, np.int64) for x in list(zip(*rows))[:3])
        strings = [r[3] for r in rows]
        size = np.array([len(x) for x in strings])
        order = np.argsort(anchor % buckets, kind="stable")
        cuts = np.searchsorted((anchor % buckets)[order], np.arange(buckets + 1))
        for b, (first, end) in enumerate(zip(cuts, cuts[1:])):
            if end > first:
                part = order[first:end]
                text = pa.compress(b"".join([strings[i] for i in part]), codec="zstd", asbytes=True)
                yield b, packed_hashes(anchor[part].view(np.uint64)), *(squeezed(x[part]) for x in (doc, start, size)), text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fresh: list[tuple[int, int, int, bytes]] = []
            spans: list[tuple[int, int, int]] = []
            seen: dict[tuple[int, bytes], int] = {}
            keys = batch.column(0).to_pylist()
            for i in sorted((i for i in range(len(keys)) if batch.column(2)[i].is_valid), key=lambda i: keys[i]):
                key, raw = keys[i], batch.column(1)[i].as_py()
                wanted = np.unique(batch.column(2)[i].values.to_numpy(zero_copy_only=False))
                hashes, first, last = anchors(raw, length)
                place = np.minimum(np.searchsorted(wanted, hashes.view(np.int64)), len(wanted) - 1)
                hit = wanted[place] == hashes.view(np.int64)
                done = -1
                for h, a, b in zip(hashes[hit].tolist(), first[hit].tolist(), (last[hit] + length).tolist()):
                    passage = raw[a:b]
                    if seen.setdefault((h, passage), key) == key:
                        fresh.append((h, key, a, passage))
                    elif a <= done:
                        spans[-1] = (key, spans[-1][1], b)
                        done = b
                    else:
                        spans.append((key, a, b))
                        done = b
                if len(fresh) > 1_000_000:
                    yield record_batch(list(packed(fresh)), schema)
                    fresh = []
            out = list(packed(fresh)) if fresh else []
            if spans:
                doc, start, end = map(np.array, zip(*spans))
                out.append((int(doc[0] % buckets), bytes(HASH_BYTES * len(doc)), squeezed(doc), squeezed(start), squeezed(end - start), None))
            yield record_batch(out, schema)

    return texts.mapInArrow(run, PASSAGE_DDL)


def earlier_matches(strings: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset) of every suffix whose longest previous factor, the longest
    start it shares with a suffix of a smaller document, has ``length`` bytes.

    Suffixes are sorted by their first ``length`` bytes. Walking back and forth in
    that order, the nearest suffix of a smaller document shares most; it shares
    ``length`` bytes exactly when no border of unequal suffixes lies between. Many
    suffixes are sorted in classes by their first eight bytes."""
    sizes = np.array([len(s) for s in strings])
    text = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    count = sizes - length + 1
    string = np.repeat(np.arange(len(strings)), count)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
    start = (np.cumsum(sizes) - sizes)[string] + offset
    eight = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | text[i:len(text) - 7 + i]
    classes = len(start) // SORTED_AT_ONCE + 1
    of_class = mix(eight[start]) % np.uint64(classes)
    ranked = np.unique(docs, return_inverse=True)[1]
    most = int(ranked.max(initial=0)) + 1
    found = []
    for c in range(classes):
        chosen = np.flatnonzero(of_class == c)
        columns = [eight[start[chosen] + min(i, length - 8)] for i in range(0, length, 8)]
        order = np.lexsort(columns[::-1])
        border = np.zeros(len(order), bool)
        for column in columns:
            border[1:] |= column[order[1:]] != column[order[:-1]]
        doc, run = ranked[string[chosen[order]]], np.cumsum(border)
        before = np.minimum.accumulate(doc - run * most) + run * most
        after = np.minimum.accumulate((doc + run * most)[::-1])[::-1] - run * most
        found.append(chosen[order[np.minimum(before, after) < doc]])
    at = np.sort(np.concatenate(found))
    return string[at], offset[at]


def repeated_spans(around: DataFrame, length: int) -> DataFrame:
    """Spans of documents that stand in an earlier one; they may overlap."""
    def batch_of(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, start, end)], ["doc_id", "start", "end"])

    def new(*columns: np.ndarray) -> np.ndarray:
        """Where sorted rows differ from the row before."""
        out = np.ones(len(columns[0]), bool)
        out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([r.column(c)[i].as_py() for c in range(6)] for r in batches for i in range(r.num_rows))
        for _, bucket in groupby(rows, lambda r: r[0]):
            parts, strings = [], []
            for _, hashes, docs, starts, sizes, text in bucket:
                hashes = unpacked_hashes(hashes)
                doc, start, size = (restored(x, len(hashes)) for x in (docs, starts, sizes))
                if text is None:
                    yield batch_of(doc, start, start + size)
                    continue
                text = pa.decompress(text, decompressed_size=int(size.sum()), codec="zstd", asbytes=True)
                ends = np.cumsum(size)
                strings += [text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
                parts.append((hashes, doc, start, size))
            if not parts:
                continue
            anchor, doc, start, size = map(np.concatenate, zip(*parts))
            content = np.fromiter(map(hash, strings), np.int64, len(strings))
            order = np.lexsort((start, doc, content, anchor))
            anchor, doc, start, size, content = (x[order] for x in (anchor, doc, start, size, content))
            first = new(anchor, content)
            later = doc > doc[first][np.cumsum(first) - 1]
            yield batch_of(doc[later], start[later], (start + size)[later])
            group = np.cumsum(new(anchor)) - 1
            left = np.flatnonzero(~later & (np.bincount(group, first)[group] > 1))
            if len(left):
                string, offset = earlier_matches([strings[i] for i in order[left]], doc[left], length)
                if len(string):
                    begin = np.flatnonzero(new(string, offset - np.arange(len(string))))
                    end = np.append(begin[1:], len(string)) - 1
                    at = left[string[begin]]
                    yield batch_of(doc[at], start[at] + offset[begin], start[at] + offset[end] + length)

    return around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, SPAN_DDL)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, ``n_removed``
    bytes, ``n_spans`` maximal removed runs, ``kept_sha256`` of what is left, and
    the ``removed`` byte spans.

    A null text is empty. Documents need ids of their own: one without an id is
    left whole and removes nothing elsewhere. Strings are judged on the input, so
    the order of removal does not matter. Other columns are ignored."""
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("raw"))
    size = texts.agg(F.sum(F.length("raw"))).first()[0] or 0
    buckets = int(size // 16_000_000) + 16
    shared = shared_anchors(anchor_batches(texts, length, buckets))
    anchors_of = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Both joins read one shuffle of the texts; a filter here would make them differ.
    spans = repeated_spans(passages(texts.join(anchors_of, "doc_id", "left"), length, buckets), length)
    spans_of = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = arrow_schema(RESULT_DDL)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, raw, spans in zip(*(batch.column(i) for i in range(3))):
                raw, gone = raw.as_py(), merged(spans.as_py())
                kept, at = hashlib.sha256(), 0
                for start, end in gone:
                    kept.update(raw[at:start])
                    at = end
                kept.update(raw[at:])
                removed = [{"start": a, "end": b} for a, b in gone]
                rows.append((key.as_py(), len(raw), sum(b - a for a, b in gone), len(gone), kept.hexdigest(), removed))
            yield record_batch(rows, schema)

    return texts.join(spans_of, "doc_id", "left").mapInArrow(cut, RESULT_DDL)
