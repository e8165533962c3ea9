"""Packs documents into training sequences of a fixed size by best fit.

Bins are kept in order of the room they have left. Each carries two bitmaps: the
sources and the groups of copies it already holds. A document goes into the
tightest bin that has room and no conflict; the search starts at the first bin
with enough room and moves on to roomier ones until one is compatible.

Each task packs its rows block by block as they stream in, so memory and the length
of a search are bounded by a block. What lies in part-filled bins is then packed once
more, in blocks over all tasks, so small tasks do not leave many of them. Only those
pieces are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import arrow_schema, record_batch
from tillroll.locations import ensure_checkpoint_dir

BLOCK_ROWS = 8192
BLOCK_BYTES = 32_000_000
#: a bin with less than this share of its bytes in use is packed once more
FULL = 0.97
DDL = "bin_id bigint, slot int, doc_id bigint, piece int, n_bytes int, text string, source string, copies bigint, full boolean"
#: bins of the second packing have numbers from here on
SECOND = 1 << 62


def cut(raw: bytes, capacity: int) -> list[bytes]:
    """Pieces of at most ``capacity`` bytes that end between characters."""
    out, at = [], 0
    while len(raw) - at > capacity:
        end = at + capacity
        while raw[end] & 0xC0 == 0x80:
            end -= 1
        out.append(raw[at:end])
        at = end
    return [*out, raw[at:]]


def source_bits(sources: list, sizes: list[int], capacity: int) -> list[int]:
    """One bit per item. A bin takes one item of each bit, so items of a source
    conflict. A source with a large share of the items gets as many bits as an
    average bin would hold of it; otherwise it would fill bins of its own."""
    per_bin = max(1.0, capacity * len(sizes) / max(1, sum(sizes)))
    lanes = {s: max(1, -int(-per_bin * n // len(sizes))) for s, n in Counter(sources).items()}
    first, bits = {}, 0
    for source, n in lanes.items():
        first[source], bits = bits, bits + n
    dealt: Counter = Counter()
    out = []
    for source in sources:
        out.append(1 << first[source] + dealt[source] % lanes[source])
        dealt[source] += 1
    return out


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, largest items first. Items of one bin differ in
    cluster and source bit, and their sizes add up to ``capacity`` at most."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bits = dict(zip(order, source_bits([sources[i] for i in order], sizes, capacity)))
    numbers = {c: i for i, c in enumerate(dict.fromkeys(clusters))}
    by_room: list[tuple[int, int]] = []
    held_sources, held_clusters, place = [], [], [0] * len(sizes)
    for i in order:
        source, cluster = bits[i], 1 << numbers[clusters[i]]
        at = bisect_left(by_room, (sizes[i], -1))
        while at < len(by_room) and (
            held_sources[by_room[at][1]] & source or held_clusters[by_room[at][1]] & cluster
        ):
            at += 1
        if at < len(by_room):
            room, chosen = by_room.pop(at)
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        place[i] = chosen
        if room > sizes[i]:
            insort(by_room, (room - sizes[i], chosen))
    return place


def pack_documents(
    docs: DataFrame, capacity: int = 16_384, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", cluster_col: str | None = None,
) -> DataFrame:
    """One row per piece of a document: its bin, its slot there, the document's
    id, the piece's number, its size and text. A bin's pieces with one separator
    byte after each fill ``capacity`` bytes at most.

    A text over the capacity is cut between characters; its pieces joined give it
    back. A null text is packed as an empty one. ``cluster_col`` names groups of
    copies that must not share a bin; without it, texts equal but for case and
    white space form a group. Null sources or clusters are a group of their own.
    Extra columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    cluster = F.col(cluster_col) if cluster_col else F.lower(F.regexp_replace(text, r"\s+", " "))
    schema = arrow_schema(DDL)

    def packed(rows: list[tuple], first_bin: int) -> tuple[pa.RecordBatch, int]:
        items = [
            (key, first + n, piece, source, copies)
            for key, first, raw, source, copies in rows for n, piece in enumerate(cut(raw, capacity - 1))
        ]
        if not items:
            return record_batch([], schema), first_bin
        place = best_fit([len(x[2]) + 1 for x in items], [x[3] for x in items], [x[4] for x in items], capacity)
        slots, fill = Counter(), Counter()
        for chosen, item in zip(place, items):
            fill[chosen] += len(item[2]) + 1
        out = []
        for chosen, (key, n, piece, source, copies) in sorted(zip(place, items), key=lambda x: x[0]):
            full = fill[chosen] >= FULL * capacity
            out.append((first_bin + chosen, slots[chosen], key, n, len(piece), piece.decode("utf-8"), source, copies, full))
            slots[chosen] += 1
        return record_batch(out, schema), first_bin + max(place) + 1

    def pack(rows: DataFrame, first_bin: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            next_bin = first_bin + (TaskContext.get().partitionId() << 40)
            held, size = [], 0
            for batch in batches:
                for row in zip(*batch.columns):
                    held.append(tuple(x.as_py() for x in row))
                    size += len(held[-1][2])
                    if len(held) >= BLOCK_ROWS or size >= BLOCK_BYTES:
                        done, next_bin = packed(held, next_bin)
                        yield done
                        held, size = [], 0
            yield packed(held, next_bin)[0]

        return rows.mapInArrow(run, DDL)

    columns = (F.col(id_col), F.lit(0), text.cast("binary"), F.col(source_col).cast("string"), F.xxhash64(cluster))
    ensure_checkpoint_dir(docs.sparkSession)
    # Kept, as a second run over unordered input could pack otherwise and lose pieces.
    first = pack(docs.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))), 0).checkpoint()
    left = first.where("NOT full").select("doc_id", "piece", F.col("text").cast("binary").alias("raw"), "source", "copies")
    rows, size = left.agg(F.count("*"), F.coalesce(F.sum(F.length("raw")), F.lit(0))).first()
    blocks = max(1, rows // BLOCK_ROWS, size // BLOCK_BYTES)
    again = pack(left.repartition(blocks, "doc_id", "piece"), SECOND)
    return first.where("full").union(again).drop("source", "copies", "full")
