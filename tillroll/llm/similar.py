"""Groups of documents whose word sequences overlap (Jaccard similarity).

A document is its set of hashed shingles. Documents that can reach the threshold
meet by keys, and those that share keys form blocks:

* Small sets use pairs of their rarest shingles. Two similar sets share so many that
  two of the rarest ones of each must be among them, in any order that all documents
  keep to. A line that many documents share comes last in that order, so it does
  not bring them together. In a large corpus unrelated texts often share one rare
  shingle by chance, and such meetings would chain most texts into one block.
* Large sets use partition keys. They differ in few shingles, so when shingles are
  dealt by hash into more parts than that, some part is equal in both. A part of a
  large set says more than one shingle, and there are fewer parts than rare shingles.

Within a block a signature tree joins the sets. Nodes hold the OR of their sets'
bitmaps and the range of their sizes. Pairs of nodes are visited from the top and
dropped when even the largest possible overlap is too small, or when all their
documents are already linked. What remains is checked on the exact sets.

Copies count once per block. A block too large for one task is cut into chunks
that meet pairwise in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import ceil, exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shingles import mix, shingle_sets
from tillroll.llm.texts import arrow_schema, record_batch
from tillroll.locations import ensure_checkpoint_dir
from tillroll.operators.links import connected_components

LEAF = 16
FANOUT = 8
CHUNK_WEIGHT = 1_500_000
#: sets of up to this many shingles, and partners of their size, meet by rare shingles
SMALL_SET = 128
#: counters of shingles, by hash: 2 MB at any size of the corpus
COUNTERS, COUNTERS_A_ROW = 1 << 18, 1 << 12
COUNTER_DDL = "place int, counts binary"
SIGNATURE_DDL = "doc_id bigint, n_shingles bigint, set_high bigint, set_low bigint, keys array<bigint>"
KEY_DDL = "key bigint, doc_id bigint"
LINK_DDL = "a bigint, b bigint"


@lru_cache(maxsize=None)
def size_classes(percent: int, largest: int) -> tuple[int, ...]:
    """First sizes of the classes; a set can only reach the threshold with sets
    of its own class and the two beside it."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return tuple(first)


@lru_cache(maxsize=None)
def class_parts(percent: int, fewest: int, most: int) -> tuple[int, int, int]:
    """(parts, least shingles a part needs, dealings) for sets of ``fewest`` to
    ``most`` shingles and their larger partners.

    Such sets differ in ``d`` shingles at most. With d + 1 parts one is equal for
    certain. For large sets fewer parts do: chance leaves 24 of them equal on
    average even at the threshold, and none with a probability below 1e-9. Where
    d + 1 parts would hold under 8 shingles each, that rule also applies.

    Parts with fewer than 3 shingles say too little to count: unrelated texts that share
    a phrase would meet by them. Small sets have many of those, so they are dealt several
    times over, until 13 parts that count are equal on average at the threshold."""
    differ = most * (100 - percent) // percent
    parts = 24
    while parts * exp(-differ / parts) < 24:
        parts += 1
    if differ + 1 <= parts and (percent >= 88 or differ < 8):
        return differ + 1, 0, 1
    common, apart = (2 * fewest * x / (100 + percent) / parts for x in (percent, 100 - percent))
    equal = parts * exp(-apart) * (1 - (1 + common + common**2 / 2) * exp(-common))
    return parts, 3, ceil(13 / equal)


@lru_cache(maxsize=None)
def part_borders(parts: int) -> np.ndarray:
    """The hashes at which all but the first of equally wide parts begin."""
    return (np.arange(1, parts, dtype=object) * 2**64 // parts).astype(np.uint64)


def partition_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one sorted set; two sets that reach the threshold share one."""
    n = len(shingles)
    if not n:
        return shingles
    first = size_classes(percent, n)
    own = int(np.searchsorted(first, n, "right")) - 1
    out, dealings_summed = [], []
    for tag in (own, own - 1):
        if tag < 0:
            continue
        most = (first[tag + 1] if tag + 1 < len(first) else first[tag] * 100 // percent + 1) - 1
        parts, least, dealings = class_parts(percent, first[tag], most)
        borders = part_borders(parts)
        for dealing in range(dealings):
            if dealing == len(dealings_summed):
                dealt = np.sort(mix(shingles ^ mix(np.full(1, dealing, np.uint64)))) if dealing else shingles
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(dealt + np.uint64(1)), dtype=np.uint64)])
                dealings_summed.append((dealt, sums))
            dealt, sums = dealings_summed[dealing]
            cuts = np.concatenate([[0], np.searchsorted(dealt, borders), [n]])
            content = sums[cuts[1:]] - sums[cuts[:-1]]
            keys = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64((dealing << 16 | tag + 1) << 32)))
            out.append(keys[np.diff(cuts) >= least])
    return np.concatenate(out)


def rarest(shingles: np.ndarray, percent: int, counts: np.ndarray, shared: int = 1) -> np.ndarray:
    """The rarest shingles of a set, in an order common to all sets. Two sets that reach
    the threshold have ``shared`` of them in common, if they have as many at all.

    Similar sets share at least ``percent`` of the shingles of each. Without their
    last ``percent`` in a common order, less ``shared``, both still hold the first shared ones."""
    n = len(shingles)
    keys = n - -(-n * percent // 100) + shared
    return shingles[np.lexsort((shingles, counts[shingles % np.uint64(len(counts))]))[:keys]]


def rare_keys(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """Keys of one small set; two sets that reach the threshold share one. A key is a
    pair of rare shingles, or a single one where sets can link by that alone."""
    rare = rarest(shingles, percent, counts, 2)
    first, second = np.triu_indices(len(rare), 1)
    pairs = mix(rare[first] + mix(rare[second]))
    return np.concatenate([rare, pairs]) if len(shingles) * percent <= 100 else pairs


def small_set_counts(texts: DataFrame, words: int, percent: int) -> np.ndarray:
    """How many small sets hold a shingle of each counter. Tasks count on their own, and
    one row per ``COUNTERS_A_ROW`` counters leaves the sum."""
    schema = arrow_schema(COUNTER_DDL)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = [s for s in shingle_sets(batch.column(0).slice(at, 1000).to_pylist(), words) if len(s) <= SMALL_SET * 100 // percent]
                if sets:
                    counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        rows = counts.reshape(-1, COUNTERS_A_ROW)
        yield record_batch([(i, row.tobytes()) for i, row in enumerate(rows) if row.any()], schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[place] = sums.get(place, 0) + np.frombuffer(row, np.int64)
        yield record_batch([(place, row.tobytes()) for place, row in sums.items()], schema)

    counts = np.zeros((COUNTERS // COUNTERS_A_ROW, COUNTERS_A_ROW), np.int64)
    for place, row in texts.select("raw").mapInArrow(count, COUNTER_DDL).repartition("place").mapInArrow(add, COUNTER_DDL).collect():
        counts[place] = np.frombuffer(row, np.int64)
    return counts.ravel()


def needed(a, b, percent: int):
    """The least overlap with which sets of ``a`` and ``b`` shingles link."""
    return -(-(a + b) * percent // (100 + percent))


def tree_levels(bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """From the leaves up: OR of bitmaps, least and largest size, and most
    shingles that share a bit with another of their set."""
    levels, width = [(bits, sizes, sizes, spare)], LEAF
    while len(levels) == 1 or len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), width)
        joined = zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), levels[-1])
        levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in joined))
        width = FANOUT
    return levels


def possible(level: tuple[np.ndarray, ...], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold a link, by the largest possible overlap."""
    bits, least, largest, spare = level
    keep = np.zeros(len(i), bool)
    step = max(1, 4_000_000 // bits.shape[1])
    for at in range(0, len(i), step):
        a, b = i[at:at + step], j[at:at + step]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
        overlap = np.minimum(overlap, np.minimum(largest[a], largest[b]))
        keep[at:at + step] = overlap >= needed(least[a], least[b], percent)
    return keep


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions that link, enough of them to connect every group."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((sizes, [s[0] for s in sets]))  # similar sets often share their least shingle
    sets, sizes = [sets[i] for i in order], sizes[order]
    width = 1 << int(np.clip(np.ceil(np.log2(4 * np.quantile(sizes, 0.9))), 8, 17))
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, s in zip(bits, sets):
        bit = np.unique(s % np.uint64(width))
        np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = tree_levels(bits, sizes, spare)
    i = j = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, 1, -1):
        keep = possible(levels[depth], i, j, percent)
        grid = np.arange(FANOUT)
        below = len(levels[depth - 1][0])
        i, j = (x.ravel() for x in np.broadcast_arrays(
            i[keep][:, None, None] * FANOUT + grid[:, None], j[keep][:, None, None] * FANOUT + grid
        ))
        inside = (i <= j) & (j < below)
        i, j = i[inside], j[inside]
    keep = possible(levels[1], i, j, percent)
    i, j = i[keep], j[keep]
    group = np.arange(len(sets))
    for x, y in sorted(zip(i.tolist(), j.tolist()), key=lambda p: (p[1] - p[0], p[0])):
        left, right = np.arange(x * LEAF, min(len(sets), x * LEAF + LEAF)), np.arange(y * LEAF, min(len(sets), y * LEAF + LEAF))
        apart = group[left][:, None] != group[right]
        if x == y:
            apart = np.triu(apart, 1)
        a, b = np.nonzero(apart)
        if not len(a):
            continue
        a, b = left[a], right[b]
        keep = possible(levels[0], a, b, percent)
        for p, q in zip(a[keep].tolist(), b[keep].tolist()):
            if group[p] != group[q]:
                both = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if 100 * both >= percent * (sizes[p] + sizes[q] - both):
                    group[group == group[q]] = group[p]
                    yield int(order[p]), int(order[q])


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its set's size, a 128-bit digest of the set, and its keys."""
    schema = arrow_schema(SIGNATURE_DDL)
    shared = docs.sparkSession.sparkContext.broadcast(small_set_counts(docs, words, percent))

    def keys(s: np.ndarray) -> np.ndarray:
        # A set between both limits may have partners on either side.
        rare = rare_keys(s, percent, shared.value) if len(s) <= SMALL_SET * 100 // percent else s[:0]
        return np.concatenate([rare, partition_keys(s, percent)]) if len(s) > SMALL_SET else rare

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for key, s in zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist(), words)):
                    digest = [int(x) for x in (mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))]
                    rows.append((key, len(s), *(x - 2**64 if x >= 2**63 else x for x in digest), keys(s).view(np.int64)))
                yield record_batch(rows, schema)

    return docs.mapInArrow(run, SIGNATURE_DDL)


def meeting_keys(known: DataFrame) -> DataFrame:
    """``key`` and ``doc_id`` of all documents, each key once per Arrow batch.

    Documents that meet within a batch get one key of their own per pair of first and
    later document instead, so whatever was connected by keys stays so. Most keys are
    held by one document only, and a key of many copies leaves few rows."""
    schema = arrow_schema(KEY_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            docs = np.repeat(batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy())
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            first, later = docs[new][np.cumsum(new) - 1][~new], docs[~new]
            own, at = np.unique(mix(first.view(np.uint64) ^ mix(later.view(np.uint64))).view(np.int64), return_index=True)
            columns = [keys[new], own, own], [docs[new], first[at], later[at]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], schema=schema)

    return known.select("doc_id", "keys").mapInArrow(run, KEY_DDL)


def tree_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in each cell. ``members`` has cell (string), doc_id and the
    text as binary; a cell fits into one task."""
    schema = arrow_schema(LINK_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    yield from zip(
                        part.column(0).to_pylist(), part.column(1).to_pylist(), shingle_sets(part.column(2).to_pylist(), words)
                    )

        found: list[tuple] = []
        for _, cell in groupby(rows(), lambda r: r[0]):
            ids, sets = zip(*((key, s) for _, key, s in cell if len(s)))
            found += [(ids[a], ids[b]) for a, b in links(list(sets), percent)]
            if len(found) > 10_000:
                yield record_batch(found, schema)
                found = []
        yield record_batch(found, schema)

    return members.repartition("cell").sortWithinPartitions("cell").select("cell", "doc_id", "raw").mapInArrow(run, LINK_DDL)


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (its distinct runs of
    ``words`` words) and ``component_id``, the smallest id it reaches by links.
    Two documents link when their sets' overlap is at least ``percent`` percent of
    their union. Copies link, and links chain.

    Null, empty and blank texts have no shingles and link with nothing, not even
    each other. Documents need ids of their own; a null id never links. Other
    columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("raw"))
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(texts, words, percent).checkpoint()
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")

    least = F.min("doc_id").over(Window.partitionBy("key"))
    meetings = meeting_keys(known).withColumn("a", least).where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    blocks = connected_components(meetings).toDF("doc_id", "block")

    in_block = blocks.join(known.drop("keys"), "doc_id")
    same_set = ["block", "set_high", "set_low", "n_shingles"]
    kinds = in_block.groupBy(*same_set).agg(F.min("doc_id").alias("first")).checkpoint()
    copies = in_block.join(kinds, same_set).where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    # A block's weight is its memory; each chunk gets its share by hash.
    weight = kinds.groupBy("block").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + 200).alias("weight")).where("n > 1")
    chunks = F.ceil(F.col("weight") / CHUNK_WEIGHT).cast("int")
    chunked = kinds.join(weight.select("block", chunks.alias("chunks")), "block").withColumn(
        "chunk", F.pmod(F.xxhash64("first"), "chunks").cast("int")
    )
    partner = F.when(F.col("chunks") <= 2, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk"))
    )
    cells = chunked.select("first", "block", "chunk", "chunks", F.explode(partner).alias("other")).select(
        F.col("first").alias("doc_id"),
        F.when(F.col("chunks") <= 2, F.col("block").cast("string"))
        .otherwise(F.concat_ws("/", "block", F.least("chunk", "other"), F.greatest("chunk", "other"))).alias("cell"),
    )
    linked = tree_links(texts.join(cells, "doc_id"), words, percent)
    groups = connected_components(copies.union(linked)).toDF("doc_id", "component_id")
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the smallest id of every group of similar documents.
    Documents without an id stay; all columns stay."""
    groups = similar_groups(docs, id_col=id_col, **options)
    later = groups.where("doc_id > component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(later, id_col, "left_anti")
