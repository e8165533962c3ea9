"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every document hashes to one of 32,768 cells of a ring. Each shard owns many
points (virtual nodes) on that ring, and a document belongs to the first point
clockwise of its cell. A shard takes documents up to its capacity; what does not
fit continues clockwise to the next point whose shard has room. Capacities add
up to the number of documents and differ by one at most, so the shards do too.

Only the cells' document counts reach the driver, at most 32,768 numbers at any
input size. Documents move once, in a shuffle of their id, size and checksum.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 15
CELLS = 1 << CELL_BITS


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.md5(f"{shard}/{node}".encode()).digest()[:4]) >> (32 - CELL_BITS)

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = 64) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, slot of the first rank): which shard
    takes which of a cell's documents, ranked within the cell from 0."""
    points = ring_points(shards, virtual_nodes)
    at = [cell for cell, _ in points]
    waiting = [deque() for _ in points]
    for cell in sorted(counts):
        waiting[bisect_left(at, cell) % len(points)].append((cell, 0, counts[cell]))
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken: list[list[tuple[int, int, int]]] = [[] for _ in range(shards)]
    while any(waiting):
        onward = [deque() for _ in points]
        for i, (_, shard) in enumerate(points):
            while waiting[i] and room[shard]:
                cell, first, end = waiting[i].popleft()
                fits = min(room[shard], end - first)
                taken[shard].append((cell, first, first + fits))
                room[shard] -= fits
                if first + fits < end:
                    waiting[i].appendleft((cell, first + fits, end))
            onward[(i + 1) % len(points)].extend(waiting[i])
        waiting = onward
    plan = []
    for shard, parts in enumerate(taken):
        slot = 0
        for cell, first, end in sorted(parts):
            plan.append((cell, first, end, shard, slot))
            slot += end - first
    return plan


def assign_shards(
    docs: DataFrame, shards: int = 16, virtual_nodes: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, 2, ... within the shard).

    A null text counts as empty. A document without an id hashes by its text.
    Rows that repeat an id are placed one by one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_col))).alias("position"),
    ).withColumn("cell", F.shiftrightunsigned("position", 64 - CELL_BITS).cast("int"))
    counts = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().toLocalIterator()}
    plan = spark.createDataFrame(
        place_cells(counts, shards, virtual_nodes), "cell int, first long, end long, shard int, first_slot long"
    )
    in_cell = Window.partitionBy("cell").orderBy("position", "id", "size", "text_crc32")
    ranked = keyed.withColumn("rank", F.row_number().over(in_cell).cast("long") - 1)
    here = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return (
        ranked.join(F.broadcast(plan), "cell")  # bounded by the number of cells and ring points
        .where(here)
        .select(
            F.col("id").alias(id_col), "size", "text_crc32", "shard",
            (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
        )
    )
