"""Groups of linked records, and joins that stand keys which many rows share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: edges whose nodes take at most some 100 MB in one task
ONE_TASK_EDGES = 200_000
#: keys whose rows are dealt over ``DEALT_OVER`` tasks in a join; any other key has under 1% of all rows
FREQUENT_KEYS = 100
DEALT_OVER = 256


def join_dealt(rows: DataFrame, lookup: DataFrame, key: str, counted: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` that has one row per ``key``.

    Rows of the most frequent keys are dealt over many tasks, and their lookup rows
    are repeated as often, so no task gets all rows of such a key. ``counted`` has
    the keys of ``rows`` where those are costly to compute."""
    counts = (rows if counted is None else counted).groupBy(key).count()
    frequent = F.broadcast(counts.orderBy(F.desc("count"), key).limit(FREQUENT_KEYS).select(key, F.lit(True).alias("frequent")))
    place = F.when(F.col("frequent"), F.pmod(F.xxhash64(*rows.columns), F.lit(DEALT_OVER)).cast("int")).otherwise(0)
    places = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(DEALT_OVER - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(frequent, key, "left").withColumn("place", place).drop("frequent")
    repeated = lookup.join(frequent, key, "left").withColumn("place", F.explode(places)).drop("frequent")
    return dealt.join(repeated.hint("merge"), [key, "place"]).drop("place")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges
    ``a``, ``b`` (bigint). Loops and repeated edges do no harm.

    Each round every node moves to its least neighbour, and edges follow. The
    first round orders nodes by number, which settles stars at once; later ones
    by a random order, which shrinks any graph, long chains too. Once few edges
    are left (``ONE_TASK_EDGES``), one task joins their nodes. Each round's moves
    and edges are checkpointed. No side that grows with the graph is broadcast, and
    nodes with very many neighbours or members are dealt over tasks."""
    edges = edges.where("a <> b").distinct().checkpoint()
    places, few = None, False
    while not few:
        if places is not None and edges.count() <= ONE_TASK_EDGES:
            few = True
            moves = edges.coalesce(1).mapInArrow(_joined, "old bigint, new bigint").checkpoint()
        else:
            def order(column: str):
                rank = F.col(column) if places is None else F.xxhash64(column)
                return F.struct(rank.alias("rank"), F.col(column).alias("node"))

            both = edges.union(edges.select("b", "a"))
            moves = both.groupBy("a").agg(F.min(order("b")).alias("least")).select(
                F.col("a").alias("old"), F.least("least", order("a"))["node"].alias("new")
            ).checkpoint()
            moved = join_dealt(edges, moves.toDF("a", "new_a"), "a")
            moved = join_dealt(moved, moves.toDF("b", "new_b"), "b", counted=edges).where("new_a <> new_b")
            edges = moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct().checkpoint()
        if places is None:
            places = moves.toDF("node", "at")
        else:  # a place that no longer has edges stays
            settled = places.select("at").distinct().join(moves.toDF("at", "new").hint("merge"), "at", "left").select(
                "at", F.coalesce("new", "at").alias("new")
            )
            places = join_dealt(places, settled, "at").select("node", F.col("new").alias("at")).checkpoint()
    smallest = places.groupBy("at").agg(F.min("node").alias("component"))
    return join_dealt(places, smallest, "at").select("node", "component")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, one node of its component) for the edges of one task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = above[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    columns = [pa.array(x, pa.int64()) for x in (nodes, list(map(top, nodes)))]
    yield pa.RecordBatch.from_arrays(columns, ["old", "new"])
