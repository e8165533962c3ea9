"""Nearest vectors by cosine with multiprobe p-stable hashing.

Vectors are scaled to length 1, where Euclidean and cosine order agree. Every
table hashes a vector to ``functions`` numbers floor((a.v + b) / width), with
normal (2-stable) directions a. A query visits its own bucket and perturbed ones,
those first whose summed squared distance to the crossed borders is least: the
likeliest to hold neighbours. The candidates of all tables are merged and ranked
by their exact cosine.

Queries go to the vectors in blocks of fixed size, and each task of the vector
table answers a whole block from its own buckets, so no bucket is ever gathered
in one place, however many vectors it holds. Tasks return only their best few.
Where the visited buckets of a block hold too few, the nearest other vectors of the
block fill up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 4096
PAIRS = 4_000_000
DDL = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors in double precision, without vectors that are null, empty
    or zero or hold a null, NaN or infinite number."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


class Tables:
    """Hash functions of all tables for vectors of one dimension."""

    def __init__(self, dimension: int, tables: int, functions: int, width: float, probes: int, seed: int):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(tables, dimension, functions)) / width
        self.offsets = random.uniform(size=(tables, functions))
        self.steps = np.array(list(product((-1, 0, 1), repeat=functions)), np.int64)
        self.probes = min(probes, len(self.steps))
        self.mix = np.array([pow(0x9E3779B1, i + 1, 2**40) for i in range(functions)], np.int64)

    def keys(self, units: np.ndarray, table: int) -> np.ndarray:
        return np.floor(units @ self.directions[table] + self.offsets[table]).astype(np.int64) @ self.mix

    def probed(self, units: np.ndarray, table: int) -> np.ndarray:
        """The bucket keys to visit, one row per query, likeliest first."""
        place = units @ self.directions[table] + self.offsets[table]
        home = np.floor(place)
        inside = place - home
        cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=2)
        total = sum(cost[:, i, self.steps[:, i] + 1] for i in range(self.steps.shape[1]))
        best = np.argsort(total, axis=1, kind="stable")[:, :self.probes]
        return (home.astype(np.int64) @ self.mix)[:, None] + (self.steps @ self.mix)[best]


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows times powers of two, so squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row; the same two vectors give the same bits wherever they stand."""
    a, b = scaled(a), scaled(b)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def block_answers(
    query_ids: np.ndarray, queries: np.ndarray, probed: list[np.ndarray], tables: Tables,
    ids: np.ndarray, vectors: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every query within one block of vectors, filled
    up with others when the visited buckets hold fewer."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Copies of a vector count once; of their ids the smallest k + 1 can matter.
    distinct, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    different = vectors[first]
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(distinct) + 1))
    units = scaled(different)
    units /= np.sqrt((units * units).sum(axis=1))[:, None]
    query_units = scaled(queries)
    query_units /= np.sqrt((query_units * query_units).sum(axis=1))[:, None]
    hashed = [np.unique(tables.keys(units, t), return_inverse=True) for t in range(len(probed))]
    out: tuple[list, list, list] = ([], [], [])
    step = max(1, PAIRS // len(units))
    for at in range(0, len(queries), step):
        now = slice(at, at + step)
        candidate = np.zeros((len(queries[now]), len(units)), bool)
        for keys, (buckets, bucket) in zip(probed, hashed):
            wanted = keys[now]
            place = np.minimum(np.searchsorted(buckets, wanted), len(buckets) - 1)
            visited = np.zeros((len(wanted), len(buckets)), bool)
            row, column = np.nonzero(buckets[place] == wanted)
            visited[row, place[row, column]] = True
            candidate |= visited[:, bucket]
        near = query_units[now] @ units.T
        near[~candidate] -= 4  # after all candidates, nearest first
        keep = min(k + 8, len(units))
        best = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
        for i, row in enumerate(best):
            for chosen in (row[near[i, row] > -2], row, range(len(units))):
                mine = np.concatenate([members[:0], *(members[starts[g]:min(starts[g + 1], starts[g] + k + 1)] for g in chosen)])
                mine = mine[ids[mine] != query_ids[at + i]]
                if len(mine) >= k:
                    break
            score = cosine(np.broadcast_to(queries[at + i], (len(mine), queries.shape[1])), vectors[mine])
            top = np.lexsort((ids[mine], -score))[:k]
            out[0].append(np.full(len(top), query_ids[at + i]))
            out[1].append(ids[mine][top])
            out[2].append(score[top])
    return tuple(np.concatenate(x) if x else np.zeros(0) for x in out)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 24, functions: int = 8, width: float = 1.5,
    probes: int = 200, seed: int = 11, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each query its ``k`` nearest vectors found: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the cosine in double precision. Ties go to
    the smaller id, and a query never finds its own id. It gets fewer than ``k``
    only when there are no more vectors to compare.

    Vectors and queries without direction (null, zero, or with a null or
    non-finite number) take no part; only vectors of equal dimension compare. An
    id that repeats counts once per different vector. The defaults find over nine
    in ten true neighbours even when vectors hardly cluster; clustered vectors
    need fewer ``tables`` and ``probes``."""
    spark = vectors.sparkSession
    data = usable(vectors, id_col, vector_col)

    def answer(query_ids: list[int], block: np.ndarray) -> DataFrame:
        dimension = block.shape[1]
        sent = spark.sparkContext.broadcast((np.array(query_ids, np.int64), block))  # at most QUERY_BLOCK vectors

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, block = sent.value
            hashes = Tables(dimension, tables, functions, width, probes, seed)
            units = scaled(block)
            units /= np.sqrt((units * units).sum(axis=1))[:, None]
            probed = [
                np.concatenate([hashes.probed(units[i:i + 256], t) for i in range(0, len(units), 256)]) for t in range(tables)
            ]
            for batch in batches:
                for at in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(at, VECTOR_BLOCK)
                    values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, dimension)
                    found = block_answers(
                        ids, block, probed, hashes, part.column(0).to_numpy(), np.ascontiguousarray(values) + 0.0, k
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                        ["query_id", "vec_id", "score"],
                    )

        return data.where(F.size("vector") == dimension).mapInArrow(run, DDL)

    answers = [spark.createDataFrame([], DDL)]
    rows = usable(queries, id_col, vector_col).orderBy(F.size("vector"), "vec_id").toLocalIterator()
    for _, same_size in groupby(rows, lambda r: len(r["vector"])):
        for _, block in groupby(enumerate(same_size), lambda x: x[0] // QUERY_BLOCK):
            block = [r for _, r in block]
            answers.append(answer([r["vec_id"] for r in block], np.array([r["vector"] for r in block])))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, answers).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
