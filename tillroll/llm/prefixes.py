"""The prefix trie of forked conversations, which share their first turns.

A fork is stored as a reference: the first turns of another conversation, then its
own. Its texts are never put together. Each turn has a fingerprint at its place,
and fingerprints of neighbouring stretches combine by adding, in any grouping. So
the product over a prefix is the product over the borrowed head times that over
the fork's own turns, and a trie node is one value of depth and product.

Every row keeps the digest of its stored turn. All members of a node must agree in
that digest and in the node above. By induction over the depth equal products then
mean equal turns; a collision stops the job instead of joining two prefixes.

A node belongs to its smallest member, which also owns the nodes below it on its
own path. Sums over a subtree are therefore sums over members: each brings what
the nodes that it owns from there on hold. That takes two aggregations and no
iteration, however deep the trie.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import arrow_schema, record_batch
from tillroll.locations import ensure_checkpoint_dir

#: parts in which the forks of one conversation, and the children of one node, are dealt
LANES = 32
NODE = ("depth", "f1", "f2")
ENDS = "depth bigint, f1 decimal(38,0), f2 decimal(38,0), ends_sha256 string"


def stored_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, its length in characters and its digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select(
        "conv_id", (F.row_number().over(in_order) - 1).cast("bigint").alias("place"),
        F.char_length(text).cast("bigint").alias("chars"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
    )


def forked_turns(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """References to the turns of every fork (conv_id, depth from 1, chars, digest)."""
    lane = F.pmod(F.xxhash64("conv_id"), F.lit(LANES))
    heads = forks.groupBy(F.col("base_id").alias("_base")).agg(F.max("head").alias("_longest"))
    heads = stored.withColumnRenamed("conv_id", "_base").join(heads, "_base").where("place < _longest")
    lengths = heads.groupBy("_base").agg(F.count(F.lit(1)).alias("_stored"))

    def dealt(df):
        return df.withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)).cast("array<bigint>")))

    placed = forks.withColumn("_lane", lane).withColumnRenamed("base_id", "_base")
    borrowed = placed.join(dealt(heads), ["_base", "_lane"]).where("place < head")
    shift = placed.join(dealt(lengths), ["_base", "_lane"], "left").select(
        "conv_id", "head", F.least("head", F.coalesce("_stored", F.lit(0))).alias("_borrowed")
    )
    own = stored.join(shift, "conv_id").where("place >= head")
    return borrowed.select("conv_id", (F.col("place") + 1).alias("depth"), "chars", "digest").unionByName(
        own.select("conv_id", (F.col("place") - F.col("head") + F.col("_borrowed") + 1).alias("depth"), "chars", "digest")
    )


def member_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the conversations that end there, in numeric order.
    A digest reads its input in order, so one task streams each node's ids."""
    schema = arrow_schema(ENDS)

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for key, members in groupby(zip(keys, batch.column(3).to_pylist()), key=lambda row: row[0]):
                text = ",".join(str(conv_id) for _, conv_id in members).encode()
                if key == node:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text)
            yield record_batch(done, schema)
        if digest:
            yield record_batch([(*node, digest.hexdigest())], schema)

    by_node = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return by_node.mapInArrow(run, ENDS)


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per different sequence of first turns, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null turn
    numbers come first, equal ones follow role and text, and a null role or text is
    empty. ``forks`` has one row per conversation to build: conv_id, base_id and head.
    It starts with the first ``head`` turns of ``base_id`` (fewer if that has fewer,
    none if it does not exist) and goes on with its own turns after its first ``head``.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters
    that members need not store again, over the subtree) and ends_sha256 (digest of
    the members that end here). No forks give no rows."""
    ensure_checkpoint_dir(turns.sparkSession)
    forks = forks.select(*(F.col(c).cast("bigint") for c in ("conv_id", "base_id", "head")))
    references = forked_turns(stored_turns(turns), forks)
    zero = F.lit(0).cast("bigint")
    root = forks.select("conv_id", zero.alias("depth"), zero.alias("chars"), F.lit(b"").alias("digest"))
    path = Window.partitionBy("conv_id").orderBy("depth")

    def product(seed):
        term = F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "digest")).otherwise(zero)
        return F.sum(term.cast("decimal(20,0)")).over(path).cast("decimal(38,0)")

    rows = references.unionByName(root).withColumns({"f1": product(1), "f2": product(2)})
    rows = rows.withColumns({
        "above": F.struct(F.lag("f1").over(path), F.lag("f2").over(path)),
        "length": F.max("depth").over(Window.partitionBy("conv_id")),
    }).checkpoint()

    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("_deepest"),
        F.max("chars").alias("_chars"),
        ((F.min("digest") == F.max("digest")) & (F.min("above") == F.max("above"))).alias("_same"),
    )
    collision = F.raise_error(F.lit("two different prefixes have the same fingerprint")).cast("bigint")
    owned = nodes.select(
        "conv_id", "depth", F.when(F.col("_same"), (F.col("n_convs") - 1) * F.col("_chars")).otherwise(collision).alias("_saved"),
        (F.col("_deepest") == F.col("depth")).cast("bigint").alias("_leaf"),
    )
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    brought = rows.join(owned, ["conv_id", "depth"], "left").withColumns({
        "_saved_below": F.sum(F.coalesce("_saved", zero)).over(below),
        "_leaves_below": F.sum(F.coalesce("_leaf", zero)).over(below),
        "_child": F.lag(F.col("_saved").isNotNull().cast("bigint"), 1, 0).over(below),
    })
    trie = brought.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("_child").alias("n_children"),
        F.sum("_leaves_below").alias("n_leaves"), F.sum("_saved_below").alias("saved_tokens"), F.min("above").alias("above"),
    ).checkpoint()

    # A node's parent is found by product; the children of one parent are dealt into lanes.
    parents = trie.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.struct("f1", "f2").alias("above"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)).cast("array<bigint>")).alias("_lane"),
    )
    ends = member_digests(rows.where("depth = length"))
    return (
        trie.withColumn("_lane", F.pmod(F.xxhash64("conv_id"), F.lit(LANES)))
        .join(parents, ["depth", "above", "_lane"], "left")
        .join(ends, list(NODE), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
