"""Named jobs over a folder of corpus tables: ``documents``, ``embeddings``,
``benchmark``, ``labels`` and ``conversations``, each as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import decode_tokens, encode_texts
from tillroll.llm.chat import format_conversations, read_back
from tillroll.llm.credentials import find_secrets
from tillroll.llm.leaks import find_leaks
from tillroll.llm.neighbors import nearest_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal import find_personal_data
from tillroll.llm.quality import score_quality
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.runs import find_runs
from tillroll.llm.sharding import assign_shards
from tillroll.llm.similar import similar_groups


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def neighbor_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def chat_digests(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Formats conversations and reads back what the result holds. Without a
    path, the byte-level vocabulary in the folder TOKENIZER_DIR is used."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_conversations(conversations, path))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 16,384 bytes."""
    return pack_documents(read_table(spark, tables_dir, "documents"), capacity=16_384)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and
    every span."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *(kind_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the pattern
    matches, and every span."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    base = F.filter("personal", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(kind_count(F.col("personal"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("personal")).alias("spans"),
    )


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test item found in a document, with its edits and place."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated quality score for every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier
    document has."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), length=50).drop("removed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the longest one, and digests of all
    runs and of the text without repetitions."""
    found = find_runs(docs)
    best = F.sort_array(F.transform("runs", lambda r: F.struct(
        -r["length"], r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    longest = F.try_element_at(best, F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document as byte-level BPE tokens and decoded again. Without a path, the
    multilingual ranks in the folder TOKENIZER_DIR are used."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_tokens(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
