"""Continuous cleaning of appended feed rows.

The same cleaning steps as the batch job run on each micro-batch. Exact
deduplication must hold across batches, so the stream keeps the digest of
every successful raw row it has seen in the state store: a copy arriving in a
later batch is dropped, and state grows by 32 bytes per distinct row rather
than by the whole row. The product lookup is a static table joined to every
batch. Progress, state and the sink's commit log live under the checkpoint
location, so a restart resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.cleaning import combine_sources, keep_successful, repair_and_enrich


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def row_digest(df: DataFrame) -> Column:
    """SHA-256 (32 bytes) over every column of a row, equal exactly when the rows are equal
    under deduplication: null equals null, NaN equals NaN and -0.0 equals 0.0."""
    fields = []
    for name, spark_type in df.dtypes:
        c = F.col(name)
        if spark_type in ("double", "float"):
            c = c + F.lit(0.0)
        fields.append(c.alias(name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def start_with_disk_state(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a query whose state lies on disk: digests of all rows seen outgrow
    memory. A query keeps the settings it starts with."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start(path)
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def clean_stream(feeds: Mapping[str, DataFrame], lookup: DataFrame, broadcast_lookup: bool, columns: list[str]) -> DataFrame:
    """Streaming cleaned rows from streaming feeds and a static price lookup."""
    successful = keep_successful(combine_sources(feeds))
    unique = successful.withColumn("_row_digest", row_digest(successful)).dropDuplicates(["_row_digest"])
    return repair_and_enrich(unique.drop("_row_digest"), lookup, broadcast_lookup).select(*columns)


def start_clean_stream(
    spark: SparkSession,
    feed_sources: Mapping[str, tuple[str, str, StructType]],
    lookup: DataFrame,
    broadcast_lookup: bool,
    columns: list[str],
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start cleaning feeds that arrive as Parquet files.

    ``feed_sources`` maps a feed name to (folder, file glob, schema). Rows are
    appended to Parquet files under ``sink_path``."""
    feeds = {}
    for name, (folder, glob, schema) in feed_sources.items():
        reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        feeds[name] = reader.parquet(folder)
    cleaned = clean_stream(feeds, lookup, broadcast_lookup, columns)
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_disk_state(writer, sink_path)
