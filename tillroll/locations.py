"""Where jobs write: published tables and lineage checkpoints.

Both locations come from the Spark session, so a cluster names shared storage
once in its configuration:

* ``spark.tillroll.outputDir`` - root for written tables; when unset, a
  ``tillroll`` folder under ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir`` - shared folder for ``DataFrame.checkpoint``; when
  the session has none, ``_checkpoints`` under the output root is set.

On a cluster every executor must see the same files. A local path may be a shared
mount or a folder of one machine, so the executors write a few rows there first, and
it is refused when the driver misses any of them.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tillroll.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BROADCAST_ROWS_CONF = "spark.tillroll.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


class SharedStorageRequired(RuntimeError):
    """A cluster job would fall back to a folder local to one machine."""


def _machine_local(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is on a local file system and the session runs on a
    cluster, where other machines see it only if it is a shared mount."""
    on_cluster = not spark.sparkContext.master.startswith("local")
    return on_cluster and (path.startswith("/") or path.startswith("file:"))


@lru_cache(maxsize=16)
def _shared(spark: SparkSession, folder: str) -> bool:
    """True when the driver finds what all tasks wrote under ``folder``."""
    trial = f"{folder}/_shared_{uuid.uuid4().hex}"
    tasks = max(2, spark.sparkContext.defaultParallelism)
    spark.range(0, tasks, 1, tasks).write.parquet(trial)
    found = spark.read.schema("id bigint").parquet(trial).inputFiles()
    path = spark._jvm.org.apache.hadoop.fs.Path(trial)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return len(found) == tasks


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/tillroll"
    if _machine_local(spark, root) and not _shared(spark, root):
        raise SharedStorageRequired(
            f"set {OUTPUT_DIR_CONF} (or spark.sql.warehouse.dir) to shared storage; {root} is local to one machine"
        )
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def input_tag(tables_dir: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs
    never overwrite each other."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the configuration or,
    only when the session has none, under the output root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or output_path(spark, "_checkpoints")
    if _machine_local(spark, configured) and not _shared(spark, configured.rstrip("/")):
        raise SharedStorageRequired(f"set {CHECKPOINT_DIR_CONF} to shared storage; {configured} is local to one machine")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default from
    ``spark.tillroll.broadcastMaxRows``), so broadcasting it, or anything with
    at most as many rows, is safe. A plain count, which tasks sum on their own."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    return df.count() <= max_rows
