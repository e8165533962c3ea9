"""Table writes that report what they wrote.

Row counts come from an ``Observation`` attached to the written DataFrame, so
they are measured in the same job as the write instead of by a second pass.
Every write replaces the earlier copy and a failed write raises: nothing is
reported as written that was not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> int:
    """Write ``df`` to ``path`` (overwrite) and return the number of rows written."""
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format(fmt).options(**options).save(path)
    return int(observation.get["rows"])


def publish(tables: Mapping[str, DataFrame], base_uri: str, fmt: str = "parquet", area: str = "processed") -> DataFrame:
    """Write each table under ``base_uri/area/<name>`` and return a manifest of
    table, path and rows written. Raw personal-data columns are refused."""
    spark = next(iter(tables.values())).sparkSession
    manifest = []
    for name, df in tables.items():
        leaked = {"email", "phone"} & set(df.columns)
        if leaked:
            raise ValueError(f"refusing to publish {name}: raw personal data in {sorted(leaked)}")
        path = f"{base_uri.rstrip('/')}/{area}/{name}"
        manifest.append((name, path, write_table(df, path, fmt)))
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")


def archive_files(files: DataFrame, path: str) -> int:
    """Keep landing files byte for byte with their size and SHA-256 digest;
    returns the number of files written."""
    archived = files.select(
        "path",
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        "content",
    )
    return write_table(archived, path)
