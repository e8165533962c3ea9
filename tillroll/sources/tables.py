"""Parquet tables of the raw zone.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``retail_data1`` and ``retail_data2`` (the two transaction feeds),
``product_details`` (the product sheet) and ``workbooks`` (spreadsheet files
as rows of path, modified_at, length and content).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_NAMES = ("retail_data1", "retail_data2")

# The 16 columns every transaction feed must provide, in the order of the
# first feed, with their Spark types.
FEED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("transaction_id", "string"),
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("city", "string"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("category", "string"),
    ("price", "double"),
    ("quantity", "bigint"),
    ("discount", "double"),
    ("transaction_date", "string"),
    ("payment_method", "string"),
    ("payment_status", "string"),
    ("purchase_location", "string"),
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _typed(df: DataFrame, name: str, spark_type: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(spark_type).alias(name)
    if dict(df.dtypes)[name] == spark_type:
        return F.col(name)
    converted = F.col(name).try_cast(spark_type)
    lost = F.raise_error(F.concat(F.lit(f"{name} holds a value that is no {spark_type}: "), F.col(name).cast("string")))
    return F.when(F.col(name).isNotNull() & converted.isNull(), lost.cast(spark_type)).otherwise(converted).alias(name)


def conform_feed(df: DataFrame) -> DataFrame:
    """A feed with the 16 feed columns first, in feed-1 order, then its own.

    Columns are matched by name, so feeds that store them in another order
    line up. A missing column becomes a typed null and a column of another
    type is cast, which fails on a value that does not convert. Extra columns
    stay, so rows that differ only there are not taken for copies.
    ``validate_feed_schema`` reports all three cases.
    """
    known = dict(FEED_COLUMNS)
    extra = [F.col(f"`{name}`") for name in df.columns if name not in known]
    return df.select(*[_typed(df, name, t) for name, t in FEED_COLUMNS], *extra)


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both transaction feeds, keyed by feed name, as stored."""
    return {name: read_table(spark, tables_dir, name) for name in FEED_NAMES}


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_details")


def read_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbooks")
