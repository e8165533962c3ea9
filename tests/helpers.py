"""Small DataFrames for tests, built with the feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import FEED_COLUMNS

FEED_SCHEMA = ", ".join(f"{name} {t}" for name, t in FEED_COLUMNS)

# A made-up transaction used as the base of test rows.
BASE_ROW = {
    "transaction_id": "TXN-000000000001",
    "customer_id": 5000000001,
    "customer_name": "Ana Test",
    "email": "ana@example.com",
    "phone": "9000000001",
    "city": "Velmora",
    "product_id": 100,
    "product_name": "Nimbus Phone",
    "category": "Electronics",
    "price": 10.0,
    "quantity": 1,
    "discount": 0.0,
    "transaction_date": "02-19-2026",
    "payment_method": "Cash",
    "payment_status": "successful",
    "purchase_location": "online",
}


def feed(spark: SparkSession, *changes: dict) -> DataFrame:
    """One feed row per dict of changes to ``BASE_ROW``."""
    rows = []
    for change in changes:
        row = dict(BASE_ROW)
        row.update(change)
        rows.append(tuple(row[name] for name, _ in FEED_COLUMNS))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(product_id, price, updated_at as 'YYYY-MM-DD HH:MM:SS') rows."""
    df = spark.createDataFrame(rows, "product_id bigint, price double, updated_at string")
    return df.selectExpr("product_id", "price", "CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at")
