"""Transactions that arrive in daily batches: cleaning them once each, and what
late ones change in months already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.functions.numeric import MONEY_DECIMAL
from tillroll.operators import cleaning as C


def clean_deliveries(deliveries: DataFrame, lookup: DataFrame, broadcast_lookup: bool = True) -> DataFrame:
    """The cleaning steps over delivered rows, which carry their ``source`` and
    ``batch_time``. A row sent again counts once, in its first batch. Columns that
    cleaning does not know take part in that comparison and stay."""
    first_sent = C.drop_exact_duplicates(C.keep_successful(deliveries), ignore=("batch_time",))
    return C.repair_and_enrich(first_sent, lookup, broadcast_lookup)


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def late_arrivals(cleaned: DataFrame) -> DataFrame:
    """Per source and sales month: rows and revenue, how much of both arrived in a
    batch of a later month, and the most months between."""
    months_late = F.greatest(_month_index(F.col("batch_time")) - _month_index(F.col("transaction_date")), F.lit(0))
    late = F.col("months_late") > 0
    return (
        cleaned.where(F.col("transaction_date").isNotNull())
        .withColumn("months_late", months_late)
        .groupBy("source", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.count_if(late).alias("late_rows"),
            money_sum(F.when(late, F.col("revenue"))).alias("late_revenue"),
            F.max("months_late").alias("max_months_late"),
        )
        .orderBy("source", "year", "month")
    )


def restated_monthly_revenue(cleaned: DataFrame) -> DataFrame:
    """Each sales month's revenue as it stood after every month that brought rows
    for it. The running sum sees one row per pair of months."""
    cents = F.coalesce(F.sum(F.col("revenue").cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL))
    added = (
        cleaned.where(F.col("transaction_date").isNotNull())
        .groupBy("year", "month", F.trunc("batch_time", "month").alias("report_month"))
        .agg(F.count(F.lit(1)).alias("added_rows"), cents.alias("added"))
    )
    so_far = Window.partitionBy("year", "month").orderBy("report_month")
    return added.select(
        "year", "month", "report_month", "added_rows", F.col("added").cast("double").alias("added_revenue"),
        F.sum("added").over(so_far).cast("double").alias("revenue"),
    ).orderBy("year", "month", "report_month")
