"""Where two source systems disagree about the sales that both reported."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tillroll.functions.numeric import MONEY_DECIMAL

#: what two records of one sale should agree in; dates compare by day
COMPARED = (
    "category", "city", "customer_id", "customer_name", "discount", "email_masked", "payment_method", "phone_masked",
    "price", "product_id", "product_name", "purchase_location", "quantity", "transaction_date",
)


def feed_reconciliation(cleaned: DataFrame, first: str = "retail_data1", second: str = "retail_data2") -> DataFrame:
    """One row per transaction that both sources have: rows and revenue on each side,
    and the fewest ``differences`` with which their rows can be paired, each used once.

    Equal rows are counted before anything is paired. Those found on both sides pair
    with each other, which never costs more than another choice, so only variants left
    over on one side are compared. One task holds those of one transaction."""
    mine, theirs = F.col("source") == first, F.col("source") == second
    cents = F.col("revenue").cast(MONEY_DECIMAL)
    by_day = cleaned.where(F.col("transaction_id").isNotNull() & (mine | theirs)).withColumn(
        "transaction_date", F.to_date("transaction_date")
    )
    # Every step below works within a transaction, so its rows move only once.
    by_day = by_day.select("transaction_id", "source", "revenue", *COMPARED).repartition("transaction_id")
    variants = by_day.groupBy("transaction_id", *COMPARED).agg(
        F.count_if(mine).alias("n_1"), F.count_if(theirs).alias("n_2"),
        F.sum(F.when(mine, cents)).alias("cents_1"), F.sum(F.when(theirs, cents)).alias("cents_2"),
    )
    sale = Window.partitionBy("transaction_id")
    shared = variants.withColumns({"rows_1": F.sum("n_1").over(sale), "rows_2": F.sum("n_2").over(sale)}).where(
        "rows_1 > 0 AND rows_2 > 0"
    )
    surplus = F.col("n_1") - F.col("n_2")
    values = F.array(*[F.col(c).cast("string") for c in COMPARED])
    left_over = F.when(surplus != 0, F.struct(surplus.alias("surplus"), values.alias("values")))
    revenue = {f"revenue_{i}": F.coalesce(F.sum(f"cents_{i}"), F.lit(0)).cast("double") for i in (1, 2)}
    sales = shared.groupBy("transaction_id", "rows_1", "rows_2").agg(
        *(total.alias(name) for name, total in revenue.items()), F.collect_list(left_over).alias("left_over")
    )
    return sales.withColumn("best", _fewest_differences("left_over")).select(
        "transaction_id", "rows_1", "rows_2", *revenue, "best.differences", "best.columns"
    )


@F.pandas_udf(StructType().add("differences", LongType()).add("columns", ArrayType(StringType())))
def _fewest_differences(left_over: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_compare(variants) for variants in left_over], columns=["differences", "columns"])


def _compare(variants) -> tuple[int, list[str]]:
    """Fewest differences and the columns they are in. A variant has its values and a
    surplus: how many more rows the first source has of it (negative: the second)."""
    sides = [[v for v in variants if v["surplus"] * sign > 0] for sign in (1, -1)]
    if not all(sides):
        return 0, []
    rows = [np.array([list(v["values"]) for v in side], object) for side in sides]
    apart = [a[:, None] != b for a, b in zip(rows[0].T, rows[1].T)]
    pairs = cheapest_pairs(sum(x.astype(int) for x in apart), *([abs(v["surplus"]) for v in side] for side in sides))
    differing = [(pairs * x).sum() for x in apart]
    return int(sum(differing)), [name for name, n in zip(COMPARED, differing) if n]


def cheapest_pairs(cost: np.ndarray, have: list[int], want: list[int]) -> np.ndarray:
    """How often to pair row ``i`` with column ``j`` so that the smaller side is used up
    at the least total cost. Each step adds pairs along the cheapest path, which may
    take back earlier ones (successive shortest paths)."""
    have, want = np.array(have), np.array(want)
    pairs = np.zeros(cost.shape, int)
    while have.any() and want.any():
        row, row_from = np.where(have > 0, 0.0, np.inf), np.full(len(have), -1)
        column, column_from = np.full(len(want), np.inf), np.full(len(want), -1)
        changed = True
        while changed:
            there = row[:, None] + cost
            nearer = there.min(axis=0) < column
            column_from[nearer], column[nearer] = there.argmin(axis=0)[nearer], there.min(axis=0)[nearer]
            back = np.where(pairs > 0, column - cost, np.inf)
            nearer = back.min(axis=1) < row
            row_from[nearer], row[nearer] = back.argmin(axis=1)[nearer], back.min(axis=1)[nearer]
            changed = nearer.any()
        end = j = int(np.where(want > 0, column, np.inf).argmin())
        added, removed = [], []
        while True:
            i = column_from[j]
            added.append((i, j))
            if row_from[i] < 0:
                break
            j = row_from[i]
            removed.append((i, j))
        n = min(want[end], have[i], *(pairs[p] for p in removed))
        for p in added:
            pairs[p] += n
        for p in removed:
            pairs[p] -= n
        have[i] -= n
        want[end] -= n
    return pairs
