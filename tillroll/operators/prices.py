"""List prices as they were in force at a given time, and what they reveal about
prices charged and prices on shop sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import nan_to_null
from tillroll.functions.numeric import MONEY_DECIMAL
from tillroll.operators.cleaning import PRICE_LANES, line_revenue


def price_periods(products: DataFrame) -> DataFrame:
    """One row per product and price entry time: the list price in force from
    then (``_from``) until the next entry (``_until``, null for the latest). The
    larger price wins on equal times, and NaN counts as null."""
    entries = products.groupBy(F.col("product_id").alias("_product"), F.col("updated_at").alias("_from")).agg(
        F.max(nan_to_null(F.col("price"))).alias("list_price")
    )
    following = F.lead("_from").over(Window.partitionBy("_product").orderBy("_from"))
    return entries.withColumn("_until", following)


def with_list_price(df: DataFrame, products: DataFrame, at: str, broadcast: bool = True) -> DataFrame:
    """``df`` with ``list_price``, the price in force for its product at the time
    in column ``at``; null when there was none. Periods never overlap, so the row
    count stays. Set ``broadcast`` only after checking the size of ``products``;
    otherwise a hot product's rows are dealt into ``PRICE_LANES`` parts."""
    periods = price_periods(products)
    time = F.col(at)
    in_force = (F.col("product_id") == F.col("_product")) & (time >= F.col("_from")) & (
        F.col("_until").isNull() | (time < F.col("_until"))
    )
    if broadcast:
        joined = df.join(F.broadcast(periods), in_force, "left")
    else:
        lane = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(PRICE_LANES)).cast("int")
        lanes = periods.withColumn("_period_lane", F.explode(F.sequence(F.lit(0), F.lit(PRICE_LANES - 1))))
        joined = df.withColumn("_lane", lane).join(lanes, in_force & (F.col("_lane") == F.col("_period_lane")), "left")
    return joined.select(*df.columns, "list_price")


def sale_price_audit(sales: DataFrame, products: DataFrame, broadcast: bool = True) -> DataFrame:
    """Per product: cleaned sales charged below and above the list price of their
    time, and by how much in exact cents. ``sales`` hold only rows whose price came
    with the feed. Sales without a date or a list price are left out."""
    dated = sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    priced = with_list_price(dated, products, "transaction_date", broadcast).where(F.col("list_price").isNotNull())
    at_list = line_revenue(priced.select("quantity", "discount", "product_id", F.col("price").alias("charged"),
                                         F.col("revenue").alias("charged_revenue"), F.col("list_price").alias("price")))
    below, above = F.col("charged") < F.col("price"), F.col("charged") > F.col("price")
    charged, listed = F.col("charged_revenue").cast(MONEY_DECIMAL), F.col("revenue").cast(MONEY_DECIMAL)

    def total(cents):
        return F.coalesce(F.sum(cents), F.lit(0).cast(MONEY_DECIMAL)).cast("double")

    return (
        at_list.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(below).alias("below_rows"),
            F.count_if(above).alias("above_rows"),
            total(charged).alias("revenue"),
            total(F.when(below, listed - charged)).alias("undercharged"),
            total(F.when(above, charged - listed)).alias("overcharged"),
        )
        .orderBy("product_id")
    )


def sheet_price_check(sheet: DataFrame, products: DataFrame, broadcast: bool = True) -> DataFrame:
    """Every row of the shops' price sheets (path, modified_at, product_id, price)
    with the list price in force when the file landed and a status: same,
    different, no_price or unknown_product."""
    known = products.select(F.col("product_id").alias("_known")).distinct()
    rows = with_list_price(sheet.withColumn("sheet_price", nan_to_null(F.col("price"))), products, "modified_at", broadcast)
    rows = rows.join(F.broadcast(known) if broadcast else known, F.col("product_id") == F.col("_known"), "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("sheet_price").isNull() | F.col("list_price").isNull(), "no_price")
        .when(F.col("sheet_price") == F.col("list_price"), "same")
        .otherwise("different")
    )
    return rows.select("path", "product_id", "sheet_price", "list_price", status.alias("status"))
