"""What moves revenue: causes of monthly changes, unusual days, and how sales react
to prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import nan_to_null
from tillroll.functions.numeric import MONEY_DECIMAL

#: weeks of the same weekday that a day is compared with, and how many times their spread is unusual
WEEKS, UNUSUAL = 12, 5


def revenue_change_causes(cleaned: DataFrame) -> DataFrame:
    """Each month's revenue change against the previous month with sales, split into
    price, volume, mix, new and dropped products. The parts add up to the cent.

    Volume is what the change in units is worth at the old average price, price what
    the products sold in both months gained per unit, and mix the rest. Every month
    of a product counts once as now and once as before, so no join is needed but the
    one with the short list of months."""
    used = cleaned.where(F.col("transaction_date").isNotNull() & F.col("revenue").isNotNull())
    sold = used.groupBy("year", "month", "product_id").agg(
        F.sum(F.col("revenue").cast(MONEY_DECIMAL)).alias("r"), F.sum("quantity").alias("u")
    )
    months = used.select("year", "month").distinct()
    following = F.lead(F.struct("year", "month")).over(Window.orderBy("year", "month"))
    months = months.withColumn("next", following).where(F.col("next").isNotNull())
    none = F.lit(None)
    now = sold.select("year", "month", "product_id", "r", "u", none.cast(MONEY_DECIMAL).alias("r0"), none.cast("bigint").alias("u0"))
    before = sold.join(F.broadcast(months), ["year", "month"]).select(
        "next.year", "next.month", "product_id", none.cast(MONEY_DECIMAL).alias("r"), none.cast("bigint").alias("u"),
        F.col("r").alias("r0"), F.col("u").alias("u0"),
    )
    pairs = now.unionByName(before).groupBy("year", "month", "product_id").agg(*[F.max(c).alias(c) for c in ("r", "u", "r0", "u0")])
    both = F.col("u").isNotNull() & F.col("u0").isNotNull()

    def scaled(cents: Column, units: Column, by: Column) -> Column:
        return (cents * units).cast("decimal(24,2)") / by.cast("decimal(12,0)")

    def total(cents: Column) -> Column:
        return F.coalesce(F.sum(cents), F.lit(0)).cast(MONEY_DECIMAL)

    whole = F.col("r0").cast("decimal(19,2)")
    sums = pairs.groupBy("year", "month").agg(
        total(F.col("r")).alias("revenue"), total(F.col("r0")).alias("prev_revenue"), F.count("u0").alias("compared"),
        total(F.when(F.col("u0").isNull(), F.col("r"))).alias("new_products"),
        total(F.when(F.col("u").isNull(), -F.col("r0"))).alias("dropped_products"),
        F.sum(F.when(both, F.col("r").cast("decimal(24,2)") - scaled(whole, F.col("u").cast("decimal(12,0)"), F.col("u0")))).alias("gain"),
        F.sum(F.when(both, F.col("u"))).alias("units"), F.sum(F.when(both, F.col("u0"))).alias("units0"),
        F.sum(F.when(both, F.col("r0"))).cast("decimal(19,2)").alias("both0"),
    ).where("compared > 0")
    volume = scaled(F.col("both0"), (F.col("units") - F.col("units0")).cast("decimal(12,0)"), F.col("units0"))
    parts = sums.withColumns({
        "change": (F.col("revenue") - F.col("prev_revenue")).cast(MONEY_DECIMAL),
        "price": F.coalesce(F.bround("gain", 2), F.lit(0)).cast(MONEY_DECIMAL),
        "volume": F.coalesce(F.bround(volume, 2), F.lit(0)).cast(MONEY_DECIMAL),
    })
    mix = F.col("change") - F.col("price") - F.col("volume") - F.col("new_products") - F.col("dropped_products")
    shown = ("revenue", "prev_revenue", "change", "price", "volume", "mix", "new_products", "dropped_products")
    return parts.withColumn("mix", mix).select("year", "month", *[F.col(c).cast("double").alias(c) for c in shown]).orderBy("year", "month")


def revenue_anomalies(cleaned: DataFrame) -> DataFrame:
    """Days on which a category's revenue lies more than 5 times the usual spread from
    the median of the same weekday in the 12 weeks before. Days without sales count as
    zero. All comparisons are in whole cents.

    Sales are summed per category and day first, so the series are short."""
    used = cleaned.where(F.col("category").isNotNull() & F.col("transaction_date").isNotNull())
    cents = F.coalesce((F.sum(F.col("revenue").cast(MONEY_DECIMAL)) * 100).cast("bigint"), F.lit(0).cast("bigint"))
    daily = used.groupBy("category", F.to_date("transaction_date").alias("day")).agg(cents.alias("cents"))
    span = daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).scalar()
    every_day = daily.select("category").distinct().withColumn("day", F.explode(span))
    weekday = Window.partitionBy("category", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    series = every_day.join(daily, ["category", "day"], "left").na.fill(0, ["cents"])

    def twice_median(values: Column) -> Column:
        ordered = F.sort_array(values)
        return F.get(ordered, F.lit(WEEKS // 2 - 1)) + F.get(ordered, F.lit(WEEKS // 2))

    judged = series.withColumn("past", F.collect_list("cents").over(weekday)).where(F.size("past") == WEEKS)
    judged = judged.withColumn("expected2", twice_median(F.col("past")))
    judged = judged.withColumn("spread4", twice_median(F.transform("past", lambda v: F.abs(2 * v - F.col("expected2")))))
    unusual = (F.col("spread4") > 0) & (2 * F.abs(2 * F.col("cents") - F.col("expected2")) > UNUSUAL * F.col("spread4"))
    return judged.where(unusual).select(
        "category", "day", (F.col("cents") / 100.0).alias("revenue"),
        (F.col("expected2") / 200.0).alias("expected"), (F.col("spread4") / 400.0).alias("spread"),
    )


def price_response(cleaned: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Per product, how the logarithm of a day's units reacts to the logarithm of its
    mean price and to its mean discount, with a constant for every month (ordinary
    least squares). Both are null when the days do not tell them apart: when one of
    them, or what the other leaves of it, varies by no more than ``tolerance``.

    Subtracting monthly means removes the constants, so sums of products suffice and
    a product with very many sales brings one row per day."""
    used = cleaned.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull() & (nan_to_null(F.col("price")) > 0))
    daily = used.groupBy("product_id", F.to_date("transaction_date").alias("day")).agg(
        F.log(F.sum("quantity")).alias("y"), F.log(F.avg("price")).alias("p"), F.avg("discount").alias("d")
    )
    month = Window.partitionBy("product_id", F.trunc("day", "month"))
    centred = daily.select("product_id", *[(F.col(c) - F.avg(c).over(month)).alias(c) for c in ("y", "p", "d")])
    sums = centred.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("pp", "dd", "pd", "py", "dy")]
    )
    pp, dd, pd, py, dy = (F.col(c) for c in ("pp", "dd", "pd", "py", "dy"))
    spread = F.col("days") * tolerance**2
    told_apart = (pp > spread) & (dd > spread) & (pp * dd - pd * pd > tolerance * pp * dd)
    determinant = pp * dd - pd * pd
    return sums.select(
        "product_id", "days", F.when(told_apart, (py * dd - dy * pd) / determinant).alias("elasticity"),
        F.when(told_apart, (dy * pp - py * pd) / determinant).alias("discount_effect"),
    )
