"""Revenue reports over the cleaned transaction table.

Every grouped report leaves out rows whose group key is null, sums revenue as
exact cents (0 when all are null) and sorts with the key as tie-breaker, so the
output never depends on partitioning. Each runs as Spark's partial and final
aggregation: one small shuffle of per-task partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum, percent_share, round_half_even
from tillroll.functions.dates import DAY_NAMES, day_number
from tillroll.locations import ensure_checkpoint_dir

MONEY_DECIMAL = "decimal(38,2)"


def _mean_discount(c: Column) -> Column:
    """Mean of the discount fractions through an exact decimal sum, so the
    result does not depend on the order rows are added in."""
    total = F.sum(c.cast("decimal(38,18)")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def revenue_by(df: DataFrame, key: str, order: str = "revenue") -> DataFrame:
    """Total revenue per non-null ``key``; ``order`` is 'revenue' (largest
    first, ties by key) or 'key'."""
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(money_sum(F.col("revenue")).alias("revenue"))
    if order == "revenue":
        return out.orderBy(F.col("revenue").desc(), F.col(key))
    return out.orderBy(key)


def revenue_by_category(df: DataFrame) -> DataFrame:
    return revenue_by(df, "category")


def revenue_by_city(df: DataFrame) -> DataFrame:
    return revenue_by(df, "city")


def revenue_by_payment_method(df: DataFrame) -> DataFrame:
    return revenue_by(df, "payment_method", order="key")


def revenue_by_channel(df: DataFrame) -> DataFrame:
    return revenue_by(df, "purchase_location", order="key")


def with_share(report: DataFrame, value_col: str = "revenue", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add share_pct = 100 * value / total of the report rows (per
    ``partition_by`` group), rounded half-to-even to 1 decimal; null when the
    total is 0. Meant for aggregated reports, which have few rows."""
    total = F.sum(F.col(value_col).cast(MONEY_DECIMAL)).over(Window.partitionBy(*partition_by)).cast("double")
    return report.withColumn("share_pct", percent_share(F.col(value_col), total, 1))


def payment_share(df: DataFrame) -> DataFrame:
    return with_share(revenue_by_payment_method(df)).orderBy("payment_method")


def core_kpis(df: DataFrame) -> DataFrame:
    """Headline figures in one pass: total revenue, distinct transactions and
    customers, mean revenue per row, mean discount and units sold."""
    revenue_total = F.sum(F.col("revenue").cast(MONEY_DECIMAL))
    return df.agg(
        F.coalesce(revenue_total, F.lit(0).cast(MONEY_DECIMAL)).cast("double").alias("total_revenue"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
        F.try_divide(revenue_total.cast("double"), F.count("revenue").cast("double")).alias("avg_order_value"),
        _mean_discount(F.col("discount")).alias("avg_discount"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("units_sold"),
    )


def approx_core_kpis(df: DataFrame, lg_entries: int = 16) -> DataFrame:
    """The core figures with distinct transactions and customers from theta
    sketches of 2^lg_entries entries: exact up to about that many different values,
    then within 2%. One pass and one plan at any size."""
    def sketch(c: str) -> Column:
        # Sketches skip empty texts, so every value gets a character in front.
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_entries))

    revenue_total = F.sum(F.col("revenue").cast(MONEY_DECIMAL))
    return df.agg(
        F.coalesce(revenue_total, F.lit(0).cast(MONEY_DECIMAL)).cast("double").alias("total_revenue"),
        sketch("transaction_id").alias("transactions"),
        sketch("customer_id").alias("customers"),
        F.try_divide(revenue_total.cast("double"), F.count("revenue").cast("double")).alias("avg_order_value"),
        _mean_discount(F.col("discount")).alias("avg_discount"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("units_sold"),
    )


def monthly_revenue(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per calendar month (and ``by`` columns) present in the data, in
    date order; rows with a null date or null ``by`` key are left out and empty
    months are absent."""
    keys = ("year", "month", "month_name", *by)
    present = df.where(F.col("transaction_date").isNotNull())
    for k in by:
        present = present.where(F.col(k).isNotNull())
    out = present.groupBy(*keys).agg(money_sum(F.col("revenue")).alias("revenue"))
    return out.orderBy("year", "month", *by)


def monthly_category_revenue(df: DataFrame) -> DataFrame:
    return monthly_revenue(df, by=("category",))


def product_performance(df: DataFrame) -> DataFrame:
    """Revenue, units and transaction rows per product name, largest revenue
    first. ``transactions`` counts rows with an id, not distinct ids."""
    out = (
        df.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            money_sum(F.col("revenue")).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("transaction_id").alias("transactions"),
        )
    )
    return out.orderBy(F.col("revenue").desc(), F.col("product_name"))


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest revenue, ties by name, ranked 1..k.
    Runs as a top-k (no full sort); the window sees at most k rows."""
    best = product_performance(df).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_name")))
    )
    return ranked.orderBy("rank")


def weekend_split(df: DataFrame) -> DataFrame:
    """Revenue on weekends versus weekdays; a null date counts as a weekday."""
    label = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return df.groupBy(label.alias("day_type")).agg(money_sum(F.col("revenue")).alias("revenue")).orderBy("day_type")


def revenue_by_day_of_week(df: DataFrame) -> DataFrame:
    """Revenue per weekday, Monday (1) to Sunday (7), every day listed: null for
    a day without rows, 0 for a day whose revenue is all null."""
    spark = df.sparkSession
    totals = (
        df.where(F.col("transaction_date").isNotNull())
        .groupBy(day_number(F.col("transaction_date")).alias("day_number"))
        .agg(money_sum(F.col("revenue")).alias("revenue"))
    )
    days = spark.range(1, len(DAY_NAMES) + 1).select(F.col("id").cast("int").alias("day_number"))
    names = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("day_number"))
    return (
        days.join(F.broadcast(totals), "day_number", "left")
        .select("day_number", names.alias("day_of_week"), "revenue")
        .orderBy("day_number")
    )


def discount_impact(df: DataFrame) -> DataFrame:
    """Per category: mean discount as a percentage (1 decimal), revenue and rows
    with a transaction id."""
    out = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            round_half_even(_mean_discount(F.col("discount")) * F.lit(100.0), 1).alias("avg_discount_pct"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.count("transaction_id").alias("transactions"),
        )
    )
    return out.orderBy("category")


def category_split(df: DataFrame) -> DataFrame:
    """Per category: revenue, units sold and share of revenue."""
    out = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum(F.col("revenue")).alias("revenue"), F.sum("quantity").alias("units"))
    )
    return with_share(out).orderBy(F.col("revenue").desc(), F.col("category"))


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Growth of each month against the previous month with data (across year
    ends), in percent rounded to 2 decimals; null on the first month and when
    the previous revenue is 0. The input has one row per month, so the
    unpartitioned window sees a few hundred rows at most."""
    w = Window.orderBy("year", "month")
    prev = F.lag("revenue").over(w)
    out = monthly.select("year", "month", "month_name", "revenue", prev.alias("prev_revenue"))
    change = F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")) * F.lit(100.0)
    return out.withColumn("growth_pct", round_half_even(change, 2)).orderBy("year", "month")


def regional_insights(df: DataFrame) -> DataFrame:
    """Revenue and share per city, payment method and channel in one table, from
    one pass in which every row counts towards its three values."""
    dimensions = ("city", "payment_method", "purchase_location")
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    report = (
        df.select("revenue", F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(money_sum(F.col("revenue")).alias("revenue"))
    )
    return with_share(report, partition_by=("dimension",)).orderBy("dimension", "value")


def city_channel_revenue(df: DataFrame) -> DataFrame:
    """Revenue per city and channel with the channel's share of the city's
    revenue (1 decimal); rows with a null city or channel are left out."""
    keys = ("city", "purchase_location")
    present = df.where(F.col("city").isNotNull() & F.col("purchase_location").isNotNull())
    out = present.groupBy(*keys).agg(money_sum(F.col("revenue")).alias("revenue"))
    return with_share(out, partition_by=("city",)).orderBy(*keys)


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated purchase (cohort),
    with how many of them bought and their revenue in each month since.

    Rows are first summed per customer and month (hot customers collapse
    map-side), so the window that finds each customer's first month holds at
    most one row per calendar month, however many purchases there are."""
    month_index = F.col("year") * F.lit(12) + F.col("month") - F.lit(1)
    monthly = (
        df.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", month_index.alias("month_index"))
        .agg(money_sum(F.col("revenue")).alias("revenue"))
    )
    first = F.min("month_index").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_index", first)
    cohort_year = F.floor(F.col("cohort_index") / F.lit(12)).cast("int")
    cohort_month = (F.pmod(F.col("cohort_index"), F.lit(12)) + F.lit(1)).cast("int")
    out = tagged.groupBy(
        cohort_year.alias("cohort_year"),
        cohort_month.alias("cohort_month"),
        (F.col("month_index") - F.col("cohort_index")).cast("int").alias("months_since"),
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.col("revenue").cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL)).cast("double").alias("revenue"),
    )
    return out.orderBy("cohort_year", "cohort_month", "months_since")


# Grouping sets of the published revenue reports, by report name.
REPORT_GROUPINGS = {
    "category": ("category",),
    "city": ("city",),
    "product_name": ("product_name",),
    "month": ("year", "month", "month_name"),
}


def revenue_reports(df: DataFrame) -> dict[str, DataFrame]:
    """Revenue by category, by city, per product and per month from one scan.

    A single aggregation over grouping sets computes all four; the grouped
    rows (one per category, city, product and month) are checkpointed and
    split, so the transaction table is read once instead of four times. Each
    result equals its single report: ``revenue_by_category``,
    ``revenue_by_city``, ``product_performance`` and ``monthly_revenue``."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = ["category", "city", "product_name", "year", "month", "month_name"]
    sets = [[F.col(c) for c in cols] for cols in REPORT_GROUPINGS.values()]
    grouped = (
        df.groupingSets(sets, *keys)
        .agg(
            F.grouping_id(*keys).alias("_set"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("transaction_id").alias("transactions"),
        )
        .checkpoint(eager=True)
    )

    def part(name: str) -> DataFrame:
        cols = REPORT_GROUPINGS[name]
        set_id = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)
        return grouped.where((F.col("_set") == F.lit(set_id)) & F.col(cols[0]).isNotNull())

    return {
        "category": part("category").select("category", "revenue").orderBy(F.col("revenue").desc(), "category"),
        "city": part("city").select("city", "revenue").orderBy(F.col("revenue").desc(), "city"),
        "product_name": part("product_name")
        .select("product_name", "revenue", "units", "transactions")
        .orderBy(F.col("revenue").desc(), "product_name"),
        "month": part("month").select("year", "month", "month_name", "revenue").orderBy("year", "month"),
    }


# Discount bands, as (label, upper bound inclusive), in increasing order; the
# first band holds undiscounted rows only.
DISCOUNT_BANDS = (
    ("none", 0.0),
    ("up to 10%", 0.10),
    ("up to 25%", 0.25),
    ("above 25%", 1.0),
)


def discount_band(discount: Column) -> Column:
    """Label of the band a discount fraction falls in; null for null."""
    label = F.when(discount.isNull(), F.lit(None).cast("string"))
    for name, upper in DISCOUNT_BANDS:
        label = label.when(discount <= F.lit(upper), F.lit(name))
    return label


def discount_band_revenue(df: DataFrame) -> DataFrame:
    """Revenue, units and rows with a transaction id per category and discount
    band, to see how revenue spreads over discount levels."""
    order = F.create_map(*[F.lit(x) for i, (name, _) in enumerate(DISCOUNT_BANDS) for x in (name, i + 1)])
    out = (
        df.where(F.col("category").isNotNull())
        .groupBy("category", discount_band(F.col("discount")).alias("discount_band"))
        .agg(
            money_sum(F.col("revenue")).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("transaction_id").alias("transactions"),
        )
        .where(F.col("discount_band").isNotNull())
    )
    return out.withColumn("band_order", F.element_at(order, F.col("discount_band")).cast("int")).orderBy(
        "category", "band_order"
    )


def double_counted_transactions(df: DataFrame) -> DataFrame:
    """Transaction ids with several cleaned rows: how many, from how many sources,
    their revenue, and what it exceeds that of the largest row by."""
    cents = F.col("revenue").cast(MONEY_DECIMAL)
    zero = F.lit(0).cast(MONEY_DECIMAL)
    total, largest = F.coalesce(F.sum(cents), zero), F.coalesce(F.max(cents), zero)
    return (
        df.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set("source")).cast("bigint").alias("sources"),  # as many as there are feeds
            total.cast("double").alias("revenue"),
            (total - largest).cast("double").alias("overstated"),
        )
        .where(F.col("rows") > 1)
        .orderBy("transaction_id")
    )


def also_bought(df: DataFrame) -> DataFrame:
    """Pairs of products with common buyers, and their lift: how much more often
    customers buy both than if they chose each on its own.

    Customers with equal sets of products are counted together before any pair
    is made, so pairs grow with the different baskets, not with the customers."""
    ensure_checkpoint_dir(df.sparkSession)
    baskets = (
        df.where(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_name")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(F.sha2(F.to_json("products"), 256).alias("basket"), "products", "customers")
        .checkpoint()
    )
    everyone = baskets.agg(F.sum("customers").alias("n")).scalar()
    items = baskets.select("basket", "customers", F.explode("products").alias("product"))
    buyers = items.groupBy("product").agg(F.sum("customers").alias("buyers"))
    first = items.select("basket", "customers", F.col("product").alias("product_a"))
    second = items.select("basket", F.col("product").alias("product_b"))
    pairs = (
        first.join(second, "basket")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("customers").alias("buyers"))
    )
    lift = F.col("buyers").cast("double") * everyone / (F.col("a_buyers").cast("double") * F.col("b_buyers"))
    return (
        pairs.join(buyers.toDF("product_a", "a_buyers"), "product_a")
        .join(buyers.toDF("product_b", "b_buyers"), "product_b")
        .select("product_a", "product_b", "buyers", "a_buyers", "b_buyers", lift.alias("lift"))
        .orderBy("product_a", "product_b")
    )
