"""Recency-frequency-monetary (RFM) customer segments.

The customer table grows with the data, so nothing here gathers customers in
one task: metrics are one grouped aggregation, quartile edges one aggregate,
and the global ranks behind the frequency and monetary scores are computed
per range partition and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.functions.numeric import MONEY_DECIMAL
from tillroll.locations import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)

# Segment labels by total score (3 to 12), highest first: (lowest score, label).
SEGMENTS = (
    (10, "Champions"),
    (7, "Loyal Customers"),
    (5, "Potential Loyalists"),
)
OTHER_SEGMENT = "At Risk"
FIRST_TIME = "New"

_LOCAL_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _plus_one_day(ts):
    """Exactly 24 hours later, time of day kept."""
    return ts + F.make_dt_interval(days=F.lit(1))


def customer_activity(cleaned: DataFrame) -> DataFrame:
    """Per customer_id, including the null id: latest purchase, rows with a
    transaction id, and total revenue. Hot customers (walk-in accounts) are
    collapsed map-side before the shuffle."""
    return cleaned.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count("transaction_id").alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary"),
    )


def snapshot_from_activity(activity: DataFrame) -> DataFrame:
    """One row: the latest purchase of any row plus exactly one day."""
    return activity.agg(_plus_one_day(F.max("last_purchase")).alias("snapshot"))


def snapshot_date(cleaned: DataFrame) -> DataFrame:
    """One row: latest non-null transaction date plus 24 hours, time kept."""
    return cleaned.agg(_plus_one_day(F.max("transaction_date")).alias("snapshot"))


def rfm_metrics(cleaned: DataFrame) -> DataFrame:
    """Per non-null customer: last purchase, recency in whole days before the
    snapshot (full 24-hour periods), frequency and monetary value.

    The snapshot comes from the per-customer aggregate, which is checkpointed, so
    the fact rows are read and aggregated once."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    activity = customer_activity(cleaned).checkpoint()
    snap = snapshot_from_activity(activity).scalar()
    recency = F.timestamp_diff("DAY", F.col("last_purchase"), snap)
    return (
        activity.where(F.col("customer_id").isNotNull())
        .select(
            "customer_id",
            "last_purchase",
            recency.cast("bigint").alias("recency"),
            "frequency",
            "monetary",
        )
    )


def recency_quartiles(metrics: DataFrame, col: str = "recency") -> DataFrame:
    """Exact quartile edges with linear interpolation between order statistics
    (position 1 + p(n - 1)). The aggregation buffer holds one entry per
    distinct value, which for whole days is small whatever the customer count."""
    edges = F.percentile(F.col(col), F.array(*[F.lit(p) for p in QUARTILES]))
    return metrics.agg(F.count(col).alias("customers"), edges.alias("_edges")).select(
        "customers",
        *[F.col("_edges")[i].alias(f"q{i + 1}") for i in range(len(QUARTILES))],
    )


def approx_recency_quartiles(metrics: DataFrame, col: str = "recency", accuracy: int = 10000) -> DataFrame:
    """Quartile edges from a quantile sketch, for customer tables too large for
    an exact percentile buffer.

    Counts the values first, then asks the sketch for the two order statistics
    around each exact position and interpolates between them. The sketch's rank
    error is at most n / accuracy, so each edge lies between the exact edges at
    p - 0.01 and p + 0.01, and it is exact while n is below accuracy / 2.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    # Both passes read one checkpointed column instead of recomputing the
    # customer table from the transactions.
    metrics = metrics.select(col).checkpoint(eager=True)
    n = metrics.where(F.col(col).isNotNull()).count()
    if n == 0:
        return recency_quartiles(metrics.where(F.lit(False)), col)
    positions = []
    for p in QUARTILES:
        h = 1 + p * (n - 1)
        lo = int(h)
        hi = min(lo + 1, n)
        positions.append((lo, hi, h - lo))
    ranks = sorted({r for lo, hi, _ in positions for r in (lo, hi)})
    fractions = [(r - 0.5) / n for r in ranks]
    sketch = F.percentile_approx(F.col(col), fractions, accuracy)
    stats = metrics.agg(F.count(col).alias("customers"), sketch.alias("_v"))
    value = {r: F.col("_v")[i].cast("double") for i, r in enumerate(ranks)}
    return stats.select(
        "customers",
        *[
            (value[lo] + F.lit(frac) * (value[hi] - value[lo])).alias(f"q{i + 1}")
            for i, (lo, hi, frac) in enumerate(positions)
        ],
    )


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in the total order of
    ``order_cols`` (which must identify rows uniquely), plus ``_rank_total``,
    the number of rows.

    ``row_number`` over an unpartitioned window would move every row into one
    task. Instead rows are range-partitioned on the order columns, numbered
    within their partition in sorted order, and shifted by the sizes of all
    earlier partitions. Range boundaries are sampled, so the partitioned rows
    are checkpointed to reliable storage before they are read twice; the table
    of partition sizes has one row per partition and is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local_mask = (1 << _LOCAL_POSITION_BITS) - 1
    if "_rank_total" in df.columns:
        df = df.drop("_rank_total")
    tagged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(local_mask)))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_rank_total"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
    return ranked.select(*df.columns, rank_col, "_rank_total")


def customer_ranks(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """Frequency and monetary ranks of every customer, ties by customer_id."""
    by_frequency = global_rank(metrics, ["frequency", "customer_id"], "frequency_rank", partitions)
    by_monetary = global_rank(by_frequency, ["monetary", "customer_id"], "monetary_rank", partitions)
    return by_monetary.select("customer_id", "frequency_rank", "monetary_rank")


def score_by_rank(rank: Column, n: Column) -> Column:
    """Quartile score 1..4 of a 1-based rank among n rows: ceil(4(r-1)/(n-1)),
    at least 1, and 1 when n is 1. Equal values can score differently, which
    ``ntile`` would not reproduce."""
    numerator = F.lit(4) * (rank - F.lit(1)) + n - F.lit(2)
    denominator = F.greatest(n - F.lit(1), F.lit(1))
    # Exact integer division: the numerator minus its remainder divides evenly.
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("int")
    return F.when(n <= F.lit(1), F.lit(1)).otherwise(F.greatest(F.lit(1), quotient))


def score_by_edges(value: Column, e1: Column, e2: Column, e3: Column) -> Column:
    """4 for value <= e1, 3 for <= e2, 2 for <= e3, else 1 (first match wins
    when edges repeat); null for a null value."""
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(value <= e1, F.lit(4))
        .when(value <= e2, F.lit(3))
        .when(value <= e3, F.lit(2))
        .otherwise(F.lit(1))
    )


def segment_label(score: Column) -> Column:
    label = F.when(score.isNull(), F.lit(None).cast("string"))
    for lowest, name in SEGMENTS:
        label = label.when(score >= F.lit(lowest), F.lit(name))
    return label.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """Score customers 1..4 on recency (by quartile edges), frequency and
    monetary value (by rank), add the total and the segment label."""
    by_frequency = global_rank(metrics, ["frequency", "customer_id"], "_f_rank", partitions)
    edges = recency_quartiles(by_frequency).select(F.struct("q1", "q2", "q3").alias("edges")).scalar()
    ranked = global_rank(by_frequency, ["monetary", "customer_id"], "_m_rank", partitions)
    n = F.col("_rank_total")
    scored = ranked.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        score_by_edges(F.col("recency"), edges["q1"], edges["q2"], edges["q3"]).alias("r_score"),
        score_by_rank(F.col("_f_rank"), n).alias("f_score"),
        score_by_rank(F.col("_m_rank"), n).alias("m_score"),
    )
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_score", total).withColumn("segment", segment_label(F.col("rfm_score")))


def segment_distribution(segments: DataFrame) -> DataFrame:
    return (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment"))
    )


def repeat_purchase_intervals(cleaned: DataFrame, segments: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase days, summarised per
    segment: customers with at least one repeat, number of intervals and the
    interval quartiles (linear interpolation).

    Purchases are reduced to distinct (customer, calendar day) pairs first, so
    the window that pairs each day with the previous one holds at most one row
    per calendar day for any customer, however many purchases it has."""
    days = (
        cleaned.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.to_date("transaction_date").alias("day"))
        .distinct()
    )
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = (
        days.withColumn("previous_day", previous)
        .where(F.col("previous_day").isNotNull())
        .select("customer_id", F.datediff("day", "previous_day").cast("bigint").alias("interval"))
    )
    labelled = gaps.join(segments.select("customer_id", "segment"), "customer_id").where(F.col("segment").isNotNull())
    edges = F.percentile(F.col("interval"), F.array(*[F.lit(p) for p in QUARTILES]))
    return (
        labelled.groupBy("segment")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("intervals"),
            edges.alias("_q"),
        )
        .select("segment", "customers", "intervals", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])
        .orderBy("segment")
    )


def customers_by_quarter(cleaned: DataFrame) -> DataFrame:
    """What was known of every customer at the end of each calendar quarter:
    ``period`` (1 for the first quarter with sales), ``year``, ``quarter``,
    customer_id, recency, frequency and monetary (exact cents).

    Purchases are summed per customer and quarter, then running totals are
    repeated for quarters without a purchase, so a customer has one row for each
    quarter since the first. The calendar has one row per quarter."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    activity = (
        cleaned.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", F.to_date(F.date_trunc("quarter", "transaction_date")).alias("starts"))
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count("transaction_id").alias("frequency"),
            F.coalesce(F.sum(F.col("revenue").cast(MONEY_DECIMAL)), F.lit(0)).cast(MONEY_DECIMAL).alias("monetary"),
        )
        .checkpoint()
    )
    calendar = activity.groupBy("starts").agg(F.max("last_purchase").alias("latest")).select(
        "starts",
        F.row_number().over(Window.orderBy("starts")).alias("period"),
        _plus_one_day(F.col("latest")).alias("snapshot"),
    )
    last_period = calendar.agg(F.max("period").alias("last")).scalar()
    history = Window.partitionBy("customer_id").orderBy("period")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = activity.join(F.broadcast(calendar.select("starts", "period")), "starts").select(
        "customer_id",
        "last_purchase",
        F.sum("frequency").over(so_far).alias("frequency"),
        F.sum("monetary").over(so_far).cast(MONEY_DECIMAL).alias("monetary"),
        F.col("period").alias("since"),
        (F.lead("period").over(history) - 1).alias("until"),
    )
    repeated = known.withColumn("period", F.explode(F.sequence("since", F.coalesce("until", last_period))))
    return repeated.join(F.broadcast(calendar), "period").select(
        "period",
        F.year("starts").alias("year"),
        F.quarter("starts").alias("quarter"),
        "customer_id",
        F.timestamp_diff("DAY", F.col("last_purchase"), F.col("snapshot")).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def segment_migration(cleaned: DataFrame, partitions: int | None = None) -> DataFrame:
    """Customers per quarter by the segment they were in at the end of the
    quarter before (``New`` for first-time buyers) and at the end of this one.

    Each quarter is scored as if later sales did not exist. All quarters are
    ranked in one global order that starts with the quarter; a customer's rank
    within the quarter is what remains after the sizes of earlier quarters."""
    by_frequency = global_rank(customers_by_quarter(cleaned), ["period", "frequency", "customer_id"], "_f_rank", partitions)
    ranked = global_rank(by_frequency, ["period", "monetary", "customer_id"], "_m_rank", partitions)
    edges = F.percentile(F.col("recency"), F.array(*[F.lit(p) for p in QUARTILES]))
    quarters = ranked.groupBy("period").agg(F.count(F.lit(1)).alias("_n"), edges.alias("_edges"))
    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    quarters = quarters.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    score = (
        score_by_edges(F.col("recency"), *[F.col("_edges")[i] for i in range(len(QUARTILES))])
        + score_by_rank(F.col("_f_rank") - F.col("_before"), F.col("_n"))
        + score_by_rank(F.col("_m_rank") - F.col("_before"), F.col("_n"))
    )
    segments = ranked.join(F.broadcast(quarters), "period").select(
        "period", "year", "quarter", "customer_id", segment_label(score).alias("to_segment")
    )
    previous = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("period"))
    return (
        segments.withColumn("from_segment", F.coalesce(previous, F.lit(FIRST_TIME)))
        .groupBy("year", "quarter", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("year", "quarter", "from_segment", "to_segment")
    )
