"""Data-quality profiling of the raw feeds and the cleaned table.

Profiles are aggregations: one pass computes every per-column count, and the
per-column rows are produced from that single row with ``inline``, so no
profile moves data beyond a one-row aggregate and a small grouped shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import date_shape, nan_to_null, parse_mixed_date
from tillroll.operators.cleaning import (
    CATEGORY_ALIASES,
    SUCCESSFUL,
    has_positive_quantity,
    has_valid_discount,
    is_successful,
    standardize_values,
)
from tillroll.sources.tables import FEED_COLUMNS

AUDIT_STEPS = ("payment_status", "duplicate", "quantity", "discount")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _column_counts(df: DataFrame) -> tuple[list[Column], list[str]]:
    aliases = [f"_nulls_{i}" for i in range(len(df.columns))]
    counts = [F.count_if(_missing(df, name)).alias(a) for name, a in zip(df.columns, aliases)]
    return counts, aliases


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: dataset name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """One row: rows minus distinct rows (null equals null, NaN equals NaN)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    dups = F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("bigint")
    return groups.agg(dups.alias("duplicates")).select(F.lit(name).alias("dataset"), "duplicates")


def profile(df: DataFrame, name: str, with_duplicates: bool = False) -> DataFrame:
    """One row per column: position (1-based), Spark type name, row count and
    missing values (NaN counts in floating columns); optionally the dataset's
    duplicate-row count on every row."""
    counts, aliases = _column_counts(df)
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("dataset"),
                F.lit(col).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(spark_type).alias("type"),
                F.col("_rows").alias("rows"),
                F.col(alias).alias("nulls"),
            )
            for i, ((col, spark_type), alias) in enumerate(zip(df.dtypes, aliases))
        ]
    )
    out = stats.select(F.inline(entries))
    if with_duplicates:
        dups = duplicate_count(df, name).select("duplicates").scalar()
        out = out.withColumn("duplicate_rows", dups)
    return out


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``n`` rows in the order of ``order_by`` (default: all columns),
    so a preview is the same on every run; a top-n, not a full sort."""
    keys = list(order_by) if order_by else df.columns
    return df.orderBy(*keys).limit(n)


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """One row per column: missing values (NaN counts in floating columns)."""
    return profile(df, name).select("dataset", "column", "nulls")


def distinct_values(df: DataFrame, col: str, stage: str) -> DataFrame:
    """Distinct values of ``col`` (null included) tagged with ``stage``."""
    return df.select(F.lit(stage).alias("stage"), F.col(col)).distinct()


def for_each(report: DataFrame, names: Sequence[str], by: str = "source") -> DataFrame:
    """``report`` with a row of zeros for every name that has none, such as an empty feed."""
    if not names:
        return report
    listed = report.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias(by))
    missing = listed.join(report.select(by), by, "left_anti")
    return report.unionByName(missing, allowMissingColumns=True).na.fill(0)


def sign_counts(df: DataFrame, col: str = "quantity", by: str = "source", names: Sequence[str] = ()) -> DataFrame:
    """Negative and zero values per ``by`` group; nulls count in neither. Groups in
    ``names`` have their row even without data."""
    counts = df.groupBy(by).agg(F.count_if(F.col(col) < 0).alias("negative"), F.count_if(F.col(col) == 0).alias("zero"))
    return for_each(counts, names, by).orderBy(by)


def value_counts(df: DataFrame, col: str, by: str = "source") -> DataFrame:
    """Rows per non-null value of ``col`` within each ``by`` group, most
    frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(by, col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col(by), F.col("rows").desc(), F.col(col))
    )


def date_format_census(df: DataFrame, col: str = "transaction_date", by: str = "source") -> DataFrame:
    """Rows per date shape within each ``by`` group."""
    return (
        df.groupBy(F.col(by), date_shape(F.col(col)).alias("shape"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(by, "shape")
    )


def repeated_ids(df: DataFrame, col: str = "transaction_id", by: str = "source") -> DataFrame:
    """Non-null ids on more than one row within a ``by`` group, with the count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(by, col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .orderBy(by, col)
    )


def quality_summary(combined: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """One row per feed, also for empty ones in ``names``: rows, missing prices, negative and zero quantities,
    distinct raw category spellings, unparseable dates, repeated ids and rows
    carrying personal data."""
    date = F.col("transaction_date")
    per_feed = combined.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nan_to_null(F.col("price")).isNull()).alias("missing_price"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
        F.countDistinct("category").alias("category_variants"),
        F.count_if(date.isNotNull() & parse_mixed_date(date).isNull()).alias("unparseable_dates"),
        F.count("email").alias("with_email"),
        F.count("phone").alias("with_phone"),
    )
    repeated = repeated_ids(combined).groupBy("source").agg(F.count(F.lit(1)).alias("repeated_ids"))
    return for_each(
        per_feed.join(repeated, "source", "left")
        .select(
            "source",
            "rows",
            "missing_price",
            "negative_quantity",
            "zero_quantity",
            "category_variants",
            "unparseable_dates",
            F.coalesce(F.col("repeated_ids"), F.lit(0).cast("bigint")).alias("repeated_ids"),
            "with_email",
            "with_phone",
        ),
        names,
    ).orderBy("source")


def category_variant_counts(combined: DataFrame, mapping: Mapping[str, str] = CATEGORY_ALIASES) -> DataFrame:
    """Rows per feed and raw category spelling (null is one value) with the
    standard name the spelling maps to."""
    counts = combined.groupBy("source", "category").agg(F.count(F.lit(1)).alias("rows"))
    standard = standardize_values(counts.withColumn("standard_category", F.col("category")), "standard_category", mapping)
    return standard.select("source", "category", "standard_category", "rows").orderBy("source", "category")


def payment_retries(combined: DataFrame, status: str = SUCCESSFUL) -> DataFrame:
    """Transaction ids with at least one attempt whose status is not exactly
    ``status`` (null included), with their attempt counts across feeds."""
    ok = is_successful(F.col("payment_status"), status)
    return (
        combined.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("successful"),
            F.count_if(~ok).alias("unsuccessful"),
        )
        .where(F.col("unsuccessful") > 0)
        .orderBy("transaction_id")
    )


def unknown_products(combined: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold in the feeds without a row in the product sheet, with their
    rows and rows missing a price. Feed rows are aggregated per product first,
    so the anti join sees one row per product on each side."""
    sold = (
        combined.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(nan_to_null(F.col("price")).isNull()).alias("missing_price_rows"),
        )
    )
    known = products.select("product_id").distinct()
    return sold.join(known, "product_id", "left_anti").orderBy("product_id")


def _audit_flags(combined: DataFrame) -> DataFrame:
    """Identical raw rows grouped with their count, flagged by the checks."""
    groups = combined.groupBy(*combined.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ok = is_successful(F.col("payment_status"))
    qty = ok & has_positive_quantity(F.col("quantity"))
    disc = qty & has_valid_discount(F.col("discount"))
    return groups.select("_copies", ok.alias("_ok"), qty.alias("_qty"), disc.alias("_disc"))


def cleaning_audit(combined: DataFrame) -> DataFrame:
    """Rows entering and leaving each row-dropping cleaning step, in order.

    One shuffle groups identical raw rows (as the deduplication does), and one
    aggregate over the groups yields every count: non-successful rows drop at
    the status check, copies beyond the first at deduplication, and the kept
    copy of a group at the quantity or discount check."""
    flags = _audit_flags(combined)
    totals = flags.agg(
        F.sum("_copies").alias("_raw"),
        F.sum(F.when(F.col("_ok"), F.col("_copies")).otherwise(0)).alias("_successful"),
        F.count_if(F.col("_ok")).alias("_distinct"),
        F.count_if(F.col("_qty")).alias("_quantity"),
        F.count_if(F.col("_disc")).alias("_discount"),
    )
    bounds = ["_raw", "_successful", "_distinct", "_quantity", "_discount"]
    entries = F.array(
        *[
            F.struct(
                F.lit(step).alias("step"),
                F.lit(i + 1).alias("position"),
                F.coalesce(F.col(bounds[i]), F.lit(0)).cast("bigint").alias("rows_before"),
                F.coalesce(F.col(bounds[i + 1]), F.lit(0)).cast("bigint").alias("rows_after"),
            )
            for i, step in enumerate(AUDIT_STEPS)
        ]
    )
    out = totals.select(F.inline(entries))
    return out.withColumn("dropped", F.col("rows_before") - F.col("rows_after")).orderBy("position")


# Copies that one task writes out of a group of equal rows.
COPIES_PER_CHUNK = 10_000


def rejected_rows(combined: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the first step that drops it.

    Equal successful rows are counted in one shuffle, map-side first. A group
    then gives its copies beyond the first, and the first as well when a later
    check drops it. Large groups are written out in chunks by several tasks."""
    cols = combined.columns
    ok = is_successful(F.col("payment_status"))
    failed = combined.where(~ok).withColumn("reason", F.lit("payment_status"))
    groups = combined.where(ok).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.when(~has_positive_quantity(F.col("quantity")), "quantity").when(
        ~has_valid_discount(F.col("discount")), "discount"
    )
    dropped = F.array(
        F.struct(F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("_rows")),
        F.struct(first.alias("reason"), F.when(first.isNotNull(), 1).otherwise(0).cast("bigint").alias("_rows")),
    )
    size = F.lit(COPIES_PER_CHUNK)
    chunks = (
        groups.select(*cols, F.inline(dropped))
        .where("_rows > 0")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_rows") - 1) / size))))
        .withColumn("_rows", F.least(size.cast("bigint"), F.col("_rows") - F.col("_chunk") * size))
        .repartition("_chunk", *cols)
    )
    copies = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_rows"))))
    return failed.unionByName(copies.select(*cols, "reason"))


def validate_feed_schema(spark: SparkSession, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed and column over the required and the feed's own
    columns: expected and found Spark type names and a status of 'ok',
    'missing', 'wrong_type' or 'extra'. Reads only the feeds' schemas."""
    required = dict(FEED_COLUMNS)
    rows = []
    for feed, df in feeds.items():
        found = dict(df.dtypes)
        for col, expected in FEED_COLUMNS:
            actual = found.get(col)
            status = "missing" if actual is None else ("ok" if actual == expected else "wrong_type")
            rows.append((feed, col, expected, actual, status))
        for col, actual in df.dtypes:
            if col not in required:
                rows.append((feed, col, None, actual, "extra"))
    schema = "feed string, column string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)
