"""Named jobs over a tables folder.

Each job takes a Spark session and the folder holding the raw tables
(``retail_data1``, ``retail_data2``, ``product_details``, ``workbooks``), reads
what it needs and returns a DataFrame. Jobs that publish tables write them
under the output root (see ``tillroll.locations``) and return what was
written. Cleaning always runs from the raw feeds in one lazy plan; the batch
run cleans once, writes the cleaned table and derives every report from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import nan_to_null
from tillroll.operators import cleaning as C
from tillroll.operators import customers as U
from tillroll.operators import deliveries as D
from tillroll.operators import prices as P
from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.operators import segments as S
from tillroll.operators import trends as T
from tillroll.operators.reconciliation import feed_reconciliation as reconciled
from tillroll.operators.spelling import misspelt_values as misspelt
from tillroll.locations import ensure_checkpoint_dir, fits_broadcast, input_tag, output_path
from tillroll.sinks import archive_files, publish, write_csv, write_table
from tillroll.sources import FEED_COLUMNS, read_feeds, read_products, read_sheet, read_sheets, read_workbook_files
from tillroll.sources.tables import FEED_NAMES, read_table

# Column order of the cleaned transaction table.
CLEANED_COLUMNS = (
    "transaction_id", "customer_id", "customer_name", "city", "product_id", "product_name",
    "category", "price", "quantity", "discount", "transaction_date", "payment_method",
    "payment_status", "purchase_location", "source", "email_masked", "phone_masked", "revenue",
    "year", "month", "month_name", "quarter", "day_of_week", "is_weekend",
)

# Published CSV headers of the exported reports, by report table name.
REPORT_HEADERS = {
    "kpi_revenue_by_category": {"category": "Category", "revenue": "Total Revenue"},
    "kpi_revenue_by_city": {"city": "City", "revenue": "Total Revenue"},
    "kpi_top_products": {
        "product_name": "product_name",
        "revenue": "Total_Revenue",
        "units": "Units_Sold",
        "transactions": "Transactions",
    },
    "rfm_segments": {
        "customer_id": "customer_id",
        "recency": "Recency",
        "frequency": "Frequency",
        "monetary": "Monetary",
        "r_score": "R_Score",
        "f_score": "F_Score",
        "m_score": "M_Score",
        "rfm_score": "RFM_Score",
        "segment": "Segment",
    },
    "kpi_mom_growth": {
        "year": "year",
        "month": "month",
        "month_name": "month_name",
        "revenue": "revenue",
        "prev_revenue": "prev_revenue",
        "growth_pct": "MoM_Growth_%",
    },
}


# Inputs.

def combined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.combine_sources(read_feeds(spark, tables_dir))


def price_lookup(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """The one-price-per-product lookup and whether its checked size allows a
    broadcast join. The product sheet's row count bounds the lookup's (one row
    per product), and counting Parquet rows reads no column data."""
    products = read_products(spark, tables_dir)
    return C.product_price_lookup(products), fits_broadcast(products)


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned transaction table as a lazy plan from the raw tables."""
    lookup, small = price_lookup(spark, tables_dir)
    return C.clean_transactions(combined_rows(spark, tables_dir), lookup, small).select(*CLEANED_COLUMNS)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


# Cleaning steps, each applied to the combined raw rows.

def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combined_rows(spark, tables_dir)


def keep_successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_successful(combined_rows(spark, tables_dir))


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_exact_duplicates(C.keep_successful(combined_rows(spark, tables_dir)))


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.standardize_dates(combined_rows(spark, tables_dir))


def product_price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.product_price_lookup(read_products(spark, tables_dir))


def impute_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup, small = price_lookup(spark, tables_dir)
    return C.impute_prices(combined_rows(spark, tables_dir), lookup, small)


def keep_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_positive_quantity(combined_rows(spark, tables_dir))


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.standardize_categories(combined_rows(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_text(combined_rows(spark, tables_dir))


def mask_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mask_pii(combined_rows(spark, tables_dir))


def keep_valid_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_valid_discount(combined_rows(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.line_revenue(impute_prices(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.calendar_features(standardize_dates(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean both feeds, write ``cleaned_retail_data`` (replacing the previous
    table) and return the written table."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "cleaned_retail_data")
    return _written(spark, cleaned_rows(spark, tables_dir), path)


def invalid_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reaching the discount check with a discount below 0 or above 1, as
    they are at that point of cleaning."""
    lookup, small = price_lookup(spark, tables_dir)
    combined = combined_rows(spark, tables_dir)
    reaching = (
        C.drop_exact_duplicates(C.keep_successful(combined))
        .transform(C.standardize_dates)
        .transform(C.impute_prices, lookup, small)
        .transform(C.keep_positive_quantity)
        .transform(C.standardize_categories)
        .transform(C.normalize_text)
        .transform(C.mask_pii)
    )
    return C.invalid_discount_rows(reaching)


# Data quality.

def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cleaning_audit(combined_rows(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every dropped raw row with the step that drops it; return them."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "rejected_rows")
    return _written(spark, Q.rejected_rows(combined_rows(spark, tables_dir)), path)


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unknown_products(combined_rows(spark, tables_dir), read_products(spark, tables_dir))


def validate_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_feed_schema(spark, read_feeds(spark, tables_dir))


def payment_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.payment_retries(combined_rows(spark, tables_dir))


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_ids(combined_rows(spark, tables_dir))


def category_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.category_variant_counts(combined_rows(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_summary(combined_rows(spark, tables_dir), FEED_NAMES)


def run_summary_of(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One-row run summary: ``raw`` is a one-row frame with ``raw_rows`` (used
    as a scalar subquery), and the other figures aggregate the cleaned table."""
    stats = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        R.money_sum(F.col("revenue")).alias("total_revenue"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("product_name").alias("products"),
        F.countDistinct("city").alias("cities"),
        F.to_date(F.min("transaction_date")).alias("first_date"),
        F.to_date(F.max("transaction_date")).alias("last_date"),
    )
    raw_rows = raw.select(F.col("raw_rows").cast("bigint")).scalar()
    return stats.select(raw_rows.alias("raw_rows"), *stats.columns)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = combined_rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("raw_rows"))
    return run_summary_of(raw, cleaned_rows(spark, tables_dir))


def feed_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each feed, the combined feed and the cleaned table.
    The feed counts come from one grouped count of the combined rows."""
    feeds = read_feeds(spark, tables_dir)
    combined = C.combine_sources(feeds)
    widths = {name: len(df.columns) for name, df in feeds.items()}
    width = F.create_map(*[F.lit(x) for kv in widths.items() for x in kv])
    per_feed = combined.groupBy(F.col("source").alias("dataset")).agg(F.count(F.lit(1)).alias("rows"))
    per_feed = Q.for_each(per_feed, list(feeds), "dataset").select("dataset", "rows", F.element_at(width, F.col("dataset")).alias("columns"))
    total = per_feed.agg(F.sum("rows").alias("rows")).select(
        F.lit("combined").alias("dataset"), "rows", F.lit(len(combined.columns)).alias("columns")
    )
    return per_feed.unionByName(total).unionByName(Q.shape(cleaned_rows(spark, tables_dir), "cleaned"))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir)
    parts = [Q.duplicate_count(df, name) for name, df in feeds.items()]
    return parts[0].unionByName(parts[1])


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir)
    parts = [Q.null_counts(df, name) for name, df in feeds.items()]
    parts.append(Q.null_counts(cleaned_rows(spark, tables_dir), "cleaned"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir)
    parts = [Q.profile(df, name, with_duplicates=True) for name, df in feeds.items()]
    return parts[0].unionByName(parts[1])


def cleaned_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile(cleaned_rows(spark, tables_dir), "cleaned")


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Q.distinct_values(combined_rows(spark, tables_dir), "category", "raw")
    return raw.unionByName(Q.distinct_values(cleaned_rows(spark, tables_dir), "category", "cleaned"))


def distinct_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Q.distinct_values(combined_rows(spark, tables_dir), "product_name", "raw")
    return raw.unionByName(Q.distinct_values(cleaned_rows(spark, tables_dir), "product_name", "cleaned"))


def quantity_sign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sign_counts(combined_rows(spark, tables_dir), names=FEED_NAMES)


def payment_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.value_counts(combined_rows(spark, tables_dir), "payment_status")


def date_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.date_format_census(combined_rows(spark, tables_dir))


# Reports.

def core_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.core_kpis(cleaned_rows(spark, tables_dir))


def approx_core_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core KPIs with sketched distinct counts, in one pass over the cleaned rows."""
    return R.approx_core_kpis(cleaned_rows(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_category(cleaned_rows(spark, tables_dir))


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_city(cleaned_rows(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_revenue(cleaned_rows(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_performance(cleaned_rows(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_products(cleaned_rows(spark, tables_dir), k)


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_payment_method(cleaned_rows(spark, tables_dir))


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payment_share(cleaned_rows(spark, tables_dir))


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_channel(cleaned_rows(spark, tables_dir))


def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekend_split(cleaned_rows(spark, tables_dir))


def revenue_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_day_of_week(cleaned_rows(spark, tables_dir))


def discount_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_impact(cleaned_rows(spark, tables_dir))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_category_revenue(cleaned_rows(spark, tables_dir))


def category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_split(cleaned_rows(spark, tables_dir))


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mom_growth(R.monthly_revenue(cleaned_rows(spark, tables_dir)))


def regional_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.regional_insights(cleaned_rows(spark, tables_dir))


def city_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_channel_revenue(cleaned_rows(spark, tables_dir))


def discount_band_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_band_revenue(cleaned_rows(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_cohorts(cleaned_rows(spark, tables_dir))


def double_counted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.double_counted_transactions(cleaned_rows(spark, tables_dir))


def also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.also_bought(cleaned_rows(spark, tables_dir))


def sale_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices charged against the list price of their time; only rows whose price
    came with the feed."""
    products = read_products(spark, tables_dir)
    charged = combined_rows(spark, tables_dir).where(nan_to_null(F.col("price")).isNotNull())
    return P.sale_price_audit(C.clean_transactions(charged, None), products, fits_broadcast(products))


# Daily deliveries.

def delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned deliveries as a lazy plan: the columns of the cleaned table,
    then ``batch_time`` and the columns only deliveries have."""
    deliveries = read_table(spark, tables_dir, "retail_deliveries")
    lookup, small = price_lookup(spark, tables_dir)
    known = {name for name, _ in FEED_COLUMNS} | {"source"}
    own = [c for c in deliveries.columns if c not in known]
    return D.clean_deliveries(deliveries, lookup, small).select(*CLEANED_COLUMNS, *own)


def clean_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the daily deliveries, write ``cleaned_deliveries`` (replacing the
    previous table) and return the written table."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "cleaned_deliveries")
    return _written(spark, delivered_rows(spark, tables_dir), path)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_arrivals(delivered_rows(spark, tables_dir))


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.restated_monthly_revenue(delivered_rows(spark, tables_dir))


# Customer segments.

def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.snapshot_date(cleaned_rows(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rfm_metrics(cleaned_rows(spark, tables_dir))


def recency_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.recency_quartiles(S.rfm_metrics(cleaned_rows(spark, tables_dir)))


def approx_recency_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_recency_quartiles(S.rfm_metrics(cleaned_rows(spark, tables_dir)))


def customer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.customer_ranks(S.rfm_metrics(cleaned_rows(spark, tables_dir)))


def rfm_segments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score and label every customer, write ``rfm_segments`` (replacing the
    previous table) and return the written table."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "rfm_segments")
    segments = S.rfm_segments(S.rfm_metrics(cleaned_rows(spark, tables_dir)))
    return _written(spark, segments, path)


def repeat_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Cleaned once: segments and purchase days both read the checkpoint.
    ensure_checkpoint_dir(spark)
    used = cleaned_rows(spark, tables_dir).select("transaction_id", "customer_id", "transaction_date", "revenue").checkpoint()
    return S.repeat_purchase_intervals(used, S.rfm_segments(S.rfm_metrics(used)))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    segments = S.rfm_segments(S.rfm_metrics(cleaned_rows(spark, tables_dir)))
    return S.segment_distribution(segments)


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_migration(cleaned_rows(spark, tables_dir))


# Trends and customers over time.

def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.customer_history(cleaned_rows(spark, tables_dir))


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.customer_identities(combined_rows(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciled(cleaned_rows(spark, tables_dir), *FEED_NAMES)


def repurchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.repurchase_curve(cleaned_rows(spark, tables_dir))


def revenue_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.revenue_change_causes(cleaned_rows(spark, tables_dir))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.revenue_anomalies(cleaned_rows(spark, tables_dir))


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.price_response(cleaned_rows(spark, tables_dir))


def misspelt_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelt(cleaned_rows(spark, tables_dir))


# Publishing.

def report_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The five published reports, all derived from one cleaned table: the
    four revenue reports from a single grouping-sets pass, the customer
    segments from one customer aggregation."""
    revenue = R.revenue_reports(cleaned)
    return {
        "kpi_revenue_by_category": revenue["category"],
        "kpi_revenue_by_city": revenue["city"],
        "kpi_top_products": revenue["product_name"],
        "rfm_segments": S.rfm_segments(S.rfm_metrics(cleaned)),
        "kpi_mom_growth": R.mom_growth(revenue["month"]),
    }


def export_cleaned_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned table as CSV with a header; return path, rows, header."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "export", "cleaned_retail_data")
    cleaned = cleaned_rows(spark, tables_dir)
    rows = write_csv(cleaned, path)
    return spark.createDataFrame([(path, rows, ",".join(cleaned.columns))], "path string, rows bigint, header string")


def export_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the five reports as CSV with their published headers; return one
    row per report with its header and rows written."""
    base = output_dir or output_path(spark, input_tag(tables_dir), "export")
    # Cleaned once and read back: the reports scan it several times.
    staged = f"{base.rstrip('/')}/report_source"
    write_table(cleaned_rows(spark, tables_dir), staged, "parquet")
    results = []
    for name, report in report_tables(spark.read.parquet(staged)).items():
        headers = REPORT_HEADERS[name]
        named = report.select(*[F.col(c).alias(h) for c, h in headers.items()])
        small = name not in ("rfm_segments", "kpi_top_products")  # these grow with customers and the catalogue
        rows = write_csv(named, f"{base.rstrip('/')}/{name}", single_file=small)
        results.append((name, ",".join(headers.values()), rows))
    return spark.createDataFrame(results, "report string, header string, rows bigint")


def publish_tables(spark: SparkSession, tables_dir: str, base_uri: str | None = None) -> DataFrame:
    """Publish the cleaned table, customer segments, category revenue and
    product performance under ``base_uri/processed/`` and return a manifest."""
    base = base_uri or output_path(spark, input_tag(tables_dir), "published")
    first = publish({"cleaned_retail_data": cleaned_rows(spark, tables_dir)}, base)
    # The other tables derive from the published cleaned table, so the raw
    # feeds are cleaned once.
    cleaned = spark.read.parquet(first.first()["path"])
    rest = publish(
        {
            "rfm_segments": S.rfm_segments(S.rfm_metrics(cleaned)),
            "kpi_revenue_by_category": R.revenue_by_category(cleaned),
            "kpi_top_products": R.product_performance(cleaned),
        },
        base,
    )
    return first.unionByName(rest)


def retail_batch_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole batch: clean once and write ``cleaned_retail_data``, derive
    and write the five report tables from the written table, and return the run
    summary. Any failed write fails the run."""
    base = (output_dir or output_path(spark, input_tag(tables_dir), "batch")).rstrip("/")
    combined = combined_rows(spark, tables_dir)
    write_table(cleaned_rows(spark, tables_dir), f"{base}/cleaned_retail_data")
    written = spark.read.parquet(f"{base}/cleaned_retail_data")
    for name, report in report_tables(written).items():
        write_table(report, f"{base}/{name}")
    # Counting raw rows needs no columns, so it reads little beyond the
    # Parquet footers; the cleaning pass keeps its pushed-down filters.
    raw = combined.agg(F.count(F.lit(1)).alias("raw_rows"))
    return run_summary_of(raw, written)


# Landing files.

def workbook_sheet_scan(spark: SparkSession, tables_dir: str, sheet: str = "retail_data1") -> DataFrame:
    return read_sheet(read_workbook_files(spark, tables_dir), sheet)


def workbook_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price sheet of every landing workbook against the list prices in force
    when it landed."""
    files, products = read_workbook_files(spark, tables_dir), read_products(spark, tables_dir)
    sheet = read_sheet(files, "product_details", columns=(("product_id", "bigint"), ("price", "double")))
    landed = sheet.join(files.select("path", "modified_at"), "path")
    return P.sheet_price_check(landed, products, fits_broadcast(products))


def archive_raw(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw-zone archive of the landing files and return it."""
    path = output_dir or output_path(spark, input_tag(tables_dir), "raw", "workbooks")
    archive_files(read_workbook_files(spark, tables_dir), path)
    return spark.read.parquet(path)


def clean_workbook_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the transaction sheets of every landing workbook through the same
    steps as the feeds, priced from the product table. Files that landed twice
    collapse in the exact deduplication, so nothing is counted twice."""
    files = read_workbook_files(spark, tables_dir)
    sheets = read_sheets(files, ["retail_data1", "retail_data2"])
    combined = sheets.select(*[name for name, _ in FEED_COLUMNS], F.col("sheet").alias("source"))
    lookup, small = price_lookup(spark, tables_dir)
    return C.clean_transactions(combined, lookup, small).select(*CLEANED_COLUMNS)
