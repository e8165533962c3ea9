"""Cleaning steps for the raw transaction feeds.

Each step is a pure ``DataFrame -> DataFrame`` function. ``clean_transactions``
chains them in a fixed order: combine, keep successful payments, drop exact
duplicates (on raw values), parse dates, impute prices, keep positive
quantities, standardise categories, normalise text, mask personal data, keep
valid discounts, add revenue and calendar columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    day_name,
    digest_prefix,
    is_weekend,
    month_abbreviation,
    nan_to_null,
    parse_mixed_date,
    round_half_even,
    strip_whitespace,
    title_case,
)
from tillroll.sources.tables import conform_feed

SUCCESSFUL = "successful"

# Known spellings of the four standard categories. The lookup is exact: case
# and white space count, and any other value passes through unchanged.
CATEGORY_ALIASES: dict[str, str] = {
    "ELEC": "Electronics",
    "electronics": "Electronics",
    "Electronics": "Electronics",
    "CLOTH": "Clothing",
    "clothing": "Clothing",
    "Clothing": "Clothing",
    "FURN": "Furniture",
    "furniture": "Furniture",
    "Furniture": "Furniture",
    "HOME": "Home Appliances",
    "home appliances": "Home Appliances",
    "Home Appliances": "Home Appliances",
    "HOME APPLIANCES": "Home Appliances",
}

PII_COLUMNS = ("email", "phone")


# Row predicates shared by the filters and by the audit of what they drop.

def is_successful(status: Column, value: str = SUCCESSFUL) -> Column:
    """Exact, case-sensitive status test; null is not successful."""
    return F.coalesce(status == F.lit(value), F.lit(False))


def has_positive_quantity(quantity: Column) -> Column:
    return F.coalesce(quantity > F.lit(0), F.lit(False))


def has_valid_discount(discount: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """lo <= discount <= hi; null and NaN are not valid."""
    return F.coalesce(~F.isnan(discount) & discount.between(lo, hi), F.lit(False))


def is_out_of_range(discount: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """discount < lo or > hi; null and NaN are not reported as out of range."""
    return F.coalesce(~F.isnan(discount) & ((discount < lo) | (discount > hi)), F.lit(False))


# Steps.

def combine_sources(feeds: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Stack feeds by column name, tagging each row with its feed's name.

    Repeats are kept; the row count is the sum of the feeds'.
    """
    tagged = [conform_feed(df).withColumn(source_col, F.lit(name)) for name, df in feeds.items()]
    combined = tagged[0]
    for df in tagged[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def keep_successful(df: DataFrame, status: str = SUCCESSFUL) -> DataFrame:
    """Keep rows whose payment_status equals ``status`` exactly. Written as a
    plain comparison so it reaches the Parquet scan as a pushed filter."""
    return df.where(F.col("payment_status") == F.lit(status))


def drop_exact_duplicates(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keep each distinct row once, comparing every column (null equals null,
    NaN equals NaN). Copies are collapsed map-side before the shuffle, so even
    a group of copies holding a large share of all rows costs one row per task.

    Columns in ``ignore`` (such as ``source``) are left out of the comparison,
    so a row present in both feeds is kept once, with the smallest value of
    each ignored column."""
    if not ignore:
        return df.dropDuplicates()
    keys = [c for c in df.columns if c not in ignore]
    merged = df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in ignore])
    return merged.select(*df.columns)


def standardize_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Replace mixed-shape date text by a timestamp without zone; unparseable
    values become null and the row stays."""
    return df.withColumn(col, parse_mixed_date(F.col(col)))


def product_price_lookup(products: DataFrame) -> DataFrame:
    """One list price per product: the price of the latest ``updated_at``, the
    larger price on equal times. NaN counts as null, and a null latest price
    stays null."""
    latest = F.max(F.struct(F.col("updated_at"), nan_to_null(F.col("price")).alias("price")))
    return (
        products.groupBy("product_id")
        .agg(latest.alias("latest"))
        .select("product_id", F.col("latest.price").alias("price"))
    )


# Parts a hot product's rows are dealt into when they join a large price lookup.
PRICE_LANES = 32


def impute_prices(df: DataFrame, lookup: DataFrame, broadcast: bool = True) -> DataFrame:
    """Fill missing (null or NaN) prices from ``lookup`` (product_id, price).

    A present price is kept. The lookup has one row per product, so the row
    count never changes. ``broadcast`` should only be set when the lookup's
    size has been checked. Otherwise only rows without a price meet the lookup, a
    hot product's in ``PRICE_LANES`` parts, and all others spread evenly.
    """
    right = lookup.select(
        F.col("product_id").alias("_lookup_product_id"),
        F.col("price").alias("_list_price"),
    )
    same_product = F.col("product_id") == F.col("_lookup_product_id")
    if broadcast:
        joined = df.join(F.broadcast(right), same_product, "left")
    else:
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        missing = nan_to_null(F.col("price")).isNull()
        lane = F.when(missing, F.pmod(spread, F.lit(PRICE_LANES))).otherwise(-1 - F.pmod(spread, F.lit(2**40)))
        lanes = right.withColumn("_lookup_lane", F.explode(F.sequence(F.lit(0), F.lit(PRICE_LANES - 1)).cast("array<bigint>")))
        lanes = lanes.withColumn("_lookup_key", F.xxhash64("_lookup_product_id", "_lookup_lane"))
        keyed = df.withColumn("_key", F.xxhash64("product_id", lane)).withColumn("_lane", lane)
        joined = keyed.join(lanes, (F.col("_key") == F.col("_lookup_key")) & same_product & (F.col("_lane") == F.col("_lookup_lane")), "left")
    filled = F.coalesce(nan_to_null(F.col("price")), F.col("_list_price"))
    return joined.select(*[filled.alias(c) if c == "price" else F.col(c) for c in df.columns])


def keep_positive_quantity(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Drop zero, negative and null quantities."""
    return df.where(F.col(col) > F.lit(0))


def standardize_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map known values exactly; unknown values and null pass through."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    lookup = F.try_element_at(F.create_map(*pairs), F.col(col))
    return df.withColumn(col, F.coalesce(lookup, F.col(col)))


def standardize_categories(df: DataFrame, mapping: Mapping[str, str] = CATEGORY_ALIASES) -> DataFrame:
    return standardize_values(df, "category", mapping)


def normalize_text(df: DataFrame) -> DataFrame:
    """Title-case and strip product names, lower-case and strip the channel, and
    strip customer names and cities (city case is kept). Idempotent."""
    return df.withColumns(
        {
            "product_name": strip_whitespace(title_case(F.col("product_name"))),
            "purchase_location": strip_whitespace(F.lower(F.col("purchase_location"))),
            "customer_name": strip_whitespace(F.col("customer_name")),
            "city": strip_whitespace(F.col("city")),
        }
    )


def mask_pii(
    df: DataFrame,
    cols: tuple[str, ...] = PII_COLUMNS,
    length: int = 20,
    null_tokens: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``<col>_masked`` digests for each personal-data column and drop the
    raw columns. The customer name is not masked.

    A null value stays null unless ``null_tokens`` names a text to hash in its
    place, such as ``{"phone": "nan"}`` for digests made from phone numbers
    that were turned into text with missing values spelled ``nan``."""
    tokens = null_tokens or {}

    def source(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(tokens[c])) if c in tokens else F.col(c)

    masked = df.withColumns({f"{c}_masked": digest_prefix(source(c), length) for c in cols})
    return masked.drop(*cols)


def keep_valid_discount(df: DataFrame, col: str = "discount") -> DataFrame:
    """Keep discounts between 0 and 1 inclusive; null and NaN are dropped."""
    c = F.col(col)
    return df.where(c.between(0.0, 1.0) & ~F.isnan(c))


def invalid_discount_rows(df: DataFrame, col: str = "discount") -> DataFrame:
    """Rows a discount check would report: below 0 or above 1 (null and NaN are
    dropped by the check but not reported)."""
    return df.where(is_out_of_range(F.col(col)))


def line_revenue(df: DataFrame) -> DataFrame:
    """revenue = price * quantity * (1 - discount), multiplied left to right in
    double precision and rounded half-to-even to cents per row; null when any
    input is null or NaN."""
    raw = F.col("price") * F.col("quantity") * (F.lit(1.0) - F.col("discount"))
    return df.withColumn("revenue", nan_to_null(round_half_even(raw, 2)))


def calendar_features(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Year, month, month name, quarter, weekday name and weekend flag. A null
    date gives null parts and ``is_weekend`` false."""
    ts = F.col(col)
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "month_name": month_abbreviation(ts),
            "quarter": F.quarter(ts),
            "day_of_week": day_name(ts),
            "is_weekend": is_weekend(ts),
        }
    )


def repair_and_enrich(deduplicated: DataFrame, lookup: DataFrame | None, broadcast_lookup: bool) -> DataFrame:
    """The steps after deduplication, in cleaning order. Without a lookup, missing
    prices stay missing."""
    dated = standardize_dates(deduplicated)
    priced = dated if lookup is None else impute_prices(dated, lookup, broadcast_lookup)
    return (
        priced.transform(keep_positive_quantity)
        .transform(standardize_categories)
        .transform(normalize_text)
        .transform(mask_pii)
        .transform(keep_valid_discount)
        .transform(line_revenue)
        .transform(calendar_features)
    )


def clean_transactions(combined: DataFrame, lookup: DataFrame | None, broadcast_lookup: bool = True) -> DataFrame:
    """The cleaned, masked and enriched transaction table from combined raw rows.

    Deduplication runs once, on raw values, before any repair: rows that differ
    only in spelling, white space or date shape all stay, and a row present in
    both feeds stays once per source. Catalyst pushes the row filters on raw
    quantity and discount below the deduplication and into the Parquet scan,
    so the one shuffle of full rows carries only rows that survive.
    """
    return repair_and_enrich(drop_exact_duplicates(keep_successful(combined)), lookup, broadcast_lookup)
