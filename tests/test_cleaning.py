import datetime as dt
import math

from pyspark.sql import functions as F

from tests.helpers import feed, products
from tillroll.operators import cleaning as C


def test_combine_matches_columns_by_name_and_tags_sources(spark):
    first = feed(spark, {}, {"transaction_id": "TXN-2"})
    second = feed(spark, {"transaction_id": "TXN-3"})
    second = second.select(*reversed(second.columns))
    combined = C.combine_sources({"retail_data1": first, "retail_data2": second})
    rows = combined.select("transaction_id", "source").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("TXN-000000000001", "retail_data1"), ("TXN-2", "retail_data1"), ("TXN-3", "retail_data2"),
    ]
    assert combined.columns[-1] == "source" and len(combined.columns) == 17


def test_missing_feed_column_becomes_null(spark):
    partial = feed(spark, {}).drop("email")
    combined = C.combine_sources({"retail_data1": partial})
    assert combined.select("email").first()[0] is None


def test_status_filter_is_exact(spark):
    rows = feed(spark, *[{"payment_status": s} for s in ["successful", "Successful", " successful", "failed", None]])
    assert [r.payment_status for r in C.keep_successful(rows).collect()] == ["successful"]


def test_deduplication_runs_on_raw_values_and_keeps_sources_apart(spark):
    one = feed(spark, {"category": "ELEC"}, {"category": "ELEC"}, {"category": "electronics"})
    two = feed(spark, {"category": "ELEC"})
    combined = C.combine_sources({"retail_data1": one, "retail_data2": two})
    kept = C.drop_exact_duplicates(combined).select("category", "source").collect()
    assert sorted(tuple(r) for r in kept) == [
        ("ELEC", "retail_data1"), ("ELEC", "retail_data2"), ("electronics", "retail_data1"),
    ]


def test_nan_equals_nan_in_deduplication(spark):
    rows = feed(spark, {"price": float("nan")}, {"price": float("nan")})
    assert C.drop_exact_duplicates(rows).count() == 1


def test_price_lookup_takes_latest_and_larger_price_on_ties(spark):
    sheet = products(spark, [
        (1, 5.0, "2025-01-01 00:00:00"), (1, 7.0, "2025-06-01 00:00:00"),
        (2, 3.0, "2025-01-01 00:00:00"), (2, 4.0, "2025-01-01 00:00:00"),
        (3, 9.0, "2025-01-01 00:00:00"), (3, None, "2025-06-01 00:00:00"),
        (4, float("nan"), "2025-01-01 00:00:00"),
    ])
    got = {r.product_id: r.price for r in C.product_price_lookup(sheet).collect()}
    assert got == {1: 7.0, 2: 4.0, 3: None, 4: None}


def test_imputation_fills_only_missing_prices(spark):
    sheet = products(spark, [(100, 100.0, "2025-01-01 00:00:00"), (100, 100.0, "2025-01-01 00:00:00")])
    rows = feed(
        spark,
        {"transaction_id": "a", "price": 90.0},
        {"transaction_id": "b", "price": None},
        {"transaction_id": "c", "price": None, "product_id": 999},
        {"transaction_id": "d", "price": float("nan")},
        {"transaction_id": "e", "price": None, "product_id": None},
    )
    lookup = C.product_price_lookup(sheet)
    got = {r.transaction_id: r.price for r in C.impute_prices(rows, lookup).collect()}
    assert got == {"a": 90.0, "b": 100.0, "c": None, "d": 100.0, "e": None}
    assert C.impute_prices(rows, lookup, broadcast=False).count() == 5


def test_category_lookup_is_exact(spark):
    values = ["ELEC", "HOME APPLIANCES", "elec", "Toys", " Electronics", None, "HOME"]
    rows = feed(spark, *[{"category": v} for v in values])
    got = [r.category for r in C.standardize_categories(rows).collect()]
    assert got == ["Electronics", "Home Appliances", "elec", "Toys", " Electronics", None, "Home Appliances"]


def test_text_normalisation_is_idempotent(spark):
    rows = feed(spark, {"product_name": "\tsofa\n", "purchase_location": " ONLINE\t", "city": " tarsk ", "customer_name": " Bo"})
    once = C.normalize_text(rows)
    twice = C.normalize_text(once)
    first = once.select("product_name", "purchase_location", "city", "customer_name").first()
    assert tuple(first) == ("Sofa", "online", "tarsk", "Bo")
    assert once.collect() == twice.collect()


def test_masking_hashes_text_as_stored_and_drops_raw_columns(spark):
    rows = feed(spark, {"email": "abc", "phone": None}, {"email": "ABC", "phone": "9000000001.0"})
    masked = C.mask_pii(rows)
    assert "email" not in masked.columns and "phone" not in masked.columns
    got = [(r.email_masked, r.phone_masked) for r in masked.collect()]
    assert got[0] == ("ba7816bf8f01cfea4141", None)
    assert got[1][0] != got[0][0] and len(got[1][1]) == 20


def test_discount_check_drops_invalid_and_reports_only_out_of_range(spark):
    values = [0.0, 1.0, -0.1, 1.5, None, float("nan"), 10.0]
    rows = feed(spark, *[{"discount": v, "transaction_id": str(i)} for i, v in enumerate(values)])
    kept = sorted(r.discount for r in C.keep_valid_discount(rows).collect())
    reported = sorted(r.discount for r in C.invalid_discount_rows(rows).collect())
    assert kept == [0.0, 1.0]
    assert reported == [-0.1, 1.5, 10.0]


def test_revenue_is_rounded_per_row_and_null_on_missing_inputs(spark):
    rows = feed(
        spark,
        {"transaction_id": "a", "price": 0.125, "quantity": 1, "discount": 0.0},
        {"transaction_id": "b", "price": 8.345, "quantity": 1, "discount": 0.0},
        {"transaction_id": "c", "price": None},
        {"transaction_id": "d", "discount": float("nan")},
        {"transaction_id": "e", "price": 19.99, "quantity": 3, "discount": 0.15},
    )
    got = {r.transaction_id: r.revenue for r in C.line_revenue(rows).collect()}
    expected_e = float(f"{round(19.99 * 3 * (1 - 0.15) * 100) / 100:.2f}")
    assert got["a"] == 0.12 and got["b"] == 8.35 and got["c"] is None and got["d"] is None
    assert math.isclose(got["e"], expected_e)


def test_calendar_for_null_date(spark):
    rows = C.standardize_dates(feed(spark, {"transaction_date": "junk"}))
    row = C.calendar_features(rows).first()
    assert (row.year, row.month, row.month_name, row.quarter, row.day_of_week, row.is_weekend) == (
        None, None, None, None, None, False,
    )


def test_clean_pipeline_on_made_up_rows(spark):
    sheet = products(spark, [(100, 20.0, "2025-01-01 00:00:00")])
    one = feed(
        spark,
        {"transaction_id": "ok", "price": None, "quantity": 2, "discount": 0.5},
        {"transaction_id": "ok", "price": None, "quantity": 2, "discount": 0.5},
        {"transaction_id": "ok", "payment_status": "failed"},
        {"transaction_id": "neg", "quantity": -1},
        {"transaction_id": "bad", "discount": 1.5},
    )
    two = feed(spark, {"transaction_id": "ok", "price": None, "quantity": 2, "discount": 0.5})
    combined = C.combine_sources({"retail_data1": one, "retail_data2": two})
    cleaned = C.clean_transactions(combined, C.product_price_lookup(sheet))
    rows = cleaned.select("transaction_id", "source", "price", "revenue", "transaction_date").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("ok", "retail_data1", 20.0, 20.0, dt.datetime(2026, 2, 19)),
        ("ok", "retail_data2", 20.0, 20.0, dt.datetime(2026, 2, 19)),
    ]
    assert cleaned.where(F.col("category").isNull()).count() == 0


def test_deduplication_can_ignore_the_source(spark):
    one = feed(spark, {}, {})
    two = feed(spark, {})
    combined = C.combine_sources({"retail_data2": two, "retail_data1": one})
    merged = C.drop_exact_duplicates(combined, ignore=("source",)).collect()
    assert [r.source for r in merged] == ["retail_data1"]
    assert len(C.drop_exact_duplicates(combined).collect()) == 2


def test_null_phone_token_restores_legacy_digest(spark):
    rows = feed(spark, {"phone": None, "email": None})
    row = C.mask_pii(rows, null_tokens={"phone": "nan"}).first()
    assert (row.phone_masked, row.email_masked) == ("9b2d5b4678781e53038e", None)


def test_preview_is_ordered_and_bounded(spark):
    from tillroll.operators.quality import preview

    rows = feed(spark, *[{"transaction_id": str(i)} for i in (3, 1, 2)])
    assert [r.transaction_id for r in preview(rows, 2, ("transaction_id",)).collect()] == ["1", "2"]
