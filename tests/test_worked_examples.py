"""Profiles and reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import BASE_ROW, feed, products
from tillroll.operators import cleaning as C
from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.operators import segments as S
from tillroll.plans.jobs import run_summary_of
from tillroll.sinks import archive_files

SALE = BASE_ROW["transaction_id"]


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.fixture(scope="module")
def feeds(spark):
    one = feed(
        spark, {}, {},
        {"transaction_id": "B", "quantity": -2, "category": "ELEC", "price": None, "payment_status": "failed"},
        {"transaction_id": None, "quantity": 0, "category": None, "price": float("nan"), "product_id": 7,
         "transaction_date": "junk", "email": None},
    )
    return {"one": one, "two": feed(spark, {"transaction_id": "C", "product_id": 7, "phone": None})}


@pytest.fixture(scope="module")
def sales(spark):
    day = dt.datetime
    return spark.createDataFrame(
        [
            ("t1", 1, "A", "X", "Lamp", "online", 2, 0.0, 10.0, day(2026, 1, 5)),
            ("t2", 1, "A", "X", "Sofa", "offline", 1, 0.25, 30.0, day(2026, 2, 5)),
            (None, 2, "B", "Y", "Desk", "online", 3, 0.5, 10.0, day(2026, 2, 6)),
            ("t4", 2, "B", "Y", None, "online", 1, 0.1, 5.0, None),
        ],
        "transaction_id string, customer_id bigint, city string, category string, product_name string, "
        "purchase_location string, quantity bigint, discount double, revenue double, transaction_date timestamp_ntz",
    ).selectExpr("*", "year(transaction_date) AS year", "month(transaction_date) AS month", "'' AS month_name")


def test_feed_profiles(feeds):
    one = feeds["one"]
    assert rows(Q.shape(one, "one")) == [("one", 4, 16)]
    assert rows(Q.duplicate_count(one, "one")) == [("one", 1)]
    missing = {r["column"]: r["nulls"] for r in Q.null_counts(one, "one").collect()}
    assert len(missing) == 16
    assert {k: n for k, n in missing.items() if n} == {"transaction_id": 1, "category": 1, "price": 2, "email": 1}
    assert ("one", "price", 10, "double", 4, 2, 1) in rows(Q.profile(one, "one", with_duplicates=True))
    assert set(rows(Q.distinct_values(one, "category", "raw"))) == {("raw", None), ("raw", "ELEC"), ("raw", "Electronics")}


def test_counts_per_feed(spark, feeds):
    both = C.combine_sources(feeds)
    assert rows(Q.sign_counts(both)) == [("one", 1, 1), ("two", 0, 0)]
    assert rows(Q.value_counts(both, "payment_status")) == [("one", "successful", 3), ("one", "failed", 1), ("two", "successful", 1)]
    assert rows(Q.repeated_ids(both)) == [("one", SALE, 2)]
    assert rows(Q.quality_summary(both)) == [("one", 4, 2, 1, 1, 2, 1, 1, 3, 4), ("two", 1, 0, 0, 0, 1, 0, 0, 1, 0)]
    assert rows(Q.category_variant_counts(both)) == [
        ("one", None, None, 1), ("one", "ELEC", "Electronics", 1), ("one", "Electronics", "Electronics", 2),
        ("two", "Electronics", "Electronics", 1),
    ]
    assert rows(Q.unknown_products(both, products(spark, [(100, 1.0, "2026-01-01 00:00:00")]))) == [(7, 2, 1)]


def test_schema_report_names_each_fault(spark, feeds):
    changed = feeds["two"].drop("city").withColumn("discount", F.lit("0")).withColumn("till", F.lit(1))
    report = rows(Q.validate_feed_schema(spark, {"two": changed}))
    assert len(report) == 17
    assert {r for r in report if r[4] != "ok"} == {
        ("two", "city", "string", None, "missing"), ("two", "discount", "double", "string", "wrong_type"),
        ("two", "till", None, "int", "extra"),
    }


def test_rows_that_differ_in_an_extra_column_are_no_copies(spark, feeds):
    same = feed(spark, {}, {}, {})
    tills = same.withColumn("till", F.lit(1)).union(feed(spark, {}).withColumn("till", F.lit(2)))
    both = C.combine_sources({"one": tills, "two": feeds["two"]})
    assert both.columns == [*same.columns, "till", "source"]
    kept = C.drop_exact_duplicates(both)
    assert sorted(rows(kept, "source", F.coalesce("till", F.lit(0)))) == [("one", 1), ("one", 2), ("two", 0)]


def test_product_reports(sales):
    assert rows(R.product_performance(sales)) == [("Sofa", 30.0, 1, 1), ("Desk", 10.0, 3, 0), ("Lamp", 10.0, 2, 1)]
    assert rows(R.top_products(sales, k=2), "rank", "product_name") == [(1, "Sofa"), (2, "Desk")]


def test_category_reports(sales):
    assert rows(R.discount_impact(sales)) == [("X", 12.5, 40.0, 2), ("Y", 30.0, 15.0, 1)]
    assert rows(R.category_split(sales)) == [("X", 40.0, 3, 72.7), ("Y", 15.0, 4, 27.3)]
    assert rows(R.monthly_category_revenue(sales), "year", "month", "category", "revenue") == [
        (2026, 1, "X", 10.0), (2026, 2, "X", 30.0), (2026, 2, "Y", 10.0),
    ]
    assert rows(R.discount_band_revenue(sales), "category", "band_order", "revenue", "units", "transactions") == [
        ("X", 1, 10.0, 2, 1), ("X", 3, 30.0, 1, 1), ("Y", 2, 5.0, 1, 1), ("Y", 4, 10.0, 3, 0),
    ]


def test_city_customer_and_run_reports(spark, sales):
    assert rows(R.city_channel_revenue(sales)) == [
        ("A", "offline", 30.0, 75.0), ("A", "online", 10.0, 25.0), ("B", "online", 15.0, 100.0),
    ]
    assert rows(R.customer_cohorts(sales)) == [(2026, 1, 0, 1, 10.0), (2026, 1, 1, 1, 30.0), (2026, 2, 0, 1, 10.0)]
    segments = spark.createDataFrame([(1, "Champions"), (2, "At Risk"), (3, "At Risk"), (4, None)], "customer_id long, segment string")
    assert rows(S.segment_distribution(segments)) == [("At Risk", 2), ("Champions", 1)]
    assert rows(S.repeat_purchase_intervals(sales, segments)) == [("Champions", 1, 1, 31.0, 31.0, 31.0)]
    raw = spark.createDataFrame([(9,)], "raw_rows int")
    assert rows(run_summary_of(raw, sales)) == [(9, 4, 55.0, 2, 3, 2, dt.date(2026, 1, 5), dt.date(2026, 2, 6))]


def test_archive_keeps_bytes_and_digests(spark, fresh_dir):
    files = spark.createDataFrame([("a.xlsx", b"ab\x00"), ("b.xlsx", b"")], "path string, content binary")
    assert archive_files(files, f"{fresh_dir}/raw") == 2
    kept = {r["path"]: (r["length"], r["sha256"], bytes(r["content"])) for r in spark.read.parquet(f"{fresh_dir}/raw").collect()}
    assert kept == {p: (len(raw), hashlib.sha256(raw).hexdigest(), raw) for p, raw in (("a.xlsx", b"ab\x00"), ("b.xlsx", b""))}
