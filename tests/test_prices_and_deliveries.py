"""Worked examples for list prices over time, late deliveries, double counting
and products bought together. All rows are made up for the tests."""

import datetime as dt

import pytest

from tests.helpers import feed, products
from tillroll.operators import cleaning as C
from tillroll.operators import deliveries as D
from tillroll.operators import prices as P
from tillroll.operators import quality as Q
from tillroll.operators import reports as R

PRICES = [(100, 10.0, "2026-01-01 00:00:00"), (100, 12.0, "2026-02-19 00:00:00"), (200, float("nan"), "2026-01-01 00:00:00")]


def cleaned(spark, *rows, lookup=None):
    return C.clean_transactions(C.combine_sources({"feed": feed(spark, *rows)}), lookup)


@pytest.mark.parametrize("broadcast", [True, False])
def test_sales_compare_with_the_price_of_their_time(spark, broadcast):
    sales = cleaned(
        spark,
        {"transaction_id": "a", "transaction_date": "02-18-2026", "price": 9.0, "quantity": 2},  # list 10: 2 too little
        {"transaction_id": "b", "transaction_date": "02-19-2026", "price": 15.0},  # the new price counts from its first moment
        {"transaction_id": "c", "transaction_date": "12-31-2025"},  # before the first price
        {"transaction_id": "d", "product_id": 200},  # a latest price that is no number
        {"transaction_id": "e", "transaction_date": "02-19-2026", "price": 12.0},
    )
    got = P.sale_price_audit(sales, products(spark, PRICES), broadcast).collect()
    assert [tuple(r) for r in got] == [(100, 3, 1, 1, 45.0, 2.0, 3.0)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_sheet_prices_get_a_status(spark, broadcast):
    landed = dt.datetime(2026, 2, 1)
    rows = [("f", 100, 10.0), ("f", 100, 12.0), ("f", 100, None), ("f", 200, 1.0), ("f", 300, 1.0), ("f", None, 1.0), ("f", 100, 10.0)]
    sheet = spark.createDataFrame([(*r, landed) for r in rows], "path string, product_id bigint, price double, modified_at timestamp_ntz")
    got = P.sheet_price_check(sheet, products(spark, PRICES), broadcast).collect()
    assert sorted((str(r.product_id), str(r.sheet_price), str(r.list_price), r.status) for r in got) == sorted([
        ("100", "10.0", "10.0", "same"), ("100", "10.0", "10.0", "same"), ("100", "12.0", "10.0", "different"),
        ("100", "None", "10.0", "no_price"), ("200", "1.0", "None", "no_price"), ("300", "1.0", "None", "unknown_product"),
        ("None", "1.0", "None", "unknown_product"),
    ])


def test_deliveries_count_once_and_restate_past_months(spark):
    def delivery(batch, till, **change):
        row = feed(spark, change).selectExpr("*", "'shop' AS source", f"TIMESTAMP_NTZ '{batch}' AS batch_time", f"'{till}' AS till")
        return row

    rows = (
        delivery("2026-02-01 01:00:00", "1", transaction_date="01-31-2026")
        .union(delivery("2026-04-02 00:00:00", "1", transaction_date="01-31-2026"))  # sent again
        .union(delivery("2026-04-02 00:00:00", "2", transaction_date="01-31-2026"))  # another till
        .union(delivery("2026-01-31 00:00:00", "1", transaction_date="01-01-2026"))
    )
    clean = D.clean_deliveries(rows, products(spark, PRICES).select("product_id", "price").limit(1))
    assert sorted((r.till, r.batch_time.month) for r in clean.collect()) == [("1", 1), ("1", 2), ("2", 4)]
    assert [tuple(r) for r in D.late_arrivals(clean).collect()] == [("shop", 2026, 1, 3, 30.0, 2, 20.0, 3)]
    assert [tuple(r) for r in D.restated_monthly_revenue(clean).collect()] == [
        (2026, 1, dt.date(2026, month, 1), 1, 10.0, total) for month, total in ((1, 10.0), (2, 20.0), (4, 30.0))
    ]


def test_double_counted_revenue_leaves_out_the_largest_row(spark):
    rows = cleaned(spark, {"transaction_id": "x", "price": 5.0}, {"transaction_id": "x", "price": 7.0}, {"transaction_id": "y"})
    assert [tuple(r) for r in R.double_counted_transactions(rows).collect()] == [("x", 2, 1, 12.0, 5.0)]


def test_products_bought_together(spark):
    bought = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (4, "C"), (None, "A"), (4, None)]
    rows = cleaned(spark, *[{"customer_id": c, "product_name": p, "transaction_id": str(i)} for i, (c, p) in enumerate(bought)])
    assert [tuple(r) for r in R.also_bought(rows).collect()] == [("A", "B", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_large_groups_of_copies_are_rejected_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(Q, "COPIES_PER_CHUNK", 3)
    copies = [{"transaction_id": "x", "quantity": -1}] * 8 + [{"transaction_id": "y"}] * 4 + [{"payment_status": None}]
    got = Q.rejected_rows(C.combine_sources({"feed": feed(spark, *copies)})).groupBy("transaction_id", "reason").count().collect()
    assert sorted(tuple(r) for r in got) == [
        ("TXN-000000000001", "payment_status", 1), ("x", "duplicate", 7), ("x", "quantity", 1), ("y", "duplicate", 3)
    ]


def test_insights_and_rejections_read_each_feed_at_most_twice(spark, data_root):
    from tests.test_plans import plan_text
    from tillroll.plans import jobs

    def scans(df):
        return sum(line.strip(" :+-").startswith("Scan parquet") for line in plan_text(df).split("\n\n")[0].splitlines())

    tables = f"{data_root}/sf0.001"
    assert scans(jobs.regional_insights(spark, tables)) <= 3  # two feeds and the price list
    assert scans(Q.rejected_rows(jobs.combined_rows(spark, tables))) <= 4
