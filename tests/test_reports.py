import datetime as dt

from tillroll.operators import reports as R

CLEANED = (
    "transaction_id string, customer_id bigint, city string, category string, product_name string, "
    "payment_method string, purchase_location string, quantity bigint, discount double, revenue double, "
    "transaction_date timestamp_ntz, year int, month int, month_name string, is_weekend boolean"
)


def cleaned(spark, rows):
    """Made-up cleaned rows: (id, customer, city, category, revenue, date)."""
    out = []
    for tid, cust, city, cat, revenue, date in rows:
        out.append((
            tid, cust, city, cat, "Sofa", "Cash", "online", 1, 0.1, revenue, date,
            date.year if date else None, date.month if date else None,
            date.strftime("%b") if date else None,
            date.weekday() >= 5 if date else False,
        ))
    return spark.createDataFrame(out, CLEANED)


def test_null_keys_dropped_and_all_null_revenue_sums_to_zero(spark):
    d = dt.datetime(2026, 1, 5)
    df = cleaned(spark, [("a", 1, None, "X", 5.0, d), ("b", 1, "Tarsk", "X", None, d), ("c", 2, "tarsk", "Y", 1.5, d)])
    got = [tuple(r) for r in R.revenue_by_city(df).collect()]
    assert got == [("tarsk", 1.5), ("Tarsk", 0.0)]


def test_order_value_is_per_row_and_transactions_distinct(spark):
    d = dt.datetime(2026, 1, 5)
    df = cleaned(spark, [("t", 1, "A", "X", 10.0, d), ("t", 1, "A", "X", 30.0, d)])
    k = R.core_kpis(df).first()
    assert (k.transactions, k.customers, k.avg_order_value, k.total_revenue) == (1, 1, 20.0, 40.0)


def test_month_over_month_against_previous_month_with_data(spark):
    rows = [("a", 1, "A", "X", 100.0, dt.datetime(2026, 1, 3)), ("b", 1, "A", "X", 150.0, dt.datetime(2026, 3, 3)),
            ("c", 1, "A", "X", 0.0, dt.datetime(2026, 4, 3)), ("d", 1, "A", "X", 50.0, dt.datetime(2026, 5, 3))]
    got = [r.growth_pct for r in R.mom_growth(R.monthly_revenue(cleaned(spark, rows))).collect()]
    assert got == [None, 50.0, -100.0, None]


def test_null_date_counts_as_weekday_but_not_in_day_or_month_tables(spark):
    rows = [("a", 1, "A", "X", 10.0, None), ("b", 1, "A", "X", 4.0, dt.datetime(2026, 2, 21))]
    df = cleaned(spark, rows)
    assert {r.day_type: r.revenue for r in R.weekend_split(df).collect()} == {"Weekday": 10.0, "Weekend": 4.0}
    days = R.revenue_by_day_of_week(df).collect()
    assert [r.day_of_week for r in days] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert [r.revenue for r in days] == [None, None, None, None, None, 4.0, None]
    assert R.monthly_revenue(df).count() == 1


def test_shares_round_half_even_and_top_k(spark):
    d = dt.datetime(2026, 1, 5)
    df = cleaned(spark, [("a", 1, "A", "X", 1.0, d), ("b", 1, "B", "Y", 3.0, d)])
    shares = {r.category: r.share_pct for r in R.category_split(df).collect()}
    assert shares == {"X": 25.0, "Y": 75.0}
    top = R.top_products(df, k=5).collect()
    assert [(r.product_name, r.rank) for r in top] == [("Sofa", 1)]
