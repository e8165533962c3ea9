"""Worked examples and brute force for customer history, repurchases, causes of
revenue changes, unusual days, price response and misspellings. All rows are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tests.helpers import feed
from tillroll.operators import cleaning as C
from tillroll.operators import customers, quality, reports, segments, trends
from tillroll.operators.spelling import misspelt_values
from tillroll.plans import jobs


def cleaned(spark, *rows):
    """Cleaned rows; each gets an id of its own unless it has one."""
    numbered = [{"transaction_id": f"t{i}", **row} for i, row in enumerate(rows)]
    return C.clean_transactions(C.combine_sources({"feed": feed(spark, *numbered)}), None)


def test_a_city_holds_until_another_one_follows(spark):
    days = [("05-01-2026", "Tarsk"), ("05-05-2026", "Tarsk"), ("05-09-2026", "Drossa"), ("05-09-2026", "Drossa"),
            ("05-09-2026", "Aarn"), ("05-12-2026", "Tarsk"), ("05-12-2026", "Drossa")]
    rows = [{"transaction_date": d, "city": c, "email": None} for d, c in days]
    found = customers.customer_history(cleaned(spark, *rows, {"customer_id": None}, {"transaction_date": None}))
    got = sorted((r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.where("attribute = 'city'").collect())
    assert got == [("Drossa", 9, None), ("Tarsk", 1, 8)]  # on the 12th both have one row, and Drossa comes first
    assert found.where("attribute = 'email'").count() == 0 and found.where("attribute = 'phone'").count() == 1


def test_unfinished_waits_count_while_they_last(spark):
    days = {1: ["05-05-2026", "05-07-2026"], 2: ["05-01-2026", "05-06-2026", "05-08-2026"], 3: ["05-05-2026", "05-05-2026"]}
    rows = [{"customer_id": c, "transaction_date": d} for c, on in days.items() for d in on]
    got = customers.repurchase_curve(cleaned(spark, *rows)).collect()
    assert [(r.days, r.waiting, r.bought) for r in got] == [(2, 3, 1), (5, 1, 1)]
    assert [r.share for r in got] == pytest.approx([1 / 3, 1.0])


def test_parts_of_a_revenue_change_add_up(spark):
    sales = [("01-05-2026", 1, 10.0, 2), ("01-06-2026", 2, 5.0, 4), ("01-06-2026", 3, 7.0, 1),
             ("03-05-2026", 1, 12.0, 3), ("03-06-2026", 2, 5.0, 2), ("03-07-2026", None, 9.0, 1)]
    rows = [{"transaction_date": d, "product_id": p, "price": price, "quantity": q} for d, p, price, q in sales]
    (got,) = trends.revenue_change_causes(cleaned(spark, *rows)).collect()
    # Units 6 to 5 at 40 / 6 each; product 1 gained 2 on each of 3 units; mix is the rest of 15 - 9 of change.
    assert tuple(got) == (2026, 3, 55.0, 47.0, 8.0, 6.0, -6.67, 6.67, 9.0, -7.0)
    assert trends.revenue_change_causes(cleaned(spark, *rows[:3])).count() == 0


def test_a_planted_day_is_unusual_and_missing_days_are_zero(spark):
    first = dt.date(2026, 1, 5)
    rows = [{"transaction_date": f"{first + dt.timedelta(7 * i):%m-%d-%Y}", "price": 100.0 + i % 3} for i in range(15)]
    rows[13]["price"] = 500.0
    del rows[12]  # a week without sales
    got = trends.revenue_anomalies(cleaned(spark, *rows)).collect()
    assert [(r.day, r.revenue, r.expected, r.spread) for r in got] == [
        (first + dt.timedelta(84), 0.0, 101.0, 1.0), (first + dt.timedelta(91), 500.0, 101.0, 1.0)
    ]


def test_price_response_recovers_planted_slopes(spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        day = dt.date(2026, 1, 1) + dt.timedelta(i)
        price, discount = rng.uniform(1, 9), rng.choice([0.0, 0.1, 0.2])
        units = round(1e6 * day.month * price**-1.5 * math.exp(2 * discount))
        rows.append({"transaction_date": f"{day:%m-%d-%Y}", "price": price, "discount": discount, "quantity": units})
        rows.append({**rows[-1], "product_id": 2, "price": 3.0 + day.month})  # constant within a month
    got = {r.product_id: r for r in trends.price_response(cleaned(spark, *rows)).collect()}
    assert (got[100].days, got[2].days) == (60, 60)
    assert [got[100].elasticity, got[100].discount_effect] == pytest.approx([-1.5, 2.0], abs=1e-3)
    assert got[2].elasticity is None and got[2].discount_effect is None


def edits(a, b):
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return int(row[-1])


def test_misspellings_equal_all_pairs(spark):
    rng = random.Random(2)
    values = {"": 1, "a": 12, "ab": 1, "é": 130}
    for _ in range(25):
        right = "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 12)))
        values[right] = rng.choice([1, 20, 40])
        for _ in range(4):
            wrong = list(right)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(wrong) + 1)
                wrong[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["x"]])
            values.setdefault("".join(wrong), rng.choice([1, 2, 4]))
    wanted = []
    for value, n in values.items():
        near = [(edits(value, o), -m, o.encode()) for o, m in values.items() if o != value and m >= 10 * n]
        best = min((e for e in near if e[0] <= 2), default=None)
        if best:
            wanted.append(("city", value, n, best[2].decode(), -best[1], best[0]))
    rows = spark.createDataFrame([(v,) for v, n in values.items() for _ in range(n)] + [(None,)], "city string")
    got = [tuple(r) for r in misspelt_values(rows, ("city",)).collect()]
    assert len(wanted) > 20 and sorted(got) == sorted(wanted)


def test_exports_leave_each_other_alone(spark, data_root, fresh_dir):
    tables = f"{data_root}/sf0.001"
    for first, second in ((jobs.export_cleaned_csv, jobs.export_reports), (jobs.export_reports, jobs.export_cleaned_csv)):
        first(spark, tables)
        second(spark, tables)
        path = jobs.output_path(spark, jobs.input_tag(tables), "export")
        csv = spark.read.option("header", True).csv(f"{path}/cleaned_retail_data")
        assert csv.count() == jobs.cleaned_rows(spark, tables).count() and "transaction_id" in csv.columns
        assert spark.read.option("header", True).csv(f"{path}/kpi_revenue_by_category").columns == ["Category", "Total Revenue"]


def test_normalising_twice_equals_once(spark):
    rows = C.combine_sources({"feed": feed(spark, {"product_name": "DİZÜSTÜ"}, {"product_name": "ǰa TV"}, {"product_name": "İKİ"})})
    once = C.normalize_text(rows)
    names = [r.product_name for r in once.collect()]
    assert names == ["Dizüstü", "ǰa Tv", "İki"]
    assert [r.product_name for r in C.normalize_text(once).collect()] == names


def test_empty_feeds_and_empty_ids(spark):
    combined = C.combine_sources({"retail_data1": feed(spark, {"quantity": 0})})
    names = ("retail_data1", "retail_data2")
    assert [tuple(r) for r in quality.sign_counts(combined, names=names).collect()] == [("retail_data1", 0, 1), ("retail_data2", 0, 0)]
    assert [(r.source, r.rows, r.repeated_ids) for r in quality.quality_summary(combined, names).collect()] == [
        ("retail_data1", 1, 0), ("retail_data2", 0, 0)
    ]
    ids = cleaned(spark, *({"transaction_id": i} for i in ("a", "b", "", None)))
    assert reports.approx_core_kpis(ids).first().transactions == 3


def test_customer_metrics_read_the_sales_once(spark):
    plan = segments.rfm_metrics(cleaned(spark, {}))._jdf.queryExecution().optimizedPlan().toString()
    assert "payment_status" not in plan
