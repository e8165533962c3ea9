"""Edges of values, table layouts and sizes. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import feed
from tillroll.functions.dates import date_shape, parse_mixed_date
from tillroll.functions.text import title_case
from tillroll.operators import reports
from tillroll.operators.cleaning import impute_prices
from tillroll.sinks.csv import READ_OPTIONS, write_csv
from tillroll.sources.tables import conform_feed


@pytest.mark.parametrize("n", [999, 1_000_000])
def test_sketched_counts(spark, n):
    rows = spark.range(n * 2).selectExpr(
        f"concat('TXN-', id % {n}) AS transaction_id", f"id % {n} AS customer_id", "1.5D AS revenue", "0.1D AS discount", "2L AS quantity"
    )
    r = reports.approx_core_kpis(rows).first()
    allowed = 0 if n < 1000 else 0.02 * n
    assert abs(r["transactions"] - n) <= allowed and abs(r["customers"] - n) <= allowed
    assert (r["total_revenue"], r["units_sold"]) == (3.0 * n, 4 * n)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_numbers_are_plain_and_exact(spark, fresh_dir, ansi):
    values = [0.0, -0.5, 10.0, 0.0012345678901234567, 1e-19, -1e20, 1.2345678901234567e7, 6.744625e8, 1.7e308, 5e-324]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        write_csv(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double"), f"{fresh_dir}/csv")
        texts = {int(r["i"]): r["v"] for r in spark.read.options(**READ_OPTIONS).csv(f"{fresh_dir}/csv").collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [float(texts[i]) for i in range(len(values))] == values
    assert not any("E" in t for t in texts.values())
    assert [texts[i] for i in (0, 2, 4, 6, 7)] == ["0", "10", "0.0000000000000000001", "12345678.901234567", "674462500"]


def test_line_break_after_a_date_and_double_upper_case(spark):
    dates = spark.createDataFrame([("45997\n",), ("02-19-2026\n",)], "d string")
    rows = dates.select(parse_mixed_date(F.col("d")).alias("t"), date_shape(F.col("d")).alias("s")).collect()
    assert [tuple(r) for r in rows] == [(None, "unparseable")] * 2
    once = spark.createDataFrame([("ßx lamp",), ("ﬁne TV",)], "t string").select(title_case(F.col("t")).alias("t"))
    assert [r["t"] for r in once.collect()] == ["Ssx Lamp", "Fine Tv"]
    assert once.select(title_case(F.col("t")).alias("t")).collect() == once.collect()


def test_hot_product_joins_a_large_lookup(spark):
    rows = [{"transaction_id": f"T{i}", "product_id": 7 if i % 3 == 0 else i, "price": None if i % 2 else 2.0} for i in range(300)]
    lookup = spark.createDataFrame([(i, 100.0 + i) for i in range(250)] + [(None, 1.0)], "product_id bigint, price double")
    sides = [
        {r["transaction_id"]: r["price"] for r in impute_prices(feed(spark, *rows), lookup, broadcast=b).collect()} for b in (True, False)
    ]
    assert sides[0] == sides[1] and len(sides[1]) == 300
    assert (sides[1]["T3"], sides[1]["T6"], sides[1]["T5"], sides[1]["T299"]) == (107.0, 2.0, 105.0, None)


def test_a_value_of_the_wrong_type_fails(spark):
    texts = feed(spark, {}).withColumn("customer_id", F.lit("C-17"))
    with pytest.raises(Exception, match="customer_id holds a value"):
        conform_feed(texts).collect()
    assert conform_feed(texts.withColumn("customer_id", F.lit("17"))).first()["customer_id"] == 17
