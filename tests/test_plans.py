"""Physical-plan checks: the cleaning stays in the JVM, filters reach the
scan, the product lookup is broadcast, copies collapse before the shuffle,
and no window gathers customers into one task."""

import contextlib
import io
import re

import pytest

from tillroll.operators import quality, reconciliation
from tillroll.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_cleaning_plan(spark, tables):
    plan = plan_text(jobs.revenue_by_category(spark, tables))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    assert "BroadcastHashJoin LeftOuter" in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) >= 2
    for line in pushed[:2]:
        assert "EqualTo(payment_status,successful)" in line and "GreaterThan(quantity,0)" in line
    tree = plan.split("\n\n")[0]
    # Partial aggregate (map side) under the shuffle of the deduplication.
    assert re.search(r"HashAggregate \(\d+\)\s*\n\s*:?\s*\+- Exchange \(\d+\)\s*\n\s*:?\s*\+- HashAggregate", tree)


def test_ranks_never_use_a_single_partition_over_customers(spark, tables):
    plan = plan_text(jobs.customer_ranks(spark, tables))
    windows = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Window", block)]
    assert windows
    for block in windows:
        assert "_part" in block
    assert "Scan ExistingRDD" in plan


def test_feeds_are_not_read_more_often_than_needed(spark, tables):
    """One scan per feed; rejected rows take failed and successful payments apart."""
    def feed_scans(df):
        places = [line for line in plan_text(df).splitlines() if line.startswith("Location")]
        return sum("/retail_data" in line for line in places)

    assert feed_scans(jobs.regional_insights(spark, tables)) == 2
    assert feed_scans(quality.rejected_rows(jobs.combined_rows(spark, tables))) == 4


def test_reconciliation_moves_sales_once(spark):
    columns = ", ".join(f"CAST(id AS STRING) AS {name}" for name in ("transaction_id", "source", *reconciliation.COMPARED))
    cleaned = spark.range(9).selectExpr(*columns.split(", "), "1.5D AS revenue")
    plan = plan_text(reconciliation.feed_reconciliation(cleaned))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
