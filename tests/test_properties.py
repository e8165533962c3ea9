"""Properties of whole runs on the smallest tables: totals reconcile, audit
counts chain, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_report_totals_reconcile_with_null_keys(spark, tables):
    cleaned = jobs.cleaned_rows(spark, tables).cache()
    total = R.core_kpis(cleaned).first().total_revenue
    for key in ("category", "city", "payment_method", "purchase_location"):
        by_key = sum(r.revenue for r in R.revenue_by(cleaned, key).collect())
        null_part = cleaned.where(F.col(key).isNull()).agg(R.money_sum(F.col("revenue"))).first()[0]
        assert by_key + null_part == pytest.approx(total, rel=1e-12), key
    monthly = sum(r.revenue for r in R.monthly_revenue(cleaned).collect())
    undated = cleaned.where(F.col("transaction_date").isNull()).agg(R.money_sum(F.col("revenue"))).first()[0]
    assert monthly + undated == pytest.approx(total, rel=1e-12)
    cleaned.unpersist()


def test_audit_chains_and_matches_rejected_rows(spark, tables):
    combined = jobs.combined_rows(spark, tables)
    audit = Q.cleaning_audit(combined).collect()
    assert audit[0].rows_before == combined.count()
    for before, after in zip(audit, audit[1:]):
        assert before.rows_after == after.rows_before
    assert audit[-1].rows_after == jobs.cleaned_rows(spark, tables).count()
    reasons = {r.reason: r["count"] for r in Q.rejected_rows(combined).groupBy("reason").count().collect()}
    assert reasons == {a.step: a.dropped for a in audit if a.dropped}


def test_results_do_not_depend_on_partitioning(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append((
                jobs.revenue_by_city(spark, tables).collect(),
                jobs.core_kpis(spark, tables).collect(),
                sorted(jobs.customer_ranks(spark, tables).collect()),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_pass_revenue_reports_equal_single_reports(spark, tables):
    cleaned = jobs.cleaned_rows(spark, tables)
    together = R.revenue_reports(cleaned)
    assert together["category"].collect() == R.revenue_by_category(cleaned).collect()
    assert together["city"].collect() == R.revenue_by_city(cleaned).collect()
    assert together["product_name"].collect() == R.product_performance(cleaned).collect()
    assert together["month"].collect() == R.monthly_revenue(cleaned).collect()


def test_batch_run_tables_equal_single_jobs(spark, tables, fresh_dir):
    summary = jobs.retail_batch_run(spark, tables, output_dir=fresh_dir).first()
    assert summary == jobs.run_summary(spark, tables).first()
    written = {name: spark.read.parquet(f"{fresh_dir}/{name}") for name in (
        "kpi_revenue_by_category", "kpi_revenue_by_city", "kpi_top_products", "kpi_mom_growth", "rfm_segments")}
    assert sorted(written["kpi_revenue_by_category"].collect()) == sorted(jobs.revenue_by_category(spark, tables).collect())
    assert sorted(written["kpi_revenue_by_city"].collect()) == sorted(jobs.revenue_by_city(spark, tables).collect())
    assert sorted(written["kpi_top_products"].collect()) == sorted(jobs.product_performance(spark, tables).collect())
    assert sorted(written["kpi_mom_growth"].collect()) == sorted(jobs.mom_growth(spark, tables).collect())
    assert written["rfm_segments"].count() == jobs.rfm_metrics(spark, tables).count()
