import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import segments as S

METRICS = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def metrics(spark, rows):
    return spark.createDataFrame(rows, METRICS)


@pytest.mark.parametrize(
    "recency, edges, scores",
    [
        ([1, 2, 3, 4, 5, 6], (2.25, 3.5, 4.75), [4, 4, 3, 2, 1, 1]),
        ([1, 1, 1, 1, 1, 9], (1.0, 1.0, 1.0), [4, 4, 4, 4, 4, 1]),
    ],
)
def test_recency_scores(spark, recency, edges, scores):
    df = metrics(spark, [(i, r, 1, 1.0) for i, r in enumerate(recency)])
    q = S.recency_quartiles(df).first()
    assert (q.q1, q.q2, q.q3) == edges
    out = S.rfm_segments(df).orderBy("customer_id").collect()
    assert [r.r_score for r in out] == scores


@pytest.mark.parametrize(
    "n, scores",
    [(6, [1, 1, 2, 3, 4, 4]), (7, [1, 1, 2, 2, 3, 4, 4]), (1, [1])],
)
def test_rank_scores_break_ties_by_customer_id(spark, n, scores):
    df = metrics(spark, [(i, 5, 3, 10.0) for i in range(n)])
    out = S.rfm_segments(df, partitions=3).orderBy("customer_id").collect()
    assert [r.f_score for r in out] == scores
    assert [r.m_score for r in out] == scores


def test_segments_from_total_score(spark):
    df = spark.createDataFrame([(s,) for s in [4, 5, 6, 7, 9, 10, None]], "s int")
    got = [r[0] for r in df.select(S.segment_label(F.col("s"))).collect()]
    assert got == ["At Risk", "Potential Loyalists", "Potential Loyalists", "Loyal Customers",
                   "Loyal Customers", "Champions", None]


def test_recency_counts_full_days(spark):
    rows = [(1, dt.datetime(2026, 1, 1, 23, 0), "t1", 1.0), (2, dt.datetime(2026, 1, 2, 1, 0), "t2", 2.0)]
    cleaned = spark.createDataFrame(rows, "customer_id bigint, transaction_date timestamp_ntz, transaction_id string, revenue double")
    got = {r.customer_id: r.recency for r in S.rfm_metrics(cleaned).collect()}
    assert got == {1: 1, 2: 1}


def test_global_rank_equals_row_number(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("customer_id"),
        (F.col("id") % 13).alias("frequency"),
    )
    ranked = S.global_rank(base, ["frequency", "customer_id"], "r", partitions=7)
    brute = base.withColumn("b", F.row_number().over(Window.orderBy("frequency", "customer_id")))
    joined = ranked.join(brute, ["customer_id", "frequency"])
    assert joined.count() == 5000
    assert joined.where(F.col("r") != F.col("b")).count() == 0
    assert ranked.agg(F.min("r"), F.max("r"), F.max("_rank_total")).first() == (1, 5000, 5000)


def test_approximate_quartiles_within_one_percent_of_rank(spark):
    values = spark.range(0, 40000).select(
        F.col("id").alias("customer_id"), ((F.col("id") * 104729) % 997).alias("recency")
    )
    exact = sorted(r.recency for r in values.collect())
    approx = S.approx_recency_quartiles(values).first()
    n = len(exact)

    def edge(p):
        h = p * (n - 1)
        lo = int(h)
        return exact[lo] + (h - lo) * (exact[min(lo + 1, n - 1)] - exact[lo])

    for p, got in zip((0.25, 0.5, 0.75), (approx.q1, approx.q2, approx.q3)):
        assert edge(p - 0.01) <= got <= edge(p + 0.01)
    assert approx.customers == n


def test_approximate_quartiles_exact_on_small_input(spark):
    df = metrics(spark, [(i, r, 1, 1.0) for i, r in enumerate([1, 2, 3, 4, 5, 6])])
    q = S.approx_recency_quartiles(df).first()
    assert (q.q1, q.q2, q.q3) == (2.25, 3.5, 4.75)



@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300),
    partitions=st.integers(min_value=1, max_value=9),
)
def test_global_rank_random(spark, values, partitions):
    rows = [(i * 7919 % 100003, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "customer_id bigint, frequency bigint")
    ranked = S.global_rank(df, ["frequency", "customer_id"], "r", partitions=partitions)
    got = sorted((r.r, r.frequency, r.customer_id) for r in ranked.collect())
    expected = [(i + 1, f, c) for i, (f, c) in enumerate(sorted((f, c) for c, f in rows))]
    assert got == expected


def test_segment_migration_by_hand(spark):
    rows = [
        ("a", 1, "2025-01-10 00:00:00", 10.0), ("b", 2, "2025-02-10 00:00:00", 20.0),
        ("c", 1, "2025-08-01 00:00:00", 5.0), ("d", 3, "2025-08-02 00:00:00", 1.0),
        ("e", None, "2025-12-01 00:00:00", 1.0), ("f", 4, None, 1.0),  # take no part
    ]
    cleaned = spark.createDataFrame(
        rows, "transaction_id string, customer_id bigint, transaction_date string, revenue double"
    ).withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    # Second quarter with sales: totals 9 (3+4+2), 6 (1+1+4) and 7 (4+2+1) for customers 1, 2 and 3.
    assert [tuple(r) for r in S.segment_migration(cleaned, partitions=3).collect()] == [
        (2025, 1, "New", "At Risk", 1), (2025, 1, "New", "Champions", 1),
        (2025, 3, "At Risk", "Loyal Customers", 1), (2025, 3, "Champions", "Potential Loyalists", 1),
        (2025, 3, "New", "Loyal Customers", 1),
    ]
    assert S.segment_migration(cleaned.limit(0)).count() == 0
