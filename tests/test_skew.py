"""Hot groups: a third of all rows are copies of one row, belong to one
customer, or share one transaction id. Results must stay exact. The rows are
made up for the test."""

from pyspark.sql import functions as F

from tests.helpers import BASE_ROW, feed, products
from tillroll.operators import cleaning as C
from tillroll.operators import quality as Q
from tillroll.operators import segments as S


def test_hot_copy_group_customer_and_id(spark):
    n = 3000
    varying = {
        "transaction_id": F.concat(F.lit("TXN-"), F.col("id").cast("string")),
        "customer_id": F.lit(5000000000) + F.col("id") % 97,
        "discount": (F.col("id") % 5) / F.lit(10.0),
    }
    schema = dict(feed(spark, {}).dtypes)
    unique = spark.range(0, 2 * n).select(
        *[(varying[k] if k in varying else F.lit(v)).cast(schema[k]).alias(k) for k, v in BASE_ROW.items()]
    )
    copies = feed(spark, *[{"transaction_id": "HOT", "customer_id": 1000001}] * n)
    failed = feed(spark, {"transaction_id": "HOT", "customer_id": 1000001, "payment_status": "failed"})
    raw = C.combine_sources({"retail_data1": unique.unionByName(copies).unionByName(failed).repartition(7)})

    assert C.drop_exact_duplicates(C.keep_successful(raw)).count() == 2 * n + 1
    audit = {r.step: r.dropped for r in Q.cleaning_audit(raw).collect()}
    assert audit == {"payment_status": 1, "duplicate": n - 1, "quantity": 0, "discount": 0}
    reasons = {r.reason: r["count"] for r in Q.rejected_rows(raw).groupBy("reason").count().collect()}
    assert reasons == {"payment_status": 1, "duplicate": n - 1}
    retries = Q.payment_retries(raw).collect()
    assert [(r.transaction_id, r.attempts, r.successful, r.unsuccessful) for r in retries] == [("HOT", n + 1, n, 1)]

    lookup = C.product_price_lookup(products(spark, [(100, 10.0, "2025-01-01 00:00:00")]))
    cleaned = C.clean_transactions(raw, lookup)
    metrics = S.rfm_metrics(cleaned)
    hot = metrics.where(F.col("customer_id") == 1000001).first()
    assert hot.frequency == 1 and metrics.count() == 98
    ranks = S.customer_ranks(metrics, partitions=5).agg(F.min("frequency_rank"), F.max("frequency_rank")).first()
    assert tuple(ranks) == (1, 98)
