import glob
import os
import shutil

from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.plans.jobs import CLEANED_COLUMNS
from tillroll.sources import read_feeds, read_products
from tillroll.streaming import start_clean_stream


def test_stream_restarts_without_loss_or_repeats(spark, data_root, fresh_dir):
    tables = f"{data_root}/sf0.001"
    feeds = read_feeds(spark, tables)
    landing = f"{fresh_dir}/landing"
    # Split each feed into three arrival files; the last file repeats rows of
    # the first, which deduplication must drop across batches.
    for name, df in feeds.items():
        parts = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(3)))
        for i in range(3):
            part = parts.where(F.col("_part") == i).drop("_part")
            if i == 2:
                part = part.unionByName(parts.where(F.col("_part") == 0).drop("_part").limit(50))
            part.coalesce(1).write.parquet(f"{fresh_dir}/stage/{name}/{i}")
    lookup = C.product_price_lookup(read_products(spark, tables))
    sink, checkpoint = f"{fresh_dir}/sink", f"{fresh_dir}/checkpoint"
    sources = {name: (landing, f"{name}-*.parquet", df.schema) for name, df in feeds.items()}

    def arrive(i):
        os.makedirs(landing, exist_ok=True)
        for name in feeds:
            for j, f in enumerate(sorted(glob.glob(f"{fresh_dir}/stage/{name}/{i}/*.parquet"))):
                shutil.copy(f, f"{landing}/{name}-{i}-{j}.parquet")

    arrive(0)
    start_clean_stream(spark, sources, lookup, True, list(CLEANED_COLUMNS), sink, checkpoint).awaitTermination()
    first = spark.read.parquet(sink).count()
    arrive(1)
    arrive(2)
    start_clean_stream(spark, sources, lookup, True, list(CLEANED_COLUMNS), sink, checkpoint).awaitTermination()
    start_clean_stream(spark, sources, lookup, True, list(CLEANED_COLUMNS), sink, checkpoint).awaitTermination()

    combined = C.combine_sources(feeds)
    expected = C.clean_transactions(combined, lookup).select(*CLEANED_COLUMNS)
    got = spark.read.parquet(sink).select(*CLEANED_COLUMNS)
    assert 0 < first < got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
