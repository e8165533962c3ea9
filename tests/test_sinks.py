import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.sinks import publish, write_csv
from tillroll.sinks.csv import READ_OPTIONS


def test_csv_round_trip_keeps_values(spark, fresh_dir):
    # Made-up names with a quote, a comma, a line break and outer spaces.
    rows = [
        ("Ana \"Q\", Test", 674462500.0, 1, dt.datetime(2026, 2, 19, 13, 30), True),
        ("line\nbreak", 0.1, None, None, False),
        (" padded ", 12738.15, 3, dt.datetime(2025, 1, 1), None),
        ("", None, 0, None, True),
    ]
    schema = "name string, revenue double, qty bigint, at timestamp_ntz, flag boolean"
    df = spark.createDataFrame(rows, schema)
    path = f"{fresh_dir}/out"
    assert write_csv(df, path) == 4
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert "E8" not in text and "674462500" in text
    # An independent reader: a quoted empty field is the empty string, an
    # unquoted one is null.
    back = duckdb.sql(
        f"SELECT * FROM read_csv('{path}/*.csv', header = true, quote = '\"', escape = '\"', allow_quoted_nulls = false, "
        "columns = {'name': 'VARCHAR', 'revenue': 'DOUBLE', 'qty': 'BIGINT', 'at': 'TIMESTAMP', 'flag': 'BOOLEAN'})"
    ).fetchall()
    assert sorted(back, key=str) == sorted((tuple(r) for r in df.collect()), key=str)
    spark_back = spark.read.options(**READ_OPTIONS).schema(schema).csv(path).where("name <> ''")
    assert sorted(spark_back.collect(), key=str) == sorted(df.where("name <> ''").collect(), key=str)


def test_csv_overwrites(spark, fresh_dir):
    path = f"{fresh_dir}/out"
    write_csv(spark.range(5).select(F.col("id").cast("double").alias("x")), path)
    write_csv(spark.range(2).select(F.col("id").cast("double").alias("x")), path)
    assert spark.read.options(**READ_OPTIONS).csv(path).count() == 2


def test_publish_returns_manifest(spark, fresh_dir):
    tables = {"a": spark.range(3), "b": spark.range(5)}
    manifest = {r.table: (r.path, r.rows) for r in publish(tables, fresh_dir).collect()}
    assert manifest == {"a": (f"{fresh_dir}/processed/a", 3), "b": (f"{fresh_dir}/processed/b", 5)}
    assert spark.read.parquet(f"{fresh_dir}/processed/b").count() == 5


def test_publish_refuses_personal_data(spark, fresh_dir):
    with pytest.raises(ValueError):
        publish({"leak": spark.range(1).withColumn("email", F.lit("x"))}, fresh_dir)


def test_publish_error_propagates(spark, fresh_dir):
    blocker = f"{fresh_dir}/file"
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        publish({"a": spark.range(1)}, blocker)


def test_cluster_jobs_refuse_machine_local_fallbacks(spark):
    from tillroll import locations

    class ClusterContext:
        master = "spark://cluster:7077"

    class ClusterSession:
        sparkContext = ClusterContext()

    assert locations._machine_local(ClusterSession(), "/tmp/out")
    assert locations._machine_local(ClusterSession(), "file:/tmp/out")
    assert not locations._machine_local(ClusterSession(), "s3a://bucket/out")
    assert not locations._machine_local(spark, "/tmp/out")


def test_cleaned_csv_export_reads_back_exactly(spark, data_root, fresh_dir):
    from tillroll.plans import jobs

    tables = f"{data_root}/odd"
    manifest = jobs.export_cleaned_csv(spark, tables, output_dir=f"{fresh_dir}/cleaned").first()
    cleaned = jobs.cleaned_rows(spark, tables)
    duck_types = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "int": "INTEGER",
                  "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}
    columns = ", ".join(f"'{n}': '{duck_types[t]}'" for n, t in cleaned.dtypes)
    back = duckdb.sql(
        f"SELECT * FROM read_csv('{manifest.path.removeprefix('file:')}/*.csv', header = true, quote = '\"', "
        f"escape = '\"', allow_quoted_nulls = false, columns = {{{columns}}})"
    ).fetchall()
    expected = [tuple(r) for r in cleaned.collect()]
    assert manifest.rows == len(expected) == len(back)
    assert manifest.header == ",".join(cleaned.columns)
    assert sorted(back, key=repr) == sorted(expected, key=repr)


def test_report_exports_use_published_headers_and_values(spark, data_root, fresh_dir):
    from tillroll.plans import jobs

    tables = f"{data_root}/sf0.001"
    manifest = {r.report: (r.header, r.rows) for r in jobs.export_reports(spark, tables, output_dir=fresh_dir).collect()}
    assert manifest["kpi_revenue_by_category"][0] == "Category,Total Revenue"
    assert manifest["kpi_mom_growth"][0] == "year,month,month_name,revenue,prev_revenue,MoM_Growth_%"
    back = duckdb.sql(
        f"SELECT * FROM read_csv('{fresh_dir}/kpi_revenue_by_category/*.csv', header = true, "
        "columns = {'Category': 'VARCHAR', 'Total Revenue': 'DOUBLE'})"
    ).fetchall()
    expected = [tuple(r) for r in jobs.revenue_by_category(spark, tables).collect()]
    assert back == expected and manifest["kpi_revenue_by_category"][1] == len(expected)
    growth = duckdb.sql(f"SELECT count(*) FROM read_csv('{fresh_dir}/kpi_mom_growth/*.csv', header = true)").fetchall()[0][0]
    assert growth == manifest["kpi_mom_growth"][1] == jobs.mom_growth(spark, tables).count()


def test_publish_tables_job_manifest(spark, data_root, fresh_dir):
    from tillroll.plans import jobs

    tables = f"{data_root}/sf0.001"
    manifest = {r.table: (r.path, r.rows) for r in jobs.publish_tables(spark, tables, base_uri=fresh_dir).collect()}
    assert set(manifest) == {"cleaned_retail_data", "rfm_segments", "kpi_revenue_by_category", "kpi_top_products"}
    expected = {
        "cleaned_retail_data": jobs.cleaned_rows(spark, tables).count(),
        "rfm_segments": jobs.rfm_metrics(spark, tables).count(),
        "kpi_revenue_by_category": jobs.revenue_by_category(spark, tables).count(),
        "kpi_top_products": jobs.product_performance(spark, tables).count(),
    }
    for name, (path, rows) in manifest.items():
        assert path == f"{fresh_dir}/processed/{name}" and rows == expected[name]
        published = spark.read.parquet(path)
        assert published.count() == rows and not {"email", "phone"} & set(published.columns)
