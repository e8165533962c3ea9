"""Command line for the named jobs.

    spark-submit --py-files tillroll.zip -m tillroll batch --tables /data/retail --output s3a://lake/retail
    python -m tillroll run revenue_by_category --tables /data/retail --show 20
    python -m tillroll list

``batch`` runs the whole batch (clean once, write the cleaned table and the
reports) and prints the run summary; ``run`` shows the rows of one job, or
writes them as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_functions() -> dict:
    """Every named job of (spark, tables_dir), batch and streaming."""
    from tillroll.plans import jobs
    from tillroll.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            takes_tables = list(signature.parameters)[:2] == ["spark", "tables_dir"]
            returns_frame = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == module.__name__ and takes_tables and returns_frame and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail cleaning and analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    batch = sub.add_parser("batch", help="clean once, write the cleaned table and the reports")
    batch.add_argument("--tables", required=True, help="folder with the raw tables")
    batch.add_argument("--output", help="where to write (default: spark.tillroll.outputDir)")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder with the raw tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--write", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)

    functions = job_functions()
    if args.command == "list":
        for name in sorted(functions):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"tillroll {args.command}").getOrCreate()
    if args.command == "batch":
        from tillroll.plans.jobs import retail_batch_run

        retail_batch_run(spark, args.tables, output_dir=args.output).show(truncate=False)
        return 0
    if args.name not in functions:
        print(f"unknown job {args.name!r}; see 'tillroll list'", file=sys.stderr)
        return 2
    result = functions[args.name](spark, args.tables)
    if args.write:
        from tillroll.sinks import write_table

        print(f"{write_table(result, args.write)} rows written to {args.write}")
    else:
        result.show(args.show, truncate=False)
    return 0
