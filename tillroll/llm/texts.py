"""Runs a Python function over every document inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_texts(
    docs: DataFrame, start: Callable[[], Callable[[object, str], Iterator[tuple]]], ddl: str,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``start()`` runs once per task and returns a function that turns one
    document's id and whole text (null: empty) into any number of rows of
    ``ddl``. Only the two named columns reach Python, one Arrow batch at a
    time, so other columns may have any name or type."""
    schema = arrow_schema(ddl)

    def run(batches):
        per_text = start()
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.extend(per_text(key, text.as_py() or ""))
                if len(rows) >= 20_000:
                    yield record_batch(rows, schema)
                    rows = []
            yield record_batch(rows, schema)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, ddl)
