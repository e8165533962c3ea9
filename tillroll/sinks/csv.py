"""CSV export that reads back to the same values.

Spark writes large doubles with an exponent (``6.744625E8``), escapes quotes
with a backslash and trims outer white space by default. The export instead
writes numbers as plain decimals, doubles quotes and keeps white space, so the
files read back unchanged with a header, ``multiLine`` and ``escape='"'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.tables import write_table

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true"}


def plain_number(c: Column) -> Column:
    """Text of a double without exponent: the shortest decimal that reads back
    as the same double. Digits come from the double's own text, where an exponent
    only moves the point."""
    text = c.cast("string")
    sign = F.regexp_extract(text, "^-", 0)
    whole = F.regexp_extract(text, r"^-?(\d)\.", 1)
    fraction = F.regexp_extract(text, r"\.(\d+)E", 1)
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), whole, F.regexp_replace(fraction, "0+$", ""))
    digits = F.rpad(fraction, F.greatest(exponent, F.length(fraction)), "0")
    large = F.concat(
        sign, whole, F.substring(digits, F.lit(1), exponent),
        F.when(F.length(fraction) > exponent, F.concat(F.lit("."), F.substring(digits, exponent + 1, F.length(digits)))).otherwise(""),
    )
    return (
        F.when(~text.contains("E"), F.regexp_replace(text, r"\.0$", ""))
        .when(exponent < 0, small)
        .otherwise(large)
    )


def csv_ready(df: DataFrame) -> DataFrame:
    """Format floating columns as plain decimal text; other columns unchanged."""
    return df.select(
        *[
            plain_number(F.col(f"`{name}`")).alias(name) if t in ("double", "float") else F.col(f"`{name}`")
            for name, t in df.dtypes
        ]
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header (overwrite); returns rows written.

    ``single_file`` writes one part file; use it only for small reports."""
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    return write_table(out, path, "csv", **CSV_OPTIONS)
