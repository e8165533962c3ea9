import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    date_shape,
    day_name,
    digest_prefix,
    is_weekend,
    month_abbreviation,
    parse_mixed_date,
    round_half_even,
    strip_whitespace,
    title_case,
)


def one_column(spark, values, spark_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {spark_type}")


def apply(spark, fn, values, spark_type="string"):
    df = one_column(spark, values, spark_type)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_splits_on_every_non_letter(spark):
    got = apply(spark, title_case, ["TV", "t-shirt", "o'neil", "4k tv", "ÉCLAIR café", "", None, "ΣΑΣ"])
    assert got == ["Tv", "T-Shirt", "O'Neil", "4K Tv", "Éclair Café", "", None, "Σας"]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    values = ["\tsofa\n", " a b　", "\x1cz\x1f", " ", None, "inner  space"]
    assert apply(spark, strip_whitespace, values) == ["sofa", "a b", "z", "", None, "inner  space"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("45997", dt.datetime(2025, 12, 6)),
        ("45997.9", dt.datetime(2025, 12, 6)),
        ("-1", dt.datetime(1899, 12, 29)),
        ("02-19-2026", dt.datetime(2026, 2, 19)),
        ("2-9-2026", dt.datetime(2026, 2, 9)),
        ("2026-02-19T13:30:00", dt.datetime(2026, 2, 19, 13, 30)),
        ("2026-02-19 13:30:05", dt.datetime(2026, 2, 19, 13, 30, 5)),
        ("02-30-2026", None),
        ("19-02-2026", None),
        ("02-19-26", None),
        ("2026-02-19", None),
        ("2026-02-30T00:00:00", None),
        ("20260219", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_mixed_dates(spark, text, expected):
    assert apply(spark, parse_mixed_date, [text]) == [expected]


def test_date_shapes(spark):
    values = ["45997", "2026-02-19T13:30:00", "2026-02-30T00:00:00", "2-9-2026", "02-30-2026", "x", None]
    assert apply(spark, date_shape, values) == [
        "serial", "datetime", "unparseable", "month_day_year", "unparseable", "unparseable", "missing",
    ]


def test_round_half_even_on_doubles(spark):
    got = apply(spark, lambda c: round_half_even(c, 2), [0.125, 1.015, 0.575, 8.345, None], "double")
    assert got == [0.12, 1.01, 0.57, 8.35, None]


def test_digest_prefix(spark):
    assert apply(spark, digest_prefix, ["abc", "nan", None]) == [
        "ba7816bf8f01cfea4141", "9b2d5b4678781e53038e", None,
    ]


def test_calendar_names_and_weekend(spark):
    values = [dt.datetime(2026, 2, 21, 23, 0), dt.datetime(2026, 2, 23), None]
    df = one_column(spark, values, "timestamp_ntz")
    got = df.select(month_abbreviation(F.col("v")), day_name(F.col("v")), is_weekend(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("Feb", "Saturday", True), ("Feb", "Monday", False), (None, None, False)]


def test_fused_title_case_agrees_with_letter_runs(spark):
    from tillroll.functions.text import _title_case_by_runs

    chars = [chr(i) for i in range(1, 256)] + ["Ω", "ǆ", "Ⅻ", "ⓐ"]
    values = chars + ["a" + c + "b" for c in chars] + ["1" + c + "xY" for c in chars] + ["ß-ßx", "ÿes ÿES"]
    df = one_column(spark, values)
    both = df.select(title_case(F.col("v")).alias("a"), _title_case_by_runs(F.col("v")).alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
