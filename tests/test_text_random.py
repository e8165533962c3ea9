"""Text functions against plain Python statements of the same rules, on
random strings over letters of several scripts, digits, punctuation and white
space."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import strip_whitespace, title_case

ALPHABET = st.sampled_from(list("aZéÉçßΩωЖжنع中4 -'\t\n 　\x1c.") + ["Ǆ", "ǆ"])


def python_title(s: str) -> str:
    runs = regex.findall(r"\p{L}+|\P{L}+", s)

    def cased(w: str) -> str:
        first = w[0].upper()  # two letters for the sharp s, of which one stays upper case
        return first[0] + first[1:].lower() + w[1:].lower()

    return "".join(cased(w) if regex.match(r"\p{L}", w) else w for w in runs)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=200, max_size=200))
def test_text_functions_against_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df = df.withColumn("t", title_case(F.col("v")))
    got = df.select("v", "t", title_case(F.col("t")).alias("again"), strip_whitespace(F.col("v")).alias("s")).collect()
    for row in got:
        assert row.s == row.v.strip(), repr(row.v)
        assert row.t == python_title(row.v), repr(row.v)
        assert row.again == row.t, repr(row.v)


DATE_ALPHABET = st.sampled_from(list("0123456789--.. x"))


def python_date(s: str):
    """The serial and month-day-year rules stated in plain Python."""
    import datetime as dt

    if regex.fullmatch(r"-?[0-9]{1,5}(\.[0-9]+)?", s):
        return dt.datetime(1899, 12, 30) + dt.timedelta(days=int(float(s)))
    m = regex.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", s)
    if m:
        try:
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(DATE_ALPHABET, min_size=1, max_size=11), min_size=200, max_size=200))
def test_mixed_dates_against_python(spark, values):
    from tillroll.functions import parse_mixed_date

    # ISO-looking date-times follow Spark's timestamp parser and are checked elsewhere.
    values = [v for v in values if not regex.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]", v)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", parse_mixed_date(F.col("v")).alias("d")).collect():
        assert row.d == python_date(row.v), repr(row.v)
