"""Column functions: each takes and returns a ``Column`` and stays inside Spark's
native expression engine, so they fuse into whole-stage code generation."""

from tillroll.functions.dates import (
    date_shape,
    day_name,
    is_weekend,
    month_abbreviation,
    parse_mixed_date,
)
from tillroll.functions.hashing import digest_prefix
from tillroll.functions.numeric import (
    money_sum,
    nan_to_null,
    percent_share,
    round_half_even,
)
from tillroll.functions.text import WHITESPACE, strip_whitespace, title_case

__all__ = [
    "WHITESPACE",
    "date_shape",
    "day_name",
    "digest_prefix",
    "is_weekend",
    "money_sum",
    "month_abbreviation",
    "nan_to_null",
    "parse_mixed_date",
    "percent_share",
    "round_half_even",
    "strip_whitespace",
    "title_case",
]
