"""Digest expressions for pseudonymising personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest_prefix(c: Column, length: int = 20) -> Column:
    """First ``length`` lowercase hex characters of SHA-256 over the UTF-8 text.

    Unsalted, so equal inputs give equal digests in every row and run; null
    stays null. This is pseudonymisation, not anonymisation: short inputs such
    as phone numbers can be recovered by brute force.
    """
    return F.substring(F.sha2(c.cast("string"), 256), 1, length)
