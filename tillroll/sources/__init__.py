"""Readers for the raw inputs: transaction feeds, the product sheet and
landing folders of spreadsheet workbooks."""

from tillroll.sources.tables import (
    FEED_COLUMNS,
    FEED_NAMES,
    conform_feed,
    read_feeds,
    read_products,
    read_table,
    read_workbook_files,
)

__all__ = [
    "FEED_COLUMNS",
    "FEED_NAMES",
    "conform_feed",
    "read_feeds",
    "read_products",
    "read_table",
    "read_workbook_files",
]
