"""Writers for cleaned and report tables: CSV exports with plain decimal
numbers, Parquet tables, publishing with a manifest, and the raw-zone archive."""

from tillroll.sinks.csv import csv_ready, plain_number, write_csv
from tillroll.sinks.tables import archive_files, publish, write_table

__all__ = ["archive_files", "csv_ready", "plain_number", "publish", "write_csv", "write_table"]
