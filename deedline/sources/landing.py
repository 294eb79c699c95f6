"""Landing tables: one Parquet table per feed, every field a string as received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_FILINGS = "project_filings"
COMPLAINT_FILINGS = "complaint_filings"
DEED_REGISTRATIONS = "deed_registrations"
LISTING_PAGES = "listing_pages"
FEED_FILES = "feed_files"

# Order in which landed lines arrived: file arrival, then file name, then line.
SOURCE_ORDER = ("landed_at", "source_file", "line_no")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
