"""Exports of table rows as files: a CSV sample with a header, or JSON lines.

The sample is the first ``limit`` rows in key order (``limit=None`` exports
the whole table).  Files are written by the executors in parallel; a sample
is written as one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.plans.roundtrip import CSV_OPTIONS, JSON_OPTIONS
from lakedesk.sources.split_files import csv_file_records

SAMPLE_ROWS = 10


def _rows(df: DataFrame, order_by: list[str | Column] | None, limit: int | None) -> DataFrame:
    if order_by:
        df = df.orderBy(*[F.col(k) if isinstance(k, str) else k for k in order_by])
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must be >= 0")
        df = df.limit(limit).coalesce(1)
    return df


def export_csv(df: DataFrame, folder: str, order_by: list[str | Column] | None = None,
               limit: int | None = SAMPLE_ROWS) -> None:
    """Write rows as CSV with a header (RFC 4180 quoting, nulls as empty cells, blanks kept)."""
    _rows(df, order_by, limit).write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)


def export_json(df: DataFrame, folder: str, order_by: list[str | Column] | None = None,
                limit: int | None = SAMPLE_ROWS) -> None:
    """Write rows as JSON lines, nulls kept as JSON null."""
    _rows(df, order_by, limit).write.options(**JSON_OPTIONS).mode("errorifexists").json(folder)


def download_csv(df: DataFrame, folder: str) -> str:
    """Write a whole table as one ordinary CSV file in ``folder``: a header, quoted cells, nulls empty.

    One file has one writer; it streams the rows and holds none of them.
    """
    (df.coalesce(1).write.mode("errorifexists")
     .options(header=True, quoteAll=True, quote='"', escape='"', nullValue="", emptyValue="", lineSep="\n",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder))
    return folder


def read_download(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a downloaded CSV file, header included, as ``cells``; many tasks read the one file."""
    return csv_file_records(spark, folder).select("cells")
