"""Spark's own file readers with the intake's declared schemas, for files in folders.

These read real files (local, HDFS, object stores) exactly as the intake's
column parsers read the same bytes from a listing; every row carries the
file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.functions import formats as FM


def read_format(spark: SparkSession, fmt: str, paths: list[str] | str) -> DataFrame:
    """Rows of CSV, JSON-lines or XML files with the declared schema, plus ``source_file``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "csv":
        df = spark.read.schema(FM.CSV_SCHEMA).option("header", True).csv(paths)
    elif fmt == "json":
        df = spark.read.schema(FM.JSON_SCHEMA).json(paths)
    elif fmt == "xml":
        df = spark.read.format("xml").option("rowTag", FM.XML_ROW_TAG).schema(FM.XML_SCHEMA).load(*paths)
    else:
        raise ValueError(f"no file reader for {fmt!r}")
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_documents(spark: SparkSession, paths: list[str] | str, pages: int = FM.HEAD_PAGES) -> DataFrame:
    """(PDF_NAME, PDF_TEXT) of paged documents in folders: the first ``pages`` pages joined."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").load(*paths)
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select(F.regexp_extract("path", r"[^/]*$", 0).alias("PDF_NAME"),
                        FM.document_head(text, pages).alias("PDF_TEXT"))
