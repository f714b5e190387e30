"""Write a table as CSV, JSON lines and XML, read each back with a declared schema.

The writer and reader options are chosen so nothing is lost: RFC 4180
quoting with doubled quotes and quoted line breaks, microsecond timestamps,
and XML text kept with its surrounding blanks. No text stands for null: in CSV
a null is an empty cell and an empty string is a quoted one, in XML a null has
no element. A CSV table needs two columns or more, as readers skip blank lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROW_TAG = "row"
ROOT_TAG = "rows"

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "timestampFormat": TIMESTAMP_FORMAT, "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
XML_WRITE_OPTIONS = {"rowTag": ROW_TAG, "rootTag": ROOT_TAG, "timestampFormat": TIMESTAMP_FORMAT}
XML_READ_OPTIONS = {"rowTag": ROW_TAG, "timestampFormat": TIMESTAMP_FORMAT,
                    "ignoreSurroundingSpaces": "false"}


def write_as(df: DataFrame, fmt: str, folder: str) -> None:
    if fmt == "csv":
        df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)
    elif fmt == "json":
        df.write.options(**JSON_OPTIONS).mode("errorifexists").json(folder)
    elif fmt == "xml":
        df.write.format("xml").options(**XML_WRITE_OPTIONS).mode("errorifexists").save(folder)
    else:
        raise ValueError(fmt)


def read_as(spark: SparkSession, fmt: str, folder: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        # The reader takes an empty string for null, so quoted empty cells are read as a mark that no file holds.
        mark = uuid.uuid4().hex
        rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=mark).csv(folder)
        texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
        cells = {name: F.col(f"`{name}`") for name in schema.names}
        return rows.select(*(F.when(cell == mark, "").otherwise(cell).alias(name) if name in texts else cell for name, cell in cells.items()))
    if fmt == "json":
        return spark.read.schema(schema).options(**JSON_OPTIONS).json(folder)
    if fmt == "xml":
        return spark.read.format("xml").schema(schema).options(**XML_READ_OPTIONS).load(folder)
    raise ValueError(fmt)


def roundtrip(spark: SparkSession, df: DataFrame, schema: T.StructType, folder: str,
              formats: tuple[str, ...] = ("csv", "json", "xml")) -> DataFrame:
    """One row per format: rows in the source, rows read back, rows matching a source row (multiset)."""
    source = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields])
    n_source = source.count()
    rows = []
    for fmt in formats:
        path = f"{folder.rstrip('/')}/{fmt}"
        write_as(source, fmt, path)
        back = read_as(spark, fmt, path, schema)
        rows.append((fmt, n_source, back.count(), back.intersectAll(source).count()))
    return spark.createDataFrame(rows, "format string, n_source bigint, n_back bigint, n_equal bigint")
