"""Catalog lookups over raw ``DESCRIBE FORMATTED`` output.

``details`` has one row per output line: table_name, row_no (1-based within
the table), col_name, data_type, comment.  A table's data columns come
first, then a blank line and the ``#`` sections; the detailed section starts
after ``# Detailed Table Information``.  A data column may itself be named
``Location``; only rows of the detailed section count as properties.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.sources.tables import quote_ident

DETAILED = "# Detailed Table Information"


def _with_sections(details: DataFrame) -> DataFrame:
    # Windows are per table; a table's describe output is a few dozen lines.
    w = Window.partitionBy("table_name")
    return (details
            .withColumn("detail_from", F.min(F.when(F.col("col_name") == DETAILED, F.col("row_no"))).over(w))
            .withColumn("columns_end", F.min(F.when(F.col("col_name") == "", F.col("row_no"))).over(w)))


def _property(name: str):
    in_detail = (F.col("row_no") > F.col("detail_from")) & (F.col("col_name") == name)
    return F.min_by(F.when(in_detail, F.col("data_type")), F.when(in_detail, F.col("row_no")))


def table_properties(details: DataFrame) -> DataFrame:
    """One row per table: n_columns, location, table_type, provider, owner."""
    s = _with_sections(details)
    data_col = F.col("columns_end").isNull() | (F.col("row_no") < F.col("columns_end"))
    return s.groupBy("table_name").agg(
        F.count(F.when(data_col, 1)).cast("long").alias("n_columns"),
        _property("Location").alias("location"),
        _property("Type").alias("table_type"),
        _property("Provider").alias("provider"),
        _property("Owner").alias("owner"),
    )


def table_location(details: DataFrame) -> DataFrame:
    """Storage location of every table; null for views."""
    return table_properties(details).select("table_name", "location")


def table_catalog_summary(details: DataFrame) -> DataFrame:
    """Column count, table type, provider and owner of every table."""
    return table_properties(details).select("table_name", "n_columns", "table_type", "provider", "owner")


def list_tables(details: DataFrame, namespace: str = "hadoop_cat.db") -> DataFrame:
    """Tables of one catalog database, by their name within it."""
    prefix = namespace + "."
    names = details.select("table_name").distinct().where(F.col("table_name").startswith(prefix))
    return names.select(F.expr(f"substring(table_name, {len(prefix) + 1})").alias("tableName"))


def registration_plan(details: DataFrame, target_catalog: str = "spark_catalog") -> DataFrame:
    """What registering every located table in ``target_catalog`` does, without doing it.

    status: 'no_location' (views), 'exists' (the target is already a known
    table), else 'registered'.
    """
    props = table_properties(details)
    parts = F.split(F.col("table_name"), r"\.", 3)
    target = F.concat_ws(".", F.lit(target_catalog), F.get(parts, 1), F.get(parts, 2))
    planned = props.select("table_name", target.alias("target"), "location", "provider")
    known = details.select(F.col("table_name").alias("target")).distinct().withColumn("known", F.lit(True))
    status = (F.when(F.col("location").isNull(), F.lit("no_location"))
              .when(F.col("known"), F.lit("exists"))
              .otherwise(F.lit("registered")))
    return (planned.join(known, "target", "left")
            .select("table_name", "target", "location", status.alias("status"), "provider"))


def apply_registrations(spark: SparkSession, plan: DataFrame, using: str | None = None, parallel: int = 16) -> list[tuple[str, str]]:
    """Create every 'registered' target over its location; never replace a table.

    Returns (target, outcome) pairs; outcome is 'created', 'exists' or the
    error text.  DDL runs on the driver, one statement per table (catalog
    metadata, not data), ``parallel`` at a time, as each mostly waits for its storage.
    """
    rows = plan.where(F.col("status") == "registered").collect()

    def create(row: Row) -> tuple[str, str]:
        provider = using or row["provider"] or "parquet"
        loc = row["location"].replace("'", "\\'")
        try:
            if (failed := databases[row["target"].rsplit(".", 1)[0]]):
                raise failed
            spark.sql(f"CREATE TABLE {quote_ident(row['target'])} USING {provider} LOCATION '{loc}'")
            return row["target"], "created"
        except Exception as exc:  # report and go on with the other tables
            # The Java exception carries the reason; its Python wrapper only names the call that failed.
            text = str(getattr(exc, "java_exception", None) or exc)
            return row["target"], "exists" if "ALREADY_EXISTS" in text else text.splitlines()[0]

    def database(name: str) -> Exception | None:
        try:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}")
        except Exception as exc:  # reported for each of its tables
            return exc

    databases = {name: database(name) for name in {row["target"].rsplit(".", 1)[0] for row in rows}}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(create, rows))


def live_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace as the catalog lists them now (``SHOW TABLES``)."""
    return spark.sql(f"SHOW TABLES IN {quote_ident(namespace)}").select("tableName")


def live_location(spark: SparkSession, table: str) -> DataFrame:
    """Location of one table from its ``DESCRIBE FORMATTED`` output, as rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(table)}")
    details = described.select(F.lit(table).alias("table_name"),
                               F.monotonically_increasing_id().alias("row_no"), "col_name", "data_type",
                               "comment").coalesce(1)
    return table_location(details)
