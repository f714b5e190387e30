"""Catalog tables the intake writes and the browser reads.

A ``TableSpace`` is the namespace the per-format and per-file tables live in,
for example ``hadoop_cat.db_name``.  When the namespace's catalog is
configured in the session (``spark.sql.catalog.<name>``) tables are written
through the v2 ``writeTo`` API; otherwise they live in a database of the
session catalog as Parquet tables.  The physical database may differ from
the logical name (for isolated runs); reports always show logical names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENT_PART = re.compile(r"^[^`]+$")
_PLAIN_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")


def quote_ident(name: str) -> str:
    """Back-quoted identifier path: every part quoted, so dots and blanks are safe."""
    parts = name.split(".")
    for p in parts:
        if not _IDENT_PART.match(p):
            raise ValueError(f"bad identifier part in {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def catalog_configured(spark: SparkSession, catalog: str) -> bool:
    if catalog == "spark_catalog":
        return True
    return spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


class TableSpace:
    """Where a family of tables lives: logical name, physical namespace, storage folder."""

    def __init__(self, spark: SparkSession, name: str, physical: str | None = None,
                 location: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.name = name
        self.location = location
        self.format = fmt
        if physical is None:
            first = name.split(".")[0]
            if len(name.split(".")) > 1 and not catalog_configured(spark, first):
                # An unconfigured catalog: keep the database part in the session catalog.
                physical = name.split(".", 1)[1]
            else:
                physical = name
        self.physical = physical
        self.v2 = len(physical.split(".")) > 1 and physical.split(".")[0] != "spark_catalog"
        self._ensured = False

    def display(self, table: str) -> str:
        return f"{self.name}.{table}"

    def stored_name(self, table: str) -> str:
        """Name of the table in its catalog.

        The session catalog folds case and takes ASCII names only; other names
        are stored as ``x_`` and the hex of their UTF-8 bytes, which keeps
        names that differ in case or script apart.
        """
        if self.v2 or _PLAIN_NAME.match(table):
            return table
        return "x_" + table.encode("utf-8").hex()

    def ident(self, table: str) -> str:
        return quote_ident(f"{self.physical}.{self.stored_name(table)}")

    def ensure(self) -> None:
        if self._ensured:
            return
        self._ensured = True
        if self.v2:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(self.physical)}")
            return
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(self.physical)}{loc}")

    def folder(self) -> str:
        """Storage folder of the namespace (session catalog)."""
        if self.location:
            return self.location
        return self.spark.catalog.getDatabase(self.physical).locationUri

    def stored_tables(self) -> set[str]:
        """Stored names of the namespace's tables, from one catalog listing."""
        self.ensure()
        return {t["tableName"] for t in self.spark.sql(f"SHOW TABLES IN {quote_ident(self.physical)}").collect()}

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(table))

    def read(self, table: str) -> DataFrame:
        """Current contents; the listing is refreshed, as other sessions (streams) may have appended."""
        ident = self.ident(table)
        self.spark.catalog.refreshTable(ident)
        return self.spark.table(ident)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name; create the table on first use.

        Columns that the table lacks are added to it; those that the rows lack become null.
        """
        self.ensure()
        ident = self.ident(table)
        if not self.exists(table):
            if self.v2:
                df.writeTo(ident).using(self.format).create()
            else:
                df.write.format(self.format).mode("append").saveAsTable(ident)
            return
        stored = {f.name.lower() for f in self.read(table).schema}
        new = [f for f in df.schema if f.name.lower() not in stored]
        if new:
            columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {ident} ADD COLUMNS ({columns})")
        given = {c.lower(): c for c in df.columns}
        rows = df.select(*[(F.col(_quoted(given[f.name.lower()])) if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name)
                           for f in self.read(table).schema])
        if self.v2:
            rows.writeTo(ident).append()
        else:
            rows.write.mode("append").insertInto(ident)
