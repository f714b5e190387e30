"""A stored table of the current version of every path, brought up to date from new landings alone.

Each update adds the versions that became current with it; older ones stay in the
table's files until it is compacted, and are passed over when it is read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.sources.lake import with_lake_path

#: Stored files are split by path into so many folders; an update reads those of its paths only.
BUCKETS = 64
VERSION = ("modified_at", "landing_id", "size_bytes")
SCHEMA = "path string, modified_at timestamp, landing_id long, size_bytes long, bucket int"


def _latest(rows: DataFrame) -> DataFrame:
    """The version of each path that is current among ``rows``: the latest, then the one with the larger id."""
    return rows.groupBy("bucket", "path").agg(F.max(F.struct(*VERSION)).alias("version"))


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(f"{SCHEMA}, part string").parquet(folder)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], SCHEMA)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """``path, landing_id, modified_at, size_bytes`` of every current version stored in ``folder``."""
    return _latest(_stored(spark, folder)).select("path", "version.landing_id", "version.modified_at", "version.size_bytes")


def update_current_table(landings: DataFrame, folder: str) -> DataFrame:
    """Brings the table in ``folder`` up to date with ``landings`` and returns what changed, one row per path.

    ``change`` is 'added' for a new path, else 'replaced', with the version stored before.  A landing older than the
    stored version changes nothing, nor does one that is stored already, so an update can be repeated.
    """
    spark = landings.sparkSession
    new = _latest(with_lake_path(landings).select("path", *VERSION).withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int")))
    old = _latest(_stored(spark, folder)).withColumnRenamed("version", "old")
    changed = new.join(old, ["bucket", "path"], "left").where(F.col("old").isNull() | (F.col("version") > F.col("old")))
    part = f"{folder}/part={uuid.uuid4().hex}"
    changed.select("path", "version.*", F.col("old.landing_id").alias("old_landing_id"), "bucket").write.partitionBy("bucket").parquet(part)
    stored = spark.read.schema(f"{SCHEMA}, old_landing_id long").parquet(part)
    return stored.select("path", F.when(F.col("old_landing_id").isNull(), "added").otherwise("replaced").alias("change"), "old_landing_id", "landing_id", "modified_at", "size_bytes")


def compact(spark: SparkSession, folder: str, to: str) -> None:
    """Writes the current versions alone to the new folder ``to``, which then takes the table's place."""
    _latest(_stored(spark, folder)).select("path", "version.*", "bucket").write.partitionBy("bucket").parquet(f"{to}/part={uuid.uuid4().hex}")
