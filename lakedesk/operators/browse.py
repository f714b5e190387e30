"""Inventories and reconciliations over the lake of landed files.

Every function takes the lake in landing-log shape (see
``lakedesk.sources.lake``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedesk.functions.paths import (FORMATS, LANDING_FOLDER, archive_folder_of, clean_table_name,
                                      file_name, parent_folder, queue_of)
from lakedesk.functions.text import decode_utf8, replaced_sequences
from lakedesk.sources.lake import current_files, distinct_landings, in_folder, landing_metadata, with_lake_path

SNIPPET_CHARS = 1000


def _formats_frame(spark, column: str, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def landing_snapshot(lake: DataFrame, landing: str = LANDING_FOLDER) -> DataFrame:
    """Current version of each path in the landing folder, with its version count."""
    versions = distinct_landings(lake, ["path", "landing_id", "modified_at", "size_bytes"]) \
        .where(in_folder(landing))
    return (versions.groupBy("path")
            .agg(F.max(F.struct("modified_at", "landing_id", "size_bytes")).alias("v"),
                 F.count("*").alias("n_versions"))
            .select("path", "v.landing_id", "v.modified_at", "v.size_bytes", "n_versions"))


def relanded_files(lake: DataFrame) -> DataFrame:
    """Paths written more than once, with first and last time and distinct sizes."""
    versions = distinct_landings(lake, ["path", "landing_id", "modified_at", "size_bytes"])
    return (versions.groupBy("path")
            .agg(F.count("*").alias("n_landings"),
                 F.min("modified_at").alias("first_at"),
                 F.max("modified_at").alias("last_at"),
                 F.countDistinct("size_bytes").alias("n_sizes"))
            .where(F.col("n_landings") > 1))


def route_by_ext(lake: DataFrame) -> DataFrame:
    """Queue of each landing file by extension; null queue means skipped."""
    return landing_metadata(lake).select("path", F.col("format").alias("ext"), queue_of("format").alias("queue"))


def routing_reconciliation(lake: DataFrame) -> DataFrame:
    """Files, bytes and unreadable files per route, the skipped route included."""
    files = landing_metadata(lake)
    route = F.when(F.col("format").isin(FORMATS), F.col("format")).otherwise(F.lit("skipped"))
    per_route = (files.groupBy(route.alias("route"))
                 .agg(F.count("*").alias("n_files"),
                      F.sum("size_bytes").alias("n_bytes"),
                      F.count(F.when(F.col("unreadable"), 1)).alias("n_unread")))
    routes = _formats_frame(lake.sparkSession, "route", FORMATS + ["skipped"])
    return (routes.join(per_route, "route", "left")
            .select("route",
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
                    F.coalesce("n_unread", F.lit(0)).cast("long").alias("n_unread")))


def landing_backlog(lake: DataFrame) -> DataFrame:
    """Work waiting in the landing folder per route: files, bytes, oldest and newest version time.

    Routes are the four formats and 'skipped'; routes with no files show 0
    and null times.
    """
    files = landing_metadata(lake)
    route = F.when(F.col("format").isin(FORMATS), F.col("format")).otherwise(F.lit("skipped"))
    per_route = (files.groupBy(route.alias("route"))
                 .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"),
                      F.min("modified_at").alias("oldest_at"), F.max("modified_at").alias("newest_at")))
    routes = _formats_frame(lake.sparkSession, "route", FORMATS + ["skipped"])
    return (routes.join(per_route, "route", "left")
            .select("route",
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
                    "oldest_at", "newest_at"))


def suffix_filter(lake: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Landing files whose name ends with ``suffix`` exactly (case-sensitive)."""
    files = landing_metadata(lake)
    return files.where(F.col("name").endswith(suffix)).select("path", "name")


def table_names(lake: DataFrame) -> DataFrame:
    """Safe table name for each landed CSV file (null when nothing is left)."""
    files = landing_metadata(lake).where(F.col("format") == "csv")
    return files.select("path", clean_table_name("name").alias("table_name"))


def files_by_type(lake: DataFrame) -> DataFrame:
    """Distinct paths directly in each format's archive folder, one sorted array per format."""
    paths = with_lake_path(lake).select("path").distinct()
    fmt, sub = archive_folder_of(F.col("path"))
    raw = paths.select(fmt.alias("folder"), sub.alias("sub"), "path").where(F.col("sub") == "raw")
    grouped = raw.groupBy("folder").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    folders = _formats_frame(lake.sparkSession, "folder", FORMATS)
    return (folders.join(grouped, "folder", "left")
            .select("folder", F.coalesce("paths", F.array().cast("array<string>")).alias("paths")))


def archive_listing(lake: DataFrame) -> DataFrame:
    """(folder, file name) of every distinct path directly in an archive folder."""
    paths = with_lake_path(lake).select("path").distinct()
    fmt, sub = archive_folder_of(F.col("path"))
    return (paths.where(sub == "raw")
            .select(fmt.alias("folder"), file_name("path").alias("filename")))


def file_inventory(lake: DataFrame, snippet_chars: int = SNIPPET_CHARS) -> DataFrame:
    """Current files of the eight archive folders with a text snippet of each."""
    fmt, sub = archive_folder_of(F.col("path"))
    files = current_files(lake, fmt.isNotNull(), {"snippet": F.left(decode_utf8("content"), F.lit(snippet_chars))})
    fmt, sub = archive_folder_of(F.col("path"))
    name = file_name("path")
    return files.select(
        "path",
        fmt.alias("folder"),
        sub.alias("subfolder"),
        name.alias("filename"),
        F.lower(F.regexp_extract(name, r"[^.]*$", 0)).alias("ext"),
        "snippet",
    )


def folder_usage(lake: DataFrame, folders: DataFrame) -> DataFrame:
    """Current files and bytes directly in each folder of ``folders``; empty folders show 0."""
    wanted = folders.select("folder")
    files = current_files(lake).select(parent_folder("path").alias("folder"), "size_bytes")
    usage = files.groupBy("folder").agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
    return (wanted.join(usage, "folder", "left")
            .select("folder",
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")))


def text_decode(lake: DataFrame) -> DataFrame:
    """Characters and replaced invalid byte sequences of every current file."""
    counts = {"n_chars": F.length(decode_utf8("content")).cast("long"), "n_replaced": replaced_sequences("content")}
    return current_files(lake, derived=counts).select("path", *counts)


def queue_landing_reconcile(pushes: DataFrame, lake: DataFrame) -> DataFrame:
    """Queued names against landings of the same name in any folder."""
    pushed = pushes.groupBy("file_name").agg(F.count("*").alias("n_pushes"))
    landed = (with_lake_path(lake).select(file_name("path").alias("file_name"), "landing_id")
              .dropDuplicates()
              .groupBy("file_name").agg(F.count("*").alias("n_landings")))
    joined = pushed.join(landed, "file_name", "left") \
        .withColumn("n_landings", F.coalesce("n_landings", F.lit(0)).cast("long"))
    status = (F.when(F.col("n_landings") == 0, F.lit("never_landed"))
              .when(F.col("n_pushes") > F.col("n_landings"), F.lit("pushed_twice"))
              .otherwise(F.lit("ok")))
    return joined.select("file_name", "n_pushes", "n_landings", status.alias("status"))
