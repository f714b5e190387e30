"""The lake of landed files as a DataFrame.

A *landing* is one file version written to a path at a time.  The lake is
read either from a landing log table (one row per landing, with the bytes) or
from a live folder through Spark's ``binaryFile`` source; both give the same
columns:

    landing_id bigint, path string, modified_at timestamp, size_bytes bigint,
    owner string, content binary

``content`` is null when the file could not be read.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.functions.paths import LANDING_FOLDER, file_format, file_name, lake_path, parent_folder

LAKE_COLUMNS = ["landing_id", "path", "modified_at", "size_bytes", "owner", "content"]
ROW_ID = "_row"


def read_landing_log(spark: SparkSession, path: str) -> DataFrame:
    """Landing log stored as Parquet (one row per landing, identical copies allowed).

    Each row carries ``_row``, its physical place (file and row position), so
    one copy of a landing can be picked without comparing whole rows.
    """
    log = spark.read.parquet(path)
    return log.select(*LAKE_COLUMNS, F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("pos")).alias(ROW_ID))


def landings(lake: DataFrame) -> DataFrame:
    """The six landing columns only."""
    return lake.select(*LAKE_COLUMNS)


def _indexed(files: DataFrame) -> DataFrame:
    """Path of every file in the index of a ``binaryFile`` read, empty files included; no file is opened.

    The names leave the JVM as one text, as a call for each takes far longer than the listing.
    """
    spark = files.sparkSession
    uris = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    names = spark.createDataFrame(pa.table({"uri": pa.array(uris.split("\n") if uris else [], pa.string())}))
    # The index gives URIs (percent-encoded, a plus sign standing for itself); the scan gives decoded path strings.
    path = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    return names.select(F.regexp_replace(path, "^file:/+", "file:/").alias("path"))


def _folder_files(spark: SparkSession, root: str, folder: str, recursive: bool) -> tuple[DataFrame, str]:
    """The ``binaryFile`` read of a lake folder and the qualified root that its paths begin with."""
    root_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(root_path).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(qualified + folder)
    return files, qualified


def listed_paths(spark: SparkSession, root: str, folder: str = "/Files", recursive: bool = True) -> DataFrame:
    """Lake path of every file under ``folder`` now: one listing, whatever the files hold."""
    files, qualified = _folder_files(spark, root, folder, recursive)
    return _indexed(files).select(F.expr(f"substring(path, {len(qualified) + 1})").alias("path"))


def read_folder(spark: SparkSession, root: str, folder: str = "/Files", recursive: bool = True) -> DataFrame:
    """Live listing of a lake rooted at ``root`` in the landing-log shape.

    ``folder`` (a lake path) is listed; paths come out as lake paths
    (``/Files/...``).  Each file is one landing; its id is a hash of path and
    modification time, so a rewritten file is a new landing.  The
    ``binaryFile`` scan leaves out files of length 0, so those are added from
    the file index (only the empty ones reach the driver).
    """
    files, qualified = _folder_files(spark, root, folder, recursive)
    empty_paths = [r[0] for r in _indexed(files).join(files.select("path"), "path", "left_anti").collect()]
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(qualified + "/").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = spark.createDataFrame(
        [(p, fs.getFileStatus(Path(p)).getModificationTime() * 1000, 0, bytearray()) for p in empty_paths],
        "path string, t bigint, length bigint, content binary",
    ).select("path", F.timestamp_micros("t").alias("modificationTime"), "length", "content")
    listed = files.select("path", "modificationTime", "length", "content").unionByName(empty)
    return listed.select(
        F.xxhash64("path", "modificationTime").alias("landing_id"),
        F.expr(f"substring(path, {len(qualified) + 1})").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("owner"),
        F.col("content"),
        # A listing names each file once: its path is its physical place.
        F.struct(F.col("path").alias("file"), F.lit(0).cast("long").alias("pos")).alias(ROW_ID),
    )


def with_lake_path(lake: DataFrame) -> DataFrame:
    """Replace ``path`` by the lake path (scheme and authority dropped)."""
    return lake.withColumn("path", lake_path("path"))


def distinct_landings(lake: DataFrame, cols: list[str]) -> DataFrame:
    """One row per landing over the given narrow columns (copies count once)."""
    return with_lake_path(lake).select(*cols).dropDuplicates()


def current_files(lake: DataFrame, where: Column | None = None, derived: dict[str, Column] | None = None,
                  without: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """Current version of every path: latest ``modified_at``, ties larger ``landing_id``.

    ``where`` filters on the lake path before anything is shuffled.  The
    winner per path is found on a narrow projection (path, time, id) whose
    aggregation is combined map-side, so a path landed millions of times
    costs one row per task in the shuffle.  The bytes are then fetched by a
    semi-join on ``landing_id``, which is near-unique and therefore evenly
    spread; identical copies of a landing are reduced to one on the same
    partitioning.

    ``derived`` names small values computed from the bytes, or from further
    columns of ``lake``; they take the place of both before any join, so whole
    files are never moved.  Landings whose ``landing_id`` is in ``without`` are
    left out once the current ones are known, before their bytes are fetched.
    With ``only``, just the landings it names are fetched, and its further
    columns are joined to them on the way.
    """
    files = with_lake_path(lake)
    if where is not None:
        files = files.where(where)
    if derived is not None:
        kept = [c for c in (*LAKE_COLUMNS, ROW_ID) if c in files.columns and c != "content"]
        files = files.select(*kept, *[v.alias(name) for name, v in derived.items()])
    if ROW_ID in files.columns:
        # One physical row per path wins; the semi-join then needs no de-duplication,
        # and when the winners are few the bytes are not shuffled at all.
        winners = (files.groupBy("path")
                   .agg(F.max(F.struct("modified_at", "landing_id", ROW_ID)).alias("v"))
                   .select(F.col(f"v.{ROW_ID}").alias(ROW_ID), F.col("v.landing_id").alias("landing_id")))
        winners = winners.join(without, "landing_id", "left_anti") if without else winners
        if only:
            return files.join(winners.join(only, "landing_id").drop("landing_id"), ROW_ID)
        return files.join(winners, ROW_ID, "left_semi")
    winners = (files.groupBy("path")
               .agg(F.max(F.struct("modified_at", "landing_id")).alias("v"))
               .select(F.col("v.landing_id").alias("landing_id")))
    winners = winners.join(without, "landing_id", "left_anti") if without else winners
    current = files.join(winners, "landing_id", "left_semi").dropDuplicates(["landing_id"])
    return current.join(only, "landing_id") if only else current


def current_metadata(lake: DataFrame, where: Column | None = None) -> DataFrame:
    """The current version of every path without its bytes: one grouping, no join.

    Gives ``path, landing_id, modified_at, size_bytes, unreadable`` (no content).
    """
    files = with_lake_path(lake)
    if where is not None:
        files = files.where(where)
    version = F.struct("modified_at", "landing_id", "size_bytes", F.col("content").isNull().alias("unreadable"))
    return files.groupBy("path").agg(F.max(version).alias("v")).select("path", "v.*")


def still_listed(lake: DataFrame, listing: DataFrame) -> DataFrame:
    """Landings of ``lake`` whose path is in a fresh folder ``listing`` (lake paths).

    A landing log does not see files moved away after it was written; a
    listing of the folder taken now does.
    """
    present = listing.select(F.col("path").alias("_present")).distinct()
    return lake.join(present, lake_path(F.col("path")) == F.col("_present"), "left_semi")


def in_folder(folder: str) -> Column:
    """Files directly in ``folder`` (a lake path ending in '/')."""
    return parent_folder(F.col("path")) == F.lit(folder)


def _named(files: DataFrame) -> DataFrame:
    return files.withColumn("name", file_name("path")).withColumn("format", file_format(F.col("name")))


def landing_metadata(lake: DataFrame, landing: str = LANDING_FOLDER) -> DataFrame:
    """``current_metadata`` of the files directly in the landing folder, with ``name`` and ``format``."""
    return _named(current_metadata(lake, in_folder(landing)))


def landing_files(lake: DataFrame, landing: str = LANDING_FOLDER, formats: list[str] | None = None,
                  exclude: bool = False, derived: dict[str, Column] | None = None, without: DataFrame | None = None,
                  only: DataFrame | None = None) -> DataFrame:
    """Current files directly in the landing folder, with ``name`` and ``format``.

    ``derived``, ``without`` and ``only`` are those of ``current_files``.

    ``formats`` keeps only those formats (or, with ``exclude``, all others).
    The format depends on the path alone, so the filter is applied before the
    current version of each path is resolved.
    """
    where = in_folder(landing)
    if formats is not None:
        fmt = file_format(file_name(F.col("path")))
        where = where & (~fmt.isin(formats) if exclude else fmt.isin(formats))
    return _named(current_files(lake, where, derived, without, only))
