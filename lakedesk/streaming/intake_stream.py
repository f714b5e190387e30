"""Continuous intake: landings arrive as a stream and each is ingested once.

The stream reads the landing log (new Parquet files of landings) with its
declared schema.  Every micro-batch goes through ``foreachBatch``:

1. landings that an earlier batch took are dropped by their ids in the
   journal, and repeats within the batch with them, so the stream keeps no
   state that grows;
2. per format, in intake order, landings this very batch already stored
   (a replay after a failure) are dropped, the rest are parsed and appended
   in one commit per format, every row tagged with the batch's run id;
3. the batch's landings are recorded in the journal, then archived.

Spark commits the batch to its checkpoint only after the function returns,
so a batch cut short by a failure is replayed from the same files after a
restart.  The batch's run id is derived from the checkpoint and the batch
number, so the replay finds exactly the rows it wrote before; the lookup
prunes the table's files by their statistics and never reads it whole.  Every
version of a re-landed path is a landing of its own; late arrivals are
taken whatever their modification time.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakedesk.functions.paths import FORMATS, INGEST_ORDER, LANDING_FOLDER, file_format, file_name
from lakedesk.plans.intake import (PDF_ERRORS, PROVENANCE, RUN, _remove, archive_files, committed_landings, parse_landings, table_of,
                                   unreadable_documents)
from lakedesk.session import checkpoint_dir
from lakedesk.sources.archive import LakeFileSystem
from lakedesk.sources.lake import in_folder, with_lake_path
from lakedesk.sources.tables import TableSpace

LANDING_LOG_SCHEMA = ("landing_id bigint, path string, modified_at timestamp, size_bytes bigint, "
                      "owner string, content binary")
JOURNAL = "intake_journal"

BatchHook = Callable[[str, int], None]


def landing_arrivals(arrivals: DataFrame, landing: str = LANDING_FOLDER) -> DataFrame:
    """Landings in the landing folder with a format the intake reads, repeats included."""
    files = with_lake_path(arrivals).where(in_folder(landing))
    files = files.withColumn("name", file_name("path")).withColumn("format", file_format(F.col("name")))
    return files.where(F.col("format").isin(FORMATS))


def batch_run_id(key: str, batch_id: int) -> int:
    """The same positive 63-bit id for a micro-batch every time it is run."""
    return int(hashlib.sha256(f"{key}#{batch_id}".encode()).hexdigest()[:15], 16)


class StreamIntake:
    """The ``foreachBatch`` function of the continuous intake."""

    def __init__(self, tables: TableSpace, key: str, fs: LakeFileSystem | None = None,
                 hook: BatchHook | None = None):
        self.tables = tables
        self.key = key
        self.fs = fs
        self.hook = hook

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.tables
        run_id = batch_run_id(self.key, batch_id)
        spark = tables.spark
        arrivals = batch.repartition(spark.sparkContext.defaultParallelism, "landing_id").dropDuplicates(["landing_id"])
        if tables.exists(JOURNAL):
            earlier = tables.read(JOURNAL).where(F.col(RUN) != run_id).select("landing_id")
            arrivals = arrivals.join(earlier, "landing_id", "left_anti")
        # Kept per format for this batch, so each format reads its own part; read back in the tables' session,
        # as that of the stream does not fit its number of tasks to the data.
        folder = f"{checkpoint_dir(spark).rstrip('/')}/lakedesk-batch-{uuid.uuid4().hex}"
        # A replayed batch may have moved files before it failed.
        replayed = tables.exists(JOURNAL) and bool(tables.read(JOURNAL).where(F.col(RUN) == run_id).head(1))
        try:
            arrivals.select("landing_id", "path", "name", "content", "format").write.partitionBy("format").parquet(folder)
            arrivals = spark.read.schema("landing_id bigint, path string, name string, content binary, format string").parquet(folder)
            for fmt in INGEST_ORDER:
                files = arrivals.where(F.col("format") == fmt)
                done = committed_landings(tables, fmt, [run_id])
                if done is not None:
                    files = files.join(done, "landing_id", "left_anti")
                rows = parse_landings(files, fmt, keep_unreadable=False).withColumn(RUN, F.lit(run_id).cast("long"))
                tables.append(rows, table_of(fmt))
                if fmt == "pdf":
                    self._note_unreadable(arrivals.where(F.col("format") == fmt), run_id)
                if self.hook:
                    self.hook(fmt, batch_id)
            tables.append(arrivals.select("landing_id", "format", F.lit(run_id).cast("long").alias(RUN)),
                          JOURNAL)
            for fmt in INGEST_ORDER:
                readable = arrivals.where((F.col("format") == fmt) & F.col("content").isNotNull())
                archive_files(self.fs, readable, fmt, tables, arrivals if replayed else None)
        finally:
            _remove(spark, folder)

    def _note_unreadable(self, files: DataFrame, run_id: int) -> None:
        """Record documents that cannot be read, once even when the batch is replayed."""
        errors = unreadable_documents(files).withColumn(RUN, F.lit(run_id).cast("long"))
        if self.tables.exists(PDF_ERRORS):
            noted = self.tables.read(PDF_ERRORS).where(F.col(RUN) == run_id).select(PROVENANCE)
            errors = errors.join(noted, PROVENANCE, "left_anti")
        self.tables.append(errors, PDF_ERRORS)


def start_stream_intake(spark: SparkSession, source: str, tables: TableSpace, checkpoint: str,
                        fs: LakeFileSystem | None = None, max_files_per_trigger: int = 1,
                        available_now: bool = True, hook: BatchHook | None = None) -> StreamingQuery:
    """Start the continuous intake over the landing log folder ``source``."""
    arrivals = (spark.readStream.schema(LANDING_LOG_SCHEMA)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source))
    writer = (landing_arrivals(arrivals).writeStream.foreachBatch(StreamIntake(tables, checkpoint, fs, hook))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_folder_intake(spark: SparkSession, root: str, tables: TableSpace, checkpoint: str,
                        fs: LakeFileSystem | None = None, max_files_per_trigger: int = 100,
                        available_now: bool = True, hook: BatchHook | None = None) -> StreamingQuery:
    """Continuous intake straight from the landing folder of the lake rooted at ``root``.

    Files are read as they appear through the ``binaryFile`` stream source;
    each is a landing identified by a hash of its path and modification time.
    The file stream remembers paths it has read, so a file written again
    under the same name is not read again: re-landed names need the landing
    log stream above.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    qualified = root_path.getFileSystem(conf).makeQualified(root_path).toString().rstrip("/")
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .load(qualified + LANDING_FOLDER))
    arrivals = files.select(
        F.xxhash64("path", "modificationTime").alias("landing_id"),
        F.expr(f"substring(path, {len(qualified) + 1})").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("owner"),
        F.col("content"),
    )
    writer = (landing_arrivals(arrivals).writeStream.foreachBatch(StreamIntake(tables, checkpoint, fs, hook))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_report(tables: TableSpace) -> DataFrame:
    """One row per ingested landing: landing_id, format, rows it added."""
    spark = tables.spark
    if not tables.exists(JOURNAL):
        return spark.createDataFrame([], "landing_id bigint, format string, n_rows bigint")
    landings = tables.read(JOURNAL).select("landing_id", "format").dropDuplicates(["landing_id"])
    counts = None
    for fmt in FORMATS:
        if tables.exists(table_of(fmt)):
            c = tables.read(table_of(fmt)).groupBy(F.col(PROVENANCE).alias("landing_id")).count()
            counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return landings.withColumn("n_rows", F.lit(0).cast("long"))
    return landings.join(counts, "landing_id", "left").select(
        "landing_id", "format", F.coalesce("count", F.lit(0)).cast("long").alias("n_rows"))
