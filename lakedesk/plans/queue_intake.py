"""Intake driven by the work queues instead of a folder listing.

Every push names a landing file ``/Files/multiple_files/<file_name>``.  Each
queue is drained last in, first out; the first push that takes an existing
landing file ingests it with its queue's format and archives it.  Later
pushes of the same file, and pushes naming files that never landed, are
reported as missing; files that could not be read as unreadable.  Documents
that cannot be read are also recorded in the table of document errors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.functions.paths import INGEST_ORDER, LANDING_FOLDER, QUEUE_OF_FORMAT
from lakedesk.plans.intake import (PDF_ERRORS, PROVENANCE, RUN, _remove, archive_files, new_run_id, parse_landings, table_of,
                                   unreadable_documents)
from lakedesk.session import checkpoint_dir
from lakedesk.sources.archive import LakeFileSystem
from lakedesk.sources.lake import landing_files, landing_metadata
from lakedesk.sources.tables import TableSpace

FORMAT_OF_QUEUE = {q: f for f, q in QUEUE_OF_FORMAT.items()}


def take_pushes(pushes: DataFrame, lake: DataFrame, landing: str = LANDING_FOLDER) -> DataFrame:
    """Each push with the landing it takes (null when missing) and its status.

    A file named by several pushes is taken by the first in drain order:
    queues in intake order, then latest push first (ties: larger push_id).
    """
    queue_rank = F.lit(len(INGEST_ORDER))
    for i, fmt in reversed(list(enumerate(INGEST_ORDER))):
        queue_rank = F.when(F.col("queue") == QUEUE_OF_FORMAT[fmt], F.lit(i)).otherwise(queue_rank)
    named = pushes.select("push_id", "queue",
                          F.concat(F.lit(landing), F.col("file_name")).alias("path"),
                          F.struct(queue_rank.alias("q"), (-F.unix_micros("pushed_at")).alias("t"), (-F.col("push_id")).alias("id")).alias("turn"))
    # One name may hold a large share of the pushes: the first push per path is a grouping combined
    # before the shuffle, and the pushes then meet one row per path.
    first = named.groupBy("path").agg((-F.min("turn")["id"]).alias("taker"))
    files = landing_metadata(lake, landing).select("path", "landing_id", "name", "unreadable").join(first, "path")
    status = (F.when(F.col("landing_id").isNull(), F.lit("missing"))
              .when(F.col("unreadable"), F.lit("unreadable"))
              .when(F.col("push_id") == F.col("taker"), F.lit("ingested"))
              .otherwise(F.lit("missing")))
    return named.join(files, "path", "left").select(
        "push_id", "queue", "path", "name", F.when(F.col("push_id") == F.col("taker"), F.col("landing_id")).alias("landing_id"),
        status.alias("status"))


def queue_ingest(spark: SparkSession, pushes: DataFrame, lake: DataFrame, tables: TableSpace,
                 fs: LakeFileSystem | None) -> DataFrame:
    """Drain the four queues, ingest and archive what they name; one report row per push."""
    taken = take_pushes(pushes, lake).checkpoint()
    # The files the queues name, read once and kept per queue for this run.
    folder = f"{checkpoint_dir(spark).rstrip('/')}/lakedesk-queue-{uuid.uuid4().hex}"
    documents = F.col("queue") == QUEUE_OF_FORMAT["pdf"]
    wanted = (taken.where((F.col("status") == "ingested") | ((F.col("status") == "unreadable") & documents))
              .where(F.col("landing_id").isNotNull()).select("landing_id", "queue").distinct())
    (landing_files(lake, only=wanted).select("landing_id", "path", "name", "queue", "content")
     .write.partitionBy("queue").parquet(folder))
    staged = spark.read.schema("landing_id bigint, path string, name string, content binary, queue string") \
        .parquet(folder)
    counts = []
    run_id = new_run_id()
    try:
        for fmt in INGEST_ORDER:
            named = staged.where(F.col("queue") == QUEUE_OF_FORMAT[fmt])
            if fmt == "pdf":
                tables.append(unreadable_documents(named).withColumn(RUN, F.lit(run_id).cast("long")), PDF_ERRORS)
            files = named.where(F.col("content").isNotNull())
            tables.append(parse_landings(files, fmt).withColumn(RUN, F.lit(run_id).cast("long")), table_of(fmt))
            stored = tables.read(table_of(fmt)).where(F.col(RUN) == run_id)
            counts.append(stored.groupBy(F.col(PROVENANCE).alias("landing_id")).count().checkpoint())
            archive_files(fs, files.select("landing_id", "path", "name"), fmt, tables)
    finally:
        _remove(spark, folder)
    per_landing = counts[0]
    for c in counts[1:]:
        per_landing = per_landing.unionByName(c)
    return (taken.join(per_landing, "landing_id", "left")
            .select("push_id", "status",
                    F.when(F.col("status") == "ingested", F.coalesce(F.col("count"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("n_rows")))
