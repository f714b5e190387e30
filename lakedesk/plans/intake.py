"""The intake run: route landed files, parse each format, append, archive.

One run lists the landing folder once, then takes the formats in the order
xml, json, csv, pdf.  Each format is parsed in one distributed job straight
from the listing's bytes with its declared schema and appended to
``<namespace>.<format>_table`` in one commit; only then are that format's
files moved to ``/Files/<format>/``.  Every stored row carries
``_landing_id``, the landing it came from, and ``_run_id``, the run that
stored it.  The landings taken in are noted one row each, so a run over the
same landings adds nothing.  A run log records which runs began and finished each format; a
run that stopped after an append but before archiving leaves its format
unfinished, and the next run archives those landings without appending them
again.  A failing format is reported and the others go on.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.functions import formats as FM
from lakedesk.functions.paths import FORMATS, INGEST_ORDER
from lakedesk.functions.text import decode_utf8
from lakedesk.sources.archive import LakeFileSystem, LakeMoves, MountedLake
from lakedesk.sources.lake import landing_files, landing_metadata
from lakedesk.sources.tables import TableSpace
from lakedesk.session import checkpoint_dir

PROVENANCE = "_landing_id"
RUN = "_run_id"
PDF_ERRORS = "pdf_errors"
RUNS_LOG = "intake_runs"
TAKEN_LOG = "intake_landings"

StageHook = Callable[[str, str], None]


class RunStopped(Exception):
    """Raised by a stage hook to stop the whole run at that point (as a lost driver would)."""


def table_of(fmt: str) -> str:
    return f"{fmt}_table"


PageSplitter = Callable[[Column], Column]


def parse_landings(files: DataFrame, fmt: str, keep_unreadable: bool = True,
                   pages: PageSplitter = FM.document_pages) -> DataFrame:
    """Rows of the declared schema of ``fmt`` from landed files, with ``_landing_id``.

    ``files`` needs landing_id, name and content.  CSV, JSON and XML files
    with null content give no rows; a paged document gives one row per file,
    its text null when the file is unreadable or not a document (unless
    ``keep_unreadable`` is false, then unreadable files give no row).
    ``pages`` turns a document's decoded text into its array of page texts
    (null for non-documents); pass another column function, for example a
    vectorized UDF over a PDF library, for other document encodings.
    """
    text = decode_utf8("content")
    lid = F.col("landing_id").alias(PROVENANCE)
    if fmt == "csv":
        lines = files.select(lid, F.explode(FM.csv_data_lines(text)).alias("line"))
        return lines.select(PROVENANCE, FM.csv_parse(F.col("line")).alias("r")).select(PROVENANCE, "r.*")
    if fmt == "json":
        lines = files.select(lid, F.explode(FM.json_checked_lines(F.col("content"))).alias("l")) \
            .where(~FM.json_line_is_blank(F.col("l.line")))
        # A corrupt line (bad JSON or bad bytes) is one record of nulls; an empty array is no record.
        parsed = F.coalesce(F.when(F.col("l.valid"), FM.json_parse(F.col("l.line"))),
                            F.array(F.lit(None).cast(FM.JSON_SCHEMA)))
        return lines.select(PROVENANCE, F.explode(parsed).alias("r")).select(PROVENANCE, "r.*")
    if fmt == "xml":
        recs = files.select(lid, F.explode(FM.xml_records(text)).alias("rec"))
        return recs.select(PROVENANCE, FM.xml_parse(F.col("rec")).alias("r")).select(PROVENANCE, "r.*")
    if fmt == "pdf":
        docs = files if keep_unreadable else files.where(F.col("content").isNotNull())
        head = F.array_join(F.slice(pages(text), 1, FM.HEAD_PAGES), "")
        return docs.select(lid, F.col("name").alias("PDF_NAME"), head.alias("PDF_TEXT"))
    raise ValueError(f"no reader for format {fmt!r}")


def unreadable_documents(files: DataFrame) -> DataFrame:
    """Paged-document landings that cannot be read as documents, with the reason."""
    text = decode_utf8("content")
    reason = (F.when(F.col("content").isNull(), F.lit("unreadable file"))
              .when(F.length(text) == 0, F.lit("empty file"))
              .when(~FM.is_document(text), F.lit("not a paged document")))
    return files.select(F.col("landing_id").alias(PROVENANCE), "path", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def new_run_id() -> int:
    """A random positive 63-bit run id."""
    return uuid.uuid4().int >> 65


def committed_landings(tables: TableSpace, fmt: str, run_ids: list[int]) -> DataFrame | None:
    """Landing ids stored in the format's table by the given runs.

    Every Parquet file of the table is written by one run, so the run filter
    skips all other files by their statistics; the table is never read whole.
    """
    if not run_ids or not tables.exists(table_of(fmt)):
        return None
    stored = tables.read(table_of(fmt))
    return stored.where(F.col(RUN).isin(run_ids)).select(F.col(PROVENANCE).alias("landing_id")).distinct()


def without_logged(files: DataFrame, tables: TableSpace, log: str, which: Column) -> DataFrame:
    """``files`` without the landings that the given rows of a log table name."""
    if not tables.exists(log):
        return files
    return files.join(tables.read(log).where(which).select("landing_id"), "landing_id", "left_anti")


def log_stages(tables: TableSpace, entries: list[tuple[int, str]], stage: str) -> None:
    """Record (run, format) pairs reaching ``stage`` in one commit."""
    if not entries:
        return
    rows = tables.spark.createDataFrame([(r, f, stage) for r, f in entries],
                                        "run_id bigint, format string, stage string")
    tables.append(rows.withColumn("at", F.current_timestamp()), RUNS_LOG)


def unfinished_runs(tables: TableSpace) -> dict[str, list[int]]:
    """Per format, runs that began appending it and never finished archiving it (a few at most)."""
    if not tables.exists(RUNS_LOG):
        return {}
    log = tables.read(RUNS_LOG)
    began = log.where(F.col("stage") == "appending").select("run_id", "format")
    ended = log.where(F.col("stage") == "archived").select("run_id", "format")
    out: dict[str, list[int]] = {}
    for r in began.join(ended, ["run_id", "format"], "left_anti").distinct().collect():
        out.setdefault(r["format"], []).append(r["run_id"])
    return out


ARCHIVE_LOG = "archive_log"
MOVES_SCHEMA = "landing_id bigint, path string, target string, final string, clash boolean, moved boolean, error string, earlier boolean"
MOVES = pa.schema([("landing_id", pa.int64()), ("path", pa.string()), ("target", pa.string()), ("final", pa.string()),
                   ("clash", pa.bool_()), ("moved", pa.bool_()), ("error", pa.string()), ("earlier", pa.bool_())])
_LOG_CHUNK = 50_000


def _flush(tables: TableSpace, entries: DataFrame) -> None:
    tables.append(entries, ARCHIVE_LOG)


def move_landings(lake: LakeMoves, target: str, landings: list[dict], again: bool = False) -> list[dict]:
    """Move the landings of one target one after another, so that a clash is always seen; rows of ``MOVES_SCHEMA``.

    A landing that is gone gives no row, unless its move was begun ``earlier``, by another run, or this
    task runs ``again`` after it failed: then it is noted where it lies.
    """
    out = []
    for landing in landings:
        lid, path, earlier = landing["landing_id"], landing["path"], landing["earlier"]
        m = lake.move(path, target, lid)
        row = {"landing_id": lid, "path": path, "target": target}
        if m.error != "source missing":
            out.append(row | {"final": m.target, "clash": m.clash, "moved": m.moved, "error": m.error, "earlier": False})
        elif (earlier or again) and (final := lake.archived_as(target, lid)):
            out.append(row | {"final": final, "clash": final != target, "moved": True, "error": None, "earlier": earlier})
    return out


def _moves_by_tasks(lake: MountedLake, listed: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Every task moves its share of the files; the moves are written as they are made, so none is made twice."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            rows = [row for group in batch.to_pylist() for row in move_landings(lake, group["target"], group["landings"], again)]
            yield pa.RecordBatch.from_pylist(rows, schema=MOVES)

    listed.mapInArrow(move, MOVES_SCHEMA).write.parquet(folder)
    yield listed.sparkSession.read.schema(MOVES_SCHEMA).parquet(folder)


def _moves_by_driver(fs: LakeFileSystem, listed: DataFrame, threads: int) -> Iterator[DataFrame]:
    """Moves of a lake that tasks cannot reach, a chunk at a time on a few threads of the driver."""
    groups = listed.toLocalIterator(prefetchPartitions=True)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        while chunk := list(islice(groups, _LOG_CHUNK)):
            moves = pool.map(lambda group: move_landings(fs, group["target"], group["landings"]), chunk)
            yield listed.sparkSession.createDataFrame([row for rows in moves for row in rows], MOVES_SCHEMA)


def archive_files(fs: LakeFileSystem | None, files: DataFrame, fmt: str, tables: TableSpace,
                  begun: DataFrame | None = None, threads: int = 8) -> tuple[int, int]:
    """Move files to /Files/<fmt>/ and log every move; returns (moved, failed).

    ``files`` needs landing_id, path and name.  They are listed before the first
    move, then moved by Spark's tasks where these reach the lake, else by
    the driver.  A file already gone from the landing folder is neither moved nor
    failed.  If its ``landing_id`` is in ``begun``, the landings that an earlier
    run set out to move, that run ended before it logged the move: it is logged now.
    """
    if fs is None:
        return 0, 0
    spark = tables.spark
    folder = f"{checkpoint_dir(spark).rstrip('/')}/lakedesk-moves-{uuid.uuid4().hex}"
    files = files.select("landing_id", "path", F.concat(F.lit(f"/Files/{fmt}/"), F.col("name")).alias("target"))
    if begun:
        earlier = begun.select("landing_id", F.lit(True).alias("earlier")).distinct()
        files = files.join(earlier, "landing_id", "left").withColumn("earlier", F.coalesce("earlier", F.lit(False)))
    else:
        files = files.withColumn("earlier", F.lit(False))
    # As many parts as tasks run at once: moves take time, though their list is short.
    groups = (files.repartition(spark.sparkContext.defaultParallelism, "target").groupBy("target")
              .agg(F.sort_array(F.collect_list(F.struct("landing_id", "path", "earlier"))).alias("landings")))
    moved = failed = 0
    try:
        groups.write.parquet(f"{folder}/listed")
        listed = spark.read.schema(groups.schema).parquet(f"{folder}/listed")
        lake = fs.mounted()
        for moves in _moves_by_tasks(lake, listed, f"{folder}/moves") if lake else _moves_by_driver(fs, listed, threads):
            n, now, bad = moves.agg(F.count("*"), F.count_if(F.col("moved") & ~F.col("earlier")), F.count_if(~F.col("moved"))).first()
            if n:
                _flush(tables, moves.drop("earlier").withColumn("format", F.lit(fmt)))
            moved, failed = moved + now, failed + bad
    finally:
        _remove(spark, folder)
    return moved, failed


def finished_landings(tables: TableSpace, archiving: bool) -> DataFrame | None:
    """Ids of landings that earlier runs took in and, where files are archived, moved as well."""
    if not tables.exists(TAKEN_LOG) or archiving and not tables.exists(ARCHIVE_LOG):
        return None
    taken = tables.read(TAKEN_LOG).select("landing_id")
    return taken.join(tables.read(ARCHIVE_LOG).where("moved").select("landing_id"), "landing_id", "left_semi") if archiving else taken


def stage_landing_files(spark: SparkSession, lake: DataFrame, formats: list[str] = FORMATS,
                        finished: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Read the landing folder once and keep its files of ``formats`` for this run, but for the ``finished`` landings.

    The current landing files (bytes included) are written as a Parquet table
    partitioned by format into a new folder under the shared checkpoint
    folder; each format's ingest then reads only its own partition.  Returns
    the staged table and its folder (removed by the run that made it).
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/lakedesk-intake-{uuid.uuid4().hex}"
    files = landing_files(lake, formats=formats, without=finished).select("landing_id", "path", "name", "format", "content")
    files.write.partitionBy("format").parquet(folder)
    staged = spark.read.schema("landing_id bigint, path string, name string, content binary, format string")
    return staged.parquet(folder), folder


def _remove(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ingest_format(spark: SparkSession, staged: DataFrame, fmt: str, n_files: int, tables: TableSpace,
                  fs: LakeFileSystem | None, hook: StageHook | None, run_id: int, unfinished: list[int]) -> dict:
    """Ingest the staged landing files of one format; returns its report entry with ``n_files``, all that lie there.

    Landings whose rows an unfinished earlier run already stored (it stopped
    before archiving) are archived without being appended again.  The run
    must already be logged as appending this format.
    """
    mine = staged.where(F.col("format") == fmt)
    candidates = mine if fmt == "pdf" else mine.where(F.col("content").isNotNull())
    new = without_logged(candidates, tables, TAKEN_LOG, F.col("format") == fmt)
    done = committed_landings(tables, fmt, unfinished)
    files = new if done is None else new.join(done, "landing_id", "left_anti")
    rows = parse_landings(files, fmt).withColumn(RUN, F.lit(run_id).cast("long"))
    tables.append(rows, table_of(fmt))
    if fmt == "pdf":
        tables.append(unreadable_documents(files).withColumn(RUN, F.lit(run_id).cast("long")), PDF_ERRORS)
    if hook:
        hook(fmt, "appended")
    n_rows = tables.read(table_of(fmt)).where(F.col(RUN) == run_id).count()
    tables.append(new.select("landing_id", "format", F.lit(run_id).cast("long").alias(RUN)), TAKEN_LOG)
    waiting = without_logged(mine.where(F.col("content").isNotNull()), tables, ARCHIVE_LOG, F.col("moved"))
    moved, failed = archive_files(fs, waiting, fmt, tables, tables.read(TAKEN_LOG).where(F.col(RUN) != run_id))
    if hook:
        hook(fmt, "archived")
    return {"format": fmt, "n_files": n_files, "n_rows": n_rows, "n_archived": moved,
            "status": "ok" if failed == 0 else "archive_failed",
            "error": None if failed == 0 else f"{failed} moves failed"}


REPORT_SCHEMA = ("format string, n_files bigint, n_rows bigint, n_archived bigint, "
                 "status string, error string")


def ingest_all(spark: SparkSession, lake: DataFrame, tables: TableSpace, fs: LakeFileSystem | None,
               order: list[str] = INGEST_ORDER, hook: StageHook | None = None) -> DataFrame:
    """Take in every landing file and report per format.

    Files of other formats are skipped and stay in place.  The report has one
    row per format: landing files (null content included), rows appended by
    this run, files archived, and a status.
    """
    staged, folder = stage_landing_files(spark, lake, finished=finished_landings(tables, fs is not None))
    lying = dict(landing_metadata(lake).groupBy("format").count().where(F.col("format").isin(FORMATS)).collect())
    run_id = new_run_id()
    unfinished = unfinished_runs(tables)
    # Marked before any append, so a run that dies at any point is looked up by the next one.
    log_stages(tables, [(run_id, f) for f in order], "appending")
    report = []
    try:
        for fmt in order:
            try:
                report.append(ingest_format(spark, staged, fmt, lying.get(fmt, 0), tables, fs, hook, run_id, unfinished.get(fmt, [])))
            except RunStopped:
                raise
            except Exception as exc:  # reported; the other formats go on
                report.append({"format": fmt, "n_files": None, "n_rows": 0, "n_archived": 0,
                               "status": "failed", "error": str(exc).splitlines()[0]})
        # Formats whose files all left the landing folder are finished, for this run and
        # for the unfinished runs it completed; the others stay open for the next run.
        done = [r["format"] for r in report if r["status"] == "ok"]
        log_stages(tables, [(run, f) for f in done for run in [run_id, *unfinished.get(f, [])]], "archived")
    finally:
        _remove(spark, folder)
    rows = [(r["format"], r["n_files"], r["n_rows"], r["n_archived"], r["status"], r["error"]) for r in report]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def stored_rows(tables: TableSpace, formats: list[str] = FORMATS) -> DataFrame:
    """Rows and distinct landings stored in each format table."""
    spark = tables.spark
    parts = []
    for fmt in formats:
        if tables.exists(table_of(fmt)):
            t = tables.read(table_of(fmt))
            parts.append(t.agg(F.lit(fmt).alias("format"), F.countDistinct(PROVENANCE).alias("n_files"),
                               F.count(F.lit(1)).alias("n_rows")))
    empty = spark.createDataFrame([(f, 0, 0) for f in formats], "format string, n_files bigint, n_rows bigint")
    if not parts:
        return empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return empty.select("format").join(out, "format", "left").select(
        "format", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
