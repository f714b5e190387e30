"""Jobs that write catalog tables or files and read back what they stored.

Like the browse jobs, each takes the Spark session and the folder of the lake's
tables.  Every run writes to a new database and folder below the shared
checkpoint folder, so runs never meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakedesk.functions.paths import LANDING_FOLDER, clean_table_name, lake_path
from lakedesk.operators import catalog, current_table, export, movies, paging, preview
from lakedesk.operators import page_index as page_indexes
from lakedesk.plans import intake, named, roundtrip
from lakedesk.plans.jobs import table
from lakedesk.session import checkpoint_dir
from lakedesk.sources.lake import in_folder, landing_files, read_landing_log, with_lake_path
from lakedesk.sources.split_files import file_lines
from lakedesk.sources.tables import TableSpace

REQUESTS = [("csv", "2", "100"), ("json", None, None), ("csv", "1000000000", "10"), (None, "1", "10"),
            ("txt", "1", "10"), ("json", "0", "10"), ("csv", "1", "x")]

PUSH_SCHEMA = T.StructType([
    T.StructField("push_id", T.LongType()), T.StructField("queue", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("pushed_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
])


def run_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/lakedesk-{uuid.uuid4().hex[:12]}"


def new_tables(spark: SparkSession, name: str) -> TableSpace:
    """The namespace ``name`` in a new database of this run."""
    folder = run_folder(spark)
    return TableSpace(spark, name, physical=f"{name.split('.')[-1]}_{folder.rsplit('-', 1)[1]}", location=folder)


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_log(spark, f"{tables_dir.rstrip('/')}/lake_files.parquet")


def _ingested(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    """The rows that the intake of one format appends, with the path of their file."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    files = landing_files(_lake(spark, tables_dir), formats=[fmt]).where(F.col("content").isNotNull())
    tables.append(intake.parse_landings(files.select("landing_id", "name", "content"), fmt), intake.table_of(fmt))
    paths = table(spark, tables_dir, "lake_files").select(F.col("landing_id").alias(intake.PROVENANCE), lake_path("path").alias("path")).distinct()
    return tables.read(intake.table_of(fmt)).join(paths, intake.PROVENANCE).drop(intake.PROVENANCE)


def csv_ingest(spark, tables_dir):
    """Rows that the intake stores of each landed CSV file, columns by position."""
    return _ingested(spark, tables_dir, "csv")


def json_ingest(spark, tables_dir):
    """Rows that the intake stores of each landed JSON-lines file; a corrupt line is a row of nulls."""
    return _ingested(spark, tables_dir, "json")


def xml_ingest(spark, tables_dir):
    """Rows that the intake stores of each landed XML file, one per listing."""
    return _ingested(spark, tables_dir, "xml")


def corrupt_record_report(spark, tables_dir):
    """Lines of JSON-lines files that are no records, kept in a quarantine table of their own."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    tables.append(preview.corrupt_record_report(_lake(spark, tables_dir)), "json_quarantine")
    return tables.read("json_quarantine")


def typed_movies(spark, tables_dir):
    """Movies of all landed CSV files with typed columns; rejected files are kept in a table with the reason."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    files = landing_files(_lake(spark, tables_dir), formats=["csv"]).where(F.col("content").isNotNull())
    tables.append(movies.rejected_files(files), "movies_rejected")
    tables.append(movies.typed_movies(files), "movies")
    return tables.read("movies")


def table_download(spark, tables_dir):
    """The whole CSV table written as one ordinary CSV file; one row per record of that file."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    files = landing_files(_lake(spark, tables_dir), formats=["csv"]).where(F.col("content").isNotNull())
    tables.append(intake.parse_landings(files.select("landing_id", "name", "content"), "csv"), intake.table_of("csv"))
    path = export.download_csv(tables.read(intake.table_of("csv")).drop(intake.PROVENANCE), run_folder(spark))
    return export.read_download(spark, path)


def download_lines(spark, tables_dir):
    """The lines of the whole CSV table written as one file, numbered by many tasks that read it in blocks."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    files = landing_files(_lake(spark, tables_dir), formats=["csv"]).where(F.col("content").isNotNull())
    tables.append(intake.parse_landings(files.select("landing_id", "name", "content"), "csv"), intake.table_of("csv"))
    path = export.download_csv(tables.read(intake.table_of("csv")).drop(intake.PROVENANCE), run_folder(spark))
    return file_lines(spark, path).select("line_no", "line")


def page_index(spark, tables_dir, size=10):
    """The stored index of all pages of the pushes, made from the older half and extended by the rest."""
    pushes, folder = table(spark, tables_dir, "queue_pushes"), run_folder(spark)
    half = pushes.agg(F.expr("percentile_approx(push_id, 0.5)")).first()[0]
    if half is not None:
        page_indexes.update_index(pushes.where(F.col("push_id") <= half), "push_id", folder, size)
    index = page_indexes.update_index(pushes, "push_id", folder, size)
    return index.select("page", F.col("first_key").alias("first_push_id"), F.col("last_key").alias("last_push_id"), "n_rows")


def doc_page_index(spark, tables_dir):
    """The stored index of where each page of every landed document lies in its file."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    tables.append(preview.doc_page_index(_lake(spark, tables_dir)), "doc_page_index")
    return tables.read("doc_page_index")


def snapshot_update(spark, tables_dir, since="2026-01-01 00:00:00 UTC"):
    """What changed in the stored table of current landing files when the landings from ``since`` on came in."""
    landings = with_lake_path(_lake(spark, tables_dir)).where(in_folder(LANDING_FOLDER))
    folder, later = run_folder(spark), F.col("modified_at") >= F.lit(since).cast("timestamp")
    current_table.update_current_table(landings.where(~later), folder)
    return current_table.update_current_table(landings.where(later), folder)


def csv_export(spark, tables_dir):
    """The first 10 pushes by push_id exported as CSV with a header, read back."""
    folder = run_folder(spark)
    export.export_csv(table(spark, tables_dir, "queue_pushes"), folder, ["push_id"], limit=10)
    return roundtrip.read_as(spark, "csv", folder, PUSH_SCHEMA).orderBy("push_id")


def type_table_page(spark, tables_dir, requests=None):
    """Pages of the per-format tables as asked for in text; bad requests are refused before any table is read."""
    tables = new_tables(spark, "hadoop_cat.db_name")
    lake = _lake(spark, tables_dir)

    def stored(fmt: str) -> DataFrame:
        if not tables.exists(intake.table_of(fmt)):
            files = landing_files(lake, formats=[fmt])
            files = files if fmt == "pdf" else files.where(F.col("content").isNotNull())
            tables.append(intake.parse_landings(files.select("landing_id", "name", "content"), fmt), intake.table_of(fmt))
        return tables.read(intake.table_of(fmt)).drop(intake.PROVENANCE)

    return paging.answer_requests(spark, REQUESTS if requests is None else requests, stored)


def append_table(spark, tables_dir):
    """Two by-name appends to a table created on the first."""
    tables = new_tables(spark, "hadoop_cat.db")
    folders = table(spark, tables_dir, "lake_folders")
    tables.append(folders.select("folder", "format", "stage"), "lake_folders_copy")
    # The second batch lists its columns in another order; they are matched by name.
    tables.append(folders.select("stage", "folder", "format"), "lake_folders_copy")
    return tables.read("lake_folders_copy")


def register_table(spark, tables_dir):
    """Registration of every located table in the second catalog, never replacing one, with its outcome noted."""
    plan = catalog.registration_plan(table(spark, tables_dir, "table_details")).checkpoint()
    outcomes = catalog.apply_registrations(spark, plan)
    new_tables(spark, "hadoop_cat.db").append(spark.createDataFrame(outcomes, "target string, outcome string"), "registrations")
    return plan.select("table_name", "target", "location", "status")


def format_roundtrip(spark, tables_dir):
    """CSV, JSON lines and XML written and read back losslessly."""
    return roundtrip.roundtrip(spark, table(spark, tables_dir, "queue_pushes"), PUSH_SCHEMA, run_folder(spark))


def ingest_named(spark, tables_dir):
    """One table per landed CSV file with columns from its header."""
    return named.ingest_named(spark, _lake(spark, tables_dir), new_tables(spark, "hadoop_cat.db"))


def sql_table_page(spark, tables_dir, file="movies.csv"):
    """A page of the table of one landed CSV file as cells with totals."""
    tables = new_tables(spark, "hadoop_cat.db")
    one = _lake(spark, tables_dir).where(lake_path("path") == f"/Files/multiple_files/{file}")
    named.ingest_named(spark, one, tables).collect()
    name = spark.range(1).select(clean_table_name(F.lit(file))).first()[0]
    if not tables.exists(name):
        return spark.createDataFrame([], "page_row bigint, cells array<string>, total_rows bigint, total_pages bigint")
    stored = tables.read(name)
    return paging.page_cells(stored.select(*[F.col(f"`{c}`") for c in named.user_columns(stored)]), 1, 100)
