"""Ready-to-run browse jobs over a folder of Parquet tables.

Each job takes the Spark session and the folder holding the lake's tables
(``lake_files``, ``queue_pushes``, ``table_details``, ``lake_folders``, one
Parquet table each) and returns the job's DataFrame without collecting it.
Parameters default to the values the browsing front end uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.functions.paths import normalise_user_path
from lakedesk.operators import browse, catalog, paging, preview
from lakedesk.plans import queues
from lakedesk.sources.lake import landing_metadata, read_landing_log


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_log(spark, f"{tables_dir.rstrip('/')}/lake_files.parquet")


# --- inventory and reconciliation -----------------------------------------------

def landing_snapshot(spark, tables_dir):
    """Current version of each landing path with its version count."""
    return browse.landing_snapshot(_lake(spark, tables_dir))


def relanded_files(spark, tables_dir):
    """Paths written more than once, first and last time, distinct sizes."""
    return browse.relanded_files(_lake(spark, tables_dir))


def route_by_ext(spark, tables_dir):
    """Queue of each landing file by extension, null when skipped."""
    return browse.route_by_ext(_lake(spark, tables_dir))


def routing_reconciliation(spark, tables_dir):
    """Files, bytes and unreadable files per route, adding up to the landing folder."""
    return browse.routing_reconciliation(_lake(spark, tables_dir))


def landing_backlog(spark, tables_dir):
    """Files, bytes and oldest and newest version time waiting in the landing folder per route."""
    return browse.landing_backlog(_lake(spark, tables_dir))


def suffix_filter(spark, tables_dir):
    """Landing files whose name ends with '.csv' exactly."""
    return browse.suffix_filter(_lake(spark, tables_dir))


def clean_table_name(spark, tables_dir):
    """Safe catalog table name from each landed CSV file's name."""
    return browse.table_names(_lake(spark, tables_dir))


def files_by_type(spark, tables_dir):
    """Sorted distinct paths of each format's archive folder, empty formats included."""
    return browse.files_by_type(_lake(spark, tables_dir))


def archive_listing(spark, tables_dir):
    """Folder and file name of every archived path."""
    return browse.archive_listing(_lake(spark, tables_dir))


def file_inventory(spark, tables_dir):
    """Current files of the eight archive folders with a 1000-character snippet."""
    return browse.file_inventory(_lake(spark, tables_dir))


def folder_usage(spark, tables_dir):
    """Current files and bytes directly in each lake folder."""
    return browse.folder_usage(_lake(spark, tables_dir), table(spark, tables_dir, "lake_folders"))


def text_decode(spark, tables_dir):
    """Characters and replaced invalid byte sequences of every current file."""
    return browse.text_decode(_lake(spark, tables_dir))


def queue_landing_reconcile(spark, tables_dir):
    """Queued names against landed files, never landed or pushed twice."""
    return browse.queue_landing_reconcile(table(spark, tables_dir, "queue_pushes"), _lake(spark, tables_dir))


def normalise_path(spark, tables_dir):
    """User-given paths as lake paths under /Files, parent references refused."""
    pushes = table(spark, tables_dir, "queue_pushes")
    return pushes.select("push_id", normalise_user_path("file_name").alias("path"))


def queue_drain(spark, tables_dir):
    """The run and last-in-first-out order that takes each push."""
    return queues.drain_order(table(spark, tables_dir, "queue_pushes"))


# --- previews ----------------------------------------------------------------------

def xml_preview(spark, tables_dir):
    """Whole text of each landed XML file."""
    return preview.xml_preview(_lake(spark, tables_dir))


def text_snippet(spark, tables_dir):
    """First 1000 characters of each landed file of another format."""
    return preview.text_snippet(_lake(spark, tables_dir))


def line_count(spark, tables_dir):
    """Lines of each landed CSV file."""
    return preview.line_count(_lake(spark, tables_dir))


def search_files(spark, tables_dir, term="Zürich"):
    """Every line in the lake that contains a term, with its file and line number."""
    return preview.search_files(_lake(spark, tables_dir), term)


def text_lines_page(spark, tables_dir):
    """A page of text lines of each landed file of another format."""
    return preview.text_lines_page(_lake(spark, tables_dir), page=2, size=10)


def csv_view_page(spark, tables_dir):
    """Naive CSV viewer page of 100 data lines split at commas."""
    return preview.csv_view_page(_lake(spark, tables_dir), page=1, size=100)


def csv_preview_page(spark, tables_dir):
    """RFC 4180 records of each landed CSV file, page by page."""
    return preview.csv_preview_page(_lake(spark, tables_dir), page=1, size=10)


def csv_header_check(spark, tables_dir):
    """Header of each landed CSV file against the declared order."""
    return preview.csv_header_check(_lake(spark, tables_dir))


def json_preview_page(spark, tables_dir):
    """Parsed values of each landed JSON-lines file, page by page."""
    return preview.json_preview_page(_lake(spark, tables_dir), page=1, size=10)


def doc_pages(spark, tables_dir):
    """One row per page of each landed paged document."""
    return preview.doc_pages(_lake(spark, tables_dir))


def json_documents(spark, tables_dir):
    """Every JSON document of the landed JSON files, indented."""
    return preview.json_documents(_lake(spark, tables_dir))


def json_fields(spark, tables_dir):
    """Every field of the landed JSON files with its value types."""
    return preview.json_fields(_lake(spark, tables_dir))


def doc_page_range(spark, tables_dir):
    """A range of pages of each landed document as one trimmed text."""
    return preview.doc_page_range(_lake(spark, tables_dir), page=2, size=2)


def file_preview_page(spark, tables_dir):
    """One page of every landing file in the form its extension calls for."""
    return preview.file_preview_page(_lake(spark, tables_dir), page=1, size=10)


def preview_file(spark, tables_dir, user_paths=("/multiple_files/movies.csv", "csv/../movies.csv", "json/none.json")):
    """Files named by user-given paths, and the first landed file of each other kind, previewed by extension."""
    lake = _lake(spark, tables_dir)
    files = landing_metadata(lake)
    firsts = files.agg(*[F.min(F.when(F.col("path").endswith(end), F.col("path"))) for end in (".json", ".xml", ".pdf", ".txt")]).first()
    return preview.preview_files(lake, [*user_paths, *[p.removeprefix("/Files/") for p in firsts if p]])


# --- catalog -----------------------------------------------------------------------

def list_tables(spark, tables_dir):
    """Tables of the per-file database from describe output."""
    return catalog.list_tables(table(spark, tables_dir, "table_details"), "hadoop_cat.db")


def table_location(spark, tables_dir):
    """Storage location of every table from describe output."""
    return catalog.table_location(table(spark, tables_dir, "table_details"))


def table_catalog_summary(spark, tables_dir):
    """Column count, type, provider and owner from describe output."""
    return catalog.table_catalog_summary(table(spark, tables_dir, "table_details"))


# --- paging ------------------------------------------------------------------------

def row_count(spark, tables_dir):
    """Rows of a catalog table."""
    return table(spark, tables_dir, "lake_files").agg(F.count(F.lit(1)).alias("total_rows"))


def table_scan(spark, tables_dir):
    """Every stored row of a catalog table."""
    return table(spark, tables_dir, "lake_files")


def page_totals(spark, tables_dir):
    """Total rows and pages for a page size."""
    return paging.page_totals(table(spark, tables_dir, "queue_pushes"), 10)


def page_sorted(spark, tables_dir):
    """One key-ordered page by offset and limit."""
    return paging.page_sorted(table(spark, tables_dir, "queue_pushes"), ["push_id"], page=3, size=10)


def keyset_page(spark, tables_dir):
    """The page after a given key, filtered at the scan."""
    pushes = table(spark, tables_dir, "queue_pushes")
    last = paging.nth_key(pushes, "push_id", 20)
    if last is None:
        return pushes.where(F.lit(False))
    return paging.keyset_page(pushes, "push_id", last, 10)


def row_index_page(spark, tables_dir):
    """One page by stored position without a sort."""
    return paging.row_index_page(table(spark, tables_dir, "queue_pushes"), page=3, size=10)


def page_past_end(spark, tables_dir):
    """The page after the last one, no rows, totals unchanged."""
    return paging.page_past_end(table(spark, tables_dir, "queue_pushes"), 10)


def page_json(spark, tables_dir):
    """A page of rows as JSON records with nulls kept."""
    return paging.page_json(table(spark, tables_dir, "lake_folders"), ["folder"], 1, 10, key="folder")


PAGE_ARG_PAIRS = [("1", "10"), ("2", "10"), ("0", "10"), ("-1", "10"), ("abc", "10"), (" 3 ", "10"),
                  ("1", "0"), ("1", "x"), ("2.5", "10"), (None, None)]


def page_args_check(spark, tables_dir, pairs=None):
    """Validate request-style paging arguments, then size each valid page against lake_folders.

    Arguments are checked before the table is read; the table is counted once
    and only when some pair is valid.
    """
    pairs = PAGE_ARG_PAIRS if pairs is None else pairs
    checked = []
    for page_text, size_text in pairs:
        try:
            checked.append((page_text, size_text, paging.parse_page_args(page_text, size_text)))
        except ValueError:
            checked.append((page_text, size_text, None))
    total = table(spark, tables_dir, "lake_folders").count() if any(c[2] for c in checked) else 0
    rows = []
    for page_text, size_text, parsed in checked:
        if parsed is None:
            rows.append((page_text, size_text, False, None, None))
        else:
            page, size = parsed
            offset = (page - 1) * size
            rows.append((page_text, size_text, True, offset, min(size, max(0, total - offset))))
    return spark.createDataFrame(rows, "page_text string, size_text string, valid boolean, "
                                       "offset_rows bigint, rows_on_page bigint")
