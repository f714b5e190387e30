"""Column expressions over lake paths and file names.

All functions return Spark ``Column`` objects built from built-in SQL
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four formats the intake reads, in the order one intake run takes them.
INGEST_ORDER = ["xml", "json", "csv", "pdf"]
# The same formats in name order, used for listings.
FORMATS = ["csv", "json", "pdf", "xml"]
# Work queue of each format.
QUEUE_OF_FORMAT = {"csv": "csvfiles", "json": "jsonfiles", "xml": "xmlfiles", "pdf": "pdffiles"}

LAKE_ROOT = "/Files"
LANDING_FOLDER = "/Files/multiple_files/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lake_path(path: Column | str) -> Column:
    """Path with scheme and authority removed.

    ``hdfs:///Files/a``, ``hdfs://host:9000/Files/a``, ``file:/Files/a`` and
    ``/Files/a`` all name the same file and become ``/Files/a``.
    """
    return F.regexp_replace(_col(path), r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def parent_folder(path: Column | str) -> Column:
    """Folder holding the file, with its trailing '/'."""
    return F.regexp_replace(_col(path), r"[^/]*$", "")


def file_format(name: Column | str) -> Column:
    """Lower-cased text after the last '.', or the whole lower-cased name without a dot."""
    return F.lower(F.regexp_extract(_col(name), r"[^.]*$", 0))


def queue_of(fmt: Column | str) -> Column:
    """Work queue for a format, null when the intake skips the format."""
    fmt = _col(fmt)
    expr = F.lit(None).cast("string")
    for f, q in QUEUE_OF_FORMAT.items():
        expr = F.when(fmt == f, F.lit(q)).otherwise(expr)
    return expr


def archive_folder_of(path: Column | str) -> tuple[Column, Column]:
    """(format, subfolder) of a path directly in /Files/<f>/ or /Files/<f>/processed/.

    Both are null for any other folder.
    """
    m = r"^/Files/(csv|json|pdf|xml)/(processed/)?[^/]+$"
    p = _col(path)
    hit = p.rlike(m)
    fmt = F.when(hit, F.regexp_extract(p, m, 1))
    sub = F.when(hit, F.when(F.regexp_extract(p, m, 2) == "", F.lit("raw")).otherwise(F.lit("processed")))
    return fmt, sub


def clean_table_name(name: Column | str) -> Column:
    """Safe catalog table name derived from a file name.

    Drop the last extension (unless the dot follows another dot or starts the
    name, so '.csv' keeps 'csv'), delete every character that is not a Unicode
    letter, digit or underscore, and prefix 'tbl_' unless the result starts
    with a letter.  An empty result gives null.
    """
    stem = F.regexp_replace(_col(name), r"(?<=[^.])\.[^.]*$", "")
    kept = F.regexp_replace(stem, r"[^\p{L}\p{N}_]", "")
    return (F.when(kept == "", F.lit(None).cast("string"))
            .when(kept.rlike(r"^\p{L}"), kept)
            .otherwise(F.concat(F.lit("tbl_"), kept)))


def normalise_user_path(raw: Column | str) -> Column:
    """Lake path for a user-given file path, null when it has a '..' segment.

    A leading '/' is added when missing, then '/Files' unless the path is
    '/Files' or lies under '/Files/'.
    """
    raw = _col(raw)
    rooted = F.when(raw.startswith("/"), raw).otherwise(F.concat(F.lit("/"), raw))
    under = F.when((rooted == LAKE_ROOT) | rooted.startswith(LAKE_ROOT + "/"), rooted) \
        .otherwise(F.concat(F.lit(LAKE_ROOT), rooted))
    return F.when(raw.rlike(r"(^|/)\.\.(/|$)"), F.lit(None).cast("string")).otherwise(under)
