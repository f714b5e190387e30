"""Page-wise previews of landed files, one distributed job per folder.

Each function takes the lake in landing-log shape, resolves the current
landing files and previews every file of the relevant format at once, one
row per file (or per shown line/record).  Page numbers are 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedesk.functions import formats as FM
from lakedesk.functions.json_documents import json_documents as documents_of
from lakedesk.functions.json_documents import json_fields as fields_of
from lakedesk.functions.paths import FORMATS, LANDING_FOLDER, file_format, file_name, lake_path, normalise_user_path
from lakedesk.functions.records import csv_first_record, csv_records_page, json_values_page, py_strip
from lakedesk.functions.text import (ceil_div, decode_utf8, lf_line_count, split_lf, split_universal,
                                     strip_blanks)
from lakedesk.sources.archive import LakeFileSystem
from lakedesk.sources.lake import current_files, landing_files


def _check_page(page: int, size: int) -> None:
    if not isinstance(page, int) or not isinstance(size, int) or page < 1 or size < 1:
        raise ValueError(f"page and page size must be integers >= 1, got page={page!r} size={size!r}")


def _of_format(lake: DataFrame, fmt: str | None, **values: Column) -> DataFrame:
    """``path`` of the landing files of one format (``None``: every other format) and ``values`` computed from ``text``.

    ``text`` is the decoded content.  The values take its place before the
    current files are resolved, so only they are moved between tasks.
    """
    decoded = lake.withColumn("text", decode_utf8("content"))
    files = landing_files(decoded, formats=FORMATS if fmt is None else [fmt], exclude=fmt is None, derived=values)
    return files.select("path", *values)


def size_or_null(arr: Column | str) -> Column:
    """Length of an array; null for a null array whatever the session's size-of-null setting."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.when(arr.isNotNull(), F.size(arr))


def xml_preview(lake: DataFrame) -> DataFrame:
    """Whole text of every landed XML file, not paged."""
    return _of_format(lake, "xml", content=F.col("text"))


def text_snippet(lake: DataFrame, chars: int = 1000) -> DataFrame:
    """First ``chars`` characters and the character count of files of other formats."""
    return _of_format(lake, None, snippet=F.left("text", F.lit(chars)), n_chars=F.length("text").cast("long"))


def line_count(lake: DataFrame) -> DataFrame:
    """Lines (split at LF) of each landed CSV file; null for unreadable files."""
    return _of_format(lake, "csv", n_lines=lf_line_count(F.col("text")))


def text_lines_page(lake: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """A page of text lines of every landed file of another format, with the line total."""
    _check_page(page, size)
    lines = split_universal(F.col("text"))
    return _of_format(lake, None, content=F.array_join(F.slice(lines, (page - 1) * size + 1, size), "\n"),
                      total_lines=F.when(F.col("text").isNotNull(), F.size(lines)).cast("long"))


def search_files(lake: DataFrame, term: str) -> DataFrame:
    """Every line of every current file that contains ``term``, ignoring case: ``path, line_no, line``.

    Lines are those of ``text_lines_page``, counted from 1 with empty ones.
    """
    wanted = F.lower(F.lit(term))
    numbered = F.transform(split_universal(F.col("text")), lambda line, i: F.struct((i + 1).cast("long").alias("line_no"), line.alias("line")))
    found = F.when(F.lower("text").contains(wanted), F.filter(numbered, lambda n: F.lower(n["line"]).contains(wanted)))
    files = current_files(lake.withColumn("text", decode_utf8("content")), derived={"found": found})
    return files.select("path", F.explode("found").alias("n")).select("path", "n.*")


def csv_view_page(lake: DataFrame, page: int = 1, size: int = 100) -> DataFrame:
    """Naive CSV viewer: header line, then a page of data lines split at every comma.

    Data lines are numbered from 1 after the header; quotes are not honoured.
    Pages hold ``size`` data lines each.
    """
    _check_page(page, size)
    lines = split_lf(F.col("text"))
    n_data = F.greatest(F.size(lines) - 1, F.lit(0))
    files = _of_format(lake, "csv", total_pages=ceil_div(n_data, size), lines=F.slice(lines, 2 + (page - 1) * size, size))
    shown = files.select("path", "total_pages", F.posexplode("lines").alias("pos", "line"))
    return shown.select(
        "path",
        (F.col("pos") + (page - 1) * size + 1).cast("long").alias("line_no"),
        F.split(strip_blanks(F.col("line")), ",", -1).alias("cells"),
        "total_pages",
    )


def csv_preview_page(lake: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """RFC 4180 records of every landed CSV file, page by page; the header is record 0."""
    _check_page(page, size)
    start = (page - 1) * size
    paged = _of_format(lake, "csv", p=csv_records_page(F.col("text"), start, size))
    return paged.select(
        "path",
        F.posexplode("p.records").alias("pos", "cells"),
        F.col("p.total").alias("total_records"),
    ).select("path", (F.col("pos") + start).cast("long").alias("record_no"), "cells", "total_records")


def csv_header_check(lake: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Compare each landed CSV file's header with the declared column order."""
    declared = columns or FM.CSV_COLUMNS
    with_header = _of_format(lake, "csv", header=csv_first_record(F.regexp_replace("text", "^\ufeff", "")))
    want = F.array(*[F.lit(c) for c in declared])
    same_set = (F.size("header") == len(declared)) & \
        (F.array_sort("header") == F.array_sort(want))
    status = (F.when(F.col("header").isNull(), F.lit("missing"))
              .when(F.col("header") == want, F.lit("ok"))
              .when(same_set, F.lit("reordered"))
              .otherwise(F.lit("different")))
    return with_header.select("path", "header", status.alias("status"))


def json_preview_page(lake: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """Parsed JSON values of every landed JSON-lines file, page by page.

    A file with any line that is not JSON gives one row with ``ok`` false.
    """
    _check_page(page, size)
    start = (page - 1) * size
    paged = _of_format(lake, "json", p=json_values_page(F.col("text"), start, size))
    good = paged.where(F.col("p.ok")).select(
        "path", F.posexplode("p.records").alias("pos", "record"), F.col("p.total").alias("total_records"))
    good = good.select("path", (F.col("pos") + start + 1).cast("long").alias("record_no"), "record",
                       "total_records", F.lit(True).alias("ok"))
    bad = paged.where(~F.col("p.ok")).select(
        "path", F.lit(None).cast("long").alias("record_no"), F.lit(None).cast("string").alias("record"),
        F.lit(None).cast("long").alias("total_records"), F.lit(False).alias("ok"))
    return good.unionByName(bad)


def json_documents(lake: DataFrame) -> DataFrame:
    """Every JSON document of the landed JSON files, however they are laid out, indented and numbered from 1."""
    files = _of_format(lake, "json", documents=documents_of(F.col("text")))
    return files.select("path", F.posexplode("documents").alias("pos", "document")).select("path", (F.col("pos") + 1).cast("long").alias("doc_no"), "document")


def json_fields(lake: DataFrame) -> DataFrame:
    """Every field that occurs in landed JSON files, with its value types: values of that type, and files that have one."""
    found = _of_format(lake, "json", fields=fields_of(F.col("text"))).select("path", F.explode("fields").alias("f")).select("f.*")
    return found.groupBy("field", "type").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_files"))


def corrupt_record_report(lake: DataFrame) -> DataFrame:
    """Lines of landed JSON-lines files that the JSON reader takes as corrupt records.

    Lines are numbered from 1 at LF breaks; blank lines are skipped but
    numbered.  The quarantined line is kept as stored.
    """
    def corrupt(line: Column) -> Column:
        body = F.regexp_replace(F.regexp_replace(line["line"], "^\ufeff", ""), "\r$", "")
        return ~FM.json_line_is_blank(body) & (~line["valid"] | FM.json_parse(body).isNull())

    numbered = F.transform(FM.json_checked_lines(F.col("content"), lf_only=True),
                           lambda line, i: F.struct((i + 1).cast("long").alias("line_no"), line["line"].alias("line"), line["valid"].alias("valid")))
    return _of_format(lake, "json", bad=F.filter(numbered, corrupt)).select("path", F.explode("bad").alias("b")).select("path", "b.line_no", "b.line")


def doc_pages(lake: DataFrame) -> DataFrame:
    """One row per page of every landed paged document (page_no from 1).

    Files that are not documents give one row with null page_no and text.
    """
    files = _of_format(lake, "pdf", readable=F.col("text").isNotNull(), pages=FM.document_pages(F.col("text"))).where("readable")
    return files.select("path", F.posexplode_outer("pages").alias("pos", "text")).select(
        "path", (F.col("pos") + 1).cast("int").alias("page_no"), "text")


def doc_page_index(lake: DataFrame) -> DataFrame:
    """Where each page of every landed paged document lies in its file: ``path, page_no, byte_offset, n_bytes``."""
    stored = F.decode("content", "ISO-8859-1")  # one character for each byte
    start = F.instr(stored, "\n")
    body = F.when(start > 0, F.substring(stored, start + 1, F.length(stored))).otherwise(F.lit(""))
    sizes = F.when(FM.is_document(F.col("text")), F.transform(F.split(body, FM.PAGE_BREAK, -1), F.length))
    files = _of_format(lake, "pdf", start=F.when(start > 0, start).otherwise(F.length(stored)), sizes=sizes)
    pages = files.select("path", "start", F.posexplode("sizes").alias("pos", "n_bytes"))
    before = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("start") + F.coalesce(F.sum(F.col("n_bytes") + 1).over(before), F.lit(0))
    return pages.select("path", (F.col("pos") + 1).cast("int").alias("page_no"), offset.cast("long").alias("byte_offset"), F.col("n_bytes").cast("long").alias("n_bytes"))


def indexed_pages(fs: LakeFileSystem, index: DataFrame, path: str, first: int, last: int) -> list[str]:
    """Pages ``first`` to ``last`` of one document, read from their own bytes alone; ``index`` is that of ``doc_page_index``."""
    places = index.where((F.col("path") == path) & F.col("page_no").between(first, last)).orderBy("page_no").collect()
    if not places:
        return []
    start = places[0].byte_offset
    read = fs.read_bytes(path, start, places[-1].byte_offset + places[-1].n_bytes - start)
    return [read[p.byte_offset - start:p.byte_offset - start + p.n_bytes].decode("utf-8", "replace") for p in places]


def doc_page_range(lake: DataFrame, page: int = 2, size: int = 2) -> DataFrame:
    """A range of pages of each landed paged document as one trimmed text, with its page count."""
    _check_page(page, size)
    pages = FM.document_pages(F.col("text"))
    return _of_format(lake, "pdf", content=py_strip(F.array_join(F.slice(pages, (page - 1) * size + 1, size), "")),
                      total_pages=size_or_null(pages).cast("long"))


def preview_file(lake: DataFrame, user_path: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of one file named by a user-given path, in the form its extension calls for.

    The path is turned into a lake path under /Files (parent references are
    refused with ``ValueError``); the file's current version is previewed as
    ``file_preview_page`` previews landing files.
    """
    spark = lake.sparkSession
    target = spark.range(1).select(normalise_user_path(F.lit(user_path))).first()[0]
    if target is None:
        raise ValueError(f"refused path {user_path!r}")
    folder = target.rsplit("/", 1)[0] + "/"
    one = lake.where(lake_path(F.col("path")) == F.lit(target))
    return file_preview_page(one, page, size, folder=folder)


def file_preview_page(lake: DataFrame, page: int = 1, size: int = 10, folder: str = LANDING_FOLDER) -> DataFrame:
    """One page of every landing file in the form its extension calls for.

    csv: RFC 4180 records (each item a JSON array of cells); json: values;
    pdf: the page range as one text; xml: the whole text, not paged; other
    formats: text lines.  One row per file: path, format, page, page_size,
    total (records, values, pages or lines; null when unreadable), ok, and
    items, the shown items as text.
    """
    _check_page(page, size)
    start = (page - 1) * size
    fmt = file_format(file_name(lake_path(F.col("path"))))
    kind = F.when(fmt.isin(FORMATS), fmt).otherwise(F.lit("other"))
    # One pass: each helper sees text of its own format only (null for the rest).
    parsed = lake.withColumn("text", decode_utf8("content")).withColumns({
        "k": kind,
        "csv_p": csv_records_page(F.when(fmt == "csv", F.col("text")), start, size),
        "json_p": json_values_page(F.when(fmt == "json", F.col("text")), start, size),
        "pages": F.when(fmt == "pdf", FM.document_pages(F.col("text"))),
        "lines": F.when(kind == "other", split_universal(F.col("text"))),
    })
    readable = F.col("text").isNotNull()
    k = F.col("k")
    total = (F.when(k == "csv", F.col("csv_p.total"))
             .when(k == "json", F.col("json_p.total"))
             .when(k == "pdf", size_or_null("pages"))
             .when(k == "xml", F.when(readable, F.lit(1)))
             .otherwise(size_or_null("lines")))
    ok = (F.when(k == "json", F.coalesce(F.col("json_p.ok"), F.lit(False)))
          .when(k == "pdf", F.col("pages").isNotNull())
          .otherwise(readable))
    items = (F.when(k == "csv", F.transform("csv_p.records", lambda r: F.to_json(r)))
             .when(k == "json", F.col("json_p.records"))
             .when(k == "pdf", F.when(F.col("pages").isNotNull(),
                                      F.array(py_strip(F.array_join(F.slice("pages", start + 1, size), "")))))
             .when(k == "xml", F.when(readable, F.array("text")))
             .otherwise(F.when(readable, F.slice("lines", start + 1, size))))
    values = {"kind": k, "total": F.when(readable, total).cast("long"), "ok": ok, "items": items}
    return landing_files(parsed, landing=folder, derived=values).select(
        "path", F.col("kind").alias("format"), F.lit(page).alias("page"), F.lit(size).alias("page_size"), "total", "ok", "items")


def preview_files(lake: DataFrame, user_paths: list[str], size: int = 10) -> DataFrame:
    """The first page of each file that a user names, in the form its extension calls for.

    ``rows`` holds the records of a CSV file; ``content`` the values of a
    JSON-lines file as one array, the whole text of an XML file, pages of a
    document, or lines of any other file.  A refused path, a missing or
    unreadable file, or one that is not what its extension says has none.
    """
    asked = lake.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(user_paths)], "file_path string") \
        .select("file_path", normalise_user_path("file_path").alias("path"))
    paths = [r.path for r in asked.where("path is not null").select("path").distinct().collect()]
    files = current_files(lake, F.col("path").isin(paths)).select("path", file_format(file_name("path")).alias("format"), decode_utf8("content").alias("text"))
    kind = F.when(F.col("format").isin(FORMATS), F.col("format")).otherwise(F.lit("text"))

    def of(fmt: str) -> Column:
        return F.when(kind == fmt, F.col("text"))

    parsed = files.select("path", kind.alias("kind"), "text", csv_records_page(of("csv"), 0, size).alias("csv"),
                          json_values_page(of("json"), 0, size).alias("json"), FM.document_pages(of("pdf")).alias("pages"),
                          split_universal(of("text")).alias("lines"))
    k = F.col("kind")
    content = (F.when(k == "json", F.concat(F.lit("["), F.array_join("json.records", ","), F.lit("]")))
               .when(k == "xml", F.col("text")).when(k == "pdf", py_strip(F.array_join(F.slice("pages", 1, size), "")))
               .when(k == "text", F.array_join(F.slice("lines", 1, size), "\n")))
    total = F.coalesce("csv.total", "json.total", size_or_null("pages").cast("long"), size_or_null("lines").cast("long"))
    shown = parsed.select("path", k.alias("type"), F.col("csv.records").alias("rows"), content.alias("content"), total.alias("total")) \
        .where(F.col("rows").isNotNull() | F.col("content").isNotNull())
    return asked.join(shown, "path", "left").select("file_path", "path", "type", "rows", "content", "total")
