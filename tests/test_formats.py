"""Column parsers agree with Spark's own file readers, on hand-written edge files and on every landed file."""

import os

import pytest
from pyspark.sql import functions as F

from lakedesk.functions import formats as FM
from lakedesk.plans.intake import parse_landings

# Edge files made up for the test: short and long rows, quoting, blank lines, byte-order marks,
# garbage and truncated JSON lines, and XML records that are closed by a wrong tag.
CSV_FILES = {
    "plain.csv": "Title,Genre,ReleaseDate,Runtime,IMDB Score,Language,Views,AddedDate\nA,Drama,2019,142,7.4,English,1234,2024-01-01\n",
    "short_long.csv": "Title,Genre,ReleaseDate\nshort\nlong,1,2,3,4,5,6,7,8,9,10\n",
    "quotes.csv": 'Title,Genre\n"B, the ""movie""",8\n"multi\nline",5\n',
    "blank.csv": "\n\nTitle,Genre\n\n  \nx,y\r\nz,w\r\n",
    "bom.csv": "﻿Title,Genre\nq,r",
    "reordered.csv": "Views,Title,IMDB Score\n1,2,3\n",
    "no_header.csv": "a,b,c\nd,e,f\n",
    "only_header.csv": "Title,Genre\n",
    "empty.csv": "",
    "cr_only.csv": "Title\rone\rtwo",
}

JSON_FILES = {
    "good.json": '{"petal.length":1.5,"variety":"a"}\n{"sepal.width":2,"variety":"b"}\n',
    "odd.json": ('{"petal.length":"x","variety":"bad-type"}\n{"variety":"missing","extra":1}\nnot json\n\n'
                 '   \n{"petal.length":2,"variety":5}\n[{"variety":"p"},{"variety":"q"}]\n[]\n[1,2]\n'
                 '{"petal.length":NaN}\n{"petal.length":1.5\n"str"\nnull\r\n'),
    "pretty.json": '[\n  {"variety": "x"}\n]\n',
    "bom.json": '﻿{"variety":"bom"}\n',
    "bad_bytes.json": b'{"variety":"ok"}\n{"variety":"bad\xff"}\n\xfe\xff\n{"variety":"a\xe2\x82"}\r\n{"variety":"after"}\r\n',
}

XML_FILES = {
    "good.xml": ("<?xml version='1.0'?><listings><listing><payment_types> Visa &amp; MC </payment_types>"
                 "<payment_types>Cash</payment_types><zzz>1</zzz><seller_info><seller_name>s</seller_name>"
                 "</seller_info></listing><!-- <listing>x</listing> --><listing><item_info><description>"
                 "<![CDATA[<b>x</b></listing>]]></description></item_info></listing></listings>"),
    "broken_mid.xml": ("<listings><listing><shipping_info>A</shipping_info></listing>"
                       "<listing><shipping_info>B</shipping_info></listin>"
                       "<listing><shipping_info>C</shipping_info></listing></listings>"),
    "broken_end.xml": "<root><listing><shipping_info>A</shipping_info></listing><listing>x</listin></root>",
    "attrs.xml": "<root><listing id='1'><notes>n</notes></listing><listings2/><listing/></root>",
}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body if isinstance(body, bytes) else body.encode("utf-8"))


def _as_listing(spark, folder):
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("path"), F.regexp_extract("path", r"[^/]*$", 0).alias("name"),
                        F.xxhash64("path").alias("landing_id"), "content")


def _same(spark, by_reader, by_column, key):
    def rows(df):
        cols = [c for c in df.columns if c not in (key, "_landing_id")]
        return sorted((r[0], r[1]) for r in df.select(key, F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))).collect())
    return rows(by_reader), rows(by_column)


def test_csv_parser_matches_reader(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    _write(folder, CSV_FILES)
    reader = spark.read.schema(FM.CSV_SCHEMA).option("header", True).csv(folder) \
        .withColumn("f", F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0))
    listing = _as_listing(spark, folder)
    column = parse_landings(listing, "csv").join(
        listing.select(F.col("landing_id").alias("_landing_id"), F.col("name").alias("f")), "_landing_id")
    a, b = _same(spark, reader, column, "f")
    assert a == b


def test_json_parser_matches_reader(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "json")
    _write(folder, JSON_FILES)
    reader = spark.read.schema(FM.JSON_SCHEMA).json(folder) \
        .withColumn("f", F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0))
    listing = _as_listing(spark, folder)
    column = parse_landings(listing, "json").join(
        listing.select(F.col("landing_id").alias("_landing_id"), F.col("name").alias("f")), "_landing_id")
    a, b = _same(spark, reader, column, "f")
    assert a == b


def test_xml_parser_matches_reader(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "xml")
    _write(folder, XML_FILES)
    reader = spark.read.format("xml").option("rowTag", "listing").schema(FM.XML_SCHEMA).load(folder) \
        .withColumn("f", F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0))
    listing = _as_listing(spark, folder)
    column = parse_landings(listing, "xml").join(
        listing.select(F.col("landing_id").alias("_landing_id"), F.col("name").alias("f")), "_landing_id")
    a, b = _same(spark, reader, column, "f")
    assert a == b


def test_document_head_and_pages(spark):
    # Paged documents made up for the test.
    texts = ["%PDF-1.4\n  one\n\fTWO\f3", "%PDF-1.7\n\f\fthird", "%PDF-1.7", "not a document", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(FM.document_pages(F.col("t")).alias("p"), FM.document_head(F.col("t")).alias("h")).collect()
    assert [r.p for r in rows] == [["  one\n", "TWO", "3"], ["", "", "third"], [""], None, None, None]
    assert [r.h for r in rows] == ["  one\nTWO", "", "", None, None, None]


def test_pluggable_page_splitter(spark):
    from lakedesk.plans.intake import parse_landings
    # Documents made up for the test, pages separated by a custom marker.
    files = spark.createDataFrame([(1, "a.pdf", b"p1<page>p2<page>p3"), (2, "b.pdf", None)],
                                  "landing_id bigint, name string, content binary")
    rows = parse_landings(files, "pdf", pages=lambda t: F.split(t, "<page>")).orderBy("_landing_id").collect()
    assert [(r.PDF_NAME, r.PDF_TEXT) for r in rows] == [("a.pdf", "p1p2"), ("b.pdf", None)]


def test_native_readers_and_catalog_helpers(spark, scratch_dir):
    from lakedesk.operators import catalog
    from lakedesk.session import iceberg_hadoop_catalog
    from lakedesk.sources import readers
    _write(os.path.join(scratch_dir, "c"), {"a.csv": CSV_FILES["short_long.csv"]})
    rows = readers.read_format(spark, "csv", os.path.join(scratch_dir, "c")).collect()
    assert [(r.Title, r.Genre, r.ReleaseDate) for r in rows] == [("short", None, None), ("long", "1", "2")]
    assert all(r.source_file.endswith("/a.csv") for r in rows)
    _write(os.path.join(scratch_dir, "d"), {"x.pdf": "%PDF-1.5\none\ftwo\fthree", "y.pdf": "garbage"})
    docs = sorted(tuple(r) for r in readers.read_documents(spark, os.path.join(scratch_dir, "d")).collect())
    assert docs == [("x.pdf", "onetwo"), ("y.pdf", None)]
    conf = iceberg_hadoop_catalog("hadoop_cat", "hdfs://nn:9000/warehouse")
    assert conf["spark.sql.catalog.hadoop_cat.type"] == "hadoop"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS live_probe LOCATION '{scratch_dir}/wh'")
    spark.createDataFrame([(1,)], "a int").write.saveAsTable("live_probe.t1")
    assert [r.tableName for r in catalog.live_tables(spark, "live_probe").collect()] == ["t1"]
    loc = catalog.live_location(spark, "live_probe.t1").first()
    assert loc.location.endswith("/wh/t1")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsers_equal_file_readers_on_every_landing_file(spark, scratch_dir, scale):
    from collections import Counter

    from conftest import data_dir
    from lakedesk.sources.lake import landing_files, read_landing_log
    lake = read_landing_log(spark, f"{data_dir(scale)}/lake_files.parquet")
    files = landing_files(lake, formats=["csv", "json", "xml"]).where(F.col("content").isNotNull())
    written = {}
    for r in files.select("landing_id", "format", "content").toLocalIterator():
        folder = os.path.join(scratch_dir, r.format)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{r.landing_id}.{r.format}"), "wb") as fh:
            fh.write(bytes(r.content))
        written[r.format] = written.get(r.format, 0) + 1
    lid = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)\.[a-z]+$", 1).cast("long").alias("_landing_id")
    readers = {
        "csv": spark.read.schema(FM.CSV_SCHEMA).option("header", True).csv(os.path.join(scratch_dir, "csv")),
        "json": spark.read.schema(FM.JSON_SCHEMA).json(os.path.join(scratch_dir, "json")),
        "xml": spark.read.format("xml").option("rowTag", "listing").schema(FM.XML_SCHEMA)
        .load(os.path.join(scratch_dir, "xml")),
    }
    for fmt, reader in readers.items():
        by_reader = reader.select(lid, "*")
        by_column = parse_landings(files.where(F.col("format") == fmt), fmt)

        def rows(df):
            cols = [F.col(f"`{c}`") for c in df.columns if c != "_landing_id"]
            return Counter((r[0], r[1]) for r in df.select("_landing_id", F.to_json(F.struct(*cols))).collect())

        assert written.get(fmt, 0) > 0
        assert rows(by_column) == rows(by_reader), fmt


def test_corrupt_record_report_flags_bad_bytes(spark):
    import datetime as dt

    from lakedesk.operators.preview import corrupt_record_report
    # A JSON-lines file made up for the test: a good line, a line with an invalid byte, garbage, a blank line.
    body = b'{"variety":"ok"}\n{"variety":"bad\xff"}\r\nnot json\n\n[{"variety":"x"}]\n'
    lake = spark.createDataFrame([(1, "/Files/multiple_files/m.json", dt.datetime(2025, 1, 1), len(body), "t", body)],
                                 "landing_id bigint, path string, modified_at timestamp, size_bytes bigint, "
                                 "owner string, content binary")
    rows = sorted((r.line_no, r.line) for r in corrupt_record_report(lake).collect())
    assert rows == [(2, '{"variety":"bad�"}\r'), (3, "not json")]


def test_reader_lines_split_a_text_once(spark):
    from lakedesk.functions.text import split_reader_lines
    texts = {"": [], "\n": [""], "a\n\r": ["a", ""], "a\r\n": ["a"], "\r\nb": ["", "b"], "a\rb\n\n": ["a", "b", ""]}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    lines = split_reader_lines(frame.t)
    assert {r.t: r.lines for r in frame.select("t", lines.alias("lines")).collect()} == texts
    assert str(lines).count("split(") == 1
