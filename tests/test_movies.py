"""Typed movies, downloads and text requests, on rows made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from lakedesk.operators import export, movies, preview
from lakedesk.sources.lake import current_files


def test_typed_values(spark):
    cases = {
        "142": (142, 142.0, 142, None), "142 min": (142, None, None, None), "2h 22m": (142, None, None, None),
        "7,4": (None, 7.4, 74, None), "1,234,567": (None, None, 1234567, None), "1.2M": (None, None, 1200000, None),
        "-5": (None, -5.0, -5, None), "99999999999999999999": (None, 1e20, None, None),
        "2019-05-31T10:00:00": (None, None, None, dt.date(2019, 5, 31)), "31/05/2019": (None, None, None, dt.date(2019, 5, 31)),
        "31-05-2019": (None, None, None, dt.date(2019, 5, 31)), "May 3, 2019": (None, None, None, dt.date(2019, 5, 3)),
        "2019-02-30": (None, None, None, None), "31/05-2019": (None, None, None, None), "N/A": (None, None, None, None),
    }
    t = F.col("t")
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", movies.minutes(t).alias("a"), movies.decimal_number(t).alias("b"), movies.whole_number(t).alias("c"), movies.calendar_date(t).alias("d"))
    for r in rows.collect():
        assert (r.a, r.b, r.c, r.d) == cases[r.t], r.t


def test_movies_by_header_name(spark):
    good = '﻿ Views ,title,GENRE,ReleaseDate,Runtime,IMDB Score,Language,AddedDate,Director\n"1,5", A ,,2019-01-02,9,1,en,,x\n\nB\n'
    lacking, empty = "Title,Title,Genre\nC,D,E\n", ""
    files = spark.createDataFrame([(n, t.encode()) for n, t in (("g", good), ("l", lacking), ("e", empty))], "path string, content binary")
    rows = [tuple(r) for r in movies.typed_movies(files).orderBy("record_no").collect()]
    assert rows == [("g", 1, "A", None, dt.date(2019, 1, 2), 9, 1.0, "en", 15, None), ("g", 3) + (None,) * 8]
    reasons = {r.path: r.reason for r in movies.rejected_files(files).collect()}
    assert reasons["l"] == "lacks ReleaseDate, Runtime, IMDB Score, Language, Views, AddedDate; repeats Title"
    assert set(reasons) == {"l", "e"}


def test_download_reads_back(spark, scratch_dir):
    rows = [('a "q", b', None), ("  blank ", "line\nbreak\r\nend"), ("", "␀"), ("", "␀"), ("cr\rcr", "\\")]
    df = spark.createDataFrame(rows, "`x y` string, b string")
    got = [tuple(r.cells) for r in export.read_download(spark, export.download_csv(df, scratch_dir + "/d")).collect()]
    assert sorted(got) == sorted([("x y", "b")] + [(a or "", b or "") for a, b in rows])
    empty = export.read_download(spark, export.download_csv(df.where("false"), scratch_dir + "/e"))
    assert [r.cells for r in empty.collect()] == [["x y", "b"]]


def test_preview_of_named_files_and_plans_without_bytes(spark):
    t = dt.datetime(2025, 1, 1)
    files = {"a.csv": b"x,y\n1,2\n", "b.json": b'{"a": 1}\n2\n', "bad.json": b"{", "c.xml": b"<x/>", "d.pdf": b"%PDF-1\n one\x0ctwo ", "e.txt": b"l1\r\nl2", "n.txt": None}
    lake = spark.createDataFrame([(i, f"hdfs:///Files/in/{n}", t, 1, "o", b) for i, (n, b) in enumerate(files.items())],
                                 "landing_id long, path string, modified_at timestamp, size_bytes long, owner string, content binary")
    got = {r.file_path: tuple(r)[2:] for r in preview.preview_files(lake, [f"in/{n}" for n in files] + ["../x", "in/none"]).collect()}
    assert got["in/a.csv"] == ("csv", [["x", "y"], ["1", "2"]], None, 2)
    assert got["in/b.json"] == ("json", None, '[{"a": 1},2]', 2)
    assert got["in/c.xml"] == ("xml", None, "<x/>", None)
    assert got["in/d.pdf"] == ("pdf", None, "onetwo", 2)
    assert got["in/e.txt"] == ("text", None, "l1\nl2", 2)
    assert all(got[p] == (None,) * 4 for p in ("in/bad.json", "in/n.txt", "../x", "in/none"))
    small = current_files(lake, derived={"n": F.length("content")})
    assert "content" not in small.columns
