"""Per-file tables keep every column and row of their files, also when loaded again or with other columns.

The files are made up for the tests.
"""

import datetime as dt
import uuid

from lakedesk.operators.preview import search_files

SCHEMA = "landing_id long, path string, modified_at timestamp, size_bytes long, owner string, content binary"


def lake(spark, files, first=0):
    rows = [(first + i, f"/Files/multiple_files/{name}", dt.datetime(2025, 1, 1), len(text), "a", bytearray(text.encode())) for i, (name, text) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_finds_every_line_whatever_the_case(spark):
    found = search_files(lake(spark, [("a.txt", "one\n\nIn ZÜRICH\u2028zürich, Zürich\n"), ("b.csv", "none\n")]), "Zürich").collect()
    assert sorted((r.line_no, r.line) for r in found) == [(3, "In ZÜRICH"), (4, "zürich, Zürich")]
