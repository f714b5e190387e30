"""Text previews equal plain-Python versions written from their definitions."""

import json
from collections import Counter

import pytest

import brute
from compare import diff, norm
from conftest import data_dir
from lakedesk.plans import jobs, stored

NAMES = ["text_snippet", "text_decode", "text_lines_page", "csv_preview_page", "csv_header_check",
         "json_preview_page", "corrupt_record_report", "doc_pages", "doc_page_range", "file_inventory"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_text_job_equals_brute_force(spark, scale, name):
    folder = data_dir(scale)
    expected = Counter(tuple(norm(x) for x in t) for t in getattr(brute, name)(brute.lake_rows(folder)))
    rows = (getattr(jobs, name, None) or getattr(stored, name))(spark, folder).collect()
    if name == "json_preview_page":
        rows = [(r.path, r.record_no, None if r.record is None else json.dumps(json.loads(r.record), sort_keys=True),
                 r.total_records, r.ok) for r in rows]
    got = Counter(tuple(norm(x) for x in r) for r in rows)
    assert got == expected, diff(got, expected)
