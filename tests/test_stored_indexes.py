"""Indexes and tables that are kept and brought up to date. Files and rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lakedesk.operators import current_table, page_index
from lakedesk.operators.browse import landing_snapshot
from lakedesk.operators.preview import doc_page_index, indexed_pages
from lakedesk.plans import jobs, stored
from lakedesk.sources.archive import LakeFileSystem
from lakedesk.sources.lake import read_landing_log

SCHEMA = "landing_id long, path string, modified_at timestamp, size_bytes long, owner string, content binary"


def lake(spark, rows):
    return spark.createDataFrame([(i, f"hdfs:///Files/multiple_files/{name}", dt.datetime(2025, 1, day), len(content or b""), "a", content) for i, name, day, content in rows], SCHEMA)


def test_page_index_grows_with_its_table(spark, scratch_dir):
    keys = [3 * i for i in range(1005)]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string").repartition(7)
    folder = f"{scratch_dir}/index"
    for rows in (47, 47, 50, 1005, 1005):
        index = page_index.update_index(df.where(F.col("k") < 3 * rows), "k", folder, 10)
        pages = [keys[i:min(i + 10, rows)] for i in range(0, rows, 10)]
        assert sorted(map(tuple, index.collect())) == [(n, page[0], page[-1], len(page)) for n, page in enumerate(pages, 1)]
    assert [r.k for r in page_index.open_page(df, "k", index, 73).collect()] == keys[720:730]
    assert page_index.open_page(df, "k", index, 102).count() == 0
    none = page_index.update_index(df.limit(0), "k", f"{scratch_dir}/none", 10)
    assert none.count() == 0 and page_index.open_page(df, "k", none, 1).count() == 0


def test_indexed_pages_come_from_their_own_bytes(spark, scratch_dir):
    documents = {"long.pdf": b"%PDF-1.4\n" + b"\x0c".join(f"päge {i} ".encode() * (i % 5) for i in range(1000)), "bad.pdf": b"%PDF-1\n\xff\x0c\xe2\x0cx\n", "none.pdf": b"garbled", "bare.pdf": b"%PDF-1", "null.pdf": None}
    for name, content in documents.items():
        os.makedirs(f"{scratch_dir}/Files/multiple_files", exist_ok=True)
        with open(f"{scratch_dir}/Files/multiple_files/{name}", "wb") as fh:
            fh.write(content or b"")
    index = doc_page_index(lake(spark, [(i, name, 1, content) for i, (name, content) in enumerate(documents.items())])).cache()
    places = {}
    for row in index.orderBy("path", "page_no").collect():
        places.setdefault(os.path.basename(row.path), []).append((row.byte_offset, row.n_bytes))
    assert sorted(places) == ["bad.pdf", "bare.pdf", "long.pdf"] and places["bare.pdf"] == [(6, 0)]
    for name in ("bad.pdf", "long.pdf"):
        assert [documents[name][at:at + n] for at, n in places[name]] == documents[name].split(b"\n", 1)[1].split(b"\x0c")
    fs = LakeFileSystem(spark, f"file:{scratch_dir}")
    assert indexed_pages(fs, index, "/Files/multiple_files/long.pdf", 3, 4) == ["päge 2 " * 2, "päge 3 " * 3]
    assert indexed_pages(fs, index, "/Files/multiple_files/long.pdf", 1001, 1002) == []


def test_updates_take_in_new_landings_alone(spark, scratch_dir):
    folder = f"{scratch_dir}/current"
    first = lake(spark, [(1, "a", 5, b"1"), (2, "b", 5, b"22"), (2, "b", 5, b"22"), (3, "b", 2, b"")])
    assert {(r.path[-1], r.change, r.old_landing_id, r.landing_id) for r in current_table.update_current_table(first, folder).collect()} == {("a", "added", None, 1), ("b", "added", None, 2)}
    later = lake(spark, [(9, "a", 4, b"old"), (5, "b", 5, b"5"), (6, "c", 1, None), (4, "b", 5, b"4")])
    assert {(r.path[-1], r.change, r.old_landing_id, r.landing_id) for r in current_table.update_current_table(later, folder).collect()} == {("b", "replaced", 2, 5), ("c", "added", None, 6)}
    assert current_table.update_current_table(later, folder).count() == 0
    wanted = {tuple(r)[:4] for r in landing_snapshot(first.unionByName(later)).collect()}
    assert {tuple(r) for r in current_table.current_table(spark, folder).collect()} == wanted
    current_table.compact(spark, folder, f"{scratch_dir}/small")
    assert {tuple(r) for r in current_table.current_table(spark, f"{scratch_dir}/small").collect()} == wanted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_over_the_lake(spark, scale):
    folder = data_dir(scale)
    changes = stored.snapshot_update(spark, folder).collect()
    current = {r.path: r.landing_id for r in jobs.landing_snapshot(spark, folder).collect()}
    assert changes and all(current[r.path] == r.landing_id and (r.change == "added") == (r.old_landing_id is None) for r in changes)
    content = {r.path: bytes(r.content) for r in read_landing_log(spark, f"{folder}/lake_files.parquet").where("path like '%.pdf'").join(jobs.landing_snapshot(spark, folder).select("landing_id"), "landing_id").selectExpr("regexp_replace(path, '^hdfs://[^/]*', '') path", "content").where("content is not null").collect()}
    texts = {(r.path, r.page_no): r.text for r in jobs.doc_pages(spark, folder).where("page_no is not null").collect()}
    index = stored.doc_page_index(spark, folder).where("path like '%.pdf'").collect()
    assert index and all(content[r.path][r.byte_offset:r.byte_offset + r.n_bytes].decode("utf-8", "replace") == texts[r.path, r.page_no] for r in index)
    assert len(index) == sum(path.endswith(".pdf") for path, _ in texts)
