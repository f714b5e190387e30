"""Intake runs on a small lake built here: counts, archive moves, reruns, resume, stream restart."""

import datetime as dt
import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakedesk.plans import intake, queue_intake, roundtrip
from lakedesk.sources.archive import LakeFileSystem
from lakedesk.sources.lake import listed_paths, read_folder, still_listed
from lakedesk.sources.tables import TableSpace
from lakedesk.streaming import intake_stream

T0 = dt.datetime(2025, 1, 1)

# File contents made up for the test.
CSV_A = b"Title,Genre,ReleaseDate,Runtime,IMDB Score,Language,Views,AddedDate\nA,Drama,2019,142,7.4,en,1,x\nB,,,,,,,\n"
CSV_OLD = b"Title\nold\nold\nold\n"
CSV_UPPER = b"\xef\xbb\xbfTitle,Genre\r\n\"q, \"\"x\"\"\",g\r\n"
CSV_DOTLESS = b"Title\n"
JSON_B = b'{"sepal.length": 5.1, "variety": "Setosa"}\nnot json\n\n[{"variety": "a"}, {"variety": "b"}]\n'
XML_C = (b"<listings><listing><seller_info><seller_name>s1</seller_name></seller_info></listing>"
         b"<listing><payment_types>Visa &amp; MC</payment_types></listing></listings>")
PDF_D = "%PDF-1.7\n  page one\n\fpage two\fpage three".encode()
PDF_E = b"\x00\x9fgarbled"
TEXT_G = b"just text\n"
ARCHIVED = b"Title\narchived before\n"

LANDINGS = [
    (1, "/Files/multiple_files/a.csv", T0, CSV_OLD),
    (2, "hdfs:///Files/multiple_files/a.csv", T0 + dt.timedelta(days=1), CSV_A),
    (2, "hdfs:///Files/multiple_files/a.csv", T0 + dt.timedelta(days=1), CSV_A),
    (3, "hdfs://namenode.lake.invalid:9000/Files/multiple_files/A.CSV", T0, CSV_UPPER),
    (4, "/Files/multiple_files/csv", T0, CSV_DOTLESS),
    (5, "/Files/multiple_files/b.json", T0, JSON_B),
    (6, "/Files/multiple_files/c.xml", T0, XML_C),
    (7, "/Files/multiple_files/d.pdf", T0, PDF_D),
    (8, "/Files/multiple_files/e.pdf", T0, PDF_E),
    (9, "/Files/multiple_files/f.pdf", T0, None),
    (10, "/Files/multiple_files/g.txt", T0, TEXT_G),
    (11, "/Files/csv/a.csv", T0, ARCHIVED),
]
EXPECTED_ROWS = {"csv": 3, "json": 4, "xml": 2, "pdf": 3}
EXPECTED_FILES = {"csv": 3, "json": 1, "xml": 1, "pdf": 3}
EXPECTED_ARCHIVED = {"csv": 3, "json": 1, "xml": 1, "pdf": 2}


def build_lake(spark, root):
    rows = [(i, p, t, None if c is None else len(c), "tester", c) for i, p, t, c in LANDINGS]
    lake = spark.createDataFrame(rows, "landing_id bigint, path string, modified_at timestamp, size_bytes bigint, "
                                       "owner string, content binary")
    current = {}
    for i, p, t, c in LANDINGS:
        lp = "/" + p.split("/", 3)[3] if "://" in p else p
        if lp not in current or (t, i) > current[lp][0]:
            current[lp] = ((t, i), c)
    for lp, (_, c) in current.items():
        os.makedirs(os.path.dirname(root + lp), exist_ok=True)
        with open(root + lp, "wb") as fh:
            fh.write(c or b"")
    return lake


@pytest.fixture()
def lake_env(spark, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    lake = build_lake(spark, root)
    run = uuid.uuid4().hex[:8]
    tables = TableSpace(spark, "hadoop_cat.db_name", physical=f"db_name_{run}",
                        location=os.path.join(scratch_dir, "warehouse"))
    return lake, tables, LakeFileSystem(spark, "file:" + root), root


def report(df):
    return {r["format"]: r for r in df.collect()}


def table_rows(tables):
    out = {}
    for fmt in ["csv", "json", "xml", "pdf"]:
        t = tables.read(intake.table_of(fmt))
        out[fmt] = Counter(tuple(r) for r in t.drop(intake.PROVENANCE, intake.RUN).collect())
    return out


def test_ingest_all_counts_moves_and_rerun(spark, lake_env):
    lake, tables, fs, root = lake_env
    first = report(intake.ingest_all(spark, lake, tables, fs))
    assert [r for r in first] == ["xml", "json", "csv", "pdf"]
    for fmt in EXPECTED_ROWS:
        assert first[fmt]["n_files"] == EXPECTED_FILES[fmt]
        assert first[fmt]["n_rows"] == EXPECTED_ROWS[fmt]
        assert first[fmt]["n_archived"] == EXPECTED_ARCHIVED[fmt]
    # Skipped and unreadable files stay; the archived file that was there keeps its bytes.
    left = sorted(os.listdir(os.path.join(root, "Files", "multiple_files")))
    assert left == ["f.pdf", "g.txt"]
    with open(os.path.join(root, "Files", "csv", "a.csv"), "rb") as fh:
        assert fh.read() == ARCHIVED
    assert sorted(os.listdir(os.path.join(root, "Files", "csv"))) == ["A.CSV", "a-2.csv", "a.csv", "csv"]
    log = tables.read(intake.ARCHIVE_LOG).where(F.col("clash")).select("path", "final").collect()
    assert [(r.path, r.final) for r in log] == [("/Files/multiple_files/a.csv", "/Files/csv/a-2.csv")]
    again = report(intake.ingest_all(spark, lake, tables, fs))
    assert all(again[f]["n_rows"] == 0 and again[f]["n_archived"] == 0 and again[f]["status"] == "ok" for f in again)
    relisted = still_listed(lake, read_folder(spark, "file:" + root, "/Files/multiple_files"))
    second = report(intake.ingest_all(spark, relisted, tables, fs))
    assert all(second[f]["n_rows"] == 0 and second[f]["n_archived"] == 0 for f in second)
    pdf = {r.PDF_NAME: r.PDF_TEXT for r in tables.read("pdf_table").collect()}
    assert pdf == {"d.pdf": "  page one\npage two", "e.pdf": None, "f.pdf": None}
    errors = {r.path: r.reason for r in tables.read(intake.PDF_ERRORS).collect()}
    assert errors == {"/Files/multiple_files/e.pdf": "not a paged document",
                      "/Files/multiple_files/f.pdf": "unreadable file"}


@pytest.mark.parametrize("stop_at", [("xml", "appended"), ("csv", "appended"), ("pdf", "archived")])
def test_resume_after_stop_equals_one_run(spark, scratch_dir, stop_at):
    results = []
    for interrupted in (False, True):
        root = os.path.join(scratch_dir, f"lake{interrupted}")
        lake = build_lake(spark, root)
        tables = TableSpace(spark, "hadoop_cat.db_name", physical=f"r_{uuid.uuid4().hex[:8]}",
                            location=os.path.join(scratch_dir, f"wh{interrupted}"))
        fs = LakeFileSystem(spark, "file:" + root)
        if interrupted:
            def stop(fmt, stage):
                if (fmt, stage) == stop_at:
                    raise intake.RunStopped("stop")
            with pytest.raises(intake.RunStopped):
                intake.ingest_all(spark, lake, tables, fs, hook=stop)
            lake = still_listed(lake, read_folder(spark, "file:" + root, "/Files/multiple_files"))
        intake.ingest_all(spark, lake, tables, fs)
        results.append((table_rows(tables), sorted(os.listdir(os.path.join(root, "Files", "multiple_files")))))
    assert results[0] == results[1]


def test_a_second_run_stages_nothing_and_logs_moves_that_a_crash_left_out(spark, lake_env):
    lake, tables, fs, root = lake_env
    log_moves = intake._flush

    def crash(tables, entries):
        if entries:
            raise intake.RunStopped("stopped between the moves and their log")

    intake._flush = crash
    try:
        with pytest.raises(intake.RunStopped):
            intake.ingest_all(spark, lake, tables, fs, order=["csv"])
    finally:
        intake._flush = log_moves
    assert not os.path.exists(f"{root}/Files/multiple_files/a.csv")
    again = report(intake.ingest_all(spark, lake, tables, fs))
    assert again["csv"].n_rows == again["csv"].n_archived == 0 and again["csv"].n_files == EXPECTED_FILES["csv"]
    moves = {r.landing_id: r for r in tables.read(intake.ARCHIVE_LOG).where("moved and format = 'csv'").collect()}
    assert sorted(moves) == [2, 3, 4] and moves[2].clash and all(os.path.exists(root + r.final) for r in moves.values())
    staged, folder = intake.stage_landing_files(spark, lake, finished=intake.finished_landings(tables, True))
    assert staged.where("content is not null").count() == 0


def test_failing_format_does_not_stop_the_others(spark, lake_env):
    lake, tables, fs, root = lake_env

    def fail_json(fmt, stage):
        if (fmt, stage) == ("json", "appended"):
            raise RuntimeError("json table unavailable")

    rep = report(intake.ingest_all(spark, lake, tables, fs, hook=fail_json))
    assert rep["json"]["status"] == "failed"
    assert rep["csv"]["n_rows"] == EXPECTED_ROWS["csv"] and rep["pdf"]["n_rows"] == EXPECTED_ROWS["pdf"]


def test_stream_restart_equals_uninterrupted(spark, scratch_dir):
    lake = build_lake(spark, os.path.join(scratch_dir, "lake"))
    source = os.path.join(scratch_dir, "arrivals")
    lake.repartitionByRange(4, "landing_id").write.parquet(source)
    outcomes = []
    for stops in ([], [("json", 0), ("pdf", 1)]):
        tables = TableSpace(spark, "hadoop_cat.db_name", physical=f"s_{uuid.uuid4().hex[:8]}",
                            location=os.path.join(scratch_dir, f"wh{len(stops)}"))
        pending = list(stops)

        def hook(fmt, batch_id):
            if pending and (fmt, batch_id) == pending[0]:
                pending.pop(0)
                raise RuntimeError("stopped")

        for _ in range(len(stops) + 1):
            q = intake_stream.start_stream_intake(spark, source, tables, os.path.join(scratch_dir, f"ck{len(stops)}"),
                                                  max_files_per_trigger=1, hook=hook)
            try:
                q.awaitTermination()
                break
            except Exception:
                continue
        rep = sorted(tuple(r) for r in intake_stream.stream_report(tables).collect())
        outcomes.append((rep, table_rows(tables)))
    assert outcomes[0] == outcomes[1]
    ids = [r[0] for r in outcomes[0][0]]
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    by_id = {r[0]: r[2] for r in outcomes[0][0]}
    assert by_id[1] == 3 and by_id[2] == 2 and by_id[9] == 0


def test_queue_ingest_statuses(spark, lake_env):
    lake, tables, fs, root = lake_env
    pushes = spark.createDataFrame([
        (1, "csvfiles", "a.csv", T0, 1), (2, "csvfiles", "a.csv", T0 + dt.timedelta(seconds=5), 2),
        (3, "pdffiles", "f.pdf", T0, 3), (6, "pdffiles", "f.pdf", T0, 3), (4, "jsonfiles", "never.json", T0, 4), (5, "xmlfiles", "c.xml", T0, 5),
    ], "push_id bigint, queue string, file_name string, pushed_at timestamp, request_id bigint")
    rep = {r.push_id: (r.status, r.n_rows) for r in queue_intake.queue_ingest(spark, pushes, lake, tables, fs).collect()}
    assert rep == {1: ("missing", 0), 2: ("ingested", 2), 3: ("unreadable", 0), 4: ("missing", 0),
                   5: ("ingested", 2), 6: ("unreadable", 0)}
    assert [r.reason for r in tables.read(intake.PDF_ERRORS).collect()] == ["unreadable file"]


def test_moving_a_vanished_file_is_no_failure(spark, lake_env):
    _, _, fs, _ = lake_env
    assert fs.move("/Files/multiple_files/gone.csv", "/Files/csv/gone.csv", 1).error == "source missing"


def test_roundtrip_keeps_awkward_text(spark, scratch_dir):
    # Names made up for the test: delimiters, quotes, markup, blanks, Unicode and a line break.
    rows = [(1, "q", 'a,b "c"', dt.datetime(2025, 1, 1, 0, 0, 0, 123456), 7),
            (2, "q", "<x>&amp;</x>", dt.datetime(2025, 1, 2), None),
            (3, "q", "  ünï\nline  ", dt.datetime(2025, 1, 3, 1, 2, 3, 1), 9),
            (4, None, "", dt.datetime(2025, 1, 4), 1),
            (5, "", None, None, 1), (6, "␀", "null", dt.datetime(2025, 1, 5), 1)]
    schema = "push_id bigint, queue string, file_name string, pushed_at timestamp, request_id bigint"
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql.types import _parse_datatype_string
    out = roundtrip.roundtrip(spark, df, _parse_datatype_string(schema), os.path.join(scratch_dir, "rt")).collect()
    assert all(r.n_source == r.n_back == r.n_equal == 6 for r in out), out


def test_append_matches_columns_by_name(spark, scratch_dir):
    tables = TableSpace(spark, "hadoop_cat.db", physical=f"a_{uuid.uuid4().hex[:8]}",
                        location=os.path.join(scratch_dir, "wh"))
    df = spark.createDataFrame([("/a/", None, "landing"), ("/b/", "csv", "archive")], "folder string, format string, stage string")
    tables.append(df, "t")
    tables.append(df.select("stage", "folder", "format"), "t")
    got = Counter(tuple(r) for r in tables.read("t").collect())
    assert got == Counter({("/a/", None, "landing"): 2, ("/b/", "csv", "archive"): 2})


def test_folder_stream_takes_files_as_they_land(spark, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    build_lake(spark, root)
    tables = TableSpace(spark, "hadoop_cat.db_name", physical=f"f_{uuid.uuid4().hex[:8]}",
                        location=os.path.join(scratch_dir, "wh"))
    fs = LakeFileSystem(spark, "file:" + root)
    q = intake_stream.start_folder_intake(spark, "file:" + root, tables, os.path.join(scratch_dir, "ck"), fs=fs)
    q.awaitTermination()
    rows = {r.format: r.n for r in intake_stream.stream_report(tables).groupBy("format")
            .agg(F.sum("n_rows").alias("n")).collect()}
    assert rows == {"csv": 3, "json": 4, "xml": 2, "pdf": 2}
    assert sorted(os.listdir(os.path.join(root, "Files", "multiple_files"))) == ["f.pdf", "g.txt"]


def test_exports_write_the_first_rows(spark, scratch_dir):
    from lakedesk.operators import export
    from lakedesk.plans.roundtrip import read_as
    df = spark.createDataFrame([(i, None if i == 1 else f"n,{i}") for i in range(30)], "k bigint, name string")
    export.export_csv(df, os.path.join(scratch_dir, "csv"), ["k"])
    back = read_as(spark, "csv", os.path.join(scratch_dir, "csv"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(i, None if i == 1 else f"n,{i}") for i in range(10)]
    written = "".join(open(path, encoding="utf-8").read() for path in glob.glob(os.path.join(scratch_dir, "csv", "*.csv")))
    assert written.splitlines()[:3] == ["k,name", '0,"n,0"', "1,"]
    export.export_json(df, os.path.join(scratch_dir, "json"), ["k"], limit=None)
    assert spark.read.json(os.path.join(scratch_dir, "json")).count() == 30


def test_file_preview_page_per_format(spark, scratch_dir):
    from lakedesk.operators.preview import file_preview_page
    lake = build_lake(spark, os.path.join(scratch_dir, "lake"))
    got = {r.path.rsplit("/", 1)[1]: (r.format, r.total, r.ok, r.items) for r in file_preview_page(lake, 1, 2).collect()}
    assert got["a.csv"] == ("csv", 3, True, ['["Title","Genre","ReleaseDate","Runtime","IMDB Score","Language","Views","AddedDate"]',
                                             '["A","Drama","2019","142","7.4","en","1","x"]'])
    assert got["b.json"] == ("json", None, False, None)
    assert got["c.xml"][0:3] == ("xml", 1, True)
    assert got["d.pdf"] == ("pdf", 3, True, ["page one\npage two"])
    assert got["e.pdf"] == ("pdf", None, False, None)
    assert got["f.pdf"] == ("pdf", None, False, None)
    assert got["g.txt"] == ("other", 1, True, ["just text"])
    assert got["A.CSV"][0:3] == ("csv", 2, True)


def test_browse_over_a_live_folder_counts_empty_files(spark, scratch_dir):
    from lakedesk.operators import browse
    root = os.path.join(scratch_dir, "lake")
    build_lake(spark, root)
    listing = read_folder(spark, "file:" + root)
    got = {r.route: (r.n_files, r.n_bytes, r.n_unread) for r in browse.routing_reconciliation(listing).collect()}
    assert got == {"csv": (3, len(CSV_A) + len(CSV_UPPER) + len(CSV_DOTLESS), 0), "json": (1, len(JSON_B), 0),
                   "xml": (1, len(XML_C), 0), "pdf": (3, len(PDF_D) + len(PDF_E), 0), "skipped": (1, len(TEXT_G), 0)}
    inventory = {r.path: r.snippet for r in browse.file_inventory(listing).collect()}
    assert inventory == {"/Files/csv/a.csv": ARCHIVED.decode()}


def test_listing_a_folder_opens_no_file(spark, scratch_dir):
    names = ["a+b%20c é.csv", "empty #?.txt", "in/q&=,.csv"]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, "Files", name)), exist_ok=True)
        with open(os.path.join(scratch_dir, "Files", name), "w") as fh:
            fh.write("" if name.startswith("empty") else "x")
    listed = listed_paths(spark, "file:" + scratch_dir)
    assert sorted(r.path for r in listed.collect()) == [f"/Files/{name}" for name in names]
    assert "binaryFile" not in listed._jdf.queryExecution().toString()
    assert sorted(r.path for r in read_folder(spark, "file:" + scratch_dir).collect()) == [f"/Files/{name}" for name in names]


def test_preview_one_file_by_user_path(spark, scratch_dir):
    from lakedesk.operators.preview import preview_file
    lake = build_lake(spark, os.path.join(scratch_dir, "lake"))
    rows = preview_file(lake, "multiple_files/d.pdf", 1, 1).collect()
    assert [(r.path, r.format, r.total, r.items) for r in rows] == [("/Files/multiple_files/d.pdf", "pdf", 3, ["page one"])]
    archived = preview_file(lake, "/Files/csv/a.csv", 1, 10).collect()
    assert [(r.format, r.total) for r in archived] == [("csv", 2)]
    with pytest.raises(ValueError):
        preview_file(lake, "../etc/passwd")


@pytest.mark.parametrize("mounted", [True, False])
def test_tasks_move_the_files_of_a_mounted_lake(spark, lake_env, monkeypatch, mounted):
    lake, tables, fs, root = lake_env
    by_driver = []
    move = fs.move
    monkeypatch.setattr(fs, "move", lambda *args: by_driver.append(args) or move(*args))
    if not mounted:
        monkeypatch.setattr(fs, "mounted", lambda: None)
    files = spark.createDataFrame([(2, "/Files/multiple_files/a.csv", "a.csv"), (90, "/Files/multiple_files/gone.csv", "gone.csv")],
                                  "landing_id bigint, path string, name string")
    assert intake.archive_files(fs, files, "csv", tables) == (1, 0)
    assert [(r.landing_id, r.final, r.clash) for r in tables.read(intake.ARCHIVE_LOG).collect()] == [(2, "/Files/csv/a-2.csv", True)]
    assert os.path.exists(f"{root}/Files/csv/a-2.csv") and len(by_driver) == (0 if mounted else 2)
    # A task that failed after its moves notes them when it runs again.
    again = intake.move_landings(fs.mounted() or fs, "/Files/csv/a.csv", [{"landing_id": 2, "path": "/Files/multiple_files/a.csv", "earlier": False}], True)
    assert [(r["final"], r["moved"]) for r in again] == [("/Files/csv/a-2.csv", True)]
