"""Path, name and text expressions on small rows built here, odd ones included."""

from pyspark.sql import functions as F

from lakedesk.functions import paths as P
from lakedesk.functions import text as TX


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lake_path_drops_scheme_and_authority(spark):
    got = one(spark, P.lake_path, ["hdfs:///Files/a.csv", "hdfs://namenode.lake.invalid:9000/Files/a.csv",
                                   "/Files/a.csv", "file:/Files/b", None])
    assert got == ["/Files/a.csv", "/Files/a.csv", "/Files/a.csv", "/Files/b", None]


def test_format_of_names(spark):
    names = ["a.CSV", "x.tar.gz", "csv", ".csv", "README_12", "a.", "Book1.Csv", "ünï.JSON"]
    assert one(spark, P.file_format, names) == ["csv", "gz", "csv", "csv", "readme_12", "", "csv", "json"]


def test_clean_table_name_examples(spark):
    names = ["2024-a.b.csv", "my-data.csv", "_x.csv", "noext", ".csv", "1a.csv", "ünï-1.csv", "---.csv",
             "a..csv", "Filmliste 20.07.2025 – 272.csv"]
    got = one(spark, P.clean_table_name, names)
    assert got == ["tbl_2024ab", "mydata", "tbl__x", "noext", "csv", "tbl_1a", "ünï1", None, "acsv",
                   "Filmliste20072025272"]


def test_normalise_user_path(spark):
    raw = ["a.csv", "/Files/x/a.csv", "/Files", "/Filesystem/a", "Files/a", "../etc/passwd", "a/../b",
           "/Files/..", "a..b", " sp ace"]
    got = one(spark, P.normalise_user_path, raw)
    assert got == ["/Files/a.csv", "/Files/x/a.csv", "/Files", "/Files/Filesystem/a", "/Files/a",
                   None, None, None, "/Files/a..b", "/Files/ sp ace"]


def test_queue_of_formats(spark):
    assert one(spark, P.queue_of, ["csv", "json", "xml", "pdf", "jsonl", None]) == \
        ["csvfiles", "jsonfiles", "xmlfiles", "pdffiles", None, None]


def test_decode_and_replaced_sequences(spark):
    # Byte strings made up for the test: invalid UTF-8 and a stored replacement character.
    raw = [b"ab\xffcd", b"ab\xff\xfecd", b"ok\xef\xbf\xbd", b"", None, b"a\xe2\x82b"]
    df = spark.createDataFrame([(v,) for v in raw], "v binary")
    rows = df.select(TX.decode_utf8("v").alias("t"), TX.replaced_sequences("v").alias("n")).collect()
    assert [r.t for r in rows] == [None if v is None else v.decode("utf-8", "replace") for v in raw]
    assert [r.n for r in rows] == [1, 2, 0, 0, None, 1]


def test_line_splitting(spark):
    texts = ["a\nb\n", "a\r\nb", "", "\n", "a\x0bb c\x85", "a\rb\r\n"]
    lf = one(spark, TX.split_lf, texts)
    assert lf == [["a", "b"], ["a\r", "b"], [], [""], ["a\x0bb c\x85"], ["a\rb\r"]]
    uni = one(spark, TX.split_universal, texts)
    assert uni == [t.splitlines() for t in texts]
    counts = one(spark, TX.lf_line_count, texts)
    assert counts == [len(x) for x in lf]
    reader = one(spark, TX.split_reader_lines, texts)
    assert reader == [["a", "b"], ["a", "b"], [], [""], ["a\x0bb c\x85"], ["a", "b"]]
