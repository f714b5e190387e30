"""RFC 4180 records and JSON lines in columns, on texts made up for the test."""

from pyspark.sql import functions as F

from lakedesk.functions.records import csv_first_record, csv_records_page, json_values_page


def test_csv_records_end_at_lf_or_crlf_outside_quotes(spark):
    cases = {
        "a,b\rc,d": [["a", "b\rc", "d"]],
        'x,"1,2\r\n""q"""\r\n\r\n,\n': [["x", '1,2\r\n"q"'], [], ["", ""]],
        '""\n"open, \n to the end\r\n': [[""], ["open, \n to the end\r\n"]],
        'a"b"c,"d"e"f\n': [['a"b"c', 'de"f']],
        "": [], "\n": [[]], "last ": [["last "]],
        '"' + 'long ""text"" \n' * 50_000 + '",z': [['long "text" \n' * 50_000, "z"]],
    }
    df = spark.createDataFrame([(t,) for t in cases] + [(None,)], "t string")
    got = {r.t: r for r in df.select("t", csv_records_page(F.col("t"), 0, 10).alias("p"), csv_first_record(F.col("t")).alias("first")).collect()}
    for text, records in cases.items():
        assert got[text].p.records == records and got[text].p.total == len(records)
        assert got[text]["first"] == (records[0] if records else None)
    assert got[None].p is None and got[None]["first"] is None


def test_json_lines_are_whole_values(spark):
    cases = {
        '{"a": NaN}\n\n [1, {"b": null}] \r\n"x"\n': (True, 3, ['{"a": NaN}', '[1, {"b": null}]', '"x"']),
        '{"a": 1} junk': (False, None, None), '1,"end"]': (False, None, None), "1] [2": (False, None, None), "1,2": (False, None, None),
        "{'a': 1}": (False, None, None), "null\n3": (True, 2, ["null", "3"]), "": (True, 0, []),
        "[" * 200_000: (False, None, None), "[" * 200_000 + "]" * 200_000: (False, None, None),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    for r in df.select("t", json_values_page(F.col("t"), 0, 10).alias("p")).collect():
        assert (r.p.ok, r.p.total, r.p.records) == cases[r.t], r.t[:40]
