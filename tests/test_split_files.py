"""Files read in many blocks give what one task gives for the whole file. The texts are made up for the tests."""

import csv
import io
import os
import random

import pytest

from lakedesk.sources.split_files import csv_file_records, file_lines


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "100"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def write(folder, texts):
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_line_numbers_run_on_over_blocks(spark, scratch_dir, small_blocks):
    pick = random.Random(1)
    texts = {f"{i}.txt": "\n".join("é" * pick.randrange(60) + str(n) for n in range(pick.choice([1, 5, 400]))) + "\n" * (i % 2) for i in range(8)}
    texts["long.txt"] = "a\n" + "x" * 5000 + "\r\n\nb"
    texts["empty.txt"] = ""
    found = file_lines(spark, write(scratch_dir, texts))
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    got = {(os.path.basename(r.file), r.line_no): r.line for r in found.collect()}
    wanted = {(name, n): line for name, text in texts.items() if text for n, line in enumerate(text.removesuffix("\n").split("\n"), 1)}
    assert got == wanted


def parsed(text):
    return [row for row in csv.reader(io.StringIO(text, newline=""), strict=False)]


def test_records_with_line_breaks_in_quotes_over_blocks(spark, scratch_dir, small_blocks):
    pick = random.Random(2)
    cells = ["plain", "", "with, comma", 'with "quotes"', "two\nlines", '"', "\n\n", "many\n" * 300, "é,\n\"\"\n", "\r\nx"]
    texts = {}
    for i in range(6):
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=("\n", "\r\n")[i % 2])
        writer.writerows([[pick.choice(cells) for _ in range(3)] for _ in range(pick.choice([1, 60]))])
        texts[f"{i}.csv"] = out.getvalue()
    texts["open.csv"] = 'a,b\n5" disk,x"y\n\n1,"open\n' + "more, text\n" * 200 + "end"
    found = {}
    for row in csv_file_records(spark, write(scratch_dir, texts)).collect():
        found[os.path.basename(row.file), row.record_no] = row.cells
    wanted = {(name, n): cells for name, text in texts.items() for n, cells in enumerate(parsed(text))}
    assert found == wanted
