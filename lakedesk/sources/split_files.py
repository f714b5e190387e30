"""Lines and CSV records of files too large for one task.

Spark hands each task a block of a file, cut at line breaks.  What a task cannot
know is how much came before its block: the number of its first line, and whether
that line begins inside a quoted cell.  So every block is first summed up on its
own, the sums are added up in file order, and then each block is read with what
came before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.functions.records import csv_cells

# Cells from the start of a line; a quote that the line leaves open is not matched.
_CELLS = re.compile(r'(?:(?:"(?:[^"]|"")*+"(?!")[^,]*+|(?!")[^,]*+)(?:,|\Z))*+')
# The rest of a cell that was open where the line starts.
_REST = re.compile(r'(?:[^"]|"")*+"(?!")[^,]*+(?:,|\Z)')


def _blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines (split at LF) of text files as tasks read them: ``file, block, line``; ``block`` is where it begins."""
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.make_valid_utf8("value").alias("line"))


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files with its number, from 1: ``file, line_no, line``. A final line break starts no line."""
    lines = _blocks(spark, paths).withColumn("place", F.monotonically_increasing_id())  # lines of a block are neighbours, in order
    sums = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted cell is open behind a line, by whether one was open before it."""
    if '"' not in line:
        return is_open
    at = 0
    if is_open:
        rest = _REST.match(line)
        if not rest:
            return True
        at = rest.end()
    return _CELLS.match(line, at).end() < len(line)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines that a task reads, block by block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, lines in groupby(rows, key=lambda row: row[:2]):
        yield key, (line for _, _, line in lines)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, whether a quote is open at its end and how many records end in it, for either state at its start."""
    for (file, block), lines in _by_block(batches):
        state, ends = [False, True], [0, 0]
        for line in lines:
            for start in (0, 1):
                state[start] = open_after(line, state[start])
                ends[start] += not state[start]
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "open_0": state[0], "open_1": state[1], "ends_0": ends[0], "ends_1": ends[1]}])


def csv_file_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The RFC 4180 records of CSV files of any size: ``file, record_no`` (from 0, the header) and ``cells``.

    Quoted cells may hold line breaks, also where a block ends.  Records end at LF or CRLF outside quotes; an empty
    line has no cells.  A quote that is never closed makes the rest of its file one record.
    """
    lines = _blocks(spark, paths)
    sums = lines.mapInArrow(_sum_up, "file string, block long, open_0 boolean, open_1 boolean, ends_0 long, ends_1 long").collect()
    # One row for each block, as many as Spark's own list of tasks has.
    starts: dict[tuple[str, int], tuple[bool, int]] = {}
    for _, blocks in groupby(sorted(sums), key=lambda row: row.file):
        is_open, record = False, 0
        for row in blocks:
            starts[row.file, row.block] = is_open, record
            is_open, record = (row.open_1, record + row.ends_1) if is_open else (row.open_0, record + row.ends_0)
    shared = spark.sparkContext.broadcast(starts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("file", pa.string()), ("record_no", pa.int64()), ("block", pa.int64()), ("whole", pa.bool_()), ("text", pa.string())])
        for (file, block), lines in _by_block(batches):
            is_open, record = shared.value[file, block]
            held, whole, out = [], not is_open, []
            for line in lines:
                held.append(line)
                is_open = open_after(line, is_open)
                if not is_open:
                    out.append((file, record, block, whole, "\n".join(held)))
                    record, held, whole = record + 1, [], True
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), fields)], schema=fields)
                    out = []
            if held:  # the next block has the rest
                out.append((file, record, block, False, "\n".join(held)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), fields)], schema=fields)

    pieces = lines.mapInArrow(cut, "file string, record_no long, block long, whole boolean, text string")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda piece: piece["text"])
    joined = pieces.where("not whole").groupBy("file", "record_no").agg(F.array_join(in_order, "\n").alias("text"))
    records = pieces.where("whole").select("file", "record_no", "text").unionByName(joined)
    return records.select("file", "record_no", csv_cells(F.regexp_replace("text", "\r\\z", "")).alias("cells"))
