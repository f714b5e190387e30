"""Removes passages that other documents have too, found by content-defined chunks.

A hash rolls over the lines with a word in them, two at a time, and every place of its window is a chunk. What a chunk
is thus depends on its own lines alone: a shared passage is cut alike wherever it stands, and each run of two or more
shared lines is covered by shared chunks, however short. Of the documents that share a chunk, the first keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.keys import document_key
from lakedesk.session import checkpoint_dir

#: Bytes of a line's hash; a chunk's key is the hashes of its two lines.
HASH_BYTES = 8
#: Lines with fewer characters than this, two together, are no passage: closing brackets, single words.
LEAST_CHARS = 20


def line_hashes(text: str) -> list[tuple[int, bytes, str]]:
    """Number, hash and text of every line with a word in it."""
    return [(i, xxhash.xxh3_64_digest(line.encode("utf-8", "replace")), line) for i, line in enumerate(text.split("\n")) if line and not line.isspace()]


def line_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of all documents: ``doc_id, document_key, key, first_line, last_line``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, document, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                lines = line_hashes(text.as_py() or "")
                rows += [(doc_id, document, a + b, first, last) for (first, a, x), (last, b, y) in zip(lines, lines[1:]) if len(x) + len(y) >= LEAST_CHARS]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), fields)], schema=fields)

    fields = pa.schema([("doc_id", pa.int64()), ("document_key", pa.binary()), ("key", pa.binary()), ("first_line", pa.int32()), ("last_line", pa.int32())])
    return docs.select(F.col("doc_id").cast("long"), document_key(), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, document_key binary, key binary, first_line int, last_line int")


def ambiguous_hashes(docs: DataFrame) -> DataFrame:
    """``hash`` of lines that differ although their hashes are equal, by comparing the lines themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {line: key for text in batch.column(0) for _, key, line in line_hashes(text.as_py() or "")}
            yield pa.RecordBatch.from_arrays([pa.array(lines.values(), pa.binary()), pa.array(lines.keys(), pa.string())], names=["hash", "line"])

    lines = docs.select(F.col("text").cast("string")).mapInArrow(run, "hash binary, line string")
    return lines.groupBy("hash", "line").agg(F.lit(1).alias("one")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with repeated chunks taken out of ``text``, and ``removed_lines``, their number of lines.

    The document with the smallest ``doc_id`` keeps a repeated chunk; documents without an id come last, and rows equal
    in id and text count as one document. What a document repeats only within itself stays, and so does each line of a
    chunk that it keeps for others. Lines are compared byte by byte: a hash that stands for several
    lines removes nothing. Blank lines within a chunk go with it and are not compared. Null texts stay null. A column of
    ``docs`` named ``removed_lines`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "document_key")
    repeated = line_chunks(docs).groupBy("key").agg(F.min(place).alias("first"), F.max("document_key").alias("last"), F.min("document_key").alias("least")).where("least != last").select("key", F.col("first.document_key").alias("first_key"))
    ambiguous = ambiguous_hashes(docs).checkpoint()
    for start in (1, 1 + HASH_BYTES):
        repeated = repeated.join(ambiguous, F.substring("key", start, HASH_BYTES) == ambiguous["hash"], "left_anti")
    repeated = repeated.checkpoint()  # a join with a stored table can split a key with very many rows
    spans, stays = F.sequence("first_line", "last_line"), F.col("document_key") == F.col("first_key")
    found = line_chunks(docs).join(repeated, "key").groupBy("document_key").agg(F.flatten(F.collect_set(F.when(~stays, spans))).alias("shared"), F.flatten(F.collect_set(F.when(stays, spans))).alias("kept"))
    spans = found.select("document_key", F.array_except("shared", "kept").alias("removed")).where("size(removed) > 0")
    kept = [docs[c] for c in docs.columns if c.lower() not in ("text", "removed_lines")]
    rows = docs.select(F.struct(*kept).alias("row"), document_key(), docs["text"].cast("string").alias("text"))

    def others(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(numbers, lambda i: lines[i]), "\n")

    # The text is split once, as the only element of an array, and not again for each line.
    cleaned = rows.join(spans, "document_key", "left").select(
        "row", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n")), others)[0]).alias("text"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("removed_lines")).select("row.*", "text", "removed_lines")
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "removed_lines"), "removed_lines")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that other documents have already."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "removed_lines")
