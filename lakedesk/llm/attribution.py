"""Attributes a document's tokens to its fields, from one encoding of the whole document.

Encoding each field on its own gives other counts than the model sees, as tokens can reach over the
border of two fields. Here the fields are written one after another, encoded once, and each token's
character span is joined with the fields' spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.tokens import encoder, read_vocabulary

RULES = ("first", "last", "most")


def owners(spans: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """The field of every token; field ``k`` holds the characters from ``borders[k]`` up to ``borders[k + 1]``.

    A token that crosses a border goes to the field of its first character (``first``), of its last
    (``last``), or to the one with most of its characters, the earlier one on a tie (``most``).
    """
    first = np.searchsorted(borders, spans[:, 0], "right") - 1
    last = np.searchsorted(borders, spans[:, 1] - 1, "right") - 1
    if rule == "last":
        return last
    if rule == "most":
        for i in np.flatnonzero(first < last):
            edges = np.clip(borders[first[i]:last[i] + 2], *spans[i])
            first[i] += np.argmax(np.diff(edges))
    return first


def attribute_tokens(docs: DataFrame, fields: Mapping[str, Column], vocabulary: bytes, rule: str = "first") -> DataFrame:
    """Counts, for each document and field, the tokens of the joined fields that belong to it.

    ``fields`` gives each field's text in order. They are joined as they are, so a separator belongs
    into the texts. Returns ``doc_id, field, n_chars, n_tokens``, one row per field of every row;
    null and empty fields have 0 of both. A document's counts add up to its number of tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = encoder(vocabulary).spans
        for batch in batches:
            chars, tokens = [], []
            for texts in zip(*(column.to_pylist() for column in batch.columns[1:])):
                lengths = [len(text or "") for text in texts]
                owner = owners(spans("".join(text or "" for text in texts)), np.cumsum([0, *lengths]), rule)
                chars += lengths
                tokens.append(np.bincount(owner, minlength=len(names)))
            if tokens:
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), len(names))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names * batch.num_rows), pa.array(chars, pa.int64()), pa.array(np.concatenate(tokens), pa.int64())],
                                                 names=["doc_id", "field", "n_chars", "n_tokens"])

    texts = [text.cast("string").alias(f"field_{i}") for i, text in enumerate(fields.values())]
    return docs.select(F.col("doc_id").cast("long"), *texts).mapInArrow(run, "doc_id long, field string, n_chars long, n_tokens long")


def document_field_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each part of a training document costs in tokens: its header with source and language, its first line, and the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    title = F.substring_index("text", "\n", 1)
    fields = {
        "source": F.concat(F.lit("source: "), F.coalesce("source", F.lit("")), F.lit("\n")),
        "language": F.concat(F.lit("language: "), F.coalesce("lang", F.lit("")), F.lit("\n")),
        "title": title,
        "body": F.substr("text", F.length(title) + 1),
    }
    return attribute_tokens(docs, fields, read_vocabulary())
