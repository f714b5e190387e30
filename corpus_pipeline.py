"""Prepares a training corpus from raw documents: five stages, each over all that the one before it kept."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.language import identify, language_samples
from lakedesk.llm.lines import remove_repeated_lines
from lakedesk.llm.mixing import slots_of
from lakedesk.llm.packing import pack
from lakedesk.llm.simhash import first_of_each_group
from lakedesk.llm.tokens import read_vocabulary
from lakedesk.session import checkpoint_dir

#: Words whose token ids a Python worker keeps. They stay in memory while Spark uses the worker for other stages.
CACHED_WORDS = 150_000


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents whose language can be told; those without a letter, or between languages, go."""
    found = identify(docs, language_samples(docs)).where("accepted")
    return found.select(*(f"`{c}`" for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes runs of lines out that other documents have too, and the documents that consist of nothing else."""
    cleaned = remove_repeated_lines(docs).where(r"removed_lines = 0 or text rlike '\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*(f"`{c}`" for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps of each group of near copies the document with the smallest id, once."""
    return first_of_each_group(docs)


def in_mixed_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the documents in an order in which all sources have the same share of the text."""
    return slots_of(docs, with_row=True).orderBy("slot", "start").select("row.*")


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows read from files in the order they were written in, as Spark deals files to tasks by size; other rows as they are."""
    try:
        place = docs.metadataColumn("_metadata")
        return docs.orderBy(place["file_name"], place["row_index"])
    except AnalysisException:  # not read from files
        return docs


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences, numbered in the order of the mix: their pieces, with token ids."""
    return pack(in_written_order(docs), read_vocabulary(), cached_words=CACHED_WORDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mixing", in_mixed_order),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table, writing each result to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
