"""Ranked search for many queries at once, by reading impact-sorted lists without random access.

What a term adds to a document's score, its impact, is known before the search. Every task keeps, for its documents,
one list for each term of the queries, largest impacts first, and reads a query's lists from the top, side by side. A
document's score is then at least what was read for it, and at most that plus the next unread impact of each list that
it has not turned up in. Reading goes on until these intervals leave no doubt about the best documents, their order
and their scores.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.session import checkpoint_dir

BEST = 50
#: Letters of ASCII in lower case, digits and all bytes of other characters make up terms; the rest parts them.
_FOLD = bytes(c if c >= 128 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Characters of queries that are searched for at once; tasks hold their terms in memory.
BLOCK_CHARS = 4_000_000
#: How many impacts of each list are read first; each further step reads twice as many.
FIRST_STEP = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def query_blocks(queries: DataFrame) -> Iterator[dict]:
    """The queries in blocks of BLOCK_CHARS characters: each one's distinct terms by its id. Texts of the same id are one query."""
    block: dict = {}
    chars = 0
    for item, text in queries.select("item_id", F.col("text").cast("string")).orderBy("item_id").toLocalIterator():
        if chars >= BLOCK_CHARS and item not in block:
            yield block
            block, chars = {}, 0
        block.setdefault(item, set()).update(terms(text))
        chars += len(text or "")
    if block:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For every document its ``doc_id``, number of terms ``n``, and those of ``numbers`` that it holds: ``terms`` and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append([(known[word], n) for word, n in Counter(words).items() if word in known])
            columns = [pa.array([[pair[i] for pair in pairs] for pairs in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents by the sum of their impacts, and the sums, highest first and equal ones by number.

    Each list has document numbers and impacts, largest impacts first; no document twice. Documents below ``least`` may
    be left out, those without a score are.
    """
    live, lower = np.arange(n_docs), np.zeros(n_docs, np.int64)
    unread = np.ones((len(lists), n_docs), bool)
    depth, step = 0, FIRST_STEP
    while True:
        for i, (docs, impacts) in enumerate(lists):
            read = docs[depth:depth + step]
            lower[read] += impacts[depth:depth + step]
            unread[i, read] = False
        depth, step = depth + step, 2 * step
        upper = lower[live].copy()
        for i, (_, impacts) in enumerate(lists):
            if depth < len(impacts):
                upper += unread[i, live] * impacts[depth]
        sure = lower[live]
        bar = max(least, 1, np.partition(sure, -best)[-best] if len(live) >= best else 0)
        inside = upper >= bar
        live, open_ = live[inside], (upper > sure)[inside]
        if not open_.any():  # all that can still be among the best have their final scores
            order = np.lexsort((live, -lower[live]))[:best]
            return live[order], lower[live[order]]


def search_counted(counted: DataFrame, block: dict, numbers: dict[bytes, int], weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """The best documents of each part of the table for each query of the block: ``query`` (its place in the block), ``doc_id, score``."""
    shared = counted.sparkSession.sparkContext.broadcast(([sorted(numbers[term] for term in wanted) for wanted in block.values()], weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]
        for batch in batches:
            ids, known = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False), batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")  # equal scores go by id, so documents are numbered by it
            size = np.diff(batch.column(2).offsets.to_numpy())
            number = np.empty(len(ids), np.int64)
            number[order] = np.arange(len(ids))
            spread = 50 + 50 * batch.column(1).to_numpy() * n_docs // max(n_terms, 1)
            term, count = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * np.repeat(spread, size)))
            read = np.lexsort((-impact, term))
            read = read[impact[read] > 0]
            term, impact, doc = term[read], impact[read], np.repeat(number, size)[read]
            start = np.searchsorted(term, np.arange(len(weights) + 1))
            for q, wanted in enumerate(queries):
                lists = [(doc[start[t]:start[t + 1]], impact[start[t]:start[t + 1]]) for t in wanted if start[t] < start[t + 1]]
                if lists:
                    before = tops[q]
                    found, scores = resolve(lists, len(ids), best, before[1][-1] if len(before[1]) == best else 0)
                    merged = [np.concatenate(pair) for pair in zip(before, (ids[order[found]], scores, known[order[found]]))]
                    keep = np.lexsort((merged[0], -merged[1]))[:best]
                    tops[q] = tuple(column[keep] for column in merged)
        query = np.repeat(np.arange(len(tops)), [len(top[0]) for top in tops])
        ids, scores, known = (np.concatenate(columns) for columns in zip(*tops)) if tops else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids, pa.int64(), mask=~np.asarray(known, bool)), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (``doc_id, text``) for each query (``item_id, text``): ``item_id, rank, doc_id, score``.

    Rare terms weigh more, repeats of a term add less and less, and long documents count less. All scores are whole
    numbers; those of 0 are left out, and equal ones go by ascending ``doc_id``, null ids last. Every row of ``docs`` is a
    document, also if its id or text occurs again; those without a term are not counted. Queries that share an id, a null
    one too, are one query. Queries without a term, or without a document that has one, have no rows.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/search-{uuid.uuid4().hex}"
    found = None
    for i, block in enumerate(query_blocks(queries)):
        numbers = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}
        count_terms(docs, numbers).write.parquet(f"{folder}/{i}")
        counted = spark.read.parquet(f"{folder}/{i}")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # no more than the block's terms
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(numbers))], np.int64)
        items = spark.createDataFrame(list(enumerate(block)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        tops = search_counted(counted, block, numbers, weights, n_docs, n_terms, best)
        ranked = tops.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))).where(F.col("rank") <= best)
        part = ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
