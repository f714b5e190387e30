"""Stages of the corpus pipeline over small tables made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def unkeyed(spark):
    """Documents whose ids are missing, repeated, or stand for several texts."""
    a, b, c, d, e = map(prose, range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (2, e), (3, e), (None, e)]
    return spark.createDataFrame([(i, text, None, f"s{n % 2}", None) for n, (i, text) in enumerate(rows)], SCHEMA)


def test_one_row_of_each_group_stays_whatever_its_id(spark, unkeyed):
    kept = corpus_pipeline.one_of_each_group(spark, unkeyed, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, prose(0)), (None, prose(1)), (1, prose(2)), (1, prose(3)), (2, prose(4))])


def test_mixing_keeps_every_row_once_whatever_its_id(spark, unkeyed):
    mixed = corpus_pipeline.in_mixed_order(spark, unkeyed, "")
    assert mixed.schema.simpleString() == unkeyed.schema.simpleString()
    assert Counter(mixed.collect()) == Counter(unkeyed.collect())


def test_early_sequences_hold_the_shares_of_the_mix(spark, scratch_dir):
    # One source has seven times the text of each other one, and text that compresses worse, so that its files are the largest.
    rows = [(f"s{k}", prose(1000 * k + i, 600) if k == 0 else prose(k, 20) * 30) for k in range(4) for i in range(490 if k == 0 else 70)]
    docs = spark.createDataFrame([(i, text, "en", source, len(text)) for i, (source, text) in enumerate(rows)], SCHEMA)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "100k", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        corpus_pipeline.in_mixed_order(spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
        pieces = corpus_pipeline.packed(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "").select("doc_id", "length", "sequence_id").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    tokens = Counter()
    for piece in pieces:
        tokens[piece.doc_id] += piece.length
    chars, early = sum(len(text) for _, text in rows), Counter()
    for piece in sorted(pieces, key=lambda r: r.sequence_id):
        early[rows[piece.doc_id][0]] += len(rows[piece.doc_id][1]) * piece.length / tokens[piece.doc_id]
        if sum(early.values()) > chars / 4:
            break
    assert all(abs(early[f"s{k}"] / sum(early.values()) - 0.25) < 0.1 for k in range(4)), early
