"""Nearest neighbours against a search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from lakedesk.llm import neighbours


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:140] = vectors[0]  # more equal vectors than neighbours asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(None, vectors[1].tolist()), (5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0, 0.0])]
    found = {}
    for row in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    hits = 0
    for query in range(0, 4000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -9
        own = sorted(found[query])
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(scores[i] - score) < 1e-12 for _, i, score in own)
        assert [(-score, i) for _, i, score in own] == sorted((-score, i) for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(4000), -scores))[:10].tolist()))
    assert hits >= 0.9 * 10 * 200
    assert [i for _, i, _ in sorted(found[0])] == list(range(100, 110)) and not {None, 5000, 5020, 5040, 5060, 5080} & set(found)
