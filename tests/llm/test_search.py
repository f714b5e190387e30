import math
import random
import re
import string
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedesk.llm import search as module
from lakedesk.llm.search import resolve, search, terms

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def all_scores(docs, queries, best):
    """Every document scored for every query, one by one."""
    counts = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in docs]
    sizes = [sum(c.values()) for c in counts]
    n_docs, n_terms, holding = sum(n > 0 for n in sizes), sum(sizes), Counter(term for c in counts for term in c)
    wanted: dict = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, words in wanted.items():
        scored = []
        for (doc, _), c, n in zip(docs, counts, sizes):
            m = 50 + 50 * n * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:best], 1)]
    return out


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_CHARS", 60)  # several blocks of queries
    pick = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Über", "ÉTÉ", "日本", "x-y", "a_b", "naïve"]
    docs = [(pick.randrange(200) if i % 9 else None, " ".join(pick.choices(words, k=pick.randrange(40)))) for i in range(300)] + [(1, None), (2, ""), (3, "..."), (4, "w1 " * 5000), *[(i, "w2 w3") for i in range(60)]]
    queries = [(1, "w1, w2 W3!"), (2, None), (3, "über été"), (None, "日本 x w7"), (5, "absent"), (1, "w9"), (6, " ".join(words)), (7, "w2 w3")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), 20).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found), key=str) == sorted(all_scores(docs, queries, 20), key=str)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(none, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 299), st.integers(1, 5), max_size=300), max_size=5), st.integers(1, 10), st.integers(0, 8))
def test_reading_stops_only_when_all_is_known(lists, best, least):
    sorted_lists = [sorted(impacts.items(), key=lambda x: -x[1]) for impacts in lists if impacts]
    arrays = [(np.array([d for d, _ in pairs]), np.array([i for _, i in pairs])) for pairs in sorted_lists]
    total = Counter()
    for impacts in lists:
        total.update(impacts)
    wanted = [(d, s) for d, s in sorted(total.items(), key=lambda x: (-x[1], x[0])) if s >= least][:best]
    found = [(d, s) for d, s in zip(*map(np.ndarray.tolist, resolve(arrays, 300, best, least))) if s >= least]
    assert found == wanted


def test_terms_fold_only_ascii_letters():
    assert terms("Ab-C_d É9[x]") == ["ab".encode(), b"c", b"d", "É9".encode(), b"x"]
