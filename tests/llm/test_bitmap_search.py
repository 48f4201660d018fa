"""Rankings equal those that score every document, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from bytovka.llm import bitmap_search
from bytovka.llm.bitmap_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def score_all(docs, queries, k):
    counted = [(key, terms(text)) for key, text in docs]
    counted = [(key, c, c.total()) for key, c in counted if c]
    n, length = len(counted), sum(x[2] for x in counted)
    holders = Counter(term for _, c, _ in counted for term in c)
    found = []
    for item, text in set(queries):
        scored = []
        for key, c, size in counted:
            m = 75 + 25 * size * n // length
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(text).items() if t in c
            )
            if score > 0 and key is not None:
                scored.append((-score, key))
        found += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k])]
    return found


@pytest.mark.parametrize(("seed", "k", "sizes"), [(1, 20, (2048, 1 << 25, 256, 2048)), (2, 3, (30, 1 << 12, 4, 17))])
def test_rankings_equal_scores_of_all_documents(spark, monkeypatch, seed, k, sizes):
    for name, size in zip(("DOCUMENTS", "BLOCK_BITS", "QUERIES", "TERMS"), sizes, strict=True):
        monkeypatch.setattr(bitmap_search, name, size)
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("Wort", "été", "x", "9") for b in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, draw.choice([" ", "-", "\n_"]).join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # copies that tie
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, docs[7][1]), docs[9], docs[9], (2003, "only\x80here " * 5000)]
    queries = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 30])))) for i in range(12)]
    queries += [(50, docs[7][1]), (51, "nowhere"), (52, None), (53, ""), (54, "x1 X1 x1"), (54, "x1 X1 x1"), (None, "x2"), (55, "only\x80here")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, score int").repartition(4)
    found = rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(score_all(docs, queries, k), key=str)


def test_no_documents_and_no_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).collect() == rank_documents(docs, queries.limit(0)).collect() == []
