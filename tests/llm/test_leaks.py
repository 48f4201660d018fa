"""Benchmark items hidden in texts, copied or reworded. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from bytovka.llm import leaks
from bytovka.llm.leaks import STRETCH, common_subsequence, find_leaks


def test_copied_and_reworded_items_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(2)
    common, rare = [f"c{i}" for i in range(40)], [f"r{i}" for i in range(4000)]

    def prose(n):
        return [draw.choice(common if draw.random() < 0.4 else rare) for _ in range(n)]

    items = [prose(n) for n in (14, 20, 33, 45, 59)]
    texts, expected = [], set()
    for i in range(200):
        words = prose(draw.randrange(5, 600))
        if i % 4 == 0:
            k = i // 4 % 5
            said = list(items[k])
            for _ in range(len(said) // 10 if i % 8 else 0):
                said[draw.randrange(len(said))] = "other"
            at = draw.randrange(len(words) + 1)
            words[at:at] = said
            expected.add((i, k))
        texts.append((i, " ".join(words), 0))
    texts += [(900, None, 0), (901, "", 0), (902, "word " * 30_000 + " ".join(items[2]), 0), (903, "one", 0)]
    expected.add((902, 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, item_id int")
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "a b")]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected) and (902, 2) in found
    assert find_leaks(docs, bench.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), bench).collect() == []


def test_items_without_their_opening_across_stretches_and_short_ones(spark, monkeypatch):
    # Two blocks of items.
    monkeypatch.setattr(leaks, "BLOCK", 2)
    draw = random.Random(6)

    def prose(n):
        return [f"r{draw.randrange(4000)}" for _ in range(n)]

    cut, long, short = prose(200), prose(900), ["Only", "three", "words"]
    reworded = [w if i % 10 else "other" for i, w in enumerate(long)]
    texts = [prose(300) + cut[50:] + prose(100), prose(STRETCH - 650) + reworded + prose(500), prose(40) + short, ["three", "only", "words"]]
    texts += [prose(400) for _ in range(100)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    bench = [(i, " ".join(w)) for i, w in enumerate((cut, long, short, ["absent"]))]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(docs, bench).collect()}
    assert found.keys() == {(0, 0), (1, 1), (2, 2)}
    assert 0.75 <= found[0, 0] < 0.8 and 0.9 <= found[1, 1] < 0.95 and found[2, 2] == 1


def test_common_subsequence():
    draw = np.random.default_rng(1)
    for _ in range(50):
        a, b = draw.integers(0, 5, draw.integers(1, 70)), draw.integers(0, 5, draw.integers(0, 80))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]
