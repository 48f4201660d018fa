"""Negatives equal those of a comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bytovka.llm import hard_negatives
from bytovka.llm.hard_negatives import Residues, mine_negatives
from bytovka.llm.jobs import embedding_negatives

SCHEMA = "id long, label int, vector array<long>, search string"


def brute_force(rows, every):
    rows, found = [r for r in rows if None not in r and None not in r[2]], []

    def best(anchor, others, k):
        scored = [(sum(a * b for a, b in zip(anchor[2], r[2], strict=False)), r[0]) for r in others]
        return sorted(scored, key=lambda x: (-x[0], x[1]))[:k]

    for anchor in rows:
        if anchor[0] % every == 0:
            others = [r for r in rows if r[1] != anchor[1]]
            for score, positive in best(anchor, [r for r in rows if r[1] == anchor[1] and r[0] != anchor[0]], 5):
                near = [x for x in best(anchor, others, len(others)) if 50 * score <= 100 * x[0] <= 95 * score]
                found += [(anchor[0], positive, i + 1, row, score, s) for i, (s, row) in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize(("seed", "scale", "blocks"), [(1, 3, (4096, 1024, 2048)), (2, 10**7, (9, 4, 13)), (3, 100, (50, 7, 30))])
def test_negatives_equal_all_pairs(spark, monkeypatch, seed, scale, blocks):
    for name, size in zip(("ANCHORS", "SLICE", "ROWS"), blocks, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    draw = random.Random(seed)
    rows = [(i, draw.randrange(3), [draw.randint(-scale, 3 * scale) for _ in range(draw.choice([5, 5, 8]))]) for i in range(300)]
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(60)]  # many equal vectors
    rows += [(2000, None, [1]), (2005, 1, None), (2010, 1, [1, None]), (2015, 2, []), (None, 1, [1]), (2020, 77, [scale]), rows[5], rows[6]]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, mine_negatives(table, "id % 5 = 0").collect())) == brute_force(rows, 5)


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1], "x")], SCHEMA)
    assert mine_negatives(table.limit(0), "id = 1").collect() == mine_negatives(table, "id = 2").collect() == []
    assert mine_negatives(table, "id = 1").collect() == []


@pytest.mark.parametrize(("width", "top"), [(1, 3), (64, 130), (64, 1 << 27), (5000, 1 << 24), (9000, 2)])
def test_scores_are_exact(width, top):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-top, top + 1, (7, width)) for _ in range(2))
    a[0], b[0], b[1] = top, top, -top
    residues = Residues(width * top**2, width)
    assert (residues.product(residues.split(a), residues.split(b)) == a @ b.T).all()


def test_embeddings_without_whole_numbers_take_no_part(spark):
    # Made-up vectors: three usable ones, and one each with a missing, an undefined and an infinite component.
    rows = [(0, [0.5, 0.1], 1), (1, [0.5, 0.2], 1), (2, [0.3, 0.1], 2)]
    rows += [(3 + i, [0.3, x], 2) for i, x in enumerate((None, float("nan"), float("-inf")))]
    found = embedding_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 128 * 128 + 25 * 51, 128 * 76 + 25 * 25)]
