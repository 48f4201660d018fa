"""Contributions equal the mean over all orders of the columns, on listings made up for the test."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from bytovka.operators.boosting import BoostSettings, Encoding, fit_trees, gather_trees, predict
from bytovka.operators.explanations import explain

ENCODING = Encoding(("size", "place"), (("kind", 4),), ("lift",))


def expected_output(forest, rows_of, x, known):
    """Expected output when only the ``known`` columns are: other splits go both ways, as the training rows do."""
    trees = forest.trees

    def below(node):
        column = trees.column[node]
        if column < 0:
            return trees.value[node]
        yes, no = trees.left[node], trees.left[node] + 1
        if column in known:
            limit = trees.limit[node]
            return below(yes if (x[column] == limit if forest.is_category[column] else x[column] <= limit) else no)
        return (rows_of[yes] * below(yes) + rows_of[no] * below(no)) / rows_of[node]

    return sum(below(root) for root in forest.roots) / forest.parts


def rows_of_nodes(forest, x):
    rows = np.zeros(len(forest.trees.column))
    for row in x:
        for node in forest.roots:
            while True:
                rows[node] += 1
                column, limit = forest.trees.column[node], forest.trees.limit[node]
                if column < 0:
                    break
                yes = row[column] == limit if forest.is_category[column] else row[column] <= limit
                node = forest.trees.left[node] + (not yes)
    return rows


def listings(n):
    draw = np.random.default_rng(5)
    x = np.stack([draw.uniform(0, 3, n), draw.uniform(-1, 1, n), draw.integers(0, 5, n), draw.integers(0, 2, n)], 1)
    label = x[:, 0] * (1 + x[:, 3]) + (x[:, 2] == 2) * x[:, 1] + draw.normal(0, 0.1, n)
    return [(i, *map(float, row), float(y)) for i, (row, y) in enumerate(zip(x, label, strict=True))]


@pytest.mark.parametrize("settings", [BoostSettings(6, 0.5, 5, 0.8), BoostSettings(3, 0.3, 1)])
def test_contributions_equal_the_mean_over_all_orders(spark, settings):
    rows = spark.createDataFrame(listings(120), "hash_id long, size double, place double, kind double, lift double, label double")
    trees = fit_trees(rows, ENCODING, settings, 120, 42).cache()
    forest = gather_trees(trees, ENCODING)
    x = np.array([r[1:5] for r in listings(120)])
    counts = rows_of_nodes(forest, x)
    found = explain(predict(rows, trees, ENCODING), rows, trees, ENCODING).orderBy("hash_id").collect()
    assert np.mean([r.prediction for r in found]) == pytest.approx(found[0].base)
    for r in found[::10]:
        effects = np.zeros(4)
        for order in permutations(range(4)):
            for i, column in enumerate(order):
                after, before = (expected_output(forest, counts, x[r.hash_id], set(order[:k])) for k in (i + 1, i))
                effects[column] += (after - before) / 24
        assert r.contributions == pytest.approx(effects.tolist(), abs=1e-9)
        assert r.base + sum(r.contributions) == pytest.approx(r.prediction)
    used = set(forest.trees.column[forest.trees.column >= 0].tolist())
    assert all(r.contributions[c] == 0 for r in found for c in set(range(4)) - used)


def test_trees_without_splits_explain_nothing(spark):
    rows = spark.createDataFrame([(1, 1.0, 1.0, 0.0, 1.0, 5.0)] * 2, "hash_id long, size double, place double, kind double, lift double, label double")
    trees = fit_trees(rows, ENCODING, BoostSettings(2), 2, 1)
    assert {(r.base, *r.contributions) for r in explain(rows, rows, trees, ENCODING).collect()} == {(5.0, 0, 0, 0, 0)}
