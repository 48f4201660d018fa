"""Boosted trees: as accurate as the library's, the same for any row order, and whole in several parts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from bytovka.operators import boosting
from bytovka.operators.boosting import Booster, BoostSettings, Encoding, boost, fit_trees, predict, validation_errors

ENCODING = Encoding(("size", "place"), (("kind", 4),), ("lift",))
SCHEMA = "hash_id long, size double, place double, kind double, lift int, label double, held boolean"


def made_up(n, seed=1):
    """Listings made up for the test: the label follows size, one kind and the lift; kind 4 is unseen."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        size, place, kind, lift = draw.uniform(0, 3), draw.uniform(-1, 1), draw.randrange(5), draw.randrange(2)
        label = size + (kind == 2) * 1.5 - 0.5 * lift * (place > 0) + draw.gauss(0, 0.05)
        rows.append((i, size, place, float(kind), lift, label, i % 4 == 0))
    return rows


def test_splits_reduce_the_squared_error_most():
    rows = np.array([r[1:5] for r in made_up(80)])
    residual = np.array([r[5] for r in made_up(80)]) - 2
    booster = Booster(rows, ENCODING)
    tree = booster.grow(booster.cells(rows), residual, 1, ~np.isnan(booster.limit))

    def gain(yes):
        pull = np.sign(residual)
        return sum(p.sum() ** 2 / len(p) for p in (pull[yes], pull[~yes])) - pull.sum() ** 2 / len(pull)

    ways = [rows[:, c] <= x for c in (0, 1, 3) for x in np.unique(rows[:, c])[:-1]] + [rows[:, 2] == k for k in range(4)]
    assert tree.gain[0] == pytest.approx(max(gain(yes) for yes in ways if yes.any()))
    yes = rows[:, tree.column[0]] == tree.limit[0] if tree.column[0] == 2 else rows[:, tree.column[0]] <= tree.limit[0]
    assert tree.value[1:].tolist() == [np.median(residual[yes]), np.median(residual[~yes])]


def test_as_accurate_as_the_library(spark):
    rows = spark.createDataFrame(made_up(400), SCHEMA)
    train, held, settings = rows.where("not held"), rows.where("held"), BoostSettings(30, 0.2, 3)
    own = predict(held, fit_trees(train, ENCODING, settings, 300, 42), ENCODING)
    assembler = VectorAssembler(inputCols=["size", "place", *[f"k{i}" for i in range(4)], "lift"], outputCol="features")
    wide = [assembler.transform(x.select("*", *[(F.col("kind") == i).cast("int").alias(f"k{i}") for i in range(4)])) for x in (train, held)]
    library = GBTRegressor(lossType="absolute", labelCol="label", maxIter=30, stepSize=0.2, maxDepth=3, seed=1).fit(wide[0]).transform(wide[1])
    errors = [x.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0] for x in (own, library)]
    assert errors[0] < 1.1 * errors[1] and errors[0] < 0.25


@pytest.mark.parametrize("part_rows", [10**6, 90])
def test_order_and_partitions_do_not_matter(spark, monkeypatch, part_rows):
    monkeypatch.setattr(boosting, "PART_ROWS", part_rows)
    rows = spark.createDataFrame(made_up(300), SCHEMA)
    settings = [BoostSettings(8, 0.3, 4, 0.8, 0.8), BoostSettings(5, 0.1, 2)]
    found = []
    for table in (rows, rows.orderBy(F.rand(3)).repartition(7)):
        scored = predict(table, fit_trees(table.where("not held"), ENCODING, settings[0], 225, 42), ENCODING)
        errors = validation_errors([(table, ENCODING), (table.withColumn("held", ~F.col("held")), ENCODING)], settings, 300, 42)
        assert sum(held for (s, _), (_, held) in errors.items() if s == 0) == 300
        found.append(([r.prediction for r in scored.orderBy("hash_id").collect()], {k: (e.tolist(), n) for k, (e, n) in errors.items()}))
    assert found[0][0] == pytest.approx(found[1][0])
    assert found[0][1].keys() == found[1][1].keys()
    if part_rows > 300:  # in one part, the held rows are judged by the trees of all others
        x = np.array([r[1:5] for r in made_up(300)])
        label, held = (np.array([r[i] for r in made_up(300)]) for i in (5, 6))
        assert found[0][1][0, 0][0] == pytest.approx(boost(x, label, held, ENCODING, settings[0], 42)[1].tolist())


def test_equal_rows_and_single_rows(spark):
    for rows in ([(1, 1.0, 1.0, 0.0, 1, 5.0, False)] * 3, [(1, 1.0, 1.0, 4.0, 1, 5.0, False)]):
        table = spark.createDataFrame(rows, SCHEMA)
        scored = predict(table, fit_trees(table, ENCODING, BoostSettings(3), len(rows), 1), ENCODING)
        assert {r.prediction for r in scored.collect()} == {5.0}


def test_a_fit_needs_little_memory_besides_its_rows():
    draw = np.random.default_rng(2)
    x = np.column_stack([draw.random((100_000, 12)), draw.integers(0, 2, (100_000, 3))])
    encoding = Encoding(tuple(f"n{i}" for i in range(12)), (), ("a", "b", "c"))
    tracemalloc.start()
    boost(x, x[:, 0].copy(), np.zeros(len(x), bool), encoding, BoostSettings(num_trees=1), 1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The rows take 120 bytes each, and the fit holds a copy of them.
    assert most < 4 * x.nbytes


def test_of_two_children_only_the_smaller_one_is_summed(monkeypatch):
    summed, sums = [], Booster._sums
    monkeypatch.setattr(Booster, "_sums", lambda self, cells, pull, rows, *nodes: summed.append(len(rows)) or sums(self, cells, pull, rows, *nodes))
    rows = np.array([r[1:5] for r in made_up(400)])
    booster = Booster(rows, ENCODING)
    booster.grow(booster.cells(rows), np.array([r[5] for r in made_up(400)]) - 2, 5, ~np.isnan(booster.limit))
    assert len(summed) == 5 and summed[0] == 400 and max(summed[1:]) <= 200
