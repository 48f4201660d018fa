"""What each column adds to a prediction of boosted trees, as Shapley values.

Columns become known one after the other. While a column is unknown, its splits
send a listing both ways, in the proportion of the training rows. A column's
value is its mean effect over all orders. On the way to one leaf the expected
output is a product with one factor for each column, so the mean over all orders
is the integral of a polynomial, which a few points give exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Encoding, Forest, gather_trees

#: Rows and factors that are multiplied in one go.
ROWS, FACTORS = 512, 4096


@dataclass
class Ways:
    """The ways from the roots to the leaves. Each has one factor for every column that it splits on.

    ``split`` and ``side`` are the splits of all factors, ``first`` where those of each factor begin. ``share`` is the
    part of the training rows that a factor's splits let through, ``way`` the factor's leaf.
    """

    split: np.ndarray
    side: np.ndarray
    first: np.ndarray
    column: np.ndarray
    share: np.ndarray
    way: np.ndarray
    value: np.ndarray
    base: float

    @classmethod
    def of(cls, forest: Forest, leaf_rows: np.ndarray) -> Ways:
        """All ways, given the number of training rows in each leaf."""
        trees = forest.trees
        splits = np.flatnonzero(trees.column >= 0)
        parent, side = np.full(len(trees.column), -1), np.zeros(len(trees.column), bool)
        for step in (0, 1):
            parent[trees.left[splits] + step], side[trees.left[splits] + step] = splits, step == 0
        leaves = np.flatnonzero(trees.column < 0)
        climbs, at, below = [], leaves, leaves
        rows = np.zeros(len(trees.column))
        while len(at):
            np.add.at(rows, at, leaf_rows[below])
            inner = parent[at] >= 0
            at, below = at[inner], below[inner]
            climbs.append((below, at))
            at = parent[at]
        leaf, node = (np.concatenate(x) for x in zip(*climbs, strict=True))
        order = np.lexsort((trees.column[parent[node]], leaf))
        leaf, node = leaf[order], node[order]
        split = parent[node]
        column = trees.column[split]
        first = np.flatnonzero(np.append(True, (np.diff(leaf) != 0) | (np.diff(column) != 0))[: len(leaf)])
        passed = rows[node] / np.maximum(rows[split], 1)
        share = np.multiply.reduceat(passed, first) if len(first) else passed
        total = max(rows[forest.roots[0]], 1)
        base = float((trees.value[leaves] * rows[leaves]).sum() / total / forest.parts)
        return cls(split, side[node], first, column[first], share, leaf[first], trees.value[leaf[first]] / forest.parts, base)

    def chunks(self) -> Iterator[tuple[slice, slice]]:
        """Factors, with their splits, in pieces of about ``FACTORS`` that keep each way whole."""
        starts = np.flatnonzero(np.append(True, np.diff(self.way) != 0)[: len(self.way)])
        at = 0
        while at < len(self.way):
            after = np.searchsorted(starts, at + FACTORS)
            end = int(starts[after]) if after < len(starts) else len(self.way)
            last = int(self.first[end]) if end < len(self.first) else len(self.split)
            yield slice(at, end), slice(int(self.first[at]), last)
            at = end


def shapley_values(x: np.ndarray, forest: Forest, ways: Ways) -> np.ndarray:
    """Each column's part in the output for each row of ``x``; with ``ways.base`` they add up to the output."""
    trees, out = forest.trees, np.zeros(x.shape)
    for factors, splits in ways.chunks():
        split, first = ways.split[splits], ways.first[factors] - splits.start
        column, limit = trees.column[split], trees.limit[split]
        share, way = ways.share[factors], ways.way[factors]
        start = np.flatnonzero(np.append(True, np.diff(way) != 0))
        size = np.diff(np.append(start, len(way)))
        # So many points integrate the product of all other factors exactly.
        points, weights = np.polynomial.legendre.leggauss(-(-int(size.max()) // 2))
        to_column = np.zeros((len(way), x.shape[1]))
        to_column[np.arange(len(way)), ways.column[factors]] = ways.value[factors]
        for at in range(0, len(x), ROWS):
            value = x[at : at + ROWS, column]
            yes = np.where(forest.is_category[column], value == limit, value <= limit)
            passes = np.logical_and.reduceat(yes == ways.side[splits], first, axis=1)
            others = np.zeros(passes.shape)
            for known, weight in zip((points + 1) / 2, weights / 2, strict=True):
                factor = np.maximum(known * passes + (1 - known) * share, 1e-300)
                others += weight * np.repeat(np.multiply.reduceat(factor, start, axis=1), size, axis=1) / factor
            out[at : at + ROWS] += ((passes - share) * others) @ to_column
    return out


def explain(rows: DataFrame, train: DataFrame, trees: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``base``, the mean output over the encoded ``train`` rows, and ``contributions``, one for each encoded column.

    They add up to the trees' output for the row. Trees and counts of their
    leaves go to every executor; their number follows the settings, not the rows.
    """
    forest = gather_trees(trees, encoding)
    spark, columns = rows.sparkSession, [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(encoding.columns)]
    sent = spark.sparkContext.broadcast(forest)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = sent.value
        found = np.zeros(len(forest.trees.column), np.int64)
        for batch in batches:
            x = batch.to_numpy(float)
            for at in range(0, len(x), 1024):
                leaves = forest.trees.leaves(x[at : at + 1024], forest.roots, forest.is_category)
                found += np.bincount(leaves.ravel(), minlength=len(found))
        yield pd.DataFrame({"leaf": np.flatnonzero(found), "n": found[found > 0]})

    leaf_rows = np.zeros(len(forest.trees.column))
    for r in train.select(*columns).mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).collect():
        leaf_rows[r["leaf"]] = r["n"]
    ways = Ways.of(forest, leaf_rows)
    sent_ways = spark.sparkContext.broadcast(ways)

    @F.pandas_udf("array<double>")
    def contributions(*columns: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy(float) for c in columns], 1)
        return pd.Series(list(shapley_values(x, sent.value, sent_ways.value)))

    return rows.withColumns({"base": F.lit(ways.base), "contributions": contributions(*columns)})
