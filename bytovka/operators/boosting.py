"""Gradient-boosted regression trees with absolute loss: every fit of a search is one group of a single Spark job.

A fit needs a row's few feature columns only, as numbers. Up to ``PART_ROWS``
training rows go to one task, which bins them once and grows all trees of the
fit in memory; the fits of a search run side by side. A larger table is dealt
into parts by listing id. Each part grows its own trees, and a prediction is the
mean of the parts, so tasks never exchange anything and no row is left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a fit that one task holds, and bins of a numeric column.
PART_ROWS, BINS = 4_000_000, 64
#: Rows that are looked at in one go, so that what a tree needs besides the rows stays small.
BLOCK = 1 << 15


@dataclass(frozen=True)
class BoostSettings:
    """``subsample`` and ``feature_fraction`` are the shares of rows and encoded features that a tree sees."""

    num_trees: int = 100
    step_size: float = 0.1
    max_depth: int = 5
    subsample: float = 1.0
    feature_fraction: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """Feature columns in order: numbers, then indexes of categories (with the number of categories), then 0/1 flags.

    Each number, category and flag is one encoded feature. An index beyond the
    categories stands for an unseen one, on which no tree splits.
    """

    numbers: tuple[str, ...]
    categories: tuple[tuple[str, int], ...]
    flags: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *(c for c, _ in self.categories), *self.flags]


@dataclass
class Trees:
    """Nodes of one or several trees. Rows with ``column`` <= ``limit`` (== for a category) go to ``left``, others to ``left`` + 1.

    A leaf has ``column`` -1; ``feature`` and ``gain`` tell what a split uses and how much it helps.
    """

    column: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    gain: np.ndarray

    @classmethod
    def join(cls, trees: Sequence[Trees]) -> tuple[Trees, np.ndarray]:
        """All trees as one, and their roots."""
        roots = np.cumsum([0, *(len(t.column) for t in trees)])[:-1]
        moved = [t.left + root for t, root in zip(trees, roots, strict=True)]
        parts = {f.name: np.concatenate([getattr(t, f.name) for t in trees]) for f in fields(cls) if f.name != "left"}
        return cls(left=np.concatenate(moved), **parts), roots

    def leaves(self, x: np.ndarray, roots: np.ndarray | int, is_category: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` reaches from each root."""
        rows = np.arange(len(x)).reshape(-1, *[1] * np.ndim(roots))
        node = np.broadcast_to(roots, (len(x), *np.shape(roots)))
        while (self.column[node] >= 0).any():
            column, limit = self.column[node], self.limit[node]
            value = x[rows, column]
            yes = np.where(is_category[column], value == limit, value <= limit)
            node = np.where(column < 0, node, self.left[node] + ~yes)
        return node


class Booster:
    """The rows of one fit, binned, and the trees grown on them."""

    def __init__(self, x: np.ndarray, encoding: Encoding) -> None:
        n_numbers, sizes = len(encoding.numbers), [n for _, n in encoding.categories]
        self.is_category = np.array([False] * n_numbers + [True] * len(sizes) + [False] * len(encoding.flags))
        # limits[c][i] is the value that separates bin i of a column from the next one.
        self.limits = [np.arange(n, dtype=float) for n in [0] * n_numbers + sizes + [1] * len(encoding.flags)]
        for c in range(n_numbers):
            known = np.unique(x[:, c])
            if len(known) > BINS:
                known = np.unique(np.quantile(x[:, c], np.linspace(0, 1, BINS)))
            self.limits[c] = (known[1:] + known[:-1]) / 2
        # Cells of all columns side by side; the last of a column has no split of its own.
        width = np.array([len(limits) + 1 for limits in self.limits])
        self.start = np.cumsum(width) - width
        self.of_cell = np.repeat(np.arange(len(width)), width)
        self.limit = np.concatenate([np.append(limits, np.nan) for limits in self.limits])
        one_each = np.where(self.is_category[self.of_cell], np.arange(width.sum()) - self.start[self.of_cell], 0)
        first = np.cumsum([0, *(n if cat else 1 for n, cat in zip(width - 1, self.is_category, strict=True))])[:-1]
        self.feature = first[self.of_cell] + one_each
        self.n_features = int(first[-1]) + 1

    def cells(self, x: np.ndarray) -> np.ndarray:
        found = (np.searchsorted(limits, x[:, c], "left") for c, limits in enumerate(self.limits))
        kind = np.min_scalar_type(len(self.limit))
        return np.stack([(cell + start).astype(kind) for cell, start in zip(found, self.start, strict=True)], 1)

    def grow(self, cells: np.ndarray, residual: np.ndarray, depth: int, usable: np.ndarray) -> Trees:
        """One tree for the signs of the residuals; a leaf's value is the median residual."""
        return self.grow_and_place(cells, residual, depth, usable)[0]

    def grow_and_place(self, cells: np.ndarray, residual: np.ndarray, depth: int, usable: np.ndarray) -> tuple[Trees, np.ndarray]:
        """The tree that ``grow`` gives, and the leaf that each row reaches."""
        pull, n = np.sign(residual), len(cells)
        nodes = [(np.array([-1]), np.array([0.0]), np.array([0]), np.array([-1]), np.array([0.0]))]
        size, first, leaf, open_rows = 1, 0, np.zeros(n, int), np.arange(n)
        # Rows and sums of every open node by cell.
        count, total = self._sums(cells, pull, open_rows, leaf, 1)
        for level in range(depth):
            width = size - first
            all_count, all_total = (np.add.reduceat(x, self.start, 1)[:, :1] for x in (count, total))
            # The same on the yes side of each split.
            yes_count, yes_total = (self._yes(x) for x in (count, total))
            no_count, no_total = all_count - yes_count, all_total - yes_total
            possible = usable & (yes_count > 0) & (no_count > 0)
            gain = yes_total**2 / np.maximum(yes_count, 1) + no_total**2 / np.maximum(no_count, 1) - all_total**2 / np.maximum(all_count, 1)
            gain = np.where(possible, gain, 0)
            best = gain.argmax(1)
            most = gain[np.arange(width), best]
            split = most > 1e-9
            if not split.any():
                break
            left = size + 2 * (np.cumsum(split) - 1)
            column, limit, child, feature, gained = nodes[-1]
            column[split], limit[split], child[split] = self.of_cell[best[split]], self.limit[best[split]], left[split]
            feature[split], gained[split] = self.feature[best[split]], most[split]
            # Rows of split nodes move on to the children.
            own = leaf[open_rows] - first
            if not split.all():
                open_rows, own = open_rows[split[own]], own[split[own]]
            used = self.of_cell[best]
            least = np.where(self.is_category[used], best, 0)
            cell = cells[open_rows, used[own]]
            leaf[open_rows] = left[own] + ~((cell <= best[own]) & (cell >= least[own]))
            first, size = size, size + 2 * int(split.sum())
            k = size - first
            nodes.append((np.full(k, -1), np.zeros(k), np.zeros(k, int), np.full(k, -1), np.zeros(k)))
            if level < depth - 1:
                # Of two children, the one with fewer rows is summed; the other has the rest of their parent.
                fewer = (no_count < yes_count)[split, best[split]]
                place = leaf[open_rows] - first
                pair = place >> 1
                summed = (place & 1) == fewer[pair]
                own_sums = self._sums(cells, pull, open_rows[summed], pair[summed], k // 2)
                count, total = (
                    np.stack([np.where(fewer[:, None], x[split] - own, own), np.where(fewer[:, None], own, x[split] - own)], 1).reshape(k, -1)
                    for x, own in zip((count, total), own_sums, strict=True)
                )
        column, limit, child, feature, gained = (np.concatenate(x) for x in zip(*nodes, strict=True))
        # By leaf, and by residual within each; small numbers are sorted in one pass.
        order = np.argsort(residual)
        order = order[np.argsort(leaf[order].astype(np.min_scalar_type(size)), kind="stable")]
        ends = np.cumsum(np.append(0, np.bincount(leaf, minlength=size)))
        low, high = ends[:-1], np.maximum(ends[1:] - 1, ends[:-1])
        inside = residual[order]
        middle = [inside[np.minimum(i, n - 1)] for i in ((low + high) // 2, (low + high + 1) // 2)]
        value = np.where(ends[1:] > ends[:-1], (middle[0] + middle[1]) / 2, 0)
        return Trees(column, limit, child, value, feature, gained), leaf

    def _sums(self, cells: np.ndarray, pull: np.ndarray, rows: np.ndarray, node: np.ndarray, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Number and total pull of the ``rows`` in each cell of each node; ``node`` is that of each row."""
        n_cells = len(self.limit)
        count, total = np.zeros(n_nodes * n_cells, int), np.zeros(n_nodes * n_cells)
        for begin in range(0, len(rows), BLOCK):
            some = rows[begin : begin + BLOCK]
            at = ((node[begin : begin + BLOCK] * n_cells)[:, None] + cells[some]).ravel()
            count += np.bincount(at, minlength=len(count))
            total += np.bincount(at, np.repeat(pull[some], cells.shape[1]), len(count))
        return count.reshape(n_nodes, -1), total.reshape(n_nodes, -1)

    def _yes(self, x: np.ndarray) -> np.ndarray:
        """Totals of the rows that each cell's split sends left: one category, or all values up to the cell."""
        running = np.cumsum(x, 1)
        before = np.where(self.start > 0, running[:, self.start - 1], 0)
        return np.where(self.is_category[self.of_cell], x, running - before[:, self.of_cell])


def _output(tree: Trees, x: np.ndarray, is_category: np.ndarray) -> np.ndarray:
    blocks = (tree.value[tree.leaves(x[at : at + BLOCK], 0, is_category)] for at in range(0, len(x), BLOCK))
    return np.concatenate([np.zeros(0), *blocks])


def boost(
    x: np.ndarray, label: np.ndarray, held: np.ndarray, encoding: Encoding, settings: BoostSettings, seed: int
) -> tuple[list[Trees], np.ndarray]:
    """Trees fitted on the rows that are not ``held``, the first one a constant, and the total absolute error on
    the held ones after each further tree."""
    fit_x, fit_label, held_x = x[~held], label[~held], x[held]
    if not len(fit_x):
        return [], np.full(settings.num_trees, np.nan)
    booster, draw = Booster(fit_x, encoding), np.random.default_rng(seed)
    cells, n = booster.cells(fit_x), len(fit_x)
    middle = float(np.median(fit_label))
    nothing = np.array([-1])
    trees = [Trees(nothing, np.array([0.0]), np.array([0]), np.array([middle]), nothing, np.array([0.0]))]
    output, held_output, errors = np.full(n, middle), np.full(held.sum(), middle), []
    for _ in range(settings.num_trees):
        features = np.sort(draw.permutation(booster.n_features)[: max(1, round(settings.feature_fraction * booster.n_features))])
        usable = np.isin(booster.feature, features) & ~np.isnan(booster.limit)
        order, n_rows = draw.permutation(n), max(1, round(settings.subsample * n))
        rows, others = np.sort(order[:n_rows]), order[n_rows:]
        tree, leaf = booster.grow_and_place(cells[rows] if len(others) else cells, (fit_label - output)[rows], settings.max_depth, usable)
        tree.value = tree.value * settings.step_size
        output[rows] += tree.value[leaf]
        output[others] += _output(tree, fit_x[others], booster.is_category)
        held_output += _output(tree, held_x, booster.is_category)
        errors.append(np.abs(label[held] - held_output).sum())
        trees.append(tree)
    return trees, np.array(errors)


# ---------------------------------------------------------------- Spark jobs

TREE_COLUMNS = "column array<int>, limit array<double>, left array<int>, value array<double>, feature array<int>, gain array<double>"


def _parts(rows: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    n = max(1, -(-n_rows // PART_ROWS))
    return rows.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "hash_id"), F.lit(n)).cast("int")), n


def _arrays(group: pd.DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and labels in an order that depends on the listings alone, and that order."""
    order = np.lexsort((group["label"], group["hash_id"]))
    x = np.empty((len(group), len(columns)))
    for i, c in enumerate(columns):
        x[:, i] = group[c].to_numpy(float)[order]
    return x, group["label"].to_numpy(float)[order], order


def validation_errors(
    folds: Sequence[tuple[DataFrame, Encoding]], settings: Sequence[BoostSettings], n_rows: int, seed: int
) -> dict[tuple[int, int], tuple[np.ndarray, int]]:
    """For each setting and fold: the total absolute error on the held rows after each tree, and their number.

    ``folds`` holds all rows for each fold, encoded for it, with ``hash_id``,
    ``label`` and ``held``. In a table of several parts, each part's trees are
    tried on the held rows of that part.
    """
    frames = []
    for k, (rows, encoding) in enumerate(folds):
        same = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(encoding.columns)]
        frames.append(rows.select(F.lit(k).alias("fold"), "hash_id", "label", "held", *same))
    rows, n_parts = _parts(frames[0], n_rows)
    for frame in frames[1:]:
        rows = rows.unionByName(_parts(frame, n_rows)[0])
    jobs = F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1)))
    encodings = [e for _, e in folds]
    # Many more partitions than fits, so that two long fits seldom meet in one task.
    dealt = rows.withColumn("setting", jobs).repartition(8 * len(settings) * len(folds) * n_parts, "setting", "fold", "part")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        setting, fold = int(group["setting"].iloc[0]), int(group["fold"].iloc[0])
        x, label, order = _arrays(group, [f"x{i}" for i in range(len(encodings[fold].columns))])
        held = group["held"].to_numpy(bool)[order]
        _, errors = boost(x, label, held, encodings[fold], settings[setting], seed)
        return pd.DataFrame({"setting": [setting], "fold": [fold], "errors": [errors], "held": [int(held.sum())]})

    found: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
    fitted = dealt.groupBy("setting", "fold", "part").applyInPandas(fit, "setting int, fold int, errors array<double>, held long")
    for r in fitted.collect():
        errors, held = found.get((r["setting"], r["fold"]), (0, 0))
        found[r["setting"], r["fold"]] = (errors + np.array(r["errors"]), held + r["held"])
    return found


def fit_trees(rows: DataFrame, encoding: Encoding, settings: BoostSettings, n_rows: int, seed: int) -> DataFrame:
    """The trees of a fit on encoded ``rows`` (with ``hash_id`` and ``label``), one row for each, numbered within each part."""
    dealt, n = _parts(rows.select("hash_id", "label", *encoding.columns), n_rows)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        x, label, _ = _arrays(group, encoding.columns)
        trees, _ = boost(x, label, np.zeros(len(x), bool), encoding, settings, seed)
        return pd.DataFrame([{"part": part, "tree": i, **asdict(tree)} for i, tree in enumerate(trees)])

    return dealt.repartition(8 * n, "part").groupBy("part").applyInPandas(fit, f"part int, tree int, {TREE_COLUMNS}")


@dataclass
class Forest:
    """All trees of a model as one, with their roots; the model's output is the mean over its ``parts``."""

    trees: Trees
    roots: np.ndarray
    is_category: np.ndarray
    parts: int


def gather_trees(trees: DataFrame, encoding: Encoding) -> Forest:
    """A model's trees on the driver; their number follows the settings."""
    found = trees.orderBy("part", "tree").collect()
    joined, roots = Trees.join([Trees(**{f.name: np.array(r[f.name]) for f in fields(Trees)}) for r in found])
    is_category = np.array([False] * len(encoding.numbers) + [True] * len(encoding.categories) + [False] * len(encoding.flags))
    return Forest(joined, roots, is_category, len({r["part"] for r in found}))


def predict(rows: DataFrame, trees: DataFrame, encoding: Encoding, output: str = "prediction") -> DataFrame:
    """Add the trees' output to encoded ``rows``. All trees are sent to every executor."""
    shared = rows.sparkSession.sparkContext.broadcast(gather_trees(trees, encoding))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        forest = shared.value
        x, total = np.stack([c.to_numpy(float) for c in columns], 1), []
        for at in range(0, len(x), 1024):
            leaves = forest.trees.leaves(x[at : at + 1024], forest.roots, forest.is_category)
            total.append(forest.trees.value[leaves].sum(1) / forest.parts)
        return pd.Series(np.concatenate(total) if total else np.zeros(0))

    return rows.withColumn(output, score(*[F.col(c).cast("double") for c in encoding.columns]))
