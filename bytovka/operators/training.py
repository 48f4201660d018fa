"""Price models: preprocessing, least-squares baseline, boosted trees, tuning, metrics.

Everything is fitted on the training part only. The fitted preprocessor is a
chain of standard, persistable stages:

* a ``SQLTransformer`` that fills numeric NULLs with the training medians
  (exact, computed by a distributed rank) and standardises with the training
  mean and population deviation;
* one ``StringIndexer`` per category (alphabetical labels, unseen values kept
  in an extra slot) and a ``OneHotEncoder`` that drops exactly that slot, so an
  unseen category encodes as all zeros;
* a ``VectorAssembler``: numeric, then one-hot, then the 0/1 flags.

Only statistics, category lists and trees ever reach the driver.
"""

from __future__ import annotations

import itertools
import math
import random
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..markets import FLAG_FEATURES, NUMERIC_FEATURES, Market
from .boosting import BoostSettings, Encoding, fit_trees, predict, validation_errors
from .quantiles import exact_quantiles
from .util import attach_row

SEED = 42
HOLDOUT_FRACTION = 0.2
FEATURES = "features"


# ---------------------------------------------------------------- split


def holdout_flag(hash_id: str = "hash_id", seed: int = SEED, fraction: float = HOLDOUT_FRACTION):
    """True for the hold-out part: a hash of (seed, id) decides, nothing else."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(hash_id)), F.lit(10_000))
    return bucket < F.lit(int(round(fraction * 10_000)))


def fold_of(hash_id: str = "hash_id", folds: int = 3, seed: int = SEED):
    """Cross-validation fold of a listing, fixed by the seed and its id."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), F.col(hash_id)), F.lit(folds)).cast("int")


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = features.withColumn("is_test", holdout_flag())
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test")


# ---------------------------------------------------------------- preprocessing


def _num(name: str) -> str:
    return f"{name}__scaled"


def _idx(name: str) -> str:
    return f"{name}__index"


def _vec(name: str) -> str:
    return f"{name}__onehot"


def fit_preprocessor(train: DataFrame, m: Market) -> PipelineModel:
    """Learn fill values, scaling statistics and category lists from training rows."""
    cats = list(m.categoricals)
    # All numeric medians in one distributed pass over a (column, value) frame.
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])
    long = train.select(F.explode(pairs).alias("p")).select("p.*")
    med = {r["column"]: r["median"] for r in exact_quantiles(long, "value", [0.5], by=["column"], names=["median"]).collect()}
    fill = {c: (med.get(c) if med.get(c) is not None else 0.0) for c in NUMERIC_FEATURES}
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fill[c])).alias(c) for c in NUMERIC_FEATURES])
    stats = filled.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in NUMERIC_FEATURES],
    ).first()
    exprs = []
    for c in NUMERIC_FEATURES:
        mean = stats[f"mean_{c}"] or 0.0
        std = stats[f"std_{c}"] or 0.0
        scale = std if std > 0 else 1.0
        exprs.append(f"(coalesce(CAST({c} AS DOUBLE), {fill[c]!r}) - {mean!r}) / {scale!r} AS {_num(c)}")
    scaler = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=cats, outputCols=[_idx(c) for c in cats], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_vec(c) for c in cats], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[_num(c) for c in NUMERIC_FEATURES] + [_vec(c) for c in cats] + list(FLAG_FEATURES),
        outputCol=FEATURES,
    )
    fitted = Pipeline(stages=[indexer, encoder]).fit(train.select(*cats))
    return PipelineModel(stages=[scaler, *fitted.stages, assembler])


def category_labels(pre: PipelineModel) -> list[tuple[str, list[str]]]:
    """(column, training categories in encoding order) for each categorical."""
    out = []
    for stage in pre.stages:
        if isinstance(stage, StringIndexerModel):
            out += list(zip(stage.getInputCols(), [list(x) for x in stage.labelsArray]))
    return out


def preprocessor_summary(pre: PipelineModel, m: Market) -> list[tuple[str, str, str]]:
    """(kind, column, value) rows describing a fitted preprocessor."""
    rows = [("statement", "", pre.stages[0].getStatement())]
    for col, labels in category_labels(pre):
        rows += [("category", col, lab) for lab in labels]
    return rows


def feature_names(pre: PipelineModel) -> list[str]:
    """Encoded feature names in vector order: numeric, '{column}_{category}', flags."""
    names = list(NUMERIC_FEATURES)
    for col, labels in category_labels(pre):
        names += [f"{col}_{lab}" for lab in labels]
    return names + list(FLAG_FEATURES)


# ---------------------------------------------------------------- models


def fit_baseline(train_vectors: DataFrame, pre: PipelineModel) -> SQLTransformer:
    """Ordinary least squares on the log target, no regularisation.

    One-hot columns with every category kept are collinear with the intercept,
    and small markets have more columns than rows, so the normal equations are
    singular. The Gram matrix of a = [1, x, label] is summed by Spark in one
    pass: each row contributes a_i * a_j for its nonzero entries only (one-hot
    rows are mostly zero), keyed by (i, j) with i <= j and summed by a hash
    aggregate that combines on the map side. The result has at most q(q+1)/2
    entries for q model columns, whatever the row count; the minimum-norm
    least-squares solution of that small system is solved on the driver. The
    fitted model is a ``SQLTransformer`` that adds ``prediction``.
    """
    arr = F.concat(F.array(F.lit(1.0)), vector_to_array(F.col(FEATURES)), F.array(F.col("label").cast("double")))
    a = train_vectors.select(arr.alias("_a"))
    q = F.size(F.col("_a"))
    nonzero = F.filter(F.transform(F.col("_a"), lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda e: e["x"] != 0)
    products = F.flatten(F.transform(F.col("_nz"), lambda e: F.transform(
        F.filter(F.col("_nz"), lambda f: f["i"] >= e["i"]),
        lambda f: F.struct(e["i"].alias("i"), f["i"].alias("j"), (e["x"] * f["x"]).alias("v")),
    )))
    sums = (
        a.select(q.alias("_q"), nonzero.alias("_nz"))
        .select("_q", F.explode(products).alias("_p"))
        .groupBy("_q", "_p.i", "_p.j")
        .agg(F.sum("_p.v").alias("v"))
        .collect()
    )
    size = int(sums[0]["_q"])
    g = np.zeros((size, size))
    ii = np.array([r["i"] for r in sums], dtype=int)
    jj = np.array([r["j"] for r in sums], dtype=int)
    vv = np.array([r["v"] for r in sums], dtype=float)
    g[ii, jj] = vv
    g[jj, ii] = vv
    xtx, xty = g[: size - 1, : size - 1], g[: size - 1, size - 1]
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return linear_predictor(pre, float(coef[0]), [float(c) for c in coef[1:]])


def linear_predictor(pre: PipelineModel, intercept: float, coefficients: list[float]) -> SQLTransformer:
    """A persistable stage computing intercept + coefficients . features from the
    preprocessed columns (scaled numerics, raw categories, flags)."""
    terms = [repr(intercept)]
    pos = 0
    for c in NUMERIC_FEATURES:
        terms.append(f"{coefficients[pos]!r} * {_num(c)}")
        pos += 1
    for col, labels in category_labels(pre):
        pairs = ", ".join(f"{_sql_text(lab)}, {coefficients[pos + i]!r}D" for i, lab in enumerate(labels))
        if pairs:
            terms.append(f"coalesce(try_element_at(map({pairs}), {col}), 0.0D)")
        pos += len(labels)
    for c in FLAG_FEATURES:
        terms.append(f"{coefficients[pos]!r} * CAST({c} AS DOUBLE)")
        pos += 1
    return SQLTransformer(statement=f"SELECT *, ({' + '.join(terms)}) AS prediction FROM __THIS__")


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The search space: 4 x 4 x 4 x 2 x 2 = 256 settings.
GRID = {
    "num_trees": (100, 200, 300, 500),
    "step_size": (0.01, 0.05, 0.1, 0.2),
    "max_depth": (3, 5, 7, 9),
    "subsample": (0.8, 1.0),
    "feature_fraction": (0.8, 1.0),
}


def draw_settings(n: int = 10, seed: int = SEED, grid: dict = GRID) -> list[BoostSettings]:
    """n distinct settings of the grid, drawn reproducibly."""
    keys = list(grid)
    combos = list(itertools.product(*[grid[k] for k in keys]))
    picks = random.Random(seed).sample(range(len(combos)), min(n, len(combos)))
    return [BoostSettings(**dict(zip(keys, combos[i]))) for i in picks]


def tune(train: DataFrame, m: Market, settings: list[BoostSettings], folds: int = 3) -> list[float]:
    """Cross-validated MAE (log space) of each setting; preprocessing refit per fold.

    All fits run in one Spark job. Settings that differ only in their tree count
    share one fit per fold: a boosted model's first n trees are the model of n
    trees. Folds without rows are left out of the mean.
    """
    shapes = sorted({replace(s, num_trees=0) for s in settings}, key=astuple)
    longest = [max(s.num_trees for s in settings if replace(s, num_trees=0) == shape) for shape in shapes]
    with_fold, encoded = train.withColumn("_fold", fold_of(folds=folds)), []
    for k in range(folds):
        pre = fit_preprocessor(with_fold.where(F.col("_fold") != k), m)
        encoded.append((pre.transform(with_fold).withColumn("held", F.col("_fold") == k), encoding(pre)))
    fits = [replace(shape, num_trees=n) for shape, n in zip(shapes, longest, strict=True)]
    errors = validation_errors(encoded, fits, train.count(), SEED)

    def score(s: BoostSettings, k: int) -> float:
        total, held = errors.get((shapes.index(replace(s, num_trees=0)), k), (None, 0))
        return float(total[s.num_trees - 1]) / held if held else math.nan

    return [_mean([score(s, k) for k in range(folds)]) for s in settings]


def _mean(values: list[float]) -> float:
    there = [v for v in values if not math.isnan(v)]
    return sum(there) / len(there) if there else math.nan


def best_index(scores: list[float]) -> int:
    """The lowest score's place, the first of equal ones; a missing score (NaN) never wins over a number."""
    return min(range(len(scores)), key=lambda i: (math.isnan(scores[i]), scores[i], i))


def encoding(pre: PipelineModel) -> Encoding:
    """The preprocessed columns that the boosted trees read, in the order of ``feature_names``."""
    return Encoding(
        tuple(map(_num, NUMERIC_FEATURES)), tuple((_idx(c), len(labels)) for c, labels in category_labels(pre)), FLAG_FEATURES
    )


@dataclass
class BoostedModel:
    """A fitted preprocessor and the trees grown on its output."""

    pre: PipelineModel
    trees: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` (log space) to rows that carry the feature columns."""
        return predict(self.pre.transform(df), self.trees, encoding(self.pre))

    def save(self, path: str) -> None:
        self.pre.save(f"{path}/preprocessor")
        self.trees.write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        return cls(PipelineModel.load(f"{path}/preprocessor"), spark.read.parquet(f"{path}/trees"))


def fit_boosted(train: DataFrame, pre: PipelineModel, settings: BoostSettings) -> BoostedModel:
    """Boosted trees on all training rows."""
    return BoostedModel(pre, fit_trees(pre.transform(train), encoding(pre), settings, train.count(), SEED))


def fit_linear(train: DataFrame, pre: PipelineModel) -> PipelineModel:
    """The least-squares baseline and its preprocessor, as one persistable pipeline."""
    return PipelineModel(stages=[*pre.stages, fit_baseline(pre.transform(train), pre)])


def split_counts(model: BoostedModel) -> DataFrame:
    """How many nodes of all trees split on each encoded feature, and its share of the total gain."""
    names = model.trees.sparkSession.createDataFrame(list(enumerate(feature_names(model.pre))), "index int, feature string")
    nodes = model.trees.select(F.explode(F.arrays_zip("feature", "gain")).alias("n")).where("n.feature >= 0")
    used = nodes.groupBy(F.col("n.feature").alias("index")).agg(F.count(F.lit(1)).alias("splits"), F.sum("n.gain").alias("_gain"))
    total = used.agg(F.sum("_gain").alias("_total"))
    return attach_row(names.join(used, "index"), total).select("feature", "splits", (F.col("_gain") / F.col("_total")).alias("gain"))


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """RMSE, MAE, MAPE (a fraction) and R² about the mean of the actual values."""
    a = F.col(actual).cast("double")
    p = F.col(predicted)
    err = a - p
    agg = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.abs(a)).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
    )
    sst = F.col("_sst")
    return agg.select("rmse", "mae", "mape", (F.lit(1.0) - F.col("_sse") / sst).alias("r2"))
