"""Exact and approximate quantiles per group, without gathering a group in one task.

``exact_quantiles`` selects by brackets. A sketch of bounded size gives two
values around each quantile; the rows below them are counted, and only the
distinct values between them, about a thousandth of the group, are put in order.
``approx_quantiles`` returns the sketch's own answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .util import attach_row

#: Ranks of the sketch are right to a share 1 / ACCURACY of the group; brackets leave MARGIN times that on each side.
ACCURACY, MARGIN = 10_000, 5


def _qname(p: float) -> str:
    return f"q_{round(p * 1e6)}"


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``by``.

    The quantile at ``p`` is the value at position ``(n - 1) * p`` of the
    group's sorted non-NULL values, interpolated between its two neighbours (the
    rule of ``percentile`` and of pandas). Returns one row per group with at
    least one value: the ``by`` columns, ``n`` and one column per probability.
    """
    by = list(by)
    names = list(names) if names is not None else [_qname(p) for p in probs]
    v = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    edges = [min(1.0, max(0.0, p + side * MARGIN / ACCURACY)) for p in probs for side in (-1, 1)]
    bounds = v.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", edges, ACCURACY).alias("_edges"))
    if by:
        keys = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
        bounded = v.join(bounds.withColumnsRenamed({c: f"_of_{c}" for c in by}), reduce(and_, keys))
    else:
        bounded = attach_row(v, bounds)
    # A row counts for every quantile whose bracket it lies in (by its value) or below (without one).
    # In a small group the margin can be less than one rank, so its brackets take in all values.
    small, edge = F.col("n") <= ACCURACY, F.col("_edges")
    places = F.array(*[
        F.when(small | (F.col("_v") <= edge[2 * i + 1]),
               F.struct(F.lit(i).alias("i"), F.when(small | (F.col("_v") >= edge[2 * i]), F.col("_v")).alias("v")))
        for i in range(len(probs))
    ])
    counted = (
        bounded.select(*by, "n", F.explode(places).alias("_p")).where(F.col("_p").isNotNull())
        .groupBy(*by, "n", "_p.i", "_p.v").agg(F.count(F.lit(1)).alias("_c"))
    )
    upwards = Window.partitionBy(*by, "i").orderBy(F.col("v").asc_nulls_first())
    ranked = counted.withColumn("_upto", F.sum("_c").over(upwards)).where(F.col("v").isNotNull())

    def at(i: int, rank: Column) -> Column:
        return F.min(F.when((F.col("i") == i) & (F.col("_upto") > rank), F.col("v")))

    position = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    found = ranked.groupBy(*by, "n").agg(
        *[at(i, F.floor(x)).alias(f"_low{i}") for i, x in enumerate(position)],
        *[at(i, F.ceil(x)).alias(f"_high{i}") for i, x in enumerate(position)],
    )
    between = [
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}"))
        .otherwise(F.col(f"_low{i}") + (x - F.floor(x)) * (F.col(f"_high{i}") - F.col(f"_low{i}")))
        for i, x in enumerate(position)
    ]
    return found.select(*by, "n", *[x.alias(name) for x, name in zip(between, names, strict=True)])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles: each is a value of the group whose rank lies within
    ``relative_error * n`` of the exact position. Same output shape as
    ``exact_quantiles``."""
    by = list(by)
    names = list(names) if names is not None else [_qname(p) for p in probs]
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    v = F.col(value).cast("double")
    approx = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    per_group = (
        df.where(v.isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), approx.alias("_qs"))
    )
    return per_group.select(
        *by, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)]
    )
