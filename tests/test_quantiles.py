"""Exact quantiles equal Spark's own, with hot groups, hot values and without reused shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bytovka.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_equal_percentile(spark, reuse):
    n = F.col("id")
    group = F.when(n % 3 == 0, "hot").when(n % 997 == 0, None).when(n == 1, "single").otherwise((n % 7).cast("string"))
    value = F.when(n % 5 == 0, 7.0).when(n % 11 == 0, None).otherwise((F.xxhash64("id") % 100_000) / 7)
    rows = spark.range(60_000).select(group.alias("kind"), value.alias("value"), F.lit(1).alias("n")).repartition(13)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for by in (["kind"], []):
            found = exact_quantiles(rows, "value", PROBS, by).collect()
            wanted = rows.where("value is not null").groupBy(*by).agg(F.count("*"), *[F.percentile("value", p) for p in PROBS]).collect()
            assert len(found) == len(wanted)
            for a, b in zip(sorted(found, key=str), sorted(wanted, key=str), strict=True):
                assert a[: len(by) + 1] == b[: len(by) + 1] and list(a[len(by) + 1 :]) == pytest.approx(list(b[len(by) + 1 :]))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_no_rows(spark):
    assert exact_quantiles(spark.range(0), "id", [0.5]).where("n > 0").collect() == []
