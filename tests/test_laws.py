"""Laws of the upsert, quantiles, split, labels, confidence and the least-squares baseline."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bytovka.functions import features as fx
from bytovka.markets import SALE
from bytovka.operators import training as tr
from bytovka.operators.quantiles import approx_quantiles, exact_quantiles
from bytovka.plans import models


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]  # one group holds most rows, many ties
    rows += [(f"g{i % 7}", rng.random() * 100) for i in range(500)] + [("single", 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.9], by=["g"], names=["a", "b", "c"]).collect()}
    for g in {r[0] for r in rows}:
        xs = [x for k, x in rows if k == g and x is not None]
        if not xs:
            assert g not in got
            continue
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
            assert abs(got[g][name] - float(np.percentile(xs, p * 100))) < 1e-9
        assert got[g]["n"] == len(xs)


def test_approx_quantiles_rank_within_tolerance(spark):
    xs = [float(i) for i in range(10000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    q = approx_quantiles(df, "x", [0.5, 0.9], names=["m", "p"]).first()
    assert abs(q["m"] - 4999.5) <= 0.01 * 10000 and abs(q["p"] - 8999.1) <= 0.01 * 10000


T = dt.datetime(2026, 6, 1)


def _obs(spark, rows):
    schema = "hash_id bigint, run_id string, page int, position int, fetched_at timestamp_ntz, price bigint"
    return spark.createDataFrame(rows, schema)


def test_holdout_share_and_stability(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "hash_id")
    flagged = ids.select("hash_id", tr.holdout_flag().alias("t"))
    share = flagged.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.17 <= share <= 0.23
    again = ids.repartition(13).select("hash_id", tr.holdout_flag().alias("t"))
    assert sorted(flagged.collect()) == sorted(again.collect())


def test_delta_label_examples(spark):
    df = spark.createDataFrame([(0.125,), (-0.001,), (0.0,), (-0.125,), (None,), (0.135,)], "d double")
    got = [r[0] for r in df.select(fx.delta_label("d")).collect()]
    assert got == ["+12% [red]", "-0% [green]", "+0% [red]", "-12% [green]", None, "+14% [red]"]


def test_confidence_examples(spark):
    from bytovka.operators.valuation import request_confidence

    rows = [
        (1, "sale", 60.0, "Praha 5", "2+kk", "Dobrý", None),
        (2, "sale", None, None, "Unknown", None, None),
        (3, "rent", None, "Unknown", None, None, "Unknown"),
        (4, "sale", 900.0, "Praha 5", "2+kk", "Dobrý", None),
        (5, "rent", 60.0, "unknown", "2+kk", "Dobrý", "Vybavený"),
    ]
    df = spark.createDataFrame(rows, "request_id long, market string, usable_area double, district string, "
                                     "disposition string, building_condition string, furnished string")
    got = {r["request_id"]: (r["confidence"], r["band"]) for r in df.select("request_id", *request_confidence()).collect()}
    assert got == {1: (95.0, "high"), 2: (68.0, "medium"), 3: (64.0, "medium"), 4: (40.0, "low"), 5: (95.0, "high")}


def test_baseline_residuals_sum_to_zero_and_reload_predicts_the_same(spark, tables_dir, tmp_path):
    feats = models.market_features(spark, tables_dir, SALE)
    train, test = tr.split(feats)
    model = tr.fit_linear(train, tr.fit_preprocessor(train, SALE))
    mean_resid = model.transform(train).agg(F.avg(F.col("label") - F.col("prediction"))).first()[0]
    assert abs(mean_resid) < 1e-6
    path = str(tmp_path / "baseline")
    model.write().overwrite().save(path)
    a = model.transform(test).select("hash_id", "prediction").collect()
    b = PipelineModel.load(path).transform(test).select("hash_id", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_baseline_predictions_equal_numpy_least_squares(spark, tables_dir):
    feats = models.market_features(spark, tables_dir, SALE)
    train, _ = tr.split(feats)
    pre = tr.fit_preprocessor(train, SALE)
    vectors = pre.transform(train).cache()
    model = tr.fit_baseline(vectors, pre)
    rows = model.transform(vectors).select(
        vector_to_array(tr.FEATURES).alias("x"), "label", "prediction"
    ).collect()
    vectors.unpersist()
    x = np.array([[1.0, *r["x"]] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    got = np.array([r["prediction"] for r in rows])
    assert np.allclose(got, expected, rtol=1e-7, atol=1e-7)


def test_unseen_categories_still_score(spark, tables_dir):
    feats = models.market_features(spark, tables_dir, SALE)
    train, _ = tr.split(feats)
    model = tr.fit_linear(train, tr.fit_preprocessor(train, SALE))
    odd = train.limit(1).withColumn("neighborhood", F.lit("Nowhere at all")).withColumn("district", F.lit("Praha 99"))
    assert model.transform(odd).select("prediction").first()[0] is not None


def test_draw_settings_are_distinct_and_in_grid():
    s = tr.draw_settings()
    assert len(s) == 10 and len(set(s)) == 10
    for x in s:
        assert x.num_trees in tr.GRID["num_trees"] and x.max_depth in tr.GRID["max_depth"]
    assert s == tr.draw_settings()
