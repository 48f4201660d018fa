"""Training, the model store and scoring, with two small settings in place of the full search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bytovka.markets import SALE
from bytovka.operators import training as tr
from bytovka.plans import models
from bytovka.sources.tables import read_listings

SMALL = [tr.BoostSettings(num_trees=2, max_depth=3), tr.BoostSettings(num_trees=4, max_depth=3)]


def test_best_setting_is_never_a_missing_score():
    nan = float("nan")
    assert tr.best_index([nan, 0.5, 0.3, 0.3]) == 2
    assert tr.best_index([nan, nan]) == 0


def test_training_scoring_and_a_changed_table(spark, tables_dir, tmp_path, monkeypatch):
    folder, flats = str(tmp_path), read_listings(spark, tables_dir, SALE)
    flats.write.parquet(f"{folder}/flats.parquet")

    # Nothing saved: scores are NULL, everything else that needs a model fails.
    unscored = models.score_sale_listings(spark, folder).agg(F.count("*"), F.count("predicted_price"), F.count("market_delta")).first()
    assert unscored[0] > 0 and unscored[1:] == (0, 0)
    with pytest.raises(FileNotFoundError):
        models.feature_importance(spark, folder)

    monkeypatch.setattr(tr, "draw_settings", lambda: SMALL)
    metrics = models.train_sale_model(spark, folder).collect()
    cohort = models.market_features(spark, folder, SALE).count()
    assert {r["model"] for r in metrics} == {"baseline", "tuned"}
    assert all(r["n_train"] + r["n_test"] == cohort and r["rmse"] >= r["mae"] >= 0 and r["r2"] <= 1 for r in metrics)
    trials = models.tune_boosted_model(spark, folder).orderBy("trial").collect()
    best = min(trials, key=lambda r: (r["cv_mae_log"], r["trial"]))
    assert [r["num_trees"] for r in trials] == [2, 4] and [r["trial"] for r in trials if r["is_best"]] == [best["trial"]]
    ranked = models.feature_importance(spark, folder).orderBy("rank").collect()
    assert [r["splits"] for r in ranked] == sorted((r["splits"] for r in ranked), reverse=True)
    assert 0 < len(ranked) <= 20 and all(0 <= r["gain"] <= 1 for r in ranked)

    # A second training of the same table gives the same models in a folder of its own.
    first = models.saved_run(spark, folder, SALE)
    second = models.train_market(spark, folder, SALE)
    assert second != first and models.saved_run(spark, folder, SALE) == second
    for table in ("trials", "metrics", "importance", "tuned/trees"):
        one, other = (spark.read.parquet(f"{run}/{table}").collect() for run in (first, second))
        assert sorted(map(str, one)) == sorted(map(str, other))

    # The table is replaced: its own listings are scored by the saved model, and training sees a new version.
    renamed = flats.limit(40).withColumn("hash_id", F.col("hash_id") + 10**12)
    renamed.write.mode("overwrite").parquet(f"{folder}/flats.parquet")
    spark.catalog.refreshByPath(f"{folder}/flats.parquet")
    scored = models.score_sale_listings(spark, folder).collect()
    assert scored and all(r["hash_id"] > 10**12 and r["predicted_price"] > 0 for r in scored)
    assert all((r["market_delta_raw"] < 0) == (r["price"] < r["predicted_price"]) for r in scored)
    assert models.saved_run(spark, folder, SALE, models.table_version(spark, folder, SALE.table)) is None
