"""Model jobs: features, split, training, tuning, importances, scoring and valuation.

Each market's trained models live in a store under the shared workspace, keyed
by the tables folder and the version of the table they were trained on. Every
training writes its own folder and marks it complete at the end. Scoring and
valuation never train: they apply the newest complete model to the current table.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import features as fx
from ..markets import EARTH_RADIUS_KM, MARKETS, RENT, SALE, Market
from ..operators import analytics as an
from ..operators import training as tr
from ..operators.explanations import explain
from ..operators.features import TooFewRowsError, serving_cohort, serving_features, training_features
from ..operators.valuation import locate_requests, request_confidence, request_features, score_listings
from ..sources.tables import read_listings, read_table
from .ingest import updated_tables
from .workspace import dataset_key, matching_files, new_run_dir, table_version, work_dir

FEATURE_COLUMNS_OUT = ("hash_id", "label")


def _listings(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    return read_listings(spark, tables_dir, m, missing_ok=(m is RENT))


def market_features(spark: SparkSession, tables_dir: str, m: Market, impute: bool = True) -> DataFrame:
    """Training feature rows of a market (``target`` kept)."""
    return training_features(_listings(spark, tables_dir, m), m, impute=impute)


def _feature_output(df: DataFrame, m: Market) -> DataFrame:
    return df.select(*FEATURE_COLUMNS_OUT, *m.feature_columns)


def sale_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready feature row of every sale listing in the training cohort."""
    return _feature_output(market_features(spark, tables_dir, SALE), SALE)


def rent_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready feature row of every rental in the cohort; fails on too little data."""
    return _feature_output(market_features(spark, tables_dir, RENT), RENT)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or hold-out assignment of each training-cohort listing."""
    return an.union_all(
        market_features(spark, tables_dir, m, impute=False).select(
            F.lit(m.name).alias("market"), "hash_id", tr.holdout_flag().alias("is_test")
        )
        for m in MARKETS
    )


def price_area_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area and asking target of every training-cohort listing, per market."""
    return an.union_all(
        market_features(spark, tables_dir, m, impute=False).select(
            F.lit(m.name).alias("market"), "hash_id", "usable_area", "target"
        )
        for m in MARKETS
    )


def top_sale_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sale districts with the most training listings."""
    return an.top_districts(market_features(spark, tables_dir, SALE, impute=False), 10)


def top_district_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale training listings in the ten busiest districts."""
    feats = market_features(spark, tables_dir, SALE, impute=False)
    return an.in_top_districts(feats, an.top_districts(feats, 10)).select(
        "hash_id", "district", F.col("target").alias("price")
    )


def _distribution_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    sale = market_features(spark, tables_dir, SALE, impute=False)
    frames.append(sale.select(F.lit("sale").alias("market"), F.lit("disposition").alias("grouping"),
                              F.col("disposition").alias("group_value"), F.col("target").alias("value")))
    top = an.top_districts(sale, 10)
    frames.append(an.in_top_districts(sale, top).select(
        F.lit("sale").alias("market"), F.lit("district").alias("grouping"),
        F.col("district").alias("group_value"), F.col("target").alias("value")))
    rent = market_features(spark, tables_dir, RENT, impute=False)
    frames.append(rent.select(F.lit("rent").alias("market"), F.lit("disposition").alias("grouping"),
                              F.col("disposition").alias("group_value"), F.col("target").alias("value")))
    # Furnishing is shown only when it has more than one value: a one-row check joined back.
    kinds = rent.agg(F.count_distinct("furnished").alias("_kinds"))
    furnished = rent.select(F.lit("rent").alias("market"), F.lit("furnished").alias("grouping"),
                            F.col("furnished").alias("group_value"), F.col("target").alias("value"))
    from ..operators.util import attach_row

    frames.append(attach_row(furnished, kinds).where(F.col("_kinds") > 1).drop("_kinds"))
    return an.union_all(frames)


def price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot summaries of asking values per layout, busy district and furnishing."""
    return an.box_stats(_distribution_values(spark, tables_dir), ["market", "grouping", "group_value"])


def approx_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``price_distribution`` with approximate quartiles for very large inputs."""
    return an.box_stats(_distribution_values(spark, tables_dir), ["market", "grouping", "group_value"],
                        approximate=True)


def approx_cohort_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians and exact non-NULL counts of the numeric training inputs."""
    from ..operators.quantiles import approx_quantiles

    frames = []
    for m in MARKETS:
        f = market_features(spark, tables_dir, m, impute=False)
        cols = ("usable_area", "floor", "latitude", "longitude", "target")
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("double").alias("value")) for c in cols])
        long = f.select(F.explode(pairs).alias("p")).select("p.*")
        q = approx_quantiles(long, "value", [0.5], by=["column_name"], names=["median"])
        names = f.sparkSession.createDataFrame(
            [(c,) for c in cols], "column_name string"
        )
        # Columns with no value at all still get a row (count 0, median NULL).
        frames.append(names.join(q, "column_name", "left").select(
            F.lit(m.name).alias("market"), "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("non_null"), F.col("median").cast("double")))
    return an.union_all(frames)


# ---------------------------------------------------------------- model store


def store_dir(spark: SparkSession, tables_dir: str, m: Market) -> str:
    """The folder of all models trained on a market's table, with one folder per table version."""
    return f"{work_dir(spark)}/models/{dataset_key(tables_dir, m.table)}/{m.name}"


def saved_run(spark: SparkSession, tables_dir: str, m: Market, version: str = "*") -> str | None:
    """The newest complete training of a market, of one table version or of any; None without one."""
    marks = matching_files(spark, f"{store_dir(spark, tables_dir, m)}/{version}/*/complete/_SUCCESS")
    return marks[-1].removesuffix("/complete/_SUCCESS") if marks else None


def load_model(spark: SparkSession, tables_dir: str, m: Market) -> tr.BoostedModel | None:
    """The market's newest tuned model, or None when none was saved."""
    run = saved_run(spark, tables_dir, m)
    return tr.BoostedModel.load(spark, f"{run}/tuned") if run else None


def train_market(
    spark: SparkSession, tables_dir: str, m: Market, settings: list[tr.BoostSettings] | None = None
) -> str:
    """Train, tune, evaluate and save a market's models; returns the folder of this training."""
    settings = settings or tr.draw_settings()
    run = f"{store_dir(spark, tables_dir, m)}/{table_version(spark, tables_dir, m.table)}/{uuid.uuid4().hex}"
    market_features(spark, tables_dir, m).write.parquet(f"{run}/features")
    train, test = tr.split(spark.read.parquet(f"{run}/features"))
    n_train, n_test = train.count(), test.count()
    scores = tr.tune(train, m, settings)
    best = tr.best_index(scores)
    pre = tr.fit_preprocessor(train, m)
    tr.fit_linear(train, pre).save(f"{run}/baseline")
    tr.fit_boosted(train, pre, settings[best]).save(f"{run}/tuned")
    trials = spark.createDataFrame(
        [(i + 1, s.num_trees, float(s.step_size), s.max_depth, float(s.subsample), float(s.feature_fraction),
          float(scores[i]), i == best) for i, s in enumerate(settings)],
        "trial int, num_trees int, step_size double, max_depth int, subsample double, "
        "feature_fraction double, cv_mae_log double, is_best boolean",
    )
    trials.write.parquet(f"{run}/trials")

    metrics = []
    for name, model in (("baseline", PipelineModel.load(f"{run}/baseline")), ("tuned", tr.BoostedModel.load(spark, f"{run}/tuned"))):
        scored = model.transform(test).withColumn("_pred", fx.to_currency("prediction"))
        metrics.append(tr.regression_metrics(scored, "target", "_pred").select(
            F.lit(name).alias("model"), "*", F.lit(n_train).cast("bigint").alias("n_train"),
            F.lit(n_test).cast("bigint").alias("n_test")))
    an.union_all(metrics).write.parquet(f"{run}/metrics")
    importance(spark, run).write.parquet(f"{run}/importance")
    spark.createDataFrame([(m.name,)], "market string").write.parquet(f"{run}/complete")
    return run


def ensure_trained(spark: SparkSession, tables_dir: str, m: Market) -> str:
    """The complete training of the market's current table, trained now if there is none."""
    version = table_version(spark, tables_dir, m.table)
    return saved_run(spark, tables_dir, m, version) or train_market(spark, tables_dir, m)


def importance(spark: SparkSession, run: str, k: int = 20) -> DataFrame:
    """Top-k encoded features of a saved tuned model by split count, with their share of the total gain."""
    order = [F.col("splits").desc(), F.col("feature").asc()]
    top = tr.split_counts(tr.BoostedModel.load(spark, f"{run}/tuned")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature", "splits", "gain")


def train_sale_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of the sale baseline and tuned models (trained if needed)."""
    return spark.read.parquet(f"{ensure_trained(spark, tables_dir, SALE)}/metrics")


def train_rent_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of the rent baseline and tuned models (trained if needed)."""
    return spark.read.parquet(f"{ensure_trained(spark, tables_dir, RENT)}/metrics")


def tune_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cross-validated boosted-tree settings of the sale model."""
    return spark.read.parquet(f"{ensure_trained(spark, tables_dir, SALE)}/trials")


def _saved_importance(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    run = saved_run(spark, tables_dir, m)
    if run is None:
        raise FileNotFoundError(f"no saved {m.name} model")
    return spark.read.parquet(f"{run}/importance")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 encoded features of the saved tuned sale model; an error without one."""
    return _saved_importance(spark, tables_dir, SALE)


def rent_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 encoded features of the saved tuned rent model; an error without one."""
    return _saved_importance(spark, tables_dir, RENT)


def preprocessor_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill values, scaling statistics and category lists learned per market."""
    rows = []
    for m in MARKETS:
        train, _ = tr.split(market_features(spark, tables_dir, m))
        pre = tr.fit_preprocessor(train, m)
        rows += [(m.name, *r) for r in tr.preprocessor_summary(pre, m)]
    return spark.createDataFrame(rows, "market string, kind string, column_name string, value string")


def _holdout_predictions(spark: SparkSession, tables_dir: str, fit) -> DataFrame:
    features = new_run_dir(spark, "features")
    market_features(spark, tables_dir, SALE).write.parquet(features)
    train, test = tr.split(spark.read.parquet(features))
    return fit(train, tr.fit_preprocessor(train, SALE)).transform(test).select(
        "hash_id", F.col("target").alias("price"), fx.to_currency("prediction").alias("predicted_price")
    )


def baseline_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares predictions of the sale hold-out listings."""
    return _holdout_predictions(spark, tables_dir, tr.fit_linear)


def fit_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree predictions (100 trees, step 0.1, depth 5) of the sale hold-out listings."""
    return _holdout_predictions(spark, tables_dir, partial(tr.fit_boosted, settings=tr.BoostSettings()))


# ---------------------------------------------------------------- scoring


def scored_listings(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    """The market's current dashboard listings, scored by its newest saved model and written once.

    Without a saved model the predictions are NULL.
    """
    path = new_run_dir(spark, "scored")
    cohort = serving_cohort(_listings(spark, tables_dir, m), m)
    feats = serving_features(cohort, m)
    extra = cohort.select("hash_id", F.col("district").alias("district_raw"), "title",
                          F.col("building_type").alias("building_type_raw"), F.col("floor").alias("floor_raw"),
                          F.col("building_condition").alias("condition_raw"), "stored_lift",
                          F.col("ownership_type" if m is SALE else "stored_furnished").alias("extra"))
    scored = score_listings(feats, load_model(spark, tables_dir, m), m).join(extra, "hash_id")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def _score_output(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    s = scored_listings(spark, tables_dir, m)
    return s.select("hash_id", F.col("target").alias(m.target), F.col("predicted").alias(m.predicted),
                    "market_delta_raw", "market_delta")


def score_sale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price and gap label of every sale dashboard listing."""
    return _score_output(spark, tables_dir, SALE)


def score_rental_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rent and gap label of every rental dashboard listing."""
    return _score_output(spark, tables_dir, RENT)


def valuation_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each property of a dashboard listing adds to its predicted value, on the log scale.

    A listing's contributions and the base, the mean output for the training
    rows, add up to its prediction. A market without a saved model has no rows.
    """
    frames = [spark.createDataFrame([], "market string, hash_id long, feature string, base double, contribution double")]
    for m in MARKETS:
        run = saved_run(spark, tables_dir, m)
        if run is None:
            continue
        model = tr.BoostedModel.load(spark, f"{run}/tuned")
        train, _ = tr.split(spark.read.parquet(f"{run}/features"))
        feats = serving_features(serving_cohort(_listings(spark, tables_dir, m), m), m)
        explained = explain(model.pre.transform(feats), model.pre.transform(train), model.trees, tr.encoding(model.pre))
        named = F.map_from_arrays(F.array(*map(F.lit, m.feature_columns)), "contributions")
        frames.append(explained.select("market", "hash_id", "base", F.explode(named).alias("feature", "contribution")))
    return an.union_all(frames)


def _both_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.union_all(scored_listings(spark, tables_dir, m) for m in MARKETS)


def market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing count, mean area, mean asking and mean predicted value per market."""
    markets = spark.createDataFrame([(m.name,) for m in MARKETS], "market string")
    agg = _both_scored(spark, tables_dir).groupBy("market").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("usable_area").alias("mean_area"),
        F.avg("target").alias("mean_target"), F.avg("predicted").alias("mean_predicted"))
    return markets.join(agg, "market", "left").select(
        "market", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        "mean_area", "mean_target", "mean_predicted")


def asking_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking and predicted values per district and market, also in display units."""
    frames = []
    for m in MARKETS:
        s = scored_listings(spark, tables_dir, m).where(F.col("district_raw").isNotNull())
        frames.append(s.groupBy("market", F.col("district_raw").alias("district")).agg(
            F.count(F.lit(1)).alias("listings"), F.avg("target").alias("mean_target"),
            F.avg("predicted").alias("mean_predicted"),
        ).select("*", (F.col("mean_target") / m.display_scale).alias("mean_target_display"),
                 (F.col("mean_predicted") / m.display_scale).alias("mean_predicted_display")))
    return an.union_all(frames)


def undervalued_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five listings per market and district asking least relative to their prediction."""
    s = _both_scored(spark, tables_dir).where(
        F.col("district_raw").isNotNull() & F.col("market_delta_raw").isNotNull()
    ).withColumnRenamed("district_raw", "district_key")
    top = an.top_per_group(s, ["market", "district_key"], [F.col("market_delta_raw").asc(), F.col("hash_id").asc()], 5)
    return top.select("market", F.col("district_key").alias("district"), F.col("rank").cast("int"), "hash_id",
                      "target", "predicted", "market_delta_raw")


def market_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's formatted listing table per market."""
    s = _both_scored(spark, tables_dir)
    return s.select(
        "market", "hash_id", "title",
        F.format_number(F.col("target").cast("double"), 0).alias("target_text"),
        F.format_number(F.round(F.col("usable_area"), 1), 1).alias("area_text"),
        "disposition", F.col("district_raw").alias("district"), F.col("building_type_raw").alias("building_type"),
        F.col("floor_raw").cast("int").alias("floor"), F.col("condition_raw").alias("building_condition"), "extra",
        F.when(F.col("predicted").isNotNull(), F.format_number(F.round(F.col("predicted"), 0), 0)).alias("predicted_text"),
        "market_delta", F.col("stored_lift").alias("lift"),
    )


def refreshed_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring both listing tables up to date, train both models on them and value every dashboard listing.

    With too few rentals to train on, rents have no predictions; sale goes on.
    """
    updated, frames = updated_tables(spark, tables_dir), []
    for m in MARKETS:
        try:
            train_market(spark, updated, m)
        except TooFewRowsError:
            if m is not RENT:
                raise
        frames.append(scored_listings(spark, updated, m).select(
            "market", "hash_id", "target", "usable_area", "predicted", "market_delta_raw", "market_delta"))
    return an.union_all(frames)


def later_listings_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the models of the stored tables value listings that came on the market later, by the date they appeared."""
    updated, frames = updated_tables(spark, tables_dir), []
    for m in MARKETS:
        try:
            model = tr.BoostedModel.load(spark, f"{ensure_trained(spark, tables_dir, m)}/tuned")
        except TooFewRowsError:
            if m is not RENT:
                raise
            continue
        listings = _listings(spark, updated, m).join(_listings(spark, tables_dir, m), "hash_id", "left_anti")
        (low, high), (least, most) = m.train_target_range, m.train_area_range
        later = serving_features(serving_cohort(listings, m), m).where(
            (F.col("target") > low) & (F.col("target") <= high) & (F.col("usable_area") > least) & (F.col("usable_area") <= most))
        dates = listings.select("hash_id", F.to_date("scraped_at").alias("first_seen"))
        error, target = F.col("predicted") - F.col("target"), F.col("target")
        frames.append(score_listings(later, model, m).join(dates, "hash_id").groupBy("market", "first_seen").agg(
            F.count(F.lit(1)).alias("listings"), F.avg(F.abs(error)).alias("mae"), F.avg(F.abs(error) / target).alias("mape"),
            F.avg(error / target).alias("bias")))
    return an.union_all(frames)


def _cell(c: str) -> str:
    """Cube of 1 km that holds a point's place in space, as SQL for its three numbers."""
    lat, lon = f"radians({c}.latitude)", f"radians({c}.longitude)"
    axes = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return ", ".join(f"floor({EARTH_RADIUS_KM} * {axis})" for axis in axes)


def rental_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each flat for sale would earn, from the rents asked within 1 km for the same layout."""
    sale, rent = (serving_features(serving_cohort(_listings(spark, tables_dir, m), m), m) for m in MARKETS)
    place = F.struct("latitude", "longitude").alias("at")
    flats = sale.select("hash_id", "disposition", place).selectExpr("*", f"array({_cell('at')}) AS cell")
    rents = rent.where(F.col("disposition") != "Unknown").select("disposition", place, (F.col("target") / F.col("usable_area")).alias("rent"))
    # Places up to 1 km apart lie in one cube or in neighbouring ones.
    steps = "sequence(-1, 1)"
    around = f"explode(flatten(transform({steps}, i -> flatten(transform({steps}, j -> transform({steps}, k -> array(c[0] + i, c[1] + j, c[2] + k)))))))"
    near = rents.selectExpr("*", f"array({_cell('at')}) AS c").selectExpr("disposition", "at AS rent_at", "rent", f"{around} AS cell")
    distance = fx.haversine_km("at.latitude", "at.longitude", "rent_at.latitude", "rent_at.longitude")
    pairs = flats.join(near, ["disposition", "cell"]).where(distance <= 1)
    rented = pairs.groupBy("hash_id").agg(F.count(F.lit(1)).alias("n"), F.percentile("rent", 0.5).alias("rent_per_sqm"))
    expected = F.col("rent_per_sqm") * F.col("usable_area")
    return sale.join(rented, "hash_id", "left").select(
        "hash_id", F.col("target").alias("price"), F.coalesce("n", F.lit(0)).cast("bigint").alias("comparables"), "rent_per_sqm",
        expected.alias("expected_rent"), F.try_divide(12 * expected, F.col("target")).alias("gross_yield"))


# ---------------------------------------------------------------- valuation


def located_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every valuation request from its neighbourhood or district."""
    from .dashboard import serving_points

    cents = an.centroids(serving_points(spark, tables_dir))
    return locate_requests(read_table(spark, tables_dir, "valuation_requests"), cents)


def valuation_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic trust score and band of every valuation request."""
    req = read_table(spark, tables_dir, "valuation_requests")
    return req.select("request_id", *request_confidence())


def value_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value every hypothetical flat with its market's saved model; a market without one is an error."""
    located = located_requests(spark, tables_dir)
    req = read_table(spark, tables_dir, "valuation_requests")
    base = req.join(located.select("request_id", "latitude", "longitude", "located_by"), "request_id")
    frames = []
    for m in MARKETS:
        model = load_model(spark, tables_dir, m)
        if model is None:
            raise FileNotFoundError(f"no saved {m.name} model")
        feats = request_features(base.where(F.col("market") == m.name), m)
        frames.append(model.transform(feats).select(
            "request_id", "market", "latitude", "longitude", "distance_to_center_km",
            fx.to_currency("prediction").alias("predicted_value"), "confidence", "band"))
    return an.union_all(frames)
