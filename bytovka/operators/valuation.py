"""Scoring listings against the model and valuing hypothetical flats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..markets import DEFAULT_POINT, Market
from .training import BoostedModel


def score_listings(features: DataFrame, model: BoostedModel | None, m: Market) -> DataFrame:
    """Adds ``predicted``, ``market_delta_raw`` and the ``market_delta`` label.

    Without a model the three columns are NULL.
    """
    if model is None:
        return features.select(
            "*",
            F.lit(None).cast("double").alias("predicted"),
            F.lit(None).cast("double").alias("market_delta_raw"),
            F.lit(None).cast("string").alias("market_delta"),
        )
    scored = model.transform(features)
    keep = [c for c in features.columns]
    out = scored.select(*keep, fx.to_currency("prediction").alias("predicted"))
    raw = fx.market_delta("target", "predicted")
    return out.withColumn("market_delta_raw", raw).withColumn("market_delta", fx.delta_label("market_delta_raw"))


def _known(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "Unknown")


def locate_requests(requests: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each request's position: its neighbourhood's centroid when it names one,
    otherwise its district's, otherwise the default point.

    A named neighbourhood without listings goes straight to the default point.
    Names match exactly. Requests that name no place take no part in the join,
    where they would all meet in one task.
    """
    level = F.when(_known("neighborhood"), F.lit("neighborhood")).when(_known("district"), F.lit("district"))
    name = F.when(_known("neighborhood"), F.col("neighborhood")).when(_known("district"), F.col("district"))
    keyed = requests.select("request_id", "market", level.alias("level"), name.alias("name"))
    c = centroids.select("market", "level", "name", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    named = keyed.where(F.col("name").isNotNull()).join(c, on=["market", "level", "name"], how="left")
    joined = named.unionByName(keyed.where(F.col("name").isNull()), allowMissingColumns=True)
    found = F.col("c_lat").isNotNull()
    return joined.select(
        "request_id",
        "market",
        F.when(found, F.col("c_lat")).otherwise(F.lit(DEFAULT_POINT[0])).alias("latitude"),
        F.when(found, F.col("c_lon")).otherwise(F.lit(DEFAULT_POINT[1])).alias("longitude"),
        F.when(found, F.col("level")).otherwise(F.lit("default")).alias("located_by"),
    )


def _request_area() -> Column:
    default = F.when(F.col("market") == "sale", F.lit(40.0)).otherwise(F.lit(50.0))
    return F.coalesce(F.col("usable_area").cast("double"), default)


def request_confidence() -> list[Column]:
    """``confidence`` and ``band`` of a request, by the dashboard's heuristic."""

    def unknown(c: str) -> Column:
        return F.when(~_known(c), F.lit(1)).otherwise(F.lit(0))

    penalty = (
        F.lit(15) * unknown("district")
        + F.lit(5) * unknown("disposition")
        + F.lit(5) * unknown("building_condition")
        + F.when(F.col("market") == "rent", F.lit(5) * unknown("furnished")).otherwise(F.lit(0))
    )
    raw = F.lit(95.0) - F.abs(_request_area() - F.lit(60.0)) / F.lit(10.0) - penalty
    conf = F.least(F.greatest(raw, F.lit(40.0)), F.lit(99.0))
    band = F.when(conf >= 80, F.lit("high")).when(conf >= 60, F.lit("medium")).otherwise(F.lit("low"))
    return [conf.alias("confidence"), band.alias("band")]


def request_features(located: DataFrame, m: Market) -> DataFrame:
    """Model inputs of requests that already carry latitude and longitude."""
    cats = [fx.unknown_if_null(c).alias(c) for c in m.categoricals if c not in ("disposition",)]
    return located.select(
        "request_id",
        "market",
        _request_area().alias("usable_area"),
        F.coalesce(F.col("floor").cast("double"), F.lit(2.0)).alias("floor"),
        "latitude",
        "longitude",
        fx.haversine_km("latitude", "longitude").alias("distance_to_center_km"),
        fx.energy_rank("energy_class").alias("energy_num"),
        fx.unknown_if_null("disposition").alias("disposition"),
        *cats,
        F.coalesce(F.col("lift"), F.lit(True)).cast("int").alias("lift"),
        F.coalesce(F.col("garage"), F.lit(False)).cast("int").alias("garage"),
        F.coalesce(F.col("has_outdoor"), F.lit(False)).cast("int").alias("has_outdoor"),
        *request_confidence(),
    )
