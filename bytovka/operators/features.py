"""Training and serving cohorts and their feature rows.

Training and serving differ on purpose: training imputes missing coordinates
with cohort medians and keeps a NULL floor for the model's imputer, while the
dashboard drops listings without coordinates and takes floor 2 when unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..markets import DEFAULT_POINT, Market
from .quantiles import exact_quantiles
from .util import attach_row


class TooFewRowsError(ValueError):
    """Raised when a market has too few listings to train a model."""


def training_cohort(listings: DataFrame, m: Market, check_size: bool = True) -> DataFrame:
    """Listings inside the market's training target and area ranges.

    ``area`` is the stored area or the one written in the title. The rent market
    refuses to train on fewer than ``m.min_training_rows`` rows in the target range.
    """
    lo, hi = m.train_target_range
    t = F.col(m.target)
    in_range = listings.where((t > lo) & (t <= hi))
    if check_size and m.min_training_rows:
        found = in_range.limit(m.min_training_rows).count()
        if found < m.min_training_rows:
            raise TooFewRowsError(
                f"{m.table}: only {found} rows with {lo} < {m.target} <= {hi}; "
                f"at least {m.min_training_rows} are needed"
            )
    alo, ahi = m.train_area_range
    area = fx.backfill_area("usable_area", "title")
    return in_range.withColumn("area", area).where((F.col("area") > alo) & (F.col("area") <= ahi))


def _feature_frame(cohort: DataFrame, m: Market, training: bool) -> DataFrame:
    """Feature columns shared by both stages; coordinates left as stored."""
    cats = []
    for c in ("district", "building_type", "building_condition") + m.extra_categoricals:
        cats.append(fx.unknown_if_null(c).alias(c))
    return cohort.select(
        "hash_id",
        F.col(m.target).alias("target"),
        F.col("area").alias("usable_area"),
        F.col("floor").cast("double").alias("floor"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.expr(fx.energy_rank_sql(fx.energy_letter_sql("energy_class"))).alias("energy_num"),
        fx.feature_disposition("disposition", "title", m.stored_layout_feature).alias("disposition"),
        fx.neighborhood("address_full", training=training).alias("neighborhood"),
        *cats,
        fx.flag01("lift").alias("lift"),
        fx.flag01("garage").alias("garage"),
        fx.outdoor01("balcony", "terrace", "loggia").alias("has_outdoor"),
    )


def fill_coordinates(features: DataFrame) -> DataFrame:
    """Replace NULL coordinates with the exact median of the known ones.

    Falls back to the default point when no coordinate is known. The median is
    one row, joined back to every listing.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("latitude", "longitude")])
    medians = exact_quantiles(features.select(F.explode(pairs).alias("p")).select("p.*"), "value", [0.5], ["column"], ["median"])
    fill = medians.agg(*[
        F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"_med_{c}") for c in ("latitude", "longitude")
    ])
    out = attach_row(features, fill)
    return out.select(
        *[c for c in features.columns if c not in ("latitude", "longitude")],
        F.coalesce("latitude", "_med_latitude", F.lit(DEFAULT_POINT[0])).alias("latitude"),
        F.coalesce("longitude", "_med_longitude", F.lit(DEFAULT_POINT[1])).alias("longitude"),
    )


def _order(df: DataFrame, m: Market, with_target: bool) -> DataFrame:
    head = ["hash_id"] + (["target"] if with_target else [])
    return df.select(*head, "label", *m.feature_columns)


def training_features(listings: DataFrame, m: Market, impute: bool = True) -> DataFrame:
    """The model-ready feature row of every listing in the training cohort.

    Columns: ``hash_id``, ``target``, ``label`` = ln(1 + target) and the market's
    feature columns. ``impute=False`` keeps stored coordinates (NULL included).
    """
    feats = _feature_frame(training_cohort(listings, m), m, training=True)
    feats = feats.withColumn("label", fx.log_target("target"))
    if impute:
        feats = fill_coordinates(feats)
    feats = feats.withColumn("distance_to_center_km", fx.haversine_km("latitude", "longitude"))
    return _order(feats, m, with_target=True)


def serving_cohort(listings: DataFrame, m: Market) -> DataFrame:
    """Listings the dashboard shows, with raw categories kept for facets.

    Target, title and latitude present, target at most the market cap, and the
    (stored or title) area above 10 m².
    """
    t = F.col(m.target)
    base = listings.where(
        t.isNotNull() & F.col("title").isNotNull() & F.col("latitude").isNotNull() & (t <= m.serving_cap)
    ).withColumn("area", fx.backfill_area("usable_area", "title"))
    base = base.where(F.col("area") > 10)
    furnished = fx.unknown_if_null("furnished") if m.name == "rent" else F.lit(None).cast("string")
    return base.select(
        F.lit(m.name).alias("market"),
        "hash_id",
        t.alias("target"),
        F.col("area").alias("usable_area"),
        F.try_divide(t.cast("double"), F.col("area")).alias("per_sqm"),
        "district",
        "building_condition",
        furnished.alias("furnished"),
        fx.energy_letter("energy_class").alias("energy_letter"),
        fx.flag01("lift").alias("lift"),
        fx.flag01("garage").alias("garage"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "updated_at",
        # Carried for downstream dashboard queries.
        "title",
        F.col("disposition").alias("stored_disposition"),
        "building_type",
        "floor",
        "address_full",
        "balcony",
        "terrace",
        "loggia",
        F.col("lift").alias("stored_lift"),
        "location_type" if m.name == "rent" else F.lit(None).cast("string").alias("location_type"),
        "ownership_type" if m.name == "sale" else F.lit(None).cast("string").alias("ownership_type"),
        F.col("furnished").alias("stored_furnished") if m.name == "rent" else F.lit(None).cast("string").alias("stored_furnished"),
    )


SERVING_COHORT_COLUMNS = (
    "market", "hash_id", "target", "usable_area", "per_sqm", "district", "building_condition",
    "furnished", "energy_letter", "lift", "garage", "latitude", "longitude", "updated_at",
)


def serving_features(cohort: DataFrame, m: Market) -> DataFrame:
    """The model input row of every dashboard listing of ``serving_cohort``."""
    sale = m.name == "sale"
    none = F.lit(None).cast("string")
    return cohort.select(
        "market",
        "hash_id",
        "target",
        "usable_area",
        F.coalesce(F.col("floor").cast("double"), F.lit(2.0)).alias("floor"),
        "latitude",
        "longitude",
        fx.haversine_km("latitude", "longitude").alias("distance_to_center_km"),
        fx.energy_rank("energy_letter").alias("energy_num"),
        fx.feature_disposition("stored_disposition", "title", m.stored_layout_feature).alias("disposition"),
        fx.unknown_if_null("district").alias("district"),
        fx.neighborhood("address_full", training=False).alias("neighborhood"),
        fx.unknown_if_null("building_type").alias("building_type"),
        fx.unknown_if_null("building_condition").alias("building_condition"),
        (fx.unknown_if_null("ownership_type") if sale else none).alias("ownership_type"),
        (none if sale else fx.unknown_if_null("stored_furnished")).alias("furnished"),
        (none if sale else fx.unknown_if_null("location_type")).alias("location_type"),
        "lift",
        "garage",
        fx.outdoor01("balcony", "terrace", "loggia").alias("has_outdoor"),
    )


SERVING_FEATURE_COLUMNS = (
    "market", "hash_id", "target", "usable_area", "floor", "latitude", "longitude",
    "distance_to_center_km", "energy_num", "disposition", "district", "neighborhood",
    "building_type", "building_condition", "ownership_type", "furnished", "location_type",
    "lift", "garage", "has_outdoor",
)
