"""Dashboard and market-report jobs over the listing tables.

Each job takes a Spark session and the folder holding the listing tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..markets import MARKETS, RENT, SALE, Market
from ..operators import analytics as an
from ..operators.features import (
    SERVING_COHORT_COLUMNS,
    SERVING_FEATURE_COLUMNS,
    serving_cohort,
    serving_features,
)
from ..operators.util import attach_row
from ..sources.tables import catalog_listings, read_listings


def _listings(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    return read_listings(spark, tables_dir, m, missing_ok=(m is RENT))


# Searches that the dashboard offers ready-made.
SEARCHES = (
    an.Selection("family", "sale", target=(4_000_000, 12_000_000), area=(40, 90),
                 districts=("Praha 4", "Praha 5", "Praha 10"), energy=("B", "C", "D", "Unknown")),
    an.Selection("renovated", "sale", conditions=("Novostavba", "Po rekonstrukci"), lift=True),
    an.Selection("garage", "sale", garage=True),
    an.Selection("furnished", "rent", target=(10_000, 30_000), furnished=("Vybavený", "Částečně vybavený")),
    an.Selection("none", "rent", furnished=()),
)


def selected_listings(spark: SparkSession, tables_dir: str, selections: Sequence[an.Selection] = SEARCHES) -> DataFrame:
    """Dashboard listings that match each of the users' selections."""
    return an.select_listings(both_cohorts(spark, tables_dir), selections).select(
        "selection", "market", "hash_id", "target", "usable_area"
    )


def catalog_overview(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Size and age of each market's listing table, read by the catalog names that ``names`` gives per market.

    A missing rentals table counts as an empty one; a missing flats table is an error.
    """
    frames = []
    for m in MARKETS:
        listings = catalog_listings(spark, names[m.name], m, missing_ok=(m is RENT))
        shown = serving_cohort(listings, m).agg(F.count(F.lit(1)).alias("shown"))
        total = listings.agg(F.count(F.lit(1)).alias("listings"), F.max("updated_at").alias("latest_update"))
        frames.append(attach_row(total, shown).select(
            F.lit(m.name).alias("market"), F.lit(spark.catalog.tableExists(names[m.name])).alias("available"),
            "listings", "shown", "latest_update",
        ))
    return an.union_all(frames)


def market_cohort(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    """Serving cohort of one market with the carried columns."""
    return serving_cohort(_listings(spark, tables_dir, m), m)


def both_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.union_all(market_cohort(spark, tables_dir, m) for m in MARKETS)


def district_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and rounded mean asking value per district and market, dearest first."""
    per = an.union_all(an.district_summary(_listings(spark, tables_dir, m), m) for m in MARKETS)
    return an.rank_districts(per)


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL counts of key fields per market, checked before training."""
    return an.union_all(an.completeness(_listings(spark, tables_dir, m), m) for m in MARKETS)


def dashboard_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings each market's dashboard shows, with raw categories for facets."""
    return both_cohorts(spark, tables_dir).select(*SERVING_COHORT_COLUMNS)


def dashboard_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input rows of every dashboard listing of both markets."""
    return an.union_all(
        serving_features(market_cohort(spark, tables_dir, m), m) for m in MARKETS
    ).select(*SERVING_FEATURE_COLUMNS)


def slider_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default price and area slider limits per market."""
    return an.facet_bounds(both_cohorts(spark, tables_dir)).drop("_has_furnished")


def _with_serving_neighborhood(cohort: DataFrame) -> DataFrame:
    from ..functions.features import neighborhood

    return cohort.withColumn("neighborhood", neighborhood("address_full", training=False))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable options of the dashboard's category filters per market."""
    return an.union_all(
        an.facet_values(_with_serving_neighborhood(market_cohort(spark, tables_dir, m)), m) for m in MARKETS
    )


def lift_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings shown under the default filters with 'lift required' on."""
    cohort = both_cohorts(spark, tables_dir)
    bounds = an.facet_bounds(cohort)
    hits = an.filter_listings(cohort, bounds, {"lift": True})
    return hits.select("market", "hash_id", "target", "usable_area")


def condition_and_furnishing_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings per building condition (sale) and furnishing level (rent)."""
    return an.union_all(
        an.category_breakdown(market_cohort(spark, tables_dir, m), m) for m in MARKETS
    ).select("market", "category", "listings", "share")


def map_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-to-red map colour of every dashboard listing by price per m²."""
    return an.map_points(both_cohorts(spark, tables_dir))


def map_colours_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``map_colours`` with an approximate 90th percentile for very large inputs."""
    return an.map_points(both_cohorts(spark, tables_dir), approximate=True)


def price_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale positions and stored unit prices for the heat map."""
    return an.heatmap_points(read_listings(spark, tables_dir, SALE))


def cheapest_two_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cheapest 2+kk flats for sale with lift and balcony."""
    return an.cheapest(read_listings(spark, tables_dir, SALE), "2+kk", 20)


def newest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most recently updated dashboard listings per market."""
    return an.latest_first(both_cohorts(spark, tables_dir), 50)


def copy_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of a table copy: size, shape and the three smallest ids per table."""
    from ..sources.copies import preview_copy

    return an.union_all(preview_copy(_listings(spark, tables_dir, m), m) for m in MARKETS)


def location_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listing position per neighbourhood and per district, per market."""
    return an.centroids(serving_points(spark, tables_dir))


def serving_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows with serving neighbourhood and the stored district."""
    return an.union_all(
        _with_serving_neighborhood(market_cohort(spark, tables_dir, m)).select(
            "market", "neighborhood", F.col("district").alias("district_raw"), "latitude", "longitude"
        )
        for m in MARKETS
    )
