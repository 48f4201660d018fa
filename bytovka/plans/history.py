"""The market over time, from every landed crawl: prices, volume and how long listings stay on offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import payload as pv
from ..markets import MARKETS, RENT, Market
from ..operators import ingest as ig
from ..operators.analytics import union_all
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_listings, read_table
from .ingest import LISTING_BASE_URL, classify_market

#: Order of sightings made at one time.
PLACE = ("position", "run_id", "page")


def _saved(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    return classify_market(spark, tables_dir, m, detail_text=False).classified.where(F.col("status") == "saved")


def _stored(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    return read_listings(spark, tables_dir, m, missing_ok=(m is RENT))


def price_changes(points: DataFrame) -> DataFrame:
    """Every change of price between a listing's successive ``points`` (market, hash_id, changed_at, target).

    A listing that is in every page has points without end, so they are compared
    hour by hour; the first of an hour continues from the last one before it.
    """
    hour = F.date_trunc("hour", F.col("changed_at").cast("timestamp")).alias("hour")
    listing = ("market", "hash_id")
    points = points.select(*listing, "changed_at", F.col("target").alias("new_target"), hour)
    within = Window.partitionBy(*listing, "hour").orderBy("changed_at")
    hours = points.groupBy(*listing, "hour").agg(F.max_by("new_target", "changed_at").alias("last"))
    over_hours = Window.partitionBy(*listing).orderBy("hour")
    hours = hours.select(*listing, "hour", F.lag("last").over(over_hours).alias("carried"))
    both = points.withColumn("old_target", F.lag("new_target").over(within)).join(hours, [*listing, "hour"])
    old = F.coalesce("old_target", "carried")
    return both.withColumn("old_target", old).where(F.col("old_target") != F.col("new_target")).select(
        *listing, "changed_at", "old_target", "new_target",
        F.try_divide((F.col("new_target") - F.col("old_target")).cast("double"), F.col("old_target")).alias("change"),
    )


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's asking price, over the stored tables and all landed crawls."""
    points = []
    for m in MARKETS:
        none = [F.lit(None).cast(kind).alias(c) for c, kind in zip(PLACE, ("int", "string", "int"), strict=True)]
        stored = _stored(spark, tables_dir, m).select(
            "hash_id", F.col("updated_at").alias("changed_at"), F.col(m.target).alias("target"), F.lit(True).alias("stored"), *none
        )
        seen = _saved(spark, tables_dir, m).select(
            "hash_id", F.col("fetched_at").alias("changed_at"), F.col("price").alias("target"), F.lit(False).alias("stored"), *PLACE
        )
        points.append(stored.unionByName(seen).withColumn("market", F.lit(m.name)))
    known = union_all(points).where(F.col("target").isNotNull())
    one = known.groupBy("market", "hash_id", "changed_at").agg(F.max_by("target", F.struct("stored", *PLACE)).alias("target"))
    return price_changes(one)


def listing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings on offer, new listings and the median price per square metre, by crawl date and district."""
    frames = []
    for m in MARKETS:
        # Computed before the latest sighting is picked, so that only these fields are shuffled.
        rows = ig.with_listing_parts(_saved(spark, tables_dir, m), m).select(
            "hash_id", F.to_date("fetched_at").alias("crawl_date"),
            F.struct("fetched_at", *PLACE).alias("seen"),
            F.struct(F.col("_district").alias("district"), F.col("price"), F.expr(pv.vdouble("_area")).alias("area")).alias("l"),
        )
        daily = rows.groupBy("hash_id", "crawl_date").agg(F.max_by("l", "seen").alias("l"))
        first = F.min("crawl_date").over(Window.partitionBy("hash_id"))
        stored = _stored(spark, tables_dir, m).select("hash_id", F.lit(True).alias("known"))
        frames.append(
            daily.withColumn("first", first).join(stored, "hash_id", "left")
            .select(F.lit(m.name).alias("market"), "crawl_date", "l.*",
                    (F.col("known").isNull() & (F.col("first") == F.col("crawl_date"))).alias("is_new"))
        )
    listings, keys = union_all(frames), ["market", "crawl_date", "district"]
    volume = listings.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), F.count_if("is_new").alias("new_listings"))
    unit = listings.where(F.col("area") != 0).withColumn("unit_price", F.col("price") / F.col("area"))
    medians = exact_quantiles(unit, "unit_price", [0.5], keys, ["median_unit_price"]).drop("n").withColumnsRenamed({k: f"_{k}" for k in keys})
    same = (F.col("market") == F.col("_market")) & (F.col("crawl_date") == F.col("_crawl_date")) & F.col("district").eqNullSafe(F.col("_district"))
    return volume.join(medians, same, "left").select(*keys, "listings", "new_listings", "median_unit_price")


def offer_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken series of crawl dates on which each listing was on offer, and when it was found gone."""
    run_dates = read_table(spark, tables_dir, "list_pages").groupBy("market", "run_id").agg(F.to_date(F.min("fetched_at")).alias("date"))
    seen = union_all(_saved(spark, tables_dir, m).select("market", "run_id", "hash_id").distinct() for m in MARKETS)
    offered = seen.join(run_dates, ["market", "run_id"]).select("market", "hash_id", "date").distinct()
    # A market has one row for each crawl date here, numbered in order.
    by_date = Window.partitionBy("market").orderBy("date")
    dates = offered.select("market", "date").distinct().select(
        "market", "date", F.row_number().over(by_date).alias("i"), F.lead("date").over(by_date).alias("next")
    )
    of_listing = Window.partitionBy("market", "hash_id")
    series = offered.join(dates, ["market", "date"]).withColumn("start", F.col("i") - F.row_number().over(of_listing.orderBy("i")))
    periods = series.groupBy("market", "hash_id", "start").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.count(F.lit(1)).alias("crawls"),
        F.max_by("next", "i").alias("gone_by"),
    )
    return periods.select(
        "market", "hash_id", F.row_number().over(of_listing.orderBy("first_seen")).alias("period"), "first_seen", "last_seen",
        "crawls", F.date_diff("last_seen", "first_seen").alias("days"), "gone_by",
    )
