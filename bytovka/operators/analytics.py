"""Market summaries, facets, map points and rankings.

All groupings run as partial (map-side) plus final aggregates. Top-k per group
uses ``row_number() <= k``, which Spark plans as a partial group limit before
the shuffle, so a busy district ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..markets import Market
from .quantiles import approx_quantiles, exact_quantiles


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def district_summary(listings: DataFrame, m: Market) -> DataFrame:
    """Listings and rounded mean target per stored district, dearest first.

    The NULL district is a group of its own. ``position`` orders each market by
    mean target descending (NULL first), then district ascending (NULL first).
    """
    agg = listings.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg(F.col(m.target)), 0).cast("bigint").alias("mean_target"),
    )
    return agg.select(F.lit(m.name).alias("market"), "district", "listings", "mean_target")


def rank_districts(summary: DataFrame) -> DataFrame:
    """Adds ``position`` to the union of per-market district summaries (a small table)."""
    w = Window.partitionBy("market").orderBy(
        F.col("mean_target").desc_nulls_first(), F.col("district").asc_nulls_first()
    )
    return summary.withColumn("position", F.row_number().over(w))


def completeness(listings: DataFrame, m: Market) -> DataFrame:
    """Row count and non-NULL counts of the fields the model depends on."""
    return listings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(m.target).alias("with_target"),
        F.count("usable_area").alias("with_area"),
        F.count("floor").alias("with_floor"),
        F.count("building_type").alias("with_building_type"),
        F.count("energy_class").alias("with_energy_class"),
        F.count("latitude").alias("with_latitude"),
    ).select(F.lit(m.name).alias("market"), "*")


def facet_bounds(cohort: DataFrame) -> DataFrame:
    """Per market: target and area bounds of the dashboard sliders, truncated to integers."""
    return cohort.groupBy("market").agg(
        F.min("target").cast("bigint").alias("min_target"),
        F.max("target").cast("bigint").alias("max_target"),
        F.min("usable_area").cast("bigint").alias("min_area"),
        F.max("usable_area").cast("bigint").alias("max_area"),
        # Whether the rent furnishing filter has any option to offer.
        F.max(F.coalesce(~F.col("furnished").isin("Unknown", ""), F.lit(False))).alias("_has_furnished"),
    )


def facet_values(features: DataFrame, market: Market) -> DataFrame:
    """Selectable options of each category filter, per market.

    ``features`` is the serving cohort with its serving neighbourhood. District
    and neighbourhood leave out NULL and 'Unknown'; a NULL condition is offered
    as 'None'; energy letters include 'Unknown'; rent furnishing leaves out
    'Unknown' and ''.
    """
    pairs = [
        F.struct(F.lit("district").alias("facet"), F.col("district").alias("value")),
        F.struct(F.lit("neighborhood").alias("facet"), F.col("neighborhood").alias("value")),
        F.struct(F.lit("condition").alias("facet"), F.coalesce("building_condition", F.lit("None")).alias("value")),
        F.struct(F.lit("energy").alias("facet"), F.col("energy_letter").alias("value")),
    ]
    if market.name == "rent":
        pairs.append(F.struct(F.lit("furnished").alias("facet"), F.col("furnished").alias("value")))
    exploded = features.select("market", F.explode(F.array(*pairs)).alias("p")).select("market", "p.facet", "p.value")
    keep = (
        F.col("value").isNotNull()
        & ~((F.col("facet").isin("district", "neighborhood")) & (F.col("value") == "Unknown"))
        & ~((F.col("facet") == "furnished") & F.col("value").isin("Unknown", ""))
    )
    return exploded.where(keep).distinct()


def filter_listings(cohort: DataFrame, bounds: DataFrame, facets: dict | None = None) -> DataFrame:
    """Listings that pass the dashboard filters.

    ``bounds`` is ``facet_bounds`` of the same cohort (one row per market). With
    ``facets=None`` every option is selected, which keeps exactly the rows whose
    value is an offered option. ``facets`` may instead hold explicit selections:
    ``price`` and ``area`` (inclusive ranges), ``district``, ``condition``,
    ``energy`` and ``furnished`` (lists; an empty district, condition or energy
    list means no filter, an empty furnishing list matches nothing when options
    exist), and ``lift`` / ``garage`` (True to require).
    """
    facets = facets or {}
    b = bounds.select(
        "market",
        *[F.col(c).alias(f"_b_{c}") for c in ("min_target", "max_target", "min_area", "max_area", "_has_furnished")],
    )
    # One row per market: bounded, so broadcast.
    df = cohort.join(F.broadcast(b), on="market")
    lo_t, hi_t = facets.get("price", (F.col("_b_min_target"), F.col("_b_max_target")))
    lo_a, hi_a = facets.get("area", (F.col("_b_min_area"), F.col("_b_max_area")))
    cond = F.col("target").between(lo_t, hi_t) & F.col("usable_area").between(lo_a, hi_a)

    if facets.get("district"):
        cond &= F.col("district").isin(list(facets["district"]))
    elif "district" not in facets:
        cond &= F.col("district").isNotNull() & (F.col("district") != "Unknown")
    if facets.get("condition"):
        cond &= F.coalesce("building_condition", F.lit("None")).isin(list(facets["condition"]))
    if facets.get("energy"):
        cond &= F.col("energy_letter").isin(list(facets["energy"]))

    furnished_options = F.col("_b__has_furnished")
    if "furnished" in facets:
        chosen = list(facets["furnished"])
        sel = F.col("furnished").isin(chosen) if chosen else F.lit(False)
    else:
        sel = ~F.col("furnished").isin("Unknown", "")
    cond &= F.when((F.col("market") == "rent") & furnished_options, sel).otherwise(F.lit(True))

    if facets.get("lift"):
        cond &= F.col("lift") == 1
    if facets.get("garage"):
        cond &= F.col("garage") == 1
    return df.where(cond).drop(*[c for c in df.columns if c.startswith("_b_")])


@dataclass(frozen=True)
class Selection:
    """One user's filters of a market's listings; what is None doesn't filter.

    Ranges are inclusive. An empty district, condition or energy list doesn't
    filter either; an empty furnishing list matches nothing where the market
    offers furnishing options.
    """

    name: str
    market: str
    target: tuple[int, int] | None = None
    area: tuple[float, float] | None = None
    districts: tuple[str, ...] | None = None
    conditions: tuple[str, ...] | None = None
    energy: tuple[str, ...] | None = None
    furnished: tuple[str, ...] | None = None
    lift: bool = False
    garage: bool = False


SELECTION_SCHEMA = (
    "selection string, _of string, _target array<bigint>, _area array<double>, _districts array<string>, "
    "_conditions array<string>, _energy array<string>, _furnished array<string>, _lift boolean, _garage boolean"
)


def select_listings(cohort: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """The cohort's listings under each selection, in one pass: a row for each ``selection`` and matching listing."""
    rows = [
        (s.name, s.market, *[None if x is None else [kind(v) for v in x] for x, kind in (
            (s.target, int), (s.area, float), (s.districts, str), (s.conditions, str), (s.energy, str), (s.furnished, str)
        )], s.lift, s.garage)
        for s in selections
    ]
    wanted = cohort.sparkSession.createDataFrame(rows, SELECTION_SCHEMA)
    offered = ~F.col("furnished").isin("Unknown", "")
    options = cohort.groupBy(F.col("market").alias("_of")).agg(F.coalesce(F.bool_or(offered), F.lit(False)).alias("_options"))

    def within(value: str, bounds: str) -> Column:
        return F.col(bounds).isNull() | F.col(value).between(F.col(bounds)[0], F.col(bounds)[1])

    def among(value: str, names: str) -> Column:
        return F.coalesce(F.size(names) <= 0, F.lit(True)) | F.array_contains(names, F.col(value))

    furnished = F.col("_furnished").isNull() | F.when(F.size("_furnished") > 0, F.array_contains("_furnished", F.col("furnished"))).otherwise(
        ~F.col("_options")
    )
    # The selections come from the caller and the options are one row per market, so both are small.
    filters = F.broadcast(wanted.join(F.broadcast(options), "_of"))
    return cohort.join(filters, F.col("market") == F.col("_of")).where(
        within("target", "_target") & within("usable_area", "_area") & among("district", "_districts")
        & among("building_condition", "_conditions") & among("energy_letter", "_energy") & furnished
        & (~F.col("_lift") | (F.col("lift") == 1)) & (~F.col("_garage") | (F.col("garage") == 1))
    ).select("selection", *cohort.columns)


def category_breakdown(cohort: DataFrame, m: Market) -> DataFrame:
    """Listings and share per non-NULL category of the market's breakdown column."""
    cat = F.col("building_condition") if m.name == "sale" else F.col("furnished")
    counts = (
        cohort.where(F.col("market") == m.name)
        .where(cat.isNotNull())
        .groupBy("market", cat.alias("category"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    # A market's categories are few: the total is a window over the small result.
    total = F.sum("listings").over(Window.partitionBy("market"))
    return counts.withColumn("share", F.col("listings") / total)


def _color(v):
    red = F.floor(v * 2 * 255).cast("int")
    green = F.floor((1 - v) * 2 * 255).cast("int")
    return F.when(
        v < 0.5, F.array(red, F.lit(255), F.lit(0), F.lit(160))
    ).otherwise(F.array(F.lit(255), green, F.lit(0), F.lit(160)))


def map_points(cohort: DataFrame, approximate: bool = False) -> DataFrame:
    """Colour each listing from green to red by price per square metre.

    v = (x - min) / (p90 - min + 1e-5) clipped to [0, 1], where p90 is the
    market's 90th percentile of x (exact and interpolated, or approximate).
    """
    pts = cohort.select("market", "hash_id", "latitude", "longitude", "per_sqm")
    q = (approx_quantiles if approximate else exact_quantiles)(pts, "per_sqm", [0.9], by=["market"], names=["p90"])
    lo = pts.groupBy("market").agg(F.min("per_sqm").alias("lo"))
    # One row per market: bounded, so broadcast.
    stats = F.broadcast(q.join(lo, "market").select("market", "lo", "p90"))
    x = F.col("per_sqm")
    raw = (x - F.col("lo")) / (F.col("p90") - F.col("lo") + F.lit(1e-5))
    v = F.when(raw.isNull(), None).when(raw < 0, 0.0).when(raw > 1, 1.0).otherwise(raw)
    out = pts.join(stats, "market").withColumn("v", v)
    return out.select("market", "hash_id", "latitude", "longitude", "per_sqm", "v", _color(F.col("v")).alias("color"))


def heatmap_points(flats: DataFrame, lo: int = 50_000, hi: int = 300_000) -> DataFrame:
    """Positions and stored unit prices within an inclusive range."""
    return flats.where(F.col("latitude").isNotNull() & F.col("price_per_m2").between(lo, hi)).select(
        "hash_id", "latitude", "longitude", "price_per_m2"
    )


def cheapest(flats: DataFrame, disposition: str = "2+kk", n: int = 20) -> DataFrame:
    """Cheapest flats of a stored layout with lift and balcony, NULL price last."""
    picked = (
        flats.where((F.col("disposition") == disposition) & F.col("lift") & F.col("balcony"))
        .orderBy(F.col("price").asc_nulls_last(), F.col("hash_id").asc())
        .limit(n)
        .select("hash_id", "title", "price", "usable_area", "district", "listing_url")
    )
    w = Window.orderBy(F.col("price").asc_nulls_last(), F.col("hash_id").asc())
    # At most n rows remain, so the global rank is over a tiny input.
    return picked.select(F.row_number().over(w).alias("rank"), "*")


def top_per_group(df: DataFrame, by: list[str], order: list, k: int) -> DataFrame:
    """The first k rows per group in ``order`` with their 1-based ``rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def latest_first(cohort: DataFrame, n: int = 50) -> DataFrame:
    """The n most recently updated listings per market, newest first."""
    ranked = top_per_group(cohort, ["market"], [F.col("updated_at").desc(), F.col("hash_id").asc()], n)
    return ranked.select("market", "rank", "hash_id", "updated_at", "target")


def top_districts(features: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the most listings; ties by district in code-point order."""
    counts = features.groupBy("district").agg(F.count(F.lit(1)).alias("listings"))
    top = counts.orderBy(F.col("listings").desc(), F.col("district").asc()).limit(k)
    w = Window.orderBy(F.col("listings").desc(), F.col("district").asc())
    return top.select(F.row_number().over(w).alias("rank"), "district", "listings")


def in_top_districts(features: DataFrame, top: DataFrame) -> DataFrame:
    """Semi-join to the top districts (k rows, so broadcast)."""
    return features.join(F.broadcast(top.select("district")), on="district", how="left_semi")


def box_stats(values: DataFrame, keys: list[str], approximate: bool = False) -> DataFrame:
    """Box-plot summary per group: quartiles, 1.5 IQR whiskers and outlier count.

    ``values`` has the key columns and ``value``. Quartiles are exact and
    interpolated, or approximate; whiskers and outliers are exact given them.
    """
    qf = approx_quantiles if approximate else exact_quantiles
    q = qf(values, "value", [0.25, 0.5, 0.75], by=keys, names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    # One row per group; the planner broadcasts it when it is small at run time.
    j = values.join(fences, on=keys)
    inside = F.col("value").between(F.col("_lo"), F.col("_hi"))
    return j.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("value"))).cast("bigint").alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).cast("bigint").alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def centroids(features: DataFrame) -> DataFrame:
    """Mean position and count per neighbourhood and per stored district.

    ``features`` carries ``neighborhood`` (serving) and ``district_raw``.
    """
    levels = F.array(
        F.struct(F.lit("neighborhood").alias("level"), F.col("neighborhood").alias("name")),
        F.struct(F.lit("district").alias("level"), F.col("district_raw").alias("name")),
    )
    ex = features.select("market", "latitude", "longitude", F.explode(levels).alias("g")).select(
        "market", "g.level", "g.name", "latitude", "longitude"
    )
    return (
        ex.where(F.col("name").isNotNull())
        .groupBy("market", "level", "name")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("listings"))
    )
