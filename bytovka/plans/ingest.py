"""Ingest jobs: landed crawl runs -> listing tables, quarantine and run reports.

A full run writes ``observations`` (every summary with its status, as full table
rows), ``quarantine`` (failed summaries and why) and the per-run ``report``, and
publishes the new table, from which the next run starts. Writing observations
once cuts the lineage: the quarantine, snapshot and report read it back instead
of re-parsing JSON, and a lost executor only repeats the stage it was running.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import payload as pv
from ..markets import MARKETS, RENT, SALE, Market
from ..operators import ingest as ig
from ..operators.analytics import union_all
from ..operators.upsert import merged_state, upsert_listings
from ..operators.util import attach_row
from ..sources import landing
from ..sources.payload_types import field_types
from ..sources.published import UNTIL, ChangeLog, next_version, publish, published_versions
from ..sources.tables import read_listings, read_table
from .workspace import new_run_dir

# Address of the portal whose detail pages the listing tables link to.
LISTING_BASE_URL = "https://reality.example.test"


def _list_pages(spark: SparkSession, tables_dir: str, m: Market | None, max_pages: int = 0) -> DataFrame:
    pages = read_table(spark, tables_dir, "list_pages")
    if m is not None:
        pages = pages.where(F.col("market") == m.name)
    if max_pages:
        pages = pages.where(F.col("page").between(1, max_pages))
    return pages


def _details(spark: SparkSession, tables_dir: str, m: Market | None) -> DataFrame:
    d = read_table(spark, tables_dir, "detail_pages")
    return d if m is None else d.where(F.col("market") == m.name)


@dataclass
class RunInputs:
    pages: DataFrame
    classified: DataFrame


def classify_market(
    spark: SparkSession, tables_dir: str, m: Market, max_pages: int = 0, detail_text: bool = True
) -> RunInputs:
    """Parsed pages and every summary of a market with its status.

    ``detail_text=False`` leaves the detail description out, for jobs that do
    not show it, so it is neither kept nor shuffled.
    """
    pages = landing.parse_list_pages(_list_pages(spark, tables_dir, m, max_pages))
    summ = landing.summaries(pages)
    latest = landing.latest_details(_details(spark, tables_dir, m), text=detail_text)
    return RunInputs(pages=pages, classified=ig.classify(summ, latest, m))


# ---------------------------------------------------------------- read-only views


def flatten_list_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per listing summary of every usable landed list page."""
    pages = landing.parse_list_pages(_list_pages(spark, tables_dir, None), area_text=True)
    return landing.summaries(pages).select(*landing.FLAT_SUMMARY_COLUMNS)


def decode_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed detail per run and listing from its latest usable fetch."""
    return landing.decoded_details(landing.latest_details(_details(spark, tables_dir, None)))


def payloads_of_changed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and details of fetches in which the portal changed some fields' types; only such a field is lost."""
    pages = landing.parse_list_pages(read_table(spark, tables_dir, "drift_list_pages"))
    listed = landing.summaries(pages).select(
        F.lit("list").alias("source"), "market", "run_id", "fetched_at", "page", "position", "hash_id",
        F.col("name").alias("title"), "price", "latitude", "longitude", "labels", "is_new",
    )
    details = landing.decoded_details(landing.latest_details(read_table(spark, tables_dir, "drift_detail_pages"), text=False))
    decoded = details.select(
        F.lit("detail").alias("source"), "market", "run_id", "fetched_at", "hash_id", "title",
        F.col("price_raw").alias("price"), "seller_id", "item_count", "photo_count",
    )
    return listed.unionByName(decoded, allowMissingColumns=True)


def payload_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON types of all fields in the landed list pages and details, with how often and how long each was seen."""
    frames = []
    for source, key, names in (("list", "page", ("list_pages", "drift_list_pages")), ("detail", "hash_id", ("detail_pages", "drift_detail_pages"))):
        landed = union_all(read_table(spark, tables_dir, n).select("run_id", key, "fetched_at", "body") for n in names)
        types = field_types(landed.dropDuplicates(["run_id", key, "fetched_at"]))
        frames.append(types.select(F.lit(source).alias("source"), "*"))
    return union_all(frames)


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all(
        classify_market(spark, tables_dir, m, detail_text=False).classified.where(F.col("status") == "saved")
        for m in MARKETS
    )


def summaries_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved summary with the fetch time of its run's latest usable detail."""
    return _saved(spark, tables_dir).select(
        "market", "run_id", "page", "fetched_at", "position", "hash_id", "detail_fetched_at", "has_detail"
    )


def quarantined_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed summary that cannot be parsed, with the reason."""
    return union_all(
        ig.quarantine_rows(classify_market(spark, tables_dir, m, detail_text=False).classified) for m in MARKETS
    )


LISTING_KEYS = ["market", "run_id", "hash_id"]
SUMMARY_ORDER = ["fetched_at", "position"]


def _per_listing(spark: SparkSession, tables_dir: str, names: list[str], markets=MARKETS, extra=None) -> DataFrame:
    """Listing fields ``names`` of each saved listing per market and run, from its latest summary
    (fetch time, then position).

    The fields are computed row by row on every saved summary first, and only
    they travel to pick the latest: a run's detail is the same for all of a
    listing's summaries, so the wide detail texts never reach the shuffle.
    ``max_by`` aggregates partially on the map side, so a listing repeated many
    times in a run collapses before the exchange. ``extra`` adds columns to the
    saved summaries first (name to SQL expression).
    """
    frames = []
    for m in markets:
        saved = classify_market(spark, tables_dir, m, detail_text=False).classified.where(F.col("status") == "saved")
        for name, expr in (extra or {}).items():
            saved = saved.withColumn(name, F.expr(expr))
        built = ig.listing_columns(saved, m, LISTING_BASE_URL, names,
                                   keep=[*LISTING_KEYS, *SUMMARY_ORDER, *(extra or {})])
        outs = [*(extra or {}), *names]
        latest = built.groupBy(*LISTING_KEYS).agg(
            F.max_by(F.struct(*outs), F.struct(*SUMMARY_ORDER)).alias("_l")
        )
        frames.append(latest.select(*LISTING_KEYS, "_l.*"))
    return union_all(frames)


def listing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address, district, district number and coordinates of each saved listing per run."""
    d = _per_listing(spark, tables_dir, ["address_full", "district", "prague_district_num"],
                     extra={"_lat": "CAST(latitude AS DOUBLE)", "_lon": "CAST(longitude AS DOUBLE)"})
    return d.select(*LISTING_KEYS, "address_full", "district", "prague_district_num",
                    F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def listing_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, chosen area and stored unit price of each saved listing per run."""
    frames = []
    for m in MARKETS:
        d = _per_listing(spark, tables_dir, [m.unit_price], markets=(m,),
                         extra={"_target": "price", "_area_value": pv.vdouble("_area")})
        frames.append(d.select(*LISTING_KEYS, F.col("_target").alias("target"),
                               F.col("_area_value").alias("area"), F.col(m.unit_price).alias("unit_price")))
    return union_all(frames)


def listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public detail link of each saved listing per run."""
    return _per_listing(spark, tables_dir, ["listing_url"])


def sale_attribute_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor, building type and amenity flags of saved sale listings per run."""
    names = ["floor", "floors_total", "building_type", "lift", "cellar", "garage"]
    return _per_listing(spark, tables_dir, names, markets=(SALE,)).select("run_id", "hash_id", *names)


def rental_attribute_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, layout, area, furnishing, balcony and price note of saved rentals per run."""
    d = _per_listing(spark, tables_dir, ["title", "disposition", "furnished", "balcony", "price_note"],
                     markets=(RENT,), extra={"_area_value": pv.vdouble("_area")})
    return d.select("run_id", "hash_id", "title", "disposition", F.col("_area_value").alias("usable_area"),
                    "furnished", "balcony", "price_note")


def _normalized(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    cl = classify_market(spark, tables_dir, m).classified.where(F.col("status") == "saved")
    return ig.normalize(cl, m, LISTING_BASE_URL).drop("status", "reason", "has_detail")


def normalize_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full flats row for every saved sale summary."""
    return _normalized(spark, tables_dir, SALE)


def normalize_rental_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full rentals row for every saved rental summary."""
    return _normalized(spark, tables_dir, RENT)


def merged_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key fields of each listing after folding all saved sightings into its table."""
    frames = []
    for m in MARKETS:
        saved = classify_market(spark, tables_dir, m, detail_text=False).classified.where(F.col("status") == "saved")
        current = read_listings(spark, tables_dir, m, missing_ok=(m is RENT))
        frames.append(merged_state(current, saved, m))
    return union_all(frames)


# ---------------------------------------------------------------- full runs


def ingest_runs(
    spark: SparkSession, tables_dir: str, m: Market, max_pages: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Fold every landed run of a market into its table and report each run.

    The new table is published under ``out_dir`` (a fresh workspace folder by
    default), where every job that reads listing tables finds it. If a version
    was published there before, the fold starts from it, else from the table in
    ``tables_dir``. Observations, quarantine and the report are written beside
    it; the report is returned.
    """
    out_dir = out_dir or new_run_dir(spark, f"ingest-{m.name}")
    run = f"{out_dir}/runs/{uuid.uuid4().hex}"
    inputs = classify_market(spark, tables_dir, m, max_pages)
    ig.normalize(inputs.classified, m, LISTING_BASE_URL).write.parquet(f"{run}/observations")
    obs = spark.read.parquet(f"{run}/observations")
    ig.quarantine_rows(obs).write.parquet(f"{run}/quarantine")
    publish(upsert_listings(_current(spark, tables_dir, out_dir, m), obs.where(F.col("status") == "saved"), m), out_dir, m.table)
    report = ig.run_report(landing.page_outcomes(inputs.pages), obs)
    report.write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report").select(*ig.REPORT_COLUMNS)


def _current(spark: SparkSession, tables_dir: str, out_dir: str, m: Market) -> DataFrame:
    """A market's table as last published under ``out_dir``, or as it stands in ``tables_dir``."""
    return read_listings(spark, out_dir if published_versions(spark, out_dir, m.table) else tables_dir, m, missing_ok=(m is RENT))


def updated_tables(spark: SparkSession, tables_dir: str) -> str:
    """Fold all landed runs into both listing tables and return the folder where they are published."""
    out_dir = new_run_dir(spark, "updated")
    for m in MARKETS:
        ingest_runs(spark, tables_dir, m, out_dir=out_dir)
    return out_dir


def listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main columns of both listing tables after all landed runs, read from where the ingest published them."""
    out_dir = updated_tables(spark, tables_dir)
    return union_all(
        read_listings(spark, out_dir, m).select(
            F.lit(m.name).alias("market"), "hash_id", "scraped_at", "updated_at", F.col(m.target).alias("target"),
            F.col(m.unit_price).alias("unit_price"), "title", "usable_area", "address_full", "district", "latitude",
            "longitude", "floor", "photo_count", "tags", "furnished", "listing_url", "disposition", "prague_district_num",
            "building_type", "lift", "seller_id",
        )
        for m in MARKETS
    )


def scheduled_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the landed runs one after another, in landing order, and report how each changed its market's table.

    Every run starts from the table published last under ``out_dir`` and
    publishes the next one; a failed run leaves the last one in place. A run
    reads and writes only the listings that it saw. A listing is ``inserted`` if
    the table lacked it, ``refreshed`` if the run saw it later than any source
    before, else ``stale``.
    """
    out_dir = out_dir or new_run_dir(spark, "scheduled")
    work, reports = f"{out_dir}/runs/{uuid.uuid4().hex}", []
    in_order = Window.partitionBy("market").orderBy("landed_at", "run_id")
    runs = read_table(spark, tables_dir, "list_pages").groupBy("market", "run_id").agg(F.min("landed_at").alias("landed_at"))
    runs = runs.select("market", "run_id", F.row_number().over(in_order).alias("sequence"))

    def by_run(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` saved in one folder for each run, so that a run reads its own only."""
        rows = rows.withColumn("of_run", F.col("run_id"))
        rows.hint("rebalance", "of_run").write.partitionBy("of_run").parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    for m in MARKETS:
        saved = classify_market(spark, tables_dir, m).classified.where(F.col("status") == "saved")
        obs = by_run(ig.normalize(saved, m, LISTING_BASE_URL), m.name)
        first, own = next_version(spark, out_dir, m.table), runs.where(F.col("market") == m.name)
        seen = by_run(_sightings(obs, own, first), f"{m.name}-seen")
        current = _current(spark, tables_dir, out_dir, m)
        current.select("hash_id", F.col("updated_at").alias("before")).write.parquet(f"{work}/{m.name}-before")
        next_seen = seen.groupBy("hash_id").agg(F.min("version").alias(UNTIL))
        start = upsert_listings(current, obs.where(F.lit(False)), m).join(next_seen, "hash_id", "left")
        log = ChangeLog(start, out_dir, m.table, first)
        in_turn = [r["run_id"] for r in own.orderBy("sequence").toLocalIterator()]
        for version, run in enumerate(in_turn, first):
            new = upsert_listings(log.rows_replaced_by(version), obs.where(F.col("of_run") == run), m)
            log.publish(new.join(seen.where(F.col("of_run") == run).select("hash_id", UNTIL), "hash_id"), version)
        reports.append(_changes(seen, spark.read.parquet(f"{work}/{m.name}-before"), own))
    return union_all(reports)


def _sightings(observations: DataFrame, runs: DataFrame, first: int) -> DataFrame:
    """Each run's listings: when it saw them last, the version that it publishes and the one that replaces them next.

    The first of ``runs`` (run_id, sequence) publishes version ``first``.
    """
    seen = observations.groupBy("run_id", "hash_id").agg(F.max("fetched_at").alias("at")).join(runs.select("run_id", "sequence"), "run_id")
    seen = seen.withColumn("version", F.col("sequence") + F.lit(first - 1))
    return seen.withColumn(UNTIL, F.lead("version").over(Window.partitionBy("hash_id").orderBy("version")))


def _changes(seen: DataFrame, start: DataFrame, runs: DataFrame) -> DataFrame:
    """What each of a market's ``runs`` (market, run_id, sequence) did to the table ``start`` (hash_id, before)."""
    earlier = Window.partitionBy("hash_id").orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    known = seen.join(start, "hash_id", "left").withColumn("last", F.greatest("before", F.max("at").over(earlier)))
    counts = known.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("last").isNull()).alias("inserted"),
        F.count_if(F.col("at") > F.col("last")).alias("refreshed"),
        F.count_if(F.col("at") <= F.col("last")).alias("stale"),
    )
    zero, so_far = F.lit(0).cast("bigint"), Window.partitionBy("market").orderBy("sequence")
    names = ("listings", "inserted", "refreshed", "stale")
    report = runs.join(counts, "run_id", "left").select("market", "run_id", "sequence", *[F.coalesce(c, zero).alias(c) for c in names])
    rows = attach_row(report, start.agg(F.count(F.lit(1)).alias("_start")))
    return rows.select(*report.columns, (F.col("_start") + F.sum("inserted").over(so_far)).alias("table_rows"))


def ingest_sale_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all landed sale runs into flats; one report row per run."""
    return ingest_runs(spark, tables_dir, SALE)


def ingest_rental_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all landed rental runs into rentals; one report row per run."""
    return ingest_runs(spark, tables_dir, RENT)


def ingest_sale_first_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual test crawl: only list pages 1 to 5 of each sale run."""
    return ingest_runs(spark, tables_dir, SALE, max_pages=5)



