"""Market history, published tables and filters on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bytovka import schemas
from bytovka.markets import MARKETS, RENT, SALE
from bytovka.operators.analytics import Selection
from bytovka.plans import dashboard, history, ingest, models
from bytovka.sources.published import publish, published_versions, read_version
from bytovka.sources.tables import MissingTableError, catalog_listings, read_listings

DAY = dt.datetime(2026, 6, 1, 23, 30)


def listings(spark, m, rows):
    """A listing table from dictionaries; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.table_schema(m).fields) for r in rows], schemas.table_schema(m))


def summary(key, price, locality="Praha 3 - Zizkov", area=50, **more):
    return {"hash_id": key, "price": price, "locality": locality, "usable_area": area, "name": f"Byt {area} m²", **more}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Three sale runs of one, two and one pages; the second lands last, and a page is landed twice."""
    path = str(tmp_path_factory.mktemp("market"))
    day = dt.timedelta(days=1)
    pages = [
        ("a", 1, DAY, DAY, [summary(1, 100), summary(2, 300), summary(9, 1)]),
        ("b", 1, DAY + day, DAY + 9 * day, [summary(1, 110), summary(1, 120), summary(3, 900, "Brno")]),
        ("b", 2, DAY + day, DAY + 9 * day, [summary(4, 700, area=0), summary(1, 130)]),
        ("b", 2, DAY + day, DAY + 9 * day, [summary(4, 700, area=0), summary(1, 130)]),
        ("c", 1, DAY + 2 * day, DAY + 2 * day, [summary(2, 300), summary(3, 800, "Brno"), summary(5, 500)]),
        ("d", 1, DAY + 3 * day, DAY + 3 * day, []),
    ]
    rows = [("sale", run, at, page, json.dumps({"_embedded": {"estates": e}}), landed) for run, page, at, landed, e in pages]
    spark.createDataFrame(rows, schemas.LANDED_LIST_PAGES_SCHEMA).write.parquet(f"{path}/list_pages.parquet")
    spark.createDataFrame([], schemas.LANDED_DETAILS_SCHEMA).write.parquet(f"{path}/detail_pages.parquet")
    flats = [{"hash_id": 1, "price": 90, "updated_at": DAY - day, "scraped_at": DAY - day},
             {"hash_id": 2, "price": None, "updated_at": DAY, "scraped_at": DAY - day},
             {"hash_id": 3, "price": 0, "updated_at": DAY - day, "scraped_at": DAY - day, "title": "old", "tags": []}]
    listings(spark, SALE, flats).write.parquet(f"{path}/flats.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_price_history(spark, folder):
    one, two = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
    # Of the second run's sightings of listing 1 at one time, the one at the greatest position counts.
    assert rows(history.price_history(spark, folder)) == rows(spark.createDataFrame([
        ("sale", 1, DAY, 90, 100, 10 / 90), ("sale", 1, one, 100, 130, 0.3),
        ("sale", 3, one, 0, 900, None), ("sale", 3, two, 900, 800, -100 / 900),
    ], "market string, hash_id long, changed_at timestamp_ntz, old_target long, new_target long, change double"))


def test_price_changes_within_and_between_hours(spark):
    minutes = [0, 10, 50, 70, 200, 210]
    points = [("sale", 1, DAY + dt.timedelta(minutes=m), p) for m, p in zip(minutes, [5, 5, 6, 6, 7, 5], strict=True)]
    found = history.price_changes(spark.createDataFrame(points, "market string, hash_id long, changed_at timestamp_ntz, target long"))
    assert [(r[3], r[4]) for r in found.orderBy("changed_at").collect()] == [(5, 6), (6, 7), (7, 5)]


def test_listing_volume(spark, folder):
    first = DAY.date()
    second, third = first + dt.timedelta(days=1), first + dt.timedelta(days=2)
    assert rows(history.listing_volume(spark, folder)) == sorted([
        ("sale", first, "Praha 3", 2, 0, 4.0), ("sale", second, "Praha 3", 2, 1, 2.6), ("sale", second, None, 1, 0, 18.0),
        ("sale", third, "Praha 3", 2, 1, 8.0), ("sale", third, None, 1, 0, 16.0),
    ], key=str)


def test_offer_periods(spark, folder):
    one, two, three = (DAY.date() + dt.timedelta(days=i) for i in range(3))
    # The last run saved nothing, so its date is no crawl date.
    assert rows(history.offer_periods(spark, folder)) == [
        ("sale", 1, 1, one, two, 2, 1, three), ("sale", 2, 1, one, one, 1, 0, two), ("sale", 2, 2, three, three, 1, 0, None),
        ("sale", 3, 1, two, three, 2, 1, None), ("sale", 4, 1, two, two, 1, 0, three), ("sale", 5, 1, three, three, 1, 0, None),
    ]


def test_runs_are_applied_to_the_table_published_last(spark, folder, tmp_path):
    store = str(tmp_path)
    report = ingest.scheduled_updates(spark, folder, store).orderBy("sequence").collect()
    # Run b lands last: by then listing 3 was seen later, listing 1 was not.
    assert [tuple(r)[1:] for r in report] == [
        ("a", 1, 2, 0, 1, 1, 3), ("c", 2, 3, 1, 2, 0, 4), ("d", 3, 0, 0, 0, 0, 4), ("b", 4, 3, 1, 1, 1, 5)]
    versions = published_versions(spark, store, "flats")
    assert [read_version(spark, v).count() for v in versions] == [r["table_rows"] for r in report]
    last = rows(read_listings(spark, store, SALE))
    assert last == rows(read_listings(spark, ingest.updated_tables(spark, folder), SALE))
    again = ingest.scheduled_updates(spark, folder, store).collect()
    assert all(r["inserted"] == r["refreshed"] == 0 for r in again)
    assert rows(read_listings(spark, store, SALE)) == last


def test_a_run_writes_only_the_listings_that_it_saw(spark, folder, tmp_path):
    store = str(tmp_path)
    report = ingest.scheduled_updates(spark, folder, store).orderBy("sequence").collect()
    written = [spark.read.option("recursiveFileLookup", True).schema("hash_id long").parquet(v).count() for v in published_versions(spark, store, "flats")]
    assert written == [r["listings"] for r in report] == [2, 3, 0, 3]


def test_a_version_between_equals_one_fold_of_the_runs_so_far(spark, folder, tmp_path):
    store, part = str(tmp_path / "store"), str(tmp_path / "part")
    ingest.scheduled_updates(spark, folder, store)
    for name in ("list_pages", "detail_pages"):
        landed = spark.read.parquet(f"{folder}/{name}.parquet")
        landed.where(F.col("run_id").isin("a", "c")).write.parquet(f"{part}/{name}.parquet")
    spark.read.parquet(f"{folder}/flats.parquet").write.parquet(f"{part}/flats.parquet")
    ingest.ingest_runs(spark, part, SALE, out_dir=part)
    assert rows(read_version(spark, published_versions(spark, store, "flats")[1])) == rows(read_listings(spark, part, SALE))


def test_a_failed_run_leaves_the_last_table_in_place(spark, folder, tmp_path, monkeypatch):
    store, usual = str(tmp_path), ingest.upsert_listings

    def fail_at_the_third_run(current, new, m):
        table = usual(current, new, m)
        return table if len(published_versions(spark, store, "flats")) < 2 else table.withColumn("title", F.raise_error(F.lit("made to fail")))

    monkeypatch.setattr(ingest, "upsert_listings", fail_at_the_third_run)
    with pytest.raises(Exception, match="made to fail"):
        ingest.scheduled_updates(spark, folder, store)
    monkeypatch.undo()
    assert read_listings(spark, store, SALE).count() == 4
    assert [r["table_rows"] for r in ingest.scheduled_updates(spark, folder, store).orderBy("sequence").collect()] == [4, 4, 4, 5]


def test_a_failed_version_is_never_read(spark, tmp_path):
    store, table = str(tmp_path), spark.range(3)
    publish(table, store, "numbers")
    with pytest.raises(Exception, match="made to fail"):
        publish(table.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), store, "numbers")
    assert [v[-1] for v in published_versions(spark, store, "numbers")] == ["1"]
    assert publish(table, store, "numbers").endswith("3")


def test_selections(spark, tables_dir):
    cohort = dashboard.dashboard_cohort(spark, tables_dir).collect()
    found = {s.name: set() for s in dashboard.SEARCHES}
    for r in dashboard.selected_listings(spark, tables_dir).collect():
        found[r["selection"]].add(r["hash_id"])
    areas, letters = ("Praha 4", "Praha 5", "Praha 10"), ("B", "C", "D", "Unknown")
    wanted = {
        "family": lambda r: 4e6 <= r.target <= 12e6 and 40 <= r.usable_area <= 90 and r.district in areas and r.energy_letter in letters,
        "renovated": lambda r: r.building_condition in ("Novostavba", "Po rekonstrukci") and r.lift,
        "garage": lambda r: r.garage,
        "furnished": lambda r: 1e4 <= r.target <= 3e4 and r.furnished in ("Vybavený", "Částečně vybavený"),
        "none": lambda r: False,
    }
    for s in dashboard.SEARCHES:
        assert found[s.name] == {r.hash_id for r in cohort if r.market == s.market and wanted[s.name](r)}, s.name
    open_lists = [Selection("all", m.name, districts=(), conditions=(), energy=()) for m in MARKETS] + [Selection("none", "sale", furnished=())]
    assert dashboard.selected_listings(spark, tables_dir, open_lists).count() == len(cohort) + sum(r.market == "sale" for r in cohort)


def test_tables_by_catalog_name(spark, tables_dir):
    read_listings(spark, tables_dir, SALE).createOrReplaceTempView("own_flats")
    found = {r["market"]: r for r in dashboard.catalog_overview(spark, {"sale": "own_flats", "rent": "no_rentals"}).collect()}
    assert found["sale"]["available"] and found["sale"]["listings"] >= found["sale"]["shown"] > 0
    assert tuple(found["rent"])[1:] == (False, 0, 0, None)
    with pytest.raises(MissingTableError, match="no_flats"):
        catalog_listings(spark, "no_flats", SALE)


def test_rental_yields_equal_all_pairs(spark, tmp_path):
    def flat(i, lat, lon, value, area, **more):
        return {"hash_id": i, "latitude": lat, "longitude": lon, "usable_area": area, "title": "Byt 2+kk", "disposition": "2+kk", **value, **more}

    def kilometres(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in y] for y in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(h))

    places = [(50 + i % 9 * 0.004, 14 + i // 9 * 0.006) for i in range(81)]
    flats = [flat(i, *p, {"price": i * 1000}, 40 + i) for i, p in enumerate(places)] + [flat(99, 10, 10, {"price": 5}, 50)]
    rents = [flat(i, *p, {"monthly_rent": 9000 + 7 * i}, 30 + i % 5) for i, p in enumerate(places) if i % 3] + [flat(99, *places[0], {"monthly_rent": 9000}, 30, disposition="3+1")]

    def table(m, found):
        whole = [{k: Decimal(str(v)) if k in ("latitude", "longitude", "usable_area") else v for k, v in r.items()} for r in found]
        listings(spark, m, whole).write.parquet(f"{tmp_path}/{m.table}.parquet")

    table(SALE, flats)
    table(RENT, rents)
    got = {r["hash_id"]: r for r in models.rental_yields(spark, str(tmp_path)).collect()}
    assert got.keys() == {f["hash_id"] for f in flats}
    for f in flats:
        near = [r["monthly_rent"] / r["usable_area"] for r in rents if r["disposition"] == "2+kk"
                and kilometres((f["latitude"], f["longitude"]), (r["latitude"], r["longitude"])) <= 1]
        r = got[f["hash_id"]]
        assert r["comparables"] == len(near)
        assert r["rent_per_sqm"] == (pytest.approx(statistics.median(near)) if near else None)
        assert r["gross_yield"] == (pytest.approx(12 * statistics.median(near) * f["usable_area"] / f["price"]) if near and f["price"] else None)
