"""Everything that rests on saved models, computed again from the scores, with two small settings for both markets."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bytovka.markets import DEFAULT_POINT, MARKETS, RENT
from bytovka.operators import training as tr
from bytovka.operators.valuation import locate_requests
from bytovka.plans import copies, dashboard, models
from bytovka.sources.tables import read_table

SMALL = [tr.BoostSettings(num_trees=3, max_depth=3), tr.BoostSettings(num_trees=6, step_size=0.3, max_depth=4)]
SCORES = {"sale": models.score_sale_listings, "rent": models.score_rental_listings}


@pytest.fixture(scope="module")
def valued(spark, tables_dir, tmp_path_factory):
    """A folder of tables with a saved model for each market."""
    folder = str(tmp_path_factory.mktemp("valued"))
    for m in MARKETS:
        read_table(spark, tables_dir, m.table).write.parquet(f"{folder}/{m.table}.parquet")
    # Every request is there twice, the second time under a negative id.
    requests = read_table(spark, tables_dir, "valuation_requests")
    requests.unionByName(requests.withColumn("request_id", -1 - F.col("request_id"))).write.parquet(f"{folder}/valuation_requests.parquet")
    with pytest.raises(FileNotFoundError):
        models.value_requests(spark, folder)
    for m in MARKETS:
        models.train_market(spark, folder, m, SMALL)
    return folder


@pytest.fixture(scope="module")
def scored(spark, valued):
    """Dashboard listings with their stored row, asking value and prediction."""
    found = []
    for m in MARKETS:
        stored = {r["hash_id"]: r for r in read_table(spark, valued, m.table).collect()}
        area = {r["hash_id"]: r["usable_area"] for r in dashboard.dashboard_features(spark, valued).where(F.col("market") == m.name).collect()}
        found += [(m, r, stored[r["hash_id"]], area[r["hash_id"]]) for r in SCORES[m.name](spark, valued).collect()]
    return found


def test_training_reports_and_importance_of_rents(spark, valued):
    metrics = {r["model"]: r for r in models.train_rent_model(spark, valued).collect()}
    assert set(metrics) == {"baseline", "tuned"} and metrics["tuned"]["mae"] > 0
    ranked = models.rent_feature_importance(spark, valued).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and ranked[0]["splits"] > 0


def test_contributions_add_up_to_each_prediction(spark, valued, scored):
    found = {}
    for r in models.valuation_explanations(spark, valued).collect():
        found.setdefault((r["market"], r["hash_id"]), {})[r["feature"]] = (r["contribution"], r["base"])
    assert found.keys() == {(m.name, r["hash_id"]) for m, r, *_ in scored}
    for m, r, *_ in scored:
        parts = found[m.name, r["hash_id"]]
        assert set(parts) == set(m.feature_columns)
        total = sum(c for c, _ in parts.values()) + next(iter(parts.values()))[1]
        assert total == pytest.approx(math.log1p(r[m.predicted]), abs=1e-6)
    assert len({base for parts in found.values() for _, base in parts.values()}) == 2


def mean(values):
    return sum(values) / len(values)


def test_market_and_district_means(spark, valued, scored):
    kpis = {r["market"]: r for r in models.market_kpis(spark, valued).collect()}
    districts = {(r["market"], r["district"]): r for r in models.asking_vs_predicted(spark, valued).collect()}
    for m in MARKETS:
        own = [(r[m.target], r[m.predicted], area, row["district"]) for of, r, row, area in scored if of is m]
        assert kpis[m.name]["listings"] == len(own)
        for i, name in enumerate(("mean_target", "mean_predicted", "mean_area")):
            assert kpis[m.name][name] == pytest.approx(mean([x[i] for x in own]))
        named = {x[3] for x in own} - {None}
        assert {d for of, d in districts if of == m.name} == named
        for d in named:
            here, r = [x for x in own if x[3] == d], districts[m.name, d]
            assert r["listings"] == len(here) and r["mean_target"] == pytest.approx(mean([x[0] for x in here]))
            assert r["mean_predicted_display"] == pytest.approx(mean([x[1] for x in here]) / (1000 if m is RENT else 1_000_000))


def test_undervalued_listings_are_the_lowest_five_of_their_district(spark, valued, scored):
    expected = set()
    for m in MARKETS:
        for d in {row["district"] for of, _, row, _ in scored if of is m} - {None}:
            gaps = sorted((r["market_delta_raw"], r["hash_id"]) for of, r, row, _ in scored if of is m and row["district"] == d)
            expected |= {(m.name, d, i + 1, key) for i, (_, key) in enumerate(gaps[:5])}
    found = models.undervalued_listings(spark, valued).collect()
    assert {(r["market"], r["district"], r["rank"], r["hash_id"]) for r in found} == expected


def test_the_listing_table_shows_values_as_text(spark, valued, scored):
    shown = {(r["market"], r["hash_id"]): r for r in models.market_table(spark, valued).collect()}
    assert len(shown) == len(scored)
    for m, r, row, area in scored:
        text = shown[m.name, r["hash_id"]]
        assert text["target_text"] == f"{r[m.target]:,}" and text["market_delta"] == r["market_delta"]
        assert abs(float(text["area_text"].replace(",", "")) - area) <= 0.05001
        assert abs(int(text["predicted_text"].replace(",", "")) - r[m.predicted]) <= 0.5
        assert (text["title"], text["district"], text["lift"]) == (row["title"], row["district"], row["lift"])
        assert text["extra"] == row["furnished" if m is RENT else "ownership_type"]


def test_every_request_is_valued_and_equal_flats_alike(spark, valued):
    values = {r["request_id"]: r["predicted_value"] for r in models.value_requests(spark, valued).collect()}
    assert len(values) == read_table(spark, valued, "valuation_requests").count() and min(values.values()) > 0
    assert all(value == values[-1 - key] for key, value in values.items())


def test_requests_without_a_place_get_the_default_point(spark):
    requests = spark.createDataFrame(
        [(1, "sale", None, None), (2, "sale", "Unknown", "Praha 5"), (3, "sale", "Smíchov", "Praha 5"), (4, "rent", "Nowhere", "Praha 5")],
        "request_id long, market string, neighborhood string, district string")
    centres = spark.createDataFrame(
        [("sale", "district", "Praha 5", 50.0, 14.0), ("sale", "neighborhood", "Smíchov", 51.0, 15.0), ("rent", "district", "Praha 5", 1.0, 1.0)],
        "market string, level string, name string, latitude double, longitude double")
    found = {r["request_id"]: (r["latitude"], r["located_by"]) for r in locate_requests(requests, centres).collect()}
    assert found == {1: (DEFAULT_POINT[0], "default"), 2: (50.0, "district"), 3: (51.0, "neighborhood"), 4: (DEFAULT_POINT[0], "default")}


def test_exported_records_hold_every_column(spark, tables_dir, tmp_path):
    report = {r["table_name"]: r for r in copies.export_tables(spark, tables_dir, str(tmp_path)).collect()}
    for m in MARKETS:
        table = read_table(spark, tables_dir, m.table)
        files = list(Path(tmp_path, m.table).glob("*.json"))
        lines = [file.read_text().splitlines() for file in files]
        assert max(map(len, lines)) <= 500 and report[m.table]["files"] == len(files)
        records = {r["hash_id"]: r for part in lines for r in map(json.loads, part)}
        assert report[m.table]["records"] == sum(map(len, lines)) == table.count()
        for row in table.limit(50).collect():
            record = records[row["hash_id"]]
            assert list(record) == table.columns and record["title"] == row["title"] and record["tags"] == row["tags"]
            assert row["updated_at"] is None or record["updated_at"].startswith(row["updated_at"].isoformat()[:19])
