"""Polymorphic JSON readers, page parsing and summary classification on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bytovka import schemas
from bytovka.functions import payload as pv
from bytovka.markets import CONDITION_CODES, RENT, SALE
from bytovka.operators import ingest as ig
from bytovka.plans import ingest
from bytovka.sources import landing
from bytovka.sources.payload_types import field_types


def _values(spark, json_values: list[str]):
    rows = [(i, f'{{"v": {j}}}') for i, j in enumerate(json_values)]
    df = spark.createDataFrame(rows, "i int, body string")
    return df.select("i", F.from_json("body", "v variant").alias("d")).select("i", F.col("d.v").alias("v"))


def _eval(spark, json_values, sql):
    df = _values(spark, json_values).selectExpr("i", f"{sql} AS out").orderBy("i")
    return [r["out"] for r in df.collect()]


def test_truthiness_follows_python(spark):
    vals = ["0", "0.0", "false", '""', "null", '"0"', "1", '"x"', "[]", "[1]", "true"]
    got = _eval(spark, vals, pv.truthy("v"))
    assert got == [False, False, False, False, False, True, True, True, False, True, True]


def test_first_truthy_falls_back_to_last(spark):
    df = spark.createDataFrame([('{"a": 0, "b": "", "c": null}',), ('{"a": 0, "b": "62.5", "c": 3}',)], "body string")
    d = df.select(F.from_json("body", "a variant, b variant, c variant").alias("d")).select("d.*")
    out = [r[0] for r in d.selectExpr(f"{pv.vtext(pv.first_truthy('a', 'b', 'c'))}").collect()]
    assert out == [None, "62.5"]


def test_flag_reads_yes_words_only(spark):
    vals = ["null", "true", "false", '"Ano"', '"ne"', "1", "0", '"6"', "1.0", "4", '"TRUE"']
    got = _eval(spark, vals, pv.attr_flag("CASE WHEN is_variant_null(v) THEN NULL ELSE v END"))
    assert got == [None, True, False, True, False, True, False, False, False, False, True]


def test_code_lists_decode_numbers_not_text(spark):
    vals = ["2", '"2"', '"Panel"', "47", "true", "2.0"]
    got = _eval(spark, vals, pv.decode("v", CONDITION_CODES))
    assert got == ["Dobrý", "2", "Panel", "47", "Velmi dobrý", "Dobrý"]


def test_attribute_value_first_match_and_lists(spark):
    # Made-up attribute lists: repeated names, lists with missing and null elements.
    body = (
        '{"items": [{"name": "Podlaží", "value": null}, {"name": "Podlaží", "value": "3. podlaží"},'
        ' {"name": "Topení", "value": [{"value": "Plyn"}, {"value": "Kotel"}]},'
        ' {"name": "Voda", "value": []},'
        ' {"name": "Vybavení bytu", "value": [{"value": "Lednice"}, {}, {"value": null}, {"value": true}]},'
        ' {"name": "Telekomunikace", "value": "text"}]}'
    )
    df = spark.createDataFrame([(body,)], "body string").select(
        F.from_json("body", "items array<struct<name:string,value:variant>>").alias("d")
    ).select("d.items")
    row = df.selectExpr(
        f"{pv.attr_value(pv.raw_attr('items', 'Podlaží'))} IS NULL AS floor_null",
        f"{pv.vtext(pv.attr_value(pv.raw_attr('items', 'Topení')))} AS heating",
        f"{pv.attr_value(pv.raw_attr('items', 'Voda'))} IS NULL AS water_null",
        f"{pv.attr_value(pv.raw_attr('items', 'Chybí'))} IS NULL AS missing_null",
        f"{pv.attr_list('items', 'Vybavení bytu')} AS equipment",
        f"{pv.attr_list('items', 'Telekomunikace')} AS telco",
    ).first()
    assert row["floor_null"] is True
    assert row["heating"] == "Plyn"
    assert row["water_null"] is True
    assert row["missing_null"] is True
    assert row["equipment"] == ["Lednice", "", "None", "True"]
    assert row["telco"] == []


def test_leading_int_and_decimal_text(spark):
    df = spark.createDataFrame([(" 3. podlaží z 7",), ("-1",), ("přízemí",), ("0",)], "t string")
    got = [r[0] for r in df.selectExpr(pv.leading_int("t")).collect()]
    assert got == [3, -1, None, 0]
    df2 = spark.createDataFrame([("55,5",), ("62.5",), ("54",), (" 7 ",), ("abc",)], "t string")
    assert [r[0] for r in df2.selectExpr(pv.is_decimal_text("t")).collect()] == [False, True, True, True, False]


T0 = dt.datetime(2026, 6, 1, 3, 0, 0)


def _pages(spark, rows):
    return spark.createDataFrame(
        [("sale", "sale-x", T0 + dt.timedelta(seconds=i), p, b, T0) for i, (p, b) in enumerate(rows)],
        "market string, run_id string, fetched_at timestamp_ntz, page int, body string, landed_at timestamp_ntz",
    )


def test_unusable_pages_add_nothing_and_repeats_count_once(spark):
    good = (
        '{"result_size": 61, "_embedded": {"estates": ['
        '{"hash_id": 1, "name": "Prodej bytu 2+kk 54 m²", "price": 5000000, "usable_area": "55,5", "labels": [{"name": ""}, {"name": "Novinka"}]},'
        '{"hash_id": 2, "price": 1},'
        '{"hash_id": 3, "price": null},'
        '{"hash_id": null, "price": 100},'
        '{"hash_id": 5, "name": "x", "price": 3000000, "usable_area": 62.8, "gps": null, "new_today": true}]}}'
    )
    pages = _pages(spark, [(1, good), (2, None), (3, '{"result_size": 61, "_embedded": {"est'), (4, "<html>503</html>"),
                           (5, "[1, 2]")])
    pages = pages.unionByName(pages.limit(1))  # an exact repeat of page 1
    parsed = landing.parse_list_pages(pages, area_text=True)
    outcomes = landing.page_outcomes(parsed).first()
    assert (outcomes["pages_landed"], outcomes["pages_failed"], outcomes["expected_pages"]) == (1, 4, 2)
    s = landing.summaries(parsed).orderBy("position").collect()
    assert [r["hash_id"] for r in s] == [1, 2, 3, None, 5]
    assert [r["price_state"] for r in s] == ["value", "value", "null", "value", "value"]
    assert s[0]["labels"] == ["Novinka"] and s[1]["labels"] == []
    assert s[0]["usable_area_text"] == "55,5" and s[4]["usable_area_text"] == "62.8"
    assert s[4]["is_new"] is True and s[0]["is_new"] is False and s[4]["latitude"] is None
    empty = spark.createDataFrame([], "market string, run_id string, hash_id bigint, fetched_at timestamp_ntz, body string")
    classified = ig.classify(landing.summaries(parsed), landing.latest_details(empty), SALE)
    status = {r["position"]: (r["status"], r["reason"]) for r in classified.collect()}
    assert status == {0: ("failed", "bad_area"), 1: ("skipped", None), 2: ("failed", "null_price"),
                      3: ("failed", "null_id"), 4: ("saved", None)}


def test_area_text_keeps_numbers_as_written(spark):
    page = (
        '{"_embedded": {"estates": [{"hash_id": 1, "usable_area": 167.0}, {"hash_id": 2, "usable_area": 54},'
        ' {"hash_id": 3, "usable_area": null}, {"hash_id": 4}, {"hash_id": 5, "usable_area": "62.8"}]}}'
    )
    parsed = landing.parse_list_pages(_pages(spark, [(1, page)]), area_text=True)
    got = [r["usable_area_text"] for r in landing.summaries(parsed).orderBy("position").collect()]
    assert got == ["167.0", "54", None, None, "62.8"]
    assert "usable_area_text" not in landing.summaries(landing.parse_list_pages(_pages(spark, [(1, page)]))).columns


def test_rent_area_prefers_detail_attributes(spark):
    page = '{"result_size": 1, "_embedded": {"estates": [{"hash_id": 9, "name": "", "price": 20000, "usable_area": 40}]}}'
    parsed = landing.parse_list_pages(_pages(spark, [(1, page)]).withColumn("market", F.lit("rent")))
    detail = (
        '{"name": {"value": null}, "items": [{"name": "Užitná ploch", "value": 0}, {"name": "Užitná plocha", "value": "55"},'
        ' {"name": "Balkón", "value": false}, {"name": "Vybavení", "value": true}, {"name": "Poznámka k ceně", "value": ""}],'
        ' "price_czk": {"value_raw": 20000, "name": "za měsíc"}, "locality": {"value": "Praha 5 - Smíchov"}}'
    )
    details = spark.createDataFrame([("rent", "sale-x", 9, T0, detail)],
                                    "market string, run_id string, hash_id bigint, fetched_at timestamp_ntz, body string")
    cl = ig.classify(landing.summaries(parsed), landing.latest_details(details), RENT)
    row = ig.normalize(cl, RENT, "https://example.test").first()
    assert float(row["usable_area"]) == 55.0
    assert float(row["rent_per_m2"]) == round(20000 / 55, 2)
    assert row["title"] == "" and row["disposition"] == "0"
    assert row["balcony"] is None and row["furnished"] == "Vybavený" and row["price_note"] == "za měsíc"
    assert row["district"] == "Praha 5" and row["prague_district_num"] == 5
    assert row["listing_url"] == "https://example.test/detail/pronajem/byt/0/9"


def test_rent_balcony_takes_the_first_truthy_attribute(spark):
    page = '{"result_size": 4, "_embedded": {"estates": [' + ",".join(
        f'{{"hash_id": {i}, "name": "x", "price": 20000, "usable_area": 40}}' for i in range(1, 5)
    ) + "]}}"
    parsed = landing.parse_list_pages(_pages(spark, [(1, page)]).withColumn("market", F.lit("rent")))
    items = {
        1: '[{"name": "Balkón", "value": 2}, {"name": "Balkon", "value": "Ano"}]',
        2: '[{"name": "Balkón", "value": false}, {"name": "Balkon", "value": "Ano"}]',
        3: '[{"name": "Balkón", "value": 0}]',
        4: '[{"name": "Balkón", "value": "ano"}, {"name": "Balkon", "value": false}]',
    }
    details = spark.createDataFrame(
        [("rent", "sale-x", i, T0, f'{{"items": {v}}}') for i, v in items.items()],
        "market string, run_id string, hash_id bigint, fetched_at timestamp_ntz, body string",
    )
    cl = ig.classify(landing.summaries(parsed), landing.latest_details(details), RENT)
    got = {r["hash_id"]: r["balcony"] for r in ig.normalize(cl, RENT, "https://example.test").collect()}
    assert got == {1: False, 2: True, 3: None, 4: True}


def test_a_field_of_an_odd_type_costs_only_itself(spark):
    # Made-up page: each listing but the last has one field of a type that the portal doesn't send.
    page = """{"result_size": 7, "_embedded": {"estates": [
        {"hash_id": 1, "price": 100, "gps": "50.1, 14.4"},
        {"hash_id": "abc", "price": 100},
        {"hash_id": 3, "price": 100, "new_today": 1, "labels": "new"},
        {"hash_id": 4, "price": 1.5, "labels": [{"name": "quiet"}, "odd", {"name": ""}]},
        "not a listing",
        {"hash_id": 6, "price": 1.0},
        {"hash_id": 7, "price": 100, "gps": {"lat": 50.1, "lon": 14.4}}]}}"""
    parsed = landing.parse_list_pages(_pages(spark, [(1, page)]))
    outcome = landing.page_outcomes(parsed).first()
    assert (outcome["pages_landed"], outcome["pages_failed"], outcome["expected_pages"]) == (1, 0, 1)
    s = landing.summaries(parsed).withColumn("skipped", landing.skipped()).orderBy("position").collect()
    assert [r["hash_id"] for r in s] == [1, None, 3, 4, None, 6, 7]
    assert [r["latitude"] for r in s] == [None] * 6 + [50.1]
    assert not s[2]["is_new"] and s[2]["labels"] == [] and s[3]["labels"] == ["quiet"]
    assert [r["skipped"] for r in s] == [False, False, False, False, True, True, False]


def test_a_detail_with_an_odd_price_or_seller_is_kept(spark):
    body = """{"name": {"value": "Flat"}, "text": "bare", "price_czk": {"value_raw": 20000.5, "name": "Rent"},
        "items": [{"name": "Sklep", "value": true}, "odd"],
        "_embedded": {"seller": {"user_id": "x7", "user_name": "Ann"}, "images": "none"}}"""
    rows = [("sale", "r1", 5, dt.datetime(2026, 1, 1), body)]
    details = spark.createDataFrame(
        rows, "market string, run_id string, hash_id bigint, fetched_at timestamp_ntz, body string"
    )
    got = landing.decoded_details(landing.latest_details(details)).first()
    assert (got["title"], got["description"], got["price_raw"], got["price_name"]) == ("Flat", None, 20001, "Rent")
    assert (got["item_count"], got["seller_id"], got["seller_name"], got["photo_count"]) == (2, None, "Ann", 0)


def test_decoded_payloads_after_fields_changed_their_type(spark, tmp_path):
    # Made-up fetches: each listing or detail has fields of types that the portal didn't send before.
    estates = """{"_embedded": {"estates": [
        {"hash_id": "12", "name": {"value": "x"}, "price": "100", "gps": {"lat": "50.1", "lon": "14,4"}, "new_today": 1},
        {"hash_id": 13.5, "name": "\\u017ei\\u017ekov", "price": 100.5, "gps": [50.1, 14.4], "labels": ["a", null, {"name": "b"}, {"name": 1}]},
        {"hash_id": [14], "name": 7, "price": true, "gps": {"lon": -14}, "new_today": true, "labels": {"name": "c"}}]}}"""
    pages = [("sale", "r1", T0, 1, body, T0) for body in (estates, estates)]
    pages += [("sale", "r1", T0, 2 + i, body, T0) for i, body in enumerate(("[1]", "0", '"text"', "null", '{"_embedded": null}', None, '{"a'))]
    spark.createDataFrame(pages, schemas.LANDED_LIST_PAGES_SCHEMA).write.parquet(f"{tmp_path}/drift_list_pages.parquet")
    later = dt.timedelta(hours=1)
    bodies = [(5, 0, '{"name": {"value": "old"}}'), (5, 1, """{"name": {"value": "new"}, "price_czk": {"value_raw": -2.5}, "items": [1, null],
        "_embedded": {"seller": {"user_id": "77"}, "images": {"a": 1}}}"""), (5, 2, "[]"), (6, 0, '{"name": "bare", "price_czk": {"value_raw": "9"}}')]
    details = [("rent", "r2", T0 + later * n, key, body, T0) for key, n, body in bodies]
    spark.createDataFrame(details, schemas.LANDED_DETAILS_SCHEMA).write.parquet(f"{tmp_path}/drift_detail_pages.parquet")
    found = ingest.payloads_of_changed_types(spark, str(tmp_path))
    none = (None,) * 3
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("list", "sale", "r1", T0, 1, 0, 12, None, None, 50.1, None, [], False, *none),
        ("list", "sale", "r1", T0, 1, 1, 14, "žižkov", 101, None, None, ["b"], False, *none),
        ("list", "sale", "r1", T0, 1, 2, None, None, None, None, -14.0, [], True, *none),
        ("detail", "rent", "r2", T0 + later, None, None, 5, "new", -3, None, None, None, None, 77, 2, 0),
        ("detail", "rent", "r2", T0, None, None, 6, None, None, None, None, None, None, None, 0, 0),
    ], key=str)


def test_types_of_all_fields(spark):
    later = T0 + dt.timedelta(days=1)
    # Made-up bodies: one with every JSON type, one in which a field changed, and some that are no objects.
    bodies = [('{"a": {"b\\u00e9.c": [1, 50.0, 0.5, null, [true], {"d": "x"}]}, "e": {}, "f": []}', T0), ('{"a": "text"}', later), ("[1]", T0), ("{", T0), (None, T0), ("7", T0)]
    found = field_types(spark.createDataFrame(bodies, "body string, fetched_at timestamp_ntz").repartition(3))
    inner = "a.b\u00e9.c"
    assert sorted(map(tuple, found.collect())) == sorted([
        ("a", "object", 1, T0, T0), ("a", "text", 1, later, later), (inner, "list", 1, T0, T0), (f"{inner}[]", "whole", 2, T0, T0),
        (f"{inner}[]", "fraction", 1, T0, T0), (f"{inner}[]", "null", 1, T0, T0), (f"{inner}[]", "list", 1, T0, T0),
        (f"{inner}[][]", "boolean", 1, T0, T0), (f"{inner}[]", "object", 1, T0, T0), (f"{inner}[].d", "text", 1, T0, T0),
        ("e", "object", 1, T0, T0), ("f", "list", 1, T0, T0)])
