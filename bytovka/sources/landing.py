"""Landed crawler fetches: list pages and listing details.

Both are read with a declared body schema. A body is usable when it decodes as
a JSON object; NULL bodies, cut-off JSON, arrays and HTML error pages are not.
Exact repeated rows (same run, page or id, and fetch time) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as pv
from ..schemas import CORRUPT_FIELD, DETAIL_BODY_DDL, LIST_PAGE_AREA_TEXT_DDL, LIST_PAGE_BODY_DDL

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"}


#: Types that a variant gives to JSON numbers, and text that holds just a decimal number.
NUMBER_TYPES, NUMBER_TEXT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$", r"^[-+]?[0-9]+(\.[0-9]+)?$"


def parse_body(body: str | Column, ddl: str) -> Column:
    return F.from_json(body if isinstance(body, Column) else F.col(body), ddl, _JSON_OPTIONS)


def _at(value: str | Column, path: str, kind: str) -> Column:
    """The value at a path of a variant as ``kind``, or NULL where it is absent or can't be that kind."""
    return F.try_variant_get(value if isinstance(value, Column) else F.col(value), path, kind)


def _text(value: str | Column, path: str) -> Column:
    """The text at a path; NULL for values of other JSON types."""
    v = _at(value, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", _at(v, "$", "string"))


def _number(value: str | Column, path: str, kind: str = "double", text: bool = True) -> Column:
    """The number at a path, or with ``text`` also one written as text; NULL for values of other JSON types."""
    v = _at(value, path, "variant")
    json_type, written = F.schema_of_variant(v), _at(v, "$", "string")
    found = F.when(json_type.rlike(NUMBER_TYPES), _at(v, "$", kind))
    return found.when((json_type == "STRING") & written.rlike(NUMBER_TEXT), written.try_cast(kind)) if text else found


def _whole(value: str | Column, path: str, text: bool = True) -> Column:
    """As ``_number``, rounded to a whole number, halves away from zero."""
    return F.round(_number(value, path, "decimal(38,9)", text)).try_cast("bigint")


def _is_true(value: str | Column, path: str) -> Column:
    """True only for the JSON value true."""
    v = _at(value, path, "variant")
    return F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False)) & F.coalesce(_at(v, "$", "boolean"), F.lit(False))


def usable(doc: str) -> Column:
    """The body decoded as a JSON object."""
    return F.col(doc).isNotNull() & F.col(f"{doc}.{CORRUPT_FIELD}").isNull()


def parse_list_pages(pages: DataFrame, area_text: bool = False) -> DataFrame:
    """Distinct landed list pages with the parsed body ``doc`` and a ``usable`` flag.

    With ``area_text``, ``area_texts`` adds each summary's usable_area as
    written. A variant keeps numbers by value (167.0 becomes 167), so the text
    comes from a second, string-typed read of the body; only the flattened
    summaries ask for it, so the ingest jobs parse each page once.
    """
    distinct = pages.dropDuplicates(["run_id", "page", "fetched_at"])
    extra = []
    if area_text:
        texts = F.from_json(F.col("body"), LIST_PAGE_AREA_TEXT_DDL)["_embedded"]["estates"]["usable_area"]
        extra.append(texts.alias("area_texts"))
    return distinct.select(
        "market", "run_id", "page", "fetched_at", "landed_at",
        parse_body("body", LIST_PAGE_BODY_DDL).alias("doc"),
        *extra,
    ).withColumn("usable", usable("doc"))


def result_size() -> Column:
    """Number of listings that a parsed page says its search has."""
    return _whole("doc.result_size", "$")


def page_outcomes(parsed: DataFrame) -> DataFrame:
    """Per run: usable and failed pages, and the expected page count.

    ``expected_pages`` is ceil(result_size / 60) from the run's earliest-fetched
    usable page.
    """
    first = F.min_by(
        result_size(),
        F.when(F.col("usable"), F.struct("fetched_at", "page")),
    )
    return parsed.groupBy("market", "run_id").agg(
        F.count_if("usable").alias("pages_landed"),
        F.count_if(~F.col("usable")).alias("pages_failed"),
        F.ceil(first / F.lit(60)).cast("bigint").alias("expected_pages"),
    )


def summaries(parsed: DataFrame) -> DataFrame:
    """One typed row per listing summary of every usable page.

    Keeps the polymorphic ``area_v`` and ``floor_v`` as variants for the parsers,
    and adds the typed fields of a flattened summary. A field of an unexpected
    type counts as missing; the rest of its summary and page stays.
    """
    ex = parsed.where("usable").select(
        "market", "run_id", "page", "fetched_at",
        *(["area_texts"] if "area_texts" in parsed.columns else []),
        F.posexplode(_at("doc._embedded", "$.estates", "array<variant>")).alias("position", "s"),
    ).withColumn("price_v", _at("s", "$.price", "variant"))
    price_v = F.col("price_v")
    is_number = F.expr(pv.is_number("price_v"))
    price = _at(price_v, "$", "double")
    price_state = (
        F.when(price_v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(price_v), F.lit("null"))
        .otherwise(F.lit("value"))
    )
    names = F.transform(_at("s", "$.labels", "array<variant>"), lambda x: _text(x, "$.name"))
    labels = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    return ex.select(
        "market", "run_id", "page", "fetched_at", F.col("position").cast("int").alias("position"),
        _whole("s", "$.hash_id").alias("hash_id"),
        _text("s", "$.name").alias("name"),
        _text("s", "$.locality").alias("locality"),
        _whole("s", "$.category_sub_cb").try_cast("int").alias("layout_code"),
        _whole(price_v, "$", text=False).alias("price"),
        price_state.alias("price_state"),
        is_number.alias("price_is_number"),
        (is_number & (price <= 1)).alias("price_is_placeholder"),
        _number("s", "$.gps.lat").alias("latitude"),
        _number("s", "$.gps.lon").alias("longitude"),
        F.coalesce(labels, F.array().cast("array<string>")).alias("labels"),
        _is_true("s", "$.new_today").alias("is_new"),
        _at("s", "$.usable_area", "variant").alias("area_v"),
        _at("s", "$.floor", "variant").alias("floor_v"),
        *(
            [F.element_at("area_texts", F.col("position") + 1).alias("usable_area_text")]
            if "area_texts" in parsed.columns
            else []
        ),
    )


FLAT_SUMMARY_COLUMNS = (
    "market", "run_id", "page", "fetched_at", "position", "hash_id", "name", "locality", "layout_code",
    "price", "price_state", "usable_area_text", "latitude", "longitude", "labels", "is_new",
)


def skipped() -> Column:
    """A summary without a usable price: absent, or a number of at most 1."""
    return (F.col("price_state") == "absent") | F.coalesce(F.col("price_is_placeholder"), F.lit(False))


def latest_details(details: DataFrame, text: bool = True) -> DataFrame:
    """One decoded detail per market, run and listing: its latest usable fetch.

    Parsing happens before the shuffle and only compact fields travel: photo
    count and first photo instead of the image list. The aggregation is partial
    on the map side, so a listing fetched many times per run is reduced early.
    Without ``text`` the description (the largest field) is left out, for jobs
    that do not show it.
    """
    doc = parse_body("body", DETAIL_BODY_DDL)
    d = details.select("market", "run_id", "hash_id", "fetched_at", doc.alias("doc")).where(usable("doc"))
    loc = F.col("doc.locality")
    ltype = F.expr(pv.vtype("doc.locality"))
    images = _at("doc._embedded", "$.images", "array<variant>")
    items = F.transform(
        _at("doc.items", "$", "array<variant>"),
        lambda x: F.struct(_at(x, "$.name", "string").alias("name"), _at(x, "$.value", "variant").alias("value")),
    )
    value = F.struct(
        F.col("fetched_at").alias("detail_fetched_at"),
        _text("doc.name", "$.value").alias("title"),
        *([_text("doc.text", "$.value").alias("description")] if text else []),
        ltype.startswith("OBJECT").alias("locality_is_object"),
        F.when(ltype.startswith("OBJECT"), F.try_variant_get(loc, "$.value", "string")).alias("locality_value"),
        F.when(ltype == "STRING", F.expr(pv.vtext("doc.locality"))).alias("locality_text"),
        _whole("doc.price_czk", "$.value_raw", text=False).alias("price_raw"),
        _text("doc.price_czk", "$.name").alias("price_name"),
        F.coalesce(items, F.array().cast("array<struct<name:string,value:variant>>")).alias("items"),
        F.coalesce(F.array_size(items), F.lit(0)).alias("item_count"),
        _whole("doc._embedded", "$.seller.user_id").alias("seller_id"),
        _text("doc._embedded", "$.seller.user_name").alias("seller_user_name"),
        _text("doc._embedded", "$.seller.official_name").alias("seller_official_name"),
        _is_true("doc._embedded", "$.seller.is_agency").alias("seller_is_agency"),
        F.coalesce(F.array_size(images), F.lit(0)).alias("photo_count"),
        _text("doc._embedded", "$.images[0]._links.view.href").alias("main_photo_url"),
    )
    latest = d.groupBy("market", "run_id", "hash_id").agg(F.max_by(value, F.col("fetched_at")).alias("d"))
    return latest.select("market", "run_id", "hash_id", "d.*")


def decoded_details(latest: DataFrame) -> DataFrame:
    """Typed detail fields per run and listing, as a report."""
    seller_name = F.when(F.expr(pv.text_truthy("seller_user_name")), F.col("seller_user_name")).otherwise(
        F.col("seller_official_name")
    )
    locality = F.when(F.col("locality_is_object"), F.col("locality_value")).otherwise(F.col("locality_text"))
    return latest.select(
        "market", "run_id", "hash_id",
        F.col("detail_fetched_at").alias("fetched_at"),
        "title", *(["description"] if "description" in latest.columns else []),
        locality.alias("locality"),
        "price_raw", "price_name",
        F.col("item_count").cast("int").alias("item_count"),
        "seller_id",
        seller_name.alias("seller_name"),
        F.when(F.col("seller_is_agency"), F.lit("agency")).otherwise(F.lit("private")).alias("seller_type"),
        F.col("photo_count").cast("int").alias("photo_count"),
        "main_photo_url",
    )
