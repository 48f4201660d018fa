"""Turning landed crawl runs into listing rows, quarantine rows and run reports.

Flow for one batch of landed runs::

    list pages -> summaries -> price gate -> left join latest detail per run
              -> classify (saved / failed with reason) -> full table rows

The price gate runs before the detail join, so skipped summaries never meet
the (much larger) detail table. Each run uses only its own details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..functions import payload as pv
from ..markets import (
    BUILDING_TYPE_CODES,
    CONDITION_CODES,
    FURNISHING_CODES,
    LAYOUT_CODES,
    OWNERSHIP_CODES,
    Market,
)
from ..schemas import table_schema
from ..sources import landing


def attach_details(gated: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join each summary to its own run's latest usable detail.

    A summary without a detail keeps its fields; ``has_detail`` tells them apart.
    """
    d = latest.withColumnRenamed("title", "detail_title")
    joined = gated.join(d, on=["market", "run_id", "hash_id"], how="left")
    return joined.withColumn("has_detail", F.col("detail_fetched_at").isNotNull())


# Detail attributes the parsers read, each extracted once per row into its own column.
ATTRIBUTES = (
    "Plocha", "Užitná plocha", "Užitná ploch", "Podlahová plocha", "Plocha pozemku", "Umístění objektu",
    "Podlaží", "Počet podlaží", "Stavba", "Stav objektu", "Energetická náročnost budovy", "Rok stavby",
    "Rok rekonstrukce", "Výtah", "Sklep", "Garáž", "Parkování", "Balkon", "Balkón", "Terasa", "Lodžie",
    "Vlastnictví", "Věcné břemeno", "Vybavení", "Topení", "Voda", "Odpad", "Plyn", "Elektřina",
    "Datum nastěhování", "Poznámka k ceně",
)
_ATTR_COLUMN = {name: f"_attr{i}" for i, name in enumerate(ATTRIBUTES)}


def _attr(name: str) -> str:
    return _ATTR_COLUMN[name]


def with_attributes(joined: DataFrame, m: Market) -> DataFrame:
    """Extract every detail attribute once, then the fallback chains over them.

    Separate projections keep each attribute lookup (a scan of the item list)
    from being repeated inside the expressions that use it.
    """
    raw = joined.selectExpr(
        "*",
        *[f"{pv.raw_attr('items', n)} AS _raw{i}" for i, n in enumerate(ATTRIBUTES)],
        f"{pv.attr_list('items', 'Vybavení bytu')} AS _equipment",
        f"{pv.attr_list('items', 'Telekomunikace')} AS _telco",
    )
    attrs = raw.selectExpr(
        *[c for c in raw.columns if not c.startswith("_raw")],
        *[f"{pv.attr_value(f'_raw{i}')} AS {_ATTR_COLUMN[n]}" for i, n in enumerate(ATTRIBUTES)],
    )
    chain = ["area_v" if n == "summary" else _attr(n) for n in m.area_chain]
    return attrs.selectExpr(
        "*",
        f"{pv.first_truthy(*chain)} AS _area",
        f"{pv.first_truthy(_attr('Podlaží'), 'floor_v')} AS _floor",
    )


def failure_reason() -> str:
    """Why a gated summary cannot be saved (SQL), or NULL when it can."""
    bad_area = f"({pv.vtype('_area')} = 'STRING' AND NOT {pv.is_decimal_text(pv.vtext('_area'))})"
    return (
        "CASE WHEN hash_id IS NULL THEN 'null_id' "
        "WHEN price_state = 'null' THEN 'null_price' "
        f"WHEN {bad_area} THEN 'bad_area' "
        "WHEN NOT price_is_number THEN 'bad_price' END"
    )


def classify(summaries: DataFrame, latest: DataFrame, m: Market) -> DataFrame:
    """All summaries of a market with ``status`` (skipped, failed, saved) and ``reason``.

    Only summaries past the price gate are joined to details.
    """
    s = summaries.where(F.col("market") == m.name)
    is_skipped = landing.skipped()
    passed = attach_details(s.where(~is_skipped), latest.where(F.col("market") == m.name))
    passed = with_attributes(passed, m).selectExpr("*", f"{failure_reason()} AS reason")
    passed = passed.withColumn("status", F.when(F.col("reason").isNull(), F.lit("saved")).otherwise(F.lit("failed")))
    dropped = s.where(is_skipped).select(
        "*",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in passed.schema.fields if f.name not in s.columns],
    )
    dropped = dropped.withColumn("status", F.lit("skipped")).withColumn("has_detail", F.lit(False))
    return passed.unionByName(dropped)


def _address(m: Market) -> str:
    summary_ok = pv.text_truthy("locality")
    if m.name == "sale":
        addr = f"CASE WHEN {summary_ok} THEN locality WHEN locality_is_object THEN locality_value ELSE locality_text END"
    else:
        addr = f"CASE WHEN locality_is_object THEN locality_value WHEN {summary_ok} THEN locality ELSE locality_text END"
    return f"nullif({addr}, '')"


def district_of(address: str) -> str:
    pattern = pv.quote_text(fx.DISTRICT_IN_ADDRESS)
    trim = pv.quote_text(r"(?U)^\s+|\s+$")
    return f"nullif(regexp_replace(regexp_extract(coalesce({address}, ''), {pattern}, 1), {trim}, ''), '')"


def district_number(district: str) -> str:
    pattern = pv.quote_text(fx.DISTRICT_NUMBER)
    return f"try_cast(nullif(regexp_extract({district}, {pattern}, 1), '') AS INT)"


def _title(m: Market) -> str:
    t = pv.first_truthy_text("name", "detail_title")
    return f"coalesce({t}, {pv.quote_text(m.missing_title)})" if m.missing_title is not None else t


def layout_code_text() -> str:
    """The raw layout code as written in links: the code, or 0 when absent, null or 0."""
    return "CAST(coalesce(layout_code, 0) AS STRING)"


def listing_url(base_url: str, m: Market) -> str:
    prefix = pv.quote_text(f"{base_url.rstrip('/')}/detail/{m.url_segment}/byt/")
    return f"concat({prefix}, {layout_code_text()}, '/', CAST(hash_id AS STRING))"


def _disposition(m: Market, title: str) -> str:
    from_code = f"coalesce(try_element_at({pv.code_map(LAYOUT_CODES)}, CAST(coalesce(layout_code, 0) AS BIGINT)), {layout_code_text()})"
    if m.layout_from_title:
        layout = pv.quote_text(fx.LAYOUT_IN_TITLE)
        return f"coalesce(nullif(regexp_extract({title}, {layout}, 1), ''), {from_code})"
    return from_code


def unit_price(price: str, area: str) -> str:
    """Price per m² to 2 decimals; NULL if either side is missing or zero."""
    return f"try_cast(round(CASE WHEN {area} != 0 AND {price} != 0 THEN try_divide(CAST({price} AS DOUBLE), {area}) END, 2) AS DECIMAL(10,2))"


def listing_fields(m: Market, base_url: str) -> dict[str, str]:
    """SQL expressions of a full listing row over a classified summary.

    The expressions refer to ``_price``, ``_area_num``, ``_address``,
    ``_district`` and ``_title``, which ``with_listing_parts`` adds first.
    """
    note = "price_name"
    if m.name == "rent":
        pn = _attr("Poznámka k ceně")
        note = f"CASE WHEN {pv.truthy(pn)} THEN {pv.vtext(pn)} ELSE price_name END"
    # The first truthy attribute of the chain gives the flag (a false or zero
    # "Balkón" falls through to "Balkon"; none present gives NULL).
    balcony = None
    for name in reversed(m.balcony_chain):
        flag = pv.attr_flag(_attr(name))
        balcony = flag if balcony is None else f"CASE WHEN {pv.truthy(_attr(name))} THEN {flag} ELSE {balcony} END"
    seller_name = f"CASE WHEN {pv.text_truthy('seller_user_name')} THEN seller_user_name ELSE seller_official_name END"

    def txt(name: str) -> str:
        return pv.vtext(_attr(name))

    def flag(name: str) -> str:
        return pv.attr_flag(_attr(name))

    def num_prefix(v: str) -> str:
        return pv.leading_int(pv.vtext(v))

    return {
        "hash_id": "hash_id",
        "listing_url": listing_url(base_url, m),
        "scraped_at": "fetched_at",
        "updated_at": "fetched_at",
        m.target: "_price",
        m.unit_price: unit_price("_price", "_area_num"),
        "price_note": note,
        "currency": "'CZK'",
        "title": "_title",
        "description": "description",
        "disposition": _disposition(m, "_title"),
        "usable_area": f"try_cast({pv.vtext('_area')} AS DECIMAL(8,2))",
        "floor_area": f"try_cast({txt('Podlahová plocha')} AS DECIMAL(8,2))",
        "land_area": f"try_cast({txt('Plocha pozemku')} AS DECIMAL(8,2))",
        "district": "_district",
        "municipality": "CAST(NULL AS STRING)",
        "neighborhood": "CAST(NULL AS STRING)",
        "street": "CAST(NULL AS STRING)",
        "address_full": "_address",
        "latitude": "try_cast(latitude AS DECIMAL(10,7))",
        "longitude": "try_cast(longitude AS DECIMAL(10,7))",
        "prague_district_num": district_number("_district"),
        "location_type": txt("Umístění objektu"),
        "floor": num_prefix("_floor"),
        "floors_total": num_prefix(_attr("Počet podlaží")),
        "building_type": pv.decode(_attr("Stavba"), BUILDING_TYPE_CODES),
        "building_condition": pv.decode(_attr("Stav objektu"), CONDITION_CODES),
        "energy_class": txt("Energetická náročnost budovy"),
        "year_built": num_prefix(_attr("Rok stavby")),
        "year_reconstructed": num_prefix(_attr("Rok rekonstrukce")),
        "lift": flag("Výtah"),
        "cellar": flag("Sklep"),
        "garage": flag("Garáž"),
        "parking": flag("Parkování"),
        "balcony": balcony,
        "terrace": flag("Terasa"),
        "loggia": flag("Lodžie"),
        "ownership_type": pv.decode(_attr("Vlastnictví"), OWNERSHIP_CODES),
        "encumbrance": txt("Věcné břemeno"),
        "furnished": pv.decode(_attr("Vybavení"), FURNISHING_CODES),
        "equipment_details": "_equipment",
        "heating": txt("Topení"),
        "water": txt("Voda"),
        "sewage": txt("Odpad"),
        "gas": flag("Plyn"),
        "electricity": txt("Elektřina"),
        "telco": "_telco",
        "move_in_date": txt("Datum nastěhování"),
        "photo_count": "coalesce(photo_count, 0)",
        "main_photo_url": "main_photo_url",
        "seller_name": seller_name,
        "seller_type": "CASE WHEN seller_is_agency THEN 'agency' ELSE 'private' END",
        "seller_id": "seller_id",
        "is_new_listing": "is_new",
        "tags": "labels",
    }


def with_listing_parts(classified: DataFrame, m: Market) -> DataFrame:
    """Add the parts several listing fields share: price, numeric area, address,
    district and title."""
    price = "CASE WHEN price != 0 THEN price WHEN price_raw != 0 THEN price_raw ELSE price_raw END"
    area_num = f"CASE WHEN {pv.truthy('_area')} THEN {pv.vdouble('_area')} END"
    step = classified.selectExpr("*", f"{price} AS _price", f"{area_num} AS _area_num", f"{_address(m)} AS _address",
                                 f"{_title(m)} AS _title")
    return step.selectExpr("*", f"{district_of('_address')} AS _district")


def listing_columns(classified: DataFrame, m: Market, base_url: str, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Selected listing fields (typed as in the table) next to ``keep`` columns."""
    fields = listing_fields(m, base_url)
    types = {f.name: f.dataType.simpleString() for f in table_schema(m).fields}
    parts = with_listing_parts(classified, m)
    return parts.selectExpr(
        *[pv.quote_name(k) for k in keep],
        *[f"CAST({fields[n]} AS {types.get(n, 'string')}) AS {pv.quote_name(n)}" for n in names],
    )


OBSERVATION_KEYS = ("market", "run_id", "page", "fetched_at", "position", "status", "reason", "has_detail")


def normalize(classified: DataFrame, m: Market, base_url: str) -> DataFrame:
    """Full table rows (the market's exact schema) with the observation keys in front."""
    names = [f.name for f in table_schema(m).fields]
    return listing_columns(classified, m, base_url, names, keep=list(OBSERVATION_KEYS))


def quarantine_rows(observations: DataFrame) -> DataFrame:
    """Failed summaries with the reason they were set aside."""
    return observations.where(F.col("status") == "failed").select(
        "market", "run_id", "page", "fetched_at", "position", "hash_id", "reason"
    )


def run_report(pages: DataFrame, observations: DataFrame) -> DataFrame:
    """Per run: page outcomes and summary outcomes.

    ``pages`` is ``page_outcomes``; ``observations`` holds every summary with its
    status. Runs whose pages all failed still get a row.
    """
    counts = observations.groupBy("market", "run_id").agg(
        F.count(F.lit(1)).alias("summaries"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "saved").alias("saved"),
        F.count_if((F.col("status") == "saved") & ~F.col("has_detail")).alias("no_detail"),
    )
    joined = pages.join(counts, on=["market", "run_id"], how="left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "market", "run_id",
        F.col("pages_landed").cast("bigint").alias("pages_landed"),
        F.col("pages_failed").cast("bigint").alias("pages_failed"),
        "expected_pages",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("summaries", "skipped", "failed", "saved", "no_detail")],
    )


REPORT_COLUMNS = (
    "run_id", "pages_landed", "pages_failed", "expected_pages", "summaries", "skipped", "failed", "saved", "no_detail",
)
