"""Table and payload schemas.

``flats`` and ``rentals`` hold the current state of each listing, one row per
``hash_id``. The landing tables hold raw crawler fetches whose ``body`` is JSON
text; the body schemas below declare what the parsers read from it. Attribute
values and a few summary fields are polymorphic in the portal's JSON, so they
are declared as ``variant`` and resolved by type later.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from .markets import Market

_FLATS_DDL = """
hash_id BIGINT, listing_url STRING, scraped_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
price BIGINT, price_per_m2 DECIMAL(10,2), price_note STRING, currency STRING, title STRING,
description STRING, disposition STRING, usable_area DECIMAL(8,2), floor_area DECIMAL(8,2),
land_area DECIMAL(8,2), district STRING, municipality STRING, neighborhood STRING, street STRING,
address_full STRING, latitude DECIMAL(10,7), longitude DECIMAL(10,7), prague_district_num INT,
floor INT, floors_total INT, building_type STRING, building_condition STRING, energy_class STRING,
year_built INT, year_reconstructed INT, lift BOOLEAN, cellar BOOLEAN, garage BOOLEAN,
parking BOOLEAN, balcony BOOLEAN, terrace BOOLEAN, loggia BOOLEAN, ownership_type STRING,
encumbrance STRING, furnished STRING, equipment_details ARRAY<STRING>, heating STRING,
water STRING, sewage STRING, gas BOOLEAN, telco ARRAY<STRING>, photo_count INT,
main_photo_url STRING, seller_name STRING, seller_type STRING, seller_id BIGINT,
is_new_listing BOOLEAN, tags ARRAY<STRING>
"""

_RENTALS_DDL = """
hash_id BIGINT, listing_url STRING, scraped_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
monthly_rent BIGINT, rent_per_m2 DECIMAL(10,2), price_note STRING, currency STRING, title STRING,
description STRING, disposition STRING, usable_area DECIMAL(8,2), floor_area DECIMAL(8,2),
district STRING, municipality STRING, neighborhood STRING, street STRING, address_full STRING,
latitude DECIMAL(10,7), longitude DECIMAL(10,7), prague_district_num INT, location_type STRING,
floor INT, floors_total INT, building_type STRING, building_condition STRING, energy_class STRING,
lift BOOLEAN, cellar BOOLEAN, garage BOOLEAN, parking BOOLEAN, balcony BOOLEAN, terrace BOOLEAN,
loggia BOOLEAN, furnished STRING, equipment_details ARRAY<STRING>, heating STRING, water STRING,
sewage STRING, gas BOOLEAN, electricity STRING, telco ARRAY<STRING>, move_in_date STRING,
photo_count INT, main_photo_url STRING, seller_name STRING, seller_type STRING, seller_id BIGINT,
is_new_listing BOOLEAN, tags ARRAY<STRING>
"""

_LANDED_LIST_PAGES_DDL = (
    "market STRING, run_id STRING, fetched_at TIMESTAMP_NTZ, page INT, body STRING, landed_at TIMESTAMP_NTZ"
)
_LANDED_DETAILS_DDL = (
    "market STRING, run_id STRING, fetched_at TIMESTAMP_NTZ, hash_id BIGINT, body STRING, landed_at TIMESTAMP_NTZ"
)

# Schemas are parsed on first use (parsing needs a running Spark session).
_LAZY = {
    "FLATS_SCHEMA": _FLATS_DDL,
    "RENTALS_SCHEMA": _RENTALS_DDL,
    "LANDED_LIST_PAGES_SCHEMA": _LANDED_LIST_PAGES_DDL,
    "LANDED_DETAILS_SCHEMA": _LANDED_DETAILS_DDL,
}
_PARSED: dict[str, StructType] = {}


def __getattr__(name: str) -> StructType:
    if name in _LAZY:
        if name not in _PARSED:
            _PARSED[name] = StructType.fromDDL(_LAZY[name])
        return _PARSED[name]
    raise AttributeError(name)


# Name of the field that receives a body that is not a JSON object.
CORRUPT_FIELD = "_corrupt_body"

# One list page: the search size and up to 60 listing summaries. Fields stay
# variants, so that one value of an unexpected type costs only that value.
LIST_PAGE_BODY_DDL = f"result_size VARIANT, _embedded VARIANT, {CORRUPT_FIELD} STRING"

# The summaries' usable_area read as text: numbers keep their written form
# (167.0 stays "167.0"), strings lose their quotes.
LIST_PAGE_AREA_TEXT_DDL = "_embedded STRUCT<estates: ARRAY<STRUCT<usable_area: STRING>>>"

# One listing detail: texts, price, polymorphic attributes, seller and images.
DETAIL_BODY_DDL = (
    "name VARIANT, text VARIANT, locality VARIANT, price_czk VARIANT, items VARIANT, _embedded VARIANT, "
    f"{CORRUPT_FIELD} STRING"
)


def table_schema(m: Market) -> StructType:
    """The exact schema of a market's listing table."""
    return __getattr__("FLATS_SCHEMA" if m.table == "flats" else "RENTALS_SCHEMA")
