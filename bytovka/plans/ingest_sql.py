"""Reference SQL (DuckDB dialect) for the payload jobs in ``ingest.py``.

Each constant states, over the landed tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare.
"""

from __future__ import annotations

from ..markets import BUILDING_TYPE_CODES, FURNISHING_CODES, LAYOUT_CODES, RENT, SALE, YES_WORDS, Market
from .ingest import LISTING_BASE_URL

# One typed row per summary of every distinct list page whose body is a JSON object.
FLATTEN_LIST_PAGES = """
WITH pages AS (
    SELECT DISTINCT market, run_id, fetched_at, page, body, landed_at
    FROM list_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), estates AS (
    SELECT market, run_id, page, fetched_at, json_extract(body, '$._embedded.estates') AS arr
    FROM pages
), items AS (
    SELECT market, run_id, page, fetched_at, i AS position, json_extract(arr, '$[' || i || ']') AS e
    FROM estates, range(CAST(COALESCE(json_array_length(arr), 0) AS BIGINT)) AS r(i)
    WHERE json_type(arr) = 'ARRAY'
)
SELECT
    market, run_id, page, fetched_at, CAST(position AS INTEGER) AS position,
    CAST(json_extract_string(e, '$.hash_id') AS BIGINT) AS hash_id,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.locality') AS locality,
    CAST(json_extract_string(e, '$.category_sub_cb') AS INTEGER) AS layout_code,
    CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(CAST(json_extract_string(e, '$.price') AS DOUBLE) AS BIGINT) END AS price,
    CASE WHEN json_type(e, '$.price') IS NULL THEN 'absent'
         WHEN json_type(e, '$.price') = 'NULL' THEN 'null'
         ELSE 'value' END AS price_state,
    json_extract_string(e, '$.usable_area') AS usable_area_text,
    CAST(json_extract_string(e, '$.gps.lat') AS DOUBLE) AS latitude,
    CAST(json_extract_string(e, '$.gps.lon') AS DOUBLE) AS longitude,
    COALESCE(
        list_filter(json_extract_string(e, '$.labels[*].name'), lambda x: x IS NOT NULL AND x <> ''), []
    ) AS labels,
    COALESCE(CAST(json_extract_string(e, '$.new_today') AS BOOLEAN), false) AS is_new
FROM items
"""

# One typed detail per run and listing, from its latest fetch whose body is a JSON object.
DECODE_DETAIL_PAGES = """
WITH usable AS (
    SELECT DISTINCT market, run_id, fetched_at, hash_id, body
    FROM detail_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY run_id, hash_id ORDER BY fetched_at DESC) = 1
)
SELECT
    market, run_id, hash_id, fetched_at,
    json_extract_string(body, '$.name.value') AS title,
    json_extract_string(body, '$.text.value') AS description,
    CASE json_type(body, '$.locality')
        WHEN 'VARCHAR' THEN json_extract_string(body, '$.locality')
        WHEN 'OBJECT' THEN json_extract_string(body, '$.locality.value')
    END AS locality,
    CAST(json_extract_string(body, '$.price_czk.value_raw') AS BIGINT) AS price_raw,
    json_extract_string(body, '$.price_czk.name') AS price_name,
    CAST(COALESCE(json_array_length(body, '$.items'), 0) AS INTEGER) AS item_count,
    CAST(json_extract_string(body, '$._embedded.seller.user_id') AS BIGINT) AS seller_id,
    CASE WHEN COALESCE(json_extract_string(body, '$._embedded.seller.user_name'), '') <> ''
         THEN json_extract_string(body, '$._embedded.seller.user_name')
         ELSE json_extract_string(body, '$._embedded.seller.official_name') END AS seller_name,
    CASE WHEN json_type(body, '$._embedded.seller.is_agency') = 'BOOLEAN'
              AND CAST(json_extract_string(body, '$._embedded.seller.is_agency') AS BOOLEAN)
         THEN 'agency' ELSE 'private' END AS seller_type,
    CAST(COALESCE(json_array_length(body, '$._embedded.images'), 0) AS INTEGER) AS photo_count,
    json_extract_string(body, '$._embedded.images[0]._links.view.href') AS main_photo_url
FROM latest
"""


def _truthy(v: str) -> str:
    """Python truthiness of a JSON value: NULL, null, 0, false, '' and [] are false."""
    return (
        f"(CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN false "
        f"WHEN json_type({v}) = 'BOOLEAN' THEN CAST(json_extract_string({v}, '$') AS BOOLEAN) "
        f"WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string({v}, '$') <> '' "
        f"WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string({v}, '$') AS DOUBLE) <> 0 "
        f"WHEN json_type({v}) = 'ARRAY' THEN json_array_length({v}) > 0 "
        f"ELSE true END)"
    )


def _attribute(name: str, body: str = "d.body") -> str:
    """Value of the first detail attribute with this name; a list gives its first element's value."""
    item = (
        f"list_filter(CAST(json_extract({body}, '$.items') AS JSON[]), "
        f"lambda x: json_extract_string(x, '$.name') = '{name}')[1]"
    )
    raw = f"json_extract({item}, '$.value')"
    return f"(CASE WHEN json_type({raw}) = 'ARRAY' THEN json_extract({raw}, '$[0].value') ELSE {raw} END)"


def _summary_ctes(m: Market, max_pages: int = 0) -> str:
    """CTEs ``parsed`` (distinct pages of the market, ``usable`` flag), ``gated``
    (every summary of a usable page with ``skipped``) and ``judged`` (summaries
    past the price gate with the run's latest usable detail and ``failed``).

    The chosen area is the first truthy value of the market's chain (summary
    usable_area or a detail attribute), else the last; text that does not read
    as a decimal number with a point fails the summary. ``max_pages`` above 0
    reads only list pages 1 to ``max_pages``.
    """
    market = m.name
    page_limit = f" AND page BETWEEN 1 AND {max_pages}" if max_pages else ""
    chain = [("json_extract(s.e, '$.usable_area')" if n == "summary" else _attribute(n)) for n in m.area_chain]
    whens = " ".join(f"WHEN {_truthy(v)} THEN {v}" for v in chain[:-1])
    chosen = f"(CASE {whens} ELSE {chain[-1]} END)" if len(chain) > 1 else chain[0]
    decimal = r"^[\s]*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?[\s]*$"
    return f"""
pages AS (
    SELECT DISTINCT run_id, fetched_at, page, body, landed_at
    FROM list_pages WHERE market = '{market}'{page_limit}
), parsed AS (
    SELECT *, COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', false) AS usable FROM pages
), estates AS (
    SELECT run_id, page, fetched_at, json_extract(body, '$._embedded.estates') AS arr FROM parsed WHERE usable
), summaries AS (
    SELECT run_id, page, fetched_at, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS e
    FROM estates, range(CAST(COALESCE(json_array_length(arr), 0) AS BIGINT)) AS r(i)
    WHERE json_type(arr) = 'ARRAY'
), gated AS (
    SELECT run_id, page, fetched_at, position, e,
           CAST(json_extract_string(e, '$.hash_id') AS BIGINT) AS hash_id,
           json_type(e, '$.price') AS price_type,
           json_type(e, '$.price') IS NULL
             OR (json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract_string(e, '$.price') AS DOUBLE) <= 1) AS skipped
    FROM summaries
), details AS (
    SELECT run_id, hash_id, fetched_at, body FROM (
        SELECT DISTINCT run_id, hash_id, fetched_at, body FROM detail_pages
        WHERE market = '{market}' AND json_valid(body) AND json_type(body) = 'OBJECT'
    ) QUALIFY row_number() OVER (PARTITION BY run_id, hash_id ORDER BY fetched_at DESC) = 1
), reasoned AS (
    SELECT '{market}' AS market, s.run_id, s.page, s.fetched_at, s.position, s.hash_id, s.e, d.body,
           d.fetched_at AS detail_fetched_at, d.body IS NOT NULL AS has_detail, {chosen} AS area_v,
           CASE WHEN s.hash_id IS NULL THEN 'null_id'
                WHEN s.price_type = 'NULL' THEN 'null_price'
                WHEN json_type({chosen}) = 'VARCHAR'
                     AND NOT regexp_full_match(json_extract_string({chosen}, '$'), '{decimal}') THEN 'bad_area'
           END AS reason
    FROM gated s LEFT JOIN details d ON s.run_id = d.run_id AND s.hash_id = d.hash_id
    WHERE NOT s.skipped
), judged AS (
    SELECT *, reason IS NOT NULL AS failed FROM reasoned
)"""


def ingest_runs(m: Market, max_pages: int = 0) -> str:
    """Per-run page and summary counts of one market's ingest."""
    return f"""
WITH {_summary_ctes(m, max_pages)}, outcomes AS (
    SELECT run_id,
           count(*) FILTER (WHERE usable) AS pages_landed,
           count(*) FILTER (WHERE NOT usable) AS pages_failed,
           CAST(ceil(arg_min(CAST(json_extract_string(body, '$.result_size') AS BIGINT) / 60.0, (fetched_at, page))
                FILTER (WHERE usable)) AS BIGINT) AS expected_pages
    FROM parsed GROUP BY run_id
), counts AS (
    SELECT run_id, count(*) AS summaries, count(*) FILTER (WHERE skipped) AS skipped
    FROM gated GROUP BY run_id
), verdicts AS (
    SELECT run_id, count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE NOT failed) AS saved,
           count(*) FILTER (WHERE NOT failed AND NOT has_detail) AS no_detail
    FROM judged GROUP BY run_id
)
SELECT o.run_id, o.pages_landed, o.pages_failed, o.expected_pages,
       COALESCE(c.summaries, 0) AS summaries, COALESCE(c.skipped, 0) AS skipped,
       COALESCE(v.failed, 0) AS failed, COALESCE(v.saved, 0) AS saved, COALESCE(v.no_detail, 0) AS no_detail
FROM outcomes o LEFT JOIN counts c ON o.run_id = c.run_id LEFT JOIN verdicts v ON o.run_id = v.run_id
"""


def saved_summaries(m: Market) -> str:
    """Saved summaries of one market with their run's latest usable detail."""
    return f"""
SELECT market, run_id, page, fetched_at, position, hash_id, detail_fetched_at, has_detail
FROM (WITH {_summary_ctes(m)} SELECT * FROM judged WHERE NOT failed)
"""


def listing_links(m: Market, base_url: str) -> str:
    """Public detail link of each saved listing of one market per run, from its latest summary."""
    segment = {"sale": "prodej", "rent": "pronajem"}[m.name]
    code = "COALESCE(NULLIF(CAST(json_extract_string(e, '$.category_sub_cb') AS BIGINT), 0), 0)"
    return f"""
SELECT market, run_id, hash_id,
       '{base_url}/detail/{segment}/byt/' || {code} || '/' || hash_id AS listing_url
FROM (WITH {_summary_ctes(m)} SELECT * FROM judged WHERE NOT failed)
QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, position DESC) = 1
"""


INGEST_SALE_RUNS = ingest_runs(SALE)
INGEST_RENTAL_RUNS = ingest_runs(RENT)
INGEST_SALE_FIRST_PAGES = ingest_runs(SALE, max_pages=5)
def _number(v: str) -> str:
    """A JSON value read as a number: numbers, booleans as 1 / 0, and text that reads as one."""
    return (
        f"(CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
        f"WHEN json_type({v}) = 'BOOLEAN' THEN CASE WHEN CAST(json_extract_string({v}, '$') AS BOOLEAN) "
        f"THEN 1.0 ELSE 0.0 END "
        f"ELSE TRY_CAST(trim(json_extract_string({v}, '$')) AS DOUBLE) END)"
    )


def listing_unit_prices(m: Market) -> str:
    """Target, chosen area and unit price of each saved listing of one market per run."""
    area = _number("area_v")
    return f"""
SELECT market, run_id, hash_id, target, area,
       CAST(CASE WHEN area IS NULL OR area = 0 THEN NULL ELSE round(target / area, 2) END AS DECIMAL(10, 2))
         AS unit_price
FROM (
    SELECT market, run_id, hash_id, fetched_at, position,
           CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(CAST(json_extract_string(e, '$.price') AS DOUBLE) AS BIGINT) END AS target,
           {area} AS area
    FROM (WITH {_summary_ctes(m)} SELECT * FROM judged WHERE NOT failed)
)
QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, position DESC) = 1
"""


def listing_locations(m: Market) -> str:
    """Address, district, district number and coordinates of each saved listing of one market per run."""
    summary = "NULLIF(json_extract_string(e, '$.locality'), '')"
    kind = "json_type(body, '$.locality')"
    as_object = f"CASE WHEN {kind} = 'OBJECT' THEN json_extract_string(body, '$.locality.value') END"
    as_text = f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(body, '$.locality') END"
    if m.name == "sale":
        address = f"COALESCE({summary}, {as_object}, {as_text})"
    else:
        address = f"CASE WHEN {kind} = 'OBJECT' THEN {as_object} ELSE COALESCE({summary}, {as_text}) END"
    space = r"[\s\p{Z}]"
    district = (
        f"NULLIF(regexp_replace(regexp_extract(COALESCE(address_full, ''), 'Praha{space}*(\\d+|-východ|-západ)?', 0), "
        f"'^{space}+|{space}+$', '', 'g'), '')"
    )
    number = f"TRY_CAST(NULLIF(regexp_extract(district, 'Praha{space}*(\\d+)', 1), '') AS INTEGER)"
    return f"""
SELECT market, run_id, hash_id, address_full, district, {number} AS prague_district_num, latitude, longitude
FROM (
    SELECT *, {district} AS district
    FROM (
        SELECT market, run_id, hash_id, NULLIF({address}, '') AS address_full,
               CAST(json_extract_string(e, '$.gps.lat') AS DOUBLE) AS latitude,
               CAST(json_extract_string(e, '$.gps.lon') AS DOUBLE) AS longitude
        FROM (WITH {_summary_ctes(m)} SELECT * FROM judged WHERE NOT failed)
        QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, position DESC) = 1
    )
)
"""


def quarantined(m: Market) -> str:
    """Failed summaries of one market with the first reason that applies."""
    return f"""
SELECT market, run_id, page, fetched_at, position, hash_id, reason
FROM (WITH {_summary_ctes(m)} SELECT * FROM judged WHERE failed)
"""


def _text(v: str) -> str:
    """Text of a JSON scalar as Python's ``str`` prints it (booleans as True / False)."""
    return (
        f"(CASE WHEN json_type({v}) = 'BOOLEAN' THEN "
        f"CASE WHEN CAST(json_extract_string({v}, '$') AS BOOLEAN) THEN 'True' ELSE 'False' END "
        f"ELSE json_extract_string({v}, '$') END)"
    )


def _leading_int(v: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({_text(v)}, '^[\\s\\p{{Z}}]*([-+]?[0-9]+)', 1), '') AS INTEGER)"


def _flag(v: str) -> str:
    yes = ", ".join(f"'{w}'" for w in YES_WORDS)
    return (
        f"(CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
        f"WHEN json_type({v}) = 'BOOLEAN' THEN CAST(json_extract_string({v}, '$') AS BOOLEAN) "
        f"ELSE lower({_text(v)}) IN ({yes}) END)"
    )


def sale_attribute_fields() -> str:
    """Floor, building type and amenity flags of saved sale listings per run."""
    def attr(name: str) -> str:
        return _attribute(name, "body")

    podlazi, summary_floor = attr("Podlaží"), "json_extract(e, '$.floor')"
    floor = f"(CASE WHEN {_truthy(podlazi)} THEN {podlazi} ELSE {summary_floor} END)"
    stavba = attr("Stavba")
    codes = " ".join(f"WHEN {k} THEN '{v}'" for k, v in BUILDING_TYPE_CODES.items())
    building = (
        f"(CASE WHEN {stavba} IS NULL OR json_type({stavba}) = 'NULL' THEN NULL "
        f"WHEN json_type({stavba}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
        f"COALESCE(CASE CAST(json_extract_string({stavba}, '$') AS DOUBLE) {codes} END, {_text(stavba)}) "
        f"ELSE {_text(stavba)} END)"
    )
    return f"""
SELECT run_id, hash_id,
       {_leading_int(floor)} AS floor,
       {_leading_int(attr("Počet podlaží"))} AS floors_total,
       {building} AS building_type,
       {_flag(attr("Výtah"))} AS lift,
       {_flag(attr("Sklep"))} AS cellar,
       {_flag(attr("Garáž"))} AS garage
FROM (WITH {_summary_ctes(SALE)} SELECT * FROM judged WHERE NOT failed)
QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, position DESC) = 1
"""


def rental_attribute_fields() -> str:
    """Title, layout, area, furnishing, balcony and price note of saved rentals per run."""
    def attr(name: str) -> str:
        return _attribute(name, "body")

    title = "COALESCE(NULLIF(json_extract_string(e, '$.name'), ''), json_extract_string(body, '$.name.value'), '')"
    layouts = " ".join(f"WHEN {k} THEN '{v}'" for k, v in LAYOUT_CODES.items())
    code = "json_extract(e, '$.category_sub_cb')"
    from_code = (
        f"(CASE WHEN {code} IS NULL OR json_type({code}) = 'NULL' THEN '0' "
        f"ELSE COALESCE(CASE TRY_CAST(json_extract_string({code}, '$') AS DOUBLE) {layouts} END, "
        f"json_extract_string({code}, '$')) END)"
    )
    disposition = f"COALESCE(NULLIF(regexp_extract(title, '(\\d\\+(?:kk|1)|Atypický)', 1), ''), {from_code})"
    vyb = attr("Vybavení")
    furnishings = " ".join(f"WHEN {k} THEN '{v}'" for k, v in FURNISHING_CODES.items())
    furnished = (
        f"(CASE WHEN {vyb} IS NULL OR json_type({vyb}) = 'NULL' THEN NULL "
        f"WHEN json_type({vyb}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN "
        f"COALESCE(CASE {_number(vyb)} {furnishings} END, json_extract_string({vyb}, '$')) "
        f"ELSE json_extract_string({vyb}, '$') END)"
    )
    balkon_accent, balkon = attr("Balkón"), attr("Balkon")
    balcony = f"(CASE WHEN {_truthy(balkon_accent)} THEN {_flag(balkon_accent)} ELSE {_flag(balkon)} END)"
    note = attr("Poznámka k ceně")
    price_note = f"(CASE WHEN {_truthy(note)} THEN {_text(note)} ELSE json_extract_string(body, '$.price_czk.name') END)"
    return f"""
SELECT run_id, hash_id, title, {disposition} AS disposition, {_number("area_v")} AS usable_area,
       {furnished} AS furnished, {balcony} AS balcony, {price_note} AS price_note
FROM (
    SELECT *, {title} AS title
    FROM (WITH {_summary_ctes(RENT)} SELECT * FROM judged WHERE NOT failed)
    QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, position DESC) = 1
)
"""


def merged_state(m: Market) -> str:
    """Key fields of each listing after folding all saved summaries of the market's runs into its table."""
    table = {"sale": "flats", "rent": "rentals"}[m.name]
    return f"""
SELECT * FROM (
WITH {_summary_ctes(m)}, obs AS (
    SELECT hash_id,
           min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen,
           arg_max(CAST(CAST(json_extract_string(e, '$.price') AS DOUBLE) AS BIGINT), (fetched_at, position, page))
             AS last_target,
           count(DISTINCT run_id) AS runs
    FROM judged WHERE NOT failed GROUP BY hash_id
), base AS (
    SELECT hash_id, scraped_at, updated_at, {m.target} AS target FROM {table}
)
SELECT '{m.name}' AS market, COALESCE(b.hash_id, o.hash_id) AS hash_id,
       CASE WHEN o.hash_id IS NULL THEN b.scraped_at WHEN b.hash_id IS NULL THEN o.first_seen
            ELSE least(b.scraped_at, o.first_seen) END AS scraped_at,
       CASE WHEN o.hash_id IS NULL THEN b.updated_at WHEN b.hash_id IS NULL THEN o.last_seen
            ELSE greatest(b.updated_at, o.last_seen) END AS updated_at,
       CASE WHEN o.hash_id IS NULL THEN b.target
            WHEN b.hash_id IS NOT NULL AND b.updated_at >= o.last_seen THEN b.target
            ELSE o.last_target END AS target,
       COALESCE(o.runs, 0) AS runs_seen
FROM base b FULL OUTER JOIN obs o ON b.hash_id = o.hash_id
)
"""


ATTACH_DETAILS = saved_summaries(SALE) + "UNION ALL" + saved_summaries(RENT)
LISTING_LINKS = listing_links(SALE, LISTING_BASE_URL) + "UNION ALL" + listing_links(RENT, LISTING_BASE_URL)
LISTING_UNIT_PRICES = listing_unit_prices(SALE) + "UNION ALL" + listing_unit_prices(RENT)
LISTING_LOCATIONS = listing_locations(SALE) + "UNION ALL" + listing_locations(RENT)
QUARANTINE_LISTINGS = quarantined(SALE) + "UNION ALL" + quarantined(RENT)
SALE_ATTRIBUTE_FIELDS = sale_attribute_fields()
RENTAL_ATTRIBUTE_FIELDS = rental_attribute_fields()
MERGED_LISTING_STATE = merged_state(SALE) + "UNION ALL" + merged_state(RENT)
