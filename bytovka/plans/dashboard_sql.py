"""Reference SQL (DuckDB dialect) for the dashboard jobs in ``dashboard.py``.

Each constant states, over the listing tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. DuckDB's ``\\s`` is ASCII-only, so white space is written
``[\\s\\p{Z}]`` to include the no-break spaces the listing texts carry.
"""

from __future__ import annotations

# Area written in a title, layout in a title, energy letter, trimmed text.
AREA_FROM_TITLE = r"TRY_CAST(NULLIF(regexp_extract(title, '(\d+)[\s\p{Z}]*m', 1), '') AS DOUBLE)"
LAYOUT_FROM_TITLE = r"NULLIF(regexp_extract(title, '(\d\+(?:kk|1)|Atypický)', 1), '')"
ENERGY_LETTER = "COALESCE(NULLIF(regexp_extract(energy_class, '([A-G])', 1), ''), 'Unknown')"


def utrim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def neighborhood(address: str, training: bool) -> str:
    tail = utrim(f"string_split({address}, '-')[-1]")
    value = f"CASE WHEN {address} IS NULL OR strpos({address}, '-') = 0 THEN 'Unknown' ELSE {tail} END"
    if training:
        value = f"CASE WHEN ({value}) IN ('', 'None', 'none', 'null', 'nan') THEN 'Unknown' ELSE {value} END"
    return value


def haversine(lat: str, lon: str) -> str:
    a = (
        f"pow(sin(radians(50.087 - {lat}) / 2), 2) + "
        f"cos(radians({lat})) * cos(radians(50.087)) * pow(sin(radians(14.421 - {lon}) / 2), 2)"
    )
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - ({a}))))"


ENERGY_RANK = (
    "CAST(CASE {x} WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 "
    "WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 ELSE 4 END AS DOUBLE)"
)

# Both markets' dashboard rows with the (stored or title) area, before the area filter.
_MARKET_ROWS = """
    SELECT 'sale' AS market, hash_id, price AS target, title, usable_area, district, building_condition,
           CAST(NULL AS VARCHAR) AS furnished, energy_class, lift, garage, balcony, terrace, loggia,
           latitude, longitude, updated_at, disposition, building_type, floor, address_full,
           ownership_type, CAST(NULL AS VARCHAR) AS location_type, CAST(NULL AS VARCHAR) AS stored_furnished
    FROM flats
    WHERE price IS NOT NULL AND title IS NOT NULL AND latitude IS NOT NULL AND price <= 45000000
    UNION ALL
    SELECT 'rent', hash_id, monthly_rent, title, usable_area, district, building_condition,
           COALESCE(furnished, 'Unknown'), energy_class, lift, garage, balcony, terrace, loggia,
           latitude, longitude, updated_at, disposition, building_type, floor, address_full,
           CAST(NULL AS VARCHAR), location_type, furnished
    FROM rentals
    WHERE monthly_rent IS NOT NULL AND title IS NOT NULL AND latitude IS NOT NULL AND monthly_rent <= 100000
"""

COHORT_CTE = f"""
cohort_rows AS ({_MARKET_ROWS}),
cohort AS (
    SELECT *, COALESCE(CAST(usable_area AS DOUBLE), {AREA_FROM_TITLE}) AS area
    FROM cohort_rows
    WHERE COALESCE(CAST(usable_area AS DOUBLE), {AREA_FROM_TITLE}) > 10
)
"""

SERVING_COHORT = f"""
WITH {COHORT_CTE}
SELECT market, hash_id, target, area AS usable_area, target / area AS per_sqm, district,
       building_condition, furnished, {ENERGY_LETTER} AS energy_letter,
       CAST(COALESCE(lift, false) AS INTEGER) AS lift, CAST(COALESCE(garage, false) AS INTEGER) AS garage,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, updated_at
FROM cohort
"""

SERVING_FEATURES = f"""
WITH {COHORT_CTE}
SELECT market, hash_id, target, area AS usable_area, COALESCE(CAST(floor AS DOUBLE), 2.0) AS floor,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       {haversine("CAST(latitude AS DOUBLE)", "CAST(longitude AS DOUBLE)")} AS distance_to_center_km,
       {ENERGY_RANK.format(x=ENERGY_LETTER)} AS energy_num,
       COALESCE(CASE WHEN market = 'rent' AND disposition IS NOT NULL AND disposition NOT IN ('0', 'None')
                     THEN disposition ELSE {LAYOUT_FROM_TITLE} END, 'Unknown') AS disposition,
       COALESCE(district, 'Unknown') AS district,
       {neighborhood("address_full", training=False)} AS neighborhood,
       COALESCE(building_type, 'Unknown') AS building_type,
       COALESCE(building_condition, 'Unknown') AS building_condition,
       CASE WHEN market = 'sale' THEN COALESCE(ownership_type, 'Unknown') END AS ownership_type,
       CASE WHEN market = 'rent' THEN COALESCE(stored_furnished, 'Unknown') END AS furnished,
       CASE WHEN market = 'rent' THEN COALESCE(location_type, 'Unknown') END AS location_type,
       CAST(COALESCE(lift, false) AS INTEGER) AS lift, CAST(COALESCE(garage, false) AS INTEGER) AS garage,
       CAST(COALESCE(balcony, false) OR COALESCE(terrace, false) OR COALESCE(loggia, false) AS INTEGER) AS has_outdoor
FROM cohort
"""

DISTRICT_SUMMARY = """
WITH per AS (
    SELECT 'sale' AS market, district, COUNT(*) AS listings, CAST(ROUND(AVG(price), 0) AS BIGINT) AS mean_target
    FROM flats GROUP BY district
    UNION ALL
    SELECT 'rent', district, COUNT(*), CAST(ROUND(AVG(monthly_rent), 0) AS BIGINT) FROM rentals GROUP BY district
)
SELECT market, district, listings, mean_target,
       CAST(row_number() OVER (PARTITION BY market ORDER BY mean_target DESC NULLS FIRST,
                                                            district ASC NULLS FIRST) AS INTEGER) AS position
FROM per
"""

DATA_COMPLETENESS = """
SELECT 'sale' AS market, COUNT(*) AS total, COUNT(price) AS with_target, COUNT(usable_area) AS with_area,
       COUNT(floor) AS with_floor, COUNT(building_type) AS with_building_type,
       COUNT(energy_class) AS with_energy_class, COUNT(latitude) AS with_latitude
FROM flats
UNION ALL
SELECT 'rent', COUNT(*), COUNT(monthly_rent), COUNT(usable_area), COUNT(floor), COUNT(building_type),
       COUNT(energy_class), COUNT(latitude)
FROM rentals
"""

FACET_BOUNDS = f"""
WITH {COHORT_CTE}
SELECT market, CAST(MIN(target) AS BIGINT) AS min_target, CAST(MAX(target) AS BIGINT) AS max_target,
       CAST(trunc(MIN(area)) AS BIGINT) AS min_area, CAST(trunc(MAX(area)) AS BIGINT) AS max_area
FROM cohort GROUP BY market
"""

FACET_VALUES = f"""
WITH {COHORT_CTE},
facets AS (
    SELECT market, 'district' AS facet, district AS value FROM cohort
    UNION ALL SELECT market, 'neighborhood', {neighborhood("address_full", training=False)} FROM cohort
    UNION ALL SELECT market, 'condition', COALESCE(building_condition, 'None') FROM cohort
    UNION ALL SELECT market, 'energy', {ENERGY_LETTER} FROM cohort
    UNION ALL SELECT market, 'furnished', furnished FROM cohort WHERE market = 'rent'
)
SELECT DISTINCT market, facet, value FROM facets
WHERE value IS NOT NULL
  AND NOT (facet IN ('district', 'neighborhood') AND value = 'Unknown')
  AND NOT (facet = 'furnished' AND value IN ('Unknown', ''))
"""

FACETED_SEARCH = f"""
WITH {COHORT_CTE},
bounds AS (
    SELECT market, MIN(target) AS lo_t, MAX(target) AS hi_t,
           trunc(MIN(area)) AS lo_a, trunc(MAX(area)) AS hi_a,
           bool_or(COALESCE(furnished NOT IN ('Unknown', ''), false)) AS has_furnished
    FROM cohort GROUP BY market
)
SELECT c.market, c.hash_id, c.target, c.area AS usable_area
FROM cohort c JOIN bounds b ON c.market = b.market
WHERE c.target BETWEEN b.lo_t AND b.hi_t
  AND c.area BETWEEN b.lo_a AND b.hi_a
  AND c.district IS NOT NULL AND c.district <> 'Unknown'
  AND (c.market <> 'rent' OR NOT b.has_furnished OR c.furnished NOT IN ('Unknown', ''))
  AND COALESCE(c.lift, false)
"""

CATEGORY_BREAKDOWN = f"""
WITH {COHORT_CTE},
cats AS (
    SELECT market, CASE WHEN market = 'sale' THEN building_condition ELSE furnished END AS category FROM cohort
),
counts AS (SELECT market, category, COUNT(*) AS listings FROM cats WHERE category IS NOT NULL GROUP BY ALL)
SELECT market, category, listings, listings / SUM(listings) OVER (PARTITION BY market) AS share FROM counts
"""

MAP_POINTS = f"""
WITH {COHORT_CTE},
pts AS (
    SELECT market, hash_id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
           target / area AS per_sqm
    FROM cohort
),
stats AS (SELECT market, MIN(per_sqm) AS lo, quantile_cont(per_sqm, 0.9) AS p90 FROM pts GROUP BY market),
scaled AS (
    SELECT p.*, LEAST(GREATEST((p.per_sqm - s.lo) / (s.p90 - s.lo + 0.00001), 0.0), 1.0) AS v
    FROM pts p JOIN stats s USING (market)
)
SELECT market, hash_id, latitude, longitude, per_sqm, v,
       CASE WHEN v < 0.5 THEN [CAST(floor(v * 2 * 255) AS INTEGER), 255, 0, 160]
            ELSE [255, CAST(floor((1 - v) * 2 * 255) AS INTEGER), 0, 160] END AS color
FROM scaled
"""

HEATMAP_POINTS = """
SELECT hash_id, latitude, longitude, price_per_m2 FROM flats
WHERE latitude IS NOT NULL AND price_per_m2 BETWEEN 50000 AND 300000
"""

CHEAPEST_LISTINGS = """
SELECT CAST(row_number() OVER (ORDER BY price ASC NULLS LAST, hash_id) AS INTEGER) AS rank,
       hash_id, title, price, usable_area, district, listing_url
FROM flats
WHERE disposition = '2+kk' AND lift AND balcony
ORDER BY price ASC NULLS LAST, hash_id
LIMIT 20
"""

LATEST_LISTINGS = f"""
WITH {COHORT_CTE},
ranked AS (
    SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY updated_at DESC, hash_id) AS INTEGER) AS rank,
           hash_id, updated_at, target
    FROM cohort
)
SELECT * FROM ranked WHERE rank <= 50
"""

PREVIEW_COPY = """
WITH f AS (SELECT COUNT(*) AS n FROM flats), r AS (SELECT COUNT(*) AS n FROM rentals)
SELECT * FROM (
    SELECT 'flats' AS table_name, f.n AS row_count, 52 AS column_count, hash_id, title, price AS target, district
    FROM flats, f ORDER BY hash_id LIMIT 3)
UNION ALL
SELECT * FROM (
    SELECT 'rentals', r.n, 50, hash_id, title, monthly_rent, district FROM rentals, r ORDER BY hash_id LIMIT 3)
"""

LOCATION_CENTROIDS = f"""
WITH {COHORT_CTE},
pts AS (
    SELECT market, 'neighborhood' AS level, {neighborhood("address_full", training=False)} AS name,
           CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM cohort
    UNION ALL
    SELECT market, 'district', district, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE) FROM cohort
)
SELECT market, level, name, AVG(latitude) AS latitude, AVG(longitude) AS longitude, COUNT(*) AS listings
FROM pts WHERE name IS NOT NULL GROUP BY market, level, name
"""

LOCATE_REQUESTS = f"""
WITH centroids AS ({LOCATION_CENTROIDS}),
keyed AS (
    SELECT request_id, market,
           CASE WHEN neighborhood IS NOT NULL AND neighborhood <> 'Unknown' THEN 'neighborhood'
                WHEN district IS NOT NULL AND district <> 'Unknown' THEN 'district' END AS level,
           CASE WHEN neighborhood IS NOT NULL AND neighborhood <> 'Unknown' THEN neighborhood
                WHEN district IS NOT NULL AND district <> 'Unknown' THEN district END AS name
    FROM valuation_requests
)
SELECT k.request_id, k.market, COALESCE(c.latitude, 50.088) AS latitude, COALESCE(c.longitude, 14.420) AS longitude,
       CASE WHEN c.latitude IS NOT NULL THEN k.level ELSE 'default' END AS located_by
FROM keyed k LEFT JOIN centroids c ON k.market = c.market AND k.level = c.level AND k.name = c.name
"""

VALUATION_CONFIDENCE = """
WITH r AS (
    SELECT request_id, market,
           COALESCE(usable_area, CASE WHEN market = 'sale' THEN 40.0 ELSE 50.0 END) AS area,
           (district IS NULL OR district = 'Unknown') AS u_district,
           (disposition IS NULL OR disposition = 'Unknown') AS u_layout,
           (building_condition IS NULL OR building_condition = 'Unknown') AS u_condition,
           (furnished IS NULL OR furnished = 'Unknown') AS u_furnished
    FROM valuation_requests
),
c AS (
    SELECT request_id,
           LEAST(GREATEST(95 - abs(area - 60) / 10
                          - CASE WHEN u_district THEN 15 ELSE 0 END
                          - CASE WHEN u_layout THEN 5 ELSE 0 END
                          - CASE WHEN u_condition THEN 5 ELSE 0 END
                          - CASE WHEN market = 'rent' AND u_furnished THEN 5 ELSE 0 END, 40.0), 99.0) AS confidence
    FROM r
)
SELECT request_id, CAST(confidence AS DOUBLE) AS confidence,
       CASE WHEN confidence >= 80 THEN 'high' WHEN confidence >= 60 THEN 'medium' ELSE 'low' END AS band
FROM c
"""
