"""Reference SQL (DuckDB dialect) for the feature and cohort jobs in ``models.py``.

Over the listing tables registered as views under their own names, each
constant states what the job of the same name returns.
"""

from __future__ import annotations

from .dashboard_sql import AREA_FROM_TITLE, ENERGY_LETTER, ENERGY_RANK, LAYOUT_FROM_TITLE, haversine, neighborhood


def _cohort(table: str, target: str, lo: int, hi: int, area_hi: int) -> str:
    return f"""
    SELECT *, {target} AS target, COALESCE(CAST(usable_area AS DOUBLE), {AREA_FROM_TITLE}) AS area
    FROM {table}
    WHERE {target} > {lo} AND {target} <= {hi}
      AND COALESCE(CAST(usable_area AS DOUBLE), {AREA_FROM_TITLE}) > 10
      AND COALESCE(CAST(usable_area AS DOUBLE), {AREA_FROM_TITLE}) <= {area_hi}
    """


SALE_COHORT = _cohort("flats", "price", 100000, 35000000, 250)
RENT_COHORT = _cohort("rentals", "monthly_rent", 3000, 100000, 300)


def _features(cohort: str, rent: bool) -> str:
    disposition = (
        f"COALESCE(CASE WHEN disposition IS NOT NULL AND disposition NOT IN ('0', 'None') THEN disposition "
        f"ELSE {LAYOUT_FROM_TITLE} END, 'Unknown')"
        if rent
        else f"COALESCE({LAYOUT_FROM_TITLE}, 'Unknown')"
    )
    extra = (
        "COALESCE(furnished, 'Unknown') AS furnished, COALESCE(location_type, 'Unknown') AS location_type"
        if rent
        else "COALESCE(ownership_type, 'Unknown') AS ownership_type"
    )
    return f"""
    WITH cohort AS ({cohort}),
    med AS (SELECT median(CAST(latitude AS DOUBLE)) AS mlat, median(CAST(longitude AS DOUBLE)) AS mlon FROM cohort),
    filled AS (
        SELECT c.*, COALESCE(CAST(c.latitude AS DOUBLE), m.mlat, 50.088) AS lat,
               COALESCE(CAST(c.longitude AS DOUBLE), m.mlon, 14.420) AS lon
        FROM cohort c, med m
    )
    SELECT hash_id, ln(1 + target) AS label, area AS usable_area, CAST(floor AS DOUBLE) AS floor,
           lat AS latitude, lon AS longitude, {haversine("lat", "lon")} AS distance_to_center_km,
           {ENERGY_RANK.format(x=ENERGY_LETTER)} AS energy_num,
           {disposition} AS disposition, COALESCE(district, 'Unknown') AS district,
           {neighborhood("address_full", training=True)} AS neighborhood,
           COALESCE(building_type, 'Unknown') AS building_type,
           COALESCE(building_condition, 'Unknown') AS building_condition, {extra},
           CAST(COALESCE(lift, false) AS INTEGER) AS lift, CAST(COALESCE(garage, false) AS INTEGER) AS garage,
           CAST(COALESCE(balcony, false) OR COALESCE(terrace, false) OR COALESCE(loggia, false) AS INTEGER) AS has_outdoor
    FROM filled
    """


SALE_TRAINING_FEATURES = _features(SALE_COHORT, rent=False)
RENT_TRAINING_FEATURES = _features(RENT_COHORT, rent=True)

PRICE_AREA_POINTS = f"""
SELECT 'sale' AS market, hash_id, area AS usable_area, price AS target FROM ({SALE_COHORT})
UNION ALL
SELECT 'rent', hash_id, area, monthly_rent FROM ({RENT_COHORT})
"""

_SALE_DISTRICTS = f"SELECT hash_id, COALESCE(district, 'Unknown') AS district, price FROM ({SALE_COHORT})"

TOP_DISTRICTS = f"""
WITH d AS ({_SALE_DISTRICTS}),
counts AS (SELECT district, COUNT(*) AS listings FROM d GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, district COLLATE "binary" ASC) AS INTEGER) AS rank,
       district, listings
FROM counts ORDER BY listings DESC, district COLLATE "binary" ASC LIMIT 10
"""

TOP_DISTRICT_LISTINGS = f"""
WITH d AS ({_SALE_DISTRICTS})
SELECT hash_id, district, price FROM d WHERE district IN (SELECT district FROM ({TOP_DISTRICTS}))
"""

PRICE_DISTRIBUTION = f"""
WITH sale AS (SELECT * FROM ({SALE_COHORT})),
rent AS (SELECT * FROM ({RENT_COHORT})),
furnished_kinds AS (SELECT COUNT(DISTINCT COALESCE(furnished, 'Unknown')) AS k FROM rent),
vals AS (
    SELECT 'sale' AS market, 'disposition' AS grouping, COALESCE({LAYOUT_FROM_TITLE}, 'Unknown') AS group_value,
           target AS value FROM sale
    UNION ALL
    SELECT 'sale', 'district', COALESCE(district, 'Unknown'), target FROM sale
    WHERE COALESCE(district, 'Unknown') IN (SELECT district FROM ({TOP_DISTRICTS}))
    UNION ALL
    SELECT 'rent', 'disposition',
           COALESCE(CASE WHEN disposition IS NOT NULL AND disposition NOT IN ('0', 'None') THEN disposition
                         ELSE {LAYOUT_FROM_TITLE} END, 'Unknown'), target FROM rent
    UNION ALL
    SELECT 'rent', 'furnished', COALESCE(furnished, 'Unknown'), target FROM rent
    WHERE (SELECT k FROM furnished_kinds) > 1
),
q AS (
    SELECT market, grouping, group_value, COUNT(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM vals GROUP BY ALL
)
SELECT q.market, q.grouping, q.group_value, q.n, q.q1, q.median, q.q3,
       CAST(MIN(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS lower_whisker,
       CAST(MAX(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS upper_whisker,
       COUNT(*) FILTER (WHERE NOT (v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM q JOIN vals v USING (market, grouping, group_value)
GROUP BY q.market, q.grouping, q.group_value, q.n, q.q1, q.median, q.q3
"""
