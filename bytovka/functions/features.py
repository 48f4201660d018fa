"""Column builders for listing features.

Every function here returns a ``Column`` made of built-in Spark expressions, so
the work stays inside whole-stage code generation. Each one is written as one
SQL expression over column names (or other SQL expressions) and handed to
Spark in a single call. Patterns use ``(?U)`` so that ``\\s`` and ``\\d`` follow
Unicode, as the listing texts carry no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..markets import CITY_CENTRE, EARTH_RADIUS_KM, ENERGY_RANK_UNKNOWN, ENERGY_RANKS

# Area written in a title, e.g. "Prodej bytu 2+kk 54 m²" -> 54.
AREA_IN_TITLE = r"(?U)(\d+)\s*m"
# Room layout written in a title: "2+kk", "3+1" or "Atypický".
LAYOUT_IN_TITLE = r"(?U)(\d\+(?:kk|1)|Atypický)"
# Energy label letter anywhere in the text.
ENERGY_LETTER = r"([A-G])"
# Prague district at the start of an address part: "Praha 3", "Praha-západ", "Praha".
DISTRICT_IN_ADDRESS = r"(?U)(Praha\s*(?:\d+|-východ|-západ)?)"
# District number after "Praha".
DISTRICT_NUMBER = r"(?U)Praha\s*(\d+)"
# Signed integer at the start of a text, after white space.
LEADING_INT = r"(?U)^\s*(-?\d+)"
# Unicode white space at either end of a text.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def sql_text(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_match_sql(x: str, pattern: str) -> str:
    """Group 1 of the first match, or NULL when nothing matches."""
    return f"nullif(regexp_extract({x}, {sql_text(pattern)}, 1), '')"


def utrim_sql(x: str) -> str:
    """Trim Unicode white space (including no-break spaces) from both ends."""
    return f"regexp_replace({x}, {sql_text(EDGE_SPACE)}, '')"


def backfill_area_sql(area: str, title: str) -> str:
    return f"coalesce(CAST({area} AS DOUBLE), try_cast({first_match_sql(title, AREA_IN_TITLE)} AS DOUBLE))"


def backfill_area(area: str, title: str) -> Column:
    """The stored area, or when NULL the number before 'm' in the title."""
    return F.expr(backfill_area_sql(area, title))


def title_layout_sql(title: str) -> str:
    return first_match_sql(title, LAYOUT_IN_TITLE)


def feature_disposition(stored: str, title: str, use_stored: bool) -> Column:
    """Layout feature: the title's layout (rent: the stored value first), else 'Unknown'."""
    layout = title_layout_sql(title)
    if use_stored:
        layout = f"CASE WHEN {stored} IS NOT NULL AND {stored} NOT IN ('0', 'None') THEN {stored} ELSE {layout} END"
    return F.expr(f"coalesce({layout}, 'Unknown')")


def energy_letter_sql(x: str) -> str:
    return f"coalesce({first_match_sql(x, ENERGY_LETTER)}, 'Unknown')"


def energy_letter(x: str) -> Column:
    """First capital letter A-G in the energy text, else 'Unknown'."""
    return F.expr(energy_letter_sql(x))


def energy_rank_sql(letter: str) -> str:
    ranks = "map(" + ", ".join(f"'{k}', {v}" for k, v in ENERGY_RANKS.items()) + ")"
    return f"CAST(coalesce(try_element_at({ranks}, {letter}), {ENERGY_RANK_UNKNOWN}) AS DOUBLE)"


def energy_rank(letter: str) -> Column:
    """A=1 ... G=7; anything else 4."""
    return F.expr(energy_rank_sql(letter))


def neighborhood(address: str, training: bool = False) -> Column:
    """Trimmed text after the last '-' of the address; 'Unknown' without a '-'.

    At training time an empty result (or one spelling a missing value) is also
    'Unknown'; at serving time an empty result stays empty.
    """
    tail = utrim_sql(f"substring_index({address}, '-', -1)")
    value = f"CASE WHEN {address} IS NULL OR NOT contains({address}, '-') THEN 'Unknown' ELSE {tail} END"
    if training:
        value = f"CASE WHEN ({value}) IN ('', 'None', 'none', 'null', 'nan') THEN 'Unknown' ELSE {value} END"
    return F.expr(value)


def haversine_sql(lat: str, lon: str, lat0: float = CITY_CENTRE[0], lon0: float = CITY_CENTRE[1]) -> str:
    a = (
        f"pow(sin(radians({lat0} - {lat}) / 2), 2) + "
        f"cos(radians({lat})) * cos(radians({lat0})) * pow(sin(radians({lon0} - {lon}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_KM!r} * atan2(sqrt({a}), sqrt(1 - ({a}))))"


def haversine_km(lat: str, lon: str, lat0: float | str = CITY_CENTRE[0], lon0: float | str = CITY_CENTRE[1]) -> Column:
    """Great-circle distance in km to a fixed point or to that of two columns (atan2 form)."""
    return F.expr(haversine_sql(lat, lon, lat0, lon0))


def flag01(x: str) -> Column:
    """1 if true, else 0 (NULL is 0)."""
    return F.expr(f"CAST(coalesce({x}, false) AS INT)")


def outdoor01(balcony: str, terrace: str, loggia: str) -> Column:
    """1 if any outdoor space is stated true."""
    return F.expr(
        f"CAST(coalesce({balcony}, false) OR coalesce({terrace}, false) OR coalesce({loggia}, false) AS INT)"
    )


def log_target(x: str) -> Column:
    return F.expr(f"log1p(CAST({x} AS DOUBLE))")


def to_currency(x: str) -> Column:
    return F.expr(f"expm1({x})")


def unknown_if_null(x: str) -> Column:
    return F.expr(f"coalesce({x}, 'Unknown')")


def market_delta(target: str, predicted: str) -> Column:
    """(asking - predicted) / predicted; negative means cheaper than the model."""
    return F.expr(f"try_divide({target} - {predicted}, {predicted})")


def delta_label(delta: str) -> Column:
    """Signed whole percent, rounded half to even, then ' [green]' below zero else ' [red]'."""
    pct = f"bround({delta} * 100, 0)"
    sign = f"CASE WHEN {pct} > 0 OR ({pct} = 0 AND {delta} >= 0) THEN '+' ELSE '-' END"
    return F.expr(
        f"CASE WHEN {delta} IS NULL THEN NULL ELSE concat({sign}, CAST(CAST(abs({pct}) AS BIGINT) AS STRING), '%', "
        f"CASE WHEN {delta} < 0 THEN ' [green]' ELSE ' [red]' END) END"
    )
