"""SQL expressions over the portal's polymorphic JSON values.

Attribute values arrive as ``variant``: a string, number, boolean, JSON null or
a list of ``{"value": ...}``. These helpers reproduce how a Python client reads
them: truthiness for fallback chains, a yes/no reading for flags, integer code
lists that leave text untouched, and the integer at the start of a text.

Each helper takes SQL expression text (usually a column name) and returns SQL
expression text, so a whole projection is built as one ``selectExpr`` and
parsed once by Spark; all of it runs as built-in expressions on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from ..markets import YES_WORDS
from .features import LEADING_INT

_INT_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def vtype(v: str) -> str:
    """Type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, ARRAY<..>, ..."""
    return f"schema_of_variant({v})"


def is_int(v: str) -> str:
    return f"({vtype(v)} IN {_INT_TYPES})"


def is_fraction(v: str) -> str:
    return f"({vtype(v)} LIKE 'DECIMAL%' OR {vtype(v)} IN ('DOUBLE', 'FLOAT'))"


def is_number(v: str) -> str:
    return f"({is_int(v)} OR {is_fraction(v)})"


def vtext(v: str) -> str:
    """A variant as stored text: strings unquoted, numbers and booleans as written."""
    return f"try_variant_get({v}, '$', 'string')"


def vdouble(v: str) -> str:
    """A variant as a number: numbers, and text that reads as a number."""
    return f"coalesce(try_variant_get({v}, '$', 'double'), try_cast({vtext(v)} AS DOUBLE))"


def python_str(v: str) -> str:
    """Text of a scalar variant as Python's ``str`` prints it."""
    return (
        f"(CASE WHEN {vtype(v)} = 'BOOLEAN' THEN "
        f"CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 'True' ELSE 'False' END "
        f"ELSE {vtext(v)} END)"
    )


def raw_attr(items: str, name: str) -> str:
    """Value (variant, JSON null kept) of the first attribute with this name."""
    return f"get(filter({items}, x -> x.name = {quote_text(name)}), 0).value"


def attr_value(raw: str) -> str:
    """Resolve a raw attribute value: a list gives its first element's ``value``,
    an empty list or a JSON null gives NULL."""
    arr = f"try_variant_get({raw}, '$', 'array<variant>')"
    resolved = f"(CASE WHEN {arr} IS NOT NULL THEN try_variant_get(get({arr}, 0), '$.value', 'variant') ELSE {raw} END)"
    return f"(CASE WHEN is_variant_null({resolved}) THEN NULL ELSE {resolved} END)"


def attr_list(items: str, name: str) -> str:
    """All element values of the first list attribute with this name, as text.

    Attributes of that name whose value is not a list are skipped (an item
    without a value counts as an empty list). An element without ``value``
    gives '' and a JSON null gives 'None'. No list gives [].
    """
    lists = (
        f"filter(transform(filter({items}, x -> x.name = {quote_text(name)}), "
        f"x -> CASE WHEN x.value IS NULL THEN CAST(array() AS ARRAY<VARIANT>) "
        f"ELSE try_variant_get(x.value, '$', 'array<variant>') END), a -> a IS NOT NULL)"
    )
    val = "try_variant_get(e, '$.value', 'variant')"
    element = f"CASE WHEN {val} IS NULL THEN '' WHEN is_variant_null({val}) THEN 'None' ELSE {python_str(val)} END"
    return f"coalesce(transform(get({lists}, 0), e -> {element}), CAST(array() AS ARRAY<STRING>))"


def truthy(v: str) -> str:
    """Python truthiness of a variant: NULL, null, 0, false, '' and [] are false."""
    return (
        f"(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
        f"WHEN {vtype(v)} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {vtype(v)} = 'STRING' THEN {vtext(v)} != '' "
        f"WHEN {is_number(v)} THEN try_variant_get({v}, '$', 'double') != 0 "
        f"WHEN {vtype(v)} LIKE 'ARRAY%' THEN coalesce(array_size(try_variant_get({v}, '$', 'array<variant>')) > 0, false) "
        f"ELSE true END)"
    )


def text_truthy(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} != '')"


def first_truthy(*values: str) -> str:
    """The first truthy variant of a fallback chain; if none is, the last one."""
    if len(values) == 1:
        return values[0]
    whens = " ".join(f"WHEN {truthy(v)} THEN {v}" for v in values[:-1])
    return f"(CASE {whens} ELSE {values[-1]} END)"


def first_truthy_text(*values: str) -> str:
    if len(values) == 1:
        return values[0]
    whens = " ".join(f"WHEN {text_truthy(v)} THEN {v}" for v in values[:-1])
    return f"(CASE {whens} ELSE {values[-1]} END)"


def attr_flag(v: str) -> str:
    """Yes/no reading: NULL stays NULL, a boolean stays itself, anything else is
    true only if its lower-case text is a yes word (so '6' and 1.0 are false)."""
    yes = ", ".join(quote_text(w) for w in YES_WORDS)
    return (
        f"(CASE WHEN {v} IS NULL THEN CAST(NULL AS BOOLEAN) "
        f"WHEN {vtype(v)} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {is_int(v)} OR {vtype(v)} = 'STRING' THEN lower({vtext(v)}) IN ({yes}) "
        f"ELSE false END)"
    )


def code_map(codes: Mapping[int, str]) -> str:
    return "map(" + ", ".join(f"{k}L, {quote_text(v)}" for k, v in codes.items()) + ")"


def decode(v: str, codes: Mapping[int, str]) -> str:
    """Label of an integer code; text (even '2') and unknown codes pass through as stored text.

    Booleans count as 0/1 and whole-valued fractions as their integer, as in a
    Python dictionary lookup.
    """
    d = f"try_variant_get({v}, '$', 'double')"
    num = (
        f"(CASE WHEN {is_int(v)} THEN try_variant_get({v}, '$', 'bigint') "
        f"WHEN {is_fraction(v)} AND {d} = round({d}, 0) THEN try_cast({d} AS BIGINT) "
        f"WHEN {vtype(v)} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS BIGINT) END)"
    )
    return f"coalesce(try_element_at({code_map(codes)}, {num}), {vtext(v)})"


def leading_int(text: str) -> str:
    """Signed integer at the start of the text after white space, else NULL."""
    return f"try_cast(nullif(regexp_extract({text}, {quote_text(LEADING_INT)}, 1), '') AS INT)"


def is_decimal_text(text: str) -> str:
    """True when text reads as a decimal number written with a point (or none)."""
    pattern = r"(?U)^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
    return f"({text} RLIKE {quote_text(pattern)})"
