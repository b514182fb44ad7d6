"""JSON typing over Variant values.

Records are validated on their JSON types, not on what a cast can make of
them: ``"13.01"`` is a string, ``264371.0`` is a number but not an integer,
``null`` is never a value of any type.  ``schema_of_variant`` reports SQL
null for an absent path, ``VOID`` for a JSON null, ``BIGINT`` for integer
literals and ``DECIMAL(p,s)`` / ``DOUBLE`` for other numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended after the body inside a JSON array so that a body holding one
# complete JSON text parses to exactly [value, SENTINEL].  Text after the
# first value (trailing junk) either breaks the array or changes its size.
_SENTINEL = "\\u0001end-of-body"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def wrap_body(body: Column) -> Column:
    """Parse ``body`` followed by a sentinel, inside a JSON array (a Variant)."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit('\n,"' + _SENTINEL + '"]')))


def unwrap_body(wrapped: Column) -> tuple[Column, Column]:
    """``(parsed, value)`` from :func:`wrap_body`'s result."""
    parsed = F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit("\u0001end-of-body"))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    return parsed, F.when(parsed, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(body: Column) -> tuple[Column, Column]:
    """Parse ``body`` as one complete JSON text.

    Returns ``(parsed, value)``: ``parsed`` is true only when the whole text
    is a single JSON value (empty, truncated or trailing-junk text is not),
    and ``value`` is that value as a Variant (null when not parsed).
    """
    return unwrap_body(wrap_body(body))


def get(v: Column, path: str) -> Column:
    """Value at a dotted path as a Variant; SQL null when the path is absent."""
    return F.try_variant_get(v, "$." + path if path else "$", "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*_INTEGER_TYPES), F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(
        t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL("), F.lit(False)
    )


def is_object(v: Column) -> Column:
    # Casting to an empty struct succeeds exactly for objects, without
    # building the schema text of the whole object.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_decimal(v: Column, precision: int = 18, scale: int = 6) -> Column:
    """Numeric value as DECIMAL(p,s); null when absent or out of range."""
    return F.try_variant_get(v, "$", f"decimal({precision},{scale})")


def whole_number(v: Column) -> Column:
    """Numeric value as DECIMAL(38,0) when it has no fractional part."""
    d = F.try_variant_get(v, "$", "decimal(38,9)")
    return F.when(d == F.floor(d), d.cast("decimal(38,0)"))


def whole_int(v: Column) -> Column:
    """Numeric value as INT when whole and within the INT range, else null."""
    w = whole_number(v)
    return F.when(w.between(-(2**31), 2**31 - 1), w.cast("int"))
