"""Record rules of both feeds, described as data and evaluated as Columns.

A rule names a dotted path and the JSON type its value must have.  An
object rule's children are checked only when the parent is an object, so a
missing, null or non-object parent is reported once, under its own path.
Presence and type are checked, never ranges (a humidity of 500 passes).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.functions import json as J
from skyfold.functions.time import utc_text_to_ntz


@dataclass(frozen=True)
class Rule:
    path: str
    kind: str  # string | integer | number | optional_number | utc_text | object
    children: tuple["Rule", ...] = field(default=())


def _obj(path: str, *children: Rule) -> Rule:
    return Rule(path, "object", children)


_MAIN = ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity")

OBSERVATION_RULES: tuple[Rule, ...] = (
    _obj("coord", Rule("lon", "number"), Rule("lat", "number")),
    Rule("name", "string"),
    Rule("dt", "integer"),
    _obj("wind", Rule("speed", "optional_number"), Rule("deg", "optional_number")),
    Rule("id", "integer"),
    _obj("clouds", Rule("all", "number")),
    _obj(
        "sys",
        Rule("country", "string"),
        Rule("timezone", "number"),
        Rule("sunrise", "number"),
        Rule("sunset", "number"),
    ),
    _obj("main", *(Rule(m, "number") for m in _MAIN)),
    Rule("visibility", "number"),
)

FORECAST_RULES: tuple[Rule, ...] = (
    Rule("name", "string"),
    Rule("dt", "integer"),
    Rule("dt_txt", "utc_text"),
    Rule("country", "string"),
    Rule("timezone", "number"),
    _obj("wind", Rule("speed", "optional_number"), Rule("deg", "optional_number")),
    Rule("id", "integer"),
    _obj("clouds", Rule("all", "number")),
    _obj("main", *(Rule(m, "number") for m in _MAIN + ("sea_level", "grnd_level"))),
)


def _passes(kind: str, v: Column) -> Column:
    if kind == "string":
        return J.is_string(v)
    if kind == "integer":
        return J.is_integer(v)
    if kind == "number":
        return J.is_number(v)
    if kind == "optional_number":
        return v.isNull() | J.is_number(v)
    if kind == "utc_text":
        return J.is_string(v) & utc_text_to_ntz(F.try_variant_get(v, "$", "string")).isNotNull()
    if kind == "object":
        return J.is_object(v)
    raise ValueError(f"unknown rule kind {kind!r}")


def broken_rules(
    rules: tuple[Rule, ...], getter: Callable[[str], Column]
) -> list[tuple[str, Column]]:
    """(path, broken) for every rule; ``getter`` maps a top-level path to a Variant."""
    out: list[tuple[str, Column]] = []
    for rule in rules:
        v = getter(rule.path)
        out.append((rule.path, ~_passes(rule.kind, v)))
        if rule.kind == "object":
            parent_ok = J.is_object(v)
            for child in rule.children:
                cv = J.get(v, child.path)
                out.append((f"{rule.path}.{child.path}", parent_ok & ~_passes(child.kind, cv)))
    return out


def violation_paths(broken: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct paths of the broken rules (empty when valid)."""
    flagged = F.array(*[F.when(b, F.lit(p)) for p, b in broken])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))
