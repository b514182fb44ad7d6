"""The field profile against a walk through the response bodies in plain Python."""

from decimal import Decimal

import pytest

from skyfold.operators.profile import record_field_profile, record_fields
from skyfold.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root
from tests.reference_extract import loads_strict


def _walk(value, above=""):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", Decimal: "decimal"}
    for key, inner in value.items():
        yield above + key, names[type(inner)]
        if isinstance(inner, dict):
            yield from _walk(inner, f"{above}{key}.")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_equals_a_plain_walk(spark, dataset):
    responses, seen = read_table(spark, f"{data_root()}/{dataset}", "responses"), {}
    for r in responses.where("status = 200").collect():
        parsed, body = loads_strict(r.body)
        if not parsed or not isinstance(body, dict) or not isinstance(body.get("list"), list):
            continue
        city = body.get("city") if r.feed == "forecast" and isinstance(body.get("city"), dict) else {}
        for record in body["list"]:
            for field in set(_walk({**record, **city})) if isinstance(record, dict) else ():
                seen.setdefault((r.feed, *field), []).append(r.fetched_at)
    expected = [(*key, len(at), min(at), max(at)) for key, at in seen.items()]
    got = record_field_profile(responses).collect()
    assert ("current_weather", "id", "decimal") in seen or dataset == "odd"
    assert_same(got, expected, dataset)


def test_fields_of_odd_records():
    """Made-up records: numbers by how they are written, keys with dots, nothing inside arrays."""
    assert record_fields('{"a": 1.0, "b": {"c": 1e3, "d": [{"e": 1}]}, "b.c": 2}') == {
        ("a", "decimal"), ("b", "object"), ("b.c", "decimal"), ("b.d", "array"), ("b.c", "integer"),
    }
    assert record_fields("[1]") == record_fields("null") == set()
