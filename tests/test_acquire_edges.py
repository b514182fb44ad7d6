"""Request keys in other spellings, and what a failed fetch may say."""

from __future__ import annotations

from skyfold.operators import acquire
from skyfold.sources.fetch import HttpTransport


def test_final_sigma_matches_in_any_case(spark):
    requests = spark.createDataFrame([(1, "ΑΘΗΝΑΣ-gr"), (2, " Oslo-NO "), (3, "nowhere")], "position long, city_key string")
    catalog = spark.createDataFrame([("αθηνασ-gr", 1), ("oslo-no", 2)], "city_key string, city_id long")
    found = {r["position"]: r["suggestion"] for r in acquire.unknown_request_keys(requests, catalog).collect()}
    assert found == {1: "αθηνασ-gr", 2: "oslo-no", 3: None}


def test_error_text_hides_the_key():
    # Made-up key; the malformed url makes the client quote it in its error.
    key = "made up/key"
    status, body, error = HttpTransport(api_key=key).fetch({"url": "http://localhost/a b?x=1"})
    assert status is None and body is None
    assert "***" in error and key not in error and "made%20up" not in error
