"""Both extracts and the rejects against a brute-force Python extract on the given tables."""

import collections

import pytest

from skyfold.operators import extract, ingest
from skyfold.sources.tables import read_table
from tests import reference_extract as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    from tests.conftest import data_root

    resp = read_table(spark, f"{data_root()}/{request.param}", "responses")
    rows = [(r.request_id, r.feed, r.status, r.body) for r in resp.collect()]
    return resp, ref.run(rows)


def test_observation_extract(landed):
    resp, (obs, _, _) = landed
    assert collections.Counter(tuple(r) for r in extract.observation_extract(resp).collect()) == collections.Counter(obs)


def test_forecast_extract(landed):
    resp, (_, fc, _) = landed
    assert collections.Counter(tuple(r) for r in extract.forecast_extract(resp).collect()) == collections.Counter(fc)


def test_rejects(landed):
    resp, (_, _, rej) = landed
    got = extract.rejects(resp).collect()
    assert collections.Counter((r.feed, r.request_id, r.pos, r.stage) for r in got) == collections.Counter(rej)
    assert all(r.reasons for r in got)


def test_kept_plus_rejected_equals_records(landed):
    resp, _ = landed
    for feed, checked in (("current_weather", extract.checked_observations(resp)),
                          ("forecast", extract.checked_forecasts(resp))):
        listed = ingest.parse_bodies(resp).where(f"feed = '{feed}' and parsed").groupBy().sum("n_records").first()[0]
        assert checked.count() == (listed or 0)


def test_violation_paths_match_reference(landed, spark):
    resp, _ = landed
    bodies = {r.request_id: r for r in resp.collect()}
    got = {(r.request_id, r.pos): r.paths for r in extract.violation_reasons(resp).collect()}
    expected = {}
    for rid, row in bodies.items():
        if row.status != 200:
            continue
        ok, env = ref.loads_strict(row.body)
        items = env.get("list") if ok and isinstance(env, dict) else None
        if not isinstance(items, list):
            continue
        for pos, rec in enumerate(items):
            if row.feed == "current_weather":
                stage, out = ref.observation_row(rec)
            else:
                stage, out = ref.forecast_row(env.get("city"), rec)
            if stage == "validation":
                expected[(rid, pos)] = out
    assert got == expected


def test_reject_rate_and_coverage_are_consistent(landed, spark):
    resp, (obs, _, _) = landed
    rates = extract.reject_rate_by_city(resp).collect()
    assert sum(r.records for r in rates) == extract.checked_observations(resp).count()
    assert sum(r.records - r.rejected for r in rates) == len(obs)


def test_single_feed_pass_matches_the_extracts(landed):
    resp, (obs, fc, rej) = landed
    for feed, expected in (("current_weather", obs), ("forecast", fc)):
        checked = extract.checked_all(resp, feed)
        kept = extract.kept_observations(checked) if feed == "current_weather" else extract.kept_forecasts(checked)
        assert collections.Counter(tuple(r) for r in kept.collect()) == collections.Counter(expected)
        got = extract.rejects_of(checked).collect()
        assert collections.Counter((r.feed, r.request_id, r.pos, r.stage) for r in got) == collections.Counter(
            x for x in rej if x[0] == feed)
