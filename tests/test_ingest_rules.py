"""Golden records and the edge cases of parsing, merging, validation and conversion."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from skyfold.operators import acquire, extract, ingest
from tests import fixtures as fx

D = Decimal


def _obs_outcome(spark, record_or_body, status=200):
    body = record_or_body if isinstance(record_or_body, str) else fx.observation_body(record_or_body)
    r = fx.responses_df(spark, [(1, "current_weather", status, body)])
    return r


def test_golden_observation(spark):
    r = _obs_outcome(spark, fx.GOLDEN_OBSERVATION)
    rows = extract.observation_extract(r).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (
        "Athens_GR_264371", dt.datetime(2020, 1, 12), dt.datetime(2020, 1, 12, 14, 9, 4), "Athens", 264371,
        "GR", 7200, dt.datetime(2020, 1, 12, 7, 40, 44), dt.datetime(2020, 1, 12, 17, 25, 8),
        D("3.600000"), D("330.000000"), 40, D("13.010000"), D("9.160000"), D("11.110000"), D("14.440000"),
        D("1023.000000"), D("1.000000"), 10000,
    )


def test_golden_forecast(spark):
    body = fx.forecast_body(fx.GOLDEN_CITY, fx.GOLDEN_SLOT)
    r = fx.responses_df(spark, [(1, "forecast", 200, body)])
    rows = extract.forecast_extract(r).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (
        "Athens_GR_264371", dt.datetime(2020, 1, 13, 20), dt.datetime(2020, 1, 13), dt.datetime(2020, 1, 13, 20),
        "Athens", 264371, "GR", 7200, D("2.680000"), D("11.000000"), 7, D("9.590000"), D("6.350000"),
        D("9.590000"), D("9.710000"), D("1026.000000"), D("67.000000"), 1026, 1013,
    )


def _set(path, value):
    def change(rec):
        *parents, leaf = path.split(".")
        node = rec
        for p in parents:
            node = node[p]
        node[leaf] = value
    return change


def _drop(path):
    def change(rec):
        *parents, leaf = path.split(".")
        node = rec
        for p in parents:
            node = node[p]
        del node[leaf]
    return change


OBS_CASES = [
    ("wind empty", _set("wind", {}), "kept", []),
    ("extra key", _set("extra", [1, {"a": None}]), "kept", []),
    ("no weather", _drop("weather"), "kept", []),
    ("humidity 500", _set("main.humidity", 500), "kept", []),
    ("wind missing", _drop("wind"), "validation", ["wind"]),
    ("wind null", _set("wind", None), "validation", ["wind"]),
    ("wind speed null", _set("wind.speed", None), "validation", ["wind.speed"]),
    ("temp as text", _set("main.temp", "13.01"), "validation", ["main.temp"]),
    ("name a number", _set("name", 5), "validation", ["name"]),
    ("id with fraction", _set("id", 264371.0), "validation", ["id"]),
    ("no coord", _drop("coord"), "validation", ["coord"]),
    ("no visibility", _drop("visibility"), "validation", ["visibility"]),
    ("null pressure", _set("main.pressure", None), "validation", ["main.pressure"]),
    ("main not object", _set("main", [1, 2]), "validation", ["main"]),
    ("two rules", lambda r: (_drop("coord")(r), _set("sys.country", 1)(r)), "validation", ["coord", "sys.country"]),
    ("offset 64801", _set("sys.timezone", 64801), "conversion", None),
    ("clouds 40.5", _set("clouds.all", 40.5), "conversion", None),
    ("visibility 10.5", _set("visibility", 10.5), "conversion", None),
    ("clouds 40.0", _set("clouds.all", 40.0), "kept", []),
]


@pytest.mark.parametrize("label, change, stage, paths", OBS_CASES, ids=[c[0] for c in OBS_CASES])
def test_observation_rules(spark, label, change, stage, paths):
    rec = fx.variant(fx.GOLDEN_OBSERVATION, change)
    r = _obs_outcome(spark, fx.observation_body(rec, fx.GOLDEN_OBSERVATION))
    checked = {row.pos: row for row in extract.checked_observations(r).collect()}
    assert checked[0].outcome == stage
    assert checked[1].outcome == "kept", "siblings of a bad record survive"
    if paths is not None:
        assert checked[0].paths == paths
    if stage != "kept":
        assert len(extract.record_rejects(extract.checked_observations(r)).collect()) == 1


FC_CASES = [
    ("no coord", None, _drop("coord"), "kept"),
    ("no sea level", _drop("main.sea_level"), None, "validation"),
    ("date only", _set("dt_txt", "2020-01-13"), None, "validation"),
    ("T separator", _set("dt_txt", "2020-01-13T18:00:00"), None, "validation"),
    ("impossible date", _set("dt_txt", "2020-02-30 00:00:00"), None, "validation"),
    ("offset 64801", None, _set("timezone", 64801), "conversion"),
    ("clouds 40.5", _set("clouds.all", 40.5), None, "conversion"),
    ("grnd level fraction", _set("main.grnd_level", 1013.5), None, "conversion"),
    ("null city name", None, _set("name", None), "validation"),
]


@pytest.mark.parametrize("label, slot_change, city_change, stage", FC_CASES, ids=[c[0] for c in FC_CASES])
def test_forecast_rules(spark, label, slot_change, city_change, stage):
    slot = fx.variant(fx.GOLDEN_SLOT, slot_change) if slot_change else fx.GOLDEN_SLOT
    city = fx.variant(fx.GOLDEN_CITY, city_change) if city_change else fx.GOLDEN_CITY
    r = fx.responses_df(spark, [(1, "forecast", 200, fx.forecast_body(city, slot))])
    assert [row.outcome for row in extract.checked_forecasts(r).collect()] == [stage]


def test_city_wins_on_shared_keys(spark):
    slot = dict(fx.GOLDEN_SLOT, name="Slotname", country=None)
    r = fx.responses_df(spark, [(1, "forecast", 200, fx.forecast_body(fx.GOLDEN_CITY, slot))])
    row = extract.forecast_extract(r).first()
    assert row.city_name == "Athens" and row.country_code == "GR"
    city = dict(fx.GOLDEN_CITY, name=None)
    r = fx.responses_df(spark, [(1, "forecast", 200, fx.forecast_body(city, dict(fx.GOLDEN_SLOT, name="S")))])
    assert extract.checked_forecasts(r).first().paths == ["name"], "a JSON null in the city still wins"


def test_forecast_without_city_rejects_every_slot(spark):
    full_slot = dict(fx.GOLDEN_SLOT, **{k: v for k, v in fx.GOLDEN_CITY.items()})
    r = fx.responses_df(spark, [(1, "forecast", 200, fx.forecast_body(None, fx.GOLDEN_SLOT, full_slot))])
    assert [row.outcome for row in extract.checked_forecasts(r).collect()] == ["validation", "validation"]


def test_unnested_forecast_text_keeps_number_forms(spark):
    city = dict(fx.GOLDEN_CITY, id=264371.0)
    slot = dict(fx.GOLDEN_SLOT, name="Slot", extra="café")
    r = fx.responses_df(spark, [(1, "forecast", 200, fx.forecast_body(city, slot, 7, None))])
    recs = {row.pos: row.record for row in ingest.unnest_forecasts(r).collect()}
    merged = json.loads(recs[0])
    assert merged == {**slot, **city}
    assert isinstance(merged["id"], float) and merged["name"] == "Athens"
    assert json.loads(recs[1]) == 7 and json.loads(recs[2]) is None


def test_unnested_observation_text_is_the_record(spark):
    rec = dict(fx.GOLDEN_OBSERVATION, id=264371.0, name="Zürich, \"old\" town ")
    r = fx.responses_df(spark, [(1, "current_weather", 200, fx.observation_body(rec, "text"))])
    recs = {row.pos: row.record for row in ingest.unnest_observations(r).collect()}
    back = json.loads(recs[0])
    assert back == rec and isinstance(back["id"], float)
    assert json.loads(recs[1]) == "text"


@pytest.mark.parametrize(
    "body, parsed, n",
    [('{"list": []}', True, 0), ('{"cnt": 0}', True, 0), ('{"list": 5}', True, 0), ("[1, 2]", True, 0),
     ('{"list": [1, 2]', False, None), ('{"list": [1]} junk', False, None), ("", False, None),
     ('{"list": [1]}]', False, None), ('  {"list": [1, {}]}\n', True, 2), (None, False, None)],
)
def test_parse_bodies(spark, body, parsed, n):
    r = fx.responses_df(spark, [(1, "current_weather", 200, body)])
    row = ingest.parse_bodies(r).first()
    assert (row.parsed, row.n_records) == (parsed, n)


def test_response_failures_become_rejects(spark):
    good = fx.observation_body(fx.GOLDEN_OBSERVATION)
    r = fx.responses_df(spark, [
        (1, "current_weather", 204, None), (2, "current_weather", 404, "nope"), (3, "forecast", 500, "x"),
        (4, "current_weather", None, None), (5, "current_weather", 200, good[:-5]),
        (6, "current_weather", 200, '{"list": []}'), (7, "current_weather", 200, good),
    ])
    rej = sorted((x.request_id, x.stage, x.pos) for x in extract.rejects(r).collect())
    assert rej == [(1, "http", None), (2, "http", None), (3, "http", None), (4, "http", None), (5, "parse", None)]
    assert len(extract.observation_extract(r).collect()) == 1
    counts = {x.feed: x for x in extract.extract_counts(r).collect()}
    cw = counts["current_weather"]
    assert (cw.responses, cw.ok, cw.unparsed, cw.records, cw.kept, cw.rejected) == (6, 3, 1, 1, 1, 0)


def test_batches_of_twenty(spark):
    req = spark.createDataFrame([(i * 3, f"k{i}") for i in range(45)] + [(999, None), (1000, "K1")],
                                "position bigint, city_key string")
    cat = spark.createDataFrame([(f"k{i}", 100 + i) for i in range(45)], "city_key string, city_id bigint")
    rows = sorted(acquire.observation_requests(req, cat).collect())
    assert [(r.batch_no, r.n_ids) for r in rows] == [(0, 20), (1, 20), (2, 5)]
    assert rows[0].ids == ",".join(str(100 + i) for i in range(20))
    look = {r.position: r for r in acquire.city_lookup(req, cat).collect()}
    assert look[999].known is False and look[1000].city_id is None


def test_batches_across_numbering_ranges(spark):
    req = spark.createDataFrame([(i * 7, "k") for i in range(100)], "position bigint, city_key string")
    cat = spark.createDataFrame([("k", 1)], "city_key string, city_id bigint")
    known = acquire.global_index(acquire.known_requests(req, cat), "position", bucket_width=50)
    assert sorted(r.idx for r in known.collect()) == list(range(100))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_extracts_do_not_depend_on_session_zone(spark, zone):
    obs = fx.responses_df(spark, [(1, "current_weather", 200, fx.observation_body(fx.GOLDEN_OBSERVATION))])
    fc = fx.responses_df(spark, [(2, "forecast", 200, fx.forecast_body(fx.GOLDEN_CITY, fx.GOLDEN_SLOT))])
    in_utc = (extract.observation_extract(obs).collect(), extract.forecast_extract(fc).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert (extract.observation_extract(obs).collect(), extract.forecast_extract(fc).collect()) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
