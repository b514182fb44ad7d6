"""Ordered-series and as-of queries against brute-force Python over the same rows."""

import bisect
import collections
import datetime as dt
import math

import pytest

from skyfold.operators import acquire, forecasts, series
from skyfold.sources.tables import read_table
from tests.compare import assert_same

EPOCH = dt.datetime(1970, 1, 1)


def _sec(t):
    return int((t - EPOCH).total_seconds())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def facts(request, spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/{request.param}"
    return read_table(spark, folder, "observation_facts"), read_table(spark, folder, "forecast_facts")


def test_hourly_interpolation(facts):
    obs, _ = facts
    pts = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in obs.where("temp is not null").select("city_id", "date_time", "temp").collect():
        pts[r.city_id][_sec(r.date_time)].append(r.temp)
    expected = []
    for city, by_t in pts.items():
        ts = sorted(by_t)
        vals = {t: float(sum(v) / len(v)) for t, v in by_t.items()}
        h = math.ceil(ts[0] / 3600) * 3600
        while h <= ts[-1]:
            if h in vals:
                temp = vals[h]
            else:
                i = bisect.bisect_left(ts, h)
                a, b = ts[i - 1], ts[i]
                temp = vals[a] + (vals[b] - vals[a]) * (h - a) / (b - a)
            expected.append((city, EPOCH + dt.timedelta(seconds=h), temp))
            h += 3600
    assert_same(series.hourly_interpolated_temperature(obs).collect(), expected, "hourly")


def test_gaps_across_day_buckets(spark):
    rows = [(1, dt.datetime(2025, 9, 1, 1)), (1, dt.datetime(2025, 9, 1, 2)), (1, dt.datetime(2025, 9, 3, 23)),
            (1, dt.datetime(2025, 9, 4, 2)), (1, dt.datetime(2025, 9, 4, 9)), (2, dt.datetime(2025, 9, 1, 0))]
    df = spark.createDataFrame(rows, "city_id bigint, date_time timestamp_ntz")
    got = sorted((r.city_id, r.gap_start, r.gap_end, r.gap_hours) for r in series.observation_gaps(df).collect())
    assert got == [(1, dt.datetime(2025, 9, 1, 2), dt.datetime(2025, 9, 3, 23), 69.0),
                   (1, dt.datetime(2025, 9, 4, 2), dt.datetime(2025, 9, 4, 9), 7.0)]


def _run_us(run_id):
    t = dt.datetime.strptime(run_id, "%Y%m%dT%H%M%S%f")
    return _sec(t) * 1_000_000 + t.microsecond


def test_asof_forecast_pairs(facts):
    obs, fc = facts
    slots = collections.defaultdict(set)
    runs = collections.defaultdict(list)
    for r in fc.select("city_id", "forecast_date_time", "run_id", "temp").collect():
        slots[r.city_id].add(_sec(r.forecast_date_time))
        runs[(r.city_id, _sec(r.forecast_date_time))].append((r.run_id, r.temp))
    sorted_slots = {c: sorted(s) for c, s in slots.items()}
    expected, ambiguous = [], set()
    for r in obs.where("temp is not null").select("city_id", "date_time", "timezone", "temp").collect():
        t = _sec(r.date_time)
        cand = sorted_slots.get(r.city_id, [])
        i = bisect.bisect_right(cand, t)
        if not i or cand[i - 1] < t - 10800:
            continue
        slot = cand[i - 1]
        obs_us = (t - r.timezone) * 1_000_000
        known = [(rid, temp) for rid, temp in runs[(r.city_id, slot)] if _run_us(rid) < obs_us]
        if not known:
            continue
        best = max(rid for rid, _ in known)
        temps = {temp for rid, temp in known if rid == best}
        if len(temps) > 1:
            ambiguous.add((r.city_id, r.date_time))
        expected.append((r.city_id, r.date_time, r.temp, EPOCH + dt.timedelta(seconds=slot), best, temps.pop()))
    got = forecasts.asof_forecast_pairs(obs, fc).collect()
    strip = lambda rows: [x for x in rows if (x[0], x[1]) not in ambiguous]
    assert_same(strip([tuple(x) for x in got]), strip(expected), "asof")
    assert len(got) == len(expected)


def test_latest_forecast_per_slot(facts):
    _, fc = facts
    best = {}
    for r in fc.select("city_id", "forecast_date_time", "run_id", "temp").collect():
        k = (r.city_id, r.forecast_date_time)
        best.setdefault(k, []).append((r.run_id, r.temp))
    for r in forecasts.latest_forecast_per_slot(fc).collect():
        items = best[(r.city_id, r.forecast_date_time)]
        top = max(i[0] for i in items)
        assert r.run_id == top and r.n_runs == len({i[0] for i in items})
        assert r.temp in {t for rid, t in items if rid == top}


def test_unknown_request_keys(spark):
    req = spark.createDataFrame(
        [(0, "paris-fr-1"), (1, " Paris-FR-1 "), (2, "PARIS-fr-1\t"), (3, "nowhere"), (4, None), (5, "rome-it-2")],
        "position bigint, city_key string")
    cat = spark.createDataFrame([("paris-fr-1", 1), ("rome-it-2", 2)], "city_key string, city_id bigint")
    got = sorted(tuple(r) for r in acquire.unknown_request_keys(req, cat).collect())
    assert got == [(1, " Paris-FR-1 ", "paris-fr-1"), (2, "PARIS-fr-1\t", "paris-fr-1"), (3, "nowhere", None)]


def test_late_landed_across_ranges(spark):
    t0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "f", t0 + dt.timedelta(days=5)), (2, "f", t0), (3, "f", t0 + dt.timedelta(days=4, hours=1)),
            (10, "f", t0 + dt.timedelta(days=3, seconds=86399, microseconds=500000))]
    df = spark.createDataFrame(rows, "request_id bigint, feed string, fetched_at timestamp")
    got = sorted((r.request_id, r.lag_seconds) for r in acquire.late_landed_responses(df, bucket_width=2).collect())
    assert got == [(2, 5 * 86400), (10, 86400)]
