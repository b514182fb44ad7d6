"""Hand-built weather records and responses for the tests (a few known conversions; the rest is made up)."""

from __future__ import annotations

import copy
import datetime as dt
import json

GOLDEN_OBSERVATION = {
    "id": 264371, "name": "Athens", "dt": 1578830944, "visibility": 10000,
    "coord": {"lon": 23.72, "lat": 37.98},
    "sys": {"country": "GR", "timezone": 7200, "sunrise": 1578807644, "sunset": 1578842708},
    "main": {"temp": 13.01, "feels_like": 9.16, "temp_min": 11.11, "temp_max": 14.44,
             "pressure": 1023, "humidity": 1},
    "wind": {"speed": 3.6, "deg": 330}, "clouds": {"all": 40},
    "weather": [{"id": 802, "main": "Clouds", "description": "scattered clouds", "icon": "03d"}],
}

GOLDEN_CITY = {
    "id": 264371, "name": "Athens", "country": "GR", "timezone": 7200,
    "coord": {"lat": 37.9795, "lon": 23.7162}, "sunrise": 1578894032, "sunset": 1578929169,
}

GOLDEN_SLOT = {
    "dt": 1578938400, "dt_txt": "2020-01-13 18:00:00",
    "main": {"temp": 9.59, "feels_like": 6.35, "temp_min": 9.59, "temp_max": 9.71, "temp_kf": -0.12,
             "pressure": 1026, "humidity": 67, "sea_level": 1026, "grnd_level": 1013},
    "wind": {"speed": 2.68, "deg": 11}, "clouds": {"all": 7}, "sys": {"pod": "n"},
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01n"}],
}

FETCHED = dt.datetime(2020, 1, 14, 12, 0, tzinfo=dt.timezone.utc)


def variant(base: dict, change) -> dict:
    rec = copy.deepcopy(base)
    change(rec)
    return rec


def observation_body(*records) -> str:
    return json.dumps({"cnt": len(records), "list": list(records)})


def forecast_body(city, *slots) -> str:
    env = {"cnt": len(slots), "list": list(slots)}
    if city is not None:
        env["city"] = city
    return json.dumps(env)


def responses_df(spark, rows):
    """rows: (request_id, feed, status, body) tuples."""
    from skyfold.schemas import RESPONSE_SCHEMA

    data = [(rid, feed, f"https://example.invalid/{feed}/{rid}", FETCHED, status, body, None)
            for rid, feed, status, body in rows]
    return spark.createDataFrame(data, RESPONSE_SCHEMA)
