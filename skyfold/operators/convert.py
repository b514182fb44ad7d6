"""Typed, city-local projection of valid records, with conversion checks.

A record that passes its feed's rules can still fail to convert: an offset
beyond +/-18 hours, a fractional value for an INT column (cloudiness,
visibility, sea or ground level), a time outside years 1-9999 or a measure
that does not fit DECIMAL(18,6).  Such a record is set aside as a
``conversion`` reject; every check is guarded so that nothing throws under
ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.functions import json as J
from skyfold.functions.text import gen_city_id
from skyfold.functions.time import (
    MAX_EPOCH_SECONDS,
    MAX_OFFSET_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_to_local,
    local_midnight,
    ntz_seconds,
    utc_text_to_ntz,
)

Getter = Callable[[str], Column]
_MEASURES = ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity")


def _offset(v: Column) -> tuple[Column, Column]:
    w = J.whole_number(v)
    ok = F.coalesce(w.between(-MAX_OFFSET_SECONDS, MAX_OFFSET_SECONDS), F.lit(False))
    return F.when(ok, w.cast("int")), ok


def _epoch_seconds(v: Column) -> Column:
    """Whole epoch seconds of a numeric value (fractions truncated), guarded."""
    d = F.floor(F.try_variant_get(v, "$", "decimal(38,6)"))
    lo, hi = MIN_EPOCH_SECONDS - MAX_OFFSET_SECONDS, MAX_EPOCH_SECONDS + MAX_OFFSET_SECONDS
    return F.when(d.between(lo, hi), d.cast("long"))


def _measure(path: str, get: Getter, reasons: list[Column], optional: bool = False) -> Column:
    v = get(path)
    d = J.as_decimal(v)
    bad = v.isNotNull() & d.isNull() if optional else d.isNull()
    reasons.append(F.when(bad, F.lit(f"{path}: does not fit DECIMAL(18,6)")))
    return d


def _whole(path: str, get: Getter, reasons: list[Column]) -> Column:
    i = J.whole_int(get(path))
    reasons.append(F.when(i.isNull(), F.lit(f"{path}: not a whole number in INT range")))
    return i


def _local(path: str, seconds: Column, tz: Column, tz_ok: Column, reasons: list[Column]) -> Column:
    ts = epoch_to_local(seconds, tz)
    reasons.append(F.when(tz_ok & ts.isNull(), F.lit(f"{path}: time outside years 1-9999")))
    return ts


def observation_columns(get: Getter) -> tuple[list[Column], Column]:
    """The 19 current-weather columns and the array of conversion failures."""
    reasons: list[Column] = []
    tz, tz_ok = _offset(get("sys.timezone"))
    reasons.append(F.when(~tz_ok, F.lit("sys.timezone: offset not whole or beyond 64800 s")))
    name = F.try_variant_get(get("name"), "$", "string")
    country = F.try_variant_get(get("sys.country"), "$", "string")
    city_id = F.try_variant_get(get("id"), "$", "bigint")
    date_time = _local("dt", _epoch_seconds(get("dt")), tz, tz_ok, reasons)
    sunrise = _local("sys.sunrise", _epoch_seconds(get("sys.sunrise")), tz, tz_ok, reasons)
    sunset = _local("sys.sunset", _epoch_seconds(get("sys.sunset")), tz, tz_ok, reasons)
    wind_speed = _measure("wind.speed", get, reasons, optional=True)
    wind_deg = _measure("wind.deg", get, reasons, optional=True)
    cloudiness = _whole("clouds.all", get, reasons)
    measures = [_measure(f"main.{m}", get, reasons) for m in _MEASURES]
    visibility = _whole("visibility", get, reasons)
    cols = [
        gen_city_id(name, country, city_id).alias("gen_city_id"),
        local_midnight(date_time).alias("date"),
        date_time.alias("date_time"),
        name.alias("city_name"),
        city_id.alias("city_id"),
        country.alias("country_code"),
        tz.alias("timezone"),
        sunrise.alias("sunrise"),
        sunset.alias("sunset"),
        wind_speed.alias("wind_speed"),
        wind_deg.alias("wind_deg"),
        cloudiness.alias("cloudiness"),
        *[m.alias(n) for m, n in zip(measures, _MEASURES)],
        visibility.alias("visibility"),
    ]
    return cols, F.array_compact(F.array(*reasons))


def forecast_columns(get: Getter) -> tuple[list[Column], Column]:
    """The 19 forecast columns and the array of conversion failures."""
    reasons: list[Column] = []
    tz, tz_ok = _offset(get("timezone"))
    reasons.append(F.when(~tz_ok, F.lit("timezone: offset not whole or beyond 64800 s")))
    name = F.try_variant_get(get("name"), "$", "string")
    country = F.try_variant_get(get("country"), "$", "string")
    city_id = F.try_variant_get(get("id"), "$", "bigint")
    date = _local("dt", _epoch_seconds(get("dt")), tz, tz_ok, reasons)
    slot_utc = utc_text_to_ntz(F.try_variant_get(get("dt_txt"), "$", "string"))
    forecast_date_time = _local("dt_txt", ntz_seconds(slot_utc), tz, tz_ok, reasons)
    wind_speed = _measure("wind.speed", get, reasons, optional=True)
    wind_deg = _measure("wind.deg", get, reasons, optional=True)
    cloudiness = _whole("clouds.all", get, reasons)
    measures = [_measure(f"main.{m}", get, reasons) for m in _MEASURES]
    sea_level = _whole("main.sea_level", get, reasons)
    grnd_level = _whole("main.grnd_level", get, reasons)
    cols = [
        gen_city_id(name, country, city_id).alias("gen_city_id"),
        date.alias("date"),
        local_midnight(forecast_date_time).alias("forecast_date"),
        forecast_date_time.alias("forecast_date_time"),
        name.alias("city_name"),
        city_id.alias("city_id"),
        country.alias("country_code"),
        tz.alias("timezone"),
        wind_speed.alias("wind_speed"),
        wind_deg.alias("wind_deg"),
        cloudiness.alias("cloudiness"),
        *[m.alias(n) for m, n in zip(measures, _MEASURES)],
        sea_level.alias("pressure_sea_level"),
        grnd_level.alias("pressure_grnd_level"),
    ]
    return cols, F.array_compact(F.array(*reasons))
