"""A brute-force, one-record-at-a-time extract in plain Python, used as a test oracle.

It reads the rules straight from their description: JSON types as parsed by
Python's ``json`` module, the city merged over each forecast slot, offsets
within +/-64800 s, whole numbers for the INT columns.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

EPOCH = dt.datetime(1970, 1, 1)
UTC_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
MAIN = ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity")


def loads_strict(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body, parse_float=Decimal, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def _no_constant(name):
    raise ValueError(name)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (is_int(v) or isinstance(v, Decimal)) and not isinstance(v, bool)


def is_str(v):
    return isinstance(v, str)


def is_obj(v):
    return isinstance(v, dict)


def _paths(rec, top_rules, children):
    broken = []
    r = rec if isinstance(rec, dict) else {}
    for key, kind in top_rules:
        v = r.get(key, _MISSING)
        if kind == "object":
            if not is_obj(v):
                broken.append(key)
                continue
            for child, ckind in children[key]:
                cv = v.get(child, _MISSING)
                ok = (cv is _MISSING or is_num(cv)) if ckind == "opt" else _check(ckind, cv)
                if not ok:
                    broken.append(f"{key}.{child}")
        elif not _check(kind, v):
            broken.append(key)
    return sorted(set(broken))


_MISSING = object()


def _check(kind, v):
    if v is _MISSING:
        return False
    if kind == "str":
        return is_str(v)
    if kind == "int":
        return is_int(v)
    if kind == "num":
        return is_num(v)
    if kind == "utc":
        if not is_str(v) or not UTC_TEXT.match(v):
            return False
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    raise ValueError(kind)


OBS_TOP = [("coord", "object"), ("name", "str"), ("dt", "int"), ("wind", "object"), ("id", "int"),
           ("clouds", "object"), ("sys", "object"), ("main", "object"), ("visibility", "num")]
OBS_CHILDREN = {
    "coord": [("lon", "num"), ("lat", "num")],
    "wind": [("speed", "opt"), ("deg", "opt")],
    "clouds": [("all", "num")],
    "sys": [("country", "str"), ("timezone", "num"), ("sunrise", "num"), ("sunset", "num")],
    "main": [(m, "num") for m in MAIN],
}
FC_TOP = [("name", "str"), ("dt", "int"), ("dt_txt", "utc"), ("country", "str"), ("timezone", "num"),
          ("wind", "object"), ("id", "int"), ("clouds", "object"), ("main", "object")]
FC_CHILDREN = {
    "wind": [("speed", "opt"), ("deg", "opt")],
    "clouds": [("all", "num")],
    "main": [(m, "num") for m in MAIN + ("sea_level", "grnd_level")],
}


def _whole_int(v):
    d = Decimal(v)
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**31) <= i < 2**31 else None


def _dec(v):
    if v is None:
        return None
    return Decimal(v).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def _local(seconds, tz):
    return EPOCH + dt.timedelta(seconds=int(seconds) + tz)


def _midnight(t):
    return dt.datetime(t.year, t.month, t.day)


def observation_row(rec):
    """(stage, paths_or_row) for one current-weather record."""
    paths = _paths(rec, OBS_TOP, OBS_CHILDREN)
    if paths:
        return "validation", paths
    tz = _whole_int(rec["sys"]["timezone"])
    if tz is None or abs(tz) > 64800:
        return "conversion", None
    cloud, vis = _whole_int(rec["clouds"]["all"]), _whole_int(rec["visibility"])
    if cloud is None or vis is None:
        return "conversion", None
    t = _local(rec["dt"], tz)
    w = rec["wind"]
    return "kept", (
        f"{rec['name']}_{rec['sys']['country']}_{rec['id']}", _midnight(t), t, rec["name"], rec["id"],
        rec["sys"]["country"], tz, _local(Decimal(rec["sys"]["sunrise"]).__floor__(), tz),
        _local(Decimal(rec["sys"]["sunset"]).__floor__(), tz), _dec(w.get("speed")), _dec(w.get("deg")),
        cloud, *[_dec(rec["main"][m]) for m in MAIN], vis,
    )


def forecast_row(city, slot):
    merged = dict(slot) if isinstance(slot, dict) else slot
    if isinstance(city, dict) and isinstance(slot, dict):
        merged.update(city)
    paths = _paths(merged, FC_TOP, FC_CHILDREN)
    if not isinstance(city, dict) and not paths:
        paths = ["city"]
    if paths:
        return "validation", paths
    tz = _whole_int(merged["timezone"])
    if tz is None or abs(tz) > 64800:
        return "conversion", None
    cloud = _whole_int(merged["clouds"]["all"])
    sea, grnd = _whole_int(merged["main"]["sea_level"]), _whole_int(merged["main"]["grnd_level"])
    if cloud is None or sea is None or grnd is None:
        return "conversion", None
    slot_utc = dt.datetime.strptime(merged["dt_txt"], "%Y-%m-%d %H:%M:%S")
    fdt = slot_utc + dt.timedelta(seconds=tz)
    w = merged["wind"]
    return "kept", (
        f"{merged['name']}_{merged['country']}_{merged['id']}", _local(merged["dt"], tz), _midnight(fdt), fdt,
        merged["name"], merged["id"], merged["country"], tz, _dec(w.get("speed")), _dec(w.get("deg")), cloud,
        *[_dec(merged["main"][m]) for m in MAIN], sea, grnd,
    )


def run(responses):
    """(kept_observations, kept_forecasts, rejects) from (request_id, feed, status, body) rows."""
    obs, fc, rejects = [], [], []
    for request_id, feed, status, body in responses:
        if status != 200:
            rejects.append((feed, request_id, None, "http"))
            continue
        ok, env = loads_strict(body)
        if not ok:
            rejects.append((feed, request_id, None, "parse"))
            continue
        items = env.get("list") if isinstance(env, dict) else None
        if not isinstance(items, list):
            continue
        city = env.get("city") if feed == "forecast" else None
        for pos, rec in enumerate(items):
            stage, out = observation_row(rec) if feed == "current_weather" else forecast_row(city, rec)
            if stage == "kept":
                (obs if feed == "current_weather" else fc).append(out)
            else:
                rejects.append((feed, request_id, pos, stage))
    return obs, fc, rejects
