"""Compare query results as multisets, numbers within a tolerance, arrays unordered."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (Decimal, int)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        return tuple(sorted(items, key=lambda x: (x is not None, repr(type(x)), x if x is not None else 0)))
    return v


def rows(values) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in values)


def _key(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(a, b) -> bool:
    return all(
        x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
        for x, y in zip(a, b)
    )


def assert_same(actual, expected, label: str = "") -> None:
    """Equal as multisets; floats match within a relative 1e-9."""
    a, e = rows(actual), rows(expected)
    only_a, only_e = a - e, e - a
    groups = collections.defaultdict(lambda: ([], []))
    for r, n in only_a.items():
        groups[_key(r)][0].extend([r] * n)
    for r, n in only_e.items():
        groups[_key(r)][1].extend([r] * n)
    only_a, only_e = collections.Counter(), collections.Counter()
    for ra, re_ in groups.values():
        ra.sort(key=repr)
        re_.sort(key=repr)
        if len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)):
            continue
        only_a.update(ra)
        only_e.update(re_)
    if only_a or only_e:
        msg = [f"{label}: {sum(only_a.values())} rows only in result, {sum(only_e.values())} only expected"]
        msg += [f"  result:   {r}" for r in list(only_a)[:3]]
        msg += [f"  expected: {r}" for r in list(only_e)[:3]]
        raise AssertionError("\n".join(msg))


def duckdb_rows(tables_dir: str, sql: str, tables: tuple[str, ...]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
