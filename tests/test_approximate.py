"""Approximate queries stay within their stated bounds of the exact answers."""

import collections
import math

from pyspark.sql import functions as F

from skyfold.operators import climate
from skyfold.sources.tables import read_table


def test_quantiles_within_rank_bound(spark, tables_dir):
    obs = read_table(spark, tables_dir, "observation_facts")
    temps = collections.defaultdict(list)
    for r in obs.where("temp is not null").select("city_id", "temp").collect():
        temps[r.city_id].append(r.temp)
    for r in climate.approx_temperature_quantiles(obs).collect():
        vals = sorted(temps[r.city_id])
        n = len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_cities_within_bound(spark, tables_dir):
    obs = read_table(spark, tables_dir, "observation_facts")
    exact = {r.date: r.n for r in obs.groupBy("date").agg(F.countDistinct("city_id").alias("n")).collect()}
    for r in climate.approx_distinct_cities_per_day(obs).collect():
        assert abs(r.n_cities - exact[r.date]) <= max(0.05 * exact[r.date], 2)


def test_top_cities(spark, tables_dir):
    obs = read_table(spark, tables_dir, "observation_facts")
    total = obs.count()
    counts = {r.city_id: r["count"] for r in obs.groupBy("city_id").count().collect()}
    got = {r.city_id: r.n_rows for r in climate.approx_top_cities(obs).collect()}
    assert {c for c, f in counts.items() if f >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total and abs(n - counts[c]) <= 0.001 * total for c, n in got.items())
