"""Ordered per-city time series without one task per city.

Consecutive points of a city are paired inside day buckets: each bucket
also receives the first point of the city's next non-empty bucket, so a
``lead`` within ``(city, bucket)`` gives every point its successor.  The
largest window partition is then one city-day, however many rows the city
holds overall; the bucket summaries it needs are one row per city and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.time import ntz_seconds, seconds_to_ntz
from skyfold.operators.reports import mean

BUCKET_SECONDS = 86400
GAP_SECONDS = 21600


def next_points(points: DataFrame, key: str, t: str, value: str | None = None) -> DataFrame:
    """Pair each point with its successor in time order within ``key``.

    ``points`` holds distinct ``(key, t)`` with ``t`` in epoch seconds and an
    optional ``value``.  Returns the points with ``next_t`` (and
    ``next_value``), null for a key's last point.
    """
    vals = [value] if value else []
    p = points.withColumn("bucket", F.floor(F.col(t) / BUCKET_SECONDS)).withColumn(
        "carry", F.lit(False)
    )
    firsts = p.groupBy(key, "bucket").agg(
        F.min_by(F.struct(F.col(t), *[F.col(v) for v in vals]), F.col(t)).alias("first")
    )
    wb = Window.partitionBy(key).orderBy("bucket")
    carries = firsts.select(
        key,
        "bucket",
        F.lead("first").over(wb).alias("nxt"),
    ).where(F.col("nxt").isNotNull()).select(
        key,
        "bucket",
        F.col("nxt")[t].alias(t),
        *[F.col("nxt")[v].alias(v) for v in vals],
        F.lit(True).alias("carry"),
    )
    both = p.select(key, "bucket", t, *vals, "carry").unionByName(carries)
    w = Window.partitionBy(key, "bucket").orderBy(t)
    out = both.select(
        key,
        t,
        *vals,
        "carry",
        F.lead(t).over(w).alias("next_t"),
        *[F.lead(v).over(w).alias("next_value") for v in vals],
    )
    return out.where(~F.col("carry")).drop("carry")


def observation_gaps(observations: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches longer than six hours between consecutive observation times of a city."""
    times = (
        observations.select("city_id", ntz_seconds(F.col("date_time")).alias("t"))
        .distinct()
    )
    pairs = next_points(times, "city_id", "t")
    gap = F.col("next_t") - F.col("t")
    return pairs.where(gap > min_gap_seconds).select(
        "city_id",
        seconds_to_ntz(F.col("t")).alias("gap_start"),
        seconds_to_ntz(F.col("next_t")).alias("gap_end"),
        (gap / 3600.0).alias("gap_hours"),
    )


def hourly_interpolated_temperature(observations: DataFrame) -> DataFrame:
    """Whole-hour temperature per city, linear between neighbouring points.

    A point is a distinct ``date_time`` with the mean of its non-null temps.
    Each point emits the whole hours from itself up to (not including) its
    successor; the last point emits itself when it falls on a whole hour.
    """
    points = (
        observations.where(F.col("temp").isNotNull())
        .groupBy("city_id", ntz_seconds(F.col("date_time")).alias("t"))
        .agg(mean("temp").alias("v"))
    )
    pairs = next_points(points, "city_id", "t", "v")
    first_h = F.ceil(F.col("t") / 3600) * 3600
    last_h = F.when(
        F.col("next_t").isNotNull(), F.floor((F.col("next_t") - 1) / 3600) * 3600
    ).otherwise(F.when(F.col("t") % 3600 == 0, F.col("t")))
    hours = F.when(last_h >= first_h, F.sequence(first_h, last_h, F.lit(3600).cast("long")))
    exploded = pairs.select("city_id", "t", "v", "next_t", "next_value", F.explode(hours).alias("h"))
    frac = (F.col("h") - F.col("t")) / (F.col("next_t") - F.col("t"))
    temp = F.when(F.col("h") == F.col("t"), F.col("v")).otherwise(
        F.col("v") + (F.col("next_value") - F.col("v")) * frac
    )
    return exploded.select("city_id", seconds_to_ntz(F.col("h")).alias("hour"), temp.alias("temp"))


# Reference SQL (DuckDB) for the gap report.
OBSERVATION_GAPS_SQL = """
WITH t AS (SELECT DISTINCT city_id, date_time FROM observation_facts),
p AS (SELECT city_id, date_time AS gap_start,
             lead(date_time) OVER (PARTITION BY city_id ORDER BY date_time) AS gap_end FROM t)
SELECT city_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM p WHERE epoch(gap_end) - epoch(gap_start) > 21600
"""
