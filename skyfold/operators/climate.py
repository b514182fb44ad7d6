"""Per-city climate statistics over the observation facts.

These group by ``city_id``, so a renamed city's rows count together.  Daily
means are computed first (one row per city and day); windows then run over
that small daily table rather than over raw rows, which keeps a city that
holds a large share of the rows from becoming one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.time import month_start, ntz_micros
from skyfold.operators.reports import AsOf, completed, mean

QUANTILES = (0.05, 0.5, 0.95)
SMOOTHING_ALPHA = 0.3
DEGREE_DAY_BASE = 18.0


def _day_no(col: str = "date"):
    return F.datediff(F.col(col).cast("date"), F.lit("1970-01-01").cast("date"))


def city_daily_means(observations: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Mean non-null temp per city_id and completed day; days without one absent."""
    return (
        completed(observations, "date", as_of)
        .groupBy("city_id", "date")
        .agg(mean("temp").alias("daily_mean"))
        .where(F.col("daily_mean").isNotNull())
    )


def approx_temperature_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of temp per city.

    ``percentile_approx`` merges per-task sketches; relative rank error is
    about 1/accuracy.
    """
    q = F.percentile_approx("temp", list(QUANTILES), accuracy)
    return (
        observations.where(F.col("temp").isNotNull())
        .groupBy("city_id")
        .agg(q.alias("q"))
        .select(
            "city_id",
            F.col("q")[0].cast("decimal(18,6)").alias("p05"),
            F.col("q")[1].cast("decimal(18,6)").alias("p50"),
            F.col("q")[2].cast("decimal(18,6)").alias("p95"),
        )
    )


def approx_distinct_cities_per_day(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cities observed per local day."""
    return observations.groupBy("date").agg(
        F.approx_count_distinct("city_id", rsd).alias("n_cities")
    )


def approx_top_cities(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all observation rows.

    Counts per city are a partial aggregate (one row per city leaves each
    task), and the total is a scalar subquery, so nothing is collected.
    The counts are exact, which is within any approximation bound.
    """
    counts = observations.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = observations.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_rows") >= F.lit(share) * total)


def temperature_outliers(observations: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Rows whose temp lies more than ``z_limit`` population SDs from the city mean.

    The per-city statistics are one row per city; the join to the rows is
    left to adaptive execution, which broadcasts them when they are small.
    """
    rows = observations.where(F.col("temp").isNotNull()).select("city_id", "date_time", "temp")
    stats = rows.groupBy("city_id").agg(
        F.avg(F.col("temp").cast("double")).alias("mu"),
        F.stddev_pop(F.col("temp").cast("double")).alias("sigma"),
    )
    z = (F.col("temp").cast("double") - F.col("mu")) / F.col("sigma")
    return (
        rows.join(stats, "city_id")
        .where((F.col("sigma") > 0) & (F.abs(F.col("temp").cast("double") - F.col("mu")) > F.lit(z_limit) * F.col("sigma")))
        .select("city_id", "date_time", "temp", z.alias("z"))
    )


def temperature_anomaly(observations: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Each completed day's mean against the city's mean of daily means."""
    daily = city_daily_means(observations, as_of)
    w = Window.partitionBy("city_id")
    return daily.select(
        "city_id",
        "date",
        "daily_mean",
        F.avg("daily_mean").over(w).alias("city_mean"),
    ).withColumn("anomaly", F.col("daily_mean") - F.col("city_mean"))


def warm_spell_runs(
    observations: DataFrame, as_of: AsOf = None, threshold: float = 25.0, min_days: int = 3
) -> DataFrame:
    """Maximal runs of consecutive calendar days whose maximum reached ``threshold``.

    Gaps and islands: over warm days only, day number minus rank is constant
    within a run of consecutive dates.
    """
    daily_max = (
        completed(observations, "date", as_of)
        .groupBy("city_id", "date")
        .agg(F.max("temp").alias("day_max"))
        .where(F.col("day_max") >= F.lit(threshold))
        .withColumn("day_no", _day_no())
    )
    w = Window.partitionBy("city_id").orderBy("day_no")
    islands = daily_max.withColumn("grp", F.col("day_no") - F.row_number().over(w))
    return (
        islands.groupBy("city_id", "grp")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("day_max").alias("peak"),
        )
        .where(F.col("days") >= min_days)
        .drop("grp")
    )


def daylight_length(observations: DataFrame) -> DataFrame:
    """Mean minutes from sunrise to sunset per city and local day."""
    minutes = F.timestamp_diff("SECOND", F.col("sunrise"), F.col("sunset")) / 60.0
    return (
        observations.where(F.col("sunrise").isNotNull() & F.col("sunset").isNotNull())
        .groupBy("city_id", "date")
        .agg(F.avg(minutes).alias("daylight_minutes"))
    )


def wind_rose(observations: DataFrame) -> DataFrame:
    """Counts and shares of wind by 45-degree sector and speed band per city."""
    sector = F.floor(F.pmod(F.col("wind_deg") + F.lit(22.5), F.lit(360)) / 45).cast("int")
    speed = F.col("wind_speed")
    band = (
        F.when(speed < 2, 0).when(speed < 5, 1).when(speed < 10, 2).otherwise(3).cast("int")
    )
    counts = (
        observations.where(F.col("wind_speed").isNotNull() & F.col("wind_deg").isNotNull())
        .groupBy("city_id", sector.alias("sector"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("city_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def city_temperature_records(observations: DataFrame) -> DataFrame:
    """Record high and low temp per city with the earliest time each occurred."""
    rows = observations.where(F.col("temp").isNotNull())
    micros = ntz_micros(F.col("date_time"))
    hi = F.max(F.struct(F.col("temp"), (-micros).alias("k"), F.col("date_time")))
    lo = F.min(F.struct(F.col("temp"), micros.alias("k"), F.col("date_time")))
    return rows.groupBy("city_id").agg(hi.alias("hi"), lo.alias("lo")).select(
        "city_id",
        F.col("hi.temp").alias("record_high"),
        F.col("hi.date_time").alias("high_at"),
        F.col("lo.temp").alias("record_low"),
        F.col("lo.date_time").alias("low_at"),
    )


def degree_days(observations: DataFrame, as_of: AsOf = None, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Heating and cooling degree days per city and month from daily means."""
    daily = city_daily_means(observations, as_of)
    return daily.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.sum(F.greatest(F.lit(0.0), F.lit(base) - F.col("daily_mean"))).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), F.col("daily_mean") - F.lit(base))).alias("cdd"),
        F.count(F.lit(1)).alias("n_days"),
    )


def smoothed_daily_temperature(
    observations: DataFrame, as_of: AsOf = None, alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Exponentially smoothed daily means per city, s = a*m + (1-a)*previous s.

    Spark computes the daily means (one row per city and day); the
    recurrence then runs per city over that series with pandas' linear-time
    ``ewm(adjust=False)``, which is exactly this recurrence starting from the
    first day's mean.  A group holds one row per day of one city, so its size
    is bounded by the span of days, never by the number of raw rows.
    """
    daily = city_daily_means(observations, as_of)

    def smooth(pdf):
        pdf = pdf.sort_values("date")
        pdf["smoothed"] = pdf["daily_mean"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["city_id", "date", "daily_mean", "smoothed"]]

    schema = "city_id bigint, date timestamp_ntz, daily_mean double, smoothed double"
    return daily.groupBy("city_id").applyInPandas(smooth, schema)


# Reference SQL (DuckDB) for the exact queries of this module.
_CITY_DAILY = """(SELECT city_id, date, avg(temp)::DOUBLE AS daily_mean FROM observation_facts
      WHERE date < current_date GROUP BY ALL HAVING count(temp) > 0)"""

TEMPERATURE_ANOMALY_SQL = f"""
SELECT city_id, date, daily_mean, avg(daily_mean) OVER (PARTITION BY city_id) AS city_mean,
       daily_mean - avg(daily_mean) OVER (PARTITION BY city_id) AS anomaly
FROM {_CITY_DAILY} d
"""

DEGREE_DAYS_SQL = f"""
SELECT city_id, date_trunc('month', date)::TIMESTAMP AS month,
       sum(greatest(0, 18 - daily_mean)) AS hdd, sum(greatest(0, daily_mean - 18)) AS cdd,
       count(*) AS n_days
FROM {_CITY_DAILY} d GROUP BY ALL
"""

DAYLIGHT_LENGTH_SQL = """
SELECT city_id, date, avg(epoch(sunset) - epoch(sunrise)) / 60.0 AS daylight_minutes
FROM observation_facts WHERE sunrise IS NOT NULL AND sunset IS NOT NULL GROUP BY ALL
"""

WIND_ROSE_SQL = """
WITH r AS (SELECT city_id,
                  floor(((wind_deg + 22.5) % 360 + 360) % 360 / 45)::INT AS sector,
                  (CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1
                        WHEN wind_speed < 10 THEN 2 ELSE 3 END)::INT AS band
           FROM observation_facts WHERE wind_speed IS NOT NULL AND wind_deg IS NOT NULL)
SELECT city_id, sector, band, count(*) AS n,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM r GROUP BY city_id, sector, band
"""

CITY_TEMPERATURE_RECORDS_SQL = """
WITH x AS (SELECT city_id, max(temp) AS hi, min(temp) AS lo FROM observation_facts
           WHERE temp IS NOT NULL GROUP BY city_id)
SELECT x.city_id, x.hi AS record_high,
       (SELECT min(date_time) FROM observation_facts o WHERE o.city_id = x.city_id AND o.temp = x.hi) AS high_at,
       x.lo AS record_low,
       (SELECT min(date_time) FROM observation_facts o WHERE o.city_id = x.city_id AND o.temp = x.lo) AS low_at
FROM x
"""

TEMPERATURE_OUTLIERS_SQL = """
WITH s AS (SELECT city_id, avg(temp::DOUBLE) AS mu, stddev_pop(temp::DOUBLE) AS sigma
           FROM observation_facts WHERE temp IS NOT NULL GROUP BY city_id)
SELECT o.city_id, o.date_time, o.temp, (o.temp::DOUBLE - s.mu) / s.sigma AS z
FROM observation_facts o JOIN s USING (city_id)
WHERE o.temp IS NOT NULL AND s.sigma > 0 AND abs(o.temp::DOUBLE - s.mu) > 4 * s.sigma
"""

WARM_SPELL_RUNS_SQL = """
WITH d AS (SELECT city_id, date, max(temp) AS mx FROM observation_facts
           WHERE date < current_date GROUP BY ALL HAVING max(temp) >= 25),
g AS (SELECT *, date_diff('day', DATE '1970-01-01', date::DATE)
                 - row_number() OVER (PARTITION BY city_id ORDER BY date) AS grp FROM d)
SELECT city_id, min(date) AS first_day, max(date) AS last_day, count(*)::INT AS days, max(mx) AS peak
FROM g GROUP BY city_id, grp HAVING count(*) >= 3
"""

SMOOTHED_DAILY_TEMPERATURE_SQL = f"""
WITH RECURSIVE d AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY date) AS k FROM {_CITY_DAILY} x),
s AS (SELECT city_id, date, daily_mean, daily_mean AS smoothed, k FROM d WHERE k = 1
      UNION ALL
      SELECT d.city_id, d.date, d.daily_mean, 0.3 * d.daily_mean + 0.7 * s.smoothed, d.k
      FROM d JOIN s ON d.city_id = s.city_id AND d.k = s.k + 1)
SELECT city_id, date, daily_mean, smoothed FROM s
"""
