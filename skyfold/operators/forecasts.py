"""Forecast quality: errors, skill, revisions and as-of pairing with observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.time import local_instant_micros, ntz_seconds, run_id_micros
from skyfold.operators.climate import city_daily_means
from skyfold.operators.reports import AsOf, completed, mean

SLOT_SECONDS = 10800
DAY_MICROS = 86_400_000_000


def city_daily_forecast_means(forecasts: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        completed(forecasts, "forecast_date", as_of)
        .groupBy("city_id", F.col("forecast_date").alias("date"))
        .agg(mean("temp").alias("forecast_mean"))
        .where(F.col("forecast_mean").isNotNull())
    )


def forecast_bias_model(
    observations: DataFrame, forecasts: DataFrame, as_of: AsOf = None, min_days: int = 3
) -> DataFrame:
    """Least-squares line from daily mean forecast (x) to daily mean observed (y) per city."""
    pairs = city_daily_forecast_means(forecasts, as_of).join(
        city_daily_means(observations, as_of), ["city_id", "date"]
    )
    x, y = F.col("forecast_mean"), F.col("daily_mean")
    fit = pairs.groupBy("city_id").agg(
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.count(F.lit(1)).alias("n_days"),
    )
    slope = F.col("cxy") / F.col("vx")
    return fit.where((F.col("n_days") >= min_days) & (F.col("vx") > 0)).select(
        "city_id",
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        "n_days",
    )


def forecast_skill_vs_persistence(
    observations: DataFrame, forecasts: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Mean absolute error of daily mean forecasts against persistence per city."""
    obs = city_daily_means(observations, as_of)
    w = Window.partitionBy("city_id").orderBy("date")
    obs = obs.select(
        "city_id",
        "date",
        F.col("daily_mean").alias("o"),
        F.lag("daily_mean").over(w).alias("o_prev"),
        F.lag("date").over(w).alias("prev_date"),
    ).where(F.col("prev_date") == F.timestamp_add("DAY", F.lit(-1), F.col("date")))
    days = obs.join(city_daily_forecast_means(forecasts, as_of), ["city_id", "date"])
    agg = days.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("forecast_mean") - F.col("o"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("o_prev") - F.col("o"))).alias("mae_persistence"),
    )
    skill = F.when(F.col("mae_persistence") != 0, 1 - F.col("mae_forecast") / F.col("mae_persistence"))
    return agg.withColumn("skill", skill)


def forecast_lead_time_error(
    observations: DataFrame, forecasts: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Mean absolute error of forecast temps by whole days between run and slot."""
    observed = completed(observations, "date", as_of).groupBy("gen_city_id", "date").agg(
        mean("temp").alias("m")
    ).where(F.col("m").isNotNull())
    slot = local_instant_micros(F.col("forecast_date_time"), F.col("timezone"))
    lead = F.floor((slot - run_id_micros(F.col("run_id"))) / DAY_MICROS).cast("int")
    fc = (
        completed(forecasts, "forecast_date", as_of)
        .where(F.col("temp").isNotNull())
        .select("gen_city_id", F.col("forecast_date").alias("date"), "temp", lead.alias("lead_day"))
        .where(F.col("lead_day") >= 0)
    )
    err = F.abs(F.col("temp").cast("double") - F.col("m"))
    return fc.join(observed, ["gen_city_id", "date"]).groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_abs_error")
    )


def forecast_bias_by_lead(
    observations: DataFrame, forecasts: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Mean signed forecast error per city and lead day (forecast minus observed daily mean).

    A positive bias means forecasts run warm; comparing lead days shows
    whether the bias grows the further ahead a forecast was loaded.
    """
    observed = completed(observations, "date", as_of).groupBy("gen_city_id", "date").agg(
        mean("temp").alias("m")
    ).where(F.col("m").isNotNull())
    slot = local_instant_micros(F.col("forecast_date_time"), F.col("timezone"))
    lead = F.floor((slot - run_id_micros(F.col("run_id"))) / DAY_MICROS).cast("int")
    fc = (
        completed(forecasts, "forecast_date", as_of)
        .where(F.col("temp").isNotNull())
        .select("city_id", "gen_city_id", F.col("forecast_date").alias("date"), "temp", lead.alias("lead_day"))
        .where(F.col("lead_day") >= 0)
    )
    err = F.col("temp").cast("double") - F.col("m")
    return fc.join(observed, ["gen_city_id", "date"]).groupBy("city_id", "lead_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
    )


def forecast_run_coverage(forecasts: DataFrame) -> DataFrame:
    """Forecast runs loaded per city and UTC day of the run, with the longest gap between runs.

    A gap is between consecutive run instants of the same city on that day;
    ``max_gap_hours`` is null for a day with a single run.  The window runs
    over distinct runs of one city-day, never over raw slot rows.
    """
    runs = forecasts.select("city_id", "run_id").distinct().withColumn(
        "run_us", run_id_micros(F.col("run_id"))
    )
    utc = F.timestamp_add("MICROSECOND", F.col("run_us"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    runs = runs.withColumn("day", utc.cast("date").cast("timestamp_ntz"))
    w = Window.partitionBy("city_id", "day").orderBy("run_us")
    gaps = runs.withColumn("gap", F.col("run_us") - F.lag("run_us").over(w))
    return gaps.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("n_runs"),
        (F.max("gap") / 3_600_000_000.0).alias("max_gap_hours"),
    )


def latest_forecast_per_slot(forecasts: DataFrame) -> DataFrame:
    """Most recently loaded forecast of each city and slot time."""
    return forecasts.groupBy("city_id", "forecast_date_time").agg(
        F.max("run_id").alias("run_id"),
        F.max_by("temp", "run_id").alias("temp"),
        F.countDistinct("run_id").alias("n_runs"),
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Spread of the temps forecast for each city and slot across runs."""
    return forecasts.groupBy("city_id", "forecast_date_time").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    ).withColumn("spread", (F.col("max_temp") - F.col("min_temp")).cast("decimal(18,6)"))


def asof_forecast_pairs(
    observations: DataFrame, forecasts: DataFrame, window_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Pair each observation with the forecast known beforehand for the slot before it.

    Two as-of steps, neither of which enumerates pairs:

    1. The slot is the city's greatest forecast time in ``[t - window, t]``:
       an equi-join on ``(city_id, bucket)`` with ``window``-wide buckets, an
       observation probing its own bucket and the previous one, against the
       distinct slot times (a handful per bucket).
    2. The run is the latest one started before the observation: observations
       and the slot's forecast rows share one window partition per
       ``(city_id, slot)``, ordered by instant, and each observation takes the
       last forecast row before it.

    The result depends only on ``(city_id, date_time, timezone, temp)``, so
    it is computed once per distinct key and repeated for repeated rows.
    """
    keys = (
        observations.where(F.col("temp").isNotNull())
        .groupBy("city_id", "date_time", "timezone", "temp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("o_s", ntz_seconds(F.col("date_time")))
    )
    probes = keys.withColumn(
        "bucket",
        F.explode(
            F.array(
                F.floor(F.col("o_s") / window_seconds),
                F.floor(F.col("o_s") / window_seconds) - 1,
            )
        ),
    )
    slots = (
        forecasts.select("city_id", F.col("forecast_date_time").alias("slot"))
        .distinct()
        .withColumn("s_s", ntz_seconds(F.col("slot")))
        .withColumn("bucket", F.floor(F.col("s_s") / window_seconds))
    )
    key_cols = ["city_id", "date_time", "timezone", "temp", "copies"]
    chosen = (
        probes.join(slots, ["city_id", "bucket"])
        .where(F.col("s_s").between(F.col("o_s") - window_seconds, F.col("o_s")))
        .groupBy(*key_cols)
        .agg(F.max("slot").alias("slot"))
    )
    obs_side = chosen.select(
        "city_id", "slot",
        local_instant_micros(F.col("date_time"), F.col("timezone")).alias("at"),
        F.lit(1).alias("is_obs"),
        *[F.col(c) for c in key_cols if c != "city_id"],
        F.lit(None).cast("struct<run_id:string,forecast:decimal(18,6)>").alias("run"),
    )
    run_side = forecasts.select(
        "city_id",
        F.col("forecast_date_time").alias("slot"),
        run_id_micros(F.col("run_id")).alias("at"),
        F.lit(0).alias("is_obs"),
        F.lit(None).cast("timestamp_ntz").alias("date_time"),
        F.lit(None).cast("int").alias("timezone"),
        F.lit(None).cast("decimal(18,6)").alias("temp"),
        F.lit(None).cast("long").alias("copies"),
        F.struct("run_id", F.col("temp").alias("forecast")).alias("run"),
    )
    # At equal instants the observation sorts first: a run must start strictly before it.
    w = (
        Window.partitionBy("city_id", "slot")
        .orderBy(F.col("at"), F.col("is_obs").desc(), F.col("run.run_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    paired = (
        obs_side.unionByName(run_side)
        .withColumn("known", F.last("run", ignorenulls=True).over(w))
        .where((F.col("is_obs") == 1) & F.col("known").isNotNull())
    )
    return paired.select(
        "city_id",
        "date_time",
        F.col("temp").alias("observed"),
        "slot",
        F.col("known.run_id").alias("run_id"),
        F.col("known.forecast").alias("forecast"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


# Reference SQL (DuckDB) for this module's queries.
FORECAST_REVISIONS_SQL = """
SELECT city_id, forecast_date_time, count(DISTINCT run_id) AS n_runs, min(temp) AS min_temp,
       max(temp) AS max_temp, max(temp) - min(temp) AS spread
FROM forecast_facts GROUP BY city_id, forecast_date_time
"""

FORECAST_BIAS_MODEL_SQL = """
WITH o AS (SELECT city_id, date, avg(temp)::DOUBLE AS y FROM observation_facts
           WHERE date < current_date GROUP BY ALL HAVING count(temp) > 0),
f AS (SELECT city_id, forecast_date AS date, avg(temp)::DOUBLE AS x FROM forecast_facts
      WHERE forecast_date < current_date GROUP BY ALL HAVING count(temp) > 0),
p AS (SELECT * FROM o JOIN f USING (city_id, date))
SELECT city_id, avg(y) - regr_slope(y, x) * avg(x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n_days
FROM p GROUP BY city_id HAVING count(*) >= 3 AND var_pop(x) > 0
"""

FORECAST_SKILL_VS_PERSISTENCE_SQL = """
WITH o AS (SELECT city_id, date, avg(temp)::DOUBLE AS m FROM observation_facts
           WHERE date < current_date GROUP BY ALL HAVING count(temp) > 0),
f AS (SELECT city_id, forecast_date AS date, avg(temp)::DOUBLE AS m FROM forecast_facts
      WHERE forecast_date < current_date GROUP BY ALL HAVING count(temp) > 0),
d AS (SELECT o.city_id, abs(f.m - o.m) AS ef, abs(p.m - o.m) AS ep
      FROM o JOIN o p ON p.city_id = o.city_id AND p.date = o.date - INTERVAL 1 DAY
      JOIN f ON f.city_id = o.city_id AND f.date = o.date)
SELECT city_id, count(*) AS n_days, avg(ef) AS mae_forecast, avg(ep) AS mae_persistence,
       CASE WHEN avg(ep) = 0 THEN NULL ELSE 1 - avg(ef) / avg(ep) END AS skill
FROM d GROUP BY city_id
"""

FORECAST_LEAD_TIME_ERROR_SQL = """
WITH o AS (SELECT gen_city_id, date, avg(temp)::DOUBLE AS m FROM observation_facts
           WHERE date < current_date GROUP BY ALL HAVING count(temp) > 0),
f AS (SELECT gen_city_id, forecast_date AS date, temp,
             floor(((epoch_us(forecast_date_time) - timezone::BIGINT * 1000000)
                    - epoch_us(strptime(run_id, '%Y%m%dT%H%M%S%g'))) / 86400000000)::INT AS lead_day
      FROM forecast_facts WHERE temp IS NOT NULL AND forecast_date < current_date)
SELECT lead_day, count(*) AS n, avg(abs(temp::DOUBLE - m)) AS mean_abs_error
FROM f JOIN o USING (gen_city_id, date) WHERE lead_day >= 0 GROUP BY lead_day
"""

FORECAST_BIAS_BY_LEAD_SQL = """
WITH o AS (SELECT gen_city_id, date, avg(temp)::DOUBLE AS m FROM observation_facts
           WHERE date < current_date GROUP BY ALL HAVING count(temp) > 0),
f AS (SELECT city_id, gen_city_id, forecast_date AS date, temp,
             floor(((epoch_us(forecast_date_time) - timezone::BIGINT * 1000000)
                    - epoch_us(strptime(run_id, '%Y%m%dT%H%M%S%g'))) / 86400000000)::INT AS lead_day
      FROM forecast_facts WHERE temp IS NOT NULL AND forecast_date < current_date)
SELECT city_id, lead_day, count(*) AS n, avg(temp::DOUBLE - m) AS mean_error, avg(abs(temp::DOUBLE - m)) AS mean_abs_error
FROM f JOIN o USING (gen_city_id, date) WHERE lead_day >= 0 GROUP BY city_id, lead_day
"""

FORECAST_RUN_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT city_id, run_id, strptime(run_id, '%Y%m%dT%H%M%S%g') AS t FROM forecast_facts),
g AS (SELECT city_id, date_trunc('day', t) AS day,
             epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY city_id, date_trunc('day', t) ORDER BY t) AS gap FROM r)
SELECT city_id, day, count(*) AS n_runs, max(gap) / 3600000000.0 AS max_gap_hours FROM g GROUP BY city_id, day
"""
