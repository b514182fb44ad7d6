"""Cities whose history is split over several keys because their name changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.time import local_instant_micros
from skyfold.operators.reports import AsOf, completed, mean


def newest_keys(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``city_id`` and ``newest_key`` of every city that the two tables know by several keys.

    The newest key is that of the city's latest observation by instant, then run, then key.
    A city without observations keeps its keys and is left out.
    """
    latest = F.struct(local_instant_micros(F.col("date_time"), F.col("timezone")).alias("at"), "run_id", "gen_city_id")
    seen = observations.groupBy("city_id", "gen_city_id").agg(F.max(latest).alias("latest"))
    known = forecasts.select("city_id", "gen_city_id", F.lit(None).cast(seen.schema["latest"].dataType).alias("latest")).distinct()
    keys = seen.unionByName(known).groupBy("city_id").agg(F.max("latest")["gen_city_id"].alias("newest_key"), F.count_distinct("gen_city_id").alias("n_keys"))
    return keys.where("n_keys > 1 AND newest_key IS NOT NULL").select("city_id", "newest_key")


def with_newest_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the newest key in place of a renamed city's old ones."""
    return rows.join(keys, "city_id", "left").withColumn("gen_city_id", F.coalesce("newest_key", "gen_city_id")).select(rows.columns)


def with_old_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that ``with_newest_key`` changes."""
    return rows.join(keys, "city_id").where("gen_city_id != newest_key").select(rows.columns)


def united_days(observations: DataFrame, forecasts: DataFrame, keys: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Each renamed city's completed days over all its keys: average, rows that change key, forecasts."""
    seen = completed(observations, "date", as_of).join(keys, "city_id").groupBy("city_id", "date").agg(
        F.first("newest_key").alias("gen_city_id"), mean("temp").alias("average_temp"), F.count_if(F.col("gen_city_id") != F.col("newest_key")).alias("n_moved")
    )
    expected = completed(forecasts, "forecast_date", as_of).join(keys, "city_id", "left_semi").groupBy("city_id", F.col("forecast_date").alias("date"))
    return seen.join(expected.agg(F.count("*").alias("n_forecasts")), ["city_id", "date"], "left").fillna(0, ["n_forecasts"])


UNITED_DAYS_SQL = """
WITH names AS (
    SELECT city_id, gen_city_id FROM observation_facts UNION SELECT city_id, gen_city_id FROM forecast_facts
), renamed AS (
    SELECT city_id FROM names GROUP BY city_id HAVING count(*) > 1
), ranked AS (
    SELECT city_id, gen_city_id AS newest_key,
           row_number() OVER (PARTITION BY city_id ORDER BY date_time - to_seconds(timezone) DESC, run_id DESC, gen_city_id DESC) AS place
    FROM observation_facts SEMI JOIN renamed USING (city_id)
)
SELECT city_id, o.date, newest_key AS gen_city_id, CAST(sum(temp) AS DOUBLE) / nullif(count(temp), 0) AS average_temp,
       count(*) FILTER (o.gen_city_id != newest_key) AS n_moved,
       (SELECT count(*) FROM forecast_facts f WHERE f.city_id = o.city_id AND f.forecast_date = o.date) AS n_forecasts
FROM observation_facts o JOIN ranked USING (city_id)
WHERE place = 1 AND o.date < current_date
GROUP BY ALL
"""
