"""Cities that change their clocks: when their UTC offset changed and which days it shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.time import local_instant_micros, local_midnight, seconds_to_ntz

_DAY = 86_400_000_000


def _instant() -> Column:
    return local_instant_micros(F.col("date_time"), F.col("timezone"))


def city_offset_changes(observations: DataFrame) -> DataFrame:
    """Local days on which a city's reported UTC offset changed, with the old and new offsets.

    Each city-day is first summarised by its opening and closing offset, in the
    order of instants (local time repeats an hour when clocks go back), so the
    window over days runs on one row per city and day.  A change inside a day
    and one since the previous observed day are both reported.
    """
    moment = F.struct(_instant().alias("at"), "timezone")
    daily = observations.groupBy("city_id", "date").agg(
        F.min(moment)["timezone"].alias("opening"), F.max(moment)["timezone"].alias("closing")
    )
    days = daily.withColumn("previous", F.lag("closing").over(Window.partitionBy("city_id").orderBy("date")))
    between = days.where(F.col("previous") != F.col("opening")).select(
        "city_id", "date", F.col("previous").alias("old_offset"), F.col("opening").alias("new_offset")
    )
    within = days.where(F.col("opening") != F.col("closing")).select(
        "city_id", "date", F.col("opening").alias("old_offset"), F.col("closing").alias("new_offset")
    )
    return between.unionByName(within)


def _other(step: Column, timezone: Column) -> Column:
    """The greatest offset of an instant that differs from ``timezone``, with the instant; null if there is none."""
    found = F.when(step["top"] != timezone, step["top"]).otherwise(step["next"])
    return F.when(found.isNotNull(), F.struct(step["at"].alias("at"), found.alias("timezone")))


def offset_change_gaps(observations: DataFrame) -> DataFrame:
    """Observations that lie on another local day than they would at the city's previous offset.

    The previous offset is that of the latest earlier observation with a
    different one.  Either the instant just before has it, or that instant has
    only the row's own offset and shares its answer, so one step back and the
    last answer found are enough.  Both are looked up within a day of a city
    and then carried from day to day, so no city is sorted in one task.
    """
    rows = observations.withColumn("at", _instant())
    offsets = F.sort_array(F.collect_set("timezone"), asc=False)
    steps = rows.groupBy("city_id", "at").agg(offsets.alias("offsets")).select(
        "city_id", F.floor(F.col("at") / _DAY).alias("bucket"),
        F.struct("at", F.get("offsets", F.lit(0)).alias("top"), F.get("offsets", F.lit(1)).alias("next")).alias("step"),
    )
    inside = Window.partitionBy("city_id", "bucket").orderBy("step.at")
    earlier = Window.partitionBy("city_id").orderBy("bucket")

    ends = steps.groupBy("city_id", "bucket").agg(F.max("step").alias("end"))
    ends = ends.select("city_id", "bucket", F.lag("end").over(earlier).alias("end"))
    steps = steps.withColumn("before", F.lag("step").over(inside)).join(ends, ["city_id", "bucket"])
    steps = steps.withColumn("before", F.coalesce("before", "end")).withColumn("found", _other(F.col("before"), F.col("step.top")))

    # "found" rises with time, so a day's greatest is its last.
    last = steps.groupBy("city_id", "bucket").agg(F.max("found").alias("carried"))
    so_far = earlier.rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("city_id", "bucket", F.last("carried", ignorenulls=True).over(so_far).alias("carried"))
    known = F.last("found", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("known", known).join(last, ["city_id", "bucket"]).select(
        "city_id", F.col("step.at").alias("at"), "before", F.coalesce("known", "carried").alias("known")
    )

    prior = F.coalesce(_other(F.col("before"), F.col("timezone")), F.col("known"))
    seconds = lambda micros: F.floor(micros / 1_000_000)
    return rows.join(steps, ["city_id", "at"]).withColumn("prior", prior).select(
        "city_id", "gen_city_id", "date_time", "timezone", local_midnight(F.col("date_time")).alias("date"),
        F.col("prior.timezone").alias("prior_timezone"),
        local_midnight(seconds_to_ntz(seconds(F.col("at")) + F.col("prior.timezone"))).alias("prior_date"),
        F.timestamp_add("MICROSECOND", F.col("prior.at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("prior_until"),
        "run_id",
    ).where("date != prior_date")


# Reference SQL (DuckDB) for this module's queries.
CITY_OFFSET_CHANGES_SQL = """
WITH r AS (SELECT *, (epoch_us(date_time) - timezone::BIGINT * 1000000)::HUGEINT * 1000000 + timezone AS moment
           FROM clock_change_observations),
d AS (SELECT city_id, date, arg_min(timezone, moment) AS opening, arg_max(timezone, moment) AS closing
      FROM r GROUP BY city_id, date),
p AS (SELECT *, lag(closing) OVER (PARTITION BY city_id ORDER BY date) AS previous FROM d)
SELECT city_id, date, previous AS old_offset, opening AS new_offset FROM p WHERE previous <> opening
UNION ALL
SELECT city_id, date, opening, closing FROM p WHERE opening <> closing
"""

OFFSET_CHANGE_GAPS_SQL = """
WITH r AS (SELECT *, date_time - to_seconds(timezone) AS moment FROM clock_change_observations),
k AS (SELECT DISTINCT city_id, moment, timezone FROM r),
p AS (SELECT a.city_id, a.moment, a.timezone, max((b.moment, b.timezone)) AS prior
      FROM k a JOIN k b ON a.city_id = b.city_id AND b.moment < a.moment AND b.timezone <> a.timezone GROUP BY ALL),
q AS (SELECT r.city_id, gen_city_id, date_time, r.timezone, date_trunc('day', date_time)::TIMESTAMP AS date,
             prior[2] AS prior_timezone, date_trunc('day', r.moment + to_seconds(prior[2]))::TIMESTAMP AS prior_date,
             prior[1] AS prior_until, run_id
      FROM r JOIN p ON r.city_id = p.city_id AND r.moment = p.moment AND r.timezone = p.timezone)
SELECT * FROM q WHERE date <> prior_date
"""
