"""Daily averages that late rows changed after they had been reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_restatements(observations: DataFrame) -> DataFrame:
    """Every run that added rows to a day which the report already held.

    Runs follow each other in the order of their ids, and each reports the days before
    its own UTC date.  All runs are replayed at once: running sums per city and day
    give the average before and after each run, and a day was reported once
    any earlier run began on a later date.
    """
    added = observations.groupBy("gen_city_id", "date", "run_id").agg(
        F.count("*").alias("n_added"), F.sum("temp").alias("total"), F.count("temp").alias("n_temps")
    )
    # A table of days: the first run that began on each, and from there the first that began later than a date.
    began = F.to_date(F.substring("run_id", 1, 8), "yyyyMMdd").cast("timestamp_ntz")
    first_runs = observations.groupBy(began.alias("date")).agg(F.min("run_id").alias("first_run"))
    days = observations.select("date").distinct().join(first_runs, "date", "full")
    later = Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    reported = days.select("date", F.min("first_run").over(later).alias("reported_by"))

    runs = Window.partitionBy("gen_city_id", "date").orderBy("run_id")
    before, after = runs.rowsBetween(Window.unboundedPreceding, -1), runs.rowsBetween(Window.unboundedPreceding, 0)

    def average(rows):
        return F.try_divide(F.sum("total").over(rows).cast("double"), F.sum("n_temps").over(rows))

    totals = added.select(
        "run_id", "gen_city_id", "date", "n_added", average(before).alias("average_before"), average(after).alias("average_after"),
        F.row_number().over(runs).alias("turn"),
    )
    return totals.join(reported, "date").where("turn > 1 AND reported_by < run_id").select(
        "run_id", "gen_city_id", "date", "n_added", "average_before", "average_after"
    )


#: Replays run by run: the report after the run before decides.
REPORT_RESTATEMENTS_SQL = """
WITH runs AS (
    SELECT run_id, lag(strptime(left(run_id, 8), '%Y%m%d')) OVER (ORDER BY run_id) AS reported_before
    FROM (SELECT DISTINCT run_id FROM observation_facts)
), late AS (
    SELECT run_id, gen_city_id, date, count(*) AS n_added
    FROM observation_facts JOIN runs USING (run_id)
    WHERE date < reported_before GROUP BY ALL
)
SELECT l.run_id, l.gen_city_id, l.date, l.n_added,
       CAST(sum(o.temp) FILTER (o.run_id < l.run_id) AS DOUBLE) / nullif(count(o.temp) FILTER (o.run_id < l.run_id), 0) AS average_before,
       CAST(sum(o.temp) AS DOUBLE) / nullif(count(o.temp), 0) AS average_after
FROM late l JOIN observation_facts o ON o.gen_city_id = l.gen_city_id AND o.date = l.date AND o.run_id <= l.run_id
GROUP BY ALL HAVING count(*) FILTER (o.run_id < l.run_id) > 0
"""
