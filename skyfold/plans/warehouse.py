"""The five tables by name: facts appended run by run, reports kept right, runs withdrawn.

Facts and daily reports are partitioned by day, so a run rewrites only report days
that it touches or that were completed since.  Before facts change, the days at stake
are noted on the report table; a run that stops halfway leaves the note, and the next
one mends those days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import renames, reports
from skyfold.operators.reports import AsOf
from skyfold.plans import catalog, storage

FACTS = ("current_weather", "forecast")
#: Properties of the report table: days that must be computed again, and the first day that wasn't over.
_STALE, _OPEN = "skyfold.stale_days", "skyfold.open_from"


def open_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and its five tables where they don't exist yet."""
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{place}")
    catalog.create_tables(spark, None, database)


def _days(rows: DataFrame) -> set[dt.date]:
    """The different days of a table: as many as the calendar has."""
    return {r["day"] for r in rows.select("day").distinct().collect()}


def _of_days(table: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    return table.where(F.col("day").isin(sorted(days)))


def _property(spark: SparkSession, table: str, name: str) -> str:
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == name).first()
    return found["value"] if found else ""


def _stale_days(spark: SparkSession, table: str) -> set[dt.date]:
    return {dt.date.fromisoformat(d) for d in _property(spark, table, _STALE).split(",") if d}


def _note(spark: SparkSession, table: str, days: set[dt.date]) -> None:
    """Add days to those that must be computed again."""
    text = ",".join(sorted(map(str, days | _stale_days(spark, table))))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_STALE}' = '{text}')")


@contextmanager
def _single_days(spark: SparkSession) -> Iterator[None]:
    """While the block runs, an overwrite replaces only the days that it brings."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days: set[dt.date]) -> None:
    """Make ``rows`` all that a table holds of ``days``; days without rows lose their partition."""
    if not days:
        return
    names = spark.table(table).columns
    day = F.col(catalog.DAY_COLUMN[table.rpartition(".")[2]]).cast("date")
    landed, _ = storage.land(spark, rows.withColumn("day", day).select(names), "table-days")
    with _single_days(spark):
        landed.hint("rebalance", "day").write.insertInto(table, overwrite=True)
    gone = days - _days(landed)
    if gone:
        parts = ", ".join(f"PARTITION (day = DATE'{d}')" for d in sorted(gone))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def swap_snapshot(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Write the new snapshot beside the old one and let the name point to it in one step."""
    database = spark.sql(f"DESCRIBE DATABASE {table.rpartition('.')[0]}").where("info_name = 'Location'").first()["info_value"]
    path = f"{database.rstrip('/')}/snapshots/{table.rpartition('.')[2]}-{uuid.uuid4().hex[:12]}"
    rows.select(spark.table(table).columns).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def _refresh(spark: SparkSession, database: str, as_of: AsOf) -> None:
    """Compute the noted days and those completed since the last time again."""
    average, daily = f"{database}.average_daily_temperature", f"{database}.daily_temperature"
    today = spark.range(1).select(reports.as_of_midnight(as_of).cast("date")).first()[0]
    begun = _property(spark, average, _OPEN)
    low, high = sorted((dt.date.fromisoformat(begun) if begun else dt.date.min, today))
    stored = {dt.date.fromisoformat(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {database}.current_weather").collect()}
    days = _stale_days(spark, average) | {d for d in stored if low <= d < high}
    if days:
        seen = _of_days(spark.table(f"{database}.current_weather"), days)
        expected = _of_days(spark.table(f"{database}.forecast"), days)
        replace_days(spark, average, reports.average_daily_temperature(seen, as_of), days)
        replace_days(spark, daily, reports.daily_temperature(seen, expected, as_of), days)
    spark.sql(f"ALTER TABLE {average} SET TBLPROPERTIES ('{_STALE}' = '', '{_OPEN}' = '{today}')")


def append_runs(spark: SparkSession, database: str, observations: DataFrame, forecasts: DataFrame, as_of: AsOf = None) -> None:
    """Append the fact rows of new runs and bring the three reports up to date.

    A run is appended once: rows of runs that the tables already hold on the
    same days are left out, so a job that stopped can simply run again.
    """
    for name, rows in zip(FACTS, (observations, forecasts)):
        table = f"{database}.{name}"
        new = rows.withColumn("day", F.col(catalog.DAY_COLUMN[name]).cast("date")).select(spark.table(table).columns)
        days = _days(new)
        _note(spark, f"{database}.average_daily_temperature", days)
        known = _of_days(spark.table(table), days).select("run_id").distinct()
        landed, _ = storage.land(spark, new.join(known, "run_id", "left_anti").select(new.columns), "new-facts")
        landed.hint("rebalance", "day").write.insertInto(table)
    _refresh(spark, database, as_of)
    latest = f"{database}.latest_weather"
    fresh = reports.latest_weather(observations)
    swap_snapshot(spark, latest, reports.latest_weather(spark.table(latest).unionByName(fresh)))


def withdraw_runs(spark: SparkSession, database: str, first_run: str, last_run: str, as_of: AsOf = None) -> DataFrame:
    """Take the runs from ``first_run`` to ``last_run`` out of the facts and mend the reports.

    Returns, for each city and completed day that loses observations, how many
    were withdrawn and left and the average temperature before and after.
    Withdrawing the same runs again changes nothing and returns no rows.
    """
    wrong = F.col("run_id").between(first_run, last_run)
    seen = spark.table(f"{database}.current_weather")
    days = {name: _days(spark.table(f"{database}.{name}").where(wrong)) for name in FACTS}
    changes = _of_days(reports.completed(seen, "date", as_of), days[FACTS[0]]).groupBy("gen_city_id", "date").agg(
        F.count_if(wrong).alias("n_withdrawn"), F.count_if(~wrong).alias("n_left"),
        reports.mean("temp").alias("average_before"), reports.mean(F.when(~wrong, F.col("temp"))).alias("average_after"),
    ).where("n_withdrawn > 0")
    changes, _ = storage.land(spark, changes, "withdrawn")
    _note(spark, f"{database}.average_daily_temperature", days[FACTS[0]] | days[FACTS[1]])
    for name in FACTS:
        table = f"{database}.{name}"
        replace_days(spark, table, _of_days(spark.table(table), days[name]).where(~wrong), days[name])
    _refresh(spark, database, as_of)
    if days[FACTS[0]]:
        swap_snapshot(spark, f"{database}.latest_weather", reports.latest_weather(spark.table(f"{database}.current_weather")))
    return changes


def unite_renamed_cities(spark: SparkSession, database: str, as_of: AsOf = None) -> DataFrame:
    """Carry the facts of renamed cities over to their newest key and mend the reports.

    Returns the united days (see ``renames.united_days``).  Only days that hold an old
    key are rewritten; doing it again finds no renamed city with an old key.
    """
    seen, expected = (spark.table(f"{database}.{name}") for name in FACTS)
    keys, _ = storage.land(spark, renames.newest_keys(seen, expected), "newest-keys")
    united, _ = storage.land(spark, renames.united_days(seen, expected, keys, as_of), "united")
    days = {name: _days(renames.with_old_key(spark.table(f"{database}.{name}"), keys)) for name in FACTS}
    _note(spark, f"{database}.average_daily_temperature", days[FACTS[0]] | days[FACTS[1]])
    for name in FACTS:
        table = f"{database}.{name}"
        replace_days(spark, table, renames.with_newest_key(_of_days(spark.table(table), days[name]), keys), days[name])
    _refresh(spark, database, as_of)
    swap_snapshot(spark, f"{database}.latest_weather", reports.latest_weather(spark.table(f"{database}.current_weather")))
    return united


def table_contents(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each of the five tables per city and day."""
    midnight = F.date_trunc("day", "date_time").cast("timestamp_ntz")
    dates = {name: F.col("date") for name in catalog.TABLES} | {"forecast": F.col("forecast_date"), "latest_weather": midnight}
    out = None
    for name, date in dates.items():
        part = spark.table(f"{database}.{name}").groupBy(F.lit(name).alias("table_name"), "gen_city_id", date.alias("date")).agg(F.count("*").alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out
