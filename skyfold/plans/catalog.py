"""The fact and report tables declared in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from skyfold import schemas

TABLES: dict[str, T.StructType] = {
    "current_weather": schemas.OBSERVATION_FACT_SCHEMA,
    "forecast": schemas.FORECAST_FACT_SCHEMA,
    "average_daily_temperature": schemas.AVERAGE_DAILY_TEMPERATURE_SCHEMA,
    "latest_weather": schemas.OBSERVATION_SCHEMA,
    "daily_temperature": schemas.DAILY_TEMPERATURE_SCHEMA,
}

# Day-partitioned tables: the partition column is the DATE of this column.
DAY_COLUMN = {"current_weather": "date", "forecast": "forecast_date",
              "average_daily_temperature": "date", "daily_temperature": "date"}


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, location: str | None, database: str | None = None) -> list[str]:
    """Declare the five tables as Parquet tables under ``location`` (idempotent).

    Without a location the database keeps them, and dropped days lose their files.

    Fact tables and daily reports carry a ``day`` partition column so that
    filters on the day prune files; ``latest_weather`` is a plain snapshot.
    """
    names = []
    for name, schema in TABLES.items():
        full = f"{database}.{name}" if database else name
        cols = ddl(schema)
        part = ""
        if name in DAY_COLUMN:
            cols += ", `day` date"
            part = " PARTITIONED BY (day)"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet{part}"
            + (f" LOCATION '{location.rstrip('/')}/{name}'" if location else "")
        )
        names.append(full)
    return names
