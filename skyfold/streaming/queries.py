"""Streaming jobs over a folder of tables, run to completion and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold import session
from skyfold.operators import ingest
from skyfold.plans import storage
from skyfold.streaming import jobs


def _src(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_observation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_work_dir(spark, "stream-observations")
    jobs.stream_extract(spark, _src(tables_dir, "responses"), ingest.OBSERVATION_FEED, f"{root}/out", f"{root}/checkpoint")
    return jobs.read_stream_output(spark, f"{root}/out")


def stream_forecast_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_work_dir(spark, "stream-forecasts")
    jobs.stream_extract(spark, _src(tables_dir, "responses"), ingest.FORECAST_FEED, f"{root}/out", f"{root}/checkpoint")
    return jobs.read_stream_output(spark, f"{root}/out")


def stream_latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_work_dir(spark, "stream-latest")
    jobs.stream_latest_weather(spark, _src(tables_dir, "observation_facts"), f"{root}/snapshot", f"{root}/checkpoint")
    return storage.read_snapshot(spark, f"{root}/snapshot")


def stream_hourly_response_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_work_dir(spark, "stream-hourly")
    jobs.stream_hourly_response_counts(spark, _src(tables_dir, "responses"), f"{root}/report", f"{root}/checkpoint")
    return storage.read_snapshot(spark, f"{root}/report")
