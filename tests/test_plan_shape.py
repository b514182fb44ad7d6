"""Physical plans keep the intended shape: JVM-only, pruned scans, no extra shuffles."""

import re

import pytest

from skyfold.operators import ingest
from skyfold.sources.tables import read_table
from skyfold.plans import table_queries as tq

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["observation_extract", "forecast_extract", "rejects", "daily_temperature",
                                  "latest_weather", "asof_forecast_pairs", "hourly_interpolated_temperature",
                                  "unnest_forecasts"])
def test_no_python_evaluation(spark, tables_dir, name):
    plan = _plan(getattr(tq, name)(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_extract_scan_is_pruned_and_filtered(spark, tables_dir):
    plan = _plan(tq.observation_extract(spark, tables_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"feed", "status", "body"}
    assert "PushedFilters" in plan and "EqualTo(feed,current_weather)" in plan


def test_daily_temperature_join_reuses_aggregate_partitioning(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(tq.daily_temperature(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("name", ["latest_weather", "dedup_observations", "latest_forecast_per_slot"])
def test_latest_row_is_a_partial_aggregate(spark, tables_dir, name):
    plan = _plan(getattr(tq, name)(spark, tables_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_forecast_records_are_built_once(spark, odd_dir):
    """The city's entries are read once a response, a slot's once, also under a filter on the record."""
    records = ingest.unnest_forecasts(read_table(spark, odd_dir, "responses")).where("record IS NOT NULL")
    assert records._jdf.queryExecution().optimizedPlan().toString().count("map_zip_with(") == 2
