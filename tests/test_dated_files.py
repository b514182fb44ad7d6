"""Reports in files of equal size: every row once, dates in order, few files for few days."""

import datetime as dt

import pytest

from skyfold import schemas, session
from skyfold.sources import dated_files


def test_few_days_open_few_files(spark):
    """Made-up report: one day holds a third of all rows."""
    rows = spark.range(900).selectExpr(
        "concat('city-', id) AS gen_city_id",
        "CAST(date_add(DATE'2025-01-01', CAST(if(id % 3 = 0, 40, id % 90) AS INT)) AS TIMESTAMP_NTZ) AS date", "CAST(id AS DOUBLE) AS average_temp",
    )
    path = session.new_work_dir(spark, "test-days") + "/report"
    dated_files.write_dated(spark, rows, "gen_city_id", path, 50)
    day, schema = dt.date(2025, 1, 6), schemas.AVERAGE_DAILY_TEMPERATURE_SCHEMA
    few = dated_files.read_dated(spark, path, schema, day, day)
    assert few.count() == rows.where("date = '2025-01-06'").count() > 0
    opened = few.selectExpr("_metadata.file_path").distinct().count()
    assert opened <= 2 and "PartitionFilters: [isnotnull(last_date" in few._jdf.queryExecution().toString()
    stored = dated_files.read_dated(spark, path, schema)
    for file in stored.select("file_no").distinct().collect()[:3]:
        dates = [r.date for r in stored.where(f"file_no = {file.file_no}").collect()]
        assert dates == sorted(dates) and len(dates) == 50


def test_report_without_rows_has_no_file(spark):
    path, schema = session.new_work_dir(spark, "test-none") + "/report", schemas.AVERAGE_DAILY_TEMPERATURE_SCHEMA
    dated_files.write_dated(spark, spark.createDataFrame([], schema), "gen_city_id", path)
    assert dated_files.file_summary(dated_files.read_dated(spark, path, schema)).count() == 0
