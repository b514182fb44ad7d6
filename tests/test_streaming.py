"""Streams resume across restarts and late files without loss or repeats."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from skyfold import session
from skyfold.operators import extract
from skyfold.schemas import OBSERVATION_FACT_SCHEMA
from skyfold.sources.tables import read_table
from skyfold.streaming import jobs
from tests.compare import assert_same


def _land_in_parts(df, folder, key, parts):
    """Write ``df`` to ``folder`` as ``parts`` files in order of ``key``, one append each."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for hi in bounds + [None]:
        part = df
        if lo is not None:
            part = part.where(F.col(key) > lo)
        if hi is not None:
            part = part.where(F.col(key) <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
        lo = hi


def test_observation_stream_resumes(spark, tables_dir):
    resp = read_table(spark, tables_dir, "responses")
    root = session.new_work_dir(spark, "test-stream")
    src = f"{root}/source"
    ids = resp.select(F.col("request_id").cast("double").alias("k"), "*")
    first, rest = ids.where("request_id <= 7000100"), ids.where("request_id > 7000100")
    _land_in_parts(first.drop("k"), src, "request_id", 2)
    jobs.stream_extract(spark, src, "current_weather", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    jobs.stream_extract(spark, src, "current_weather", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    _land_in_parts(rest.drop("k"), src, "request_id", 2)
    jobs.stream_extract(spark, src, "current_weather", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    assert_same(jobs.read_stream_output(spark, f"{root}/out").collect(),
                extract.observation_extract(resp).collect(), "facts")
    rej = jobs.read_stream_output(spark, f"{root}/out", "rejects")
    assert rej.count() == extract.rejects(resp).where("feed = 'current_weather'").count()


def test_daily_average_gains_days_as_they_end(spark, tmp_path):
    """A row that arrives on its own day shows in the report once that day is over."""
    when = datetime.datetime(2025, 10, 1, 12)
    day = when.replace(hour=0)
    row = {"gen_city_id": "a_b_1", "date": day, "date_time": when, "temp": Decimal("4"), "run_id": "20251001T120000000"}
    rows = [tuple(row.get(f.name) for f in OBSERVATION_FACT_SCHEMA)]
    spark.createDataFrame(rows, OBSERVATION_FACT_SCHEMA).write.parquet(f"{tmp_path}/in")
    jobs.stream_daily_average(spark, f"{tmp_path}/in", f"{tmp_path}/report", f"{tmp_path}/ckpt")
    assert jobs.read_completed(spark, f"{tmp_path}/report", "2025-10-01").count() == 0
    assert jobs.read_completed(spark, f"{tmp_path}/report", "2025-10-02").first().average_temp == 4
