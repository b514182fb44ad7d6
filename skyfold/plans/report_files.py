"""Both daily reports as dated files, for readers who want a few days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import schemas, session
from skyfold.operators import reports
from skyfold.operators.reports import AsOf
from skyfold.plans import storage
from skyfold.sources import dated_files
from skyfold.sources.tables import forecasts, observations

SCHEMAS = {
    "average_daily_temperature": schemas.AVERAGE_DAILY_TEMPERATURE_SCHEMA,
    "daily_temperature": schemas.DAILY_TEMPERATURE_SCHEMA,
}


def dated_report_files(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, file_rows: int = dated_files.FILE_ROWS, root: str | None = None
) -> DataFrame:
    """Write both reports in date order and list their files."""
    root, seen = root or session.new_work_dir(spark, "dated-reports"), observations(spark, tables_dir)
    computed = {
        "average_daily_temperature": reports.average_daily_temperature(seen, as_of),
        "daily_temperature": reports.daily_temperature(seen, forecasts(spark, tables_dir), as_of),
    }
    out = None
    for name, rows in computed.items():
        landed, work = storage.land(spark, rows, name)
        dated_files.write_dated(spark, landed, "gen_city_id", f"{root}/{name}", file_rows)
        session.delete_own_path(spark, work)
        files = dated_files.file_summary(dated_files.read_dated(spark, f"{root}/{name}", SCHEMAS[name]))
        files = files.select(F.lit(name).alias("report"), *files.columns)
        out = files if out is None else out.unionByName(files)
    return out
