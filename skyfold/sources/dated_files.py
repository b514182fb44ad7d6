"""Reports as numbered files of equal size in date order.

Each file lies in a folder named by its number and its first and last date, so a read
of a few days opens only the files that can hold them; the rows inside are sorted
too, so Parquet's own statistics narrow the read further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.sources import published

#: Rows of a file: some 40 MB of the widest report.
FILE_ROWS = 100_000
#: A day's rows are counted off in this many parts, so that no day needs one task.
PARTS = 64
_FOLDERS = [T.StructField("file_no", T.LongType()), T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())]


def numbered(rows: DataFrame, key: str, file_rows: int = FILE_ROWS, date_col: str = "date") -> DataFrame:
    """``rows`` with the number of the file that each belongs to, counted in date order.

    ``rows`` is computed twice; ``key`` spreads and orders the rows of one date and,
    with the date, identifies a row.  Only one count for each date and part passes
    through a single task: as many rows as the calendar has days, times PARTS.
    """
    if file_rows < 1:
        raise ValueError("file_rows must be at least 1")
    part = [F.col(date_col), F.col("_part")]
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    counts = dealt.groupBy(*part).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    starts = counts.select(*part, before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy(key)) - 1
    placed = dealt.withColumn("_place", place).join(starts, [date_col, "_part"])
    return placed.select(*rows.columns, F.floor((F.col("_start") + F.col("_place")) / file_rows).alias("file_no"))


def write_dated(spark: SparkSession, rows: DataFrame, key: str, path: str, file_rows: int = FILE_ROWS, date_col: str = "date") -> str:
    """Publish ``rows`` under ``path`` in files of ``file_rows`` rows; only the last may be shorter."""
    files = Window.partitionBy("file_no")
    day = F.col(date_col).cast("date")
    out = numbered(rows, key, file_rows, date_col).select(
        *rows.columns, "file_no", F.min(day).over(files).alias("first_date"), F.max(day).over(files).alias("last_date")
    )
    names = [f.name for f in _FOLDERS]
    out = out.sortWithinPartitions(*names, date_col)
    options = published.ENCRYPTED | {"maxRecordsPerFile": "0"}
    published.publish(spark, path, lambda target: out.write.options(**options).partitionBy(*names).parquet(target))
    return path


def read_dated(spark: SparkSession, path: str, schema: T.StructType, first: dt.date | None = None, last: dt.date | None = None, date_col: str = "date") -> DataFrame:
    """Rows from ``first`` to ``last`` (both included), read from the files whose dates hold them."""
    found = published.data_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    rows = spark.read.schema(T.StructType([*schema.fields, *_FOLDERS])).parquet(found)
    day = F.col(date_col).cast("date")
    if first is not None:
        rows = rows.where((F.col("last_date") >= F.lit(first)) & (day >= F.lit(first)))
    if last is not None:
        rows = rows.where((F.col("first_date") <= F.lit(last)) & (day <= F.lit(last)))
    return rows


def file_summary(rows: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows and dates of every file, counted from what the files hold."""
    return rows.groupBy("file_no").agg(F.count("*").alias("n_rows"), F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
