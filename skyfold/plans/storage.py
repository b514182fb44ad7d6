"""Stored tables without a table format: atomic folders, versions and day partitions.

* A folder is published by a mark that follows its last file (see
  ``sources.published``), so readers see all of it or nothing.
* A snapshot (latest conditions, a keyed fact table) is a series of
  ``version=<n>`` folders; a merge writes the next version, readers take the
  newest.  Nothing is deleted.
* Daily reports are partitioned by ``day``; a refresh overwrites only the
  day partitions its rows touch (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import session
from skyfold.sources.published import publish_parquet, published, read_parquet


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in published(spark, root):
        if name.startswith("version="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a snapshot table, or None when there is none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return read_parquet(spark, f"{root.rstrip('/')}/version={versions[-1]}")


def write_snapshot(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Publish ``df`` as the next version of a snapshot table."""
    versions = _versions(spark, root)
    nxt = versions[-1] + 1 if versions else 0
    return publish_parquet(spark, df, f"{root.rstrip('/')}/version={nxt}")


def clear_snapshot(spark: SparkSession, root: str, schema) -> str:
    """Publish an empty next version: the snapshot holds no rows until the next write."""
    return write_snapshot(spark, spark.createDataFrame([], schema), root)


def refresh_days(df: DataFrame, root: str, day_col: str = "date") -> None:
    """Replace the ``day`` partitions present in ``df``; other days stay as stored."""
    (
        df.withColumn("day", F.col(day_col).cast("date"))
        .hint("rebalance", "day")
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .mode("overwrite")
        .parquet(root)
    )


def read_days(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop("day")


def land(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage so that several outputs can be written from one
    computation, and a lost executor re-reads the landed files instead of
    recomputing the parse.
    """
    path = session.new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def merge_days(
    spark: SparkSession,
    changed: DataFrame,
    root: str,
    merge,
    day_col: str = "date",
) -> None:
    """Rewrite only the day partitions ``changed`` touches.

    The stored rows of those days (pruned by the ``day`` partition) and the
    changed rows are combined by ``merge(stored, changed)``; the result is
    landed first, because a table cannot be overwritten while it is read.
    """
    changed, work = land(spark, changed, "changed")
    work2 = None
    try:
        if session.path_exists(spark, root):
            days = changed.select(F.col(day_col).cast("date").alias("day")).distinct()
            stored = spark.read.parquet(root).join(days, "day", "left_semi").drop("day")
            merged, work2 = land(spark, merge(stored, changed), "merged")
        else:
            merged = merge(None, changed)
        refresh_days(merged, root, day_col)
    finally:
        session.delete_own_path(spark, work)
        if work2:
            session.delete_own_path(spark, work2)
