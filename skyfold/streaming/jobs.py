"""Streaming extracts and reports with exactly-once output.

Sources are Parquet folders read as file streams.  Every micro-batch writes
through ``foreachBatch`` to outputs named by the batch id, published
atomically, so a batch replayed after a failure finds its output and skips
it: the checkpoint plus the idempotent sink gives no loss and no repeats
across stops and restarts.

Report streams keep their running aggregates in Spark's state store (update
mode, no watermark, so a late row is never dropped) and upsert the changed
keys into the stored report: day-partitioned reports rewrite only the days
a batch touched, small snapshots write a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import session
from skyfold.operators import extract, ingest
from skyfold.operators.reports import AsOf, as_of_midnight
from skyfold.plans import storage
from skyfold.sources import published
from skyfold.schemas import OBSERVATION_NAMES


def _run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream; new files in its folder are new increments.

    A table stored as a single file is streamed from its folder, filtered
    to that file's name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if session.is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


# Continuous extracts ---------------------------------------------------------


def stream_extract(
    spark: SparkSession,
    source: str,
    feed: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run a feed's extract over landed responses as they arrive.

    Output: ``<out_root>/facts/batch=<id>`` and ``<out_root>/rejects/batch=<id>``.
    """
    keep = {
        ingest.OBSERVATION_FEED: extract.kept_observations,
        ingest.FORECAST_FEED: extract.kept_forecasts,
    }[feed]
    out_root = out_root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        facts = f"{out_root}/facts/batch={batch_id}"
        rej = f"{out_root}/rejects/batch={batch_id}"
        if published.data_path(spark, facts) and published.data_path(spark, rej):
            return
        checked, work = storage.land(spark, extract.checked_all(batch, feed), f"stream-{feed}")
        try:
            if not published.data_path(spark, facts):
                published.publish_parquet(spark, keep(checked), facts)
            if not published.data_path(spark, rej):
                published.publish_parquet(spark, extract.rejects_of(checked), rej)
        finally:
            session.delete_own_path(spark, work)

    _run_available(read_stream(spark, source, max_files_per_trigger), sink, checkpoint)


def read_stream_output(spark: SparkSession, out_root: str, part: str = "facts") -> DataFrame:
    """All committed batches of a stream's facts or rejects (without the batch folder)."""
    return published.read_all_parquet(spark, f"{out_root.rstrip('/')}/{part}").drop("batch")


# Incrementally kept reports ----------------------------------------------------


def upsert_days(spark: SparkSession, changed: DataFrame, root: str, keys: list[str], day_col: str = "date") -> None:
    """Replace the stored rows of the changed keys, rewriting only the touched days."""

    def replace(stored, new):
        if stored is None:
            return new
        return stored.join(new.select(*keys), keys, "left_anti").unionByName(new)

    storage.merge_days(spark, changed, root, replace, day_col)


def upsert_snapshot(spark: SparkSession, changed: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id`` of a small snapshot: stored rows with the changed keys replaced."""
    target = f"{root.rstrip('/')}/version={batch_id}"
    if published.data_path(spark, target):
        return
    current = storage.read_snapshot(spark, root)
    merged = changed if current is None else current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
    published.publish_parquet(spark, merged, target)


def stream_latest_weather(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the latest-conditions snapshot current; an older late row never wins."""
    row = F.struct(*[F.col(c) for c in OBSERVATION_NAMES])

    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{root.rstrip('/')}/version={batch_id}"
        if published.data_path(spark, target):
            return
        newest = batch.groupBy("gen_city_id").agg(F.max_by(row, F.col("date_time")).alias("r")).select("r.*")
        current = storage.read_snapshot(spark, root)
        rows = newest if current is None else current.select(*OBSERVATION_NAMES).unionByName(newest)
        merged = rows.groupBy("gen_city_id").agg(F.max_by(row, F.col("date_time")).alias("r")).select("r.*")
        published.publish_parquet(spark, merged, target)

    _run_available(read_stream(spark, source, max_files_per_trigger), sink, checkpoint)


def read_completed(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """A stored daily report's days before ``as_of``."""
    return storage.read_days(spark, root).where(F.col("date") < as_of_midnight(as_of))


def stream_daily_average(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep daily mean temperatures current; a late row updates its day.

    Every day is kept, also one that isn't over; ``read_completed`` leaves those out.
    """
    obs = read_stream(spark, source, max_files_per_trigger)
    running = obs.groupBy("gen_city_id", "date").agg(
        F.sum("temp").alias("s"), F.count("temp").alias("c")
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(
            "gen_city_id", "date", (F.col("s").cast("double") / F.col("c")).alias("average_temp")
        )
        upsert_days(spark, rows, root, ["gen_city_id", "date"])

    _run_available(running, sink, checkpoint, "update")


def stream_daily_temperature(
    spark: SparkSession,
    observation_source: str,
    forecast_source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the observed-range-versus-forecasts report current from both streams.

    Every day is kept, also one that isn't over; ``read_completed`` leaves those out.
    """
    fc_item = "struct<forecast_date_time:timestamp_ntz,temp:decimal(18,6)>"
    obs = read_stream(spark, observation_source, max_files_per_trigger).select(
        "gen_city_id", "date", F.col("temp").alias("obs_temp"), F.lit(1).alias("is_obs"),
        F.lit(None).cast(fc_item).alias("fc"),
    )
    fc = read_stream(spark, forecast_source, max_files_per_trigger).select(
        "gen_city_id", F.col("forecast_date").alias("date"), F.lit(None).cast("decimal(18,6)").alias("obs_temp"),
        F.lit(0).alias("is_obs"), F.struct("forecast_date_time", "temp").alias("fc"),
    )
    running = obs.unionByName(fc).groupBy("gen_city_id", "date").agg(
        F.min("obs_temp").alias("min_temp"),
        F.max("obs_temp").alias("max_temp"),
        F.sum("is_obs").alias("n_obs"),
        F.collect_list("fc").alias("fcs"),
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        both = changed.where((F.col("n_obs") > 0) & (F.size("fcs") > 0))
        rows = both.select(
            "date", "gen_city_id", "min_temp", "max_temp",
            F.transform(F.array_sort("fcs"), lambda x: x["temp"]).alias("forecasted_temps"),
        )
        upsert_days(spark, rows, root, ["date", "gen_city_id"])

    _run_available(running, sink, checkpoint, "update")


def stream_hourly_response_counts(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Responses and failures per feed and UTC hour of fetch time; late landings counted."""
    resp = read_stream(spark, source, max_files_per_trigger)
    running = resp.groupBy("feed", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~ingest.is_ok(F.col("status")), 1)).alias("n_failed"),
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("feed", F.col("w.start").alias("window_start"), "n", "n_failed")
        upsert_snapshot(spark, rows, root, ["feed", "window_start"], batch_id)

    _run_available(running, sink, checkpoint, "update")
