"""Extract runs and report refreshes as restartable Spark jobs.

Layout under an output root::

    <root>/current_weather/load=<run>/        headed CSV extract of the run
    <root>/forecast/load=<run>/               headed CSV extract of the run
    <root>/rejects/<feed>/run_id=<run>/       the run's rejects (Parquet)

A run is parsed once: its checked records are landed in the shared work
folder, then split into the extract and the rejects.  Each output folder is
published whole (see ``sources.published``), extract first, rejects second.  A restart with the
same run id writes only what is not yet published, so a finished run holds
each row exactly once and a failed run never disturbs earlier runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import session
from skyfold.operators import extract, ingest, reports
from skyfold.operators.reports import AsOf
from skyfold.plans import storage
from skyfold.schemas import FORECAST_NAMES, OBSERVATION_NAMES
from skyfold.sources import csv_extract, published

FEEDS = {
    ingest.OBSERVATION_FEED: extract.kept_observations,
    ingest.FORECAST_FEED: extract.kept_forecasts,
}


def new_run_id() -> str:
    """A run id for now, 'yyyyMMddTHHmmssSSS' in UTC (text order is time order)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S") + f"{now.microsecond // 1000:03d}"


@dataclass
class RunOutput:
    feed: str
    run_id: str
    extract_path: str
    rejects_path: str


def rejects_path(root: str, feed: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/rejects/{feed}/run_id={run_id}"


def extract_path(root: str, feed: str, run_id: str) -> str:
    return csv_extract.load_path(f"{root.rstrip('/')}/{feed}", run_id)


def run_extract(
    spark: SparkSession, responses: DataFrame, feed: str, root: str, run_id: str
) -> RunOutput:
    """Run one feed's extract over landed responses and publish its outputs."""
    keep = FEEDS[feed]
    ext_final = extract_path(root, feed, run_id)
    rej_final = rejects_path(root, feed, run_id)
    need_ext = not published.data_path(spark, ext_final)
    need_rej = not published.data_path(spark, rej_final)
    if need_ext or need_rej:
        checked, work = storage.land(spark, extract.checked_all(responses, feed), f"checked-{feed}")
        try:
            if need_ext:
                csv_extract.write_run(spark, keep(checked), feed, f"{root.rstrip('/')}/{feed}", run_id)
            if need_rej:
                published.publish_parquet(spark, extract.rejects_of(checked), rej_final)
        finally:
            session.delete_own_path(spark, work)
    return RunOutput(feed, run_id, ext_final, rej_final)


def read_extract(spark: SparkSession, out: RunOutput) -> DataFrame:
    """The published extract of a run, typed."""
    return csv_extract.read_runs(spark, out.feed, out.extract_path.rpartition("/")[0], with_run_id=False, run_id=out.run_id)


def read_rejects(spark: SparkSession, out: RunOutput) -> DataFrame:
    return published.read_parquet(spark, out.rejects_path)


def observation_extract_run(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Observation extract of the landed responses, published and read back."""
    from skyfold.sources.tables import responses

    root = root or session.new_work_dir(spark, "extract")
    out = run_extract(spark, responses(spark, tables_dir), ingest.OBSERVATION_FEED, root, run_id or new_run_id())
    return read_extract(spark, out)


def forecast_extract_run(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Forecast extract of the landed responses, published and read back."""
    from skyfold.sources.tables import responses

    root = root or session.new_work_dir(spark, "extract")
    out = run_extract(spark, responses(spark, tables_dir), ingest.FORECAST_FEED, root, run_id or new_run_id())
    return read_extract(spark, out)


# Request planning ---------------------------------------------------------


def plan_requests(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    root: str,
    run_id: str,
    base_url: str | None = None,
    first_id: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Publish a run's planned requests and set its unknown city keys aside.

    Unknown and null keys never reach the batching; they are stored as the
    run's request rejects with the reason.  Returns ``(planned, unknown)``
    read back from ``<root>/requests/run_id=<run>`` and
    ``<root>/rejects/requests/run_id=<run>``.
    """
    from skyfold.operators import acquire

    planned_path = f"{root.rstrip('/')}/requests/run_id={run_id}"
    unknown_path = f"{root.rstrip('/')}/rejects/requests/run_id={run_id}"
    if not published.data_path(spark, planned_path):
        urls = acquire.request_urls(requests, catalog, base_url or acquire.DEFAULT_BASE_URL, first_id)
        published.publish_parquet(spark, urls, planned_path)
    if not published.data_path(spark, unknown_path):
        unknown = acquire.unknown_requests(requests, catalog).select(
            "position",
            "city_key",
            F.lit("request").alias("stage"),
            F.array(
                F.when(F.col("city_key").isNull(), F.lit("city_key: missing")).otherwise(
                    F.lit("city_key: not in the catalog")
                )
            ).alias("reasons"),
        )
        published.publish_parquet(spark, unknown, unknown_path)
    return published.read_parquet(spark, planned_path), published.read_parquet(spark, unknown_path)


# From the city list to an extract -------------------------------------------


def next_request_id(spark: SparkSession, landed_root: str, earlier: DataFrame | None = None) -> int:
    """An id above those of all responses landed under a folder and, if given, in an earlier table."""
    ids = [] if earlier is None else [earlier.select("request_id")]
    if session.path_exists(spark, landed_root):
        ids.append(spark.read.schema("request_id long").option("recursiveFileLookup", "true").parquet(landed_root))
    last = [df.agg(F.max("request_id")).first()[0] for df in ids]
    return max((i + 1 for i in last if i is not None), default=0)


def collect_feed(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    feed: str,
    root: str,
    run_id: str,
    fetch: Callable[[DataFrame], DataFrame],
    base_url: str | None = None,
    earlier: DataFrame | None = None,
) -> RunOutput:
    """Plan a feed's requests for the cities, fetch and land the responses, and publish the extract.

    ``fetch`` turns planned requests (request_id, feed, url) into responses,
    for example ``sources.fetch.fetch_responses`` with a transport.  The plan
    lies under ``<root>/plans/<feed>``, the responses under
    ``<root>/responses/<feed>/run_id=<run>``.  A restart with the same run id
    goes on after the last finished step, so landed responses are never
    fetched again.  Request ids lie above all landed ones, those of a table of
    ``earlier`` responses included.
    """
    root = root.rstrip("/")
    landed = f"{root}/responses/{feed}/run_id={run_id}"
    if not published.data_path(spark, landed):
        first_id = next_request_id(spark, f"{root}/responses", earlier)
        planned, _ = plan_requests(spark, requests, catalog, f"{root}/plans/{feed}", run_id, base_url, first_id)
        published.publish_parquet(spark, fetch(planned.where(F.col("feed") == feed)), landed)
    return run_extract(spark, published.read_parquet(spark, landed), feed, root, run_id)


# Incremental ingest -------------------------------------------------------


def _increments(spark: SparkSession, state_root: str) -> list[tuple[int, int]]:
    out = []
    for name in published.published(spark, f"{state_root.rstrip('/')}/facts"):
        if name.startswith("increment="):
            lo, _, hi = name.split("=", 1)[1].partition("_")
            out.append((int(lo), int(hi)))
    return sorted(out)


def stored_mark(spark: SparkSession, state_root: str) -> int | None:
    """Largest request id already processed: the end of the last committed increment."""
    inc = _increments(spark, state_root)
    return max(hi for _, hi in inc) if inc else None


def ingest_new_responses(
    spark: SparkSession, responses: DataFrame, state_root: str, mark: int | None = None
) -> DataFrame:
    """Observation extract of the responses landed after the high-water mark.

    Landing order is ``request_id``, so a response fetched long ago but
    landed late still lies above the mark.  The increment's rows and rejects
    are published as ``increment=<mark>_<last id>``, rejects first.  The names
    of the facts folders are the mark store, so a crash before that last step
    reruns the increment.  A rerun from an earlier mark replaces the
    increments after it; a mark in the middle of a stored increment is refused
    when that would store some of its rows twice.
    """
    if mark is None:
        mark = stored_mark(spark, state_root)
    obs = responses.where(F.col("feed") == ingest.OBSERVATION_FEED)
    new = obs if mark is None else obs.where(F.col("request_id") > mark)
    last = new.select(F.max("request_id")).first()[0]
    lo = -1 if mark is None else mark
    if last is None:
        return spark.createDataFrame([], extract.kept_observations(extract.checked_observations(new)).schema)
    split = [(a, b) for a, b in live_increments(spark, state_root) if a < lo < b < last]
    if split:
        raise ValueError(f"mark {lo} lies inside the stored increment {split[0]}; start at one of its ends")
    name = f"increment={lo}_{last}"
    bounded = new.where(F.col("request_id") <= last)
    facts = f"{state_root.rstrip('/')}/facts/{name}"
    rej = f"{state_root.rstrip('/')}/rejects/{name}"
    if not published.data_path(spark, facts):
        checked, work = storage.land(spark, extract.checked_all(bounded, ingest.OBSERVATION_FEED), "increment")
        try:
            if not published.data_path(spark, rej):
                published.publish_parquet(spark, extract.rejects_of(checked), rej)
            published.publish_parquet(spark, extract.kept_observations(checked), facts)
        finally:
            session.delete_own_path(spark, work)
    return published.read_parquet(spark, facts)


def live_increments(spark: SparkSession, state_root: str) -> list[tuple[int, int]]:
    """Committed increments that no longer one covers, as after a rerun from an earlier mark."""
    found = _increments(spark, state_root)
    return [(a, b) for a, b in found if not any((c, d) != (a, b) and c <= a and b <= d for c, d in found)]


def read_increments(spark: SparkSession, state_root: str, part: str = "facts") -> DataFrame:
    """The rows (``facts`` or ``rejects``) of all committed increments, each once."""
    root = f"{state_root.rstrip('/')}/{part}"
    stored = published.published(spark, root)
    return spark.read.parquet(*[stored[f"increment={a}_{b}"] for a, b in live_increments(spark, state_root)])


def new_responses_ingest(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, mark: int | None = None
) -> DataFrame:
    """Observation extract of the responses after ``mark``, by default the stored one (fresh: everything)."""
    from skyfold.sources.tables import responses

    state_root = state_root or session.new_work_dir(spark, "ingest-state")
    return ingest_new_responses(spark, responses(spark, tables_dir), state_root, mark)


# Reports ------------------------------------------------------------------


def refresh_average_daily_temperature(
    spark: SparkSession, observations: DataFrame, report_root: str, as_of: AsOf = None
) -> DataFrame:
    """Recompute daily means and replace only the affected day partitions."""
    storage.refresh_days(reports.average_daily_temperature(observations, as_of), report_root)
    return storage.read_days(spark, report_root)


def refresh_daily_reports(
    spark: SparkSession, tables_dir: str, report_root: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Refresh the stored daily-average report from the fact table and read it back."""
    from skyfold.sources.tables import observations

    report_root = report_root or session.new_work_dir(spark, "average_daily_temperature")
    return refresh_average_daily_temperature(spark, observations(spark, tables_dir), report_root, as_of)


def merge_latest(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Each city key keeps the newer of its snapshot row and the batch's newest row."""
    rows = batch.select(*OBSERVATION_NAMES)
    if snapshot is not None:
        rows = snapshot.select(*OBSERVATION_NAMES).unionByName(rows)
    return reports.latest_weather(rows)


def upsert_latest_weather(spark: SparkSession, batch: DataFrame, snapshot_root: str) -> DataFrame:
    """Merge a batch into the stored latest-conditions snapshot (next version)."""
    merged = merge_latest(storage.read_snapshot(spark, snapshot_root), batch)
    storage.write_snapshot(spark, merged, snapshot_root)
    return storage.read_snapshot(spark, snapshot_root)


def upsert_observations(spark: SparkSession, new_rows: DataFrame, table_root: str) -> DataFrame:
    """Merge new runs into the keyed fact table: one row per (city_id, date_time), newest run wins.

    The table is partitioned by the day of ``date_time``; a merge rewrites
    only the days its rows touch, so its cost follows the batch, not the table.
    """
    from skyfold.operators.quality import dedup_observations

    cols = OBSERVATION_NAMES + ["run_id"]

    def newest(stored, new):
        rows = new if stored is None else stored.select(*cols).unionByName(new)
        return dedup_observations(rows)

    storage.merge_days(spark, new_rows.select(*cols), table_root, newest, "date_time")
    return storage.read_days(spark, table_root)


# The scheduled job ----------------------------------------------------------


def _overdue(spark: SparkSession, days: DataFrame, report_root: str, as_of: AsOf) -> DataFrame:
    """Days that are over but that the stored report doesn't hold, as after a later ``as_of``."""
    over = days.where(F.col("date") < reports.as_of_midnight(as_of)).distinct()
    return over.join(storage.read_days(spark, report_root).select("date").distinct(), "date", "left_anti")


def refresh_reports(
    spark: SparkSession,
    warehouse: str,
    obs: DataFrame,
    fc: DataFrame,
    new_obs: DataFrame,
    new_fc: DataFrame,
    as_of: AsOf = None,
) -> None:
    """Bring the three stored reports up to date with a run's new fact rows.

    A report that already exists is refreshed only for the days the new rows
    touch and for days that were completed since (their day partitions are
    recomputed from the facts of those days and replaced), and the
    latest-conditions snapshot merges just the new rows.  A report whose first
    write was never finished is computed from all facts.
    """
    avg_root = f"{warehouse}/average_daily_temperature"
    dt_root = f"{warehouse}/daily_temperature"
    latest_root = f"{warehouse}/latest_weather"
    if session.path_exists(spark, f"{avg_root}/_SUCCESS"):
        days = new_obs.select("date").unionByName(_overdue(spark, obs.select("date"), avg_root, as_of)).distinct()
        days, _ = storage.land(spark, days, "days")
        storage.refresh_days(
            reports.average_daily_temperature(obs.join(days, "date", "left_semi"), as_of), avg_root
        )
    else:
        storage.refresh_days(reports.average_daily_temperature(obs, as_of), avg_root)
    if session.path_exists(spark, f"{dt_root}/_SUCCESS"):
        days = new_obs.select("date").unionByName(new_fc.select(F.col("forecast_date").alias("date")))
        days = days.unionByName(_overdue(spark, obs.select("date"), dt_root, as_of)).distinct()
        days, _ = storage.land(spark, days, "days")
        rows = reports.daily_temperature(
            obs.join(days, "date", "left_semi"),
            fc.join(days.withColumnRenamed("date", "forecast_date"), "forecast_date", "left_semi"),
            as_of,
        )
        storage.refresh_days(rows, dt_root)
    else:
        storage.refresh_days(reports.daily_temperature(obs, fc, as_of), dt_root)
    current = storage.read_snapshot(spark, latest_root)
    if current is not None:
        storage.write_snapshot(spark, merge_latest(current, new_obs), latest_root)
    else:
        storage.write_snapshot(spark, reports.latest_weather(obs), latest_root)


def _since_last_run(spark: SparkSession, responses: DataFrame, warehouse: str, run_id: str) -> dict[str, DataFrame]:
    """Per feed the responses that no earlier run has stored, up to the newest when this run first started.

    Every run notes how far the landed responses went; the note counts for a
    feed once the run's facts are stored, so a failed run's share isn't lost.
    """
    notes = f"{warehouse}/landed"
    reach = {}
    for name in published.published(spark, notes):
        run, _, last = name.removeprefix("run_id=").partition("_upto=")
        reach[run] = int(last)
    if run_id not in reach:
        reach[run_id] = responses.agg(F.coalesce(F.max("request_id"), F.lit(-1))).first()[0]
        published.publish(spark, f"{notes}/run_id={run_id}_upto={reach[run_id]}", lambda _: None)
    new = {}
    for table, feed in (("observation_facts", ingest.OBSERVATION_FEED), ("forecast_facts", ingest.FORECAST_FEED)):
        stored = {name.removeprefix("run_id=") for name in published.published(spark, f"{warehouse}/{table}")} - {run_id}
        done = max((last for run, last in reach.items() if run in stored), default=None)
        rows = responses.where(F.col("request_id") <= reach[run_id])
        new[feed] = rows if done is None else rows.where(F.col("request_id") > done)
    return new


def scheduled_run(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
    as_of: AsOf = None,
) -> DataFrame:
    """Both extracts, facts appended under the run id, the three reports refreshed.

    Fact tables are the loaded history in ``tables_dir`` plus every run
    appended under ``<warehouse>/<fact table>/run_id=<run>``.  Only responses
    landed since the last run are extracted.  Returns one row per written table
    with its row count; rejects are those of this run.
    """
    from skyfold.sources.tables import forecasts, observations, responses

    warehouse = (warehouse or session.new_work_dir(spark, "warehouse")).rstrip("/")
    run_id = run_id or new_run_id()
    resp = responses(spark, tables_dir)
    new = _since_last_run(spark, resp, warehouse, run_id)
    outs = {feed: run_extract(spark, new[feed], feed, f"{warehouse}/extracts", run_id) for feed in FEEDS}

    fact_tables = {
        "observation_facts": (ingest.OBSERVATION_FEED, observations(spark, tables_dir), OBSERVATION_NAMES),
        "forecast_facts": (ingest.FORECAST_FEED, forecasts(spark, tables_dir), FORECAST_NAMES),
    }
    facts: dict[str, DataFrame] = {}
    for table, (feed, old, names) in fact_tables.items():
        target = f"{warehouse}/{table}/run_id={run_id}"
        if not published.data_path(spark, target):
            published.publish_parquet(spark, read_extract(spark, outs[feed]), target)
        appended = published.read_all_parquet(spark, f"{warehouse}/{table}")
        facts[table] = old.select(*names, "run_id").unionByName(appended.select(*names, "run_id"))

    obs, fc = facts["observation_facts"], facts["forecast_facts"]
    new_obs = read_extract(spark, outs[ingest.OBSERVATION_FEED])
    new_fc = read_extract(spark, outs[ingest.FORECAST_FEED])
    refresh_reports(spark, warehouse, obs, fc, new_obs, new_fc, as_of)

    counts = [
        ("observation_facts", obs),
        ("forecast_facts", fc),
        ("rejects", read_rejects(spark, outs[ingest.OBSERVATION_FEED]).unionByName(
            read_rejects(spark, outs[ingest.FORECAST_FEED]))),
        ("average_daily_temperature", storage.read_days(spark, f"{warehouse}/average_daily_temperature")),
        ("latest_weather", storage.read_snapshot(spark, f"{warehouse}/latest_weather")),
        ("daily_temperature", storage.read_days(spark, f"{warehouse}/daily_temperature")),
    ]
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Report tables ----------------------------------------------------------------


def append_report(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Append report rows to a stored table (the plain history-keeping load)."""
    rows.write.mode("append").parquet(root)
    return spark.read.parquet(root)


def average_daily_temperature_report(
    spark: SparkSession, tables_dir: str, root: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Append the daily means of completed days to the report table and read it back."""
    from skyfold.sources.tables import observations

    root = root or session.new_work_dir(spark, "average_daily_temperature")
    return append_report(spark, reports.average_daily_temperature(observations(spark, tables_dir), as_of), root)


def daily_temperature_report(
    spark: SparkSession, tables_dir: str, root: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Append observed range beside forecasts per completed day and read it back."""
    from skyfold.sources.tables import forecasts, observations

    root = root or session.new_work_dir(spark, "daily_temperature")
    rows = reports.daily_temperature(observations(spark, tables_dir), forecasts(spark, tables_dir), as_of)
    return append_report(spark, rows, root)


def latest_weather_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the latest-conditions snapshot (a new version, never an append)."""
    from skyfold.sources.tables import observations

    root = root or session.new_work_dir(spark, "latest_weather")
    storage.write_snapshot(spark, reports.latest_weather(observations(spark, tables_dir)), root)
    return storage.read_snapshot(spark, root)


def keyed_observations(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the loaded runs into a keyed fact table (newest run wins) and read it back."""
    from skyfold.sources.tables import observations

    root = root or session.new_work_dir(spark, "keyed_observations")
    return upsert_observations(spark, observations(spark, tables_dir), root)


def rejects_run(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run both extracts and return the run's stored rejects of both feeds."""
    from skyfold.sources.tables import responses

    root = root or session.new_work_dir(spark, "extract")
    run_id = run_id or new_run_id()
    resp = responses(spark, tables_dir)
    outs = [run_extract(spark, resp, feed, root, run_id) for feed in FEEDS]
    return read_rejects(spark, outs[0]).unionByName(read_rejects(spark, outs[1]))
