"""Restartable jobs: idempotent refreshes, the incremental law, restarts and upserts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyfold import session
from skyfold.operators import extract
from skyfold.plans import jobs
from skyfold.sources import published
from skyfold.sources.fetch import fetch_responses
from skyfold.sources.tables import read_table
from tests.compare import assert_same


def test_incremental_ingest_law(spark, tables_dir):
    resp = read_table(spark, tables_dir, "responses")
    ids = sorted(r.request_id for r in resp.select("request_id").collect())
    cut = ids[len(ids) // 2]
    state = session.new_work_dir(spark, "test-ingest")
    first = jobs.ingest_new_responses(spark, resp.where(F.col("request_id") <= cut), state).collect()
    assert jobs.stored_mark(spark, state) <= cut
    second = jobs.ingest_new_responses(spark, resp, state).collect()
    again = jobs.ingest_new_responses(spark, resp, state, mark=cut).collect()
    assert_same(first + second, extract.observation_extract(resp).collect(), "increments")
    assert_same(again, second, "rerun with the same mark")
    assert jobs.ingest_new_responses(spark, resp, state).count() == 0


def test_rerun_after_more_responses_stores_rows_once(spark, tables_dir):
    resp = read_table(spark, tables_dir, "responses")
    low, mid = (int(x) for x in resp.where("feed = 'current_weather'").agg(F.percentile_approx("request_id", [0.3, 0.6])).first()[0])
    state = session.new_work_dir(spark, "test-rerun")
    for cut in (low, mid):
        jobs.ingest_new_responses(spark, resp.where(F.col("request_id") <= cut), state)
    jobs.ingest_new_responses(spark, resp, state, mark=low)
    assert_same(jobs.read_increments(spark, state).collect(), extract.observation_extract(resp).collect(), "facts")
    rejects = extract.rejects(resp).where("feed = 'current_weather'").count()
    assert jobs.read_increments(spark, state, "rejects").count() == rejects


def test_collection_goes_from_cities_to_extract(spark):
    """Two runs with a made-up provider: ids rise, an empty name stays, unknown cities are set aside."""
    from tests.fixtures import GOLDEN_OBSERVATION

    record = json.dumps(GOLDEN_OBSERVATION | {"name": ""})
    req = spark.createDataFrame([(0, "a"), (1, "nowhere"), (2, None)], "position long, city_key string")
    cat = spark.createDataFrame([("a", 7)], "city_key string, city_id long")
    root, last = session.new_work_dir(spark, "test-collection"), 40
    earlier = spark.createDataFrame([(last,)], "request_id long")

    def fetch(planned):
        return planned.select("*", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("status"),
                              F.lit(f'{{"list":[{record}]}}').alias("body"), F.lit(None).cast("string").alias("error"))

    for run in ("20251201T000000000", "20251202T000000000"):
        out = jobs.collect_feed(spark, req, cat, "current_weather", root, run, fetch, earlier=earlier)
        assert [r.city_name for r in jobs.read_extract(spark, out).collect()] == [""]
        ids = [r.request_id for r in published.read_parquet(spark, f"{root}/responses/current_weather/run_id={run}").collect()]
        assert len(ids) == 1 and ids[0] > last
        last = ids[0]


def test_restarted_run_writes_each_row_once(spark, tables_dir):
    resp = read_table(spark, tables_dir, "responses")
    root = session.new_work_dir(spark, "test-run")
    out = jobs.run_extract(spark, resp, "current_weather", root, "20251201T000000000")
    again = jobs.run_extract(spark, resp, "current_weather", root, "20251201T000000000")
    assert out == again
    assert_same(jobs.read_extract(spark, out).collect(), extract.observation_extract(resp).collect(), "run")
    rej = jobs.read_rejects(spark, out)
    assert rej.count() == extract.rejects(resp).where("feed = 'current_weather'").count()


def test_scheduled_run_counts(spark, tables_dir):
    out = {r.table_name: r.n_rows for r in jobs.scheduled_run(spark, tables_dir, as_of="2025-11-20").collect()}
    obs = read_table(spark, tables_dir, "observation_facts")
    resp = read_table(spark, tables_dir, "responses")
    assert out["observation_facts"] == obs.count() + extract.observation_extract(resp).count()
    assert out["rejects"] == extract.rejects(resp).count()
    assert set(out) == {"observation_facts", "forecast_facts", "rejects", "average_daily_temperature",
                        "latest_weather", "daily_temperature"}


class _Echo:
    """Made-up transport for the test: answers every url with its own text."""

    def fetch(self, request):
        if request["url"].endswith("/down"):
            return None, None, "connection refused"
        return 200, '{"list": [], "url": "%s"}' % request["url"], None


def test_fetch_lands_one_response_per_request(spark):
    reqs = spark.createDataFrame([(i, "forecast", f"https://example.invalid/{i}") for i in range(50)]
                                 + [(99, "forecast", "https://example.invalid/down")],
                                 "request_id bigint, feed string, url string")
    got = fetch_responses(reqs, _Echo(), partitions=4, max_in_flight=5).collect()
    assert len(got) == 51
    by_id = {r.request_id: r for r in got}
    assert by_id[99].status is None and by_id[99].error == "connection refused"
    assert by_id[3].status == 200 and by_id[3].url.endswith("/3") and by_id[3].fetched_at is not None


def test_plan_requests_sets_unknown_keys_aside(spark, tables_dir):
    from skyfold.operators import acquire

    req = read_table(spark, tables_dir, "city_requests")
    cat = read_table(spark, tables_dir, "city_ids")
    root = session.new_work_dir(spark, "test-plan")
    planned, unknown = jobs.plan_requests(spark, req, cat, root, "20251201T000000000", "https://example.invalid/2.5")
    look = acquire.city_lookup(req, cat).collect()
    assert sorted(r.position for r in unknown.collect()) == sorted(r.position for r in look if not r.known)
    n_fc = sum(1 for r in look if r.known)
    assert planned.where("feed = 'forecast'").count() == n_fc
    assert planned.where("feed = 'current_weather'").count() == -(-n_fc // 20)
    again, _ = jobs.plan_requests(spark, req, cat, root, "20251201T000000000")
    assert again.count() == planned.count()
