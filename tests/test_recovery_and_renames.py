"""Rejects recovered under eased rules, and renamed cities united in the stored tables."""

import json
import uuid

import pytest

from skyfold import session
from skyfold.operators import extract, ingest, renames
from skyfold.plans import jobs, recovery, warehouse
from skyfold.sources import published
from skyfold.sources.tables import forecasts, observations, responses
from tests.compare import assert_same, duckdb_rows
from tests.fixtures import GOLDEN_OBSERVATION, observation_body, responses_df, variant

#: Made-up records: what is changed in a valid one, and the keys that must be optional for it (None: never valid).
RECORDS = [
    (lambda r: None, None),
    (lambda r: r.pop("visibility"), {"visibility"}),
    (lambda r: r.update(visibility=None), None),
    (lambda r: r.pop("clouds"), {"clouds"}),
    (lambda r: r.update(clouds={}), None),
    (lambda r: (r.pop("wind"), r.pop("coord")), {"wind", "coord"}),
    (lambda r: (r.pop("coord"), r.pop("name")), None),
    (lambda r: (r.pop("visibility"), r["clouds"].update(all=1.5)), None),
]


@pytest.mark.parametrize("optional", [set(), {"visibility"}, {"coord", "wind"}, set(extract.EASED_KEYS)])
def test_only_missing_keys_are_excused(spark, optional):
    rows = [(n, ingest.OBSERVATION_FEED, 200, observation_body(variant(GOLDEN_OBSERVATION, change))) for n, (change, _) in enumerate(RECORDS)]
    got = {r.request_id: r for r in extract.eased_observations(responses_df(spark, rows), optional).collect()}
    assert set(got) == {n for n, (_, keys) in enumerate(RECORDS) if keys and keys <= optional}
    if 1 in got:
        assert (got[1].visibility, got[1].cloudiness, got[1].gen_city_id) == (None, 40, got[1].gen_city_id)
    if 5 in got:
        assert (got[5].wind_speed, got[5].wind_deg, got[5].visibility) == (None, None, 10000)


def test_rejects_are_recovered_once(spark, odd_dir):
    root, landed = session.new_work_dir(spark, "test-recovery"), responses(spark, odd_dir)
    facts = f"{root}/observation_facts"
    jobs.run_extract(spark, landed, ingest.OBSERVATION_FEED, root, "20250101T000000000")
    before = recovery.open_rejects(spark, root).count()
    few = recovery.recover_rejects(spark, landed, root, facts, {"visibility"}).count()
    rest = recovery.recover_rejects(spark, landed, root, facts).count()
    everything = extract.eased_observations(landed, extract.EASED_KEYS).count()
    assert few + rest == everything > 0
    assert recovery.recover_rejects(spark, landed, root, facts).count() == 0
    assert published.read_all_parquet(spark, facts).count() == everything
    lacking = [r for r in ingest.unnest_observations(landed).collect() if set(extract.EASED_KEYS) - set(json.loads(r.record) or ())]
    assert everything <= len(lacking)
    assert recovery.open_rejects(spark, root).count() == before - everything


def test_renamed_cities_are_united(spark, odd_dir):
    database = f"test_{uuid.uuid4().hex[:12]}"
    warehouse.open_tables(spark, database, session.new_work_dir(spark, "test-united"))
    seen, expected = observations(spark, odd_dir), forecasts(spark, odd_dir)
    warehouse.append_runs(spark, database, seen, expected)
    keys = renames.newest_keys(seen, expected)
    assert keys.count() > 0
    united = warehouse.unite_renamed_cities(spark, database)
    assert_same(united.select("city_id", "date", "gen_city_id", "average_temp", "n_moved", "n_forecasts").collect(),
                duckdb_rows(odd_dir, renames.UNITED_DAYS_SQL, ("observation_facts", "forecast_facts")))
    stored = {t: spark.table(f"{database}.{t}") for t in ("current_weather", "forecast", "average_daily_temperature", "daily_temperature", "latest_weather")}
    for facts in ("current_weather", "forecast", "latest_weather"):
        assert renames.with_old_key(stored[facts], keys).count() == 0
    for report in ("average_daily_temperature", "daily_temperature"):
        days = stored["current_weather"].select("gen_city_id", "date")
        assert stored[report].count() > 0 == stored[report].join(days, ["gen_city_id", "date"], "left_anti").count()
    assert spark.table(f"{database}.current_weather").count() == seen.count()
    assert spark.table(f"{database}.latest_weather").groupBy("city_id").count().where("count > 1").count() == 0
    assert warehouse.unite_renamed_cities(spark, database).count() == 0  # no city has two keys any more
