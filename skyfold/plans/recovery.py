"""Recover stored rejects after a record rule was eased.

What a run recovers is published once, with the keys of its records; that takes
the records off the open rejects.  The rows are then appended to the facts under the
same run id.  A job that stopped between the two is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyfold import session
from skyfold.operators import extract, ingest
from skyfold.plans import jobs, storage
from skyfold.schemas import OBSERVATION_NAMES
from skyfold.sources import published
from skyfold.sources.tables import responses

KEY = ["request_id", "pos"]


def _recovered_root(root: str) -> str:
    return f"{root.rstrip('/')}/recovered/{ingest.OBSERVATION_FEED}"


def open_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored observation rejects of all runs under ``root`` that weren't recovered since."""
    stored = published.read_all_parquet(spark, f"{root.rstrip('/')}/rejects/{ingest.OBSERVATION_FEED}")
    if not published.published(spark, _recovered_root(root)):
        return stored
    return stored.join(published.read_all_parquet(spark, _recovered_root(root)).select(KEY), KEY, "left_anti").select(stored.columns)


def recover_rejects(
    spark: SparkSession, landed: DataFrame, root: str, facts: str, optional: Iterable[str] = extract.EASED_KEYS, run_id: str | None = None
) -> DataFrame:
    """Append the rejected observations that pass once the keys in ``optional`` may be missing.

    ``landed`` are the responses, ``root`` the folder of the extract runs and ``facts`` that
    of the stored observations (one folder a run).  Only responses that hold an open reject
    are parsed again.  Returns the recovered rows with their request_id and pos; a
    second run with the same keys finds none.  Refresh the reports of their days afterwards.
    """
    recovered, run_id = _recovered_root(root), run_id or jobs.new_run_id()
    rejected = open_rejects(spark, root).where("pos IS NOT NULL").select(KEY).distinct()
    again = landed.join(rejected.select("request_id").distinct(), "request_id", "left_semi").select(landed.columns)
    rows = extract.eased_observations(again, optional).join(rejected, KEY, "left_semi")
    rows, _ = storage.land(spark, rows, "recovered")
    if not rows.isEmpty():
        published.publish_parquet(spark, rows, f"{recovered}/run_id={run_id}")
    for name in published.published(spark, recovered).keys() - published.published(spark, facts).keys():
        published.publish_parquet(spark, published.read_parquet(spark, f"{recovered}/{name}").select(OBSERVATION_NAMES), f"{facts.rstrip('/')}/{name}")
    return rows


def recovered_observations(spark: SparkSession, tables_dir: str, optional: Iterable[str] = extract.EASED_KEYS, root: str | None = None) -> DataFrame:
    """Extract the landed observations by the strict rules, then recover what the eased ones allow."""
    root, landed = root or session.new_work_dir(spark, "recovery"), responses(spark, tables_dir)
    jobs.run_extract(spark, landed, ingest.OBSERVATION_FEED, root, jobs.new_run_id())
    return recover_rejects(spark, landed, root, f"{root}/observation_facts", optional)
