"""Fetch a whole collection in landed groups, so that a stop costs at most one group.

The requests are landed once and dealt into groups of bounded size.  Every sending of a
group is one Spark job whose answers, failures included, are published as one folder.
A job that starts again passes over the folders that are there and goes on with
the rest.  Requests that failed for the moment are sent again once all groups had
their turn, and never sooner than the wait says.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold import session
from skyfold.schemas import RESPONSE_SCHEMA
from skyfold.sources import published
from skyfold.sources.fetch import fetch_responses

#: Requests under way at once, in the whole job.
IN_FLIGHT = 10
#: Requests of a group: what a stop can cost.
GROUP_SIZE = 2000


def worth_retrying(status: Column) -> Column:
    """No answer at all, too many requests, or a fault on the provider's side."""
    return status.isNull() | (status == 429) | (status >= 500)


def _planned(spark: SparkSession, requests: DataFrame, path: str, group_size: int) -> DataFrame:
    """The requests with their group, landed by the first start and read by all later ones."""
    if not published.data_path(spark, path):
        groups = -(-max(1, requests.count()) // group_size)
        dealt = requests.withColumn("group", F.pmod(F.xxhash64("feed", "url"), F.lit(groups)))
        published.publish(spark, path, lambda target: dealt.repartition("group").write.partitionBy("group").parquet(target))
    schema = T.StructType([*requests.schema.fields, T.StructField("group", T.LongType())])
    return spark.read.schema(schema).parquet(published.data_path(spark, path))


def fetch_collection(
    spark: SparkSession,
    requests: DataFrame,
    transport,
    root: str,
    max_attempts: int = 3,
    wait: float = 1.0,
    group_size: int = GROUP_SIZE,
    fetch: Callable[..., DataFrame] = fetch_responses,
) -> DataFrame:
    """Send every request until it has a lasting answer or was sent ``max_attempts`` times.

    ``requests`` has request_id, feed and url, each (feed, url) once; further columns reach
    the transport, as does ``sending``, which counts from 1.  ``wait`` is the least
    number of seconds before a request goes out a second time; it doubles with each further one.
    Calling this again with the same ``root`` resumes: no sending whose
    answer has landed is repeated.  Returns all answers with their sending.

    One task holds one request at a time and there are IN_FLIGHT tasks, which bounds
    the whole job.  Turn speculative execution off: it would send requests twice.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    send = partial(fetch, transport=transport, partitions=IN_FLIGHT, max_in_flight=1)
    plan = _planned(spark, requests, f"{root}/plan", group_size)
    answers = f"{root}/answers"
    open_groups = sorted(r["group"] for r in plan.select("group").distinct().collect())
    started, ended = time.time(), {}
    for sending in range(1, max_attempts + 1):
        landed, retried = published.published(spark, answers), []
        for group in open_groups:
            name = f"part=s{sending}g{group}"
            if name not in landed:
                pending = plan.where(F.col("group") == group).drop("group")
                if sending > 1:
                    last = spark.read.parquet(landed[f"part=s{sending - 1}g{group}"])
                    again = last.where(worth_retrying(F.col("status"))).select("request_id")
                    if again.isEmpty():
                        continue
                    pending = pending.join(again, "request_id", "left_semi")
                    # What an earlier start sent was sent before this one began.
                    time.sleep(max(0.0, ended.get(group, started) + wait * 2 ** (sending - 2) - time.time()))
                sent = send(pending.withColumn("sending", F.lit(sending))).withColumn("sending", F.lit(sending))
                published.publish_parquet(spark, sent, f"{answers}/{name}")
                ended[group] = time.time()
            retried.append(group)
        open_groups = retried
    return landed_answers(spark, root)


def landed_answers(spark: SparkSession, root: str) -> DataFrame:
    """All answers that have landed so far, one row per sending."""
    if not published.published(spark, f"{root}/answers"):
        return spark.createDataFrame([], T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("sending", T.IntegerType())]))
    with session.few_listing_tasks(spark):
        return published.read_all_parquet(spark, f"{root}/answers").drop("part")


def outcomes(answers: DataFrame) -> DataFrame:
    """How often each request was sent, and its last answer."""
    last = F.max_by(F.struct("request_id", "fetched_at", "status", "body", "error"), "sending")
    return answers.groupBy("feed", "url").agg(F.count("*").cast("int").alias("attempts"), last.alias("last")).select("feed", "url", "attempts", "last.*")
