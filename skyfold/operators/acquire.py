"""Request planning and landed-response bookkeeping.

Requested city keys resolve against the catalog by exact text; unknown
keys are set aside before batching.  Observation requests carry up to
``BATCH_SIZE`` ids each; forecasts are one request per city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators import ingest

BATCH_SIZE = 20
DEFAULT_BASE_URL = "https://api.openweathermap.org/data/2.5"
NUMBERING_BUCKET = 1 << 16
LATE_MICROS = 86_400_000_000
LANDING_BUCKET = 1 << 20


def city_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every request row with its catalog id; ``known`` is false for unknown keys."""
    cat = catalog.select("city_key", "city_id")
    return requests.join(cat, "city_key", "left").select(
        "position", "city_key", "city_id", F.col("city_id").isNotNull().alias("known")
    )


def known_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    return city_lookup(requests, catalog).where("known").select("position", "city_id")


def unknown_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests whose key is not in the catalog (null keys included)."""
    return city_lookup(requests, catalog).where(~F.col("known")).select("position", "city_key")


def global_index(df: DataFrame, order_col: str, bucket_width: int = NUMBERING_BUCKET) -> DataFrame:
    """0-based rank of ``order_col`` (unique) over the whole table, computed in parallel.

    Rows are numbered within ranges of ``order_col``; each range's offset is
    the prefix sum of the range counts, a table with one row per range.
    """
    b = df.withColumn("nb", F.floor(F.col(order_col) / bucket_width))
    counts = b.groupBy("nb").agg(F.count(F.lit(1)).alias("c"))
    offsets = counts.select(
        "nb",
        (F.sum("c").over(Window.orderBy("nb").rowsBetween(Window.unboundedPreceding, -1))).alias("off"),
    ).fillna(0, ["off"])
    rn = F.row_number().over(Window.partitionBy("nb").orderBy(order_col)) - 1
    return b.withColumn("rn", rn).join(offsets, "nb").select(
        *df.columns, (F.col("off") + F.col("rn")).alias("idx")
    )


def observation_requests(
    requests: DataFrame, catalog: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Known ids in position order cut into consecutive batches of ``batch_size``."""
    known = global_index(known_requests(requests, catalog), "position")
    batches = known.groupBy(F.floor(F.col("idx") / batch_size).alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("position", "city_id"))).alias("items")
    )
    ids = F.transform("items", lambda x: x["city_id"].cast("string"))
    return batches.select(
        F.col("batch_no").cast("long"),
        F.array_join(ids, ",").alias("ids"),
        F.size("items").alias("n_ids"),
    )


def forecast_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One forecast request per known request row."""
    return known_requests(requests, catalog)


def request_urls(
    requests: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL, first_id: int = 0
) -> DataFrame:
    """Planned requests of both feeds: ``request_id, feed, url`` (no credentials).

    Ids count up from ``first_id``: even steps for batches, odd ones for forecasts.
    """
    obs = observation_requests(requests, catalog).select(
        F.lit(ingest.OBSERVATION_FEED).alias("feed"),
        F.col("batch_no").alias("n"),
        F.format_string(f"{base_url}/group?id=%s&units=metric", F.col("ids")).alias("url"),
    )
    fc = forecast_requests(requests, catalog).select(
        F.lit(ingest.FORECAST_FEED).alias("feed"),
        F.col("position").alias("n"),
        F.format_string(f"{base_url}/forecast?id=%d&units=metric", F.col("city_id")).alias("url"),
    )
    return obs.unionByName(fc).select(
        (2 * F.col("n") + F.when(F.col("feed") == ingest.FORECAST_FEED, 1).otherwise(0) + F.lit(first_id))
        .cast("long").alias("request_id"),
        "feed", "url",
    )


def requests_to_retry(responses: DataFrame) -> DataFrame:
    """Requests whose newest response has no usable body, with the failures since the last usable one."""
    at = F.struct("fetched_at", "request_id")
    seen = ingest.with_parsed(responses).select(
        "feed", "url", at.alias("at"), "status",
        F.coalesce(ingest.is_ok(F.col("status")) & F.col("parsed"), F.lit(False)).alias("usable"),
    )
    good = seen.where("usable").groupBy("feed", "url").agg(F.max("at").alias("good"))
    failed = seen.join(good, ["feed", "url"], "left").where(F.col("good").isNull() | (F.col("at") > F.col("good")))
    return failed.groupBy("feed", "url").agg(
        F.count(F.lit(1)).alias("failures"),
        F.max("good.fetched_at").alias("last_usable_at"),
        F.max_by("status", "at").alias("last_status"),
    )


def status_split(responses: DataFrame) -> DataFrame:
    """Whether each landed response goes on to parsing (status exactly 200)."""
    return responses.select("request_id", "feed", ingest.is_ok(F.col("status")).alias("ok"))


def failures_by_status(responses: DataFrame) -> DataFrame:
    """Non-200 responses (null status included) per feed and status."""
    return (
        responses.where(~ingest.is_ok(F.col("status")))
        .groupBy("feed", "status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
        )
    )


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """200 answers landed more than once for the same url with the same body.

    Groups are formed on a SHA-256 fingerprint of the body beside its length,
    so the shuffle moves 40 bytes per response instead of the body; the text
    of the few duplicated bodies is joined back by request id.
    """
    ok = ingest.ok_responses(responses).where(F.col("body").isNotNull())
    fp = ok.select(
        "request_id", "feed", "url", F.sha2("body", 256).alias("h"), F.length("body").alias("len")
    )
    groups = (
        fp.groupBy("feed", "url", "h", "len")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("request_id")).alias("request_ids"))
        .where(F.col("copies") >= 2)
        .withColumn("first_id", F.col("request_ids")[0])
    )
    bodies = ok.select(F.col("request_id").alias("first_id"), "body")
    return groups.join(bodies, "first_id").select("feed", "url", "body", "copies", "request_ids")


def late_landed_responses(responses: DataFrame, bucket_width: int = LANDING_BUCKET) -> DataFrame:
    """Responses landed more than a day after an earlier-landed response was fetched.

    The running maximum of ``fetched_at`` in landing order is computed within
    ranges of ``request_id``, plus the maximum of all earlier ranges (a table
    with one row per range), so no single task sees the whole table.
    """
    r = responses.select(
        "request_id", "feed", "fetched_at",
        F.unix_micros("fetched_at").alias("us"),
        F.floor(F.col("request_id") / bucket_width).alias("rb"),
    )
    range_max = r.groupBy("rb").agg(F.max("us").alias("m"))
    carry = range_max.select(
        "rb",
        F.max("m").over(Window.orderBy("rb").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"),
    )
    within = F.max("us").over(
        Window.partitionBy("rb").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = r.withColumn("within", within).join(carry, "rb").select(
        "request_id", "feed", "fetched_at", "us",
        F.greatest("within", "carry").alias("prior_max"),
    )
    lag = F.col("prior_max") - F.col("us")
    return prior.where(lag > LATE_MICROS).select(
        "request_id", "feed", "fetched_at", F.floor(lag / 1_000_000).cast("long").alias("lag_seconds")
    )


def catalog_alias_ids(catalog: DataFrame) -> DataFrame:
    """Provider ids that more than one catalog key points at."""
    return (
        catalog.groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("city_key")).alias("keys"))
        .where(F.col("n_keys") >= 2)
    )


_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _folded(key: Column) -> Column:
    """Lower case whatever the position: a sigma that ends a word becomes the usual one."""
    return F.translate(F.lower(key), "ς", "σ")


def unknown_request_keys(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unknown non-null requested keys with the catalog key they most likely meant."""
    unknown = unknown_requests(requests, catalog).where(F.col("city_key").isNotNull())
    norm = _folded(F.regexp_replace(F.col("city_key"), _OUTER_SPACE, ""))
    probes = unknown.withColumn("norm", norm)
    cat = catalog.select(F.col("city_key").alias("cand"), _folded(F.col("city_key")).alias("norm"))
    matched = probes.join(cat, "norm", "left").groupBy("position", "city_key").agg(
        F.count("cand").alias("n"), F.min("cand").alias("cand")
    )
    return matched.select(
        "position", "city_key", F.when(F.col("n") == 1, F.col("cand")).alias("suggestion")
    )


# Reference SQL (DuckDB) for request planning and response bookkeeping.
CITY_LOOKUP_SQL = """
SELECT r.position, r.city_key, c.city_id, c.city_id IS NOT NULL AS known
FROM city_requests r LEFT JOIN city_ids c ON r.city_key = c.city_key
"""

FORECAST_REQUESTS_SQL = """
SELECT r.position, c.city_id FROM city_requests r JOIN city_ids c ON r.city_key = c.city_key
"""

OBSERVATION_REQUESTS_SQL = """
WITH k AS (SELECT r.position, c.city_id, row_number() OVER (ORDER BY r.position) - 1 AS i
           FROM city_requests r JOIN city_ids c ON r.city_key = c.city_key)
SELECT (i // 20)::BIGINT AS batch_no, string_agg(city_id::VARCHAR, ',' ORDER BY position) AS ids,
       count(*)::INT AS n_ids
FROM k GROUP BY i // 20
"""

STATUS_SPLIT_SQL = """
SELECT request_id, feed, coalesce(status = 200, false) AS ok FROM responses
"""

FAILURES_BY_STATUS_SQL = """
SELECT feed, status, count(*) AS n, list(request_id ORDER BY request_id) AS request_ids
FROM responses WHERE status IS DISTINCT FROM 200 GROUP BY feed, status
"""

DUPLICATE_RESPONSES_SQL = """
SELECT feed, url, body, count(*) AS copies, list(request_id ORDER BY request_id) AS request_ids
FROM responses WHERE status = 200 AND body IS NOT NULL GROUP BY feed, url, body HAVING count(*) >= 2
"""

LATE_LANDED_RESPONSES_SQL = """
WITH p AS (SELECT request_id, feed, fetched_at,
                  max(epoch_us(fetched_at)) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING) - epoch_us(fetched_at) AS lag_us
           FROM responses)
SELECT request_id, feed, fetched_at, (lag_us // 1000000)::BIGINT AS lag_seconds
FROM p WHERE lag_us > 86400000000
"""

CATALOG_ALIAS_IDS_SQL = """
SELECT city_id, count(*) AS n_keys, list(city_key ORDER BY city_key) AS keys
FROM city_ids GROUP BY city_id HAVING count(*) >= 2
"""
