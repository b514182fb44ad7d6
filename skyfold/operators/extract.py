"""Both extracts: records checked, typed rows kept, failures set aside.

``checked_observations`` / ``checked_forecasts`` evaluate the feed's rules
and conversions once per record and carry the outcome beside the typed
columns.  Jobs land that table once and split it into the fact rows and the
record rejects, so the bodies are parsed a single time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators import ingest
from skyfold.operators.contracts import (
    FORECAST_RULES,
    OBSERVATION_RULES,
    broken_rules,
    violation_paths,
)
from skyfold.operators.convert import forecast_columns, observation_columns
from skyfold.functions import json as J
from skyfold.schemas import FORECAST_NAMES, OBSERVATION_NAMES

KEPT = "kept"
#: Record keys whose absence leaves a usable observation.
EASED_KEYS = ("coord", "visibility", "wind", "clouds")
_COLUMN_CACHE: dict = {}


def _feed_columns(feed: str):
    """(paths, conversion, typed columns) of a feed, built once per Spark context.

    Columns refer to the staged field columns by name, so one set serves
    every DataFrame; building them anew costs hundreds of JVM calls.
    """
    from pyspark import SparkContext

    key = (feed, id(SparkContext._active_spark_context))
    if key not in _COLUMN_CACHE:
        get = _field_getter()
        if feed == ingest.OBSERVATION_FEED:
            paths = violation_paths(broken_rules(OBSERVATION_RULES, get))
            cols, conversion = observation_columns(get)
        else:
            rule_paths = violation_paths(broken_rules(FORECAST_RULES, get))
            # Without a city object the slot cannot pass, whatever keys it carries.
            paths = F.when(
                F.col("city").isNull() & (F.size(rule_paths) == 0), F.array(F.lit("city"))
            ).otherwise(rule_paths)
            cols, conversion = forecast_columns(get)
        _COLUMN_CACHE[key] = (paths, conversion, cols)
    return _COLUMN_CACHE[key]


def _field_getter():
    """Look up a dotted path under the staged top-level field columns."""

    def get(path: str):
        top, _, rest = path.partition(".")
        v = F.col(f"f_{top}")
        return J.get(v, rest) if rest else v

    return get


def _payload(paths, conversion, text):
    """The record as JSON, rendered only for records that are set aside."""
    return F.when((F.size(paths) > 0) | (F.size(conversion) > 0), text)


def _outcome(paths, conversion):
    return (
        F.when(F.size(paths) > 0, F.lit("validation"))
        .when(F.size(conversion) > 0, F.lit("conversion"))
        .otherwise(F.lit(KEPT))
    )


def checked_observations(responses: DataFrame) -> DataFrame:
    """Every current-weather record with its outcome, reasons and typed columns."""
    tops = sorted({r.path for r in OBSERVATION_RULES})
    recs = ingest.observation_records(
        responses, lambda r: [J.get(r, t).alias(f"f_{t}") for t in tops]
    )
    record = F.col("record")
    get = _field_getter()
    paths, conversion, cols = _feed_columns(ingest.OBSERVATION_FEED)
    return recs.select(
        F.lit(ingest.OBSERVATION_FEED).alias("feed"),
        "request_id",
        "pos",
        paths.alias("paths"),
        conversion.alias("conversion"),
        _outcome(paths, conversion).alias("outcome"),
        _payload(paths, conversion, F.to_json(record)).alias("payload"),
        _record_city(get("id")).alias("record_city_id"),
        *cols,
    )


def eased_observations(responses: DataFrame, optional: Iterable[str]) -> DataFrame:
    """Records that are valid only because they may lack some keys: request_id, pos and typed columns.

    ``optional`` names keys of the record ('coord', 'visibility', 'wind', 'clouds').  A key
    that is there must hold what it always had to, so null or an empty object
    still fails.  Columns of a missing key are null.
    """
    optional = sorted(set(optional))
    unknown = set(optional) - set(EASED_KEYS)
    if unknown:
        raise ValueError(f"only {', '.join(EASED_KEYS)} can be optional, not {', '.join(sorted(unknown))}")
    tops = sorted({r.path for r in OBSERVATION_RULES})
    recs = ingest.observation_records(responses, lambda r: [J.get(r, t).alias(f"f_{t}") for t in tops])
    paths, conversion, cols = _feed_columns(ingest.OBSERVATION_FEED)
    missing = F.array_compact(F.array(*[F.when(F.col(f"f_{k}").isNull(), F.lit(k)) for k in optional], F.lit(None).cast("string")))
    checked = recs.select("request_id", "pos", missing.alias("missing"), paths.alias("paths"), conversion.alias("conversion"), *cols)
    # A reason starts with the path that it is about.
    other = F.filter("conversion", lambda reason: ~F.array_contains("missing", F.regexp_extract(reason, "^[a-z_]+", 0)))
    eased = (F.size("missing") > 0) & (F.size(F.array_except("paths", "missing")) == 0) & (F.size(other) == 0)
    return checked.where(eased).select("request_id", "pos", *OBSERVATION_NAMES)


def _record_city(v):
    """Numeric value of a record's id (264371.0 gives 264371), else null."""
    d = F.try_variant_get(v, "$", "decimal(38,9)")
    return F.when(J.is_number(v), d.try_cast("bigint"))


def checked_forecasts(responses: DataFrame) -> DataFrame:
    """Every forecast slot, merged with its city, with outcome and typed columns."""
    tops = sorted({r.path for r in FORECAST_RULES})
    recs = ingest.forecast_records(
        responses,
        lambda c, s: [ingest.merged_field(c, s, t).alias(f"f_{t}") for t in tops],
    )
    city, slot = F.col("city"), F.col("slot")
    paths, conversion, cols = _feed_columns(ingest.FORECAST_FEED)
    payload = _payload(paths, conversion, F.to_json(F.struct(city.alias("city"), slot.alias("slot"))))
    return recs.select(
        F.lit(ingest.FORECAST_FEED).alias("feed"),
        "request_id",
        "pos",
        paths.alias("paths"),
        conversion.alias("conversion"),
        _outcome(paths, conversion).alias("outcome"),
        payload.alias("payload"),
        *cols,
    )


def kept_observations(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("outcome") == KEPT).select(*OBSERVATION_NAMES)


def kept_forecasts(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("outcome") == KEPT).select(*FORECAST_NAMES)


def observation_extract(responses: DataFrame) -> DataFrame:
    """Typed city-local observation rows of every valid current-weather record."""
    return kept_observations(checked_observations(responses))


def forecast_extract(responses: DataFrame) -> DataFrame:
    """Typed city-local forecast-slot rows of every valid merged slot."""
    return kept_forecasts(checked_forecasts(responses))


def record_rejects(checked: DataFrame) -> DataFrame:
    """Rejected records of a checked table in the rejects layout."""
    bad = checked.where(F.col("outcome") != KEPT)
    reasons = F.when(F.col("outcome") == "validation", F.col("paths")).otherwise(F.col("conversion"))
    return bad.select(
        "feed",
        "request_id",
        "pos",
        F.col("outcome").alias("stage"),
        reasons.alias("reasons"),
        "payload",
    )


def response_rejects(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Failed responses ('http') and 200 bodies that are not JSON ('parse')."""
    if feed is not None:
        responses = responses.where(F.col("feed") == feed)
    ok = ingest.is_ok(F.col("status"))
    parsed, _ = J.parse_strict(F.col("body"))
    http_reason = F.concat(
        F.lit("status "),
        F.coalesce(F.col("status").cast("string"), F.lit("none")),
        F.when(F.col("error").isNotNull(), F.concat(F.lit(": "), F.col("error"))).otherwise(F.lit("")),
    )
    stage = F.when(~ok, F.lit("http")).when(~parsed, F.lit("parse"))
    reason = F.when(~ok, http_reason).otherwise(F.lit("body is not one complete JSON text"))
    return (
        responses.select(
            "feed",
            "request_id",
            F.lit(None).cast("int").alias("pos"),
            stage.alias("stage"),
            F.array(reason).alias("reasons"),
            F.col("body").alias("payload"),
        )
        .where(F.col("stage").isNotNull())
    )


def rejects(responses: DataFrame) -> DataFrame:
    """Every failure of both extracts in one table, from a single parse per body."""
    return (
        checked_all(responses)
        .where(F.col("outcome") != KEPT)
        .select("feed", "request_id", "pos", F.col("outcome").alias("stage"), "reasons", "payload")
    )


def reject_summary(rejects_df: DataFrame) -> DataFrame:
    """Reject rows and distinct responses per feed and stage."""
    return rejects_df.groupBy("feed", "stage").agg(
        F.count(F.lit(1)).alias("n_rejects"),
        F.countDistinct("request_id").alias("n_responses"),
    )


def validate_observations(responses: DataFrame) -> DataFrame:
    """Whether each unnested current-weather record meets the record rules."""
    c = checked_observations(responses)
    return c.select("request_id", "pos", (F.size("paths") == 0).alias("valid"))


def validate_forecasts(responses: DataFrame) -> DataFrame:
    """Whether each merged forecast slot meets the record rules."""
    c = checked_forecasts(responses)
    return c.select("request_id", "pos", (F.size("paths") == 0).alias("valid"))


def violation_reasons(responses: DataFrame) -> DataFrame:
    """Broken rule paths of every invalid record of either feed."""
    cols = ["feed", "request_id", "pos", "paths"]
    obs = checked_observations(responses).select(*cols)
    fc = checked_forecasts(responses).select(*cols)
    return obs.unionByName(fc).where(F.size("paths") > 0)


def extract_counts(responses: DataFrame) -> DataFrame:
    """Per feed: responses, ok ones, unparsed ones, records, kept and rejected."""
    ok = ingest.is_ok(F.col("status"))
    per_response = responses.groupBy("feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(ok, 1)).alias("ok"),
    )
    per_record = checked_all(responses).groupBy("feed").agg(
        F.count(F.when(F.col("outcome") == "parse", 1)).alias("unparsed"),
        F.count(F.when(F.col("pos").isNotNull(), 1)).alias("records"),
        F.count(F.when(F.col("outcome") == KEPT, 1)).alias("kept"),
    )
    out = per_response.join(per_record, "feed", "left").fillna(0, ["unparsed", "records", "kept"])
    return out.select(
        "feed", "responses", "ok", "unparsed", "records", "kept",
        (F.col("records") - F.col("kept")).alias("rejected"),
    )


def city_observation_coverage(
    requests: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Per requested known city: request rows, kept observations and last record time."""
    from skyfold.functions.time import ntz_seconds
    from skyfold.operators.acquire import known_requests

    wanted = known_requests(requests, catalog).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("requested")
    )
    kept = observation_extract(responses).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(ntz_seconds(F.col("date_time")) - F.col("timezone")).alias("last_dt"),
    )
    return wanted.join(kept, "city_id", "left").select(
        "city_id",
        "requested",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        F.col("last_dt").cast("long").alias("last_dt"),
    )


def reject_rate_by_city(responses: DataFrame) -> DataFrame:
    """Per record city id: records landed, records set aside and their share."""
    c = checked_observations(responses)
    return c.groupBy(F.col("record_city_id").alias("city_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("outcome") != KEPT, 1)).alias("rejected"),
    ).withColumn("rate", F.col("rejected") / F.col("records"))


def checked_all(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Every response and record in one pass over the responses: one parse per body.

    A failed or unparseable response yields one row (``pos`` null, outcome
    ``http`` or ``parse``); a parsed 200 response yields one row per record,
    judged by its own feed's rules.  Columns: ``feed, request_id, pos,
    outcome, reasons, payload``; with ``feed`` given, only that feed's
    responses are read and its typed columns follow, so a job can land this
    one table and split it into fact rows and rejects.
    """
    if feed is not None:
        responses = responses.where(F.col("feed") == feed)
    df = ingest.with_parsed(responses)
    ok = ingest.is_ok(F.col("status"))
    feed_col = F.col("feed")
    env_city = J.get(F.col("value"), "city")
    city = F.when((feed_col == ingest.FORECAST_FEED) & J.is_object(env_city), env_city)
    staged = df.select("request_id", "feed", "status", "body", "error", ok.alias("ok"), "parsed", city.alias("city"),
                       ingest.record_list(F.col("value")).alias("records"))
    rules = {ingest.OBSERVATION_FEED: OBSERVATION_RULES, ingest.FORECAST_FEED: FORECAST_RULES}
    tops = sorted({r.path for f, rs in rules.items() if feed in (None, f) for r in rs})
    marker = F.array(F.lit(None).cast("variant"))
    items = F.when(F.col("ok") & F.col("parsed"), F.col("records")).otherwise(marker)
    gen = F.transform(
        items,
        lambda r: F.struct(r.alias("slot"), *[ingest.merged_field(F.col("city"), r, t).alias(f"f_{t}") for t in tops]),
    )
    rows = staged.select(
        "request_id", "feed", "status", "body", "error", "ok", "parsed", "city",
        F.posexplode(gen).alias("p", "item"),
    ).select("request_id", "feed", "status", "body", "error", "ok", "parsed", "city", "p", "item.*")
    typed: list = []
    if feed is None:
        o_paths, o_conv, _ = _feed_columns(ingest.OBSERVATION_FEED)
        f_paths, f_conv, _ = _feed_columns(ingest.FORECAST_FEED)
        is_obs = F.col("feed") == ingest.OBSERVATION_FEED
        paths = F.when(is_obs, o_paths).otherwise(f_paths)
        conversion = F.when(is_obs, o_conv).otherwise(f_conv)
        record_json = F.when(is_obs, F.to_json(F.col("slot"))).otherwise(
            F.to_json(F.struct(F.col("city").alias("city"), F.col("slot").alias("slot")))
        )
    else:
        paths, conversion, typed = _feed_columns(feed)
        record_json = (
            F.to_json(F.col("slot")) if feed == ingest.OBSERVATION_FEED
            else F.to_json(F.struct(F.col("city").alias("city"), F.col("slot").alias("slot")))
        )
    response_level = ~(F.col("ok") & F.col("parsed"))
    http_reason = F.concat(
        F.lit("status "),
        F.coalesce(F.col("status").cast("string"), F.lit("none")),
        F.when(F.col("error").isNotNull(), F.concat(F.lit(": "), F.col("error"))).otherwise(F.lit("")),
    )
    outcome = (
        F.when(~F.col("ok"), F.lit("http"))
        .when(~F.col("parsed"), F.lit("parse"))
        .otherwise(_outcome(paths, conversion))
    )
    reasons = (
        F.when(~F.col("ok"), F.array(http_reason))
        .when(~F.col("parsed"), F.array(F.lit("body is not one complete JSON text")))
        .when(F.size(paths) > 0, paths)
        .otherwise(conversion)
    )
    payload = F.when(response_level, F.col("body")).when(outcome != KEPT, record_json)
    return rows.select(
        "feed",
        "request_id",
        F.when(~response_level, F.col("p")).cast("int").alias("pos"),
        outcome.alias("outcome"),
        reasons.alias("reasons"),
        payload.alias("payload"),
        *typed,
    )


def rejects_of(checked: DataFrame) -> DataFrame:
    """The rejects layout of a :func:`checked_all` table."""
    return checked.where(F.col("outcome") != KEPT).select(
        "feed", "request_id", "pos", F.col("outcome").alias("stage"), "reasons", "payload"
    )
