"""Decode landed responses and unnest their records.

A response goes on to parsing only when its status is exactly 200.  Its
body must then be one complete JSON text.  Each element of the envelope's
``list`` is a record; forecast envelopes also carry a ``city`` object
whose top-level keys are set on every slot, the city winning on shared keys
(a JSON null in the city still wins).

Two representations are offered.  The Variant one (``*_records``) feeds
validation and typing; the text one (``unnest_*``) renders every record as
JSON text that keeps each number's integer or fractional form (Variant
normalises ``264371.0`` to ``264371``, the JSON reader's raw text does not).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import json as J

OBSERVATION_FEED = "current_weather"
FORECAST_FEED = "forecast"


def is_ok(status: Column) -> Column:
    """Status exactly 200; a null status (transport failure) is not ok."""
    return F.coalesce(status == 200, F.lit(False))


def ok_responses(responses: DataFrame, feed: str | None = None) -> DataFrame:
    df = responses.where(is_ok(F.col("status")))
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df


def dealt(responses: DataFrame) -> DataFrame:
    """Responses over as many tasks as the setting ``spark.skyfold.parsePartitions`` says; unset, as read.

    Parsing is the costly step, so the setting helps with a table that is one large file.
    """
    tasks = responses.sparkSession.conf.get("spark.skyfold.parsePartitions", None)
    return responses.repartition(int(tasks)) if tasks else responses


def with_parsed(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (body is one complete JSON text) and ``value`` (Variant).

    The body is parsed in its own projection; the optimizer does not inline
    a costly expression that later projections use more than once, so each
    body is parsed a single time.
    """
    wrapped = J.wrap_body(F.col("body"))
    staged = dealt(responses).withColumn("__wrapped", wrapped)
    parsed, value = J.unwrap_body(F.col("__wrapped"))
    return staged.withColumn("parsed", parsed).withColumn("value", value).drop("__wrapped")


def record_list(value: Column) -> Column:
    """The envelope's ``list`` as an array of Variants; null unless an array."""
    return F.try_variant_get(value, "$.list", "array<variant>")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """One row per 200 response: whether it parsed and how many records it lists."""
    df = with_parsed(ok_responses(responses))
    n = F.when(
        F.col("parsed"), F.coalesce(F.array_size(record_list(F.col("value"))), F.lit(0))
    ).cast("int")
    return df.select("request_id", "feed", "parsed", n.alias("n_records"))


def observation_records(
    responses: DataFrame, fields: Callable[[Column], list[Column]] | None = None
) -> DataFrame:
    """One row per current-weather record: ``request_id, pos, record`` (Variant).

    ``fields(record)`` may name extra per-record columns.  They are computed
    inside the generator, so later filters on them cannot be pushed below it
    and re-evaluate the extraction.
    """
    df = with_parsed(ok_responses(responses, OBSERVATION_FEED))
    extra = fields or (lambda r: [])
    items = F.transform(record_list(F.col("value")), lambda r: F.struct(r.alias("record"), *extra(r)))
    return df.select("request_id", F.posexplode(items).alias("pos", "item")).select(
        "request_id", "pos", "item.*"
    )


def forecast_records(
    responses: DataFrame, fields: Callable[[Column, Column], list[Column]] | None = None
) -> DataFrame:
    """One row per forecast slot: ``request_id, pos, city, slot`` (Variants).

    ``city`` is null when the envelope has no city object.  ``fields(city,
    slot)`` may name extra per-slot columns, computed inside the generator.
    """
    df = with_parsed(ok_responses(responses, FORECAST_FEED))
    envelope = df.select(
        "request_id",
        J.get(F.col("value"), "city").alias("city"),
        record_list(F.col("value")).alias("slots"),
    )
    city = F.when(J.is_object(F.col("city")), F.col("city"))
    staged = envelope.select("request_id", city.alias("city"), "slots")
    extra = fields or (lambda c, s: [])
    items = F.transform(
        "slots", lambda s: F.struct(s.alias("slot"), *extra(F.col("city"), s))
    )
    return staged.select("request_id", "city", F.posexplode(items).alias("pos", "item")).select(
        "request_id", "city", "pos", "item.*"
    )


def merged_field(city: Column, slot: Column, path: str) -> Column:
    """Value at ``path`` of the slot after the city's keys are set on it."""
    top, _, rest = path.partition(".")
    from_city = J.get(city, top)
    top_value = F.when(from_city.isNotNull(), from_city).otherwise(J.get(slot, top))
    return J.get(top_value, rest) if rest else top_value


def _json_text(raw: Column, var: Column) -> Column:
    """JSON text of one value: raw reader text, re-quoted when a string."""
    return (
        F.when(J.is_string(var), F.to_json(var))
        .when(raw.isNull(), F.lit("null"))
        .otherwise(raw)
    )


def _inside(text: Column) -> Column:
    """Text without its first and last character."""
    return text.substr(F.lit(2), F.length(text) - 2)


def _object_text(entries: Column) -> Column:
    """Render a map<string, json-text> as a JSON object."""
    pairs = F.transform(
        F.map_entries(entries),
        lambda e: F.concat(
            _inside(F.to_json(F.array(e["key"]))),
            F.lit(":"),
            e["value"],
        ),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def _text_map(raw_text: Column, var: Column) -> Column:
    """Top-level entries of an object as map<string, json-text>."""
    raw_map = F.from_json(raw_text, "map<string,string>")
    var_map = F.try_variant_get(var, "$", "map<string,variant>")
    return F.map_zip_with(raw_map, var_map, lambda k, r, v: _json_text(r, v))


def unnest_observations(responses: DataFrame) -> DataFrame:
    """One row per current-weather record: ``request_id, pos, record`` (JSON text)."""
    df = with_parsed(ok_responses(responses, OBSERVATION_FEED)).where("parsed")
    raw = F.from_json(F.col("body"), "struct<list: array<string>>")["list"]
    texts = F.zip_with(raw, record_list(F.col("value")), _json_text)
    return df.select("request_id", F.posexplode(texts).alias("pos", "record"))


def unnest_forecasts(responses: DataFrame) -> DataFrame:
    """One row per forecast slot, as JSON text with the city's keys set on it."""
    df = with_parsed(ok_responses(responses, FORECAST_FEED)).where("parsed")
    raw = F.from_json(F.col("body"), "struct<city: string, list: array<string>>")
    city = J.get(F.col("value"), "city")
    is_city = J.is_object(city)
    # The city's entries are read once for each response, and each record once inside the generator.
    listed = df.select(
        "request_id",
        F.when(is_city, city).isNull().alias("no_city"),
        _text_map(F.when(is_city, raw["city"]), F.when(is_city, city)).alias("city_map"),
        F.arrays_zip(raw["list"].alias("raw"), record_list(F.col("value")).alias("var")).alias("slots"),
    ).withColumn("city_keys", F.map_keys("city_map"))

    def record(slot: Column) -> Column:
        own = F.map_filter(_text_map(slot["raw"], slot["var"]), lambda k, v: ~F.array_contains("city_keys", k))
        return F.when(F.col("no_city") | ~J.is_object(slot["var"]), _json_text(slot["raw"], slot["var"])).otherwise(
            _object_text(F.map_concat("city_map", own))
        )

    return listed.select("request_id", F.posexplode(F.transform("slots", record)).alias("pos", "record"))
