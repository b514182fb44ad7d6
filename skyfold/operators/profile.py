"""Which fields the provider sends, how often and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators import ingest

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def record_fields(record: str) -> set[tuple[str, str]]:
    """Path and JSON type of every field of a record, in objects at any depth.

    A number written with a fraction or exponent is a decimal, also 264371.0.
    """
    # Numbers only count by how they are written, so their values, however long, are never read.
    value = json.loads(record, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0, strict=False)
    found, open_objects = set(), [("", value)] if isinstance(value, dict) else []
    while open_objects:
        above, fields = open_objects.pop()
        for key, inner in fields.items():
            found.add((above + key, _TYPES[type(inner)]))
            if isinstance(inner, dict):
                open_objects.append((f"{above}{key}.", inner))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str, str], list[int]] = {}
        for feed, at, record in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for path, kind in record_fields(record):
                one = seen.setdefault((feed, path, kind), [0, at, at])
                one[:] = one[0] + 1, min(one[1], at), max(one[2], at)
        if seen:
            columns = zip(*((*key, *value) for key, value in seen.items()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["feed", "path", "type", "n", "first", "last"])


def record_field_profile(responses: DataFrame) -> DataFrame:
    """Records of both feeds that hold each field, by path and JSON type, with the first and last time of fetching.

    Forecast slots have their city's fields.  Fields are counted within a batch
    of records first, so what is shuffled doesn't grow with their number.
    """
    # The records keep the time of their response in place of its id.
    timed = responses.withColumn("request_id", F.unix_micros("fetched_at"))
    records = None
    for feed, unnest in ((ingest.OBSERVATION_FEED, ingest.unnest_observations), (ingest.FORECAST_FEED, ingest.unnest_forecasts)):
        part = unnest(timed).where("record IS NOT NULL").select(F.lit(feed).alias("feed"), F.col("request_id").alias("at"), "record")
        records = part if records is None else records.unionByName(part)
    counts = records.mapInArrow(_count_fields, "feed string, path string, type string, n long, first long, last long")
    return counts.groupBy("feed", "path", "type").agg(
        F.sum("n").alias("n_records"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen")
    )
