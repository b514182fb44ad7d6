"""City-local time from epoch seconds, UTC text and fixed offsets.

Local time is the instant plus the record's UTC offset, kept as
TIMESTAMP_NTZ so that no session time zone (and no daylight-saving gap)
can move it.  Instants are compared as epoch seconds or microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_EPOCH_SECONDS = -62135596800  # 0001-01-01 00:00:00
MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31 23:59:59
MAX_OFFSET_SECONDS = 64800  # +/- 18 hours
UTC_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
RUN_ID_SHAPE = r"^\d{8}T\d{9}\z"
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmssSSS"


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def in_time_range(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (already shifted to wall clock) as TIMESTAMP_NTZ."""
    return F.when(in_time_range(seconds), F.timestamp_add("SECOND", seconds, epoch_ntz()))


def epoch_to_local(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Epoch seconds at a UTC offset as city wall-clock time."""
    return seconds_to_ntz(epoch_seconds + offset_seconds)


def local_midnight(ts: Column) -> Column:
    """Midnight of a TIMESTAMP_NTZ's day, still TIMESTAMP_NTZ."""
    return ts.cast("date").cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the TIMESTAMP_NTZ's month."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def utc_text_to_ntz(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (a real calendar time) as UTC wall clock."""
    return F.when(text.rlike(UTC_TEXT_SHAPE), text.try_cast("timestamp_ntz"))


def ntz_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def ntz_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def run_id_micros(run_id: Column) -> Column:
    """Epoch microseconds of a run id 'yyyyMMddTHHmmssSSS' read as UTC."""
    ntz = F.when(run_id.rlike(RUN_ID_SHAPE), F.to_timestamp_ntz(run_id, F.lit(RUN_ID_FORMAT)))
    return ntz_micros(ntz)


def local_instant_micros(local_ts: Column, offset_seconds: Column) -> Column:
    """UTC instant (epoch microseconds) of a wall-clock time at an offset."""
    return ntz_micros(local_ts) - offset_seconds.cast("long") * 1_000_000


def run_id_for(ts_utc_ntz: Column) -> Column:
    """Render a UTC TIMESTAMP_NTZ as a run id 'yyyyMMddTHHmmssSSS'."""
    return F.date_format(ts_utc_ntz, RUN_ID_FORMAT)
