"""City-local time conversion must not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.functions.time import epoch_to_local, local_midnight, utc_text_to_ntz

CASES = [
    (1578866399, 7200, dt.datetime(2020, 1, 12, 23, 59, 59)),
    (1578866400, 7200, dt.datetime(2020, 1, 13, 0, 0, 0)),
    (1578787200, -18000, dt.datetime(2020, 1, 11, 19, 0, 0)),
    (1578830944, 20700, dt.datetime(2020, 1, 12, 17, 54, 4)),
    (1583634600, 0, dt.datetime(2020, 3, 8, 2, 30, 0)),
    (-1, 0, dt.datetime(1969, 12, 31, 23, 59, 59)),
    (4102444800, 20700, dt.datetime(2100, 1, 1, 5, 45, 0)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_epoch_to_local_is_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e, o) for e, o, _ in CASES], "e bigint, o int")
        got = df.select(epoch_to_local(F.col("e"), F.col("o")).alias("t"),
                        local_midnight(epoch_to_local(F.col("e"), F.col("o"))).alias("d")).collect()
        assert [r.t for r in got] == [c[2] for c in CASES]
        assert [r.d for r in got] == [dt.datetime(c[2].year, c[2].month, c[2].day) for c in CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_out_of_range_time_is_null(spark):
    df = spark.createDataFrame([(253402300800, 0), (-62135596801, 0)], "e bigint, o int")
    assert [r.t for r in df.select(epoch_to_local(F.col("e"), F.col("o")).alias("t")).collect()] == [None, None]


@pytest.mark.parametrize(
    "text, ok",
    [("2020-01-13 18:00:00", True), ("2020-01-13", False), ("2020-01-13T18:00:00", False),
     ("2020-02-30 00:00:00", False), ("2020-01-13 24:00:00", False), ("2020-01-13 18:00:00 x", False)],
)
def test_utc_text_shape(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(utc_text_to_ntz(F.col("s")).alias("t")).first().t
    assert (got is not None) == ok
