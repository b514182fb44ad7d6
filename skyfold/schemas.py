"""Fixed schemas of the fact and report tables.

Column names and order are those of the extract CSV files and of the
typed tables loaded from them.  Measures are DECIMAL(18,6); city-local
times are TIMESTAMP_NTZ (wall clock without zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
NTZ = T.TimestampNTZType()

OBSERVATION_COLUMNS = [
    ("gen_city_id", T.StringType()),
    ("date", NTZ),
    ("date_time", NTZ),
    ("city_name", T.StringType()),
    ("city_id", T.LongType()),
    ("country_code", T.StringType()),
    ("timezone", T.IntegerType()),
    ("sunrise", NTZ),
    ("sunset", NTZ),
    ("wind_speed", DEC),
    ("wind_deg", DEC),
    ("cloudiness", T.IntegerType()),
    ("temp", DEC),
    ("feels_like", DEC),
    ("temp_min", DEC),
    ("temp_max", DEC),
    ("pressure", DEC),
    ("humidity", DEC),
    ("visibility", T.IntegerType()),
]

FORECAST_COLUMNS = [
    ("gen_city_id", T.StringType()),
    ("date", NTZ),
    ("forecast_date", NTZ),
    ("forecast_date_time", NTZ),
    ("city_name", T.StringType()),
    ("city_id", T.LongType()),
    ("country_code", T.StringType()),
    ("timezone", T.IntegerType()),
    ("wind_speed", DEC),
    ("wind_deg", DEC),
    ("cloudiness", T.IntegerType()),
    ("temp", DEC),
    ("feels_like", DEC),
    ("temp_min", DEC),
    ("temp_max", DEC),
    ("pressure", DEC),
    ("humidity", DEC),
    ("pressure_sea_level", T.IntegerType()),
    ("pressure_grnd_level", T.IntegerType()),
]


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


OBSERVATION_SCHEMA = struct(OBSERVATION_COLUMNS)
FORECAST_SCHEMA = struct(FORECAST_COLUMNS)
OBSERVATION_NAMES = [n for n, _ in OBSERVATION_COLUMNS]
FORECAST_NAMES = [n for n, _ in FORECAST_COLUMNS]

OBSERVATION_FACT_SCHEMA = struct(OBSERVATION_COLUMNS + [("run_id", T.StringType())])
FORECAST_FACT_SCHEMA = struct(FORECAST_COLUMNS + [("run_id", T.StringType())])

# CSV headers: column names with '-' for '_'; the forecast extract heads its
# second column 'dt' (that column is loaded back into 'date' by position).
OBSERVATION_CSV_HEADER = [n.replace("_", "-") for n in OBSERVATION_NAMES]
FORECAST_CSV_HEADER = [n.replace("_", "-") for n in FORECAST_NAMES]
FORECAST_CSV_HEADER[1] = "dt"

AVERAGE_DAILY_TEMPERATURE_SCHEMA = struct(
    [("gen_city_id", T.StringType()), ("date", NTZ), ("average_temp", T.DoubleType())]
)
DAILY_TEMPERATURE_SCHEMA = struct(
    [
        ("date", NTZ),
        ("gen_city_id", T.StringType()),
        ("min_temp", DEC),
        ("max_temp", DEC),
        ("forecasted_temps", T.ArrayType(DEC, True)),
    ]
)

REJECT_SCHEMA = struct(
    [
        ("feed", T.StringType()),
        ("request_id", T.LongType()),
        ("pos", T.IntegerType()),
        ("stage", T.StringType()),
        ("reasons", T.ArrayType(T.StringType(), False)),
        ("payload", T.StringType()),
    ]
)

RESPONSE_SCHEMA = struct(
    [
        ("request_id", T.LongType()),
        ("feed", T.StringType()),
        ("url", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("status", T.IntegerType()),
        ("body", T.StringType()),
        ("error", T.StringType()),
    ]
)

FEEDS = ("current_weather", "forecast")
