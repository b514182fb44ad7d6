"""Queries over a folder of tables: each reads what it needs and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet table per name (``responses``, ``observation_facts`` and so on).
Parameters such as ``as_of`` (first incomplete day, default today) are keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import acquire, climate, extract, forecasts, ingest, offsets, profile, quality, reports, restatements, series
from skyfold.operators.reports import AsOf
from skyfold.sources.tables import read_table


def city_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with its catalog id; ``known`` is false for unknown keys."""
    return acquire.city_lookup(read_table(spark, tables_dir, "city_requests"), read_table(spark, tables_dir, "city_ids"))


def observation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known ids in position order cut into consecutive batches of ``batch_size``."""
    return acquire.observation_requests(read_table(spark, tables_dir, "city_requests"), read_table(spark, tables_dir, "city_ids"))


def forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast request per known request row."""
    return acquire.forecast_requests(read_table(spark, tables_dir, "city_requests"), read_table(spark, tables_dir, "city_ids"))


def requests_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to send again, with how long they have been failing."""
    return acquire.requests_to_retry(read_table(spark, tables_dir, "responses"))


def unknown_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown non-null requested keys with the catalog key they most likely meant."""
    return acquire.unknown_request_keys(read_table(spark, tables_dir, "city_requests"), read_table(spark, tables_dir, "city_ids"))


def catalog_alias_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids that more than one catalog key points at."""
    return acquire.catalog_alias_ids(read_table(spark, tables_dir, "city_ids"))


def status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed response goes on to parsing (status exactly 200)."""
    return acquire.status_split(read_table(spark, tables_dir, "responses"))


def failures_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-200 responses (null status included) per feed and status."""
    return acquire.failures_by_status(read_table(spark, tables_dir, "responses"))


def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200 answers landed more than once for the same url with the same body."""
    return acquire.duplicate_responses(read_table(spark, tables_dir, "responses"))


def late_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed more than a day after an earlier-landed response was fetched."""
    return acquire.late_landed_responses(read_table(spark, tables_dir, "responses"))


def parse_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per 200 response: whether it parsed and how many records it lists."""
    return ingest.parse_bodies(read_table(spark, tables_dir, "responses"))


def unnest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current-weather record: ``request_id, pos, record`` (JSON text)."""
    return ingest.unnest_observations(read_table(spark, tables_dir, "responses"))


def unnest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast slot, as JSON text with the city's keys set on it."""
    return ingest.unnest_forecasts(read_table(spark, tables_dir, "responses"))


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each unnested current-weather record meets the record rules."""
    return extract.validate_observations(read_table(spark, tables_dir, "responses"))


def validate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each merged forecast slot meets the record rules."""
    return extract.validate_forecasts(read_table(spark, tables_dir, "responses"))


def violation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken rule paths of every invalid record of either feed."""
    return extract.violation_reasons(read_table(spark, tables_dir, "responses"))


def observation_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed city-local observation rows of every valid current-weather record."""
    return extract.observation_extract(read_table(spark, tables_dir, "responses"))


def forecast_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed city-local forecast-slot rows of every valid merged slot."""
    return extract.forecast_extract(read_table(spark, tables_dir, "responses"))


def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failure of both extracts in one table, from a single parse per body."""
    return extract.rejects(read_table(spark, tables_dir, "responses"))


def extract_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: responses, ok ones, unparsed ones, records, kept and rejected."""
    return extract.extract_counts(read_table(spark, tables_dir, "responses"))


def average_daily_temperature(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean observed temperature per city key and completed local day."""
    return reports.average_daily_temperature(read_table(spark, tables_dir, "observation_facts"), as_of)


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city key's row with the greatest local ``date_time``."""
    return reports.latest_weather(read_table(spark, tables_dir, "observation_facts"))


def daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest non-null temp per city key and local day."""
    return reports.daily_range(read_table(spark, tables_dir, "observation_facts"))


def collected_forecasts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every forecast temp (nulls and repeats kept) per city key and completed day."""
    return reports.collected_forecasts(read_table(spark, tables_dir, "forecast_facts"), as_of)


def daily_temperature(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Observed range beside every forecast temp for each completed city-day."""
    return reports.daily_temperature(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def forecast_error_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean forecast against mean observed temperature per completed city-day."""
    return reports.forecast_error_daily(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def forecast_within_range_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of a completed city-day's forecast temps inside its observed range."""
    return reports.forecast_within_range_share(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def average_monthly_temperature(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean observed temperature per city key and local calendar month."""
    return reports.average_monthly_temperature(read_table(spark, tables_dir, "observation_facts"), as_of)


def daily_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily humidity, pressure, cloudiness, wind and visibility per city key."""
    return reports.daily_weather_summary(read_table(spark, tables_dir, "observation_facts"))


def daily_observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct times and distinct clock hours per city key and day."""
    return reports.daily_observation_coverage(read_table(spark, tables_dir, "observation_facts"))


def country_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean temp per country and day, plus all-country totals per day."""
    return reports.country_daily_rollup(read_table(spark, tables_dir, "observation_facts"))


def trailing_7day_average(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Seven calendar-day trailing mean of daily means per city key."""
    return reports.trailing_7day_average(read_table(spark, tables_dir, "observation_facts"), as_of)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of temp per city."""
    return climate.approx_temperature_quantiles(read_table(spark, tables_dir, "observation_facts"))


def approx_distinct_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct cities observed per local day."""
    return climate.approx_distinct_cities_per_day(read_table(spark, tables_dir, "observation_facts"))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least ``share`` of all observation rows."""
    return climate.approx_top_cities(read_table(spark, tables_dir, "observation_facts"))


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose temp lies more than ``z_limit`` population SDs from the city mean."""
    return climate.temperature_outliers(read_table(spark, tables_dir, "observation_facts"))


def temperature_anomaly(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each completed day's mean against the city's mean of daily means."""
    return climate.temperature_anomaly(read_table(spark, tables_dir, "observation_facts"), as_of)


def warm_spell_runs(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Maximal runs of consecutive calendar days whose maximum reached ``threshold``."""
    return climate.warm_spell_runs(read_table(spark, tables_dir, "observation_facts"), as_of)


def daylight_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes from sunrise to sunset per city and local day."""
    return climate.daylight_length(read_table(spark, tables_dir, "observation_facts"))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of wind by 45-degree sector and speed band per city."""
    return climate.wind_rose(read_table(spark, tables_dir, "observation_facts"))


def city_temperature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record high and low temp per city with the earliest time each occurred."""
    return climate.city_temperature_records(read_table(spark, tables_dir, "observation_facts"))


def degree_days(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Heating and cooling degree days per city and month from daily means."""
    return climate.degree_days(read_table(spark, tables_dir, "observation_facts"), as_of)


def smoothed_daily_temperature(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Exponentially smoothed daily means per city, s = a*m + (1-a)*previous s."""
    return climate.smoothed_daily_temperature(read_table(spark, tables_dir, "observation_facts"), as_of)


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches longer than six hours between consecutive observation times of a city."""
    return series.observation_gaps(read_table(spark, tables_dir, "observation_facts"))


def hourly_interpolated_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-hour temperature per city, linear between neighbouring points."""
    return series.hourly_interpolated_temperature(read_table(spark, tables_dir, "observation_facts"))


def forecast_bias_model(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Least-squares line from daily mean forecast (x) to daily mean observed (y) per city."""
    return forecasts.forecast_bias_model(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def forecast_skill_vs_persistence(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean absolute error of daily mean forecasts against persistence per city."""
    return forecasts.forecast_skill_vs_persistence(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def forecast_lead_time_error(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean absolute error of forecast temps by whole days between run and slot."""
    return forecasts.forecast_lead_time_error(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of)


def latest_forecast_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently loaded forecast of each city and slot time."""
    return forecasts.latest_forecast_per_slot(read_table(spark, tables_dir, "forecast_facts"))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the temps forecast for each city and slot across runs."""
    return forecasts.forecast_revisions(read_table(spark, tables_dir, "forecast_facts"))


def asof_forecast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each observation with the forecast known beforehand for the slot before it."""
    return forecasts.asof_forecast_pairs(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations (city and time) present more than once, with their variant count."""
    return quality.duplicate_observations(read_table(spark, tables_dir, "observation_facts"))


def dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (city_id, date_time): the version of the greatest run_id."""
    return quality.dedup_observations(read_table(spark, tables_dir, "observation_facts"))


def city_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids seen under several city keys, with each key's span and rows."""
    return quality.city_renames(read_table(spark, tables_dir, "observation_facts"))


def extract_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cities and local time span of every loaded run of both feeds."""
    return quality.extract_run_summary(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"))


def fact_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that break how the extracts derive the key and day columns."""
    return quality.fact_consistency_check(read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"))


def measure_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows outside plausible ranges per rule (only rules with breaking rows)."""
    return quality.measure_range_violations(read_table(spark, tables_dir, "observation_facts"))


def late_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, rows loaded more than a day after observed, and the largest delay."""
    return quality.late_loaded_rows(read_table(spark, tables_dir, "observation_facts"))


def city_observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested known city: request rows, kept observations and last record time."""
    return extract.city_observation_coverage(
        read_table(spark, tables_dir, "city_requests"),
        read_table(spark, tables_dir, "city_ids"),
        read_table(spark, tables_dir, "responses"),
    )


def reject_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record city id: records landed, records set aside and their share."""
    return extract.reject_rate_by_city(read_table(spark, tables_dir, "responses"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rows and distinct responses per feed and stage."""
    return extract.reject_summary(extract.rejects(read_table(spark, tables_dir, "responses")))


def next_day_temperature_model(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fit a linear model of tomorrow's mean on the last days and the forecast;"""
    from skyfold.operators import models

    return models.next_day_temperature_model(
        read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of
    )


def city_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means clusters of cities on standardised climate profiles."""
    from skyfold.operators import models

    return models.city_climate_clusters(read_table(spark, tables_dir, "observation_facts"))


def forecast_bias_by_lead(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Mean signed forecast error per city and lead day (forecast minus observed daily mean)."""
    return forecasts.forecast_bias_by_lead(
        read_table(spark, tables_dir, "observation_facts"), read_table(spark, tables_dir, "forecast_facts"), as_of
    )


def observation_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: how long after observation its rows were loaded (hours)."""
    return quality.observation_freshness(read_table(spark, tables_dir, "observation_facts"))


def forecast_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast runs loaded per city and UTC day of the run, with the longest gap between runs."""
    return forecasts.forecast_run_coverage(read_table(spark, tables_dir, "forecast_facts"))


def city_offset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local days on which a city's reported UTC offset changed."""
    return offsets.city_offset_changes(read_table(spark, tables_dir, "clock_change_observations"))


def offset_change_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose local day shifts because their city's UTC offset changed."""
    return offsets.offset_change_gaps(read_table(spark, tables_dir, "clock_change_observations"))


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the provider sends, by path and JSON type."""
    return profile.record_field_profile(read_table(spark, tables_dir, "responses"))


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose reported average temperature later runs added rows to."""
    return restatements.report_restatements(read_table(spark, tables_dir, "observation_facts"))
