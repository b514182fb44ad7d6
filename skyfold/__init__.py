"""skyfold: weather-feed extracts and reports as Spark DataFrame jobs.

The package turns landed provider responses (current observations and
five-day forecasts) into typed, city-local fact tables, sets failures aside
with reasons, publishes run-stamped CSV extracts and derives the daily
reports and analytics from the fact tables.  Every function takes and
returns DataFrames (or Columns), so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
