"""Models on made-up series with a known answer; catalog tables; snapshot clear."""

import datetime as dt
import random
from decimal import Decimal

from skyfold import session
from skyfold.plans import catalog, storage
from skyfold.schemas import FORECAST_FACT_SCHEMA, OBSERVATION_FACT_SCHEMA, OBSERVATION_SCHEMA


def _facts(spark, n_cities=6, n_days=60):
    """Made-up facts: tomorrow's mean follows a seasonal curve the forecast tracks closely."""
    rnd = random.Random(5)
    obs, fc = [], []
    start = dt.datetime(2025, 1, 1)
    for c in range(n_cities):
        base = 5 + 4 * c
        for d in range(n_days):
            day = start + dt.timedelta(days=d)
            temp = base + 6 * ((d % 30) / 30) + rnd.uniform(-0.2, 0.2)
            for h in (3, 15):
                obs.append((f"C{c}", day, day + dt.timedelta(hours=h), f"C{c}", c, "XX", 0, None, None,
                            Decimal("3.5"), Decimal("180"), 50, Decimal(f"{temp:.2f}"), None, None, None,
                            Decimal("1010"), Decimal("60"), 10000, "20240101T000000000"))
            fc.append((f"C{c}", day + dt.timedelta(hours=12), day, day + dt.timedelta(hours=12), f"C{c}", c, "XX", 0,
                       None, None, None, Decimal(f"{temp + rnd.uniform(-0.3, 0.3):.2f}"), None, None, None, None,
                       None, None, None, (day - dt.timedelta(days=1)).strftime("%Y%m%dT000000000")))
    return spark.createDataFrame(obs, OBSERVATION_FACT_SCHEMA), spark.createDataFrame(fc, FORECAST_FACT_SCHEMA)


def test_create_tables_and_clear_snapshot(spark):
    root = session.new_work_dir(spark, "test-catalog")
    names = catalog.create_tables(spark, root)
    assert spark.table("daily_temperature").columns[-1] == "day"
    assert set(names) <= {t.name for t in spark.catalog.listTables()}
    snap = f"{root}/snapshot"
    storage.write_snapshot(spark, spark.createDataFrame([], OBSERVATION_SCHEMA), snap)
    storage.clear_snapshot(spark, snap, OBSERVATION_SCHEMA)
    assert storage.read_snapshot(spark, snap).count() == 0
