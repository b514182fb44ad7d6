"""Property tests: conversions and rendering agree with plain Python on random inputs."""

import csv
import datetime as dt
import io
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.text import csv_field, plain_number
from skyfold.functions.time import epoch_to_local

EPOCH = dt.datetime(1970, 1, 1)

epochs = st.integers(min_value=-2_000_000_000, max_value=8_000_000_000)
offsets = st.integers(min_value=-64800, max_value=64800)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(epochs, offsets), min_size=1, max_size=200))
def test_epoch_to_local_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "e bigint, o int")
    got = [r.t for r in df.select(epoch_to_local(F.col("e"), F.col("o")).alias("t")).collect()]
    assert got == [EPOCH + dt.timedelta(seconds=e + o) for e, o in pairs]


texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=30)
decimals = st.decimals(min_value=Decimal("-999999999.999999"), max_value=Decimal("999999999.999999"), places=6,
                       allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), texts), decimals), min_size=1, max_size=100))
def test_csv_fields_parse_back(spark, rows):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DecimalType(18, 6))])
    df = spark.createDataFrame(rows, schema)
    line = F.concat_ws(",", csv_field(F.col("s"), T.StringType()), csv_field(F.col("d"), T.DecimalType(18, 6)))
    for (s, d), r in zip(rows, df.select(line.alias("line"), plain_number(F.col("d")).alias("n")).collect()):
        parsed = next(csv.reader(io.StringIO(r.line, newline="")))
        assert parsed[0] == (s or "")
        assert Decimal(parsed[1]) == d
        assert not r.n.endswith(".") and ("." not in r.n or not r.n.endswith("0"))
