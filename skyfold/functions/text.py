"""Text rendering: city keys and the extract's CSV field format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gen_city_id(name: Column, country: Column, city_id: Column) -> Column:
    """City key: name, country and id joined by '_', text unchanged."""
    return F.concat_ws("_", name, country, city_id.cast("string"))


def timestamp_text(ts: Column) -> Column:
    """Whole-second timestamp as 'yyyy-MM-dd HH:mm:ss.0'."""
    return F.concat(F.substring(ts.cast("string"), 1, 19), F.lit(".0"))


def plain_number(x: Column) -> Column:
    """Number in plain decimal notation without trailing zeros or point."""
    s = x.cast("string")
    stripped = F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))
    return F.when(s.contains("."), stripped).otherwise(s)


def csv_quote(text: Column) -> Column:
    """Quote a field holding a comma, quote, CR or LF; null becomes empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_field(col: Column, dtype: T.DataType) -> Column:
    """Render one column value the way the extract's CSV writer does."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_text(col)
    elif isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        text = plain_number(col)
    elif isinstance(dtype, T.StringType):
        text = col
    else:
        text = col.cast("string")
    return csv_quote(text)


def csv_line(columns: list[tuple[str, T.DataType]]) -> Column:
    """One CSV record of the given columns, fields joined by ','."""
    return F.concat_ws(",", *[csv_field(F.col(n), t) for n, t in columns])
