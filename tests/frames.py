"""Building small packhouse tables by hand for worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from packline.sources.tables import LISTS, TABLES


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of one packhouse table with its declared schema; columns not given are NULL."""
    schema = (TABLES | LISTS)[name]
    data = [tuple(_cast(r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _cast(v):
    if isinstance(v, float):
        return Decimal(str(v))
    if isinstance(v, list):
        return [tuple(_cast(x) for x in e) if isinstance(e, tuple) else _cast(e) for e in v]
    return v


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*[F.col(c) for c in cols]).collect())
