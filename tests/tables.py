"""Build small typed tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import ArrayType, StructType

from convene.schema import TABLES


def _fill(schema: StructType, row: dict):
    out = []
    for f in schema.fields:
        v = row.get(f.name)
        if isinstance(f.dataType, StructType) and isinstance(v, dict):
            v = _fill(f.dataType, v)
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            v = [_fill(f.dataType.elementType, x) for x in (v or [])]
        elif f.dataType.typeName() == "decimal" and v is not None:
            v = Decimal(str(v))
        out.append(v)
    return tuple(out)


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    return spark.createDataFrame([_fill(schema, r) for r in rows], schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def hours(h: float) -> int:
    return int(h * 3600)
