"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from storelens.sql_specs import spec_sql


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN",
          "date": "DATE", "timestamp": "TIMESTAMP WITH TIME ZONE"}


def duck_type(t) -> str:
    """The DuckDB name of a Spark type, as DuckDB prints it."""
    s = t.simpleString()
    if s in _TYPES:
        return _TYPES[s]
    if s.startswith("decimal"):
        return s.upper().replace(" ", "")
    if s.startswith("array<"):
        return duck_type(t.elementType) + "[]"
    if s.startswith("map<"):
        return f"MAP({duck_type(t.keyType)}, {duck_type(t.valueType)})"
    return s


def duck_rows(sql: str, base_dir: str, with_types: bool = False):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    if with_types:
        return rel.columns, rel.fetchall(), [str(t) for t in rel.types]
    return rel.columns, rel.fetchall()


def normalized(rows, digits=6):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, name: str, base_dir: str, digits: int = 6):
    cols, expected, types = duck_rows(spec_sql(name), base_dir, with_types=True)
    assert df.columns == cols, (df.columns, cols)
    assert [duck_type(f.dataType) for f in df.schema.fields] == types, (df.schema.simpleString(), types)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
