"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(df, relation):
    got = rows_of(df.collect())
    want = rows_of(relation.fetchall())
    assert list(df.columns) == list(relation.columns)
    assert len(got) == len(want)
    assert got == want
