"""The replicated tables after a stream of changes, against changes applied one by one in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter

from tidemark.plans import migration
from tidemark.schemas import STORED_COLUMNS
from tidemark.sources.tables import REPLICATED_TABLES


def apply_in_order(tables: dict[str, list[dict]], feed) -> Counter:
    """(table, key, row) after every change in order of position, each once."""
    state = {name: {row["post_id" if name == "post_snapshot" else "id"]: dict(row) for row in rows} for name, rows in tables.items()}
    for _, table, op, _, key, data in sorted({c[0]: c for c in feed}.values()):
        if table not in state or (key is None and op != "truncate"):
            continue
        if op == "truncate":
            state[table].clear()
        elif op == "delete":
            state[table].pop(key, None)
        else:
            names = [name for name, _ in STORED_COLUMNS[table]]
            row = state[table].setdefault(key, dict.fromkeys(names) | {"post_id" if table == "post_snapshot" else "id": key})
            row |= {name: value for name, value in json.loads(data).items() if name in names}
    return Counter((name, key, json.dumps(row, sort_keys=True)) for name, rows in state.items() for key, row in rows.items())


def _plain(value):
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + value.microsecond if isinstance(value, dt.datetime) else value


def _got(df) -> Counter:
    return Counter((r.table_name, r.row_key, json.dumps(json.loads(r.row), sort_keys=True)) for r in df.collect())


def test_stored_feed(spark, tables_dir):
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()
    tables = {name: [{k: _plain(v) for k, v in row.asDict().items()} for row in read(name)] for name in REPLICATED_TABLES}
    feed = [tuple(r[c] for c in ("seq", "table_name", "op", "ts", "row_key", "row_data")) for r in read("change_log")]
    assert _got(migration.replicate_database(spark, tables_dir)) == apply_in_order(tables, feed)


def _time(name: str, row: dict):
    kinds = dict(STORED_COLUMNS[name])
    return (dt.datetime.fromtimestamp(v / 1e6, dt.timezone.utc) if kinds[c] == "timestamp" and v is not None else v for c, v in row.items())
