"""Inventory, canonical row text of the run log, and schema evolution."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from tests.compare import rows_of
from tidemark.operators.schema import evolve_table, side_specs
from tidemark.plans import auditing, migration
from tidemark.schemas import struct_of
from tidemark.sources.tables import stored_bytes, write_tables


def test_inventory(spark, tables_dir, duck):
    got = {r["table_name"]: r for r in migration.table_inventory(spark, tables_dir).collect()}
    keys = dict(
        duck.sql(
            "SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal) FILTER (WHERE is_key) "
            "FROM column_specs WHERE side = 'source' GROUP BY table_name"
        ).fetchall()
    )
    assert set(got) == set(keys)
    for name, row in got.items():
        assert row["n_rows"] == duck.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert row["bytes"] > 0
        assert row["key_columns"] == keys[name] and row["has_key"] == (keys[name] is not None)


def test_canonical_run_log_matches_python_json(spark, tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "run_log.parquet")).to_pylist()
    want = {}
    for r in rows:
        d = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.items()}
        want[r["id"]] = json.dumps(d, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    got = {r["id"]: r["row_json"] for r in auditing.canonical_row_json(spark, tables_dir).collect()}
    assert got == want


def test_evolve_renames_once_and_adds_columns(spark, tables_dir):
    specs = side_specs(spark.read.parquet(os.path.join(tables_dir, "column_specs.parquet")), "target")
    old = spark.createDataFrame(
        [(1, 2, "Ann", "ann@example.test", "t", "b", 0, "h", "r", "extra")],
        "post_id bigint, user_id bigint, user_name string, user_mail string, title string, body string, "
        "comment_count int, row_hash string, load_run_id string, extra string",
    )
    once = evolve_table(old, specs, "stage_posts")
    assert once.columns[:4] == ["post_id", "user_id", "user_name", "user_email"]
    row = once.first()
    assert row["user_email"] == "ann@example.test" and row["load_at_epoch_ms"] is None and "extra" not in once.columns
    twice = evolve_table(once, specs, "stage_posts")
    assert twice.columns == once.columns and rows_of(twice.collect()) == rows_of(once.collect())


def test_inventory_of_an_empty_table(spark, tmp_path):
    write_tables(str(tmp_path), {"raw_users": spark.createDataFrame([], struct_of("raw_users"))})
    sizes = stored_bytes(spark, str(tmp_path), ("raw_users",)).collect()
    assert [(r.table_name, r.bytes > 0) for r in sizes] == [("raw_users", True)]
