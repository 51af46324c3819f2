"""Change feeds: compaction, application to a copy, streaming against batch, counters and ids."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.changes import apply_changes, compact_changes, merge_changes, replication_status
from tidemark.operators.merge import assign_surrogate_ids
from tidemark.operators.reconcile import id_high_water_mark
from tidemark.plans.migration import region_migration
from tidemark.sources.tables import REPLICATED_TABLES

POSTS = "id bigint, user_id bigint, title string, body string, ingested_run_id string, ingested_at_epoch_ms bigint"
T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def change(seq, op, key, row=None, table="raw_posts", late=False):
    ts = T0 + dt.timedelta(minutes=seq if not late else seq - 100)
    data = None if row is None else json.dumps(dict(row, id=key))
    return (seq, table, op, ts, key, data)


def _row(title, user=1):
    return {"user_id": user, "title": title, "body": "b", "ingested_run_id": "r", "ingested_at_epoch_ms": 5}


def _target(spark):
    return spark.createDataFrame([(1, 1, "one", "b", "r", 5), (2, 1, "two", "b", "r", 5), (3, 1, "three", "b", "r", 5)], POSTS)


FEED = [
    change(10, "update", 1, _row("one v2")),
    change(11, "insert", 4, _row("four")),
    change(12, "delete", 2),
    change(13, "insert", 9, _row("canary")),
    change(14, "delete", 9),
    change(15, "delete", 77),
    change(16, "update", 1, {"title": None, "user_id": 3}),
    change(11, "insert", 4, _row("four")),
    change(17, "insert", 5, _row("five"), table="raw_users"),
]


def test_surrogate_ids_are_dense_and_ordered(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("post_id"))
    got = assign_surrogate_ids(rows, 100, buckets=6).select("post_id", "id").collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(101, 5101))
    by_key = sorted(got, key=lambda r: r["post_id"])
    assert [r["id"] for r in by_key] == ids


def test_high_water_mark_cases(spark):
    counters = spark.createDataFrame(
        [("a", "id", "source", 10, True), ("b", "id", "source", 1, False), ("c", "id", "source", None, False), ("d", "id", "source", 3, True)],
        "table_name string, column_name string, side string, last_value bigint, is_called boolean",
    )
    maxima = spark.createDataFrame([("a", "id", 9), ("b", "id", 0), ("c", "id", 40), ("d", "id", 0)], "table_name string, column_name string, max_id bigint")
    got = {r["table_name"]: (r["last_value"], r["is_called"], r["next_id"]) for r in id_high_water_mark(counters, maxima).collect()}
    assert got == {"a": (10, True, 11), "b": (1, False, 1), "c": (40, True, 41), "d": (3, True, 4)}


def test_validity_intervals_split_a_hot_post(spark):
    from tidemark.operators.history import validity_intervals

    rnd = random.Random(3)
    rows = []
    for i in range(600):
        post = 1 if i % 3 else rnd.randint(2, 40)
        rows.append((i + 1, post, rnd.randint(0, 200), i % 7 == 0))
    df = spark.createDataFrame(rows, "id bigint, post_id bigint, valid_from_epoch_ms bigint, is_current boolean")
    got = {r["id"]: r["valid_to_epoch_ms"] for r in validity_intervals(df, chunks=5).collect()}
    want = {}
    for post in {r[1] for r in rows}:
        versions = sorted((r for r in rows if r[1] == post), key=lambda r: (r[2], r[0]))
        for a, b in zip(versions, versions[1:] + [None]):
            want[a[0]] = None if b is None else b[2]
    assert got == want


def _model_apply(target: dict, feed: list[tuple]) -> dict:
    """Plain statement of change application: last change per key after the last truncate."""
    once = {c[0]: c for c in feed if c[1] == "raw_posts"}
    cuts = [s for s, c in once.items() if c[2] == "truncate"]
    cut = max(cuts) if cuts else None
    state = {} if cut is not None else dict(target)
    last = {}
    for seq in sorted(once):
        c = once[seq]
        if c[2] == "truncate" or (cut is not None and seq <= cut):
            continue
        last[c[4]] = c
    for key, c in last.items():
        if c[2] == "delete":
            state.pop(key, None)
        else:
            row = json.loads(c[5])
            state[key] = (row.get("user_id"), row.get("title"))
    return state


ops = st.sampled_from(["insert", "update", "delete", "delete", "truncate"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), unique=True, max_size=300), st.integers(1, 9), st.integers(0, 10**6))
def test_surrogate_ids_for_any_keys(spark, keys, buckets, high_water):
    rows = spark.createDataFrame([(k,) for k in keys], "post_id bigint")
    got = sorted((r["post_id"], r["id"]) for r in assign_surrogate_ids(rows, high_water, buckets=buckets).collect())
    assert got == [(k, high_water + i + 1) for i, k in enumerate(sorted(keys))]


def test_validity_intervals_of_many_versions_equal_a_plain_lead(spark):
    from pyspark.sql import Window
    from tidemark.operators.history import validity_intervals

    # Post 0 holds a third of three million versions; start times repeat.
    rows = spark.range(3_000_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100000) post_id", "pmod(xxhash64(id), 5000000) valid_from_epoch_ms", "id % 7 = 0 is_current"
    )
    plain = F.lead("valid_from_epoch_ms").over(Window.partitionBy("post_id").orderBy("valid_from_epoch_ms", "id"))
    want = rows.select("id", plain.alias("want"))
    got = validity_intervals(rows, chunks=16).join(want, "id")
    assert got.count() == 3_000_000 and got.filter("not valid_to_epoch_ms <=> want").count() == 0


def test_partial_changes_keep_the_other_columns(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 4)], "post_id long, title string, n int")
    feed = [
        (1, "t", "update", 1, '{"post_id": 1, "n": 7}'), (2, "t", "update", 1, '{"post_id": 1, "title": null}'), (3, "t", "delete", 2, None),
        (4, "t", "delete", 3, None), (5, "t", "insert", 3, '{"post_id": 3, "n": 9}'), (6, "other", "truncate", None, None), (7, "t", "insert", 5, '{"title": "e"}'),
    ]
    log = spark.createDataFrame([(*c[:3], None, *c[3:]) for c in feed], "seq long, table_name string, op string, ts timestamp, row_key long, row_data string")
    merged = merge_changes(target, log, "t", "post_id")
    assert {tuple(r) for r in merged.collect()} == {(1, None, 7), (3, None, 9), (4, "d", 4), (5, "e", None)}


def test_migration_replicates_every_table(spark, small_dir):
    report = region_migration(spark, small_dir).collect()
    assert {r.table_name for r in report if r.step == "replication"} == set(REPLICATED_TABLES)
    assert {r.status for r in report if r.step == "reconcile"} == {"PASS"}
