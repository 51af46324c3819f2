"""Properties of the snapshot and history merges over random sequences of batches, and of writes."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.plans import load
from tidemark.plans.database import Database
from tidemark.schemas import STORED_COLUMNS, struct_of
from tidemark.sources.tables import table_path, write_tables

STAGE = struct_of("stage_posts")

# A batch: post id -> title variant; bodies and authors are fixed made-up values.
batches = st.lists(st.dictionaries(st.integers(1, 6), st.sampled_from(["a", "b", "c"]), min_size=1, max_size=6), min_size=1, max_size=4)


def _batch(spark, run, at, posts):
    rows = [(p, 1, "Ann", "ann@example.test", t, "body", p % 3, None, run, at) for p, t in sorted(posts.items())]
    df = spark.createDataFrame(rows, STAGE)
    return df.withColumn("row_hash", row_hash())


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_merges_keep_history_and_snapshot_in_step(spark, sequence):
    folder = tempfile.mkdtemp(prefix="merges-")
    write_tables(f"{folder}/given", {name: spark.createDataFrame([], struct_of(name)) for name in STORED_COLUMNS})
    db = Database(spark, f"{folder}/written", {name: table_path(f"{folder}/given", name) for name in STORED_COLUMNS})
    for i, posts in enumerate(sequence + sequence[-1:]):
        batch = _batch(spark, f"run{i}", 1000 * (i + 1), posts)
        db.write({"stage_posts": batch})
        load.merge_run(db, f"run{i}")
    snapshot, history = db.read("post_snapshot"), db.read("post_history")
    current = history.filter("is_current")
    per_post = {r["post_id"]: r["n"] for r in history.groupBy("post_id").agg(F.count_if("is_current").alias("n")).collect()}
    assert set(per_post.values()) == {1}
    cols = ["post_id", "user_id", "user_name", "user_email", "title", "body", "comment_count", "row_hash"]
    assert sorted(map(tuple, current.select(*cols).collect())) == sorted(map(tuple, snapshot.select(*cols).collect()))
    ids = sorted(r[0] for r in history.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    # The last batch was merged twice; the second time appended nothing.
    last_run = f"run{len(sequence)}"
    assert history.filter(F.col("valid_from_run_id") == last_run).count() == 0
    assert snapshot.filter(F.col("loaded_run_id") == last_run).count() == 0


def test_failed_write_leaves_previous_state(spark):
    root = tempfile.mkdtemp(prefix="failed-write-")
    db = Database(spark, root, {})
    db.write({"a": spark.range(3), "b": spark.range(2)})
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("lost in the middle"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        db.write({"a": spark.range(10), "b": broken})
    for seen in (db, Database.resumed(spark, root, {})):
        assert seen.read("a").count() == 3 and seen.read("b").count() == 2


def test_last_write_of_a_key_counts(spark):
    folder = tempfile.mkdtemp(prefix="keys-")
    rows = lambda pairs: spark.createDataFrame(pairs, "id long, name string")
    given = write_tables(f"{folder}/given", {"raw_users": rows([(1, "a"), (2, "b"), (2, "b"), (None, "c")])})
    db = Database(spark, f"{folder}/written", {"raw_users": table_path(f"{folder}/given", "raw_users")})
    db.write({"raw_users": rows([(2, "x"), (3, "y")])})
    db.write({"raw_users": rows([(3, "z")]), "log": rows([(1, "first")])})
    db.write({"log": rows([(1, "second")])})
    expected = [(1, "a"), (2, "x"), (3, "z"), (None, "c")]
    for seen in (db, Database.resumed(spark, db.root, db.given)):
        assert sorted(map(tuple, seen.read("raw_users").collect()), key=str) == sorted(expected, key=str)
        assert seen.read("log").count() == 2
    assert given["raw_users"].count() == 4
    db.write({}, replaced={"raw_users": rows([(9, "only")])})
    assert [tuple(r) for r in db.read("raw_users").collect()] == [(9, "only")]
