"""Taking back a load, mending a copy and migrating an old schema, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter

from tidemark.operators import merge, reconcile, repair, schema
from tidemark.plans import load, loading, migration
from tidemark.plans.database import Database
from tidemark.schemas import STORED_COLUMNS, struct_of
from tidemark.session import fresh_dir
from tidemark.sources.tables import table_path, write_tables

POSTS = "id bigint, user_id bigint, title string, body string"


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_repair_lists_and_mends_every_difference(spark, tables_dir):
    source, copy = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("raw_posts", "replica_posts"))
    ours, theirs = ({r.id: r for r in df.collect()} for df in (source, copy))
    expected = {}
    for key in ours.keys() | theirs.keys():
        a, b = ours.get(key), theirs.get(key)
        if a != b:
            status = "missing" if b is None else "extra" if a is None else "differs"
            expected[key] = (status, [c for c in source.columns if a[c] != b[c]] if a and b else [])
    found = migration.repair_replica(spark, tables_dir)
    assert {r.id: (r.status, r.columns) for r in found.collect()} == expected and len({s for s, _ in expected.values()}) == 3
    mended = repair.mended_copy(source, copy, found)
    assert reconcile.reconcile_tables({"posts": (source, mended)}).first()["result"] == "PASS"
    assert repair.differing_rows(source, mended).count() == 0


def test_equal_ranges_are_not_compared_row_by_row(spark):
    source = spark.range(20_000).selectExpr("id", "id as user_id", "concat('t', id) as title", "'b' as body")
    # White space, a null for an empty text, repeated rows and a missing id.
    changed = {5000: "t5000 ", 5001: None}
    copy = source.filter("id <> 19999").rdd.map(lambda r: (r.id, r.user_id, changed.get(r.id, r.title), r.body)).toDF(POSTS)
    copy = copy.unionByName(copy.filter("id = 7"))
    ranges = repair.unequal_ranges(source, copy, width=1000)
    assert sorted(r.range for r in ranges.collect()) == [0, 5, 19]
    near = repair._fingerprints(source, ranges, ["title"], "id", 1000, "source")
    assert near.count() == 3000
    got = {r.id: (r.status, r.columns) for r in repair.differing_rows(source, copy, width=1000).collect()}
    assert {k: v for k, v in got.items() if k != 7} == {5000: ("differs", ["title"]), 5001: ("differs", ["title"]), 19999: ("missing", [])}
    assert got[7][0] == "differs"
    nothing = source.limit(0)
    assert repair.differing_rows(nothing, nothing).count() == 0 and repair.differing_rows(source.limit(9), nothing).count() == 9


def plain_undo(history: list[dict], run: str) -> tuple[list[dict], dict]:
    """The history without a run, and the current version (or None) of each post that lost one."""
    lost = {h["post_id"] for h in history if h["valid_from_run_id"] == run}
    kept = [dict(h) for h in history if h["valid_from_run_id"] != run]
    by_post: dict = {}
    for row in kept:
        by_post.setdefault(row["post_id"], []).append(row)
    latest = lambda rows: max(rows, key=lambda h: (h["valid_from_epoch_ms"], h["id"]))
    now = {}
    for post in lost:
        own = by_post.get(post, [])
        if own and not any(h["is_current"] for h in own):
            latest(own)["is_current"] = True
        now[post] = latest([h for h in own if h["is_current"]]) if own else None
    return kept, now


def test_undo_takes_back_stored_runs(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    history = [r.asDict() for r in read("post_history").collect()]
    newest = max(h["valid_from_epoch_ms"] for h in history)
    default = min(h["valid_from_run_id"] for h in history if h["valid_from_epoch_ms"] == newest)
    other = Counter(h["valid_from_run_id"] for h in history).most_common(1)[0][0]
    for run in (None, other):
        kept, now = plain_undo(history, run or default)
        undone = loading.undo_load_run(spark, small_dir, run)
        assert Counter(_rows(undone)) == Counter(tuple(h.values()) for h in kept) and now
        _, lost = merge.undo_history(read("post_history"), run or default)
        snapshot = {r.post_id: r for r in merge.realign_snapshot(read("post_snapshot"), undone, lost).collect()}
        for post, version in now.items():
            assert (post in snapshot) == (version is not None)
            if version:
                assert (snapshot[post].row_hash, snapshot[post].loaded_run_id, snapshot[post].title) == (version["row_hash"], version["valid_from_run_id"], version["title"])
        assert {r for r in snapshot if r not in now} == {r.post_id for r in read("post_snapshot").collect()} - now.keys()


def test_undo_after_a_merge_gives_back_the_history(spark):
    pick = random.Random(6)
    version = lambda i: (i, i, 1, "n", "e", f"v{i}", "b", 0, f"v{i}", "old", 5, True)
    tables = {name: spark.createDataFrame([], struct_of(name)) for name in STORED_COLUMNS}
    tables["post_history"] = spark.createDataFrame([version(i) for i in range(1, 40)], struct_of("post_history"))
    staged = [(p, 1, "n", "e", title, "b", 0, title, "new", 9) for p in range(20, 60) for title in [f"v{p + pick.randint(0, 1)}"]]
    tables["stage_posts"] = spark.createDataFrame(staged, struct_of("stage_posts"))
    folder = fresh_dir(spark, "undo")
    write_tables(folder, tables)
    db = Database(spark, f"{folder}/written", {name: table_path(folder, name) for name in tables})
    counts, _ = load.merge_run(db, "new")
    assert counts["history_inserted"] > 20 and counts["history_closed"] > 0
    back, _ = merge.undo_history(db.read("post_history"), "new")
    assert sorted(_rows(back)) == sorted(_rows(tables["post_history"]))


def test_old_schema_is_migrated_once(spark):
    rows = [(1, "a", "SUCCESS", None, None, None), (1, "a", "SUCCESS", None, None, None)]
    old = {
        "run_log": spark.createDataFrame(rows, struct_of("run_log")).withColumnRenamed("run_id", "runid"),
        "posts_enriched": spark.createDataFrame([(1, 1, None, "e", "t", "b", 2, "r", 5, "h")], struct_of("post_snapshot")).drop("row_hash"),
        "stage_posts": spark.createDataFrame([], struct_of("stage_posts")).withColumnRenamed("user_email", "user_mail").selectExpr("'x' as note", "*"),
    }
    migrated = schema.migrated_tables(spark, old)
    report = {r.table_name: r for r in migration.migrate_schema(spark, old).collect()}
    assert report.keys() == STORED_COLUMNS.keys()
    assert report["run_log"].changes == ["rename_column:runid:run_id"] and (report["run_log"].n_rows, report["run_log"].null_cells) == (2, 6)
    assert report["post_snapshot"].changes == ["add_column:row_hash", "rename_table:posts_enriched"] and report["post_snapshot"].null_cells == 2
    assert report["stage_posts"].changes == ["rename_column:user_mail:user_email"] and report["stage_posts"].columns[-1] == "note"
    assert report["raw_users"].changes == ["create_table"] and report["raw_users"].n_rows == 0
    for name, (_, df) in migrated.items():
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields][: len(STORED_COLUMNS[name])] == list(STORED_COLUMNS[name])
    again = schema.migrated_tables(spark, {name: df for name, (_, df) in migrated.items()})
    assert all(steps == [] and df.columns == migrated[name][1].columns for name, (steps, df) in again.items())
    # An old name stays where the present one is taken.
    both = schema.migrated_tables(spark, {"posts_enriched": old["posts_enriched"], "post_snapshot": migrated["post_snapshot"][1]})
    assert both["posts_enriched"][0] == both["post_snapshot"][0] == []
