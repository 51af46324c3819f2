"""The four-run scenario of the incremental load, end to end on disk."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import comment, empty_database, payload_rows, post, run_id, user
from tidemark.plans import load

H1 = "6f1897f6fcbc707a6b13f1c060fd54d9ed7d7eb9f12937ce21757580cfa50890"
H2 = "f99471c55f6bb3cbc7b06eca8b7cad7b4876105c1e4a775f1eec3d09f8fd490d"
H3 = "a3269dc3212b65a15fac4ed75271aafffcadb692d0f259a9f7e1998324a45c24"
H4 = "e5f5360c6e5b40fe6a4c689d0fe374fefb50cb182364526ef78b4f0b70415e3a"
H5 = "3afa0f868fe8e2cb89fa30bf20ce67046687acf8206ea0da322655333d948bf7"
H6 = "ca5e54ebbbea7cbf48eb1f3412761d69b9e941c8ae6b9939f2b2818d488cf6c5"
H7 = "284610a2bd3f9ae44273ee45e67ddbb4219a3fd1a8f6107438479b9fbe01b4c6"

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _runs():
    ann, zoe = user(1, "Ann", "ann@example.test"), user(2, "Zoë", "zoe@example.test")
    zoe2 = user(2, "Zoë", "zoe2@example.test")
    posts1 = [post(1, 1), post(2, 1), post(3, 2), post(4, 9)]
    comments1 = [comment(1, 1), comment(2, 1), comment(3, 3), comment(4, 99)]
    r1 = {"posts": posts1, "users": [ann, zoe], "comments": comments1}
    r3 = {
        "posts": [post(1, 1), post(2, 1, "t2 edited"), post(3, 2), post(4, 9), post(5, 2)],
        "users": [ann, zoe2],
        "comments": comments1 + [comment(5, 1)],
    }
    r4 = {"posts": [post(2, 1), post(3, 2), post(4, 9), post(5, 2)], "users": [ann, zoe], "comments": r3["comments"]}
    return [r1, r1, r3, r4]


@pytest.fixture(scope="module")
def scenario(spark):
    scratch = tempfile.mkdtemp(prefix="scenario-")
    rows = []
    for i, pages in enumerate(_runs()):
        rows += payload_rows(run_id(i + 1), START + dt.timedelta(days=i), pages, first_id=10 * i + 1)
    wh = empty_database(spark, scratch, rows)
    results = []
    for i in range(4):
        at_ms = int((START + dt.timedelta(days=i, hours=1)).timestamp() * 1000)
        result = load.incremental_run(wh, run_id(i + 1), at_ms)
        current = sorted(r[0] for r in wh.read("post_history").filter("is_current").select("row_hash").collect())
        total = wh.read("post_history").count()
        results.append((result, current, total))
    return wh, results


EXPECTED = [
    # posts inserted, skipped, staged, snapshot writes, history inserted, closed, total, current hashes
    (4, 0, 3, 3, 3, 0, 3, {H1, H2, H3}),
    (0, 4, 3, 0, 0, 0, 3, {H1, H2, H3}),
    (1, 4, 4, 3, 3, 2, 6, {H4, H2, H5, H6}),
    (0, 4, 4, 2, 2, 2, 8, {H4, H2, H3, H7}),
]


@pytest.mark.parametrize("run", range(4))
def test_run_counts(scenario, run):
    _, results = scenario
    result, current, total = results[run]
    ins, skip, staged, snap, hist_in, closed, hist_total, hashes = EXPECTED[run]
    assert result.status == "SUCCESS", result.message
    c = result.counts
    assert (c["posts_inserted"], c["posts_skipped"], c["staged"]) == (ins, skip, staged)
    assert (c["snapshot_writes"], c["history_inserted"], c["history_closed"]) == (snap, hist_in, closed)
    assert total == hist_total
    assert set(current) == hashes and len(current) == len(hashes)


def test_final_state(scenario):
    wh, _ = scenario
    log = wh.read("run_log").orderBy("id").collect()
    assert [r["status"] for r in log] == ["SUCCESS"] * 4
    assert [r["id"] for r in log] == [1, 2, 3, 4]
    ids = [r[0] for r in wh.read("post_history").select("id").orderBy("id").collect()]
    assert ids == list(range(1, 9))
    snapshot = {r["post_id"]: r["row_hash"] for r in wh.read("post_snapshot").collect()}
    assert snapshot == {1: H4, 2: H2, 3: H3, 5: H7}
    # Post 2's snapshot row keeps the lineage of the first run: its hash never changed.
    lineage = wh.read("post_snapshot").filter(F.col("post_id") == 2).first()["loaded_run_id"]
    assert lineage == run_id(1)
    # Raw posts are insert-only: the edited title of post 2 never arrived.
    assert wh.read("raw_posts").filter(F.col("id") == 2).first()["title"] == "t2"
    # Only the last run's batch is left in the stage after the purges.
    staged = {r[0] for r in wh.read("stage_posts").select("load_run_id").distinct().collect()}
    assert staged == {run_id(4)}


def test_bad_page_fails_before_raw_tables_change(spark):
    scratch = tempfile.mkdtemp(prefix="bad-page-")
    pages = {"posts": [{"userId": 1, "id": 1, "body": "no title"}], "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, scratch, payload_rows(run_id(7), START, pages, 1))
    result = load.incremental_run(wh, run_id(7), 1_000)
    assert result.status == "FAILED"
    assert result.message.startswith("PayloadError: ")
    assert "missing:title" in result.message
    assert wh.read("raw_posts").count() == 0
    log = wh.read("run_log").collect()
    assert len(log) == 1 and log[0]["status"] == "FAILED" and log[0]["finished_at"] is not None


def test_stage_rule_fails_after_raw_tables_advance(spark):
    scratch = tempfile.mkdtemp(prefix="long-title-")
    pages = {"posts": [post(1, 1, "x" * 300)], "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, scratch, payload_rows(run_id(8), START, pages, 1))
    result = load.incremental_run(wh, run_id(8), 1_000)
    assert result.status == "FAILED"
    assert result.message.startswith("StageRuleError: ")
    assert wh.read("raw_posts").count() == 1
    assert wh.read("stage_posts").count() == 0
    assert result.counts["posts_inserted"] == 1 and result.counts.get("staged") is None


def test_restart_replaces_started_row(spark):
    scratch = tempfile.mkdtemp(prefix="restart-")
    pages = {"posts": [post(1, 1)], "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, scratch, payload_rows(run_id(9), START, pages, 1))
    load.log_run(wh, run_id(9), "STARTED", 1_000)
    load.log_run(wh, run_id(9), "STARTED", 2_000)
    rows = wh.read("run_log").collect()
    assert len(rows) == 1 and rows[0]["status"] == "STARTED"


def test_stage_twice_is_an_error(spark):
    scratch = tempfile.mkdtemp(prefix="twice-")
    pages = {"posts": [post(1, 1)], "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, scratch, payload_rows(run_id(10), START, pages, 1))
    load.ingest_run(wh, run_id(10), 1_000)
    load.append_stage(wh, load.stage_batch(wh, run_id(10), 1_000), run_id(10))
    with pytest.raises(load.AlreadyStagedError):
        load.append_stage(wh, load.stage_batch(wh, run_id(10), 1_000), run_id(10))
    assert wh.read("stage_posts").count() == 1


def test_a_small_batch_leaves_stored_files_alone(scenario):
    db, _ = scenario
    # Every write holds only what it adds or changes: the second run, with the first one's pages, wrote no post and no version.
    sizes = db.spark.read.parquet(f"{db.root}/post_history").groupBy("write").count().collect()
    assert sum(r["count"] for r in sizes) == 8 + 4 and db.read("post_history").count() == 8
    assert db.read("raw_posts").inputFiles() != [] and len({w.write for w in db.finished}) == len(db.finished)


def test_refresh_reports_what_changed(spark):
    r1, _, r3, _ = _runs()
    pages = [r1, r3, r3]
    rows = [row for i, p in enumerate(pages) for row in payload_rows(run_id(i + 1), START + dt.timedelta(days=i), p, first_id=10 * i + 1)]
    db = empty_database(spark, tempfile.mkdtemp(prefix="refresh-"), rows)
    results = [load.incremental_run(db, run_id(i + 1), 1_000 * (i + 1), refresh=True) for i in range(3)]
    changes = [{r.post_id: (r.action, r.old_hash is None, r.changed) for r in load.refresh_changes(spark, result).collect()} for result in results]
    assert changes[0] == {p: ("inserted", True, []) for p in (1, 2, 3)}
    # The edited title of post 2 arrives; its author's new address and a new comment reach the others.
    assert changes[1] == {1: ("overwritten", False, ["comment_count"]), 2: ("overwritten", False, ["title"]), 3: ("overwritten", False, ["user_email"]), 5: ("inserted", True, [])}
    assert changes[2] == {} and results[2].status == "SUCCESS"
    post2 = db.read("raw_posts").filter("id = 2").collect()
    assert [(r.title, r.ingested_run_id) for r in post2] == [("t2 edited", run_id(3))]
    failed = load.incremental_run(db, run_id(9), 9_000, refresh=True)
    assert load.refresh_changes(spark, failed).count() == 0 or failed.status == "SUCCESS"


@pytest.mark.parametrize("step", ["purge_stage", "stage_batch", "merge_run"])
def test_any_error_is_logged_and_reaches_the_caller(spark, monkeypatch, step):
    good = {"posts": [post(1, 1)], "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, tempfile.mkdtemp(prefix="fault-"), payload_rows(run_id(1), START, good, 1))

    def fail(*args, **kwargs):
        raise ValueError("no space")

    monkeypatch.setattr(load, step, fail)
    with pytest.raises(ValueError):
        load.incremental_run(wh, run_id(1), 1_000)
    row = wh.read("run_log").filter(F.col("run_id") == run_id(1)).first()
    assert (row["status"], row["message"]) == ("FAILED", "ValueError: no space") and row["finished_at"] is not None


def test_a_record_with_an_object_for_text_is_never_lost(spark):
    posts = [post(1, 1), post(2, 1) | {"title": {"a": 1}}]
    pages = {"posts": posts, "users": [user(1, "Ann", "ann@example.test")], "comments": [comment(1, 1)]}
    wh = empty_database(spark, tempfile.mkdtemp(prefix="object-"), payload_rows(run_id(1), START, pages, 1))
    with pytest.raises(load.LoadError):
        load.ingest_run(wh, run_id(1), 1_000)
    counts = {r["dataset"]: r for r in load.ingest_quarantined(wh, run_id(1), 1_000).collect()}
    assert (counts["posts"]["records"], counts["posts"]["bad_records"], counts["posts"]["written"]) == (2, 1, 1)
    assert wh.read("quarantine").count() == 1
