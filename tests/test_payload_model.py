"""The payload jobs against the plain-Python statement of the rules, on every stored fetched body."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.payload_model import analyse, assess
from tidemark.plans import ingestion

FOLDERS = ["sf0.01", "odd"]


def _bodies(root):
    return pq.read_table(os.path.join(root, "api_payloads.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.environ["TEST_DATA_DIR"].rstrip("/") + "/" + request.param
    rows = _bodies(root)
    model = {"records": [], "invalid": [], "analysed": {}}
    for row in rows:
        reason, records = assess(row["http_status"], row["body"])
        if reason:
            model["invalid"].append((row["body_id"], reason))
            continue
        for pos, rec in enumerate(records):
            model["records"].append((row["body_id"], pos))
            model["analysed"][(row["body_id"], pos)] = (row["dataset"], row["run_id"], analyse(row["dataset"], rec))
    return root, model


def test_judging(spark, folder):
    root, model = folder
    got = ingestion.json_payload_records(spark, root).collect()
    assert sorted((r["body_id"], r["reason"]) for r in got if r["pos"] == -1) == sorted(model["invalid"])
    assert sorted((r["body_id"], r["pos"]) for r in got if r["pos"] >= 0) == sorted(model["records"])


def test_required_keys(spark, folder):
    root, model = folder
    got = sorted((r["body_id"], r["pos"], r["dataset"], list(r["missing"])) for r in ingestion.required_keys_check(spark, root).collect())
    want = sorted((b, p, d, a[0]) for (b, p), (d, _, a) in model["analysed"].items() if a[0])
    assert got == want


def test_nested_shapes(spark, folder):
    root, model = folder
    got = sorted((r["body_id"], r["pos"], r["path"], r["problem"], r["missing"]) for r in ingestion.nested_shape_check(spark, root).collect())
    want = sorted((b, p, s[0], s[1], s[2]) for (b, p), (d, _, a) in model["analysed"].items() for s in a[1])
    assert got == want


@pytest.mark.parametrize("dataset,job", [("posts", ingestion.map_posts), ("users", ingestion.map_users), ("comments", ingestion.map_comments)])
def test_mapping(spark, folder, dataset, job):
    root, model = folder
    df = job(spark, root)
    cols = [c for c in df.columns if c not in ("body_id", "pos")]
    got = sorted((r["body_id"], r["pos"], *[r[c] for c in cols]) for r in df.collect())
    want = sorted(
        (b, p, *[a[2][c] for c in cols]) for (b, p), (d, _, a) in model["analysed"].items() if d == dataset and a[2] is not None
    )
    assert got == want


def test_violations(spark, folder):
    root, model = folder
    got = sorted((r["body_id"], r["pos"], list(r["reasons"])) for r in ingestion.payload_violations(spark, root).collect())
    want = sorted([(b, -1, [reason]) for b, reason in model["invalid"]] + [(b, p, a[3]) for (b, p), (_, _, a) in model["analysed"].items() if a[3]])
    assert got == want


def _responses(rows):
    best = {}
    for row in rows:
        k = (row["run_id"], row["dataset"], row["page"])
        if k not in best or (row["fetched_at"], row["body_id"]) > (best[k]["fetched_at"], best[k]["body_id"]):
            best[k] = row
    return list(best.values())


def _pending_run(root):
    rows = _bodies(root)
    logged = {r["run_id"] for r in pq.read_table(os.path.join(root, "run_log.parquet")).to_pylist()}
    last = {}
    for r in rows:
        last[r["run_id"]] = max(last.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    run = max((t, r) for r, t in last.items() if r not in logged)[1]
    return run, int(last[run].timestamp() * 1000)


def _mapped_by_run(root, run, dataset):
    """Mapped rows of a run's response pages in (page, pos) order."""
    out = []
    for row in sorted(_responses(_bodies(root)), key=lambda r: r["page"]):
        if row["run_id"] != run or row["dataset"] != dataset:
            continue
        reason, records = assess(row["http_status"], row["body"])
        for pos, rec in enumerate(records or []):
            mapped = analyse(dataset, rec)[2]
            if mapped is not None:
                out.append(mapped)
    return out


def test_profile(spark, folder):
    root, _ = folder
    counts = {}
    for row in _responses(_bodies(root)):
        reason, records = assess(row["http_status"], row["body"])
        for rec in records or []:
            total = counts.setdefault((row["run_id"], row["dataset"]), {"_n": 0})
            total["_n"] += 1
            for key, value in rec.items():
                c = total.setdefault(key, [0, 0])
                c[0] += 1
                c[1] += value is None
    want = sorted((r, d, k, t["_n"], v[0], v[1]) for (r, d), t in counts.items() for k, v in t.items() if k != "_n")
    got = sorted(tuple(r) for r in ingestion.payload_profile(spark, root).collect())
    assert got == want


def test_insert_if_absent_and_upsert(spark, folder):
    root, _ = folder
    run, at_ms = _pending_run(root)
    stored = {r["id"]: r for r in pq.read_table(os.path.join(root, "raw_posts.parquet")).to_pylist()}
    want = dict(stored)
    for rec in _mapped_by_run(root, run, "posts"):
        if rec["id"] not in want:
            want[rec["id"]] = dict(rec, ingested_run_id=run, ingested_at_epoch_ms=at_ms)
    got = {r["id"]: r.asDict() for r in ingestion.insert_if_absent(spark, root).collect()}
    assert got == want
    comments = {r["id"]: r for r in pq.read_table(os.path.join(root, "raw_comments.parquet")).to_pylist()}
    for rec in _mapped_by_run(root, run, "comments"):
        comments[rec["id"]] = dict(rec, ingested_run_id=run, ingested_at_epoch_ms=at_ms)
    got = {r["id"]: r.asDict() for r in ingestion.upsert_overwrite(spark, root).collect()}
    assert got == comments


def test_repeated_ids(spark, folder):
    root, _ = folder
    seen = {}
    for row in sorted(_responses(_bodies(root)), key=lambda r: r["page"]):
        reason, records = assess(row["http_status"], row["body"])
        for pos, rec in enumerate(records or []):
            mapped = analyse(row["dataset"], rec)[2]
            if mapped is not None:
                seen.setdefault((row["run_id"], row["dataset"], mapped["id"]), []).append((row["page"], pos))
    want = sorted(
        (r, d, i, len(v), *(min(v) if d == "posts" else max(v))) for (r, d, i), v in seen.items() if len(v) > 1
    )
    got = sorted(tuple(r) for r in ingestion.payload_repeated_ids(spark, root).collect())
    assert got == want


def test_ingest_counts(spark, folder):
    root, _ = folder
    run, _ = _pending_run(root)
    stored = {r["id"] for r in pq.read_table(os.path.join(root, "raw_posts.parquet")).to_pylist()}
    posts = _mapped_by_run(root, run, "posts")
    received = {d: len(_mapped_by_run(root, run, d)) for d in ("posts", "users", "comments")}
    inserted = len({p["id"] for p in posts} - stored)
    got = {r["dataset"]: tuple(r)[1:] for r in ingestion.ingest_raw_payloads(spark, root).collect()}
    assert got == {
        "posts": (received["posts"], inserted, received["posts"] - inserted, None),
        "users": (received["users"], None, None, received["users"]),
        "comments": (received["comments"], None, None, received["comments"]),
    }
