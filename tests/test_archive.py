"""Rebuilding all tables from archived pages, and the report of what was set aside, against a run-by-run replay in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from tests import payload_model as model
from tidemark.operators import merge
from tidemark.plans import archive
from tidemark.session import fresh_dir


def replay(rows):
    """(history, quarantine, raw posts) after loading every run in turn; ``quarantine`` rows end in whether the id was loaded later."""
    runs: dict[str, list] = {}
    for row in rows:
        runs.setdefault(row.run_id, []).append(row)
    posts, users, comments, current, history, bad, good = {}, {}, {}, {}, [], [], {}
    for number, (run, attempts) in enumerate(sorted(runs.items(), key=lambda r: (min(a.fetched_at for a in r[1]), r[0]))):
        at = int(min(a.fetched_at for a in attempts).timestamp() * 1000)
        pages = {}
        for a in attempts:
            key = (a.dataset, a.page)
            if key not in pages or (a.fetched_at, a.body_id) > (pages[key].fetched_at, pages[key].body_id):
                pages[key] = a
        batch = {"posts": {}, "users": {}, "comments": {}}
        for (dataset, _), page in sorted(pages.items(), key=lambda p: p[0]):
            reason, records = model.assess(page.http_status, page.body)
            if reason:
                bad.append((number, run, dataset, page.body_id, -1, None, (reason,)))
                continue
            for pos, record in enumerate(records):
                *_, mapped, reasons = model.analyse(dataset, record)
                if reasons:
                    number_of = model.to_int(record["id"]) if "id" in record else None
                    bad.append((number, run, dataset, page.body_id, pos, None if number_of is model.BAD else number_of, tuple(reasons)))
                    continue
                good[dataset, mapped["id"]] = number
                if dataset != "posts" or mapped["id"] not in batch["posts"]:
                    batch[dataset][mapped["id"]] = mapped
        for key, post in batch["posts"].items():
            posts.setdefault(key, post)
        users |= batch["users"]
        comments |= batch["comments"]
        counts = Counter(c["post_id"] for c in comments.values())
        for key, post in posts.items():
            author = users.get(post["user_id"])
            if author is None:
                continue
            values = (key, post["user_id"], author["name"], author["email"], post["title"], post["body"], counts[key])
            digest = hashlib.sha256("||".join("" if v is None else str(v) for v in values).encode()).hexdigest()
            if key not in current or history[current[key]][7] != digest:
                if key in current:
                    history[current[key]] = (*history[current[key]][:-1], False)
                current[key] = len(history)
                history.append((*values, digest, run, at, True))
    report = [(*b[1:], None if b[5] is None else good.get((b[2], b[5]), -1) > b[0]) for b in bad]
    return history, report, posts


@pytest.mark.parametrize("folder", ["small_dir", "tables_dir"])
def test_backfill_and_report_equal_a_replay(spark, request, folder):
    data = request.getfixturevalue(folder)
    history, report, posts = replay(spark.read.parquet(f"{data}/api_archive.parquet").collect())
    tables = archive.backfill(spark, spark.read.parquet(f"{data}/api_archive.parquet"), fresh_dir(spark, "backfill"))
    got = tables["post_history"].select(*merge.HISTORY_COLUMNS).orderBy("id").collect()
    assert Counter(tuple(r)[1:] for r in got) == Counter(history) and len(history) > len(posts) / 2
    assert [r.id for r in got] == list(range(1, len(history) + 1))
    assert [r.valid_from_epoch_ms for r in got] == sorted(r.valid_from_epoch_ms for r in got)
    snapshot = {r.post_id: (r.row_hash, r.loaded_run_id) for r in tables["post_snapshot"].collect()}
    assert snapshot == {h[0]: (h[7], h[8]) for h in history if h[-1]}
    assert tables["raw_posts"].count() == len(posts)
    assert Counter((r.run_id, r.dataset, r.body_id, r.pos, tuple(r.reasons)) for r in tables["quarantine"].collect()) == Counter((*b[:4], b[5]) for b in report)
    listed = archive.quarantine_report(spark, data).collect()
    assert Counter((*tuple(r)[:5], tuple(r.reasons), r.loaded_later) for r in listed) == Counter(report)
    assert {True, False, None} == {r.loaded_later for r in listed}
