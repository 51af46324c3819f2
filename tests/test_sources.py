"""JDBC round trips through an in-process database and the REST source over file URLs."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from tidemark.sources import rest

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _url() -> str:
    # An embedded in-memory database inside this JVM; it opens no port.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_rest_source_lands_each_url_once(spark):
    folder = tempfile.mkdtemp(prefix="served-")
    urls = {}
    for name, body in (("posts", [{"id": 1}]), ("users", [{"id": 2}])):
        path = os.path.join(folder, f"{name}.json")
        with open(path, "w", encoding="utf-8") as out:
            json.dump(body, out)
        urls[name] = "file://" + path
    got = {r["dataset"]: r for r in rest.read_datasets(spark, urls, timeout=5).collect()}
    assert set(got) == {"posts", "users"}
    assert got["posts"]["http_status"] == 200 and json.loads(got["posts"]["body"]) == [{"id": 1}]
    assert got["users"]["url"] == urls["users"]


def test_fetched_pages_land_and_load(spark):
    from tests.builders import comment, empty_database, post, run_id, user
    from tidemark.plans import load

    folder = tempfile.mkdtemp(prefix="fetch-")
    urls = {}
    for name, body in (("posts", [post(1, 1)]), ("users", [user(1, "Ann", "ann@example.test")]), ("comments", [comment(1, 1)])):
        path = os.path.join(folder, f"{name}.json")
        with open(path, "w", encoding="utf-8") as out:
            json.dump(body, out)
        urls[name] = "file://" + path
    wh = empty_database(spark, folder, [])
    assert load.land_fetch(wh, run_id(3), urls) == 3
    assert sorted(r["body_id"] for r in wh.read("api_payloads").collect()) == [1, 2, 3]
    result = load.incremental_run(wh, run_id(3), 1_000)
    assert result.status == "SUCCESS" and result.counts["staged"] == 1
