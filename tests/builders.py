"""Small tables built by the tests. All names, addresses and texts in them are made up."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from tidemark.plans.database import Database
from tidemark.schemas import STORED_COLUMNS, struct_of

PAYLOAD_DDL = "body_id bigint, run_id string, dataset string, page int, url string, http_status int, fetched_at timestamp, body string"


def run_id(n: int) -> str:
    return f"{n:032x}"


def user(uid: int, name: str, email: str) -> dict:
    return {
        "id": uid, "name": name, "username": f"user{uid}", "email": email, "phone": "1-555-000-0000",
        "website": f"user{uid}.example", "address": {"street": "Main", "suite": "Apt. 1", "city": "Town",
        "zipcode": "00000", "geo": {"lat": "1.0", "lng": "2.0"}}, "company": {"name": "Co", "catchPhrase": "cp", "bs": "bs"},
    }


def post(pid: int, uid: int, title: str | None = None) -> dict:
    return {"userId": uid, "id": pid, "title": title if title is not None else f"t{pid}", "body": f"b{pid}"}


def comment(cid: int, pid: int) -> dict:
    return {"postId": pid, "id": cid, "name": f"c{cid}", "email": f"c{cid}@example.test", "body": f"comment {cid}"}


def payload_rows(run: str, start: dt.datetime, pages: dict[str, object], first_id: int) -> list[tuple]:
    """One 200 response per dataset; values that are not text are dumped as JSON."""
    rows = []
    for i, (dataset, body) in enumerate(pages.items()):
        text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
        rows.append((first_id + i, run, dataset, 1, f"https://api.example.test/{dataset}", 200, start + dt.timedelta(seconds=i), text))
    return rows


def empty_database(spark: SparkSession, scratch: str, payloads: list[tuple]) -> Database:
    """A database whose stored tables are empty and whose fetched pages are ``payloads``."""
    root = f"{scratch}/wh-{uuid.uuid4().hex[:8]}"
    seed = {}
    for name in STORED_COLUMNS:
        path = f"{root}/seed/{name}"
        spark.createDataFrame([], struct_of(name)).write.parquet(path)
        seed[name] = path
    path = f"{root}/seed/api_payloads"
    spark.createDataFrame(payloads, PAYLOAD_DDL).write.parquet(path)
    seed["api_payloads"] = path
    return Database(spark, f"{root}/written", seed)
