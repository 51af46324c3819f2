"""Judging bodies, checking records and mapping them to raw rows, on made-up pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.builders import PAYLOAD_DDL, user
from tidemark.operators import ingest
from tidemark.sources import payloads as pl

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _pages(spark, bodies, dataset="posts", status=200):
    rows = [(i + 1, "r" * 32, dataset, i + 1, "u", status, AT, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_DDL)


@pytest.mark.parametrize(
    "body,reason",
    [
        ("{bad", "invalid_json"),
        ('[{"id": 1}] junk', "invalid_json"),
        ('[{"id": 1}][{"id": 2}]', "invalid_json"),
        ('[{"id": 1}], [{"id": 2}]', "invalid_json"),
        ('[{"id": 1}], "c": 2', "invalid_json"),
        ("", "invalid_json"),
        ("{}", "not_array"),
        ("[]", "empty"),
        ("[1]", "non_object"),
        ('[{"a": 1}, null]', "non_object"),
        ('[{"a": 1, "a": 2}]', "invalid_json"),
        ('[{"x": {"y": 1, "y": 2}}]', "invalid_json"),
        ("null", "not_array"),
        (None, "no_body"),
        (' [ {"id" : 1} ] ', None),
        ('[{"t": "\\u00f8"}]', None),
    ],
)
def test_body_reasons(spark, body, reason):
    got = pl.json_payload_records(_pages(spark, [body])).collect()
    if reason is None:
        assert [r["reason"] for r in got] == [None] and got[0]["pos"] == 0
    else:
        assert [(r["pos"], r["record"], r["reason"]) for r in got] == [(-1, None, reason)]


def test_http_status_comes_first(spark):
    got = pl.json_payload_records(_pages(spark, ["{bad"], status=503)).collect()
    assert got[0]["reason"] == "http_status"


def test_records_keep_position(spark):
    body = json.dumps([{"id": 1}, {"id": 2}, {"id": 3}])
    got = pl.json_payload_records(_pages(spark, [body])).orderBy("pos").collect()
    assert [(r["pos"], json.loads(r["record"])) for r in got] == [(0, {"id": 1}), (1, {"id": 2}), (2, {"id": 3})]


def _records(spark, dataset, items):
    return pl.payload_records(_pages(spark, [json.dumps(items, ensure_ascii=False)], dataset))


def test_missing_keys_sorted_and_null_is_present(spark):
    recs = _records(spark, "posts", [{"id": 1, "userId": 1}, {"id": 2, "userId": 1, "title": None, "body": "b"}])
    got = {r["pos"]: r["missing"] for r in ingest.required_keys_check(recs).collect()}
    assert got == {0: ["body", "title"]}


def test_integer_conversion(spark):
    items = [
        {"id": "7", "userId": 1, "title": "a", "body": "b"},
        {"id": " -3 ", "userId": 1, "title": "a", "body": "b"},
        {"id": 7.9, "userId": -7.9, "title": "a", "body": "b"},
        {"id": True, "userId": False, "title": "a", "body": "b"},
        {"id": "x", "userId": 1, "title": "a", "body": "b"},
        {"id": 3000000000, "userId": 1, "title": "a", "body": "b"},
        {"id": "7.5", "userId": 1, "title": "a", "body": "b"},
        {"id": None, "userId": 1, "title": "a", "body": "b"},
        {"id": 2147483647, "userId": -2147483648, "title": 12, "body": True},
    ]
    got = {r["pos"]: (r["id"], r["user_id"], r["title"], r["body"]) for r in ingest.map_posts(_records(spark, "posts", items)).collect()}
    assert got == {
        0: (7, 1, "a", "b"),
        1: (-3, 1, "a", "b"),
        2: (7, -7, "a", "b"),
        3: (1, 0, "a", "b"),
        8: (2147483647, -2147483648, "12", "true"),
    }


def test_text_kept_exactly_and_objects_rejected(spark):
    items = [
        {"postId": 1, "id": 1, "name": " Zoë  x ", "email": "A@B.TEST ", "body": "line\nbreak"},
        {"postId": 1, "id": 2, "name": {"n": 1}, "email": "e", "body": "b"},
        {"postId": 1, "id": 3, "name": "n", "email": "e", "body": None, "extra": 1},
    ]
    got = {r["pos"]: tuple(r)[2:] for r in ingest.map_comments(_records(spark, "comments", items)).collect()}
    assert got == {0: (1, 1, " Zoë  x ", "A@B.TEST ", "line\nbreak"), 2: (3, 1, "n", "e", None)}


def test_nested_shapes(spark):
    good = user(1, "Ann", "a@example.test")
    as_text = dict(user(2, "Bo", "b@example.test"), address="unit 5")
    no_lng = user(3, "Cy", "c@example.test")
    no_lng["address"]["geo"] = {"lat": "1.0"}
    no_company_keys = dict(user(4, "Di", "d@example.test"), company={"name": "x"})
    no_company = {k: v for k, v in user(5, "Ed", "e@example.test").items() if k != "company"}
    recs = _records(spark, "users", [good, as_text, no_lng, no_company_keys, no_company])
    got = sorted((r["pos"], r["path"], r["problem"], r["missing"]) for r in ingest.nested_shape_check(recs).collect())
    assert got == [
        (1, "address", "not_object", None),
        (2, "address.geo", "missing_keys", ["lng"]),
        (3, "company", "missing_keys", ["bs", "catchPhrase"]),
    ]
    mapped = ingest.map_users(recs).collect()
    assert [r["pos"] for r in mapped] == [0]
    assert mapped[0]["address_geo_lat"] == "1.0" and mapped[0]["company_catch_phrase"] == "cp"


def test_numeric_latitude_is_text(spark):
    u = user(1, "Ann", "a@example.test")
    u["address"]["geo"] = {"lat": -37.3159, "lng": 81}
    row = ingest.map_users(_records(spark, "users", [u])).first()
    assert (row["address_geo_lat"], row["address_geo_lng"]) == ("-37.3159", "81")


def test_violations_list_every_reason(spark):
    items = [
        {"id": "x", "userId": 1, "title": None, "body": "b"},
        {"id": 1, "title": "t" * 513, "body": "b"},
        {"id": 2, "userId": 2, "title": "t" * 300, "body": "b"},
    ]
    payloads = _pages(spark, [json.dumps(items), "[]"])
    got = {(r["body_id"], r["pos"]): r["reasons"] for r in ingest.payload_violations(pl.assess_bodies(payloads), pl.payload_records(payloads)).collect()}
    assert got == {
        (1, 0): ["bad_int:id", "null:title"],
        (1, 1): ["missing:userId", "too_long:title"],
        (2, -1): ["empty"],
    }


def test_user_field_limits_count_code_points(spark):
    u = user(1, "é" * 256, "a@example.test")
    v = user(2, "é" * 257, "b@example.test")
    payloads = _pages(spark, [json.dumps([u, v], ensure_ascii=False)], "users")
    got = ingest.record_violations(pl.payload_records(payloads)).collect()
    assert [(r["pos"], r["reasons"]) for r in got] == [(1, ["too_long:name"])]


def test_repeated_ids_pick_the_winner(spark):
    posts = [{"id": 1, "userId": 1, "title": "first", "body": "b"}, {"id": 1, "userId": 1, "title": "second", "body": "b"}]
    comments = [{"postId": 1, "id": 5, "name": "n1", "email": "e", "body": "b"}, {"postId": 1, "id": 5, "name": "n2", "email": "e", "body": "b"}]
    for dataset, items, pos in (("posts", posts, 0), ("comments", comments, 1)):
        recs = _records(spark, dataset, items)
        spec = ingest.SPECS[dataset]
        mapped = ingest.map_records(recs, spec, keep=("run_id", "page", "pos")).select("run_id", "page", "pos", "id")
        got = ingest.repeated_ids(mapped, spec).collect()
        assert [(r["id"], r["n"], r["winner_pos"]) for r in got] == [(1 if dataset == "posts" else 5, 2, pos)]


def test_profile_counts_keys_and_nulls(spark):
    recs = _records(spark, "posts", [{"id": 1, "title": None}, {"id": 2, "body": "b"}, {"id": None}])
    got = {r["key_name"]: (r["records"], r["with_key"], r["null_values"]) for r in ingest.payload_profile(recs).collect()}
    assert got == {"id": (3, 3, 1), "title": (3, 1, 1), "body": (3, 1, 0)}


def test_response_page_is_latest_attempt(spark):
    rows = [
        (1, "r" * 32, "posts", 1, "u", 503, AT, None),
        (2, "r" * 32, "posts", 1, "u", 200, AT + dt.timedelta(seconds=5), "[]"),
        (3, "r" * 32, "posts", 1, "u", 200, AT + dt.timedelta(seconds=5), '[{"id": 1}]'),
        (4, "r" * 32, "posts", 2, "u", 200, AT, '[{"id": 2}]'),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_DDL)
    assert sorted(r[0] for r in pl.response_pages(payloads).select("body_id").collect()) == [3, 4]


def test_stamp_lineage_keeps_rows(spark):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    out = ingest.stamp_lineage(df, "r1", 42).collect()
    assert len(out) == 5 and {(r["ingested_run_id"], r["ingested_at_epoch_ms"]) for r in out} == {("r1", 42)}


def test_numbers_keep_their_text(spark):
    texts = ["1.50", "1.0", "1e3", "-43.9500", "0", "-0.0", "12345678901234567890", "1E+2"]
    tricky = r'[{"userId": 1.0, "id": 2147483647.99999999999, "title": "7, \"8\": 9\\\\", "body": [1.50]}]'
    comments = ",".join(f'{{"postId":1e1 ,"id":{i},"name":{t},"email":"5 {t}","body":{t}}}' for i, t in enumerate(texts))
    got = ingest.map_comments(pl.payload_records(_pages(spark, [f"[{comments}]"], "comments"))).collect()
    assert sorted((r["id"], r["post_id"], r["name"], r["email"], r["body"]) for r in got) == [(i, 10, t, f"5 {t}", t) for i, t in enumerate(texts)]
    row = ingest.analyze(pl.payload_records(_pages(spark, [tricky])), ingest.POSTS).first()
    assert (row["id"], row["user_id"], row["title"], row["reasons"]) == (2147483647, 1, '7, "8": 9\\\\', ["bad_text:body"])
    record = pl.json_payload_records(_pages(spark, [tricky])).first()["record"]
    assert "[1.50]" in record and json.loads(record) == json.loads(tricky)[0]


@pytest.mark.parametrize("number", ["01", "1.", "-", ".5", "1e", "+1", "0x1", "NaN", "1.2.3", "--1"])
def test_malformed_numbers_are_invalid(spark, number):
    assert pl.json_payload_records(_pages(spark, [f'[{{"id": {number}}}]'])).first()["reason"] == "invalid_json"


def test_long_bodies_are_parsed(spark):
    items = [{"id": i, "tags": ["a 1"] * 500, "text": "x" * 5000 + "\\\"7"} for i in range(400)]
    got = pl.json_payload_records(_pages(spark, [json.dumps(items), json.dumps([{"t": ["s"] * 300_000, "n": 1.50}])])).collect()
    assert len(got) == 401 and all(r["reason"] is None for r in got)


def test_objects_and_arrays_in_text_fields_are_listed(spark):
    items = [{"id": 1, "userId": 1, "title": {"a": 1}, "body": "b"}, {"id": "x", "userId": 1, "title": None, "body": []}]
    got = ingest.record_violations(pl.payload_records(_pages(spark, [json.dumps(items)]))).collect()
    assert {r["pos"]: r["reasons"] for r in got} == {0: ["bad_text:title"], 1: ["bad_int:id", "bad_text:body", "null:title"]}
