"""Row hash vectors, canonical row text and the table digest laws."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions.hashing import canonical_row_json, row_hash
from tidemark.operators.reconcile import reconcile_tables, table_fingerprint

ENRICHED = "post_id bigint, user_id bigint, user_name string, user_email string, title string, body string, comment_count int"

VECTORS = [
    ((1, 1, "Ann", "ann@example.test", "t1", "b1", 2), "6f1897f6fcbc707a6b13f1c060fd54d9ed7d7eb9f12937ce21757580cfa50890"),
    ((3, 2, "Zoë", "zoe@example.test", "t3", "b3", 1), "a3269dc3212b65a15fac4ed75271aafffcadb692d0f259a9f7e1998324a45c24"),
    ((5, 2, "Zoë", "zoe2@example.test", "t5", "b5", 0), "ca5e54ebbbea7cbf48eb1f3412761d69b9e941c8ae6b9939f2b2818d488cf6c5"),
]


def test_row_hash_vectors(spark):
    df = spark.createDataFrame([v for v, _ in VECTORS], ENRICHED)
    got = [r[0] for r in df.select(row_hash()).collect()]
    assert got == [h for _, h in VECTORS]


def test_row_hash_null_text_is_empty(spark):
    df = spark.createDataFrame([(1, 1, None, "e", None, "b", 0)], ENRICHED)
    want = hashlib.sha256("1||1||||e||||b||0".encode()).hexdigest()
    assert df.select(row_hash()).first()[0] == want


def test_canonical_json(spark):
    rows = [
        (3, "".join(map(chr, range(32))), "\\u001F \\\x1f \\\\\x0b", dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc), None, None),
        (1, "r", "OK", dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, 3, 4, 5, 120, tzinfo=dt.timezone.utc), 'a"b\\c\n\t\x01ø'),
        (2, "s", None, dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, run_id string, status string, started_at timestamp, finished_at timestamp, message string")
    got = [r[0] for r in df.select(canonical_row_json(df)).collect()]
    expected = []
    for r in rows:
        d = dict(zip(["id", "run_id", "status", "started_at", "finished_at", "message"], r))
        for k in ("started_at", "finished_at"):
            if d[k] is not None:
                d[k] = d[k].isoformat()
        expected.append(json.dumps(d, sort_keys=True, separators=(",", ":"), ensure_ascii=False))
    assert sorted(got) == sorted(expected)


POSTS = "id bigint, user_id bigint, title string, body string"


def _digest(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, POSTS).repartition(partitions)
    return table_fingerprint("t", df).first()


text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6)
rows_strategy = st.lists(st.tuples(st.integers(0, 50), st.integers(0, 5), st.one_of(st.none(), text), text), max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.randoms())
def test_digest_ignores_order_and_partitioning(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a, b = _digest(spark, rows, 1), _digest(spark, shuffled, 3)
    assert (a["n_rows"], a["digest"]) == (b["n_rows"], b["digest"])


def test_digest_sees_each_change(spark):
    base = [(1, 1, "Title", "body"), (2, 1, "x", "y"), (2, 1, "x", "y")]
    ref = _digest(spark, base)["digest"]
    variants = [
        [(1, 1, "Title ", "body")] + base[1:],
        [(1, 1, "title", "body")] + base[1:],
        [(1, 1, "Title", "bodý")] + base[1:],
        [(1, 1, "Title", "body"), (2, 1, "x", "y")],
        [(1, 1, None, "body")] + base[1:],
        [(1, 1, "", "body")] + base[1:],
        [(1, 1, "body", None)] + base[1:],
        [(1, 1, None, "Titlebody")] + base[1:],
    ]
    digests = [_digest(spark, v)["digest"] for v in variants]
    assert ref not in digests and len(set(digests)) == len(digests)


def test_reconcile_verdicts(spark):
    src = spark.createDataFrame([(1, 1, "a", "b"), (2, 1, "c", "d")], POSTS)
    same = spark.createDataFrame([(2, 1, "c", "d"), (1, 1, "a", "b")], POSTS)
    cell = spark.createDataFrame([(1, 1, "a", "b"), (2, 1, "c", "D")], POSTS)
    empty = spark.createDataFrame([], POSTS)
    out = {r["table_name"]: r for r in reconcile_tables({"same": (src, same), "cell": (src, cell), "empty": (empty, empty)}).collect()}
    assert (out["same"]["count_status"], out["same"]["hash_status"]) == ("PASS", "PASS")
    assert (out["cell"]["count_status"], out["cell"]["hash_status"]) == ("PASS", "FAIL")
    assert (out["empty"]["count_status"], out["empty"]["hash_status"]) == ("PASS", "PASS")
    assert {r["result"] for r in out.values()} == {"FAIL"}
