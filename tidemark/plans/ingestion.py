"""Jobs over fetched API pages: judging, profiling, validation, mapping and raw-table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, merge
from tidemark.plans import load, params
from tidemark.plans.common import Tables, opened_database
from tidemark.sources import payloads as pl


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.payload_records(Tables(spark, data_dir).api_payloads)


def json_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched body assessed; valid ones exploded to one row per record with its position."""
    return pl.json_payload_records(Tables(spark, data_dir).api_payloads)


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run, dataset and top-level key of the response pages: records, with key, null values."""
    pages = pl.response_pages(Tables(spark, data_dir).api_payloads)
    return ingest.payload_profile(pl.payload_records(pages))


def required_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records missing required top-level keys, with the missing keys sorted."""
    return ingest.required_keys_check(_records(spark, data_dir))


def nested_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing nested paths (address, address.geo, company) of user records."""
    return ingest.nested_shape_check(_records(spark, data_dir))


def map_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw post rows of every valid record."""
    return ingest.map_posts(_records(spark, data_dir))


def map_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened, typed raw user rows of every valid record."""
    return ingest.map_users(_records(spark, data_dir))


def map_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw comment rows of every valid record."""
    return ingest.map_comments(_records(spark, data_dir))


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad body and every bad record, each with all its reasons."""
    payloads = Tables(spark, data_dir).api_payloads
    return ingest.payload_violations(pl.assess_bodies(payloads), pl.payload_records(payloads))


def stamp_lineage(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """A fetch run's mapped posts stamped with the run id and time."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    records = pl.payload_records(t.api_payloads.filter(F.col("run_id") == run_id))
    return ingest.stamp_lineage(ingest.map_posts(records), run_id, at_ms)


def payload_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated within one fetch run's dataset, with the record that wins."""
    pages = pl.response_pages(Tables(spark, data_dir).api_payloads)
    records = pl.payload_records(pages)
    parts = []
    for spec in ingest.SPECS.values():
        mapped = ingest.map_records(records, spec, keep=("run_id", "page", "pos"))
        parts.append(ingest.repeated_ids(mapped.select("run_id", "page", "pos", "id"), spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_and_time(t: Tables, run_id, at_ms):
    """The given run and time, defaulting to the pending fetch run and its last page's time."""
    if run_id is None and at_ms is None:
        return params.pending_fetch(t.api_payloads, t.run_log)
    run_id = run_id or params.pending_fetch_run(t.api_payloads, t.run_log)
    at_ms = params.fetch_time_ms(t.api_payloads, run_id) if at_ms is None else at_ms
    return run_id, at_ms


def insert_if_absent(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """The new raw posts after inserting a fetch run's unseen post ids (first record wins)."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    records = pl.payload_records(load.run_pages(t.api_payloads, run_id))
    posts = load.winning_rows(load.valid_rows(ingest.analyze(records, ingest.POSTS), "posts"), "posts")
    new_rows = ingest.stamp_lineage(merge.insert_if_absent(db.read("raw_posts"), posts), run_id, at_ms)
    db.write({"raw_posts": new_rows})
    return db.read("raw_posts")


def upsert_overwrite(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """The new raw comments after overwriting them on key with a fetch run's records (last wins)."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    records = pl.payload_records(load.run_pages(t.api_payloads, run_id))
    comments = load.winning_rows(load.valid_rows(ingest.analyze(records, ingest.COMMENTS), "comments"), "comments")
    rows = ingest.stamp_lineage(comments, run_id, at_ms)
    db.write({"raw_comments": rows})
    return db.read("raw_comments")


def ingest_raw_payloads(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """Validate and load one fetch run into the raw tables; fails on any bad page or record."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    counts = load.ingest_run(db, run_id, at_ms)
    rows = [(d, c["received"], c["inserted"], c["skipped"], c["affected"]) for d, c in counts.items()]
    return spark.createDataFrame(rows, load.INGEST_COUNTS_SCHEMA)


def ingest_with_quarantine(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """Load every valid record of a fetch run and set bad pages and records aside with their reasons."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    return load.ingest_quarantined(db, run_id, at_ms)
