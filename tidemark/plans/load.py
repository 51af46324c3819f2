"""The incremental load as steps over a :class:`tidemark.plans.database.Database`.

A run: log it as STARTED, purge finished stage batches, ingest its API pages
into the raw tables, enrich and stage all posts, merge snapshot and history,
and log the outcome. The raw tables change together, as do snapshot and
history; a failure after the raw tables were written leaves them advanced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.operators import checks, enrich, ingest, merge
from tidemark.operators.runs import RUN_LOG_COLUMNS
from tidemark.plans.database import Database
from tidemark.session import fresh_dir
from tidemark.sources import payloads as pl
from tidemark.sources.tables import write_tables


class LoadError(RuntimeError):
    """A run that must stop: invalid input, a stage rule broken, or a run staged twice."""


class PayloadError(LoadError):
    pass


class StageRuleError(LoadError):
    pass


class AlreadyStagedError(LoadError):
    pass


DATASETS = ("posts", "users", "comments")
RAW_OF = {"posts": "raw_posts", "users": "raw_users", "comments": "raw_comments"}
RAW_COLUMNS = {
    "posts": ("id", "user_id", "title", "body"),
    "users": tuple(f.column for f in ingest.USERS.fields),
    "comments": ("id", "post_id", "name", "email", "body"),
}
LINEAGE = ("ingested_run_id", "ingested_at_epoch_ms")


def run_pages(payloads: DataFrame, run_id: str) -> DataFrame:
    """The response pages of one fetch run."""
    return pl.response_pages(payloads.filter(F.col("run_id") == run_id))


def scratch(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write intermediate results once and read them back, so that later steps read files instead of computing them again."""
    return write_tables(fresh_dir(spark, "scratch"), frames)


def checked_records(pages: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Assess the pages and check every record, each body parsed once.

    Returns the assessed pages and, per dataset, its records with all checks and
    conversions as columns (:func:`tidemark.operators.ingest.analyze`). Both
    are written once: later steps
    (violation check, counts, raw writes) read them instead of parsing the
    bodies again.
    """
    assessed = scratch(pages.sparkSession, {"assessed": pl.assess_bodies(pages)})["assessed"]
    records = pl.records_of(assessed)
    frames = {}
    for d in DATASETS:
        analyzed = ingest.analyze(records, ingest.SPECS[d])
        frames[d] = analyzed.select(*[c for c in analyzed.columns if c != "rec" and not c.startswith("_")])
    return assessed, scratch(pages.sparkSession, frames)


def _count_while_writing(df: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    return df.observe(seen, F.count("*").alias("n")), seen


def first_violation(assessed: DataFrame, checked: dict[str, DataFrame]):
    """A bad page or record, or None."""
    bad = assessed.filter(F.col("reason").isNotNull()).select("dataset", "body_id", F.lit(-1).alias("pos"), F.array("reason").alias("reasons"))
    for df in checked.values():
        bad = bad.unionByName(df.filter(F.size("reasons") > 0).select("dataset", "body_id", "pos", "reasons"))
    rows = bad.limit(1).collect()
    return rows[0] if rows else None


def valid_rows(checked: DataFrame, dataset: str, keep=("page", "pos")) -> DataFrame:
    """Typed rows of records that pass every check."""
    ok = (F.size("missing") == 0) & (F.size("shape") == 0) & F.col("convertible")
    return checked.filter(ok).select(*keep, *ingest.SPECS[dataset].columns)


def winning_rows(mapped: DataFrame, dataset: str) -> DataFrame:
    """One row per id: the first record for posts, the last for users and comments."""
    spec = ingest.SPECS[dataset]
    pick = merge.first_per_key if spec.first_wins else merge.last_per_key
    return pick(mapped, "id", ["page", "pos"]).select(*RAW_COLUMNS[dataset])


def raw_changes(db: Database, checked: dict[str, DataFrame], run_id: str, at_ms: int, refresh: bool = False) -> dict[str, DataFrame]:
    """The rows that a batch adds or changes in the raw tables: unseen posts, and all users and comments of the batch.

    With ``refresh``, stored posts are overwritten like comments, by the last record of each id.
    """
    changes = {}
    for dataset in DATASETS:
        rows = valid_rows(checked[dataset], dataset)
        if dataset == "posts" and refresh:
            rows = merge.last_per_key(rows, "id", ["page", "pos"]).select(*RAW_COLUMNS[dataset])
        else:
            rows = winning_rows(rows, dataset)
        if dataset == "posts" and not refresh:
            rows = merge.insert_if_absent(db.read("raw_posts"), rows)
        changes[RAW_OF[dataset]] = ingest.stamp_lineage(rows, run_id, at_ms)
    return changes


def ingest_run(db: Database, run_id: str, at_ms: int, refresh: bool = False) -> dict[str, dict[str, int | None]]:
    """Validate one fetch run's response pages and write the raw tables together.

    Any bad page or record fails the run before a raw row changes. Returns
    per dataset ``received, inserted, skipped, affected``; refreshed posts count as inserted.
    """
    assessed, checked = checked_records(run_pages(db.read("api_payloads"), run_id))
    bad = first_violation(assessed, checked)
    if bad is not None:
        raise PayloadError(f"{bad['dataset']} page {bad['body_id']} record {bad['pos']}: {', '.join(bad['reasons'])}")
    sizes = None
    for d, df in checked.items():
        part = df.agg(F.count("*").alias("n")).select(F.lit(d).alias("dataset"), "n")
        sizes = part if sizes is None else sizes.unionByName(part)
    received = {r["dataset"]: r["n"] for r in sizes.collect()}
    changes = raw_changes(db, checked, run_id, at_ms, refresh)
    changes["raw_posts"], new_posts = _count_while_writing(changes["raw_posts"])
    db.write(changes)
    inserted = int(new_posts.get["n"])
    out = {}
    for dataset in DATASETS:
        n = int(received.get(dataset, 0))
        if dataset == "posts":
            out[dataset] = {"received": n, "inserted": inserted, "skipped": n - inserted, "affected": None}
        else:
            out[dataset] = {"received": n, "inserted": None, "skipped": None, "affected": n}
    return out


INGEST_COUNTS_SCHEMA = StructType(
    [StructField(c, IntegerType() if c != "dataset" else StringType()) for c in ("dataset", "received", "inserted", "skipped", "affected")]
)


def stage_batch(db: Database, run_id: str, at_ms: int) -> DataFrame:
    """The enriched batch of a run over all raw rows."""
    return enrich.enrich_posts(db.read("raw_posts"), db.read("raw_users"), db.read("raw_comments"), run_id, at_ms)


def append_stage(db: Database, batch: DataFrame, run_id: str, check_rules: bool = False) -> int:
    """Append ``batch`` as run ``run_id``'s part of the stage; fails if the run is already staged.

    The batch is computed once. When asked, it is checked against the stage rules as
    written, before it becomes visible. Returns the number of rows appended.
    """
    if db.read("stage_posts").filter(F.col("load_run_id") == run_id).limit(1).count() > 0:
        raise AlreadyStagedError(f"run {run_id} is already staged")
    rows, seen = _count_while_writing(batch.select(*enrich.STAGE_COLUMNS))

    def keeps_rules(written: dict[str, DataFrame]) -> None:
        broken = checks.column_constraint_check(written["stage_posts"]).limit(1).collect()
        if broken:
            raise StageRuleError(f"post {broken[0]['post_id']} breaks {', '.join(broken[0]['broken'])}")

    db.write({"stage_posts": rows}, check=keeps_rules if check_rules else None)
    return int(seen.get["n"])


def staged_batch(db: Database, run_id: str) -> DataFrame:
    """The distinct staged rows of one run (exact repeats once)."""
    return merge.stage_batch(db.read("stage_posts"), run_id)


def merge_run(db: Database, run_id: str) -> tuple[dict[str, int], DataFrame]:
    """Merge run ``run_id``'s batch into snapshot and history, which change together.

    Only the rows that change are written: snapshot rows inserted or overwritten, versions closed
    and versions appended. Returns their counts (``snapshot_writes, history_inserted, history_closed``) and
    the snapshot's change set (:func:`tidemark.operators.merge.snapshot_changes`).
    """
    snapshot, history = db.read("post_snapshot"), db.read("post_history")
    batch = scratch(db.spark, {"batch": staged_batch(db, run_id)})["batch"]
    found = scratch(
        db.spark,
        {"snapshot": merge.snapshot_changes(snapshot, batch), "closed": merge.closed_versions(history, batch), "fresh": merge.new_version_rows(history, batch)},
    )
    closed = found["closed"].select(*merge.HISTORY_COLUMNS)
    appended = merge.appended_versions(found["fresh"], merge.history_high_water(history))
    db.write({"post_snapshot": found["snapshot"].select(*merge.SNAPSHOT_COLUMNS), "post_history": closed.unionByName(appended)})
    counts = {"snapshot_writes": found["snapshot"].count(), "history_inserted": found["fresh"].count(), "history_closed": found["closed"].filter("_closed").count()}
    return counts, found["snapshot"]


def _ts(at_ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(at_ms / 1000, tz=dt.timezone.utc)


def log_run(db: Database, run_id: str, status: str, started_ms: int, finished_ms: int | None = None, message: str | None = None) -> None:
    """Write the run's log row; run ids are unique, so a restart replaces the run's row and keeps its id."""
    log = db.read("run_log").select(*RUN_LOG_COLUMNS)
    found = log.agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("top"),
        F.max(F.when(F.col("run_id") == run_id, F.struct("id", "started_at"))).alias("mine"),
    ).first()
    existing = found["mine"]
    if existing is None:
        run_key = int(found["top"]) + 1
        started = _ts(started_ms)
    else:
        run_key = int(existing["id"])
        started = _ts(started_ms) if status == "STARTED" else existing["started_at"]
    finished = _ts(finished_ms) if finished_ms is not None and status != "STARTED" else None
    row = db.spark.createDataFrame([(run_key, run_id, status, started, finished, message)], log.schema)
    db.write({"run_log": row})


def purge_stage(db: Database, run_id: str) -> None:
    """Drop staged batches of successful runs other than ``run_id``; what is left, mostly nothing, becomes the stage."""
    stage, run_log = db.read("stage_posts"), db.read("run_log")
    runs = stage.select("load_run_id").distinct()
    kept = merge.purge_completed_stage(runs, run_log, run_id)
    if runs.exceptAll(kept).limit(1).count() > 0:
        db.write({}, replaced={"stage_posts": merge.purge_completed_stage(stage, run_log, run_id)})


@dataclass
class RunResult:
    run_id: str
    status: str = "STARTED"
    counts: dict[str, int | None] = field(default_factory=dict)
    message: str | None = None
    changes: DataFrame | None = None


RESULT_FIELDS = (
    "posts_received", "posts_inserted", "posts_skipped", "users_received", "users_affected",
    "comments_received", "comments_affected", "staged", "snapshot_writes", "history_inserted", "history_closed",
)
RESULT_SCHEMA = StructType(
    [StructField("run_id", StringType()), StructField("status", StringType())]
    + [StructField(c, IntegerType()) for c in RESULT_FIELDS]
)


def incremental_run(db: Database, run_id: str, at_ms: int, finished_ms: int | None = None, refresh: bool = False) -> RunResult:
    """One whole incremental run; every failure is logged as FAILED with ``Type: message``.

    With ``refresh``, stored posts are overwritten by the run's records. The result of a
    successful run carries the snapshot's change set. Faults of the data (:class:`LoadError`) end in the result; any other error reaches the caller as well.
    """
    result = RunResult(run_id)
    log_run(db, run_id, "STARTED", at_ms)
    try:
        purge_stage(db, run_id)
        counts = ingest_run(db, run_id, at_ms, refresh)
        result.counts.update(
            posts_received=counts["posts"]["received"], posts_inserted=counts["posts"]["inserted"],
            posts_skipped=counts["posts"]["skipped"], users_received=counts["users"]["received"],
            users_affected=counts["users"]["affected"], comments_received=counts["comments"]["received"],
            comments_affected=counts["comments"]["affected"],
        )
        result.counts["staged"] = append_stage(db, stage_batch(db, run_id, at_ms), run_id, check_rules=True)
        merged, result.changes = merge_run(db, run_id)
        result.counts.update(merged)
        result.status = "SUCCESS"
        result.message = ", ".join(f"{k}={result.counts[k]}" for k in RESULT_FIELDS)
    except Exception as err:
        result.status = "FAILED"
        result.message = f"{type(err).__name__}: {err}"
        if not isinstance(err, LoadError):
            log_run(db, run_id, result.status, at_ms, finished_ms if finished_ms is not None else at_ms, result.message)
            raise
    log_run(db, run_id, result.status, at_ms, finished_ms if finished_ms is not None else at_ms, result.message)
    return result


def refresh_changes(spark: SparkSession, result: RunResult) -> DataFrame:
    """What a run changed in the snapshot, one row per post; no rows for a failed run."""
    if result.changes is None:
        return spark.createDataFrame([], "post_id bigint, action string, old_hash string, new_hash string, changed array<string>")
    return result.changes.select("post_id", "action", "old_hash", F.col("row_hash").alias("new_hash"), "changed")


QUARANTINE_COUNTS_SCHEMA = StructType(
    [StructField("dataset", StringType())]
    + [StructField(c, IntegerType()) for c in ("pages", "bad_pages", "records", "bad_records", "written")]
)


def ingest_quarantined(db: Database, run_id: str, at_ms: int) -> DataFrame:
    """Load the valid records of a fetch run and write bad pages and records to ``quarantine``.

    Quarantine and raw tables are written in one commit. Returns per dataset
    ``pages, bad_pages, records, bad_records, written``.
    """
    assessed, checked = checked_records(run_pages(db.read("api_payloads"), run_id))
    quarantine = assessed.filter(F.col("reason").isNotNull()).select(
        "body_id", F.lit(-1).alias("pos"), "run_id", "dataset", F.array("reason").alias("reasons")
    )
    good = {}
    for d, df in checked.items():
        quarantine = quarantine.unionByName(df.filter(F.size("reasons") > 0).select("body_id", "pos", "run_id", "dataset", "reasons"))
        good[d] = df.filter(F.size("reasons") == 0)
    changes = raw_changes(db, good, run_id, at_ms)
    changes["raw_posts"], new_posts = _count_while_writing(changes["raw_posts"])
    db.write({**changes, "quarantine": quarantine})
    stats = {d: dict(pages=0, bad_pages=0, records=0, bad_records=0, written=0) for d in DATASETS}
    for r in assessed.groupBy("dataset").agg(F.count("*").alias("p"), F.count_if(F.col("reason").isNotNull()).alias("b")).collect():
        stats[r["dataset"]].update(pages=r["p"], bad_pages=r["b"])
    for d, df in checked.items():
        r = df.agg(F.count("*").alias("n"), F.count_if(F.size("reasons") > 0).alias("b")).first()
        stats[d].update(records=r["n"], bad_records=r["b"])
    stats["posts"]["written"] = new_posts.get["n"]
    for dataset in ("users", "comments"):
        stats[dataset]["written"] = valid_rows(good[dataset], dataset).select("id").distinct().count()
    rows = [(d, *[int(stats[d][c]) for c in ("pages", "bad_pages", "records", "bad_records", "written")]) for d in DATASETS]
    return db.spark.createDataFrame(rows, QUARANTINE_COUNTS_SCHEMA)


def land_fetch(db: Database, run_id: str, urls: dict[str, str], token: str | None = None, timeout: float = 30.0) -> int:
    """Fetch each dataset URL once for run ``run_id`` and append the responses to ``api_payloads``.

    Every URL is one page (page 1) of its dataset; body ids continue above the
    largest stored one. The fetch runs on the executors, one task per URL,
    and is landed once, so later steps never fetch again. Returns the number
    of pages landed.
    """
    from tidemark.sources import rest

    fetched = scratch(db.spark, {"fetched": rest.read_datasets(db.spark, urls, token=token, timeout=timeout)})["fetched"]
    top = db.read("api_payloads").agg(F.coalesce(F.max("body_id"), F.lit(0)).alias("top")).first()["top"]
    pages = merge.assign_surrogate_ids(fetched.withColumn("_key", F.col("dataset")), int(top), order_by="_key", buckets=1)
    landed = pages.select(
        F.col("id").alias("body_id"), F.lit(run_id).alias("run_id"), "dataset", F.lit(1).alias("page"),
        "url", "http_status", "fetched_at", "body",
    )
    seen = Observation(f"landed-{uuid.uuid4().hex[:8]}")
    db.write({"api_payloads": landed.observe(seen, F.count("*").alias("n"))})
    return int(seen.get["n"])
