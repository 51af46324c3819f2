"""The run log: recent and unfinished runs, run events, lineage per run and stage retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISHED = ("SUCCESS", "FAILED")
RUN_LOG_COLUMNS = ("id", "run_id", "status", "started_at", "finished_at", "message")


def recent_runs(run_log: DataFrame, k: int = 10) -> DataFrame:
    """The k latest runs by start time, ties by run id; a top-k, so each task keeps only k rows."""
    return run_log.orderBy(F.desc("started_at"), F.asc("run_id")).limit(k).select("run_id", "status", "message", "started_at")


def incomplete_runs(run_log: DataFrame) -> DataFrame:
    """Runs that neither succeeded nor failed (a null status counts), newest first."""
    unfinished = ~F.coalesce(F.col("status").isin(*FINISHED), F.lit(False))
    return run_log.filter(unfinished).orderBy(F.desc("started_at"), F.asc("run_id")).select(
        "run_id", "status", "started_at", "finished_at", "message"
    )


def count_incomplete(run_log: DataFrame) -> DataFrame:
    """One row: the number of runs that neither succeeded nor failed."""
    return run_log.agg(F.count_if(~F.coalesce(F.col("status").isin(*FINISHED), F.lit(False))).alias("incomplete_runs"))


def ingest_run_summary(raw_tables: Mapping[str, DataFrame], run_log: DataFrame) -> DataFrame:
    """Per raw table and ingesting run: rows, their time range and the run's logged status."""
    parts = None
    for name, df in raw_tables.items():
        part = df.groupBy("ingested_run_id").agg(
            F.count("*").alias("n_rows"),
            F.min("ingested_at_epoch_ms").alias("first_ms"),
            F.max("ingested_at_epoch_ms").alias("last_ms"),
        ).withColumn("table_name", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    status = run_log.groupBy(F.col("run_id").alias("ingested_run_id")).agg(F.max("status").alias("status"))
    return parts.join(status, "ingested_run_id", "left").select(
        "table_name", "ingested_run_id", "n_rows", "first_ms", "last_ms", "status"
    )


def stage_retention_report(stage: DataFrame, run_log: DataFrame, current_run_id: str) -> DataFrame:
    """Per staged batch: size, the run's status and whether the next purge removes it."""
    sizes = stage.groupBy("load_run_id").agg(F.count("*").alias("n_rows"))
    status = run_log.groupBy(F.col("run_id").alias("load_run_id")).agg(F.max("status").alias("run_status"))
    purged = F.coalesce((F.col("run_status") == "SUCCESS") & (F.col("load_run_id") != F.lit(current_run_id)), F.lit(False))
    return sizes.join(status, "load_run_id", "left").select("load_run_id", "n_rows", "run_status", purged.alias("purged_next"))


# Counters written into the message of a successful run, in the order they appear there.
MESSAGE_COUNTERS = (
    "posts_received", "posts_inserted", "posts_skipped", "users_received", "users_affected",
    "comments_received", "comments_affected", "snapshot_rows", "history_rows",
)


def run_durations(run_log: DataFrame) -> DataFrame:
    """Per logged run: status, duration in seconds and the counters read from its success message.

    Messages may run counters together (``snapshot_rows=153history_rows=158``);
    each counter is matched by name, so a missing one is NULL.
    """
    counters = {
        name: F.when(
            F.col("message").rlike(rf"{name}\s*=\s*[0-9]+"),
            F.regexp_extract(F.col("message"), rf"{name}\s*=\s*([0-9]+)", 1).cast("bigint"),
        )
        for name in MESSAGE_COUNTERS
    }
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return run_log.select(
        "run_id", "status", "started_at", "finished_at",
        duration.alias("duration_s"),
        *[F.when(F.col("status") == "SUCCESS", c).alias(n) for n, c in counters.items()],
    )
