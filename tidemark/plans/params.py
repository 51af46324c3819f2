"""Default job parameters, derived from the stored tables so that runs are reproducible.

Each helper is one small aggregate whose single-row result comes back to the
driver; nothing proportional to the data does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pending_fetch_run(payloads: DataFrame, run_log: DataFrame) -> str:
    """The fetch run absent from the run log and fetched last (else the latest fetch run)."""
    runs = payloads.groupBy("run_id").agg(F.max("fetched_at").alias("_last"))
    unlogged = runs.join(run_log.select("run_id"), "run_id", "left_anti")
    row = unlogged.orderBy(F.desc("_last"), F.desc("run_id")).first()
    if row is None:
        row = runs.orderBy(F.desc("_last"), F.desc("run_id")).first()
    return row["run_id"]


def pending_fetch(payloads: DataFrame, run_log: DataFrame) -> tuple[str, int]:
    """The pending fetch run (as :func:`pending_fetch_run`) and its last page's time in epoch ms, in one query."""
    runs = payloads.groupBy("run_id").agg(F.max("fetched_at").alias("_last"))
    flagged = runs.join(run_log.select("run_id").distinct().withColumn("_logged", F.lit(True)), "run_id", "left")
    row = flagged.orderBy(F.col("_logged").isNotNull(), F.desc("_last"), F.desc("run_id")).select(
        "run_id", F.unix_millis("_last").alias("ms")
    ).first()
    return row["run_id"], int(row["ms"])


def fetch_time_ms(payloads: DataFrame, run_id: str) -> int:
    """Epoch milliseconds of a fetch run's last page."""
    return int(payloads.filter(F.col("run_id") == run_id).agg(F.max(F.unix_millis("fetched_at"))).first()[0])


def latest_staged_run(stage: DataFrame) -> str:
    """The staged batch loaded last (largest load time, ties by run id descending)."""
    row = stage.groupBy("load_run_id").agg(F.max("load_at_epoch_ms").alias("_t")).orderBy(F.desc("_t"), F.desc("load_run_id")).first()
    return row["load_run_id"]


def history_midpoint_ms(history: DataFrame) -> int:
    """A time inside the history's span: halfway between its first and last version start."""
    row = history.agg(F.min("valid_from_epoch_ms").alias("lo"), F.max("valid_from_epoch_ms").alias("hi")).first()
    return int((row["lo"] + row["hi"]) // 2)


def feed_midpoint_seq(changes: DataFrame) -> int:
    """A position inside the change feed: halfway between its first and last seq."""
    row = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return int((row["lo"] + row["hi"]) // 2)
