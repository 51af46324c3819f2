"""Jobs over an archive of fetched pages: rebuilding all tables from it, and reporting what was set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, merge, replay
from tidemark.plans.common import Tables
from tidemark.session import fresh_dir
from tidemark.sources import payloads as pl
from tidemark.sources.tables import write_tables


def judged_archive(spark: SparkSession, payloads: DataFrame, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The response pages of all fetch runs with their verdicts, and per dataset every record with its reasons.

    Both are written to ``folder``, so that bodies are parsed once, and carry the run's number and time.
    One row per run is broadcast.
    """
    runs = F.broadcast(replay.ordered_runs(payloads))
    pages = write_tables(folder, {"pages": pl.assess_bodies(pl.response_pages(payloads)).join(runs, "run_id")})["pages"]
    keep = ("run_id", "run_no", "at_ms", "dataset", "body_id", "page", "pos")
    records = pages.filter("reason is null").select(*(c for c in keep if c != "pos"), F.posexplode("elements").alias("pos", "rec"))
    judged = {name: ingest.analyze(records, spec).select(*keep, *spec.columns, "reasons") for name, spec in ingest.SPECS.items()}
    return pages, write_tables(folder, judged)


def quarantine(pages: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Every bad page (pos -1) and bad record of :func:`judged_archive` with its reasons."""
    columns = ("run_id", "run_no", "dataset", "body_id", "pos", "id", "reasons")
    bad = pages.filter("reason is not null").select("run_id", "run_no", "dataset", "body_id", F.lit(-1).alias("pos"), F.lit(None).cast("long").alias("id"), F.array("reason").alias("reasons"))
    for rows in records.values():
        bad = bad.unionByName(rows.filter(F.size("reasons") > 0).select(*columns))
    return bad


def backfill(spark: SparkSession, payloads: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The raw tables, snapshot, history and quarantine that loading every fetch run in turn would leave, written to ``folder``."""
    pages, records = judged_archive(spark, payloads, f"{folder}/judged")
    good = {name: rows.filter(F.size("reasons") == 0) for name, rows in records.items()}
    runs = replay.ordered_runs(payloads)
    posts = write_tables(f"{folder}/stored", {"posts": replay.stored_rows(good["posts"], first_wins=True)})["posts"]
    versions = write_tables(f"{folder}/versions", {"versions": replay.post_versions(posts, good["users"], good["comments"], runs)})["versions"]
    # Ids follow the runs, and the posts within a run; post ids are 32-bit numbers.
    numbered = merge.assign_surrogate_ids(versions.withColumn("_order", F.col("run_no") * F.lit(1 << 32) + F.col("post_id")), 0, order_by="_order")
    current = versions.filter("is_current").withColumnsRenamed({"valid_from_run_id": "loaded_run_id", "valid_from_epoch_ms": "loaded_at_epoch_ms"})
    raw = lambda rows, name: rows.select(*ingest.SPECS[name].columns, F.col("run_id").alias("ingested_run_id"), F.col("at_ms").alias("ingested_at_epoch_ms"))
    return write_tables(
        f"{folder}/tables",
        {
            "raw_posts": raw(posts, "posts"),
            "raw_users": raw(replay.stored_rows(good["users"], first_wins=False), "users"),
            "raw_comments": raw(replay.stored_rows(good["comments"], first_wins=False), "comments"),
            "post_snapshot": current.select(*merge.SNAPSHOT_COLUMNS),
            "post_history": numbered.select(*merge.HISTORY_COLUMNS),
            "quarantine": quarantine(pages, records).drop("run_no", "id"),
        },
    )


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tables rebuilt from the archived pages alone; returns the history without its ids."""
    tables = backfill(spark, Tables(spark, data_dir).api_archive, fresh_dir(spark, "backfill"))
    return tables["post_history"].drop("id")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad pages and records of all fetch runs, with their reasons and whether a later run loaded the same id."""
    pages, records = judged_archive(spark, Tables(spark, data_dir).api_archive, fresh_dir(spark, "quarantine-report"))
    good = None
    for rows in records.values():
        part = rows.filter(F.size("reasons") == 0).select("dataset", "id", "run_no")
        good = part if good is None else good.unionByName(part)
    return replay.loaded_later(quarantine(pages, records), good).select("run_id", "dataset", "body_id", "pos", "id", "reasons", "loaded_later")
