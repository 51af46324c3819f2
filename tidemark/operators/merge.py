"""Keyed merges as pure functions from (old table, batch) to the new table.

Parquet has no row-level update, so each merge describes the whole new table
as one plan; the caller writes it to a new version folder. Joins are on the
key (plus the hash where it decides), so only the key columns and the rows
that change need to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import BUSINESS_COLUMNS

SNAPSHOT_COLUMNS = BUSINESS_COLUMNS + ("loaded_run_id", "loaded_at_epoch_ms", "row_hash")
HISTORY_COLUMNS = ("id",) + BUSINESS_COLUMNS + ("row_hash", "valid_from_run_id", "valid_from_epoch_ms", "is_current")


def _ordered_batch(batch: DataFrame, order: list[str | Column]) -> DataFrame:
    return batch.withColumn("_ord", F.struct(*order))


def first_per_key(batch: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """The first row of each key by ``order`` (an aggregate, so no global sort)."""
    cols = [c for c in batch.columns]
    packed = _ordered_batch(batch, order).groupBy(key).agg(F.min(F.struct("_ord", F.struct(*cols).alias("_row"))).alias("_m"))
    return packed.select("_m._row.*")


def last_per_key(batch: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """The last row of each key by ``order``."""
    cols = [c for c in batch.columns]
    packed = _ordered_batch(batch, order).groupBy(key).agg(F.max(F.struct("_ord", F.struct(*cols).alias("_row"))).alias("_m"))
    return packed.select("_m._row.*")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``batch`` (already one per key) whose key ``target`` lacks.

    The new table is ``target`` plus these rows; stored rows stay exactly as they are.
    """
    return batch.join(target.select(key), key, "left_anti")


def upsert_overwrite(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """``batch`` rows (one per key) replace stored rows of the same key; other stored rows stay."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def snapshot_changes(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot rows that merging one run's distinct staged rows inserts or overwrites.

    A stored row is overwritten when its hash differs null-safely from the staged one. Besides the
    snapshot's columns: ``action`` (inserted, overwritten), ``old_hash``, and ``changed``, the business
    columns whose value changes (none for inserted rows, or where only the hash was stale).
    """
    stored = snapshot.select(F.col("post_id").alias("_post"), F.struct(*BUSINESS_COLUMNS, "row_hash").alias("_old"))
    met = batch.join(stored, batch["post_id"] == F.col("_post"), "left")
    is_new = F.col("_post").isNull()
    names = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in BUSINESS_COLUMNS if c != "post_id")))
    return met.filter(is_new | ~F.col("row_hash").eqNullSafe(F.col("_old.row_hash"))).select(
        *BUSINESS_COLUMNS, F.col("load_run_id").alias("loaded_run_id"), F.col("load_at_epoch_ms").alias("loaded_at_epoch_ms"), "row_hash",
        F.when(is_new, "inserted").otherwise("overwritten").alias("action"), F.col("_old.row_hash").alias("old_hash"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(names).alias("changed"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    """The history rows flagged current."""
    return history.filter(F.col("is_current"))


def changed_current_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Current history rows whose hash differs, null-safely, from the staged hash of the same post."""
    h = current_versions(history).alias("h")
    b = batch.select("post_id", F.col("row_hash").alias("_b_hash")).alias("b")
    return h.join(
        b, (F.col("h.post_id") == F.col("b.post_id")) & ~F.col("h.row_hash").eqNullSafe(F.col("b._b_hash")), "left_semi"
    )


def closed_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The history rows that a merge closes, closed, and marked ``_closed``; rows that repeat their ids come along unmarked."""
    staged = batch.select("post_id", F.col("row_hash").alias("_staged"), F.lit(True).alias("_in_batch"))
    ids = changed_current_rows(history, batch).select("id").distinct()
    met = history.join(ids, "id", "left_semi").join(staged, "post_id", "left")
    closes = F.col("is_current") & F.col("_in_batch").isNotNull() & ~F.col("row_hash").eqNullSafe(F.col("_staged"))
    met = met.withColumn("_closed", F.coalesce(closes, F.lit(False)))
    return met.withColumn("is_current", F.col("is_current") & ~F.col("_closed")).select(*HISTORY_COLUMNS, "_closed")


def new_version_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Staged rows with no current history row of the same post and hash."""
    cur = current_versions(history).select(F.col("post_id").alias("_p"), F.col("row_hash").alias("_h"))
    return batch.join(
        cur, (batch["post_id"] == cur["_p"]) & batch["row_hash"].eqNullSafe(cur["_h"]), "left_anti"
    )


def range_bucket(key: Column, bounds: list) -> Column:
    """Index of the key range holding ``key``: the number of ``bounds`` (sorted) below or at it.

    Built as a balanced tree of comparisons, so a row costs log2(len(bounds)) tests.
    """

    def pick(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < F.lit(bounds[mid]), pick(lo, mid)).otherwise(pick(mid + 1, hi))

    return pick(0, len(bounds))


def assign_surrogate_ids(rows: DataFrame, high_water: Column | int, order_by: str = "post_id", buckets: int | None = None) -> DataFrame:
    """``rows`` with ``id`` = high_water + 1 .. high_water + n in ``order_by`` order, without gaps.

    ``order_by`` must be unique among ``rows``. A global row_number would run
    in one task. Instead the key space is cut into ``buckets`` ranges at
    approximate quantiles (one mergeable sketch aggregate; the cut points, at
    most ``buckets`` values, come back to the driver), rows are counted per
    range, the per-range counts (one row per range) are prefix-summed and
    broadcast, and rows are numbered within their range. Rows are shuffled
    once, by range, for the numbering.
    """
    if buckets is None:
        buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = rows.agg(F.percentile_approx(order_by, fractions, 10_000).alias("_q")).first()["_q"] if fractions else []
    bounds = sorted({c for c in (cuts or []) if c is not None})
    keyed = rows.withColumn("_bucket", range_bucket(F.col(order_by), bounds))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    # One row per key range: a bounded table, safe to broadcast.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_by)
    base = high_water if isinstance(high_water, Column) else F.lit(int(high_water))
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn("id", (base + F.col("_before") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_before")
    )


def history_high_water(history: DataFrame) -> int:
    """Largest history id, 0 when empty (one small aggregate)."""
    return int(history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def appended_versions(rows: DataFrame, high_water: int) -> DataFrame:
    """Staged rows as new current versions, with ids above ``high_water``. ``rows`` is read three times, so it should be stored."""
    return assign_surrogate_ids(rows, high_water).select(
        "id", *BUSINESS_COLUMNS, "row_hash",
        F.col("load_run_id").alias("valid_from_run_id"), F.col("load_at_epoch_ms").alias("valid_from_epoch_ms"), F.lit(True).alias("is_current"),
    )


def stage_batch(stage: DataFrame, run_id: str) -> DataFrame:
    """One run's staged rows, each exact repeat once.

    Staged rows that share ``(load_run_id, post_id)`` are copies of one row,
    so the repeats are dropped by post key: the rows are shuffled by
    ``post_id`` once, and the merge joins on that key reuse the partitioning.
    """
    return stage.filter(F.col("load_run_id") == F.lit(run_id)).dropDuplicates(["post_id"])


def purge_completed_stage(stage: DataFrame, run_log: DataFrame, current_run_id: str) -> DataFrame:
    """Stage rows except those of runs logged 'SUCCESS' other than ``current_run_id``.

    The set of purged run ids is one row per successful run, deduplicated
    before the anti-join.
    """
    done = (
        run_log.filter((F.col("status") == "SUCCESS") & (F.col("run_id") != F.lit(current_run_id)))
        .select(F.col("run_id").alias("load_run_id"))
        .distinct()
    )
    return stage.join(done, "load_run_id", "left_anti").select(*stage.columns)


def nth_latest_ingest_run(raw: DataFrame, n: int = 1) -> DataFrame:
    """One row ``ingested_run_id``: the n-th latest run by its largest ingest time, ties by run id ascending."""
    runs = raw.groupBy("ingested_run_id").agg(F.max("ingested_at_epoch_ms").alias("_latest"))
    return runs.orderBy(F.desc("_latest"), F.asc("ingested_run_id")).offset(n - 1).limit(1).select("ingested_run_id")


def rollback_ingest_run(raw: DataFrame, run_id: str | None = None, n: int = 1) -> DataFrame:
    """The raw table without the rows of one ingest run (by id, or the n-th latest)."""
    if run_id is not None:
        return raw.filter(~F.col("ingested_run_id").eqNullSafe(F.lit(run_id)))
    return raw.join(nth_latest_ingest_run(raw, n), "ingested_run_id", "left_anti").select(*raw.columns)


def latest_loaded_run(history: DataFrame) -> str | None:
    """The run of the newest version (ties to the smallest run id); None for an empty history."""
    newest = history.filter("valid_from_epoch_ms is not null and valid_from_run_id is not null").agg(F.min(F.struct(-F.col("valid_from_epoch_ms"), "valid_from_run_id")).alias("_m")).first()["_m"]
    return newest and newest["valid_from_run_id"]


def undo_history(history: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """The history without a run's versions, and ``post_id`` of every post that lost one.

    Where none of such a post's other versions is current, the latest one is reopened. Only
    ids and flags of these posts are aggregated; all other rows pass through.
    """
    of_run = F.col("valid_from_run_id").eqNullSafe(F.lit(run_id))
    lost = history.filter(of_run).select("post_id").distinct()
    kept = history.filter(~of_run)
    latest = kept.join(lost, "post_id", "left_semi").groupBy("post_id").agg(
        F.max(F.struct("valid_from_epoch_ms", "id")).alias("_latest"), F.bool_or("is_current").alias("_open")
    )
    reopened = latest.filter("not _open").select("post_id", F.col("_latest.id").alias("_reopened"))
    marked = kept.join(reopened, "post_id", "left")
    current = F.col("is_current") | F.coalesce(F.col("id") == F.col("_reopened"), F.lit(False))
    return marked.select(*((current.alias(c) if c == "is_current" else F.col(c)) for c in history.columns)), lost


def realign_snapshot(snapshot: DataFrame, history: DataFrame, posts: DataFrame) -> DataFrame:
    """The snapshot in which each of ``posts`` (``post_id``) stands as its current version says, or not at all if it has none."""
    current = current_versions(history).join(posts, "post_id", "left_semi").withColumnsRenamed(
        {"valid_from_run_id": "loaded_run_id", "valid_from_epoch_ms": "loaded_at_epoch_ms"}
    )
    latest = last_per_key(current, "post_id", ["loaded_at_epoch_ms", "id"])
    return snapshot.join(posts, "post_id", "left_anti").select(*snapshot.columns).unionByName(latest.select(*snapshot.columns))
