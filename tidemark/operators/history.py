"""Reading and rebuilding the versioned history.

All work is per post: windows are partitioned by ``post_id``, whose groups
hold one row per version (at most one per batch), so no group grows with the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import BUSINESS_COLUMNS


def validity_intervals(history: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each version with ``valid_to_epoch_ms``: the start of the post's next version (by time, then id).

    A post may hold a large share of all versions, so versions are not grouped by
    post alone but by post and time slice. A version's slice depends on its start
    time only (``chunks`` slices of equal width over the table's span), so every
    step agrees on it. The next start is found within each slice, and the last
    version of a slice takes the first start of the post's next one. Slices of
    posts are one row each, so linking them is a small step.
    """
    order = ["valid_from_epoch_ms", "id"]
    if chunks is None:
        chunks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = history.agg(F.min("valid_from_epoch_ms").alias("lo"), F.max("valid_from_epoch_ms").alias("hi")).first()
    width = max(1, ((span["hi"] or 0) - (span["lo"] or 0)) // chunks + 1)
    sliced = history.withColumn("_slice", F.expr(f"(valid_from_epoch_ms - {span['lo'] or 0}L) div {width}L"))
    inner = sliced.withColumn("_next", F.lead("valid_from_epoch_ms").over(Window.partitionBy("_slice", "post_id").orderBy(*order)))
    heads = sliced.groupBy("post_id", "_slice").agg(F.min("valid_from_epoch_ms").alias("_head"))
    links = heads.select("post_id", "_slice", F.lead("_head").over(Window.partitionBy("post_id").orderBy("_slice")).alias("_next_head"))
    return inner.join(links, ["post_id", "_slice"], "left").select(
        "id", "post_id", "valid_from_epoch_ms",
        F.coalesce("_next", "_next_head").alias("valid_to_epoch_ms"),
        "is_current",
    )


def as_of(history: DataFrame, at_epoch_ms: int, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The version of every post in force at ``at_epoch_ms``: latest start not after it, ties by larger id.

    An aggregate (``max`` of an ordered struct) rather than a window, so it
    combines on the map side.
    """
    cols = list(columns or [c for c in history.columns if c != "post_id"])
    picked = (
        history.filter(F.col("valid_from_epoch_ms") <= F.lit(int(at_epoch_ms)))
        .groupBy("post_id")
        .agg(F.max(F.struct("valid_from_epoch_ms", "id", F.struct(*cols).alias("_row"))).alias("_m"))
    )
    return picked.select("post_id", *[F.col(f"_m._row.{c}").alias(c) for c in cols])


def successful_batches(stage: DataFrame, run_log: DataFrame) -> DataFrame:
    """Staged rows of runs logged 'SUCCESS', with ``_batch_order`` (batch start, then run id).

    Exact repeats of a staged row share ``(load_run_id, post_id)``; they are
    removed before the per-post windows that replay the batches.
    """
    ok = run_log.filter(F.col("status") == "SUCCESS").select(F.col("run_id").alias("load_run_id")).distinct()
    rows = stage.join(ok, "load_run_id", "left_semi")
    starts = rows.groupBy("load_run_id").agg(F.min("load_at_epoch_ms").alias("_batch_start"))
    return rows.join(starts, "load_run_id").withColumn("_batch_order", F.struct("_batch_start", "load_run_id"))


def _version_starts(batches: DataFrame) -> DataFrame:
    """Batch rows of each post in batch order, marked where the hash differs from the previous row."""
    w = Window.partitionBy("post_id").orderBy("_batch_order")
    # Repeats are removed by an aggregate first, which combines them on the map side
    # however many copies of one staged row there are; each post then has at most
    # one row per batch in its window.
    once = batches.dropDuplicates(["load_run_id", "post_id"])
    prev = F.lag("row_hash").over(w)
    first = F.row_number().over(w) == 1
    return once.withColumn("_starts", first | ~F.col("row_hash").eqNullSafe(prev))


def rebuild_history(batches: DataFrame) -> DataFrame:
    """History replayed from ordered batches through the history merge, without ids.

    Replaying batches one at a time appends a version whenever a post's staged
    hash differs from its current one, and the current version is the last
    appended. That is exactly the rows whose hash differs from the post's
    previous batch row, with the last of them current.
    """
    marked = _version_starts(batches).filter("_starts")
    w = Window.partitionBy("post_id").orderBy(F.desc("_batch_order"))
    return marked.select(
        *BUSINESS_COLUMNS, "row_hash",
        F.col("load_run_id").alias("valid_from_run_id"),
        F.col("load_at_epoch_ms").alias("valid_from_epoch_ms"),
        (F.row_number().over(w) == 1).alias("is_current"),
    )


def rebuild_snapshot(batches: DataFrame) -> DataFrame:
    """Snapshot replayed from ordered batches through the snapshot merge.

    The business columns come from the post's last batch row; the lineage from
    the first row of its final run of equal hashes, since equal-hash merges
    leave the stored lineage untouched.
    """
    marked = _version_starts(batches).filter("_starts")
    latest = marked.groupBy("post_id").agg(
        F.max(F.struct("_batch_order", F.struct(*BUSINESS_COLUMNS, "row_hash", "load_run_id", "load_at_epoch_ms").alias("_row"))).alias("_m")
    )
    return latest.select(
        *[F.col(f"_m._row.{c}").alias(c) for c in BUSINESS_COLUMNS],
        F.col("_m._row.load_run_id").alias("loaded_run_id"),
        F.col("_m._row.load_at_epoch_ms").alias("loaded_at_epoch_ms"),
        F.col("_m._row.row_hash").alias("row_hash"),
    )


def batch_diffs(batches: DataFrame) -> DataFrame:
    """Per successful batch after the first: posts added, removed, changed and unchanged against the previous batch.

    Batches are numbered in replay order (one row per batch, so the window
    that numbers them is small); rows of batch k meet rows of batch k-1 in
    one equi-join on (post, number), which pairs each post with at most one
    earlier row.
    """
    rows = batches.dropDuplicates(["load_run_id", "post_id"])
    order = rows.groupBy("load_run_id", "_batch_order").agg(F.count("*").alias("_rows"))
    numbered = order.withColumn("_k", F.row_number().over(Window.orderBy("_batch_order")))
    tagged = rows.join(numbered.select("load_run_id", "_k"), "load_run_id")
    cur = tagged.select("post_id", "_k", F.col("row_hash").alias("_h"))
    prev = tagged.select("post_id", (F.col("_k") + 1).alias("_k"), F.col("row_hash").alias("_p"))
    joined = cur.join(prev, ["post_id", "_k"], "full_outer")
    counts = joined.groupBy("_k").agg(
        F.count_if(F.col("_p").isNull()).alias("added"),
        F.count_if(F.col("_h").isNull()).alias("removed"),
        F.count_if(F.col("_p").isNotNull() & F.col("_h").isNotNull() & ~F.col("_h").eqNullSafe(F.col("_p"))).alias("changed"),
        F.count_if(F.col("_h").eqNullSafe(F.col("_p")) & F.col("_h").isNotNull()).alias("unchanged"),
    )
    pairs = numbered.select("_k", "load_run_id").join(
        numbered.select((F.col("_k") + 1).alias("_k"), F.col("load_run_id").alias("previous_run_id")), "_k"
    )
    return pairs.join(counts, "_k").select("load_run_id", "previous_run_id", "added", "removed", "changed", "unchanged")
