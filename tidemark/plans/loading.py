"""Jobs of enrichment, staging, merging and history over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash as row_hash_expr
from tidemark.operators import enrich, history, merge
from tidemark.operators.audit import load_metrics as load_metrics_op
from tidemark.plans import load, params
from tidemark.plans.common import Tables, opened_database
from tidemark.session import fresh_dir
from tidemark.sources.tables import write_tables


def _run_and_time(t: Tables, run_id, at_ms):
    """The given run and time, defaulting to the pending fetch run and its last page's time."""
    if run_id is None and at_ms is None:
        return params.pending_fetch(t.api_payloads, t.run_log)
    run_id = run_id or params.pending_fetch_run(t.api_payloads, t.run_log)
    at_ms = params.fetch_time_ms(t.api_payloads, run_id) if at_ms is None else at_ms
    return run_id, at_ms


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per post id, whether or not the post exists."""
    return enrich.comment_counts(Tables(spark, data_dir).raw_comments)


def join_post_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with their author's name and email; posts of unknown authors are dropped."""
    t = Tables(spark, data_dir)
    return enrich.join_post_author(t.raw_posts, t.raw_users)


def join_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its comment count, 0 when it has none."""
    t = Tables(spark, data_dir)
    return enrich.join_comment_counts(t.raw_posts, t.raw_comments)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change hash recomputed from the snapshot's business columns."""
    return Tables(spark, data_dir).post_snapshot.select("post_id", row_hash_expr().alias("row_hash"))


def enrich_posts(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """The enriched batch over all raw rows, stamped with a run id and time."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    return enrich.enrich_posts(t.raw_posts, t.raw_users, t.raw_comments, run_id, at_ms)


def stage_batch_filter(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The staged rows of one run (partition pruning when the stage is partitioned by run)."""
    stage = Tables(spark, data_dir).stage_posts
    run_id = run_id or params.latest_staged_run(stage)
    return stage.filter(F.col("load_run_id") == run_id)


def _batch(t: Tables, run_id):
    stage = t.stage_posts
    run_id = run_id or params.latest_staged_run(stage)
    return run_id, merge.stage_batch(stage, run_id)


def merge_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The new snapshot after merging one staged batch; written together with the new history."""
    db = opened_database(spark, data_dir)
    run_id = run_id or params.latest_staged_run(db.read("stage_posts"))
    load.merge_run(db, run_id)
    return db.read("post_snapshot")


def merge_history(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The new history after merging one staged batch; written together with the new snapshot."""
    db = opened_database(spark, data_dir)
    run_id = run_id or params.latest_staged_run(db.read("stage_posts"))
    load.merge_run(db, run_id)
    return db.read("post_history")


def changed_current_rows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Current history rows a merge of the staged batch would close."""
    t = Tables(spark, data_dir)
    _, batch = _batch(t, run_id)
    return merge.changed_current_rows(t.post_history, batch)


def new_version_rows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Staged rows a merge of the batch would append as new versions."""
    t = Tables(spark, data_dir)
    _, batch = _batch(t, run_id)
    return merge.new_version_rows(t.post_history, batch)


def assign_surrogate_ids(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Ids above the history's largest id, without gaps, for the rows a merge appends."""
    t = Tables(spark, data_dir)
    _, batch = _batch(t, run_id)
    hist = t.post_history
    fresh = merge.new_version_rows(hist, batch)
    return merge.assign_surrogate_ids(fresh, merge.history_high_water(hist)).select("post_id", "id")


def load_metrics(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """What merging the staged batch does to the snapshot and the history, six counts."""
    t = Tables(spark, data_dir)
    _, batch = _batch(t, run_id)
    return load_metrics_op(t.post_snapshot, t.post_history, batch)


def purge_completed_stage(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The stage after dropping batches of successful runs other than the current one."""
    t = Tables(spark, data_dir)
    kept = merge.purge_completed_stage(t.stage_posts, t.run_log, run_id or params.latest_staged_run(t.stage_posts))
    return write_tables(fresh_dir(spark, "purge"), {"stage_posts": kept})["stage_posts"]


def rollback_ingest_run(spark: SparkSession, data_dir: str, run_id: str | None = None, n: int = 1) -> DataFrame:
    """Raw posts without the rows of one ingest run (by id, or the n-th latest by ingest time)."""
    kept = merge.rollback_ingest_run(Tables(spark, data_dir).raw_posts, run_id, n)
    return write_tables(fresh_dir(spark, "rollback"), {"raw_posts": kept})["raw_posts"]


def undo_load_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The history without one load run (by default that of the newest version); the snapshot, raw posts and stage are taken back with it."""
    t = Tables(spark, data_dir)
    run_id = run_id if run_id is not None else merge.latest_loaded_run(t.post_history)
    history, lost = merge.undo_history(t.post_history, run_id)
    tables = {
        "post_history": history,
        "post_snapshot": merge.realign_snapshot(t.post_snapshot, history, lost),
        "raw_posts": merge.rollback_ingest_run(t.raw_posts, run_id) if run_id is not None else t.raw_posts,
        "stage_posts": t.stage_posts.filter(~F.col("load_run_id").eqNullSafe(F.lit(run_id))),
    }
    return write_tables(fresh_dir(spark, "undo"), tables)["post_history"]


def stage_append(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """The stage after appending a run's enriched batch; a run already staged is an error."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    load.append_stage(db, load.stage_batch(db, run_id, at_ms), run_id)
    return db.read("stage_posts")


def enrich_and_stage_run(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """Enrichment alone: stage a run's batch without logging a run; returns the batch appended."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    load.append_stage(db, load.stage_batch(db, run_id, at_ms), run_id)
    return db.read("stage_posts").filter(F.col("load_run_id") == run_id)


def incremental_load(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """One whole incremental run; one row with its final status and counts."""
    t = Tables(spark, data_dir)
    run_id, at_ms = _run_and_time(t, run_id, at_ms)
    db = opened_database(spark, data_dir)
    result = load.incremental_run(db, run_id, at_ms)
    row = (result.run_id, result.status, *[result.counts.get(c) for c in load.RESULT_FIELDS])
    return spark.createDataFrame([row], load.RESULT_SCHEMA)


def refresh_load(spark: SparkSession, data_dir: str, run_id: str | None = None, at_ms: int | None = None) -> DataFrame:
    """An incremental run that also overwrites stored posts; per post whose snapshot row it writes, what changed. A failed run changes none."""
    run_id, at_ms = _run_and_time(Tables(spark, data_dir), run_id, at_ms)
    result = load.incremental_run(opened_database(spark, data_dir), run_id, at_ms, refresh=True)
    return load.refresh_changes(spark, result)


def history_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history version with the start of the post's next version as its end."""
    return history.validity_intervals(Tables(spark, data_dir).post_history)


def history_as_of(spark: SparkSession, data_dir: str, at_ms: int | None = None) -> DataFrame:
    """The version of every post in force at a given time (default: the middle of the history)."""
    hist = Tables(spark, data_dir).post_history
    at_ms = params.history_midpoint_ms(hist) if at_ms is None else at_ms
    return history.as_of(hist, at_ms, ("id", "row_hash", "comment_count", "user_email", "valid_from_run_id"))


def rebuild_history_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history replayed from scratch out of the staged batches of successful runs."""
    t = Tables(spark, data_dir)
    return history.rebuild_history(history.successful_batches(t.stage_posts, t.run_log))


def stage_batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each successful staged batch changed against the one before it, in replay order."""
    t = Tables(spark, data_dir)
    return history.batch_diffs(history.successful_batches(t.stage_posts, t.run_log))


def rebuild_snapshot_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot replayed from scratch out of the staged batches of successful runs."""
    t = Tables(spark, data_dir)
    return history.rebuild_snapshot(history.successful_batches(t.stage_posts, t.run_log))


# Statements of the results above in plain SQL over the stored tables (views named as the tables).

PENDING_FETCH_RUN_SQL = """
(SELECT run_id FROM (SELECT run_id, max(fetched_at) AS last FROM api_payloads GROUP BY run_id)
 WHERE run_id NOT IN (SELECT run_id FROM run_log) ORDER BY last DESC, run_id DESC LIMIT 1)
"""

FETCH_TIME_MS_SQL = """
(SELECT epoch_us(max(fetched_at)) // 1000 FROM api_payloads WHERE run_id = """ + PENDING_FETCH_RUN_SQL + """)
"""

LATEST_STAGED_RUN_SQL = """
(SELECT load_run_id FROM stage_posts GROUP BY load_run_id
 ORDER BY max(load_at_epoch_ms) DESC, load_run_id DESC LIMIT 1)
"""


def row_hash_sql(prefix: str = "") -> str:
    """The change hash as a SQL expression over columns with an optional table prefix."""
    p = prefix
    parts = [
        f"coalesce(CAST({p}post_id AS VARCHAR), '')", f"coalesce(CAST({p}user_id AS VARCHAR), '')",
        f"coalesce({p}user_name, '')", f"coalesce({p}user_email, '')", f"coalesce({p}title, '')",
        f"coalesce({p}body, '')", f"coalesce(CAST({p}comment_count AS VARCHAR), '')",
    ]
    return "sha256(" + " || '||' || ".join(parts) + ")"


COMMENT_COUNTS_SQL = "SELECT post_id, CAST(count(*) AS INTEGER) AS comment_count FROM raw_comments GROUP BY post_id"

JOIN_POST_AUTHOR_SQL = """
SELECT p.id AS post_id, p.user_id, p.title, p.body, u.name AS user_name, u.email AS user_email
FROM raw_posts p JOIN raw_users u ON u.id = p.user_id
"""

JOIN_COMMENT_COUNTS_SQL = """
SELECT p.id AS post_id, CAST(coalesce(c.n, 0) AS INTEGER) AS comment_count
FROM raw_posts p LEFT JOIN (SELECT post_id, count(*) AS n FROM raw_comments GROUP BY post_id) c ON c.post_id = p.id
"""

ROW_HASH_SQL = "SELECT post_id, " + row_hash_sql() + " AS row_hash FROM post_snapshot"


def enriched_sql(run_sql: str, time_sql: str) -> str:
    """SQL of the enriched batch for a run id and time given as SQL expressions."""
    return f"""
SELECT e.*, {row_hash_sql('e.')} AS row_hash, {run_sql} AS load_run_id, {time_sql} AS load_at_epoch_ms FROM (
  SELECT p.id AS post_id, p.user_id, u.name AS user_name, u.email AS user_email, p.title, p.body,
         CAST(coalesce(c.n, 0) AS INTEGER) AS comment_count
  FROM raw_posts p JOIN raw_users u ON u.id = p.user_id
  LEFT JOIN (SELECT post_id, count(*) AS n FROM raw_comments GROUP BY post_id) c ON c.post_id = p.id
) e
"""


ENRICH_POSTS_SQL = enriched_sql(PENDING_FETCH_RUN_SQL, FETCH_TIME_MS_SQL)

ENRICH_AND_STAGE_RUN_SQL = ENRICH_POSTS_SQL

STAGE_APPEND_SQL = "SELECT * FROM stage_posts UNION ALL " + ENRICH_POSTS_SQL

STAGE_BATCH_FILTER_SQL = "SELECT * FROM stage_posts WHERE load_run_id = " + LATEST_STAGED_RUN_SQL

BATCH_CTE = "WITH b AS (SELECT DISTINCT * FROM stage_posts WHERE load_run_id = " + LATEST_STAGED_RUN_SQL + ")"

_TAKE_BATCH = "(s.post_id IS NULL OR (b.post_id IS NOT NULL AND s.row_hash IS DISTINCT FROM b.row_hash))"


def _pick(batch_col: str, stored_col: str, name: str) -> str:
    return f"CASE WHEN {_TAKE_BATCH} THEN b.{batch_col} ELSE s.{stored_col} END AS {name}"


MERGE_SNAPSHOT_SQL = BATCH_CTE + """
SELECT coalesce(b.post_id, s.post_id) AS post_id, """ + ", ".join(
    [_pick(c, c, c) for c in ("user_id", "user_name", "user_email", "title", "body", "comment_count")]
    + [_pick("load_run_id", "loaded_run_id", "loaded_run_id"), _pick("load_at_epoch_ms", "loaded_at_epoch_ms", "loaded_at_epoch_ms"), _pick("row_hash", "row_hash", "row_hash")]
) + """
FROM post_snapshot s FULL OUTER JOIN b ON s.post_id = b.post_id
"""

NEW_VERSION_ROWS_SQL = BATCH_CTE + """
SELECT b.* FROM b WHERE NOT EXISTS (
  SELECT 1 FROM post_history h WHERE h.is_current AND h.post_id = b.post_id AND h.row_hash = b.row_hash)
"""

CHANGED_CURRENT_ROWS_SQL = BATCH_CTE + """
SELECT h.* FROM post_history h WHERE h.is_current AND EXISTS (
  SELECT 1 FROM b WHERE b.post_id = h.post_id AND b.row_hash IS DISTINCT FROM h.row_hash)
"""

ASSIGN_SURROGATE_IDS_SQL = """
WITH n AS (""" + NEW_VERSION_ROWS_SQL + """)
SELECT post_id, (SELECT coalesce(max(id), 0) FROM post_history) + row_number() OVER (ORDER BY post_id) AS id FROM n
"""

MERGE_HISTORY_SQL = BATCH_CTE + """
SELECT h.id, h.post_id, h.user_id, h.user_name, h.user_email, h.title, h.body, h.comment_count, h.row_hash,
       h.valid_from_run_id, h.valid_from_epoch_ms,
       h.is_current AND NOT EXISTS (SELECT 1 FROM b WHERE b.post_id = h.post_id AND b.row_hash IS DISTINCT FROM h.row_hash) AS is_current
FROM post_history h
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM post_history) + row_number() OVER (ORDER BY b.post_id),
       b.post_id, b.user_id, b.user_name, b.user_email, b.title, b.body, b.comment_count, b.row_hash,
       b.load_run_id, b.load_at_epoch_ms, true
FROM b WHERE NOT EXISTS (SELECT 1 FROM post_history h WHERE h.is_current AND h.post_id = b.post_id AND h.row_hash = b.row_hash)
"""

LOAD_METRICS_SQL = BATCH_CTE + """
SELECT 'post_snapshot' AS target, 'insert' AS action,
       (SELECT count(*) FROM b WHERE b.post_id NOT IN (SELECT post_id FROM post_snapshot)) AS n_rows
UNION ALL SELECT 'post_snapshot', 'update',
       (SELECT count(*) FROM b JOIN post_snapshot s ON s.post_id = b.post_id WHERE s.row_hash IS DISTINCT FROM b.row_hash)
UNION ALL SELECT 'post_snapshot', 'unchanged',
       (SELECT count(*) FROM b JOIN post_snapshot s ON s.post_id = b.post_id WHERE s.row_hash IS NOT DISTINCT FROM b.row_hash)
UNION ALL SELECT 'post_history', 'insert', (SELECT count(*) FROM (""" + NEW_VERSION_ROWS_SQL.replace(BATCH_CTE, "") + """))
UNION ALL SELECT 'post_history', 'close', (SELECT count(*) FROM (""" + CHANGED_CURRENT_ROWS_SQL.replace(BATCH_CTE, "") + """))
UNION ALL SELECT 'post_history', 'unchanged',
       (SELECT count(*) FROM b WHERE EXISTS (SELECT 1 FROM post_history h WHERE h.is_current AND h.post_id = b.post_id AND h.row_hash = b.row_hash))
"""

PURGE_COMPLETED_STAGE_SQL = """
SELECT * FROM stage_posts WHERE load_run_id NOT IN (
  SELECT run_id FROM run_log WHERE status = 'SUCCESS' AND run_id <> """ + LATEST_STAGED_RUN_SQL + """)
"""

ROLLBACK_INGEST_RUN_SQL = """
SELECT * FROM raw_posts WHERE ingested_run_id IS DISTINCT FROM (
  SELECT ingested_run_id FROM raw_posts GROUP BY ingested_run_id
  ORDER BY max(ingested_at_epoch_ms) DESC, ingested_run_id ASC LIMIT 1)
"""

HISTORY_VALIDITY_INTERVALS_SQL = """
SELECT id, post_id, valid_from_epoch_ms,
       lead(valid_from_epoch_ms) OVER (PARTITION BY post_id ORDER BY valid_from_epoch_ms, id) AS valid_to_epoch_ms, is_current
FROM post_history
"""

HISTORY_AS_OF_SQL = """
WITH t AS (SELECT (min(valid_from_epoch_ms) + max(valid_from_epoch_ms)) // 2 AS at FROM post_history)
SELECT post_id, id, row_hash, comment_count, user_email, valid_from_run_id FROM (
  SELECT h.*, row_number() OVER (PARTITION BY post_id ORDER BY valid_from_epoch_ms DESC, id DESC) AS rn
  FROM post_history h, t WHERE h.valid_from_epoch_ms <= t.at
) WHERE rn = 1
"""

SUCCESSFUL_BATCHES_CTE = """
WITH rows AS (
  SELECT DISTINCT * FROM stage_posts WHERE load_run_id IN (SELECT run_id FROM run_log WHERE status = 'SUCCESS')
), ordered AS (
  SELECT r.*, min(load_at_epoch_ms) OVER (PARTITION BY load_run_id) AS batch_start FROM rows r
), marked AS (
  SELECT o.*,
    row_number() OVER w = 1 OR row_hash IS DISTINCT FROM lag(row_hash) OVER w AS starts,
    row_number() OVER (PARTITION BY post_id ORDER BY batch_start DESC, load_run_id DESC) AS from_last
  FROM ordered o WINDOW w AS (PARTITION BY post_id ORDER BY batch_start, load_run_id)
)
"""

REBUILD_HISTORY_FROM_STAGE_SQL = SUCCESSFUL_BATCHES_CTE + """
SELECT post_id, user_id, user_name, user_email, title, body, comment_count, row_hash,
       load_run_id AS valid_from_run_id, load_at_epoch_ms AS valid_from_epoch_ms,
       row_number() OVER (PARTITION BY post_id ORDER BY batch_start DESC, load_run_id DESC) = 1 AS is_current
FROM marked WHERE starts
"""

REBUILD_SNAPSHOT_FROM_STAGE_SQL = SUCCESSFUL_BATCHES_CTE + """
SELECT post_id, user_id, user_name, user_email, title, body, comment_count,
       load_run_id AS loaded_run_id, load_at_epoch_ms AS loaded_at_epoch_ms, row_hash FROM (
  SELECT m.*, row_number() OVER (PARTITION BY post_id ORDER BY batch_start DESC, load_run_id DESC) AS k FROM marked m WHERE starts
) WHERE k = 1
"""

STAGE_BATCH_DIFF_SQL = """
WITH rows AS (
  SELECT DISTINCT post_id, row_hash, load_run_id FROM stage_posts
  WHERE load_run_id IN (SELECT run_id FROM run_log WHERE status = 'SUCCESS')
), runs AS (
  SELECT load_run_id, row_number() OVER (ORDER BY min(load_at_epoch_ms), load_run_id) AS k
  FROM stage_posts WHERE load_run_id IN (SELECT run_id FROM run_log WHERE status = 'SUCCESS') GROUP BY load_run_id
), tagged AS (SELECT rows.*, runs.k FROM rows JOIN runs USING (load_run_id)),
j AS (
  SELECT coalesce(c.k, p.k + 1) AS k, c.row_hash AS h, p.row_hash AS ph
  FROM tagged c FULL OUTER JOIN tagged p ON c.post_id = p.post_id AND c.k = p.k + 1
)
SELECT r.load_run_id, q.load_run_id AS previous_run_id,
  count(*) FILTER (WHERE ph IS NULL) AS added, count(*) FILTER (WHERE h IS NULL) AS removed,
  count(*) FILTER (WHERE h IS NOT NULL AND ph IS NOT NULL AND h <> ph) AS changed,
  count(*) FILTER (WHERE h = ph) AS unchanged
FROM j JOIN runs r ON r.k = j.k JOIN runs q ON q.k = j.k - 1
GROUP BY r.load_run_id, q.load_run_id
"""
