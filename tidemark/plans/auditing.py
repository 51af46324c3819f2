"""Health checks and reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import canonical_row_json as canonical_json
from tidemark.operators import audit, checks, runs
from tidemark.plans import params
from tidemark.plans.common import Tables
from tidemark.sources.tables import BUSINESS_TABLES, RAW_TABLES


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, history, current-history and stage row counts in one row."""
    t = Tables(spark, data_dir)
    return audit.table_totals(t.post_snapshot, t.post_history, t.stage_posts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of each business table."""
    return audit.table_row_counts(Tables(spark, data_dir).of(BUSINESS_TABLES))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, posts without exactly one current version and unfinished runs, in one row."""
    t = Tables(spark, data_dir)
    hist = t.post_history
    return audit.one_row(
        [
            ("snapshot_rows", t.post_snapshot.agg(F.count("*"))),
            ("history_rows", hist.agg(F.count("*"))),
            ("current_history_rows", hist.agg(F.count_if("is_current"))),
            ("stage_rows", t.stage_posts.agg(F.count("*"))),
            ("bad_current_posts", audit.bad_current_posts(hist)),
            ("incomplete_runs", runs.count_incomplete(t.run_log)),
        ]
    )


def post_cutover_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the business tables and the number of unfinished runs, one row per check."""
    t = Tables(spark, data_dir)
    counts = audit.table_row_counts(t.of(BUSINESS_TABLES)).select(
        F.lit("row_count").alias("check_name"), "table_name", F.col("row_count").alias("n")
    )
    incomplete = runs.count_incomplete(t.run_log).select(
        F.lit("incomplete_runs").alias("check_name"), F.lit("run_log").alias("table_name"), F.col("incomplete_runs").alias("n")
    )
    return counts.unionByName(incomplete)


def current_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose history does not hold exactly one current version."""
    return checks.current_version_check(Tables(spark, data_dir).post_history)


def history_hash_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose history holds one row hash in several versions."""
    return checks.history_hash_reuse(Tables(spark, data_dir).post_history)


def snapshot_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts where snapshot and current history disagree or one side is missing."""
    t = Tables(spark, data_dir)
    return checks.snapshot_history_consistency(t.post_snapshot, t.post_history)


def stage_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose stored hash is not the hash of their own columns."""
    return checks.stage_hash_audit(Tables(spark, data_dir).stage_posts)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of unknown authors and comments on unknown posts."""
    t = Tables(spark, data_dir)
    return checks.orphan_report(t.raw_posts, t.raw_users, t.raw_comments)


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows breaking the stage table's not-null, length or 32-bit rules."""
    return checks.column_constraint_check(Tables(spark, data_dir).stage_posts)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage key values (load_run_id, post_id) held more than once."""
    return checks.unique_key_check(Tables(spark, data_dir).stage_posts, ("load_run_id", "post_id"))


def max_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value of each id column, 0 for an empty table."""
    t = Tables(spark, data_dir)
    columns = {(name, "id"): getattr(t, name) for name in ("raw_posts", "raw_users", "raw_comments", "run_log", "post_history")}
    columns[("change_log", "seq")] = t.change_log
    return audit.max_ids(columns)


def estimated_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts for planning, read from the Parquet footers."""
    return audit.estimated_row_counts(Tables(spark, data_dir).of(BUSINESS_TABLES))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and ingesting run: rows, their time range and the run's status."""
    t = Tables(spark, data_dir)
    return runs.ingest_run_summary(t.of(RAW_TABLES), t.run_log)


def stage_retention_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per staged batch: size, its run's status and whether the next purge removes it."""
    t = Tables(spark, data_dir)
    stage = t.stage_posts
    run_id = run_id or params.latest_staged_run(stage)
    return runs.stage_retention_report(stage, t.run_log, run_id)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest runs with status and message."""
    return runs.recent_runs(Tables(spark, data_dir).run_log)


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that neither succeeded nor failed, newest first."""
    return runs.incomplete_runs(Tables(spark, data_dir).run_log)


def run_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: how long it took and the counts its success message reports."""
    return runs.run_durations(Tables(spark, data_dir).run_log)


def canonical_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical JSON text per run-log row, for hashing whole rows."""
    log = Tables(spark, data_dir).run_log.select(*runs.RUN_LOG_COLUMNS)
    return log.select("id", canonical_json(log).alias("row_json"))


# Statements of the results above in plain SQL over the stored tables (views named as the tables).

TABLE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM post_snapshot) AS snapshot_rows,
       (SELECT count(*) FROM post_history) AS history_rows,
       (SELECT count(*) FROM post_history WHERE is_current) AS current_history_rows,
       (SELECT count(*) FROM stage_posts) AS stage_rows
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'post_history' AS table_name, count(*) AS row_count FROM post_history
UNION ALL SELECT 'post_snapshot', count(*) FROM post_snapshot
UNION ALL SELECT 'raw_comments', count(*) FROM raw_comments
UNION ALL SELECT 'raw_posts', count(*) FROM raw_posts
UNION ALL SELECT 'raw_users', count(*) FROM raw_users
UNION ALL SELECT 'run_log', count(*) FROM run_log
UNION ALL SELECT 'stage_posts', count(*) FROM stage_posts
"""

VALIDATION_REPORT_SQL = """
SELECT (SELECT count(*) FROM post_snapshot) AS snapshot_rows,
       (SELECT count(*) FROM post_history) AS history_rows,
       (SELECT count(*) FROM post_history WHERE is_current) AS current_history_rows,
       (SELECT count(*) FROM stage_posts) AS stage_rows,
       (SELECT count(*) FROM (SELECT post_id FROM post_history GROUP BY post_id
                              HAVING count(*) FILTER (WHERE is_current) <> 1)) AS bad_current_posts,
       (SELECT count(*) FROM run_log WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')) AS incomplete_runs
"""

POST_CUTOVER_VALIDATION_SQL = """
SELECT 'row_count' AS check_name, table_name, row_count AS n FROM (
""" + TABLE_ROW_COUNTS_SQL + """
) UNION ALL
SELECT 'incomplete_runs', 'run_log', count(*) FROM run_log WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')
"""

CURRENT_VERSION_CHECK_SQL = """
SELECT post_id, count(*) FILTER (WHERE is_current) AS current_versions
FROM post_history GROUP BY post_id HAVING count(*) FILTER (WHERE is_current) <> 1
"""

HISTORY_HASH_REUSE_SQL = """
SELECT post_id, row_hash, count(*) AS versions FROM post_history GROUP BY post_id, row_hash HAVING count(*) > 1
"""

SNAPSHOT_HISTORY_CONSISTENCY_SQL = """
WITH h AS (
  SELECT post_id, count(*) FILTER (WHERE is_current) AS cur FROM post_history GROUP BY post_id
), c AS (
  SELECT * FROM post_history WHERE is_current
), ids AS (
  SELECT post_id FROM post_snapshot UNION SELECT post_id FROM post_history
), assessed AS (
  SELECT ids.post_id,
    CASE
      WHEN h.post_id IS NOT NULL AND h.cur <> 1 THEN 'not_one_current'
      WHEN h.post_id IS NULL THEN 'only_snapshot'
      WHEN s.post_id IS NULL THEN 'only_history'
      WHEN s.user_id IS DISTINCT FROM c.user_id OR s.user_name IS DISTINCT FROM c.user_name
        OR s.user_email IS DISTINCT FROM c.user_email OR s.title IS DISTINCT FROM c.title
        OR s.body IS DISTINCT FROM c.body OR s.comment_count IS DISTINCT FROM c.comment_count
        OR s.row_hash IS DISTINCT FROM c.row_hash THEN 'differs'
    END AS status
  FROM ids
  LEFT JOIN h ON h.post_id = ids.post_id
  LEFT JOIN post_snapshot s ON s.post_id = ids.post_id
  LEFT JOIN c ON c.post_id = ids.post_id
)
SELECT DISTINCT post_id, status FROM assessed WHERE status IS NOT NULL
"""

STAGE_HASH_AUDIT_SQL = """
SELECT load_run_id, post_id, stored_hash, computed_hash FROM (
  SELECT load_run_id, post_id, row_hash AS stored_hash,
    sha256(coalesce(CAST(post_id AS VARCHAR), '') || '||' || coalesce(CAST(user_id AS VARCHAR), '') || '||'
      || coalesce(user_name, '') || '||' || coalesce(user_email, '') || '||' || coalesce(title, '') || '||'
      || coalesce(body, '') || '||' || coalesce(CAST(comment_count AS VARCHAR), '')) AS computed_hash
  FROM stage_posts
) WHERE stored_hash IS DISTINCT FROM computed_hash
"""

ORPHAN_REPORT_SQL = """
SELECT 'post_without_user' AS kind, p.id, p.user_id AS missing_id FROM raw_posts p
WHERE NOT EXISTS (SELECT 1 FROM raw_users u WHERE u.id = p.user_id)
UNION ALL
SELECT 'comment_without_post', c.id, c.post_id FROM raw_comments c
WHERE NOT EXISTS (SELECT 1 FROM raw_posts p WHERE p.id = c.post_id)
"""

COLUMN_CONSTRAINT_CHECK_SQL = """
SELECT load_run_id, post_id, broken FROM (
  SELECT load_run_id, post_id, list_filter([
    CASE WHEN post_id IS NULL OR post_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'post_id' END,
    CASE WHEN user_id IS NULL OR user_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'user_id' END,
    CASE WHEN user_name IS NULL OR length(user_name) > 256 THEN 'user_name' END,
    CASE WHEN user_email IS NULL OR length(user_email) > 256 THEN 'user_email' END,
    CASE WHEN title IS NULL OR length(title) > 256 THEN 'title' END,
    CASE WHEN body IS NULL THEN 'body' END,
    CASE WHEN comment_count IS NULL OR comment_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'comment_count' END,
    CASE WHEN row_hash IS NULL OR length(row_hash) > 64 THEN 'row_hash' END,
    CASE WHEN load_run_id IS NULL OR length(load_run_id) > 64 THEN 'load_run_id' END,
    CASE WHEN load_at_epoch_ms IS NULL THEN 'load_at_epoch_ms' END
  ], lambda x: x IS NOT NULL) AS broken FROM stage_posts
) WHERE len(broken) > 0
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT load_run_id, post_id, count(*) AS n FROM stage_posts GROUP BY load_run_id, post_id HAVING count(*) > 1
"""

MAX_IDS_SQL = """
SELECT 'raw_posts' AS table_name, 'id' AS column_name, coalesce(max(id), 0) AS max_id FROM raw_posts
UNION ALL SELECT 'raw_users', 'id', coalesce(max(id), 0) FROM raw_users
UNION ALL SELECT 'raw_comments', 'id', coalesce(max(id), 0) FROM raw_comments
UNION ALL SELECT 'run_log', 'id', coalesce(max(id), 0) FROM run_log
UNION ALL SELECT 'post_history', 'id', coalesce(max(id), 0) FROM post_history
UNION ALL SELECT 'change_log', 'seq', coalesce(max(seq), 0) FROM change_log
"""

ESTIMATED_TABLE_ROWS_SQL = """
SELECT table_name, CAST(row_count AS DOUBLE) AS estimated_rows FROM (
""" + TABLE_ROW_COUNTS_SQL + """
)
"""

INGEST_RUN_SUMMARY_SQL = """
WITH raw AS (
  SELECT 'raw_posts' AS table_name, ingested_run_id, ingested_at_epoch_ms FROM raw_posts
  UNION ALL SELECT 'raw_users', ingested_run_id, ingested_at_epoch_ms FROM raw_users
  UNION ALL SELECT 'raw_comments', ingested_run_id, ingested_at_epoch_ms FROM raw_comments
), per_run AS (
  SELECT table_name, ingested_run_id, count(*) AS n_rows, min(ingested_at_epoch_ms) AS first_ms,
         max(ingested_at_epoch_ms) AS last_ms FROM raw GROUP BY table_name, ingested_run_id
), status AS (
  SELECT run_id, max(status) AS status FROM run_log GROUP BY run_id
)
SELECT p.*, s.status FROM per_run p LEFT JOIN status s ON s.run_id = p.ingested_run_id
"""

LATEST_STAGED_RUN_SQL = """
(SELECT load_run_id FROM stage_posts GROUP BY load_run_id
 ORDER BY max(load_at_epoch_ms) DESC, load_run_id DESC LIMIT 1)
"""

STAGE_RETENTION_REPORT_SQL = """
WITH sizes AS (SELECT load_run_id, count(*) AS n_rows FROM stage_posts GROUP BY load_run_id),
status AS (SELECT run_id, max(status) AS run_status FROM run_log GROUP BY run_id)
SELECT z.load_run_id, z.n_rows, s.run_status,
       coalesce(s.run_status = 'SUCCESS' AND z.load_run_id <> """ + LATEST_STAGED_RUN_SQL + """, false) AS purged_next
FROM sizes z LEFT JOIN status s ON s.run_id = z.load_run_id
"""

# Times are given as UTC wall-clock timestamps without a zone, as Spark hands them to Python in a UTC session.
RECENT_RUNS_SQL = """
SELECT run_id, status, message, started_at AT TIME ZONE 'UTC' AS started_at FROM run_log ORDER BY run_log.started_at DESC, run_id ASC LIMIT 10
"""

INCOMPLETE_RUNS_SQL = """
SELECT run_id, status, started_at AT TIME ZONE 'UTC' AS started_at, finished_at AT TIME ZONE 'UTC' AS finished_at, message FROM run_log
WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED') ORDER BY run_log.started_at DESC, run_id ASC
"""

RUN_DURATION_REPORT_SQL = """
SELECT run_id, status, started_at AT TIME ZONE 'UTC' AS started_at, finished_at AT TIME ZONE 'UTC' AS finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration_s,
""" + ",\n".join(
    f"       CASE WHEN status = 'SUCCESS' AND regexp_matches(message, '{n}\\s*=\\s*[0-9]+') "
    f"THEN CAST(regexp_extract(message, '{n}\\s*=\\s*([0-9]+)', 1) AS BIGINT) END AS {n}"
    for n in runs.MESSAGE_COUNTERS
) + """
FROM run_log
"""
