"""Every job with a SQL statement of its result gives the same rows as DuckDB running the statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import auditing, loading, migration

CASES = {
    "post_cutover_validation": (auditing.post_cutover_validation, auditing.POST_CUTOVER_VALIDATION_SQL),
    "validation_report": (auditing.validation_report, auditing.VALIDATION_REPORT_SQL),
    "column_constraint_check": (auditing.column_constraint_check, auditing.COLUMN_CONSTRAINT_CHECK_SQL),
    "unique_key_check": (auditing.unique_key_check, auditing.UNIQUE_KEY_CHECK_SQL),
    "stage_batch_filter": (loading.stage_batch_filter, loading.STAGE_BATCH_FILTER_SQL),
    "current_version_check": (auditing.current_version_check, auditing.CURRENT_VERSION_CHECK_SQL),
    "history_hash_reuse": (auditing.history_hash_reuse, auditing.HISTORY_HASH_REUSE_SQL),
    "snapshot_history_consistency": (auditing.snapshot_history_consistency, auditing.SNAPSHOT_HISTORY_CONSISTENCY_SQL),
    "stage_hash_audit": (auditing.stage_hash_audit, auditing.STAGE_HASH_AUDIT_SQL),
    "orphan_report": (auditing.orphan_report, auditing.ORPHAN_REPORT_SQL),
    "target_fit_check": (migration.target_fit_check, migration.TARGET_FIT_CHECK_SQL),
    "max_ids": (auditing.max_ids, auditing.MAX_IDS_SQL),
    "join_post_author": (loading.join_post_author, loading.JOIN_POST_AUTHOR_SQL),
    "join_comment_counts": (loading.join_comment_counts, loading.JOIN_COMMENT_COUNTS_SQL),
    "comment_counts": (loading.comment_counts, loading.COMMENT_COUNTS_SQL),
    "row_hash": (loading.row_hash, loading.ROW_HASH_SQL),
    "enrich_posts": (loading.enrich_posts, loading.ENRICH_POSTS_SQL),
    "table_totals": (auditing.table_totals, auditing.TABLE_TOTALS_SQL),
    "table_row_counts": (auditing.table_row_counts, auditing.TABLE_ROW_COUNTS_SQL),
    "load_metrics": (loading.load_metrics, loading.LOAD_METRICS_SQL),
    "ingest_run_summary": (auditing.ingest_run_summary, auditing.INGEST_RUN_SUMMARY_SQL),
    "merge_snapshot": (loading.merge_snapshot, loading.MERGE_SNAPSHOT_SQL),
    "merge_history": (loading.merge_history, loading.MERGE_HISTORY_SQL),
    "changed_current_rows": (loading.changed_current_rows, loading.CHANGED_CURRENT_ROWS_SQL),
    "new_version_rows": (loading.new_version_rows, loading.NEW_VERSION_ROWS_SQL),
    "assign_surrogate_ids": (loading.assign_surrogate_ids, loading.ASSIGN_SURROGATE_IDS_SQL),
    "purge_completed_stage": (loading.purge_completed_stage, loading.PURGE_COMPLETED_STAGE_SQL),
    "rollback_ingest_run": (loading.rollback_ingest_run, loading.ROLLBACK_INGEST_RUN_SQL),
    "run_log_state": (migration.run_log_state, migration.RUN_LOG_STATE_SQL),
    "replica_initial_copy": (migration.replica_initial_copy, migration.REPLICA_INITIAL_COPY_SQL),
    "copy_and_reconcile": (migration.copy_and_reconcile, migration.COPY_AND_RECONCILE_SQL),
    "apply_changes": (migration.apply_changes, migration.APPLY_CHANGES_SQL),
    "compact_changes": (migration.compact_changes, migration.COMPACT_CHANGES_SQL),
    "dedupe_change_feed": (migration.dedupe_change_feed, migration.DEDUPE_CHANGE_FEED_SQL),
    "replication_status": (migration.replication_status, migration.REPLICATION_STATUS_SQL),
    "stage_append": (loading.stage_append, loading.STAGE_APPEND_SQL),
    "enrich_and_stage_run": (loading.enrich_and_stage_run, loading.ENRICH_AND_STAGE_RUN_SQL),
    "recent_runs": (auditing.recent_runs, auditing.RECENT_RUNS_SQL),
    "incomplete_runs": (auditing.incomplete_runs, auditing.INCOMPLETE_RUNS_SQL),
    "reconcile_tables": (migration.reconcile_tables, migration.RECONCILE_TABLES_SQL),
    "id_high_water_mark": (migration.id_high_water_mark, migration.ID_HIGH_WATER_MARK_SQL),
    "column_manifest": (migration.column_manifest, migration.COLUMN_MANIFEST_SQL),
    "schema_drift": (migration.schema_drift, migration.SCHEMA_DRIFT_SQL),
    "evolve_table": (migration.evolve_table, migration.EVOLVE_TABLE_SQL),
    "history_validity_intervals": (loading.history_validity_intervals, loading.HISTORY_VALIDITY_INTERVALS_SQL),
    "history_as_of": (loading.history_as_of, loading.HISTORY_AS_OF_SQL),
    "rebuild_history_from_stage": (loading.rebuild_history_from_stage, loading.REBUILD_HISTORY_FROM_STAGE_SQL),
    "rebuild_snapshot_from_stage": (loading.rebuild_snapshot_from_stage, loading.REBUILD_SNAPSHOT_FROM_STAGE_SQL),
    "estimated_table_rows": (auditing.estimated_table_rows, auditing.ESTIMATED_TABLE_ROWS_SQL),
    "stage_retention_report": (auditing.stage_retention_report, auditing.STAGE_RETENTION_REPORT_SQL),
    "run_duration_report": (auditing.run_duration_report, auditing.RUN_DURATION_REPORT_SQL),
    "stage_batch_diff": (loading.stage_batch_diff, loading.STAGE_BATCH_DIFF_SQL),
}


@pytest.mark.parametrize("name", [n for n, (_, sql) in CASES.items() if sql is not None])
def test_job_matches_statement(spark, tables_dir, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck.sql(sql))


def test_recent_runs_order(spark, tables_dir, duck):
    got = [tuple(r) for r in auditing.recent_runs(spark, tables_dir).select("run_id").collect()]
    want = [tuple(r) for r in duck.sql("SELECT run_id FROM (" + auditing.RECENT_RUNS_SQL + ")").fetchall()]
    assert got == want


def test_incomplete_runs_order(spark, tables_dir, duck):
    got = [r[0] for r in auditing.incomplete_runs(spark, tables_dir).select("run_id").collect()]
    want = [r[0] for r in duck.sql("SELECT run_id FROM (" + auditing.INCOMPLETE_RUNS_SQL + ")").fetchall()]
    assert got == want
