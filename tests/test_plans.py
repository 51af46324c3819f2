"""Physical plans: no Python in the hot path, filters and columns pushed to the scan, aggregates combined."""

from __future__ import annotations

import pytest

from tidemark.plans import auditing, ingestion, loading, migration


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        loading.enrich_posts, loading.rebuild_history_from_stage, loading.history_as_of, migration.compact_changes,
        migration.table_fingerprint, auditing.snapshot_history_consistency, ingestion.payload_violations, ingestion.map_users,
    ],
)
def test_no_python_udf(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stage_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(loading.stage_batch_filter(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(load_run_id), EqualTo(load_run_id," in plan


def test_enrichment_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(loading.enrich_posts(spark, tables_dir))
    comments_scan = [line for line in plan.splitlines() if "raw_comments" in line and "ReadSchema" in line]
    assert comments_scan and all("ReadSchema: struct<post_id:bigint>" in line for line in comments_scan)


def test_comment_counts_combine_before_the_shuffle(spark, tables_dir):
    plan = _plan(loading.comment_counts(spark, tables_dir))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "job",
    [
        loading.enrich_posts, loading.history_validity_intervals, loading.rebuild_history_from_stage,
        loading.history_as_of, migration.compact_changes, auditing.snapshot_history_consistency,
        auditing.current_version_check,
    ],
)
def test_no_single_partition_over_table_rows(spark, tables_dir, job):
    """Jobs keyed by post or change key never gather rows into one partition (global
    aggregates, which gather one partial row per task, are not among them)."""
    df = job(spark, tables_dir)
    df.collect()
    assert "SinglePartition" not in _plan(df)
