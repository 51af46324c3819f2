"""tidemark: incremental loading, change detection and reconciliation as Spark DataFrame jobs.

The library turns fetched JSON pages into typed raw tables, enriches posts with
their authors and comment counts, detects changes with a row hash, keeps a
current snapshot and a versioned history, audits runs, applies change feeds in
batch or with Structured Streaming, and reconciles copies of tables.

Every operator is a function from DataFrames to DataFrames; jobs that write
go through :class:`tidemark.plans.database.Database`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
