"""Counts over the stored tables: totals, per-table counts, health report, maxima and merge metrics.

Every count is a partial/final aggregate; tables with one output row are
combined with a cross join of single-row aggregates, which is one row wide.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import new_version_rows, changed_current_rows


def one_row(measures: list[tuple[str, DataFrame]]) -> DataFrame:
    """Single-row aggregates side by side.

    Each ``(name, df)`` holds one row with one column; they are unioned as
    (name, value) pairs and folded into one row by a tiny final aggregate.
    """
    pairs = None
    for name, df in measures:
        p = df.select(F.lit(name).alias("_m"), F.col(df.columns[0]).cast("bigint").alias("_v"))
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.agg(*[F.max(F.when(F.col("_m") == name, F.col("_v"))).alias(name) for name, _ in measures])


def table_totals(snapshot: DataFrame, history: DataFrame, stage: DataFrame) -> DataFrame:
    """Snapshot, history, current-history and stage row counts in one row."""
    return one_row(
        [
            ("snapshot_rows", snapshot.agg(F.count("*"))),
            ("history_rows", history.agg(F.count("*"))),
            ("current_history_rows", history.agg(F.count_if("is_current"))),
            ("stage_rows", stage.agg(F.count("*"))),
        ]
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its exact row count."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_current_posts(history: DataFrame) -> DataFrame:
    """One row: posts whose number of current versions is not one."""
    per_post = history.groupBy("post_id").agg(F.count_if("is_current").alias("_c"))
    return per_post.agg(F.count_if(F.col("_c") != 1).alias("bad_current_posts"))


def max_ids(columns: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Largest value of each id column, 0 for an empty table (nulls ignored)."""
    parts = [
        df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("max_id")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "max_id"
        )
        for (table, col), df in columns.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_metrics(snapshot: DataFrame, history: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` does: snapshot inserts/updates/unchanged, history inserts/closes/unchanged.

    All six rows are present, zeros included.
    """
    stored = snapshot.select("post_id", F.col("row_hash").alias("_old"), F.lit(True).alias("_stored"))
    same = F.col("row_hash").eqNullSafe(F.col("_old"))
    actions = {"insert": F.col("_stored").isNull(), "update": F.col("_stored").isNotNull() & ~same, "unchanged": F.col("_stored").isNotNull() & same}
    cur = history.filter("is_current").select("post_id", "row_hash").distinct()
    # One pass over the batch gives all three snapshot counts.
    snap_counts = batch.join(stored, "post_id", "left").agg(
        F.explode(F.array(*(F.struct(F.lit(a).alias("action"), F.count_if(is_so).alias("n")) for a, is_so in actions.items()))).alias("m")
    ).select(F.lit("post_snapshot").alias("target"), "m.action", F.col("m.n").cast("bigint").alias("n_rows"))
    measures = [
        ("post_history", "insert", new_version_rows(history, batch).agg(F.count("*"))),
        ("post_history", "close", changed_current_rows(history, batch).agg(F.count("*"))),
        ("post_history", "unchanged", batch.join(cur, ["post_id", "row_hash"], "left_semi").agg(F.count("*"))),
    ]
    parts = snap_counts
    for target, action, df in measures:
        p = df.select(F.lit(target).alias("target"), F.lit(action).alias("action"), F.col(df.columns[0]).cast("bigint").alias("n_rows"))
        parts = parts.unionByName(p)
    return parts


def estimated_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts for planning, taken without reading any column.

    A count with no projected column is answered from Parquet row-group
    footers, so it costs a listing and a footer read per file, not a scan of
    the data. The figure is exact, which is within any estimate's tolerance.
    """
    parts = [df.select().agg(F.count("*").cast("double").alias("estimated_rows")).select(F.lit(name).alias("table_name"), "estimated_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
