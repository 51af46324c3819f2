"""Data checks: column rules, unique keys, history invariants, hash audit, orphans, schema fit.

Each check returns the offending rows only, so a healthy table gives an empty
result. Rules are evaluated in one pass per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import BUSINESS_COLUMNS, quoted, row_hash
from tidemark.functions.json_values import INT32_MAX, INT32_MIN

# Column rules of the stage table: every column NOT NULL, text length limits, 32-bit integers.
STAGE_LENGTH_LIMITS = {"user_name": 256, "user_email": 256, "title": 256, "row_hash": 64, "load_run_id": 64}
STAGE_INT32_COLUMNS = ("post_id", "user_id", "comment_count")


def column_constraint_check(
    df: DataFrame,
    not_null: Sequence[str] | None = None,
    max_lengths: Mapping[str, int] = STAGE_LENGTH_LIMITS,
    int32_columns: Sequence[str] = STAGE_INT32_COLUMNS,
    keep: Sequence[str] = ("load_run_id", "post_id"),
) -> DataFrame:
    """Rows breaking at least one rule, with ``broken`` = the broken columns in table order."""
    required = list(df.columns if not_null is None else not_null)
    flags = []
    for name in df.columns:
        rule = F.lit(False)
        if name in required:
            rule = rule | F.col(name).isNull()
        if name in max_lengths:
            rule = rule | (F.char_length(F.col(name)) > max_lengths[name])
        if name in int32_columns:
            rule = rule | ~F.col(name).cast("bigint").between(INT32_MIN, INT32_MAX)
        flags.append(F.when(F.coalesce(rule, F.lit(False)), F.lit(name)))
    return df.select(*keep, F.array_compact(F.array(*flags)).alias("broken")).filter(F.size("broken") > 0)


def unique_key_check(df: DataFrame, keys: Sequence[str] = ("load_run_id", "post_id"), where=None) -> DataFrame:
    """Key values held by two or more rows, with their count ``n``; ``where`` makes it a partial key."""
    rows = df if where is None else df.filter(where)
    return rows.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > 1)


def current_version_check(history: DataFrame) -> DataFrame:
    """Posts whose number of current versions is not exactly one (zero included)."""
    return (
        history.groupBy("post_id")
        .agg(F.count_if(F.col("is_current")).alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


def history_hash_reuse(history: DataFrame) -> DataFrame:
    """(post, hash) pairs held by two or more versions, as when a post returns to an earlier value."""
    return history.groupBy("post_id", "row_hash").agg(F.count("*").alias("versions")).filter(F.col("versions") > 1)


def snapshot_history_consistency(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Posts where snapshot and current history disagree, or one side is missing.

    History is reduced to one row per post (current count and the current row)
    before the join, so the join is one-to-one on ``post_id``.
    """
    compared = [c for c in BUSINESS_COLUMNS if c != "post_id"] + ["row_hash"]
    hist = history.groupBy("post_id").agg(
        F.count_if("is_current").alias("_current"),
        F.max(F.when(F.col("is_current"), F.struct(*compared))).alias("_h"),
    )
    s = snapshot.select("post_id", F.struct(*compared).alias("_s"), F.lit(True).alias("_in_snap"))
    j = s.join(hist, "post_id", "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"_s.{c}").eqNullSafe(F.col(f"_h.{c}"))
    status = (
        F.when(F.col("_current").isNotNull() & (F.col("_current") != 1), F.lit("not_one_current"))
        .when(F.col("_current").isNull(), F.lit("only_snapshot"))
        .when(F.col("_in_snap").isNull(), F.lit("only_history"))
        .when(differs, F.lit("differs"))
    )
    return j.select("post_id", status.alias("status")).filter(F.col("status").isNotNull())


def stage_hash_audit(stage: DataFrame) -> DataFrame:
    """Staged rows whose stored hash is not the hash of their own business columns (or is null)."""
    return (
        stage.select("load_run_id", "post_id", F.col("row_hash").alias("stored_hash"), row_hash().alias("computed_hash"))
        .filter(~F.col("stored_hash").eqNullSafe(F.col("computed_hash")))
    )


def orphan_report(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose author is unknown and comments whose post is unknown (anti-joins on the keys)."""
    lost_posts = posts.select("id", F.col("user_id").alias("missing_id")).join(
        users.select(F.col("id").alias("missing_id")), "missing_id", "left_anti"
    )
    lost_comments = comments.select("id", F.col("post_id").alias("missing_id")).join(
        posts.select(F.col("id").alias("missing_id")), "missing_id", "left_anti"
    )
    return lost_posts.select(F.lit("post_without_user").alias("kind"), "id", "missing_id").unionByName(
        lost_comments.select(F.lit("comment_without_post").alias("kind"), "id", "missing_id")
    )


def column_measures(table_name: str, df: DataFrame) -> DataFrame:
    """Per stored column: rows null in it and, for text, the longest value in code points.

    One aggregate pass over the table, then unpivoted to one row per column.
    """
    entries = []
    for f in df.schema.fields:
        q = quoted(f.name)
        kind = f.dataType.simpleString()
        longest = f"CAST(max(char_length({q})) AS int)" if kind == "string" else "CAST(NULL AS int)"
        entries.append(
            f"named_struct('column_name', '{f.name}', 'null_count', count_if({q} IS NULL), 'max_chars', {longest}, 'stored_type', '{kind}')"
        )
    row = df.agg(F.expr(f"array({', '.join(entries)})").alias("_a"))
    return row.selectExpr(f"'{table_name}' AS table_name", "explode(_a) AS m").select("table_name", "m.*")
