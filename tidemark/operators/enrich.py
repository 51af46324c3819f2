"""Enrichment of posts: author, comment count, change hash and lineage.

The comment count is aggregated before any join (partial aggregation runs on
the map side, so a post holding a large share of all comments costs one
combined row per task, not a hot shuffle partition). Join strategies are left
to the optimizer: adaptive execution broadcasts the user side only when its
measured size is under the broadcast threshold and otherwise sort-merges,
splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import BUSINESS_COLUMNS, row_hash

STAGE_COLUMNS = BUSINESS_COLUMNS + ("row_hash", "load_run_id", "load_at_epoch_ms")


def comment_counts(comments: DataFrame, key: str = "post_id") -> DataFrame:
    """Number of comments per post id, whether or not the post exists."""
    return comments.groupBy(key).agg(F.count("*").cast("int").alias("comment_count"))


def join_post_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts with their author's name and email; posts of unknown users are dropped (inner join)."""
    authors = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("email").alias("user_email"))
    return posts.select(F.col("id").alias("post_id"), "user_id", "title", "body").join(authors, "user_id", "inner").select(
        "post_id", "user_id", "title", "body", "user_name", "user_email"
    )


def join_comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every post with its comment count, 0 when it has none; comments on unknown posts are ignored."""
    counts = comment_counts(comments)
    return (
        posts.select(F.col("id").alias("post_id"))
        .join(counts, "post_id", "left")
        .select("post_id", F.coalesce("comment_count", F.lit(0)).cast("int").alias("comment_count"))
    )


def enrich_posts(posts: DataFrame, users: DataFrame, comments: DataFrame, run_id: str, at_epoch_ms: int) -> DataFrame:
    """The enriched batch of a run: the ten stage columns for every post with a known author."""
    counts = comment_counts(comments)
    joined = (
        join_post_author(posts, users)
        .join(counts, "post_id", "left")
        .withColumn("comment_count", F.coalesce("comment_count", F.lit(0)).cast("int"))
    )
    return joined.select(
        *BUSINESS_COLUMNS,
        row_hash().alias("row_hash"),
        F.lit(run_id).cast("string").alias("load_run_id"),
        F.lit(int(at_epoch_ms)).cast("bigint").alias("load_at_epoch_ms"),
    )
