"""Replay of many fetch runs at once, as if they had been loaded one after another.

Runs get numbers in the order in which they take effect. Instead of one load per
run, each table is described by what changes when: a post is stored by the first
run that has it, an author or comment holds a value from one run number to the
next change, and comment counts are running sums of comments gained and lost.
A post's versions are then the runs at which any of these changed. The number of
jobs does not depend on the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import BUSINESS_COLUMNS, row_hash
from tidemark.operators import merge


def ordered_runs(payloads: DataFrame) -> DataFrame:
    """``run_id, run_no, at_ms`` per fetch run: numbered from 1 by smallest fetch time, ties by run id.

    One row per run is numbered in one task.
    """
    runs = payloads.groupBy("run_id").agg(F.min("fetched_at").alias("_first"))
    return runs.select(
        "run_id", F.row_number().over(Window.orderBy("_first", "run_id")).alias("run_no"), F.unix_millis("_first").alias("at_ms")
    )


def changes_only(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Of rows with one state per key and run, those whose ``values`` differ from the key's state before (in ``_before``, null at first)."""
    order = Window.partitionBy(key).orderBy("run_no")
    state = F.struct(*values)
    return rows.withColumn("_before", F.lag(state).over(order)).filter(F.col("_before").isNull() | (F.col("_before") != state))


def last_of_runs(records: DataFrame) -> DataFrame:
    """The last record of each id and run: the one that a load overwrites with."""
    columns = [c for c in records.columns if c not in ("id", "run_no")]
    last = records.groupBy("id", "run_no").agg(F.max_by(F.struct(*columns), F.struct("page", "pos")).alias("_row"))
    return last.select("id", "run_no", "_row.*")


def stored_rows(records: DataFrame, first_wins: bool) -> DataFrame:
    """The raw rows after all runs: per id the first record ever, or the last one."""
    pick = merge.first_per_key if first_wins else merge.last_per_key
    return pick(records, "id", ["run_no", "page", "pos"])


def comment_count_changes(comments: DataFrame) -> DataFrame:
    """``post_id, run_no, comment_count`` at every run that changes a post's number of comments.

    A comment that moves to another post is lost by one and gained by the other. Gains
    and losses are summed per post and run first, so a post with very many comments has one row per run.
    """
    moved = changes_only(last_of_runs(comments.select("id", "run_no", "page", "pos", "post_id")), "id", ["post_id"])
    steps = moved.select(
        "run_no", F.explode(F.array(F.struct(F.col("post_id").alias("post_id"), F.lit(1).alias("step")), F.struct(F.col("_before.post_id").alias("post_id"), F.lit(-1).alias("step")))).alias("s")
    ).select("run_no", "s.*")
    per_run = steps.filter("post_id is not null").groupBy("post_id", "run_no").agg(F.sum("step").alias("_net"))
    so_far = Window.partitionBy("post_id").orderBy("run_no")
    return per_run.select("post_id", "run_no", F.sum("_net").over(so_far).cast("int").alias("comment_count"))


def post_versions(posts: DataFrame, users: DataFrame, comments: DataFrame, runs: DataFrame) -> DataFrame:
    """Every version that merging the runs one by one would put into the history, without ids.

    ``posts`` holds one stored row per id with its ``run_no``; ``users`` and ``comments`` hold the good
    records of all runs. A post has versions once its author is stored too.
    """
    authors = changes_only(last_of_runs(users.select("id", "run_no", "page", "pos", "name", "email")), "id", ["name", "email"])
    authors = authors.select(F.col("id").alias("user_id"), "run_no", F.struct("name", "email").alias("author"))
    stored = posts.select(F.col("id").alias("post_id"), "user_id", F.col("run_no").alias("stored_no"))
    no_author, no_count = F.lit(None).cast("struct<name:string,email:string>").alias("author"), F.lit(None).cast("int").alias("comment_count")
    events = (
        stored.join(authors, "user_id").select("post_id", "run_no", "author", no_count)
        .unionByName(stored.select("post_id", F.col("stored_no").alias("run_no"), no_author, no_count))
        .unionByName(comment_count_changes(comments).select("post_id", "run_no", no_author, "comment_count"))
        .groupBy("post_id", "run_no").agg(F.max("author").alias("author"), F.max("comment_count").alias("comment_count"))
    )
    order = Window.partitionBy("post_id").orderBy("run_no")
    # Comments may come before their post; such runs only set the state that the post starts from.
    known = events.select(
        "post_id", "run_no", F.last("author", ignorenulls=True).over(order).alias("author"),
        F.coalesce(F.last("comment_count", ignorenulls=True).over(order), F.lit(0)).alias("comment_count"),
    )
    live = known.join(stored, "post_id").filter((F.col("run_no") >= F.col("stored_no")) & F.col("author").isNotNull())
    versions = changes_only(live, "post_id", ["author", "comment_count"])
    versions = versions.withColumn("is_current", F.lead("run_no").over(order).isNull())
    texts = posts.select(F.col("id").alias("post_id"), "title", "body")
    full = versions.join(texts, "post_id").join(F.broadcast(runs), "run_no").select(
        "post_id", "user_id", F.col("author.name").alias("user_name"), F.col("author.email").alias("user_email"), "title", "body", "comment_count",
        "run_no", F.col("run_id").alias("valid_from_run_id"), F.col("at_ms").alias("valid_from_epoch_ms"), "is_current",
    )
    return full.select(*BUSINESS_COLUMNS, row_hash().alias("row_hash"), "valid_from_run_id", "valid_from_epoch_ms", "is_current", "run_no")


def loaded_later(bad: DataFrame, good: DataFrame) -> DataFrame:
    """``bad`` with ``loaded_later``: whether a run after the row's own has a good record of its dataset and id.

    ``good`` is reduced to the last run of each dataset and id first. Null where the id is null.
    """
    last = good.groupBy("dataset", "id").agg(F.max("run_no").alias("_last_good"))
    found = bad.join(last, ["dataset", "id"], "left")
    return found.withColumn("loaded_later", F.when(F.col("id").isNotNull(), F.coalesce(F.col("_last_good") > F.col("run_no"), F.lit(False)))).drop("_last_good")
