"""Reconciliation of table copies and id counters.

A table's fingerprint is its row count and an order-independent digest:
each row is hashed over its column names, null flags and canonical cell
text (two independent 64-bit hashes), and the hashes are summed. Sums ignore
order, files and partitioning, count repeated rows, and change with any
changed cell except with negligible probability, so two copies are compared
with one aggregate per side and no rows moved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import digest_aggregates


def table_fingerprint(table_name: str, df: DataFrame) -> DataFrame:
    """One row: ``table_name, n_rows, digest``."""
    aggs, digest = digest_aggregates(df)
    return df.agg(F.count("*").alias("n_rows"), *aggs).select(F.lit(table_name).alias("table_name"), "n_rows", digest.alias("digest"))


def reconcile_tables(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: both counts, count and hash PASS/FAIL, and a result that fails if any table fails."""
    parts = None
    for name, (source, target) in pairs.items():
        cols = sorted(source.columns)
        src = table_fingerprint(name, source.select(*cols)).select("table_name", F.col("n_rows").alias("source_rows"), F.col("digest").alias("_sd"))
        tgt = table_fingerprint(name, target.select(*cols)).select("table_name", F.col("n_rows").alias("target_rows"), F.col("digest").alias("_td"))
        part = src.join(tgt, "table_name")
        parts = part if parts is None else parts.unionByName(part)
    checked = parts.select(
        "table_name", "source_rows", "target_rows",
        _status(F.col("source_rows") == F.col("target_rows")).alias("count_status"),
        _status(F.col("_sd") == F.col("_td")).alias("hash_status"),
    )
    # The verdict spans all tables: a window over the (one row per table) result.
    all_ok = F.bool_and((F.col("count_status") == "PASS") & (F.col("hash_status") == "PASS")).over(Window.partitionBy())
    return checked.withColumn("result", _status(all_ok))


def _status(ok):
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def id_high_water_mark(counters: DataFrame, maxima: DataFrame) -> DataFrame:
    """Safe counter state and next id per source counter.

    ``counters`` are id counter rows (side 'source'); ``maxima`` holds
    ``table_name, column_name, max_id`` of the stored tables, which the
    target holds too after the copy.
    """
    j = counters.filter(F.col("side") == "source").join(maxima, ["table_name", "column_name"], "left")
    last = F.coalesce(F.col("last_value"), F.lit(0))
    s = F.coalesce(F.col("max_id"), F.lit(0))
    t = s
    empty = (s == 0) & (t == 0) & ~F.col("is_called")
    value = F.when(empty, F.greatest(last, F.lit(1))).otherwise(F.greatest(last, s, t, F.lit(1)))
    called = ~empty
    return j.select(
        "table_name", "column_name",
        value.cast("bigint").alias("last_value"),
        called.alias("is_called"),
        F.when(called, value + 1).otherwise(value).cast("bigint").alias("next_id"),
    )
