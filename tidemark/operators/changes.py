"""Change feeds: dedupe, compaction, application to a copy, replication status.

A change is ``(seq, table_name, op, ts, row_key, row_data)`` with ``op`` one of
insert, update, delete, truncate and ``row_data`` a JSON object of the row
after the change. Rows sharing a ``seq`` are repeated deliveries of one
change. Compaction keeps, per table and key, the change with the highest
``seq`` after the table's last truncate; because repeated deliveries are
identical, a ``max_by`` on ``seq`` needs no prior dedupe, and the aggregate
combines on the map side even when one key holds a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

CHANGE_COLUMNS = ("seq", "table_name", "op", "ts", "row_key", "row_data")


def dedupe_change_feed(changes: DataFrame) -> DataFrame:
    """Each change once (one row per ``seq``); late rows are kept as they are."""
    return changes.dropDuplicates(["seq"]).select(*CHANGE_COLUMNS)


def last_truncates(changes: DataFrame) -> DataFrame:
    """Per table, the ``seq`` of its last truncate (one row per table that has one).

    The result has at most one row per replicated table, a set bounded by the
    schema, so it is broadcast: a table holding most of the feed then meets it
    without a shuffle.
    """
    return F.broadcast(changes.filter(F.col("op") == "truncate").groupBy("table_name").agg(F.max("seq").alias("_trunc_seq")))


def compact_changes(changes: DataFrame) -> DataFrame:
    """The last effective change per (table, key); deletes kept, truncates and what they cut dropped.

    The truncate positions are one row per table name, a set bounded by the
    schema rather than the data, and are broadcast.
    """
    trunc = last_truncates(changes)
    live = (
        changes.filter(F.col("op") != "truncate")
        .join(trunc, "table_name", "left")
        .filter(F.col("_trunc_seq").isNull() | (F.col("seq") > F.col("_trunc_seq")))
    )
    return (
        live.groupBy("table_name", "row_key")
        .agg(F.max_by(F.struct("seq", "op", "ts", "row_data"), "seq").alias("_c"))
        .select("table_name", "row_key", "_c.seq", "_c.op", "_c.ts", "_c.row_data")
    )


def rows_from_changes(effective: DataFrame, schema: StructType, key: str = "id") -> DataFrame:
    """Rows of the non-delete effective changes: ``key`` from ``row_key``, other columns from ``row_data``.

    A column absent from ``row_data`` or holding JSON null is NULL. Times in
    ``row_data`` are epoch microseconds.
    """
    json_schema = StructType(
        [StructField(f.name, LongType() if isinstance(f.dataType, TimestampType) else f.dataType, True) for f in schema.fields if f.name != key]
    )
    parsed = effective.filter(F.col("op") != "delete").select(
        F.col("row_key").cast(schema[key].dataType).alias(key), F.from_json("row_data", json_schema).alias("_r")
    )
    cols = []
    for f in schema.fields:
        if f.name == key:
            cols.append(F.col(key))
        elif isinstance(f.dataType, TimestampType):
            cols.append(F.timestamp_micros(F.col(f"_r.{f.name}")).alias(f.name))
        else:
            cols.append(F.col(f"_r.{f.name}").cast(f.dataType).alias(f.name))
    return parsed.select(*cols)


def apply_changes(target: DataFrame, changes: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """The copy after applying one table's change feed.

    If the feed truncates the table, the copy and all changes up to the last
    truncate are discarded. Otherwise keys with changes are replaced by their
    last change (or removed by a delete) and all other rows stay as they are.
    """
    feed = changes.filter(F.col("table_name") == table_name)
    effective = compact_changes(feed)
    changed_keys = effective.select(F.col("row_key").cast(target.schema[key].dataType).alias(key))
    # A truncate discards the whole copy: tag its rows with the table name and
    # anti-join them against the (one row per table) set of truncated tables.
    kept = (
        target.join(changed_keys, key, "left_anti")
        .withColumn("table_name", F.lit(table_name))
        .join(last_truncates(feed).select("table_name"), "table_name", "left_anti")
        .select(*target.columns)
    )
    return kept.unionByName(rows_from_changes(effective, target.schema, key))


def merge_changes(target: DataFrame, changes: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """The copy after applying one table's change feed, whose ``row_data`` may hold some of the columns only.

    Each column takes the value of the last change that holds it; a column that none
    holds keeps the copy's value. What came before a key's last delete, or the table's last
    truncate, no longer counts.
    """
    feed = changes.filter((F.col("table_name") == table_name) & (F.col("row_key").isNotNull() | (F.col("op") == "truncate")))
    truncated = last_truncates(feed)
    live = feed.filter("op <> 'truncate'").join(truncated, "table_name", "left").filter("_trunc_seq is null or seq > _trunc_seq")
    live = live.select(F.col("row_key").cast(target.schema[key].dataType).alias(key), "seq", "op", F.from_json("row_data", "map<string,string>").alias("_data"))
    columns = [f for f in target.schema.fields if f.name != key]
    held = lambda name: F.when((F.col("op") != "delete") & F.map_contains_key("_data", F.lit(name)), F.struct("seq", F.col("_data")[name].alias("value")))
    last = live.groupBy(key).agg(
        F.max_by("op", "seq").alias("_op"), F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_deleted"),
        *(F.max(held(f.name)).alias(f"_new_{n}") for n, f in enumerate(columns)),
    )
    kept = target.withColumn("table_name", F.lit(table_name)).join(truncated, "table_name", "left_anti").select(*target.columns)
    both = kept.join(last, key, "full_outer").filter("_op is null or _op <> 'delete'")
    out = {key: F.col(key)}
    for n, f in enumerate(columns):
        new = F.col(f"_new_{n}")
        value = F.timestamp_micros(new["value"].cast("long")) if isinstance(f.dataType, TimestampType) else new["value"].cast(f.dataType)
        given = new.isNotNull() & (F.col("_deleted").isNull() | (new["seq"] > F.col("_deleted")))
        out[f.name] = F.when(given, value).when(F.col("_deleted").isNull(), F.col(f.name)).alias(f.name)
    return both.select(*(out[c] for c in target.columns))


def replication_status(changes: DataFrame, applied_seq: int) -> DataFrame:
    """Per table: last position and time, distinct changes above ``applied_seq`` and a sync label."""
    per_table = changes.groupBy("table_name").agg(
        F.max("seq").alias("last_seq"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(F.col("seq") > F.lit(int(applied_seq)), F.col("seq"))).alias("pending"),
    )
    return per_table.withColumn("state", F.when(F.col("pending") == 0, F.lit("READY")).otherwise(F.lit("CATCHING_UP")))


def run_log_state(changes: DataFrame, schema: StructType) -> DataFrame:
    """The run log rebuilt from its replicated changes: one row per live run-log key."""
    feed = changes.filter(F.col("table_name") == "run_log")
    effective = compact_changes(feed)
    return rows_from_changes(effective, schema, "id")
