"""Jobs of moving the tables to a second server: copy, change feed, reconciliation, schema and counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, changes, reconcile, repair, schema
from tidemark.operators.runs import count_incomplete
from tidemark.plans import params
from tidemark.plans.common import Tables
from tidemark.schemas import STORED_COLUMNS
from tidemark.session import fresh_dir
from tidemark.sources.tables import BUSINESS_TABLES, REPLICATED_TABLES, stored_bytes, table_path, write_tables
from tidemark.streaming import replication


def replica_initial_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six replicated tables to an empty target; rows copied per table."""
    t = Tables(spark, data_dir)
    target = write_tables(fresh_dir(spark, "replica"), t.of(REPLICATED_TABLES))
    return audit.table_row_counts(target).select(
        "table_name", F.col("row_count").alias("rows_copied")
    )


def copy_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six replicated tables, then reconcile each copy with its source."""
    t = Tables(spark, data_dir)
    sources = t.of(REPLICATED_TABLES)
    target = write_tables(fresh_dir(spark, "replica"), sources)
    return reconcile.reconcile_tables({name: (sources[name], target[name]) for name in REPLICATED_TABLES})


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent content digest of raw_posts and of its copy replica_posts."""
    t = Tables(spark, data_dir)
    return reconcile.table_fingerprint("raw_posts", t.raw_posts).unionByName(
        reconcile.table_fingerprint("replica_posts", t.replica_posts)
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_posts against its copy replica_posts: counts, content and one verdict."""
    t = Tables(spark, data_dir)
    return reconcile.reconcile_tables({"raw_posts": (t.raw_posts, t.replica_posts)})


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row in which replica_posts departs from raw_posts; the mended copy is written beside this report."""
    t = Tables(spark, data_dir)
    folder = fresh_dir(spark, "repair")
    differing = write_tables(folder, {"differing_rows": repair.differing_rows(t.raw_posts, t.replica_posts)})["differing_rows"]
    write_tables(folder, {"replica_posts": repair.mended_copy(t.raw_posts, t.replica_posts, differing)})
    return differing


def migrate_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring the tables of an old database to the present schema, write them, and report the steps and what each holds."""
    migrated = schema.migrated_tables(spark, tables)
    stored = write_tables(fresh_dir(spark, "migrated"), {name: df for name, (_, df) in migrated.items()})
    return schema.migration_report({name: (steps, stored[name]) for name, (steps, _) in migrated.items()})


def _counter_maxima(t: Tables, counters: DataFrame) -> DataFrame:
    """Largest stored value of each counted column (the counter list is metadata, a few rows)."""
    named = counters.select("table_name", "column_name").distinct().collect()
    return audit.max_ids({(r["table_name"], r["column_name"]): getattr(t, r["table_name"]) for r in named})


def id_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The safe counter state and next id of every source id counter after a copy."""
    t = Tables(spark, data_dir)
    counters = t.id_counters
    return reconcile.id_high_water_mark(counters, _counter_maxima(t, counters.filter(F.col("side") == "source")))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored bytes and declared key of every declared source table."""
    t = Tables(spark, data_dir)
    return schema.table_inventory(t.of(BUSINESS_TABLES), stored_bytes(spark, data_dir, BUSINESS_TABLES), t.column_specs)


def column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared source column with the nulls and longest text measured in the stored table."""
    t = Tables(spark, data_dir)
    return schema.column_manifest(t.of(BUSINESS_TABLES), t.column_specs)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every difference between the source and target column declarations."""
    return schema.schema_drift(Tables(spark, data_dir).column_specs)


def target_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored columns whose data breaks the target declaration (nulls, length) or that the target lacks."""
    t = Tables(spark, data_dir)
    return schema.target_fit_check(t.of(BUSINESS_TABLES), t.column_specs)


def evolve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows brought to the target schema and written as the stage's new version."""
    t = Tables(spark, data_dir)
    evolved = schema.evolve_table(t.stage_posts, schema.side_specs(t.column_specs, "target"), "stage_posts")
    return write_tables(fresh_dir(spark, "evolve"), {"stage_posts": evolved})["stage_posts"]


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts copy after applying the change feed, written as its new state."""
    t = Tables(spark, data_dir)
    changed = changes.apply_changes(t.replica_posts, t.change_log, "raw_posts")
    return write_tables(fresh_dir(spark, "apply"), {"replica_posts": changed})["replica_posts"]


KEY_OF = {"post_snapshot": "post_id"}


def copied_tables(copies: dict[str, DataFrame], cells: DataFrame) -> dict[str, DataFrame]:
    """The state of every copied table after the changes in ``cells``."""
    return {name: replication.current_table(copy, cells, name, KEY_OF.get(name, "id")) for name, copy in copies.items()}


def replicate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six replicated tables copied once, then kept in step through the stream of their changes; every row of the new copies."""
    folder = fresh_dir(spark, "replica")
    copies = write_tables(f"{folder}/first", Tables(spark, data_dir).of(REPLICATED_TABLES))
    feed = table_path(data_dir, "change_lo[g]")  # a pattern, since a stream takes folders or patterns but no single file
    replication.follow_changes(spark, feed, f"{folder}/cells", f"{folder}/progress")
    now = write_tables(f"{folder}/now", copied_tables(copies, spark.read.schema(replication.CELL_COLUMNS).parquet(f"{folder}/cells")))
    parts = [replication.row_documents(name, df, KEY_OF.get(name, "id")) for name, df in now.items()]
    return reduce(DataFrame.unionByName, parts)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last effective change per table and key of the change feed."""
    return changes.compact_changes(Tables(spark, data_dir).change_log)


def dedupe_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with each repeated delivery once."""
    return changes.dedupe_change_feed(Tables(spark, data_dir).change_log)


def replication_status(spark: SparkSession, data_dir: str, applied_seq: int | None = None) -> DataFrame:
    """Per replicated table: last position and time, changes above the applied position, sync label."""
    feed = Tables(spark, data_dir).change_log
    applied_seq = params.feed_midpoint_seq(feed) if applied_seq is None else applied_seq
    return changes.replication_status(feed, applied_seq)


def run_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log as rebuilt from its replicated changes."""
    t = Tables(spark, data_dir)
    return changes.run_log_state(t.change_log, t.run_log.select("id", "run_id", "status", "started_at", "finished_at", "message").schema)
REPORT_COLUMNS = ("step", "table_name", "metric", "value", "status")


def _report(df: DataFrame, step: str, table: str | F.Column, metric: str, value: F.Column, status: F.Column) -> DataFrame:
    table_col = F.lit(table) if isinstance(table, str) else table
    return df.select(
        F.lit(step).alias("step"), table_col.alias("table_name"), F.lit(metric).alias("metric"),
        value.cast("bigint").alias("value"), status.alias("status"),
    )


def _pass(ok: F.Column, failed: str = "FAIL") -> F.Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit(failed))


def canary_changes(posts: DataFrame, feed: DataFrame, with_delete: bool) -> DataFrame:
    """A canary insert (a copy of the highest-id post under the next free id), optionally followed by its delete.

    Positions follow the feed's last ``seq``, so the canary applies after every real change.
    """
    cols = [c for c in posts.columns if c != "id"]
    top = posts.agg(F.max_by(F.struct(*cols), "id").alias("_r"), (F.max("id") + 1).alias("_k"))
    last = feed.agg(F.max("seq").alias("_s"))
    both = top.join(last, how="left")
    insert = both.select(
        (F.col("_s") + 1).alias("seq"), F.lit("raw_posts").alias("table_name"), F.lit("insert").alias("op"),
        F.current_timestamp().alias("ts"), F.col("_k").alias("row_key"),
        F.to_json(F.struct(F.col("_k").alias("id"), "_r.*")).alias("row_data"),
    )
    if not with_delete:
        return insert
    delete = insert.select(
        (F.col("seq") + 1).alias("seq"), "table_name", F.lit("delete").alias("op"), "ts", "row_key", F.lit(None).cast("string").alias("row_data")
    )
    return insert.unionByName(delete)


def target_checks(sources: dict[str, DataFrame], target: dict[str, DataFrame], feed: DataFrame) -> list[DataFrame]:
    """Check the target after replication by figures that do not come from the code that applied the changes.

    Per table: which keys should exist follows from its last change or else the source (``replication``: keys
    wrongly there or missing; ``post_cutover``: row counts). Rows without any change must equal the source's by digest
    (``reconcile``), as long as the table was never emptied.
    """
    parts = []
    for name, source in sources.items():
        key = KEY_OF.get(name, "id")
        last = changes.compact_changes(feed.filter((F.col("table_name") == name) & (F.col("row_key").isNotNull() | (F.col("op") == "truncate"))))
        last = last.select(F.col("row_key").alias(key), F.col("op").alias("_op"))
        emptied = feed.filter((F.col("table_name") == name) & (F.col("op") == "truncate")).select(F.lit(True).alias("_emptied")).limit(1)
        kept = source.join(F.broadcast(emptied), how="left").filter("_emptied is null").drop("_emptied").join(last, key, "left_anti")
        due = kept.select(key).unionByName(last.filter("_op <> 'delete'").select(key))
        wrong = due.exceptAll(target[name].select(key)).unionByName(target[name].select(key).exceptAll(due))
        parts.append(_report(wrong.agg(F.count("*").alias("n")), "replication", name, "wrong_keys", F.col("n"), _pass(F.col("n") == 0)))
        counts = due.agg(F.count("*").alias("due")).join(target[name].agg(F.count("*").alias("n")), how="cross")
        parts.append(_report(counts, "post_cutover", name, "rows", F.col("n"), _pass(F.col("n") == F.col("due"))))
        unchanged = target[name].join(last, key, "left_anti")
        verdict = reconcile.reconcile_tables({name: (kept.select(*source.columns), unchanged.select(*source.columns))})
        parts.append(_report(verdict, "reconcile", name, "unchanged_rows", F.col("target_rows"), F.col("result")))
    return parts


def region_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move to a second server as one checked job, one report row per check.

    Steps: inventory of the source, schema diff and fit of the target
    declaration, initial copy of the six replicated tables, replication of
    every table's changes into its copy, an insert/delete canary through
    the feed, reconciliation of every copy with its source and changes, id counter
    sync, and the post-cutover counts read from the target.
    """
    t = Tables(spark, data_dir)
    specs = t.column_specs
    stored = t.of(BUSINESS_TABLES)
    feed = t.change_log
    inventory = schema.table_inventory(stored, stored_bytes(spark, data_dir, BUSINESS_TABLES), specs)
    parts = [_report(inventory, "inventory", F.col("table_name"), "rows", F.col("n_rows"), _pass(F.col("has_key"), "NO_KEY"))]
    drift = schema.schema_drift(specs).groupBy("table_name").agg(F.count("*").alias("n"))
    parts.append(_report(drift, "schema_diff", F.col("table_name"), "differences", F.col("n"), F.lit("REVIEW")))
    unfit = schema.target_fit_check(stored, specs).groupBy("table_name").agg(F.count("*").alias("n"))
    parts.append(_report(unfit, "target_fit", F.col("table_name"), "unfit_columns", F.col("n"), F.lit("FAIL")))

    sources = t.of(REPLICATED_TABLES)
    folder = fresh_dir(spark, "migration-target")
    copies = write_tables(f"{folder}/first", sources)
    copied = reconcile.reconcile_tables({name: (sources[name], copies[name]) for name in REPLICATED_TABLES})
    own_verdict = _pass((F.col("count_status") == "PASS") & (F.col("hash_status") == "PASS"))
    parts.append(_report(copied, "initial_copy", F.col("table_name"), "rows_copied", F.col("target_rows"), own_verdict))

    cells = write_tables(folder, {"cells": replication.change_cells(feed)})["cells"]
    target = write_tables(f"{folder}/now", copied_tables(copies, cells))
    posts_now = target["raw_posts"]
    key = posts_now.agg((F.max("id") + 1).alias("k"))
    seen = changes.apply_changes(posts_now, canary_changes(posts_now, feed, False), "raw_posts").join(key, F.col("id") == F.col("k"), "left_semi")
    gone = changes.apply_changes(posts_now, canary_changes(posts_now, feed, True), "raw_posts").join(key, F.col("id") == F.col("k"), "left_semi")
    parts.append(_report(seen.agg(F.count("*").alias("n")), "canary", "raw_posts", "visible_after_insert", F.col("n"), _pass(F.col("n") == 1)))
    parts.append(_report(gone.agg(F.count("*").alias("n")), "canary", "raw_posts", "visible_after_delete", F.col("n"), _pass(F.col("n") == 0)))
    parts += target_checks(sources, target, feed)

    counters = t.id_counters
    marks = reconcile.id_high_water_mark(counters, _counter_maxima(t, counters.filter(F.col("side") == "source")))
    stored = _counter_maxima(t, counters.filter(F.col("side") == "source")).withColumnRenamed("max_id", "_stored")
    marks = marks.join(stored, ["table_name", "column_name"], "left")
    free = _pass(F.col("next_id") > F.coalesce("_stored", F.lit(0)))
    parts.append(_report(marks, "id_sync", F.concat_ws(".", "table_name", "column_name"), "next_id", F.col("next_id"), free))
    parts.append(_report(count_incomplete(target["run_log"]), "post_cutover", "run_log", "incomplete_runs", F.col("incomplete_runs"), F.lit("INFO")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Statements of the results above in plain SQL over the stored tables (views named as the tables).

# Times are given as UTC wall-clock timestamps without a zone, as Spark hands them to Python in a UTC session.
DEDUPE_CHANGE_FEED_SQL = "SELECT DISTINCT seq, table_name, op, ts AT TIME ZONE 'UTC' AS ts, row_key, row_data FROM change_log"

COMPACT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM change_log),
t AS (SELECT table_name, max(seq) AS cut FROM d WHERE op = 'truncate' GROUP BY table_name),
live AS (SELECT d.* FROM d LEFT JOIN t USING (table_name) WHERE d.op <> 'truncate' AND (t.cut IS NULL OR d.seq > t.cut))
SELECT table_name, row_key, seq, op, ts AT TIME ZONE 'UTC' AS ts, row_data FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key ORDER BY seq DESC) AS rn FROM live
) WHERE rn = 1
"""


def _applied_sql(table: str, target: str, columns: tuple[tuple[str, str], ...]) -> str:
    duck = {"bigint": "BIGINT", "string": "VARCHAR", "int": "INTEGER", "boolean": "BOOLEAN"}
    fields = []
    for name, kind in columns:
        if name == "id":
            fields.append("row_key AS id")
        elif kind == "timestamp":
            fields.append(f"make_timestamp(TRY_CAST(json_extract_string(row_data, '$.{name}') AS BIGINT)) AS {name}")
        else:
            fields.append(f"TRY_CAST(json_extract_string(row_data, '$.{name}') AS {duck[kind]}) AS {name}")
    names = ", ".join(f"{n} AT TIME ZONE 'UTC' AS {n}" if k == "timestamp" else n for n, k in columns)
    return f"""
WITH d AS (SELECT DISTINCT * FROM change_log WHERE table_name = '{table}'),
cut AS (SELECT max(seq) AS s FROM d WHERE op = 'truncate'),
live AS (SELECT * FROM d WHERE op <> 'truncate' AND ((SELECT s FROM cut) IS NULL OR seq > (SELECT s FROM cut))),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) AS rn FROM live) WHERE rn = 1)
SELECT {names} FROM {target} AS tgt
WHERE (SELECT s FROM cut) IS NULL AND NOT EXISTS (SELECT 1 FROM last WHERE last.row_key = tgt.id)
UNION ALL
SELECT {", ".join(fields)} FROM last WHERE op <> 'delete'
"""


APPLY_CHANGES_SQL = _applied_sql("raw_posts", "replica_posts", STORED_COLUMNS["raw_posts"])

STREAM_APPLY_CHANGES_SQL = APPLY_CHANGES_SQL

RUN_LOG_STATE_SQL = _applied_sql("run_log", "(SELECT * FROM run_log WHERE false)", STORED_COLUMNS["run_log"])

STREAM_CHANGE_COUNTS_SQL = """
SELECT table_name, op, count(DISTINCT seq) AS changes, max(seq) AS last_seq, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM change_log GROUP BY table_name, op
"""

REPLICATION_STATUS_SQL = """
WITH a AS (SELECT (min(seq) + max(seq)) // 2 AS applied FROM change_log)
SELECT table_name, max(seq) AS last_seq, max(ts) AT TIME ZONE 'UTC' AS last_ts,
       count(DISTINCT seq) FILTER (WHERE seq > (SELECT applied FROM a)) AS pending,
       CASE WHEN count(DISTINCT seq) FILTER (WHERE seq > (SELECT applied FROM a)) = 0 THEN 'READY' ELSE 'CATCHING_UP' END AS state
FROM change_log GROUP BY table_name
"""

SCHEMA_DRIFT_SQL = """
WITH s AS (SELECT * FROM column_specs WHERE side = 'source'), t AS (SELECT * FROM column_specs WHERE side = 'target'),
j AS (
  SELECT coalesce(s.table_name, t.table_name) AS table_name, coalesce(s.column_name, t.column_name) AS column_name,
    s.side AS ss, t.side AS ts,
    list_filter([
      CASE WHEN s.ordinal IS DISTINCT FROM t.ordinal THEN 'ordinal' END,
      CASE WHEN s.data_type IS DISTINCT FROM t.data_type THEN 'data_type' END,
      CASE WHEN s.max_length IS DISTINCT FROM t.max_length THEN 'max_length' END,
      CASE WHEN s.nullable IS DISTINCT FROM t.nullable THEN 'nullable' END,
      CASE WHEN s.is_key IS DISTINCT FROM t.is_key THEN 'is_key' END], lambda x: x IS NOT NULL) AS diffs
  FROM s FULL OUTER JOIN t ON s.table_name = t.table_name AND s.column_name = t.column_name
)
SELECT table_name, column_name,
  CASE WHEN ts IS NULL THEN 'only_source' WHEN ss IS NULL THEN 'only_target' ELSE 'changed' END AS status,
  CASE WHEN ts IS NULL OR ss IS NULL THEN CAST([] AS VARCHAR[]) ELSE diffs END AS differences
FROM j WHERE ts IS NULL OR ss IS NULL OR len(diffs) > 0
"""


def _measures_sql() -> str:
    parts = []
    for table, columns in STORED_COLUMNS.items():
        for name, kind in columns:
            longest = f'CAST(max(length("{name}")) AS INTEGER)' if kind == "string" else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, "
                f"{longest} AS max_chars FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_MANIFEST_SQL = """
SELECT c.table_name, c.column_name, c.ordinal, c.data_type, c.max_length, c.nullable, c.is_key, m.null_count, m.max_chars
FROM column_specs c LEFT JOIN (""" + _measures_sql() + """) m ON m.table_name = c.table_name AND m.column_name = c.column_name
WHERE c.side = 'source'
"""


def _fit_sql() -> str:
    parts = []
    for table, columns in STORED_COLUMNS.items():
        for name, kind in columns:
            spec = f"(SELECT * FROM column_specs WHERE side = 'target' AND table_name = '{table}' AND column_name = '{name}')"
            text = f'CAST("{name}" AS VARCHAR)'
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                f"CASE WHEN (SELECT NOT nullable FROM {spec}) THEN count(*) FILTER (WHERE \"{name}\" IS NULL) ELSE 0 END AS nulls_not_allowed, "
                f"coalesce(count(*) FILTER (WHERE length({text}) > (SELECT max_length FROM {spec})), 0) AS too_long, "
                f"NOT EXISTS {spec} AS missing_in_target FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


TARGET_FIT_CHECK_SQL = "SELECT * FROM (" + _fit_sql() + ") WHERE nulls_not_allowed > 0 OR too_long > 0 OR missing_in_target"

ID_HIGH_WATER_MARK_SQL = """
WITH m AS (
  SELECT 'post_history' AS table_name, 'id' AS column_name, coalesce(max(id), 0) AS mx FROM post_history
  UNION ALL SELECT 'run_log', 'id', coalesce(max(id), 0) FROM run_log
  UNION ALL SELECT 'change_log', 'seq', coalesce(max(seq), 0) FROM change_log
), j AS (
  SELECT k.table_name, k.column_name, coalesce(k.last_value, 0) AS l, coalesce(m.mx, 0) AS s,
         coalesce(m.mx, 0) = 0 AND NOT k.is_called AS unused
  FROM id_counters k LEFT JOIN m USING (table_name, column_name) WHERE k.side = 'source'
)
SELECT table_name, column_name,
  CASE WHEN unused THEN greatest(l, 1) ELSE greatest(l, s, 1) END AS last_value,
  NOT unused AS is_called,
  CASE WHEN unused THEN greatest(l, 1) ELSE greatest(l, s, 1) + 1 END AS next_id
FROM j
"""

EVOLVE_TABLE_SQL = "SELECT * FROM stage_posts"

RECONCILE_TABLES_SQL = """
SELECT 'raw_posts' AS table_name, (SELECT count(*) FROM raw_posts) AS source_rows, (SELECT count(*) FROM replica_posts) AS target_rows,
  CASE WHEN (SELECT count(*) FROM raw_posts) = (SELECT count(*) FROM replica_posts) THEN 'PASS' ELSE 'FAIL' END AS count_status,
  CASE WHEN NOT EXISTS (SELECT * FROM raw_posts EXCEPT ALL SELECT * FROM replica_posts)
        AND NOT EXISTS (SELECT * FROM replica_posts EXCEPT ALL SELECT * FROM raw_posts) THEN 'PASS' ELSE 'FAIL' END AS hash_status,
  CASE WHEN (SELECT count(*) FROM raw_posts) = (SELECT count(*) FROM replica_posts)
        AND NOT EXISTS (SELECT * FROM raw_posts EXCEPT ALL SELECT * FROM replica_posts)
        AND NOT EXISTS (SELECT * FROM replica_posts EXCEPT ALL SELECT * FROM raw_posts) THEN 'PASS' ELSE 'FAIL' END AS result
"""

_REPLICATED_COUNTS = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in REPLICATED_TABLES)

REPLICA_INITIAL_COPY_SQL = "SELECT table_name, n AS rows_copied FROM (" + _REPLICATED_COUNTS + ")"

COPY_AND_RECONCILE_SQL = """
SELECT table_name, n AS source_rows, n AS target_rows, 'PASS' AS count_status, 'PASS' AS hash_status, 'PASS' AS result
FROM (""" + _REPLICATED_COUNTS + ")"
