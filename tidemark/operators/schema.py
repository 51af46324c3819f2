"""Declared schemas against stored data: inventory, manifest, drift, fit and evolution.

Declared schemas (``column_specs``: side, table, column, ordinal, type, length
limit, nullability, key membership) are metadata, one row per column. Where an
operator needs them to build expressions they are read to the driver; their
size is bounded by the number of declared columns, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import quoted
from tidemark.operators.checks import column_measures
from tidemark.schemas import STORED_COLUMNS, struct_of

SPEC_ATTRIBUTES = ("ordinal", "data_type", "max_length", "nullable", "is_key")
DECLARED_TYPES = {"bigint": "bigint", "int": "int", "string": "string", "boolean": "boolean", "timestamp": "timestamp"}


def _union(parts):
    out = None
    for p in parts:
        if p is None:
            continue
        out = p if out is None else out.unionByName(p)
    return out


def side_specs(specs: DataFrame, side: str) -> DataFrame:
    """The declared columns of one side, without the side column."""
    return specs.filter(F.col("side") == side).drop("side")


def table_inventory(tables: Mapping[str, DataFrame], sizes: DataFrame, specs: DataFrame) -> DataFrame:
    """Per declared source table: rows, stored bytes (from ``sizes``: table_name, bytes) and declared key (null when none)."""
    counts = _union([df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()])
    sizes = counts.join(sizes, "table_name", "left")
    src = side_specs(specs, "source")
    keys = src.groupBy("table_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.when(F.col("is_key"), F.struct("ordinal", "column_name")))), lambda x: x["column_name"]),
            ",",
        ).alias("_k")
    )
    out = keys.join(sizes, "table_name", "left").select(
        "table_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("bytes").cast("bigint").alias("bytes"),
        F.when(F.col("_k") != "", F.col("_k")).alias("key_columns"),
    )
    return out.withColumn("has_key", F.col("key_columns").isNotNull())


def stored_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and longest text of every stored column (one aggregate pass per table)."""
    return _union([column_measures(name, df) for name, df in tables.items()])


def column_manifest(tables: Mapping[str, DataFrame], specs: DataFrame) -> DataFrame:
    """Declared source columns with the measured nulls and longest value of the stored data."""
    declared = side_specs(specs, "source")
    measured = stored_measures(tables).select("table_name", "column_name", "null_count", "max_chars")
    return declared.join(measured, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "ordinal", "data_type", "max_length", "nullable", "is_key",
        F.col("null_count").cast("bigint").alias("null_count"), F.col("max_chars").cast("int").alias("max_chars"),
    )


def schema_drift(specs: DataFrame) -> DataFrame:
    """Every difference between the source and target declarations, column by column."""
    s = side_specs(specs, "source").select("table_name", "column_name", *[F.col(a).alias(f"s_{a}") for a in SPEC_ATTRIBUTES], F.lit(True).alias("_s"))
    t = side_specs(specs, "target").select("table_name", "column_name", *[F.col(a).alias(f"t_{a}") for a in SPEC_ATTRIBUTES], F.lit(True).alias("_t"))
    j = s.join(t, ["table_name", "column_name"], "full_outer")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"s_{a}").eqNullSafe(F.col(f"t_{a}")), F.lit(a)) for a in SPEC_ATTRIBUTES]))
    status = (
        F.when(F.col("_t").isNull(), F.lit("only_source"))
        .when(F.col("_s").isNull(), F.lit("only_target"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return j.select(
        "table_name", "column_name", status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("differences"),
    ).filter(F.col("status").isNotNull())


def target_fit_check(tables: Mapping[str, DataFrame], specs: DataFrame) -> DataFrame:
    """Per stored column that does not fit the target declaration: nulls where not allowed, too-long text, absence.

    One aggregate pass per table computes every column's counts.
    """
    target = {(r["table_name"], r["column_name"]): r for r in side_specs(specs, "target").collect()}
    parts = []
    for name, df in tables.items():
        entries = []
        for col in df.columns:
            spec = target.get((name, col))
            q = quoted(col)
            nulls = f"count_if({q} IS NULL)" if spec is not None and spec["nullable"] is False else "0"
            limit = spec["max_length"] if spec is not None else None
            long_ = f"count_if(char_length(CAST({q} AS string)) > {int(limit)})" if limit is not None else "0"
            entries.append(
                f"named_struct('column_name', '{col}', 'nulls_not_allowed', CAST({nulls} AS bigint), "
                f"'too_long', CAST({long_} AS bigint), 'missing_in_target', {'true' if spec is None else 'false'})"
            )
        parts.append(df.agg(F.expr(f"array({', '.join(entries)})").alias("_a")).selectExpr(f"'{name}' AS table_name", "explode(_a) AS m"))
    out = _union(parts).select("table_name", "m.*")
    return out.filter((F.col("nulls_not_allowed") > 0) | (F.col("too_long") > 0) | F.col("missing_in_target"))


def evolve_table(df: DataFrame, target_specs: DataFrame, table_name: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Stored rows brought to the declared target schema of ``table_name``.

    A rename ``old -> new`` applies only when the table has ``old`` and lacks
    ``new``; declared columns still missing are added as typed NULLs; columns
    come out in declared order. Running it on its own output changes nothing.
    """
    renames = {"user_mail": "user_email"} if renames is None else renames
    declared = sorted(
        (r["ordinal"], r["column_name"], r["data_type"])
        for r in target_specs.filter(F.col("table_name") == table_name).select("ordinal", "column_name", "data_type").collect()
    )
    out = df
    for old, new in renames.items():
        if old in out.columns and new not in out.columns:
            out = out.withColumnRenamed(old, new)
    cols = []
    for _, name, dtype in declared:
        spark_type = DECLARED_TYPES.get(dtype, dtype)
        cols.append(F.col(name).alias(name) if name in out.columns else F.lit(None).cast(spark_type).alias(name))
    return out.select(*cols)


#: Names of tables and columns before the present schema: old name -> present name.
OLD_TABLES = {"posts_enriched": "post_snapshot"}
OLD_COLUMNS = {"run_log": {"runid": "run_id"}, "stage_posts": {"user_mail": "user_email"}}


def migrated_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, tuple[list[str], DataFrame]]:
    """Every table of an old database in the present schema, with the steps that took it there, sorted.

    The steps follow from the names present, so migrating the result again plans none: a table or column is renamed
    only if its new name is free, and a table is created, empty, only if neither name exists. Missing columns
    are added as nulls. Columns and tables that the schema does not know are kept; such columns come last.
    """
    found, out = dict(tables), {}
    for old, new in OLD_TABLES.items():
        if old in found and new not in found:
            found[new] = found.pop(old)
            out[new] = [f"rename_table:{old}"]
    for name in STORED_COLUMNS:
        if name not in found:
            found[name] = spark.createDataFrame([], struct_of(name))
            out[name] = ["create_table"]
    migrated = {}
    for name, df in found.items():
        steps = out.get(name, [])
        for old, new in OLD_COLUMNS.get(name, {}).items():
            if old in df.columns and new not in df.columns:
                df = df.withColumnRenamed(old, new)
                steps.append(f"rename_column:{old}:{new}")
        declared = STORED_COLUMNS.get(name, ())
        steps += [f"add_column:{column}" for column, _ in declared if column not in df.columns]
        known = [(F.col(column) if column in df.columns else F.lit(None)).cast(kind).alias(column) for column, kind in declared]
        others = [F.col(quoted(c)) for c in df.columns if c not in dict(declared)]
        migrated[name] = (sorted(steps), df.select(*known, *others))
    return migrated


def migration_report(migrated: Mapping[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Per table: the steps taken, its columns in order, its rows, and its null values in all rows and columns."""
    nulls = lambda df: reduce(Column.__add__, (F.count_if(F.col(quoted(c)).isNull()) for c in df.columns))
    texts = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    return _union(
        [
            df.agg(F.count("*").alias("n_rows"), nulls(df).alias("null_cells")).select(
                F.lit(name).alias("table_name"), texts(steps).alias("changes"), texts(df.columns).alias("columns"), "n_rows", "null_cells"
            )
            for name, (steps, df) in migrated.items()
        ]
    )
