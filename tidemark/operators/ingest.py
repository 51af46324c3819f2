"""Validation and flattening of fetched records into typed raw rows.

Input is the output of :func:`tidemark.sources.payloads.payload_records`:
one row per record with ``body_id, run_id, dataset, page, pos`` and the record
as VARIANT in ``rec``. Each dataset is described by a :class:`DatasetSpec`,
so posts, users and comments share one set of operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_values import (
    CONTAINER_KINDS,
    int32_sql,
    json_number_sql,
    json_text_sql,
    json_type_sql,
    object_map,
    object_map_sql,
)


@dataclass(frozen=True)
class FieldSpec:
    column: str
    path: tuple[str, ...]
    kind: str  # "int" or "text"
    max_length: int | None = None


@dataclass(frozen=True)
class DatasetSpec:
    dataset: str
    required: tuple[str, ...]
    fields: tuple[FieldSpec, ...]
    nested: tuple[tuple[str, tuple[str, ...]], ...] = ()
    first_wins: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


def _text(column: str, *path: str, max_length: int | None = None) -> FieldSpec:
    return FieldSpec(column, path or (column,), "text", max_length)


POSTS = DatasetSpec(
    dataset="posts",
    required=("id", "userId", "title", "body"),
    fields=(
        FieldSpec("id", ("id",), "int"),
        FieldSpec("user_id", ("userId",), "int"),
        _text("title", max_length=512),
        _text("body"),
    ),
    first_wins=True,
)

COMMENTS = DatasetSpec(
    dataset="comments",
    required=("id", "postId", "name", "email", "body"),
    fields=(
        FieldSpec("id", ("id",), "int"),
        FieldSpec("post_id", ("postId",), "int"),
        _text("name", max_length=512),
        _text("email", max_length=256),
        _text("body"),
    ),
)

USERS = DatasetSpec(
    dataset="users",
    required=("id", "name", "username", "email", "phone", "website", "address", "company"),
    fields=(
        FieldSpec("id", ("id",), "int"),
        _text("name", max_length=256),
        _text("username", max_length=256),
        _text("email", max_length=256),
        _text("phone", max_length=256),
        _text("website", max_length=256),
        _text("address_street", "address", "street", max_length=256),
        _text("address_suite", "address", "suite", max_length=256),
        _text("address_city", "address", "city", max_length=256),
        _text("address_zipcode", "address", "zipcode", max_length=256),
        _text("address_geo_lat", "address", "geo", "lat", max_length=256),
        _text("address_geo_lng", "address", "geo", "lng", max_length=256),
        _text("company_name", "company", "name", max_length=256),
        _text("company_catch_phrase", "company", "catchPhrase", max_length=256),
        _text("company_bs", "company", "bs", max_length=256),
    ),
    nested=(
        ("address", ("street", "suite", "city", "zipcode", "geo")),
        ("address.geo", ("lat", "lng")),
        ("company", ("name", "catchPhrase", "bs")),
    ),
)

SPECS = {spec.dataset: spec for spec in (POSTS, USERS, COMMENTS)}

RECORD_ID = ("body_id", "pos")


def _obj(path: tuple[str, ...]) -> str:
    return "_o_" + "_".join(path) if path else "_o_"


def _parents(spec: DatasetSpec) -> list[tuple[str, ...]]:
    found: list[tuple[str, ...]] = [()]
    for f in spec.fields:
        for i in range(1, len(f.path)):
            if f.path[:i] not in found:
                found.append(f.path[:i])
    for path, _ in spec.nested:
        parts = tuple(path.split("."))
        if parts not in found:
            found.append(parts)
    return found


_SHAPE_TYPE = "array<struct<path:string,problem:string,missing:array<string>>>"


def _text_list(keys) -> str:
    return "array(" + ", ".join(f"'{k}'" for k in keys) + ")"


def _missing_sql(keys, obj: str) -> str:
    return f"array_sort(array_except({_text_list(keys)}, map_keys({obj})))"


def _has_sql(obj: str, key: str) -> str:
    return f"coalesce(map_contains_key({obj}, '{key}'), false)"


def _shape_sql(spec: DatasetSpec) -> str:
    if not spec.nested:
        return f"CAST(array() AS {_SHAPE_TYPE})"
    checks = []
    for path, keys in spec.nested:
        parts = tuple(path.split("."))
        obj = _obj(parts)
        check = (
            f"CASE WHEN {obj} IS NULL THEN named_struct('path', '{path}', 'problem', 'not_object', 'missing', CAST(NULL AS array<string>)) "
            f"WHEN size({_missing_sql(keys, obj)}) > 0 THEN named_struct('path', '{path}', 'problem', 'missing_keys', 'missing', {_missing_sql(keys, obj)}) END"
        )
        if len(parts) > 1:
            # A nested path is examined only when its parent is an object holding the key.
            parent = _obj(parts[:-1])
            check = f"CASE WHEN {parent} IS NOT NULL AND {_has_sql(parent, parts[-1])} THEN {check} END"
        checks.append(check)
    examined = " AND ".join(_has_sql(_obj(()), top) for top in sorted({p.split(".")[0] for p, _ in spec.nested}))
    return f"CASE WHEN {examined} THEN filter(array({', '.join(checks)}), x -> x IS NOT NULL) ELSE CAST(array() AS {_SHAPE_TYPE}) END"


def _reasons_sql(spec: DatasetSpec) -> str:
    singles = []
    for f in spec.fields:
        if f.kind == "int":
            singles.append(f"CASE WHEN _p_{f.column} AND {f.column} IS NULL THEN 'bad_int:{f.column}' END")
        else:
            singles.append(f"CASE WHEN _p_{f.column} AND _t_{f.column} = 'VOID' THEN 'null:{f.column}' END")
            singles.append(f"CASE WHEN _t_{f.column} IN {CONTAINER_KINDS} THEN 'bad_text:{f.column}' END")
            if f.max_length is not None:
                singles.append(f"CASE WHEN char_length({f.column}) > {f.max_length} THEN 'too_long:{f.column}' END")
    return (
        "array_sort(concat(transform(missing, k -> concat('missing:', k)), "
        "transform(shape, s -> concat('shape:', s.path)), "
        f"filter(array({', '.join(singles)}), x -> x IS NOT NULL)))"
    )


def analyze(records: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Records of one dataset with every check and conversion as columns.

    Adds the typed raw columns, ``missing`` (sorted missing required keys),
    ``shape`` (failing nested paths), ``convertible`` (every field converts)
    and ``reasons`` (all problems as sorted ``kind:name`` texts). The work is
    laid out in successive projections, each reading the previous one's
    columns, so every JSON value is extracted and typed once per record.
    """
    df = of_dataset(records, spec)
    # 1. Object maps of the record and of its nested parents (NULL when not an object).
    df = df.selectExpr("*", *[f"{object_map_sql('rec', '$.' + '.'.join(p) if p else '$')} AS {_obj(p)}" for p in _parents(spec)])
    # 2. Each field's value and whether its key is present in its parent object.
    values = []
    for f in spec.fields:
        parent = _obj(f.path[:-1])
        values += [f"{parent}['{f.path[-1]}'] AS _v_{f.column}", f"{_has_sql(parent, f.path[-1])} AS _p_{f.column}"]
    df = df.selectExpr("*", *values)
    # 3. JSON type of each value.
    df = df.selectExpr("*", *[f"{json_type_sql('_v_' + f.column)} AS _t_{f.column}" for f in spec.fields])
    # 4. Text fields, integer candidates, required keys and nested shape.
    step = []
    for f in spec.fields:
        v, t = f"_v_{f.column}", f"_t_{f.column}"
        step.append(f"{json_number_sql(v, t)} AS _n_{f.column}" if f.kind == "int" else f"{json_text_sql(v, t)} AS {f.column}")
    step += [f"{_missing_sql(spec.required, _obj(()))} AS missing", f"{_shape_sql(spec)} AS shape"]
    df = df.selectExpr("*", *step)
    # 5. Integers within the 32-bit range.
    df = df.selectExpr("*", *[f"{int32_sql('_n_' + f.column)} AS {f.column}" for f in spec.fields if f.kind == "int"])
    # 6. Verdicts.
    ok = " AND ".join(
        f"{f.column} IS NOT NULL" if f.kind == "int" else f"NOT coalesce(_t_{f.column} IN {CONTAINER_KINDS}, false)" for f in spec.fields
    )
    return df.selectExpr("*", f"{ok} AS convertible", f"{_reasons_sql(spec)} AS reasons")


def of_dataset(records: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The records of one dataset."""
    return records.filter(F.col("dataset") == spec.dataset)


def required_keys_check(records: DataFrame) -> DataFrame:
    """Records lacking required top-level keys, with the missing keys sorted."""
    required = F.lit(None).cast("array<string>")
    for spec in SPECS.values():
        required = F.when(F.col("dataset") == spec.dataset, F.array(*map(F.lit, spec.required))).otherwise(required)
    missing = F.array_sort(F.array_except(required, F.map_keys(object_map(F.col("rec")))))
    return records.select("body_id", "pos", "dataset", missing.alias("missing")).filter(F.size("missing") > 0)


def nested_shape_check(records: DataFrame, spec: DatasetSpec = USERS) -> DataFrame:
    """One row per failing nested path of records that hold all the top-level nested keys."""
    return (
        analyze(records, spec)
        .select("body_id", "pos", F.explode("shape").alias("f"))
        .select("body_id", "pos", "f.path", "f.problem", "f.missing")
    )


def map_records(records: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Typed raw rows of one dataset; records with missing keys, bad shape or bad values are left out."""
    checked = analyze(records, spec)
    valid = (F.size("missing") == 0) & (F.size("shape") == 0) & F.col("convertible")
    return checked.filter(valid).select(*keep, *spec.columns)


def map_posts(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Typed raw post rows; see :func:`map_records`."""
    return map_records(records, POSTS, keep)


def map_users(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Typed raw user rows; see :func:`map_records`."""
    return map_records(records, USERS, keep)


def map_comments(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Typed raw comment rows; see :func:`map_records`."""
    return map_records(records, COMMENTS, keep)


def stamp_lineage(
    df: DataFrame,
    run_id: str,
    at_epoch_ms: int,
    names: tuple[str, str] = ("ingested_run_id", "ingested_at_epoch_ms"),
) -> DataFrame:
    """Every row with one run id and one epoch-millisecond time, supplied by the caller."""
    return df.withColumns({names[0]: F.lit(run_id).cast("string"), names[1]: F.lit(int(at_epoch_ms)).cast("bigint")})


def record_violations(records: DataFrame) -> DataFrame:
    """Records of valid bodies with at least one problem: ``body_id, pos, run_id, dataset, reasons``."""
    parts = [
        analyze(records, spec).select("body_id", "pos", "run_id", "dataset", "reasons").filter(F.size("reasons") > 0)
        for spec in SPECS.values()
    ]
    return _union(parts)


def payload_violations(assessed: DataFrame, records: DataFrame) -> DataFrame:
    """Every bad body (pos -1, its reason) and every bad record with all its reasons.

    ``assessed`` is :func:`tidemark.sources.payloads.assess_bodies` output and
    ``records`` the records of its valid bodies.
    """
    bad_bodies = assessed.filter(F.col("reason").isNotNull()).select(
        "body_id", F.lit(-1).alias("pos"), "run_id", "dataset", F.array("reason").alias("reasons")
    )
    return bad_bodies.unionByName(record_violations(records))


def payload_profile(records: DataFrame) -> DataFrame:
    """Per run, dataset and top-level key: record count, records with the key, records holding null there."""
    totals = records.groupBy("run_id", "dataset").agg(F.count("*").alias("records"))
    keys = (
        records.select("run_id", "dataset", F.explode(object_map(F.col("rec"))).alias("key_name", "value"))
        .groupBy("run_id", "dataset", "key_name")
        .agg(
            F.count("*").alias("with_key"),
            F.count_if(F.is_variant_null("value")).alias("null_values"),
        )
    )
    return keys.join(totals, ["run_id", "dataset"]).select(
        "run_id", "dataset", "key_name", "records", "with_key", "null_values"
    )


def repeated_ids(mapped: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Ids held by two or more records of one run's dataset, with the winning record.

    ``mapped`` holds ``run_id, page, pos, id``; the first record wins for
    first-wins datasets and the last for the others.
    """
    order = F.struct("page", "pos")
    pick = F.min(order) if spec.first_wins else F.max(order)
    return (
        mapped.groupBy("run_id", "id")
        .agg(F.count("*").alias("n"), pick.alias("_w"))
        .filter(F.col("n") > 1)
        .select(
            "run_id", F.lit(spec.dataset).alias("dataset"), "id", "n",
            F.col("_w.page").alias("winner_page"), F.col("_w.pos").alias("winner_pos"),
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
