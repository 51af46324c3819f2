"""Column lists of the stored tables, in stored order, with their Spark types."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

_S, _L, _I, _B, _T = "string", "bigint", "int", "boolean", "timestamp"

STORED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_posts": (("id", _L), ("user_id", _L), ("title", _S), ("body", _S), ("ingested_run_id", _S), ("ingested_at_epoch_ms", _L)),
    "raw_users": (
        ("id", _L), ("name", _S), ("username", _S), ("email", _S), ("phone", _S), ("website", _S),
        ("address_street", _S), ("address_suite", _S), ("address_city", _S), ("address_zipcode", _S),
        ("address_geo_lat", _S), ("address_geo_lng", _S), ("company_name", _S), ("company_catch_phrase", _S),
        ("company_bs", _S), ("ingested_run_id", _S), ("ingested_at_epoch_ms", _L),
    ),
    "raw_comments": (
        ("id", _L), ("post_id", _L), ("name", _S), ("email", _S), ("body", _S), ("ingested_run_id", _S), ("ingested_at_epoch_ms", _L),
    ),
    "run_log": (("id", _L), ("run_id", _S), ("status", _S), ("started_at", _T), ("finished_at", _T), ("message", _S)),
    "stage_posts": (
        ("post_id", _L), ("user_id", _L), ("user_name", _S), ("user_email", _S), ("title", _S), ("body", _S),
        ("comment_count", _I), ("row_hash", _S), ("load_run_id", _S), ("load_at_epoch_ms", _L),
    ),
    "post_snapshot": (
        ("post_id", _L), ("user_id", _L), ("user_name", _S), ("user_email", _S), ("title", _S), ("body", _S),
        ("comment_count", _I), ("loaded_run_id", _S), ("loaded_at_epoch_ms", _L), ("row_hash", _S),
    ),
    "post_history": (
        ("id", _L), ("post_id", _L), ("user_id", _L), ("user_name", _S), ("user_email", _S), ("title", _S), ("body", _S),
        ("comment_count", _I), ("row_hash", _S), ("valid_from_run_id", _S), ("valid_from_epoch_ms", _L), ("is_current", _B),
    ),
}


_TYPES = {"string": StringType, "bigint": LongType, "int": IntegerType, "boolean": BooleanType, "timestamp": TimestampType}


def struct_of(table: str) -> StructType:
    """The stored schema of ``table``, all columns nullable."""
    return StructType([StructField(name, _TYPES[kind](), True) for name, kind in STORED_COLUMNS[table]])
