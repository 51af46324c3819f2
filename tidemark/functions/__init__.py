"""Column expressions: change hash, canonical row text, table digest and JSON value conversion."""

from tidemark.functions.hashing import (
    BUSINESS_COLUMNS,
    canonical_row_json,
    digest_aggregates,
    row_hash,
)
from tidemark.functions.json_values import json_int, json_text, json_type, object_map

__all__ = [
    "BUSINESS_COLUMNS",
    "canonical_row_json",
    "digest_aggregates",
    "json_int",
    "json_text",
    "json_type",
    "object_map",
    "row_hash",
]
