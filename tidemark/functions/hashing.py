"""Hashes and canonical text of rows.

``row_hash`` is the change-detection hash of an enriched post. It must stay
byte-compatible with hashes already stored, so its input text is fixed: the
seven business columns joined by the literal separator ``||``, integers in
plain decimal and a null as the empty string.

``canonical_row_json`` gives an unambiguous JSON text per row, and
``digest_aggregates`` a table digest for reconciliation: per-row 64-bit
hashes over canonical cell text are summed. Sums are order-independent and
count repeated rows, so two copies of a table are compared with one
partial/final aggregate and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# The business columns of an enriched post, in hash order.
BUSINESS_COLUMNS = ("post_id", "user_id", "user_name", "user_email", "title", "body", "comment_count")
HASH_SEPARATOR = "||"


def row_hash(*columns: str | Column) -> Column:
    """Lower-case hex SHA-256 of the business columns joined by ``||``."""
    cols = columns or BUSINESS_COLUMNS
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def iso_utc_sql(column: str) -> str:
    """ISO-8601 text of a timestamp in UTC with a +00:00 offset; the fraction is left out when zero."""
    utc = f"convert_timezone(current_timezone(), 'UTC', CAST({column} AS timestamp_ntz))"
    return (
        f"CASE WHEN {column} IS NULL THEN NULL "
        f"WHEN unix_micros({column}) % 1000000 = 0 THEN concat(date_format({utc}, \"yyyy-MM-dd'T'HH:mm:ss\"), '+00:00') "
        f"ELSE concat(date_format({utc}, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\"), '+00:00') END"
    )


def canonical_row_json_sql(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """SQL text of the canonical JSON of a row (see :func:`canonical_row_json`)."""
    names = sorted(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for name in names:
        col = quoted(name)
        if isinstance(types[name], TimestampType):
            col = iso_utc_sql(col)
        elif isinstance(types[name], TimestampNTZType):
            col = iso_utc_sql(f"to_utc_timestamp({col}, 'UTC')")
        key = name.replace("\\", "\\\\").replace("'", "\\'")
        fields.append(f"'{key}', {col}")
    text = f"to_json(named_struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
    # Control characters without a short escape are written in lower-case hex; a backslash that is itself escaped starts none.
    for code in CONTROL_ESCAPES:
        text = rf"regexp_replace({text}, '(?<!\\\\)((?:\\\\\\\\)*)\\\\u00{code}', '$1\\\\u00{code.lower()}')"
    return text


#: Last two hex digits of the control characters that JSON writes with a letter in them.
CONTROL_ESCAPES = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def canonical_row_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compact JSON of a row: keys sorted by code point, nulls kept, ISO times.

    Spark's JSON writer escapes only quotes, backslashes and control characters
    and leaves non-ASCII text as it is, which is the canonical form wanted here.
    """
    return F.expr(canonical_row_json_sql(df, columns))


def _cell_text_sql(name: str, data_type) -> str:
    """A cell as canonical text: strings as they are, times as ISO UTC text, other values cast to text."""
    col = quoted(name)
    if isinstance(data_type, TimestampType):
        return iso_utc_sql(col)
    if isinstance(data_type, TimestampNTZType):
        return iso_utc_sql(f"to_utc_timestamp({col}, 'UTC')")
    return f"CAST({col} AS string)"


# Two independent 64-bit row hashes (the same hash over inputs with different
# leading tags), summed as decimal(38,0): 128 bits of digest, no overflow below 2^60 rows.
_DIGEST_TAGS = ("a", "b")


def digest_aggregates(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[list[Column], Column]:
    """Aggregate columns of an order-independent table digest and the expression that prints them.

    Each row is hashed over its column names, a null flag per column (so a
    null never equals an empty string and values cannot slide between
    neighbouring null columns) and each cell's canonical text; the row
    hashes are summed. Sums ignore row order, files and partitioning and
    count repeated rows; two empty tables of the same columns get the same
    digest. Returns ``(aggregates, digest)``: the aggregates (``_d0``, ``_d1``)
    go into one ``agg``; ``digest`` reads them back as one text.
    """
    names = sorted(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in names:
        key = name.replace("\\", "\\\\").replace("'", "\\'")
        parts += [f"'{key}'", f"{quoted(name)} IS NULL", _cell_text_sql(name, types[name])]
    aggs = [
        F.expr(f"coalesce(sum(CAST(xxhash64('{tag}', {', '.join(parts)}) AS decimal(38,0))), CAST(0 AS decimal(38,0)))").alias(f"_d{i}")
        for i, tag in enumerate(_DIGEST_TAGS)
    ]
    digest = F.expr("sha2(concat_ws(':', " + ", ".join(f"CAST(_d{i} AS string)" for i in range(len(_DIGEST_TAGS))) + "), 256)")
    return aggs, digest
