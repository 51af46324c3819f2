"""Typed reads of JSON values held as VARIANT.

Records are parsed once into VARIANT; these helpers give a value's JSON type
and its conversion to the integer or text of a raw column. Each helper has a
SQL-text form (``*_sql``, taking SQL expressions) so that a whole projection
can be handed to ``selectExpr`` at once, and a Column form built from it.
Everything stays a built-in expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# VARIANT keeps a number's value, not its text (1.50 becomes 1.5). Bodies are therefore parsed with each bare
# number turned into a string that starts with NUMBER_MARK. The pattern steps over whole strings and other
# characters to the next number; malformed numbers are not matched, so they still fail the parse.
NUMBER_MARK = "\u0001"
BARE_NUMBER = (
    r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=[\s,\]}]|$)"
)

INTEGER_KINDS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'BOOLEAN')"
FRACTION_KINDS = "('DECIMAL', 'DOUBLE', 'FLOAT')"
CONTAINER_KINDS = "('OBJECT', 'ARRAY')"
# Optional white space, an optional sign, ASCII digits, optional white space.
INTEGER_TEXT = r"'^[ \\t\\n\\r\\f\\x0B]*[+-]?[0-9]+[ \\t\\n\\r\\f\\x0B]*$'"
EDGE_SPACE = r"'^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$'"


def mark_numbers(body: Column) -> Column:
    """JSON text with every bare number as a string that starts with ``NUMBER_MARK``."""
    return F.regexp_replace(body, BARE_NUMBER, r'$1"\\u0001$2"')


def unmark_numbers(text: Column) -> Column:
    """JSON text with marked numbers bare again, as they were written."""
    return F.regexp_replace(text, r'(?<!\\)"\\u0001(-?[0-9][0-9.eE+\-]*)"', "$1")


def object_map_sql(value: str, path: str = "$") -> str:
    """The JSON object at ``path`` as ``map<string, variant>``; NULL when it is not an object."""
    return f"try_variant_get({value}, '{path}', 'map<string,variant>')"


def json_type_sql(value: str) -> str:
    """Upper-case JSON type name: STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, VOID (JSON null), OBJECT, ARRAY."""
    return f"regexp_extract(schema_of_variant({value}), '^[A-Z_]+', 0)"


def json_number_sql(value: str, kind: str) -> str:
    """The value as decimal(38,0) under the integer rule, before the 32-bit range check.

    Integers are themselves, other numbers are cut toward zero, booleans are 1
    and 0, strings of an optional sign and digits (white space around allowed)
    are their value; anything else is NULL.
    """
    text = f"try_variant_get({value}, '$', 'string')"
    # A marked number is cut at its point; only one with an exponent needs its value first.
    marked = f"substring({text}, 2)"
    whole = f"CASE WHEN {marked} RLIKE '[eE]' THEN CAST(try_cast(try_cast({marked} AS double) AS bigint) AS decimal(38,0)) ELSE try_cast(substring_index({marked}, '.', 1) AS decimal(38,0)) END"
    return (
        f"CASE WHEN {kind} = 'STRING' AND startswith({text}, '{NUMBER_MARK}') THEN {whole} ELSE "
        f"CASE WHEN {kind} IN {INTEGER_KINDS} THEN try_variant_get({value}, '$', 'decimal(38,0)') "
        f"WHEN {kind} IN {FRACTION_KINDS} THEN CAST(try_variant_get({value}, '$', 'bigint') AS decimal(38,0)) "
        f"WHEN {kind} = 'STRING' AND {text} RLIKE {INTEGER_TEXT} "
        f"THEN try_cast(regexp_replace({text}, {EDGE_SPACE}, '') AS decimal(38,0)) END END"
    )


def int32_sql(number: str) -> str:
    """The number when it fits a 32-bit integer, else NULL."""
    return f"CASE WHEN {number} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST({number} AS bigint) END"


def json_text_sql(value: str, kind: str) -> str:
    """Strings as they are, numbers as they were written, booleans as JSON text, null as NULL; objects and arrays NULL too."""
    text = f"try_variant_get({value}, '$', 'string')"
    return f"CASE WHEN {kind} IN {CONTAINER_KINDS} THEN NULL WHEN startswith({text}, '{NUMBER_MARK}') THEN substring({text}, 2) ELSE {text} END"


def object_map(value: Column) -> Column:
    """The JSON object as ``map<string, variant>``; NULL when it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Column form of :func:`json_type_sql`."""
    return F.regexp_extract(F.schema_of_variant(value), r"^[A-Z_]+", 0)


def json_int(column: str) -> Column:
    """The integer rule applied to the VARIANT column ``column``: a 32-bit value or NULL."""
    kind = json_type_sql(column)
    return F.expr(int32_sql(f"({json_number_sql(column, kind)})"))


def json_text(column: str) -> Column:
    """The text rule applied to the VARIANT column ``column``."""
    return F.expr(json_text_sql(column, json_type_sql(column)))
