"""Fetched API pages: judging bodies, choosing response pages, exploding records.

A page body must be one JSON value, an array, non-empty and made of objects.
Bodies are parsed once into VARIANT (``try_parse_json`` returns NULL for text
that is not JSON and for objects that repeat a key), numbers as marked strings
that keep their text (:func:`tidemark.functions.json_values.mark_numbers`);
records keep their array position ``pos`` so that first-wins and last-wins rules
can be applied later. One text within a body must stay below about 20 million characters, a limit of the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_values import mark_numbers, object_map, unmark_numbers

#: Follows a body in the array that it is parsed in. The parser stops after the first value,
#: so a body is one whole value only when nothing stands between it and this mark.
BODY_END = "\u0002end"

PAGE_COLUMNS = ("body_id", "run_id", "dataset", "page")


def assess_bodies(payloads: DataFrame) -> DataFrame:
    """Each payload row with ``reason`` (NULL when valid) and ``elements`` (array<variant>)."""
    enclosed = F.try_parse_json(F.concat(F.lit("["), mark_numbers(F.col("body")), F.lit(r',"\u0002end"]')))
    rows = payloads.withColumn("_around", F.try_variant_get(enclosed, "$", "array<variant>"))
    whole = (F.size("_around") == 2) & (F.try_variant_get(F.col("_around")[1], "$", "string") == BODY_END)
    rows = rows.withColumn("_parsed", F.when(whole, F.col("_around")[0]))
    rows = rows.withColumn("elements", F.try_variant_get("_parsed", "$", "array<variant>"))
    parsed, elements = F.col("_parsed"), F.col("elements")
    non_object = F.exists(elements, lambda e: object_map(e).isNull())
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(elements.isNull(), F.lit("not_array"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .when(non_object, F.lit("non_object"))
    )
    return rows.select(*PAGE_COLUMNS, "fetched_at", reason.alias("reason"), "elements")


def response_page_ids(payloads: DataFrame) -> DataFrame:
    """``body_id`` of each page's response: the latest attempt, ties to the higher ``body_id``.

    Only the small key columns are shuffled; bodies stay where they are.
    """
    return (
        payloads.groupBy("run_id", "dataset", "page")
        .agg(F.max(F.struct("fetched_at", "body_id")).alias("_w"))
        .select(F.col("_w.body_id").alias("body_id"))
    )


def response_pages(payloads: DataFrame) -> DataFrame:
    """The payload rows that are responses (superseded attempts removed)."""
    return payloads.join(response_page_ids(payloads), "body_id", "left_semi")


def records_of(assessed: DataFrame) -> DataFrame:
    """One row per record of the valid bodies of :func:`assess_bodies` output."""
    return assessed.filter(F.col("reason").isNull()).select(
        *PAGE_COLUMNS, F.posexplode("elements").alias("pos", "rec")
    ).withColumn("pos", F.col("pos").cast("int"))


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record of every valid body: page columns, ``pos`` and ``rec`` (VARIANT)."""
    return records_of(assess_bodies(payloads))


def json_payload_records(payloads: DataFrame) -> DataFrame:
    """Assessed bodies: one row per record of a valid body, one row with its reason per invalid body."""
    assessed = assess_bodies(payloads)
    valid = assessed.filter(F.col("reason").isNull()).select(
        *PAGE_COLUMNS,
        F.posexplode("elements").alias("pos", "rec"),
    ).select(
        "body_id", F.col("pos").cast("int").alias("pos"), "run_id", "dataset", "page",
        unmark_numbers(F.to_json("rec")).alias("record"), F.lit(None).cast("string").alias("reason"),
    )
    invalid = assessed.filter(F.col("reason").isNotNull()).select(
        "body_id", F.lit(-1).alias("pos"), "run_id", "dataset", "page",
        F.lit(None).cast("string").alias("record"), "reason",
    )
    return valid.unionByName(invalid)
