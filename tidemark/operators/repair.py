"""Finding and mending what differs between a table and its copy.

The tables are compared by ranges of ids first: one digest per range and side.
Only the rows of ranges whose digests differ are compared one by one, and of
these only fingerprints of their cells are moved, not their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import digest_aggregates

#: Ids in one range.
RANGE = 4096
STATUSES = ("missing", "extra", "differs")


def unequal_ranges(source: DataFrame, copy: DataFrame, key: str = "id", width: int = RANGE) -> DataFrame:
    """``range``: the number (id / ``width``) of every range of ids in which the two tables differ."""

    def digests(df: DataFrame, name: str) -> DataFrame:
        aggregates, digest = digest_aggregates(df)
        return df.groupBy(F.floor(F.col(key) / width).alias("range")).agg(F.count("*").alias("_n"), *aggregates).select(
            F.col("range").alias(f"_{name}"), F.concat_ws(":", "_n", digest).alias(f"_{name}_digest")
        )

    both = digests(source, "source").join(digests(copy, "copy"), F.col("_source").eqNullSafe(F.col("_copy")), "full_outer")
    return both.filter(~F.col("_source_digest").eqNullSafe(F.col("_copy_digest"))).select(F.coalesce("_source", "_copy").alias("range"))


def _fingerprints(df: DataFrame, ranges: DataFrame, columns: list[str], key: str, width: int, side: str) -> DataFrame:
    """Per id of the given ranges, a fingerprint of each column over all rows of that id."""
    cell = lambda c: F.sum(F.xxhash64(F.col(c).isNull(), F.col(c)).cast("decimal(38,0)")).alias(c)
    near = df.join(ranges, F.floor(F.col(key) / width).eqNullSafe(F.col("range")), "left_semi")
    return near.groupBy(F.col(key).alias(f"_{side}")).agg(F.struct(F.count("*").alias("n"), *map(cell, columns)).alias(side))


def differing_rows(source: DataFrame, copy: DataFrame, key: str = "id", width: int = RANGE) -> DataFrame:
    """``id, status, columns`` of every id whose rows are not identical in both tables.

    ``status`` is missing (only in the source), extra (only in the copy) or differs; then
    ``columns`` names the differing columns in table order. Texts are compared byte for byte and null equals
    only null. Rows that repeat an id are compared together; where only their number or pairing differs, ``columns`` is empty.
    """
    columns = [c for c in source.columns if c != key]
    ranges = unequal_ranges(source, copy, key, width)
    sides = [_fingerprints(df, ranges, columns, key, width, side) for df, side in ((source, "source"), (copy, "copy"))]
    both = sides[0].join(sides[1], F.col("_source").eqNullSafe(F.col("_copy")), "full_outer")
    status = F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("differs")
    names = F.array_compact(F.array(*(F.when(F.col("source")[c] != F.col("copy")[c], F.lit(c)) for c in columns)))
    none = F.array().cast("array<string>")
    return both.filter(~F.col("source").eqNullSafe(F.col("copy"))).select(
        F.coalesce("_source", "_copy").alias("id"), status.alias("status"), F.when(status == "differs", names).otherwise(none).alias("columns")
    )


def mended_copy(source: DataFrame, copy: DataFrame, differing: DataFrame, key: str = "id") -> DataFrame:
    """The copy with the source's rows for every id in ``differing``; all others stay."""
    wrong = differing.select(F.col("id").alias("_id"))
    same_id = F.col(key).eqNullSafe(F.col("_id"))
    return copy.join(wrong, same_id, "left_anti").unionByName(source.join(wrong, same_id, "left_semi"))
