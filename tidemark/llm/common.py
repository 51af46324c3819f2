"""Helpers shared by the corpus operators: free column names, intermediate tables, words of a text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.session import fresh_dir

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = b" \t\n\x0b\x0c\r"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_of(df: DataFrame, column: str):
    """The text column with nulls as empty strings."""
    return F.coalesce(df[column].cast(StringType()), F.lit(""))


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of the
    steps before, and every reader sees the same rows.
    """
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: Iterable[str], most: int = 4_000_000) -> Iterable[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``most`` characters each, to bound a task's working memory."""
    start = size = end = 0
    for text in texts:
        if size and size + len(text) > most:
            yield start, end
            start, size = end, 0
        size += len(text)
        end += 1
    if end > start:
        yield start, end
