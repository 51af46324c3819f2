"""The stored tables of a load, read from a folder of Parquet files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_posts", "raw_users", "raw_comments")
BUSINESS_TABLES = (
    "post_history",
    "post_snapshot",
    "raw_comments",
    "raw_posts",
    "raw_users",
    "run_log",
    "stage_posts",
)
REPLICATED_TABLES = ("raw_comments", "raw_posts", "raw_users", "run_log", "post_history", "post_snapshot")


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of a table in a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def write_tables(folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables as ``<name>.parquet`` into a new folder, side by side, and read them back.

    A job hands on the folder, or what this returns, only when all its tables are
    written. So tables that belong together are seen together, and a job that fails leaves nothing that anyone reads.
    """

    def write(name: str) -> DataFrame:
        df = tables[name]
        df.write.parquet(table_path(folder, name))
        return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def stored_bytes(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    """``table_name, bytes`` of stored tables, from the listing of their files; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, name) for name in names])
    name = F.regexp_extract("path", r"/([^/]+)\.parquet(?:/|$)", 1)
    return files.groupBy(name.alias("table_name")).agg(F.sum("length").alias("bytes"))
