"""Shared pieces of the jobs: the tables of a folder, to read and to load into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.database import Database
from tidemark.session import fresh_dir
from tidemark.sources.tables import BUSINESS_TABLES, read_table, table_path

LOADED_TABLES = BUSINESS_TABLES + ("api_payloads", "replica_posts")


class Tables:
    """Lazy access to the tables of a folder: ``Tables(spark, path).raw_posts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def of(self, names) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in names}


def opened_database(spark: SparkSession, data_dir: str, root: str | None = None) -> Database:
    """The folder's tables with the writes kept in ``root``, by default a new folder; the given tables are only read."""
    given = {name: table_path(data_dir, name) for name in LOADED_TABLES}
    return Database(spark, fresh_dir(spark, "database"), given) if root is None else Database.resumed(spark, root, given)
