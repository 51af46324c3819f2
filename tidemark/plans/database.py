"""The tables of a load: as they were given, plus what each finished step of a run has changed.

A step writes only the rows that it adds or changes, as plain Parquet under
``<root>/<table>/write=<name>``, so a small batch never rewrites a large table. When all
its tables are written, one row in ``<root>/finished`` names the write, and only then do readers see
it: tables that a step changes together appear together, and a step that fails leaves no trace in them.
A table with a key holds, for each key, the rows of the last write that has it.

There is one writer at a time. To fold many small writes into plain tables, write what :meth:`Database.read`
gives to a new folder with :func:`tidemark.sources.tables.write_tables` and start from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

#: Tables whose rows replace stored rows of the same key; rows of all other tables are added.
KEYS = {"raw_posts": "id", "raw_users": "id", "raw_comments": "id", "run_log": "run_id", "post_snapshot": "post_id", "post_history": "id"}
FINISHED = "write string, changed array<string>, replaced array<string>"


class Database:
    """Stored tables by name (``given``: their paths), read together with what is written below ``root``, a new folder."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, str]):
        self.spark, self.root, self.given = spark, root.rstrip("/"), given
        self.finished: list[Row] = []

    @classmethod
    def resumed(cls, spark: SparkSession, root: str, given: dict[str, str]) -> Database:
        """The database with the writes that earlier jobs finished below ``root``, if any."""
        db = cls(spark, root, given)
        try:
            db.finished = spark.read.schema(FINISHED).json(f"{db.root}/finished").orderBy("write").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        return db

    def read(self, name: str) -> DataFrame:
        """The table as all finished writes leave it."""
        writes = [w for w in self.finished if name in w.changed or name in w.replaced]
        replaced = max((i for i, w in enumerate(writes) if name in w.replaced), default=None)
        if not writes:
            return self.spark.read.parquet(self.given[name])
        names = [w.write for w in writes[replaced or 0 :]]
        rows = self.spark.read.parquet(f"{self.root}/{name}").filter(F.col("write").isin(names))
        key = KEYS.get(name)
        if key is not None and len(names) > 1:
            last = F.max("write").over(Window.partitionBy(key))
            rows = rows.withColumn("_last", last).filter("write = _last").drop("_last")
        rows = rows.drop("write")
        if replaced is not None or name not in self.given:
            return rows
        stored = self.spark.read.parquet(self.given[name])
        if key is not None:
            stored = stored.join(rows.select(key), key, "left_anti")
        return stored.select(*rows.columns).unionByName(rows)

    def write(
        self, changed: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None, check: Callable[[dict[str, DataFrame]], None] | None = None
    ) -> None:
        """Write added and changed rows, and whole new contents, side by side; they become visible together.

        ``check`` is given what was written, and keeps it from becoming visible by raising an error.
        """
        tables = {**changed, **(replaced or {})}
        write = f"{len(self.finished) + 1:06d}-{uuid.uuid4().hex[:8]}"

        def put(name: str) -> DataFrame:
            path = f"{self.root}/{name}/write={write}"
            tables[name].write.parquet(path)
            return self.spark.read.schema(tables[name].schema).parquet(path)

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            written = dict(zip(tables, pool.map(put, tables)))
        if check is not None:
            check(written)
        row = self.spark.createDataFrame([(write, list(changed), list(replaced or {}))], FINISHED)
        row.coalesce(1).write.mode("append").json(f"{self.root}/finished")
        self.finished += row.collect()
