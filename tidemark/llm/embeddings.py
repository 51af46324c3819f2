"""Near-duplicate embeddings: codes by iterative quantisation, multi-index Hamming tables, reranked with the vectors.

1. Rotations are learned on a bounded sample so that the signs of the rotated
   vectors are balanced binary codes close to the vectors (iterative quantisation).
2. Each code is cut into keys of ``key_bits`` bits, one Hamming table per key. Vectors
   that share a key in any table are compared. The number of tables follows from
   ``recall``: the chance that a pair at the threshold itself meets somewhere.
3. Vectors in a bucket are compared with one another by their exact cosine in double
   precision. A pair counts in the first table where it meets, and only there.

Buckets larger than ``BLOCK`` vectors are cut into blocks, and each pair of blocks is a
task of its own. Tasks return counts and one link per vector and group, never pairs.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import written
from tidemark.llm.components import connected_components

#: Vectors that rotations are learned from, at most.
TRAINING_ROWS = 20_000
BLOCK = 2000


def quantisation_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Directions (dimensions x bits) whose signs make balanced codes of ``vectors`` with the least quantisation error.

    Vectors are projected on their principal directions, then a random rotation
    is improved in turns: codes are the signs, the rotation is the best fit to them.
    """
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    projected = vectors @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ codes)
        rotation = left @ right
    return directions @ rotation


def tables_needed(cosine: float, key_bits: int, recall: float) -> int:
    """Tables after which a pair at ``cosine`` has met with a chance of ``recall``."""
    meets = (1 - acos(cosine) / pi) ** key_bits
    return ceil(log(1 - recall) / log(1 - meets))


def _labels(rows: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that links (i, j) lead to from each of ``rows`` positions."""
    label = np.arange(rows)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(bucket: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within a block or between two: per vector its number of links, and its group's first vector here."""
    vectors = np.stack(bucket["unit"].to_numpy())
    keys = np.stack(bucket["keys"].to_numpy())
    table, sides = bucket["slot"].iat[0], bucket["side"].to_numpy()
    one, two = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    if len(two):
        i, j = np.nonzero(vectors[one] @ vectors[two].T >= cosine)
        i, j = one[i], two[j]
    else:
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
    new = np.ones(len(i), bool)
    for earlier in range(table):
        new &= keys[i, earlier] != keys[j, earlier]
    i, j = i[new], j[new]
    links = np.bincount(i, minlength=len(bucket)) + np.bincount(j, minlength=len(bucket))
    at = np.flatnonzero(links)
    names = bucket["vector"].to_numpy()
    weight = bucket["copies"].to_numpy()
    total = np.bincount(i, weight[j], len(bucket)) + np.bincount(j, weight[i], len(bucket))
    return pd.DataFrame({"vector": names[at], "links": total[at].astype(np.int64), "near": names[_labels(len(bucket), i, j)[at]]})


def embedding_links(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.995) -> DataFrame:
    """One row per row of ``df``: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows whose vector has a cosine of ``cosine`` or
    more; ``component_id`` is the smallest id that links lead to, itself included;
    ``kept`` marks rows whose id that is. Equal vectors are compared once. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, and vectors of different lengths never link.
    """
    spark: SparkSession = df.sparkSession
    numbers = F.transform(df[vector], lambda x: x.cast("double"))
    largest = F.array_max(F.transform(numbers, F.abs))
    fits = F.coalesce(~F.exists(numbers, lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf")), F.lit(False))
    # Scaled by the largest component first: very small or large vectors keep their direction.
    scaled = F.transform(numbers, lambda x: x / largest)
    rows = df.select(df[key].alias("vec_id"), F.when(fits, scaled).alias("scaled")).select(
        "vec_id", "scaled", F.when(F.col("scaled").isNotNull(), F.sha2(F.concat_ws(",", F.transform("scaled", lambda x: (x + F.lit(0.0)).cast("string"))), 256)).alias("vector")
    )
    rows = written(spark, rows, "vectors")
    distinct = rows.filter("vector is not null").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.any_value("scaled").alias("scaled")
    )
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    distinct = written(spark, distinct.select("vector", "copies", "first_id", F.transform("scaled", lambda x: x / length).alias("unit")), "units")

    found = [_links_of_size(distinct.filter(F.size("unit") == size), size, cosine, recall) for size in _sizes(distinct)]
    empty = spark.createDataFrame([], "vector string, links long, near string")
    links = empty
    for part in found:
        links = links.union(part)
    links = written(spark, links, "links")
    groups = connected_components(links.select(F.col("vector").alias("u"), F.col("near").alias("v")))
    counts = links.groupBy("vector").agg(F.sum("links").alias("links"))
    known = distinct.select("vector", "copies", "first_id").join(counts, "vector", "left").join(groups.withColumnRenamed("vertex", "vector"), "vector", "left")
    known = known.withColumn("component", F.coalesce("component", "vector"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    per_vector = known.join(smallest, "component").select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(per_vector, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _sizes(distinct: DataFrame) -> list[int]:
    """The lengths of vectors present: an embedding table has one or a few."""
    return [row[0] for row in distinct.select(F.size("unit")).distinct().collect()]


def _links_of_size(distinct: DataFrame, size: int, cosine: float, recall: float) -> DataFrame:
    """Links among distinct unit vectors of one length: vector, links, near (a vector of the same group)."""
    spark = distinct.sparkSession
    total = distinct.count()
    # Keys lengthen with the table, so that a bucket holds a few hundred vectors at any size.
    key_bits = int(min(size, max(4, ceil(log2(max(2, total))) - 8)))
    tables = tables_needed(cosine, key_bits, recall)
    per_code = size // key_bits
    sample = distinct.select("unit").orderBy("vector").limit(TRAINING_ROWS).toPandas()["unit"]
    training = np.stack(sample.to_numpy()).astype(np.float64)
    codes = [quantisation_rotation(training, seed)[:, : per_code * key_bits] for seed in range(ceil(tables / per_code))]
    directions = np.concatenate(codes, axis=1)[:, : tables * key_bits]
    powers = 1 << np.arange(key_bits, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def keys_of(units: pd.Series) -> pd.Series:
        if not len(units):
            return pd.Series([], dtype=object)
        signs = np.stack(units.to_numpy()) @ directions >= 0
        return pd.Series(list(signs.reshape(len(units), tables, key_bits) @ powers))

    keyed = written(spark, distinct.select("vector", "copies", "unit", keys_of("unit").alias("keys")), "codes")
    placed = keyed.select("vector", F.posexplode("keys").alias("slot", "bucket"))
    blocks = placed.groupBy("slot", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 0")
    own = F.pmod(F.xxhash64("vector", "slot"), F.col("blocks")).cast("int")
    spread = keyed.select("*", F.posexplode("keys").alias("slot", "bucket")).join(blocks, ["slot", "bucket"]).withColumn("block", own)
    # A block meets itself and every other block of its bucket; the lower one is side 0.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = spread.select("*", other).select(
        "slot", "bucket", "vector", "copies", "unit", "keys",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    return dealt.groupBy("slot", "bucket", "low", "high").applyInPandas(lambda bucket: _compare(bucket, cosine), "vector string, links long, near string")
