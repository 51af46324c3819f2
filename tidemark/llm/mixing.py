"""Mix sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the output divided by
its share of the input. Every row draws how often it appears from a Poisson
distribution with that mean: a hash of the row and the seed gives a uniform
number, and the inverse of the distribution turns it into a count. A high rate is
split into a sum of equal smaller draws, each with a number of its own. Rows are then
repeated and dealt out anew in random order. Draws depend on the row alone, so a
recomputed partition gives the same rows; equal rows share one draw.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, written

#: Source tables of at most this many rows are broadcast; a larger one is joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: The highest rate of a single draw; the table of its probabilities has about 250 entries.
HIGHEST_RATE = 100.0


def _uniform(code):
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(code, 11) * F.lit(2.0**-53)


def _poisson_steps(rate):
    """P(count <= k) for k = 0, 1, ... as far as a double can tell from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    state = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(acc, k):
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), state, step, lambda acc: acc["steps"])


def _count(code, draws, steps):
    """The sum of ``draws`` Poisson counts, the first one drawn by the hash ``code``, the others by hashes of it."""

    def add(total, draw, own):
        number = _uniform(F.when(draw == 1, own).otherwise(F.xxhash64(own, draw)))
        return total + F.size(F.filter(steps, lambda s: s <= number))

    # As an array's element the hash is computed once a row, not once a step.
    every = F.transform(F.array(code), lambda own: F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, draw: add(total, draw, own)))
    return F.element_at(every, 1)


def source_rates(df: DataFrame, source: str, weights: Mapping[str, float] | None, exponent: float, size: float) -> DataFrame:
    """One row per source: its rows, target share and mean repetition rate.

    With ``weights`` the shares are those weights, scaled to sum to 1 over the
    sources present; sources without a weight get none. Otherwise a source's
    share goes with its rows to the power ``exponent``, which lifts small sources.
    The output has ``size`` times the rows of the input on average.
    """
    counts = df.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(float(exponent)))
    else:
        listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1])))) if weights else None
        weight = F.coalesce(listed[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    weighed = counts.withColumn("weight", weight)
    total = weighed.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    rate = F.col("share") * F.col("all_rows") * F.lit(float(size)) / F.col("rows")
    return weighed.join(F.broadcast(total)).withColumn("share", share).withColumn("rate", rate).select("source", "rows", "share", "rate")


def mix_sources(
    df: DataFrame,
    source: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    size: float = 1.0,
    seed: int = 17,
    into: str | None = None,
) -> DataFrame:
    """The rows of ``df`` repeated to the target weights (see :func:`source_rates`), in random order.

    Rows without a source form a source of their own. ``identity`` names the
    columns that tell rows apart; nulls in them are values like others, and texts may be
    empty or of any length. An empty table stays empty. The result has the columns of ``df``; with
    ``into`` the number of the repetition (from 1) is added under that name as the last
    column, lengthened by underscores where it is taken.
    """
    spark = df.sparkSession
    rates = source_rates(df, source, weights, exponent, size)
    draws = F.ceil(F.col("rate") / HIGHEST_RATE).cast("int")
    rates = rates.filter("rate > 0").select("source", draws.alias("draws"), _poisson_steps(F.col("rate") / draws).alias("steps"))
    rates = written(spark, rates, "mix-rates")
    name, drawn, steps, copy, order = (free_name(df, n) for n in ("mix_source", "mix_draws", "mix_steps", into or "mix_copy", "mix_order"))
    rates = rates.select(F.col("source").alias(name), F.col("draws").alias(drawn), F.col("steps").alias(steps))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    keys = [F.col(f"`{c}`") for c in identity]
    times = _count(F.xxhash64(F.lit(seed), *keys), F.col(drawn), F.col(steps))
    repeated = (
        df.join(rates, F.col(f"`{source}`").eqNullSafe(F.col(name)))
        .withColumn(copy, times)
        .withColumn(copy, F.explode(F.when(F.col(copy) > 0, F.sequence(F.lit(1), F.col(copy)))))
        .drop(name, drawn, steps)
        .withColumn(order, F.xxhash64(F.lit(seed + 1), *keys, F.col(copy)))
    )
    shuffled = repeated.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
    return shuffled if into else shuffled.drop(copy)
