"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times, Poisson distributed around
its source's rate: the source's share of the mix over its share of the corpus.
The random draw comes from a hash of the document, so a repeated run, or a task
run again elsewhere, gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.llm.storage import stored
from cepdim.llm.words import mix

# Draws of larger rates are sums of draws of at most this rate.
_PART = 16.0


def poisson_counts(keys: np.ndarray, rates: np.ndarray, seed: int = 0) -> np.ndarray:
    """One Poisson draw per key, by inverting the distribution at a hash of the key."""
    counts = np.zeros(len(keys), dtype=np.int64)
    parts = np.maximum(np.ceil(rates / _PART), 1)
    part_rates = rates / parts
    for part in range(int(parts.max()) if len(parts) else 0):
        salt = np.uint64((seed * 1_000_003 + part + 1) * 0x9E3779B97F4A7C15 % 2**64)
        draw = (mix(keys.astype(np.uint64) ^ salt) >> np.uint64(11)) / float(2**53)
        chance = np.exp(-part_rates)
        below = chance.copy()
        k = 0
        more = (draw >= below) & (part < parts)
        while more.any():
            k += 1
            counts[more] += 1
            chance *= part_rates / k
            below += chance
            more &= (draw >= below) & (k < 200)
    return counts


def source_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.5,
    total: float = 1.0,
) -> DataFrame:
    """``source, rate``: how often a document of each source occurs in the mix on average.

    ``weights`` gives target shares of characters by source; sources it leaves
    out get no share. Without it, a source's target share is proportional to its
    characters to the power ``smoothing``. ``total`` is the size of the mix
    relative to the corpus. Documents without a source form a source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(smoothing))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        known = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        target = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0))
    sizes = sizes.where("size > 0").withColumn("target", target)
    sizes = stored(sizes, "source-sizes")
    sums = sizes.agg(F.sum("size").alias("size"), F.sum("target").alias("target")).first()
    scale = total * (sums["size"] or 0.0) / (sums["target"] or 1.0)
    return sizes.select("source", (scale * F.col("target") / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.5,
    total: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` repeated to the target weights (see ``source_rates``), in random order.

    Adds ``copy``, from 1 for each document. Null texts count as empty and take
    part; repeated rows get equal counts; other columns stay, and one named
    ``copy`` is replaced. Rows are spread over tasks and sorted by hashes of the
    document and copy, so copies lie apart.
    """
    rates = source_rates(docs, weights, smoothing, total).withColumnRenamed("source", "_source")
    rows = docs.select(F.struct(*docs.drop("copy").columns).alias("row"), "doc_id", "text", "source")

    @F.pandas_udf("int")
    def draws(keys: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series(poisson_counts(keys.to_numpy(), rate.to_numpy(), seed))

    def order(salt: int) -> Column:
        return F.xxhash64(F.lit(seed + salt), "doc_id", "copy")

    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    key = F.xxhash64("doc_id", F.length("text"))
    repeated = (
        drawn.withColumn("_n", draws.asNondeterministic()(key, "rate"))
        .where("_n > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    )
    return (
        repeated.select("row", "doc_id", "copy")
        .repartition(order(1))
        .sortWithinPartitions(order(2))
        .select("row.*", "copy")
    )
