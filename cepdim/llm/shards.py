"""Cutting a corpus into shards of bounded size by extendible hashing.

Each row's hash is read as bits. A shard is a bit prefix; a shard too large for
the limit splits on the next bit, the others stay as they are. The directory of
prefixes comes from sizes alone, so text is moved once, to its shard.
Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.llm.storage import stored

# Bits looked at beyond the expected depth in one pass over the sizes.
SPARE_BITS = 3


def _prefix(row_hash: Column, depth: int) -> Column:
    """The first ``depth`` bits, above a leading 1 that keeps zeros apart."""
    if depth == 0:
        return F.lit(1).cast("long")
    return F.shiftrightunsigned(row_hash, 64 - depth) + F.lit(1 << depth).cast("long")


def _leaves(open_rows: DataFrame, above: int, depth: int, max_bytes: int) -> DataFrame:
    """``cell, leaf``: for each ``depth``-bit prefix, its shortest prefix that fits.

    Only prefixes of more than ``above`` bits are tried. ``leaf`` is null where
    even ``depth`` bits do not fit. Rows with one hash cannot be split.
    """
    cells = open_rows.groupBy(_prefix(F.col("hash"), depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("hashes")
    )
    levels = F.sequence(F.lit(0), F.lit(depth - above - (above > 0)))
    prefixes = cells.withColumn("up", F.explode(levels)).withColumn(
        "leaf", F.expr("shiftright(cell, up)")
    )
    fitting = (
        prefixes.groupBy("leaf")
        .agg(F.sum("bytes").alias("all_bytes"), F.sum("hashes").alias("all_hashes"))
        .where((F.col("all_bytes") <= max_bytes) | (F.col("all_hashes") == 1))
        .select("leaf")
    )
    shortest = prefixes.join(fitting, "leaf").groupBy("cell").agg(F.min("leaf").alias("leaf"))
    return cells.select("cell").join(shortest, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int = 32 << 20, text: str = "text") -> DataFrame:
    """Adds ``shard``, so that each shard's texts take at most ``max_bytes`` in UTF-8.

    Shards are named by their bit prefix after a ``b``. A single text above the
    limit has a shard of its own. Copies of a whole row share a hash that no bit
    can split: copies beyond the limit are numbered, and dealt to shards named
    ``<prefix>-<number>``. Null texts take no bytes; an empty table stays empty;
    other columns stay, and one named ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    size = F.coalesce(F.octet_length(F.col("row").getField(text)), F.lit(0)).cast("long")
    hashed = docs.select(F.struct("*").alias("row")).withColumn("_hash", F.xxhash64("row"))
    sizes = stored(
        hashed.groupBy(F.col("_hash").alias("hash")).agg(
            F.sum(size).alias("bytes"), F.count("*").alias("copies")
        ),
        "shard-sizes",
    )
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    above, depth = 0, min(62, max(0, math.ceil(math.log2(max(total / max_bytes, 1)))) + SPARE_BITS)
    directory, open_rows = [], sizes
    while True:
        leaves = stored(_leaves(open_rows, above, depth, max_bytes), "shard-directory")
        directory.append((depth, leaves))
        unsplit = leaves.where("leaf is null")
        if depth == 62 or unsplit.isEmpty():
            break
        cell = _prefix(F.col("hash"), depth)
        open_rows = open_rows.join(unsplit.select("cell"), cell == F.col("cell")).drop("cell")
        above, depth = depth, min(62, depth + SPARE_BITS)

    crowded = sizes.where((F.col("bytes") > max_bytes) & (F.col("copies") > 1))
    crowded = stored(crowded.select(F.col("hash").alias("_hash")), "shard-copies")
    numbered = hashed.withColumn("_part", F.lit(None).cast("long"))
    if not crowded.isEmpty():
        # Copies collapse before they are moved, and are dealt out again in parts.
        per_part = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest(size, F.lit(1))))
        parts = (
            hashed.join(crowded, "_hash", "left_semi")
            .groupBy("_hash", "row")
            .agg(F.count("*").alias("_n"))
            .withColumn("_each", per_part)
            .withColumn("_part", F.explode(F.expr("sequence(0L, (_n - 1) div _each)")))
            .repartition("_hash", "_part")
            .withColumn("_in", F.expr("least(_each, _n - _part * _each)"))
            .withColumn("_copy", F.explode(F.expr("sequence(1L, _in)")))
        )
        numbered = numbered.join(crowded, "_hash", "left_anti").unionByName(
            parts.select("row", "_hash", "_part")
        )
    for i, (depth, leaves) in enumerate(directory):
        named = leaves.select(F.col("cell").alias(f"_cell{i}"), F.col("leaf").alias(f"_leaf{i}"))
        cell = _prefix(F.col("_hash"), depth)
        numbered = numbered.join(named, cell == F.col(f"_cell{i}"), "left")
    leaf = reduce(lambda a, b: F.coalesce(a, b), [F.col(f"_leaf{i}") for i in range(len(directory))])
    bits = F.concat(F.lit("b"), F.substring(F.bin(leaf), 2, 64))
    return numbered.select("row.*", F.concat_ws("-", bits, "_part").alias("shard"))


def shard_documents(docs: DataFrame, max_bytes: int = 32 << 20, text: str = "text") -> DataFrame:
    """``assign_shards`` with each shard's rows brought together in one task, ready to write."""
    return assign_shards(docs, max_bytes, text).repartition("shard")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 32 << 20) -> None:
    """Writes each shard to its own folder ``shard=<name>`` under the new folder ``path``."""
    shard_documents(docs, max_bytes).write.partitionBy("shard").parquet(path)
