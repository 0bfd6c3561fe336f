"""Keeping most unwanted rows out of a shuffle, by a bitmap of bounded size.

Before a large table is joined with the keys wanted of it, its rows are tested
against a bitmap of those keys. The bitmap never passes 8 MiB, so every task can
have it. Some unwanted rows pass, more of them the more keys there are; the join
that follows removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 2048
BITS = 32768  # what one bitmap of Spark's bitmap functions holds


def key_marks(keys: DataFrame, key: str) -> DataFrame:
    """``part, marks``: at most ``PARTS`` rows, each a bitmap of 4 KiB."""
    place = F.pmod(F.xxhash64(key), F.lit(PARTS * BITS))
    return keys.groupBy((place % PARTS).alias("part")).agg(
        F.bitmap_construct_agg(F.floor(place / PARTS)).alias("marks")
    )


def only_marked(rows: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` was not marked."""
    place = F.pmod(F.xxhash64(key), F.lit(PARTS * BITS))
    bit = F.floor(place / PARTS)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = F.floor(byte.cast("int") / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(
        F.broadcast(marks), (F.col("part") == place % PARTS) & marked, "left_semi"
    )
