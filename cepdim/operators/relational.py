"""Generic relational operators: lookups, anti joins, de-duplication, ranking.

They take column names, know nothing of the postal schema and are written
with the DataFrame API only, so Catalyst chooses join strategies and AQE can
re-plan them (broadcast when a side proves small at runtime, split skewed
partitions otherwise).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cepdim.functions.text import fold

EXACT = "exact"
FOLDED = "folded"


def _check_compare(compare: str) -> str:
    if compare not in (EXACT, FOLDED):
        raise ValueError(f"compare must be {EXACT!r} or {FOLDED!r}, not {compare!r}")
    return compare


def comparison_key(c: Column | str, compare: str) -> Column:
    """The value a text key is compared by: itself, or :func:`fold` of it."""
    col = F.col(c) if isinstance(c, str) else c
    return fold(col) if _check_compare(compare) == FOLDED else col


def with_code(df: DataFrame, key: str = "cep") -> DataFrame:
    """Keeps rows whose key is not NULL; '' stays."""
    return df.where(F.col(key).isNotNull())


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    folded: Iterable[str] = (),
) -> DataFrame:
    """Left lookup: adds ``take`` columns of every matching ``lookup`` row.

    ``on`` maps columns of ``df`` to columns of ``lookup``; keys listed in
    ``folded`` (by their ``df`` name) compare with :func:`fold`, the others
    exactly. A NULL key matches nothing. Several matches give several rows
    and a miss gives NULLs, as a SQL left join does.
    """
    folded = set(folded)
    pairs = list(on.items())
    left_keys = [f"__lk{i}" for i in range(len(pairs))]
    right_keys = [f"__rk{i}" for i in range(len(pairs))]

    def key(c: str, left_name: str) -> Column:
        return fold(F.col(c)) if left_name in folded else F.col(c)

    # NULL keys never satisfy the equality; Spark adds the NOT NULL filters
    # on both sides of an equi-join itself.
    right = lookup.select(
        *[key(r, l).alias(k) for (l, r), k in zip(pairs, right_keys)],
        *[F.col(src).alias(out) for out, src in take.items()],
    )
    left = df.select("*", *[key(l, l).alias(k) for (l, _), k in zip(pairs, left_keys)])
    cond = [left[lk] == right[rk] for lk, rk in zip(left_keys, right_keys)]
    keep = [left[c] for c in df.columns] + [right[out] for out in take]
    return left.join(right, cond, "left").select(*keep)


def exclude_covered(
    df: DataFrame,
    covering: DataFrame,
    key: str = "cep",
    covering_key: str = "cep",
    compare: str = FOLDED,
) -> DataFrame:
    """Rows of ``df`` whose key no row of ``covering`` has.

    A NULL key on either side matches nothing, so NULL keys of ``df`` pass;
    filter them first with :func:`with_code` where they must go.

    The covering keys are made distinct first, so a key that very many covering rows
    share is one row in the join. The join is an outer one because Catalyst copies an
    anti join, with all covering keys, into every branch of a union.
    """
    k = "__code"
    left = df.select("*", comparison_key(key, compare).alias(k))
    codes = covering.select(comparison_key(covering_key, compare).alias(k)).where(F.col(k).isNotNull())
    covered = scatter(codes, k).distinct().withColumn("__covered", F.lit(True))
    return left.join(covered, k, "left").where(F.col("__covered").isNull()).select(*df.columns)


def scatter(df: DataFrame, *keys: Column | str) -> DataFrame:
    """The same rows, those with equal keys together, in all of the session's shuffle partitions.

    Spark merges partitions until they hold some 64 compressed MB, which may be millions
    of short rows for one task to sort or hash. It leaves a requested number as it is.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys)


def spread(df: DataFrame) -> DataFrame:
    """The same rows, dealt out in partitions of limited size.

    A partition that one frequent row fills is split, so equal rows need not meet.
    """
    dealt = df.withColumn("__dealt", F.hash(*df.columns)).hint("rebalance", "__dealt")
    return dealt.select(*df.columns)


def distinct_rows(
    df: DataFrame, compare: str = FOLDED, columns: Sequence[str] | None = None
) -> DataFrame:
    """Removes repeated rows; NULLs compare equal.

    ``exact`` compares bytes. ``folded`` compares text columns with
    :func:`fold` and keeps, of each group, the row that sorts first byte-wise,
    comparing columns in order, so the surviving spelling is deterministic.
    Both are aggregations with a map-side partial step, so a value repeated
    in a third of all rows is collapsed before the shuffle.

    The partial step of ``exact`` keeps distinct rows in memory, and a task may
    read one very large file, so its rows are dealt out first.
    """
    columns = list(columns or df.columns)
    if _check_compare(compare) == EXACT:
        return spread(df.select(*columns)).distinct()
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    keys = [(fold(c) if c in text else F.col(c)).alias(f"__g{i}") for i, c in enumerate(columns)]
    first = F.min(F.struct(*[F.col(c) for c in columns])).alias("__first")
    return df.groupBy(*keys).agg(first).select(
        *[F.col(f"__first.{c}").alias(c) for c in columns]
    )


def union_distinct(*dfs: DataFrame, compare: str = FOLDED) -> DataFrame:
    """Set union by column name, then :func:`distinct_rows`."""
    if not dfs:
        raise ValueError("union_distinct needs at least one DataFrame")
    merged = reduce(lambda a, b: a.unionByName(b), dfs)
    return distinct_rows(merged, compare)


def keep_top_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Rows of rank 1 per partition, ties kept (``RANK() ... = 1``).

    Ordering follows Spark's window defaults: ascending puts NULLs first,
    descending puts them last. Partition keys group NULLs together.

    Rank 1 is exactly the set of rows whose ordering value equals the best
    value of their partition, so this is an aggregate (with a map-side
    partial step) joined back on equality instead of a window: a partition
    holding a third of all rows is never sorted inside one task, and AQE can
    split it in the join.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    best = F.max(order) if descending else F.min(order)
    parts = list(partition_by)
    tops = df.groupBy(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(parts)]).agg(
        best.alias("__best")
    )
    cond = [df[c].eqNullSafe(tops[f"__p{i}"]) for i, c in enumerate(parts)]
    cond.append(order.eqNullSafe(tops["__best"]))
    return df.join(tops, cond, "inner").select(*[df[c] for c in df.columns])
