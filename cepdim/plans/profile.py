"""Profiling a table: which columns determine which others."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.sources.scratch import stored

# Hash values that a column's values are dealt to, for each bucket.
SLOTS = 64
FOUND = "rule int, first string, second string, row_count bigint, value_count bigint, kept bigint, most bigint"
FOUND_TYPES = {
    "rule": pa.int32(),
    "first": pa.string(),
    "second": pa.string(),
    **dict.fromkeys(("row_count", "value_count", "kept", "most"), pa.int64()),
}


def column_dependencies(df: DataFrame, bucket_rows: int = 50_000) -> DataFrame:
    """How many rows break each rule "these columns determine that one".

    A determinant is one column or two; a dependent is a column outside it. For each:
    ``row_count``, the rows without NULL in the determinant; ``value_count``, its distinct
    values; ``violations``, the fewest rows to leave out so that each of these values goes
    with one dependent value, NULL being a value. Rules without rows have zeros.

    Rows are dealt out once per column, in buckets of about ``bucket_rows``, so that rows
    with one value of it meet. All rules about that value are then counted in its bucket,
    and no row is shuffled once per rule. Values too frequent for a bucket are left out
    there; rules about them are counted by the buckets of their dependents.
    """
    names = df.columns
    width = len(names)
    columns = [f"c{i}" for i in range(width)]
    rules = [
        (d, c) for k in (1, 2) for d in combinations(range(width), k) for c in range(width) if c not in d
    ]
    buckets = df.count() // bucket_rows + 1
    texts = df.toDF(*columns).select(*[F.col(c).cast("string").alias(c) for c in columns])
    rows = texts.select("*", *[F.pmod(F.xxhash64(c), F.lit(SLOTS * buckets)).alias(f"s{c}") for c in columns])
    slots = F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"s{c}").alias("slot")) for i, c in enumerate(columns)])
    frequent = stored(
        rows.select(F.inline(slots)).groupBy("at", "slot").count().where(F.col("count") > bucket_rows // 8),
        "frequent-values",
    )
    for i, c in enumerate(columns):
        of_column = frequent.where(F.col("at") == i).select(F.col("slot").alias(f"s{c}"), F.lit(1 << i).alias(f"f{c}"))
        rows = rows.join(F.broadcast(of_column), f"s{c}", "left")
    # One bit for each column whose value is frequent.
    bits = reduce(lambda a, b: a + b, [F.coalesce(f"f{c}", F.lit(0)) for c in columns])
    rows = rows.withColumn("frequent", bits)

    homes = F.array(
        *[
            F.when(F.col(f"f{c}").isNull(), F.struct(F.lit(i).alias("home"), (F.col(f"s{c}") % buckets).alias("bucket")))
            for i, c in enumerate(columns)
        ]
    )
    dealt = rows.select("frequent", *columns, F.explode(F.array_compact(homes)).alias("to"))
    found = (
        dealt.select("frequent", *columns, "to.*")
        .groupBy("home", "bucket")
        .applyInArrow(lambda bucket: _count_rules(bucket, width, rules), FOUND)
    )

    # Where all values of a rule are frequent, few different rows are left to count.
    common = rows.select(
        "frequent", *[F.when(F.col(f"f{c}").isNotNull(), F.col(c)).alias(c) for c in columns]
    ).groupBy("frequent", *columns).count()
    listed = df.sparkSession.createDataFrame(
        [
            (r, d[0], d[-1], len(d), c, sum(1 << i for i in {*d, c}), ",".join(names[i] for i in d), names[c])
            for r, (d, c) in enumerate(rules)
        ],
        "rule int, a int, b int, width int, c int, needs int, determinant string, dependent string",
    )
    values = F.array(*columns)
    together = (
        common.join(F.broadcast(listed), F.col("frequent").bitwiseAND(F.col("needs")) == F.col("needs"))
        .select(
            "rule",
            F.get(values, F.col("a")).alias("first"),
            F.get(values, F.col("b")).alias("second"),
            F.get(values, F.col("c")).alias("value"),
            "count",
        )
        .where("first IS NOT NULL AND second IS NOT NULL")
        .groupBy("rule", "first", "second", "value")
        .agg(F.sum("count").alias("most"))
    )
    none = F.lit(None).cast("bigint")
    together = together.select(
        "rule", "first", "second", F.col("most").alias("row_count"), none.alias("value_count"), none.alias("kept"), "most"
    )
    by_rule = (
        found.union(together)
        .groupBy("rule", "first", "second")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.coalesce(F.sum("value_count"), F.lit(1)).alias("value_count"),
            F.coalesce(F.sum("kept"), F.max("most")).alias("kept"),
        )
        .groupBy("rule")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("value_count").alias("value_count"),
            F.sum(F.col("row_count") - F.col("kept")).alias("violations"),
        )
    )
    return listed.join(by_rule, "rule", "left").na.fill(0).select(
        "determinant", "dependent", "row_count", "value_count", "violations"
    )


def _count_rules(bucket: pa.Table, width: int, rules: list[tuple[tuple[int, ...], int]]) -> pa.Table:
    """What one bucket of one column, its home, says about the rules.

    A determinant's value is counted whole, as totals without ``first``, in the home of its
    first column that is not frequent there. If all are frequent, the homes of the dependent
    give the value's rows and ``most`` of its rows that share a dependent value.
    """
    home = bucket["home"][0].as_py()
    frequent = bucket["frequent"].to_numpy()
    coded = [bucket[f"c{i}"].combine_chunks().dictionary_encode() for i in range(width)]
    codes = [c.indices.fill_null(len(c.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64) for c in coded]
    sizes = [len(c.dictionary) + 1 for c in coded]
    schema = pa.schema(FOUND_TYPES)
    out = [schema.empty_table()]
    for determinant in dict.fromkeys(d for d, _ in rules):
        dependents = [c for d, c in rules if d == determinant and home in (*d, c)]
        own = home in determinant
        if not dependents:
            continue
        others = determinant[: determinant.index(home)] if own else determinant
        needs = sum(1 << i for i in others)
        keep = (frequent & needs) == needs
        for i in determinant:
            keep &= codes[i] != sizes[i] - 1
        if not keep.any():
            continue
        a, b = determinant[0], determinant[-1]
        _, at, value = np.unique(
            codes[a][keep] * sizes[b] + codes[b][keep], return_index=True, return_inverse=True
        )
        for c in dependents:
            pairs, n = np.unique(value * sizes[c] + codes[c][keep], return_counts=True)
            starts = np.searchsorted(pairs, np.arange(len(at)) * sizes[c])
            most = np.maximum.reduceat(n, starts)
            found = {"rule": np.full(1 if own else len(at), rules.index((determinant, c)))}
            if own:
                found |= {"row_count": [len(value)], "value_count": [len(at)], "kept": [most.sum()]}
            else:
                found |= {
                    name: coded[i].dictionary.take(pa.array(codes[i][keep][at]))
                    for name, i in (("first", a), ("second", b))
                }
                found |= {"row_count": np.add.reduceat(n, starts), "most": most}
            none = [None] * len(found["rule"])
            out.append(pa.table({name: found.get(name, none) for name in schema.names}, schema=schema))
    return pa.concat_tables(out)
