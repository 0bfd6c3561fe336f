"""Near-duplicate embeddings by comparing all vectors of a label.

A large label is cut into blocks, and each pair of blocks is compared by a task
of its own. Both the copies of a vector and the work of a task grow with the
square root of the label's rows, so every link is found and none is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.components import connected_components
from cepdim.llm.storage import stored

CHUNK = 512
BLOCK = 2048


def unit_vectors(packed: pd.Series) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, dtype=np.float64) for v in packed])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _join(names: np.ndarray, own: np.ndarray, others: np.ndarray, linked: np.ndarray) -> None:
    """Gives linked positions, and all that share a name with them, one name in ``names``."""
    at, to = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(at, to)]
    old = names[own[at]], names[others[to]]
    if not len(at) or (old[0].min() == max(old[0].max(), old[1].max()) == old[1].min()):
        return
    left, right, top = *old, len(names)
    while True:
        least = np.minimum(left, np.where(linked, right, top).min(axis=1))
        other = np.minimum(right, np.where(linked, least[:, None], top).min(axis=0))
        if (least == left).all() and (other == right).all():
            break
        left, right = least, other
    before, after = np.concatenate(old), np.concatenate((left, right))
    renamed = np.arange(top)
    while (renamed[before] != renamed[after]).any():
        least = np.minimum(renamed[before], renamed[after])
        np.minimum.at(renamed, before, least)
        np.minimum.at(renamed, after, least)
    names[:] = renamed[names]


def _block_links(threshold: float):
    """Each row's number of links in a pair of blocks, and one row that they lead to."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("root", kind="stable")
        vectors, row = unit_vectors(part["vector"]), part["row"].to_numpy()
        root, block = part["root"].to_numpy(), part["block"].to_numpy()
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        own, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
        n, names = np.zeros(len(part), dtype=np.int64), np.arange(len(part))
        for i in range(0, len(own), CHUNK):
            a = own[i : i + CHUNK]
            for j in range(i if low == high else 0, len(others), CHUNK):
                b = others[j : j + CHUNK]
                linked = (vectors[a] @ vectors[b].T >= threshold) & (root[a, None] == root[b])
                if low == high:
                    linked &= a[:, None] < b
                if linked.any():
                    n[a] += linked.sum(axis=1)
                    n[b] += linked.sum(axis=0)
                    _join(names, a, b, linked)
        found = n > 0
        return pd.DataFrame({"row": row[found], "n": n[found], "to": row[names[found]]})

    return links


def _all_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """``row, n, to`` for linked rows of each pair of blocks.

    Labels of up to ``BLOCK`` rows share groups; larger ones are cut into
    blocks, and each pair of blocks is a group of its own.
    """
    rooted = vectors.withColumn("root", F.xxhash64("label", "size"))
    sizes = stored(rooted.groupBy("root").agg(F.count("*").alias("n")), "label-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = F.ceil(F.sqrt(F.col("n") / BLOCK))
    shared = F.pmod(F.xxhash64("root"), F.lit(-(-total // BLOCK) or 1))
    return (
        rooted.join(F.broadcast(sizes), "root")
        .withColumn("block", F.pmod(F.xxhash64("row"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("group", F.when(blocks == 1, shared).otherwise(F.col("root")))
        .withColumn("large", blocks > 1)
        .select("large", "size", "group", "low", "high", "block", "root", "row", "vector")
        .groupBy("large", "size", "group", "low", "high")
        .applyInPandas(_block_links(threshold), "row long, n long, to long")
    )


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest
    ``vec_id`` that links lead to. Vectors that are null, zero or hold a null or
    non-finite component, and those without a label, link with nothing. Repeated
    rows are vectors of their own and link with each other; a null id forms a
    component only with linked rows; other columns are ignored.
    """
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )

    @F.pandas_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        return rows.map(lambda v: np.asarray(v, dtype=np.float64).tobytes(), na_action="ignore")

    numbered = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            "label",
            F.when(usable, F.col("embedding")).alias("embedding"),
        ),
        "vectors",
    )
    usable_rows = numbered.where("embedding is not null").select(
        "row", "label", F.size("embedding").alias("size"), pack("embedding").alias("vector")
    )

    links = stored(_all_links(usable_rows, threshold), "vector-links")
    counts = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    members = stored(
        connected_components(links.select(F.col("row").alias("a"), F.col("to").alias("b")))
        .withColumnRenamed("node", "row"),
        "components",
    )
    linked = numbered.select("row", "vec_id").join(members, "row")
    names = linked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = members.join(counts, "row").join(names, "root").drop("root")
    component = F.coalesce("component_id", "vec_id")
    return numbered.join(found, "row", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
