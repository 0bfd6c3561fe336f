"""Connected components of links between numbered rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.storage import stored

# So many links are joined within one task before nodes are compared across tasks.
TASK_LINKS = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that links between ``a`` and ``b`` join, and the smallest node each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        low, high = np.sort(root[ends], axis=0)
        apart = low < high
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _joined_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each node to the smallest one that it reaches within ``TASK_LINKS`` links."""

    def joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
        links = pd.concat(parts)
        nodes, roots = smallest_reached(links["a"].to_numpy(), links["b"].to_numpy())
        return pd.DataFrame({"high": nodes, "low": roots})[nodes != roots]

    held, size = [], 0
    for batch in batches:
        if held and size + len(batch) > TASK_LINKS:
            yield joined(held)
            held, size = [], 0
        held.append(batch)
        size += len(batch)
    if held:
        yield joined(held)


def _is_settled(links: DataFrame) -> bool:
    """True when every ``high`` has one ``low``, and no ``low`` is a ``high``."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(
        links.select("low", F.lit(0)).distinct()
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return roles.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``pairs`` (``a, b``); ``root`` is its smallest node.

    Each task first joins the links that it holds, which settles them all when one
    task can hold them. Otherwise two steps alternate until links form stars: larger
    neighbours, then smaller ones, are linked to the smallest neighbour. Both steps
    are a minimum per node and a join, so a node with very many links is aggregated
    before it moves. Self-links are ignored; no pairs give no rows.
    ``pairs`` are read twice.
    """
    pairs = pairs.where("a <> b").select("a", "b")
    tasks = pairs.count() // TASK_LINKS + 1
    links = stored(
        pairs.coalesce(tasks).mapInPandas(_joined_links, "high long, low long"), "links"
    )
    while tasks > 1 and not _is_settled(links):
        both = links.select(F.col("high").alias("x"), F.col("low").alias("y")).union(
            links.select("low", "high")
        )
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("z"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), "z").distinct()
        least = larger.groupBy("x").agg(F.min("z").alias("least"))
        smaller = larger.join(least, "x").where("z <> least").select("z", "least")
        links = stored(
            smaller.union(least.select("x", "least")).distinct().toDF("high", "low"), "links"
        )
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
