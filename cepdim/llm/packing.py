"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces have at most ``capacity`` different lengths,
so the fit is decided once on counts per length, which stay small at any
corpus size, and every piece then looks up its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.llm.storage import stored
from cepdim.llm.tokens import token_bytes, vocabulary_file

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
PLACE = "struct<sequence_id:bigint,offset:bigint>"

def tokenized_pieces(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document.

    Only documents longer than ``capacity`` tokens are cut. A null or empty text
    is one piece holding just the closing id.
    """

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        path = vocabulary_file(vocabulary)
        out = []
        for text in texts:
            ids = token_bytes(text, path, end=0)
            out.append(
                [
                    (i, at // 4, len(part) // 4, zlib.crc32(part))
                    for i, at in enumerate(range(0, len(ids), 4 * capacity))
                    for part in (ids[at : at + 4 * capacity],)
                ]
            )
        return pd.Series(out, dtype=object)

    pieces = docs.select("doc_id", F.explode(cut.asNondeterministic()("text")).alias("p"))
    return pieces.select("doc_id", "p.*")


@dataclass
class Placement:
    """Runs of equally long pieces and the equal sequences they go to, sorted by ``key``.

    Piece number ``n`` of length ``l`` belongs to the last run whose ``key`` is at
    most ``l << 44 | n``.
    """

    key: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 44) | number
        run = np.searchsorted(self.key, key, side="right") - 1
        within = key - self.key[run]
        sequence = self.first_sequence[run] + within // self.per_sequence[run]
        return sequence, self.offset[run] + within % self.per_sequence[run] * length


def best_fit(
    counts: dict[int, int],
    capacity: int,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4),
) -> Placement:
    """Places ``counts[length]`` pieces of each length, longest first.

    Each piece goes to the open sequence that keeps every capacity and is left
    with the smallest weighted residual norm. Sequences with equal contents are
    handled together, so the work depends on the number of lengths, not pieces.
    """
    full = np.array(
        [capacity, max_documents or capacity, max_attention or capacity**2], dtype=np.int64
    )
    weight = np.array(weights) / full.astype(float) ** 2
    left = np.empty((1024, 3), dtype=np.int64)  # open groups of equal sequences
    group = np.empty((1024, 2), dtype=np.int64)  # first sequence, how many
    n = made = 0
    runs = []

    def open_group(residual, first, count):
        nonlocal left, group, n
        if residual[0] <= 0 or residual[1] <= 0 or count <= 0:
            return
        if n == len(left):
            left, group = np.concatenate((left, left)), np.concatenate((group, group))
        left[n], group[n] = residual, (first, count)
        n += 1

    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        todo, number = counts[length], 0
        while todo:
            after = left[:n] - need
            fits = np.flatnonzero((after >= 0).all(axis=1))
            if len(fits):
                norms = (after[fits].astype(float) ** 2 * weight).sum(axis=1)
                g = int(fits[np.argmin(norms)])
                residual, (first, count) = left[g].copy(), group[g].copy()
                n -= 1
                left[g], group[g] = left[n], group[n]
            else:
                residual, first, count = full, made, None
            each = min(int((residual // need).min()), todo)
            took = todo // each if count is None else min(int(count), todo // each)
            if count is None:
                made += took
            else:
                open_group(residual, first + took, count - took)
            runs.append(((length << 44) | number, first, each, full[0] - residual[0]))
            open_group(residual - each * need, first, took)
            todo -= took * each
            number += took * each
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return Placement(*table.T)


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Pieces of a sequence follow each other without gaps.
    Repeated rows and null ids are packed like any others; columns besides
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    pieces = stored(
        tokenized_pieces(docs, capacity, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "pieces",
    ).withColumn("task", F.shiftright("row", 33))
    # Number the pieces of each length: within each writing task, then across tasks.
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placement = best_fit(counts, capacity, max_documents, max_attention)

    @F.pandas_udf(PLACE)
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = placement.of(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    in_task = Window.partitionBy("length", "task").orderBy("row")
    numbered = pieces.withColumn("number", F.row_number().over(in_task).cast("long") - 1).join(
        before, ["length", "task"]
    )
    return numbered.withColumn("place", place("length", F.col("number") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*"
    )
