"""Periodic runs of words: stretches in which the same few words come again and again.

Found with a dictionary of basic factors. Factors are stretches of 1, 2, 4, ... words;
equal factors share a number, which for each length follows from the numbers of the two
halves. Where a factor comes again soon after itself, the distance is a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# Characters of text that one batch of results answers for.
BATCH_CHARS = 8 << 20


def periodic_runs(words: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """``start, length, period`` of every longest run, by start and period.

    ``words`` has one number per word, equal for equal words. In a run, words that are
    ``period`` apart are equal; no smaller period fits, and no neighbouring word extends it.
    Runs have ``least`` words or more and their period ``times`` (3 or more) times over.

    A run of period p is found at the first length of at least p. A factor of that length
    comes again after p words and not before, at every place of the run up to where the
    next one would end outside. These places form one stretch, which gives both ends of
    the run, so each run is found once. Factors that occur once are dropped: nothing that
    starts with them can come again.
    """
    n, size = len(words), 1
    at, names = np.arange(n), words
    found = [np.empty((0, 3), dtype=np.int64)]
    while len(at) > 1 and size < 2 * n / times:
        order = np.argsort(names, kind="stable")
        place = at[order]
        again = names[order[1:]] == names[order[:-1]]
        gap = np.diff(place)
        near = again & (gap <= size) & (gap > size // 2)
        if near.any():
            first, period = place[:-1][near], gap[near]
            by_place = np.argsort(first)
            first, period = first[by_place], period[by_place]
            breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0)) + 1
            begins, ends = np.append(0, breaks), np.append(breaks, len(first)) - 1
            length = first[ends] - first[begins] + period[begins] + size
            found.append(np.column_stack((first[begins], length, period[begins])))
        # Number the factors that come again, and join each to the one right after it.
        numbers = np.full(n + size, -1)
        several = np.append(again, False) | np.append(False, again)
        numbers[place[several]] = np.append(0, np.cumsum(~again))[several]
        at = np.flatnonzero((numbers[:n] >= 0) & (numbers[size:] >= 0))
        names = numbers[at] * n + numbers[at + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(text: str | None, least: int, times: int) -> tuple[np.ndarray, bytes]:
    """A text's runs, and its words without the repetitions, joined by single spaces."""
    words = (text or "").encode().split()
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = periodic_runs(numbers, least, times)
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document: its periodic runs and its text without them.

    Words are separated by ASCII white space. Of each run, ``collapsed`` keeps the first
    period; words are joined by one space. A null or empty text has no runs and an empty
    ``collapsed``. Every row is answered, repeated ones too; other columns are ignored. Time
    grows as n log² n with the words of a text, however often they repeat.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = [_text_runs(t.as_py(), least, times) for t in part.column(1)]
                ends = np.cumsum([0, *(len(runs) for runs, _ in found)])
                table = np.concatenate([runs for runs, _ in found])
                runs = pa.StructArray.from_arrays([*map(pa.array, table.T)], fields=list(_RUNS.value_type))
                columns = [
                    part.column(0),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                    pa.array([text for _, text in found], pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of rows with about ``BATCH_CHARS`` bytes of text each."""
    start = size = 0
    for i, text in enumerate(batch.column(1)):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= BATCH_CHARS:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most repetitions, and two checksums.

    ``start, length, period, exponent_milli`` describe the run with the greatest length
    in periods (ties: the first, then the shortest period), NULL without runs.
    ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text without repetitions.
    """
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform(
        "runs",
        lambda r: F.struct(
            (r["length"] / r["period"]).alias("exponent"),
            (-r["start"]).alias("early"),
            (-r["period"]).alias("short"),
            r["length"].alias("length"),
        ),
    )
    best = found.withColumn("best", F.array_max(ranked)).withColumn("lines", lines)
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.early")).alias("start"),
        "best.length",
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
