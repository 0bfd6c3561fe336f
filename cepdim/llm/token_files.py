"""Token ids of a corpus as compact files, written and read by many tasks.

A folder of token files holds two Parquet tables:

- ``frequencies``: how often each id occurs in the corpus, from which the one coding
  table of all blocks follows (:mod:`cepdim.llm.entropy`);
- ``blocks``: one row per block of about two million token ids: its documents and their
  lengths, its checkpoints with their checksums, and the encoded ids. ``part`` numbers the
  tasks that wrote; ``first`` counts the ids before the block in its part.

Files, and the blocks in them, are in ascending order of ``doc_id``. Every block can be
read alone, and from each of its checkpoints on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cepdim.llm.entropy import Block, Coder, slots_of
from cepdim.llm.storage import stored
from cepdim.llm.tokens import token_bytes, vocabulary_file
from cepdim.sources import paths

BLOCK_IDS = 1 << 21
BLOCK = pa.schema(
    [
        ("part", pa.int64()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("count", pa.int64()),
        ("lanes", pa.int64()),
        ("states", pa.binary()),
        ("word_counts", pa.list_(pa.int64())),
        ("checksums", pa.list_(pa.int64())),
        ("words", pa.binary()),
    ]
)
BLOCK_SCHEMA = (
    "part long, first long, doc_ids array<long>, lengths array<long>, count long, lanes long,"
    " states binary, word_counts array<long>, checksums array<long>, words binary"
)


def write_tokens(
    docs: DataFrame, folder: str, end: int, vocabulary: str | None = None
) -> None:
    """Writes the token ids of ``docs`` (doc_id, text), each closed by ``end``, to a new folder.

    A null or empty text is the closing id alone. Repeated rows are all written; null ids
    come first; other columns are ignored. A text of any length stays in one block.

    Texts are tokenized once, into a working table in the shared folder. Ids are counted
    over all of it, then it is sorted by ranges of ``doc_id`` and encoded block by block,
    so that a task holds one block at a time.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary_file(vocabulary)
        for batch in batches:
            ids = [_narrow(token_bytes(t.as_py(), path, end)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ids = texts.mapInArrow(tokenize, "doc_id long, ids binary")
    # Numbered, so that rows that share a doc_id can still go to different tasks.
    ids = stored(ids.withColumn("row", F.monotonically_increasing_id()), "token-ids", compression="zstd")

    frequencies = paths.join(folder, "frequencies")
    counts = ids.select("ids").mapInArrow(_count_ids, "id long, n long")
    counts.groupBy("id").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(frequencies)
    slots = _slots(spark, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, first = Coder(slots), TaskContext.get().partitionId(), 0
        for doc_ids, texts in _blocks(batches):
            block = coder.encode(np.concatenate(texts))
            row = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(t) for t in texts]}
            yield pa.RecordBatch.from_pylist([row | vars(block)], BLOCK)
            first += block.count

    in_order = ids.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    in_order.select("doc_id", "ids").mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(
        paths.join(folder, "blocks")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a folder of token files.

    ``start`` is the number of ids in all documents before it, ``ids`` its own as
    little-endian unsigned 32-bit integers. Each checkpoint's ids are tested against
    their checksum.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(paths.join(folder, "blocks"))
    # One row per task that wrote: the ids in all parts before.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("count").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    slots = _slots(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(slots)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                start, doc_ids, lengths = row.pop("start"), row.pop("doc_ids"), row.pop("lengths")
                ids = coder.decode(Block(**row)).astype("<u4", copy=False)
                ends = np.cumsum(lengths)
                texts = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(ends - lengths + start), pa.array(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))
    return placed.drop("part", "first", "before").mapInArrow(decode, "doc_id long, start long, ids binary")


def _narrow(ids: bytes) -> bytes:
    """A flag byte and the ids, as 16-bit integers where all fit, else as 32-bit ones."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _wide(ids: pa.BinaryScalar) -> np.ndarray:
    data = ids.as_buffer()
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in filter(len, batches):
        found = np.bincount(np.concatenate([_wide(t) for t in batch.column(0)]))
        counts, found = sorted((counts, found), key=len)
        found[: len(counts)] += counts
        counts = found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])


def _slots(spark: SparkSession, folder: str) -> np.ndarray:
    """The coding table, from one row per id: never more than the vocabulary has."""
    rows = spark.read.schema("id long, n long").parquet(paths.join(folder, "frequencies")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, dtype=np.int64)
    counts[rows["id"]] = rows["n"]
    return slots_of(counts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Runs of whole documents with about ``BLOCK_IDS`` ids."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(_wide(ids))
            size += len(texts[-1])
            if size >= BLOCK_IDS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts
