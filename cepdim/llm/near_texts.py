"""Near-duplicate documents by order MinHash and banded alignment.

Several hash functions each pick the few smallest five-word runs of a document,
numbered by occurrence, and keep them in text order. Equal picks mark candidates
whose texts are alike in content and order. Candidates are then aligned: runs of
five words that both texts have in the same order, over all their runs, must
make up the asked similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.alignment import common_in_order, label_occurrences
from cepdim.llm.components import connected_components
from cepdim.llm.marks import key_marks, only_marked
from cepdim.llm.storage import stored
from cepdim.llm.words import mix, shingle_hashes, text_parts, word_hashes

RUN_WORDS = 5
SKETCHES = 20
PICKS = 3
WINDOW = 500
# Bands of more texts than this are compared in blocks.
BLOCK = 250
PARTNERS = 3
# Sketches of texts at the asked similarity agree in at least this part of it, in 999 of 1000 cases.
AGREEMENT = 0.82
# Where fine sketches decide afterwards, coarse ones only rule out what is clearly apart.
LOOSE_AGREEMENT = 0.75
# As AGREEMENT, for fine sketches, which hold one run in each of this many ranges of hashes.
FINE_RANGES = 512
FINE_AGREEMENT = 0.93

# Stands for a null id, after all others.
_NO_ID = 2**63 - 1

_SALTS = np.random.default_rng(11).integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64)
_FACTORS = np.random.default_rng(12).integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64) | np.uint64(1)


def text_runs(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's five-word runs in order, copies of a run numbered."""
    words, starts = word_hashes(texts)
    return [
        label_occurrences(runs) if len(runs) else runs
        for runs in (
            shingle_hashes(words[a:b], RUN_WORDS) for a, b in zip(starts[:-1], starts[1:])
        )
    ]


def order_sketch(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per hash function: the smallest runs' values, and one hash of them in text order."""
    values = (runs ^ _SALTS) * _FACTORS
    picks = min(PICKS, len(runs))
    at = np.argpartition(values, picks - 1, axis=1)[:, :picks]
    at.sort(axis=1)
    ordered = runs[at]
    band = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(picks):
        band = mix(band + ordered[:, i])
    # The low byte of each pick is enough to see how far two sketches agree.
    sketch = np.zeros((SKETCHES, PICKS), dtype=np.uint8)
    sketch[:, :picks] = np.sort(np.take_along_axis(values, at, axis=1), axis=1) >> np.uint64(24)
    return sketch, band


def fine_sketch(runs: np.ndarray) -> np.ndarray:
    """A byte of the smallest run in each range of hashes, from 1 on; 0 where a range is empty."""
    ordered = np.sort(runs)
    ranges, first = np.unique(ordered // np.uint64(2**64 // FINE_RANGES), return_index=True)
    sketch = np.zeros(FINE_RANGES, dtype=np.uint8)
    sketch[ranges.astype(np.int64)] = ordered[first] % np.uint64(255) + np.uint64(1)
    return sketch


def _fine_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of ranges filled in either sketch that hold the same run in both, row by row."""
    filled = (a | b) > 0
    return ((a == b) & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs aligned in order over all runs of both texts; below ``least`` it may read lower.

    Texts at least that similar insert and delete few runs in total, which bounds
    how far aligned runs can lie from the diagonal.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(a) + len(b)
    shared = len(common_in_order(a, b, band=int(both * (1 - 2 * least / (1 + least))) + 1)[0])
    return shared / (both - shared)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in text_parts(batch["text"], rows=1000):
            # Texts of punctuation alone have no runs, and no sketch.
            runs = zip(batch["node"][place].to_pylist(), text_runs(batch["text"][place]))
            sketches = [(node, *order_sketch(own)) for node, own in runs if len(own)]
            columns = [
                pa.array([node for node, _, _ in sketches], pa.int64()),
                pa.array([sketch.tobytes() for _, sketch, _ in sketches], pa.binary()),
                pa.array([bands.astype(np.int64) for _, _, bands in sketches], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "sketch", "bands"])


def _agreement(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The share of each row's picks that each of the others has for the same hash function."""
    by_hash = others.reshape(len(others), -1, PICKS)
    has = np.zeros((len(rows), len(others), rows.shape[1]), dtype=bool)
    for turn in range(PICKS):
        has |= rows[:, None] == np.roll(by_hash, turn, axis=2).reshape(others.shape)
    return has.sum(axis=2, dtype=np.uint8) / np.float32(rows.shape[1])


def _best_pairs(alike: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column numbers of each row's most alike columns, and of its first alike one.

    The most alike are surest to align; the first ties distant parts of a large group.
    """
    rows = np.arange(len(alike))
    for turn in range(PARTNERS):
        if turn == PARTNERS - 1:
            alike = (alike >= least).astype(np.float32)
        best = alike.argmax(axis=1)
        good = np.flatnonzero(alike[rows, best] >= least)
        yield good, best[good]
        alike[rows, best] = 0


def _likely_pairs(least: float):
    """Pairs of rows of a band whose sketches agree most, from rows sorted by band.

    Each row is compared with the ``WINDOW`` rows before it, which joins most of
    a group at a cost that does not grow with the group.
    """

    def pairs_of(nodes, sketches, known: int) -> Iterator[tuple[int, int]]:
        for at in range(known, len(nodes), 64):
            end, first = min(at + 64, len(nodes)), max(0, at - WINDOW)
            alike = _agreement(sketches[at:end], sketches[first:end])
            later = np.arange(first, end) >= np.arange(at, end)[:, None]
            alike[later | (nodes[at:end, None] == nodes[None, first:end])] = 0
            for a, b in _best_pairs(alike, AGREEMENT * least):
                yield from zip(nodes[at + a].tolist(), nodes[first + b].tolist())

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tail = None, None
        for batch in batches:
            if batch.empty:
                continue
            bands = batch["band"].to_numpy()
            columns = (
                batch["node"].to_numpy(),
                np.stack([np.frombuffer(s, dtype=np.uint8) for s in batch["sketch"]]),
            )
            edges = np.flatnonzero(np.diff(bands)) + 1
            found = set()
            for a, b in zip([0, *edges], [*edges, len(bands)]):
                own, known = [c[a:b] for c in columns], 0
                if bands[a] == last:
                    known = len(tail[0])
                    own = [np.concatenate(both) for both in zip(tail, own)]
                if len(own[0]) > 1:
                    found.update(pairs_of(*own, known))
            last, tail = bands[-1], [c[-WINDOW:] for c in own]
            yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return pairs


def _pairs_apart(least: float, best: bool):
    """Pairs of texts of different groups whose sketches agree, from rows sorted by block pair.

    Every row of one block is compared with every row of the other. With ``best``,
    only the most alike partner of each row is given; without it, all pairs are,
    each in the first band that both texts have.
    """
    coarse = SKETCHES * PICKS

    def alike_rows(own: pd.DataFrame, others: pd.DataFrame, once: bool):
        """Positions and agreement of alike rows, both sorted by root; ``once`` if they are the same."""
        roots, other_roots = own["root"].to_numpy(), others["root"].to_numpy()
        sketches, other_sketches = (
            np.frombuffer(b"".join(x["sketch"]), dtype=np.uint8).reshape(len(x), -1)
            for x in (own, others)
        )
        for at in range(0, len(own), 64):
            part = roots[at : at + 64]
            far = other_roots < part[-1]
            if not once:
                far |= other_roots > part[0]
            far = np.flatnonzero(far)
            for first in range(0, len(far), WINDOW):
                near = far[first : first + WINDOW]
                alike = _agreement(sketches[at : at + 64, :coarse], other_sketches[near, :coarse])
                apart = (np.greater if once else np.not_equal)(part[:, None], other_roots[near])
                a, b = np.nonzero((alike >= LOOSE_AGREEMENT * least) & apart)
                a, b = at + a, near[b]
                fine = _fine_agreement(sketches[a, coarse:], other_sketches[b, coarse:])
                good = fine >= FINE_AGREEMENT * least
                yield a[good], b[good], fine[good]

    def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
        once = rows["low"].iloc[0] == rows["high"].iloc[0]
        own = rows if once else rows[rows["block"] == rows["low"]]
        others = rows if once else rows[rows["block"] == rows["high"]]
        found = list(alike_rows(own, others, once)) if len(own) and len(others) else []
        if not found:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b, fine = map(np.concatenate, zip(*found))
        left, right = own["node"].to_numpy()[a], others["node"].to_numpy()[b]
        if best:
            pairs = pd.DataFrame({"a": left, "b": right, "fine": fine})
            both = pd.concat([pairs, pairs.rename(columns={"a": "b", "b": "a"})])
            return both.sort_values("fine", ascending=False).drop_duplicates("a")[["a", "b"]]
        bands, other_bands = (np.stack(x["bands"].to_numpy()) for x in (own, others))
        shared = (bands[a] == other_bands[b]).argmax(axis=1)
        first = bands[a, shared] == rows["band"].iloc[0]
        return pd.DataFrame({"a": left[first], "b": right[first]})

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = []
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[["band", "low", "high"]].to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if rest and (rest[-1][["band", "low", "high"]].iloc[-1].to_numpy() != keys[0]).any():
                edges = np.concatenate(([0], edges))
            start = 0
            for edge in edges:
                yield pairs_of(pd.concat([*rest, batch.iloc[start:edge]]))
                rest, start = [], edge
            rest.append(batch.iloc[start:])
        if rest:
            yield pairs_of(pd.concat(rest))

    return pairs


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in text_parts(batch["text"], rows=1000):
            runs = text_runs(batch["text"][place])
            columns = [
                batch["_node"][place],
                pa.array([r.tobytes() for r in runs]),
                pa.array([fine_sketch(r).tobytes() for r in runs]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "runs", "fine"])


def _aligned_pairs(least: float):
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [
                similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), least) >= least
                for a, b in zip(batch["runs_a"], batch["runs_b"])
            ]
            yield batch.loc[near, ["a", "b"]]

    return aligned


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_node``, one number per worded text, and ``_id``, null ids last."""
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return docs.withColumns(
        {"_node": F.when(worded, F.xxhash64("text")), "_id": F.coalesce("doc_id", F.lit(_NO_ID))}
    )


def _sketches(worded: DataFrame) -> DataFrame:
    """``node, sketch, bands`` of each text."""
    return stored(
        worded.select(F.col("_node").alias("node"), "text")
        .mapInArrow(_sketch_batches, "node long, sketch binary, bands array<long>")
        .dropDuplicates(["node"]),
        "sketches",
    )


def _shared_bands(sketches: DataFrame) -> DataFrame:
    """``band, near, node, sketch``: texts by each pick that another text has too."""
    bands = sketches.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    # Within a band, rows are sorted by another sketch value, so similar texts lie close.
    near = F.element_at("bands", F.pmod("band", F.lit(SKETCHES)).cast("int") + 1)
    return stored(
        bands.join(shared, "band")
        .join(sketches, "node")
        .select("band", near.alias("near"), "node", "sketch"),
        "bands",
    )


def _runs_of(nodes: DataFrame, worded: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node, runs, fine`` for each of ``nodes``: its hashed runs and their fine sketch."""
    # One row per text is chosen before any text moves, so very common texts move once.
    chosen = stored(nodes.toDF("_node").distinct().join(firsts, "_node"), "wanted-texts")
    return stored(
        only_marked(worded, key_marks(chosen, "_node"), "_node")
        .join(chosen, ["_node", "_id"])
        .select("_node", "text")
        .dropDuplicates(["_node"])
        .mapInArrow(_run_batches, "node long, runs binary, fine binary"),
        "text-runs",
    )


def _text_groups(worded: DataFrame, firsts: DataFrame, least: float) -> DataFrame:
    """``node, root`` for texts that align with another one, directly or through others."""
    sketches = _sketches(worded)
    places = _shared_bands(sketches)
    runs = _runs_of(places.select("node"), worded, firsts)

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def aligned(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(runs.select(F.col("node").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(runs.select(F.col("node").alias("b"), F.col("runs").alias("runs_b")), "b")
            .mapInPandas(_aligned_pairs(least), "a long, b long"),
            "near-pairs",
        )

    def apart(groups: DataFrame, more_than: int, best: bool) -> DataFrame:
        """Likely pairs across groups, in bands of more than so many texts."""
        grouped = places.drop("near").join(groups, "node", "left")
        grouped = grouped.withColumn("root", F.coalesce("root", "node"))
        bands = grouped.groupBy("band").agg(
            F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n")
        )
        # Copies of a row and the work of one task both grow with the square root of its band.
        blocks = F.ceil(F.sqrt(F.col("n") / BLOCK))
        mixed = bands.where((F.col("least") < F.col("most")) & (F.col("n") > more_than))
        details = runs.select("node", "fine").join(sketches.select("node", "bands"), "node")
        keys = ["band", "low", "high"]
        return ordered(
            grouped.join(mixed.select("band", blocks.alias("blocks")), "band")
            .join(details, "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(
                "band",
                F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"),
                "block",
                "root",
                "node",
                F.concat("sketch", "fine").alias("sketch"),
                "bands",
            )
            .repartition(*keys)
            .sortWithinPartitions(*keys, "root")
            .mapInPandas(_pairs_apart(least, best), "a long, b long")
        )

    # The best partners of each text make up nearly all groups: first those nearby in the
    # sort order, then those anywhere in a large band. What is left to compare are pairs
    # across groups, which are few however large a group is.
    order = ["band", "near", "node"]
    tried = stored(
        ordered(
            places.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .select("band", "node", "sketch")
            .mapInPandas(_likely_pairs(least), "a long, b long")
        ),
        "likely-pairs",
    )
    groups = stored(connected_components(aligned(tried)), "text-groups")
    for more_than, best in ((WINDOW, True), (0, False)):
        rest = apart(groups, more_than, best).join(tried, ["a", "b"], "left_anti")
        rest = stored(rest, "likely-pairs")
        more = aligned(rest)
        if not more.isEmpty():
            tried = tried.union(rest)
            # Groups found so far stand for their links.
            groups = stored(connected_components(groups.toDF("a", "b").union(more)), "text-groups")
    return groups


def _grouped_rows(docs: DataFrame, least: float) -> DataFrame:
    """``_node, _id, n, group_id, first``: each worded row once, with its number of copies."""
    worded = _keyed(docs.select("doc_id", "text")).where("_node is not null")
    copies = stored(worded.groupBy("_node", "_id").agg(F.count("*").alias("n")), "text-rows")
    firsts = copies.groupBy("_node").agg(F.min("_id").alias("_id"))
    roots = _text_groups(worded, firsts, least)
    grouped = firsts.join(roots.withColumnRenamed("node", "_node"), "_node", "left").withColumn(
        "root", F.coalesce("root", "_node")
    )
    names = grouped.groupBy("root").agg(F.min(F.struct("_id", "_node")).alias("best"))
    named = grouped.join(names, "root").select("_node", "best")
    return copies.join(named, "_node").select(
        "_node",
        "_id",
        "n",
        F.nullif(F.col("best._id"), F.lit(_NO_ID)).alias("group_id"),
        (F.struct("_id", "_node") == F.col("best")).alias("first"),
    )


def near_text_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, group_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are near-duplicates when at least ``least`` of their five-word runs
    align; case and punctuation do not count. Links join transitively, and
    ``group_id`` is the smallest id of a group. ``kept`` marks one row of each
    group, also among repeated rows. Equal texts always share a group. Null
    texts, and texts of white space alone, are groups of their own. Other columns
    are ignored.
    """
    rows = stored(_grouped_rows(docs, least), "grouped-texts")
    once = rows.select(F.nullif("_id", F.lit(_NO_ID)).alias("doc_id"), "group_id", "first", "n")
    worded = once.select("doc_id", "group_id", F.col("first").alias("kept")).union(
        once.where("n > 1")
        .withColumn("copy", F.explode(F.sequence(F.lit(2).cast("long"), F.col("n"))))
        .select("doc_id", "group_id", F.lit(False))
    )
    wordless = _keyed(docs.select("doc_id", "text")).where("_node is null")
    return worded.union(wordless.select("doc_id", "doc_id", F.lit(True)))


def drop_near_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates (see ``near_text_groups``).

    All columns stay as they are, whatever their names.
    """
    rows = stored(_grouped_rows(docs, least), "grouped-texts")
    dropped = rows.where("not first").select("_node", "_id")
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    kept = _keyed(whole).drop("doc_id", "text").join(dropped, ["_node", "_id"], "left_anti")
    repeated = stored(rows.where("first and n > 1").select("_node", "_id"), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, ["_node", "_id"]).dropDuplicates(["_node", "_id"])
        kept = kept.join(repeated, ["_node", "_id"], "left_anti").unionByName(once)
    return kept.select("row.*")
