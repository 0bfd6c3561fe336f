"""Text quality by the votes of the most similar labelled documents.

A document is described by its two-byte sequences and by how often its words
repeat, weighted by rarity and reduced to a few latent dimensions. The labelled
sample is small enough to send to every task, which compares it with each
document exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.words import text_parts, word_hashes

PAIRS = 2048
REPEATS = 16
TERMS = PAIRS + REPEATS + 1
BLOCK = 500
# Labelled documents that vote at most.
MAX_EXAMPLES = 6000

_PAIR_TERM = (
    np.arange(65536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 11)
).astype(np.int64)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """One row of term frequencies per text.

    Terms are byte pairs (hashed), then words by how often they have occurred
    before in the text, then one term that every text has, so that empty texts
    have a direction too. Each kind is scaled to its own total.
    """
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    words, starts = word_hashes(texts, fold=False)
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8).astype(np.int64)
        if len(data) > 1:
            pairs = np.bincount(_PAIR_TERM[data[:-1] * 256 + data[1:]], minlength=PAIRS)
            out[i, :PAIRS] = pairs / (len(data) - 1)
        own = words[starts[i] : starts[i + 1]]
        if len(own):
            again = own[1:] == own[:-1]
            counts = np.unique(own, return_counts=True)[1]
            rank = np.minimum(np.log2(counts).astype(int), REPEATS - 2)
            out[i, PAIRS : PAIRS + REPEATS - 1] = (
                np.bincount(rank, weights=counts, minlength=REPEATS - 1) / len(own)
            )
            out[i, PAIRS + REPEATS - 1] = again.sum() / len(own)
    out[:, -1] = 0.05
    return np.sqrt(out)


@dataclass
class Voters:
    """Labelled documents as latent vectors, and how to bring others into that space."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, frequencies: np.ndarray) -> np.ndarray:
        vectors = (frequencies * self.rarity) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by similarity."""
        out = np.full(len(texts), 0.5)
        for part in text_parts(texts, rows=BLOCK) if len(self.labels) else ():
            block = self.latent(term_frequencies(texts[part]))
            cosine = block @ self.vectors.T
            k = min(self.neighbours, cosine.shape[1])
            nearest = np.argpartition(cosine, -k, axis=1)[:, -k:]
            near = np.take_along_axis(cosine, nearest, axis=1).astype(np.float64)
            # Distances shrink to nothing next to a copy, so its vote decides.
            weight = 1.0 / (1.0001 - np.clip(near, -1, 1))
            out[part] = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return np.clip(out, 0.0, 1.0)


def fit_voters(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    neighbours: int = 15,
) -> Voters:
    """Learns from ``labelled`` (``doc_id, text, label`` 0 or 1).

    At most ``max_examples`` documents vote, chosen by a hash of their id, which
    bounds what the driver and each task hold. Rows without text or label are
    left out. When no labelled row is left, nobody votes and every score is 0.5.
    """

    @F.arrow_udf("binary")
    def frequencies(texts: pa.Array) -> pa.Array:
        parts = (term_frequencies(texts[p]).astype(np.float16) for p in text_parts(texts, rows=BLOCK))
        return pa.array([row.tobytes() for part in parts for row in part], pa.binary())

    sample = (
        labelled.where("text is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text", "label")
        .limit(max_examples)
    )
    rows = sample.select(frequencies("text").alias("f"), "label").toPandas()
    if rows.empty:
        nothing = np.zeros((TERMS, 0), dtype=np.float32)
        return Voters(np.ones(TERMS, dtype=np.float32), nothing, nothing.T, np.empty(0), neighbours)
    terms = np.stack([np.frombuffer(f, dtype=np.float16) for f in rows["f"]]).astype(np.float32)
    rarity = (1 + np.log(len(terms) / (1 + (terms > 0).sum(0)))).clip(1).astype(np.float32)
    weighted = terms * rarity
    _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions], dtype=np.float32)
    voters = Voters(rarity, axes, None, rows["label"].to_numpy(np.float64), neighbours)
    voters.vectors = voters.latent(terms)
    return voters


def score_quality(docs: DataFrame, voters: Voters, text: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1, higher where label 1 is likelier.

    Only the text decides. Null texts count as empty; equal texts get equal
    scores; other columns stay, and a column named ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(texts))

    return docs.withColumn("score", score.asNondeterministic()(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """True for the third of ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_rows(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """``doc_id, text, label`` of labelled documents outside the held-out third.

    An id with several labels counts when they agree. At most ``max_examples`` ids are
    taken, by a hash of the id. They are chosen before any text is read, so that only
    their texts move.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other")
        .drop("other")
    )
    has_text = docs.where("text is not null").select("doc_id")
    chosen = (
        agreed.where("label in (0, 1)")
        .join(has_text, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_report(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    voters = fit_voters(training_rows(docs, labels), **fit)
    return score_quality(docs.select("doc_id", "text"), voters).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
