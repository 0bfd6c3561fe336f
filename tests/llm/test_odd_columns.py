"""Operators that return the rows they were given keep columns of any name, and empty tables."""

from __future__ import annotations

import pytest

from cepdim.llm import mixing, near_texts, queries, secrets, shards

NAMES = ["rate", "_n", "_source", "_hash", "_part", "_id", "_node", "secrets", "score", "row", "n"]


@pytest.fixture
def documents(spark):
    # Texts made up for the test; the second holds something like a credential that opens nothing.
    texts = [f"{i} some quite ordinary words about river number {i}" for i in range(6)]
    texts[1] += " password=abcdef123456"
    rows = [(i, t, "en", "a", len(t), *[f"{n} {i}" for n in NAMES]) for i, t in enumerate(texts)]
    rows.append((6, None, None, None, None, *[None] * len(NAMES)))
    columns = ", ".join(f"{n} string" for n in NAMES)
    return spark.createDataFrame(
        [*rows, rows[0]], f"doc_id long, text string, lang string, source string, n_chars long, {columns}"
    )


OPERATORS = {
    "mix": lambda docs: mixing.mix_sources(docs, smoothing=1.0).drop("copy"),
    "shards": lambda docs: shards.assign_shards(docs, max_bytes=100).drop("shard"),
    "near copies": near_texts.drop_near_texts,
    "mask": secrets.mask_secrets,
    "masked pipeline stage": queries.mask_found_secrets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_of_any_name_stay(documents, name):
    rows = OPERATORS[name](documents)
    assert rows.columns == documents.columns
    known = {r.doc_id: tuple(r)[5:] for r in documents.collect()}
    got = rows.collect()
    assert got and all(tuple(r)[5:] == known[r.doc_id] for r in got)
    assert OPERATORS[name](documents.limit(0)).collect() == []


def test_quality_stage_keeps_columns_and_works_without_labels(spark, documents, workdir):
    documents.write.parquet(f"{workdir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    rows = queries.keep_good_documents(spark, documents, workdir)
    assert rows.columns == documents.columns
    assert sorted(map(str, rows.collect())) == sorted(map(str, documents.collect()))
