"""The corpus operators over a folder of tables, with the parameters used in production.

Each function takes a Spark session and the folder holding ``documents``,
``labels``, ``embeddings`` and ``pages`` (``<table>.parquet`` each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.llm import (
    licenses,
    mixing,
    near_texts,
    near_vectors,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    secrets,
    shards,
    token_files,
)
from cepdim.llm.storage import new_folder
from cepdim.sources import paths


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(paths.join(folder, f"{name}.parquet"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their number of near-duplicates and the component they belong to."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than their size, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"), smoothing=0.5)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the shard each belongs to; no shard holds more than 32 MiB of text."""
    return shards.shard_documents(table(spark, folder, "documents"), max_bytes=32 << 20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that mention a licence, with its family."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their quality counts and whether the rules keep them."""
    return quality_rules.judge_documents(table(spark, folder, "documents"))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their group of near-duplicates and the one row kept of each group."""
    return near_texts.near_text_groups(table(spark, folder, "documents"), least=0.8)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 2048 tokens."""
    return packing.pack_sequences(table(spark, folder, "documents"), capacity=2048)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a quality score learned from labels outside the held-out third."""
    return quality_classifier.quality_report(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(table(spark, folder, "pages"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as read back from compact token files: place, number, checksum."""
    files = new_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), files, end=1)
    return token_files.read_tokens(spark, files).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the quality classifier rejects; all columns stay."""
    labelled = quality_classifier.training_rows(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    whole = docs.select(F.struct("*").alias("row"), "text")
    scored = quality_classifier.score_quality(whole, quality_classifier.fit_voters(labelled))
    return scored.where("score >= 0.5").select("row.*")


def mask_found_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked and ``n_chars`` set to the new length."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
