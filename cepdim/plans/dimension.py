"""The published dimension: tokens, cleaning, and comparing with what is published.

The published rows are the merged addresses with ``cep`` renamed ``codigo``
and a salted street token ``rua_hash``, in this order:

1. the token is taken from ``rua`` after ';' became ',' (the merge did that)
   and before quotes are removed; '' and NULL get no token;
2. every '"' is removed from every text column;
3. any text that is then '' becomes NULL.

So 'Rua "A", 1' publishes as 'Rua A, 1' with the quoted form's token. The
token is the only Python step (an Arrow-batched UDF); everything else stays
in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.text import (
    DELIMITER,
    empty_to_null,
    has_line_break,
    replace_delimiter,
    street_label,
    strip_quotes,
)
from cepdim.functions.token import pseudonymize, street_token
from cepdim.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA

Tables = Mapping[str, DataFrame]

TEXT_COLUMNS = tuple(f.name for f in DIMENSION_SCHEMA.fields if f.dataType.typeName() == "string")


def to_dimension(df: DataFrame) -> DataFrame:
    """The eight dimension columns in order, ``cep`` renamed ``codigo``."""
    return df.select(
        *[F.col("cep" if c == "codigo" else c).alias(c) for c in DIMENSION_COLUMNS]
    )


def build_dimension(addresses: DataFrame, salt: str) -> DataFrame:
    """Published rows from merged addresses: one per address row, repeats kept."""
    return _cleaned(to_dimension(pseudonymize(addresses, "rua", salt, out="rua_hash")))


def published_addresses(addresses: DataFrame) -> DataFrame:
    """The published rows without their token, for comparisons that need no salt."""
    return _cleaned(addresses.withColumnRenamed("cep", "codigo"))


def _cleaned(df: DataFrame) -> DataFrame:
    """Quotes removed from every text column, and empty text made NULL."""
    return df.select(
        *[
            (empty_to_null(strip_quotes(c)) if c in TEXT_COLUMNS else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def rekeyed_tokens(old: DataFrame, new: DataFrame) -> DataFrame:
    """Published street tokens and those that the same street text has in ``new``.

    ``old`` may have been made with a salt that is no longer known: rows meet by their
    street text, byte for byte. Streets that differ only in quotes are published alike
    with different tokens, so an old token may have several new ones; one whose text
    ``new`` lacks has NULL.
    """
    hashed = F.col("rua").isNotNull() & F.col("rua_hash").isNotNull()
    before = old.where(hashed).select("rua", F.col("rua_hash").alias("old_hash")).distinct()
    now = new.where(hashed).select("rua", F.col("rua_hash").alias("new_hash")).distinct()
    tokens = before.join(now, "rua", "left").groupBy("old_hash").agg(
        F.collect_set("new_hash").alias("new")
    )
    return tokens.select("old_hash", F.explode_outer("new").alias("new_hash"))


def street_label_tokens(tables: Tables, salt: str) -> DataFrame:
    """The token of every distinct street label ('type name', ';' made ',').

    Labels are de-duplicated before hashing, so each is hashed once.
    """
    labels = (
        tables["log_logradouro"]
        .select(replace_delimiter(street_label("tlo_tx", "log_no")).alias("rua"))
        .distinct()
    )
    return labels.withColumn("rua_hash", street_token("rua", salt))


def token_mismatches(dimension: DataFrame, salt: str) -> DataFrame:
    """Published (rua, rua_hash) pairs checked against tokens made with ``salt``.

    ``matches`` is true only when the published token equals the recomputed
    one. Streets that lost their quotes on publishing fail legitimately.
    """
    pairs = dimension.where(F.col("rua").isNotNull()).select("rua", "rua_hash").distinct()
    checked = pairs.withColumn("expected", street_token("rua", salt, empty_as_null=False))
    return checked.withColumn(
        "matches", F.coalesce(F.col("rua_hash") == F.col("expected"), F.lit(False))
    )


def dimension_change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``old`` and ``new``.

    Rows compare on all columns, NULL equal to NULL. Removing ``old_count -
    new_count`` copies where positive and adding the rest turns old into new.
    One union and one aggregation (partial counts before the shuffle).
    """
    cols = list(DIMENSION_COLUMNS)
    tagged = old.select(*cols, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        new.select(*cols, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    counts = tagged.groupBy(*cols).agg(
        F.sum("__old").cast("bigint").alias("old_count"),
        F.sum("__new").cast("bigint").alias("new_count"),
    )
    return counts.where(F.col("old_count") != F.col("new_count"))


def refusal_reason(sep: str = DELIMITER) -> F.Column:
    """Why the legacy ';' layout cannot carry a dimension row, or NULL.

    'delimiter' when any value holds ';' (the line would not split into
    eight fields), otherwise 'line_break' when any value holds CR or LF.
    """
    text = [F.col(c) for c in TEXT_COLUMNS]
    any_delim = F.lit(False)
    any_break = F.lit(False)
    for c in text:
        any_delim = any_delim | F.coalesce(c.contains(sep), F.lit(False))
        any_break = any_break | F.coalesce(has_line_break(c), F.lit(False))
    return F.when(any_delim, F.lit("delimiter")).when(any_break, F.lit("line_break"))


def unexportable_rows(dimension: DataFrame) -> DataFrame:
    """Dimension rows the legacy ';' export refuses, with the reason."""
    return dimension.withColumn("reason", refusal_reason()).where(F.col("reason").isNotNull())
