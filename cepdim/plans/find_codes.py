"""Finding the postal code of address records that lack one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NUMBER = r"([0-9]+)(?:/([0-9]+))?"
_RANGE = rf"até {_NUMBER}|de {_NUMBER} (?:a {_NUMBER}|ao fim)"
_SIDE = "lado (par|ímpar)"
# Which house numbers of a street a code covers, such as "- de 101 a 299 - lado ímpar".
COVERAGE = rf"^- (?:(?:{_RANGE})(?: - {_SIDE})?|{_SIDE})$"


def _without_accents(text: str) -> str:
    parts = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in parts if unicodedata.category(c)[0] != "M")


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map({t: _without_accents(t) for t in texts.unique()})


def street_key(*parts: Column | str) -> Column:
    """Street text for comparison: no case, accents or extra white space; NULL parts are empty."""
    text = F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in map(_column, parts)])
    return _plain(F.btrim(F.regexp_replace(text, "[ \t\r\n]+", " ")))


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coverage(complement: str) -> list[Column]:
    """``low``, ``high`` and ``odd`` (0, 1 or NULL for both sides) that a complement names.

    All three are NULL when it says nothing about house numbers. Of two numbers joined by
    '/', one per side of the street, a range starts at the lower and ends at the higher.
    """
    text = F.col(complement)

    def number(group: int) -> Column:
        found = F.regexp_extract(text, COVERAGE, group)
        return F.when(found != "", found.cast("decimal(38,0)"))

    side = F.concat(F.regexp_extract(text, COVERAGE, 7), F.regexp_extract(text, COVERAGE, 8))
    return [
        F.least(number(3), number(4)).alias("low"),
        F.coalesce(F.greatest(number(1), number(2)), F.greatest(number(5), number(6))).alias("high"),
        F.when(side == "par", 0).when(side == "ímpar", 1).alias("odd"),
    ]


def find_codes(records: DataFrame, streets: DataFrame) -> DataFrame:
    """The postal codes that fit each record (``id, loc_nu, text, number``).

    A record fits the streets of its city that have its text, as full or as shortened name,
    and whose code covers its house number. Returns ``id``, ``code_count`` (distinct codes
    that fit) and ``cep``, the code when there is exactly one.

    Codes that cover a whole street are counted once per street text. Only codes for some
    numbers are joined with the records' numbers, each number once, so many records of one
    street do not multiply with its codes.
    """
    place = ["loc_nu", "text"]
    names = F.array(street_key("tlo_tx", "log_no"), street_key("tlo_tx", "log_no_abrev"))
    codes = (
        streets.where("cep IS NOT NULL AND loc_nu IS NOT NULL")
        .select("loc_nu", F.explode(F.array_distinct(names)).alias("text"), "cep", *coverage("log_complemento"))
        .distinct()
    )
    partial = F.coalesce("low", "high", "odd").isNotNull()
    whole = codes.where(~partial)
    fits = [F.count_distinct("cep").alias("n"), F.min("cep").alias("code")]
    by_street = whole.groupBy(*place).agg(*fits)

    asked = records.select("id", "loc_nu", street_key("text").alias("text"), "number")
    some = codes.where(partial).join(whole, [*place, "cep"], "left_anti")
    covers = (
        (F.col("number") >= F.coalesce("low", "number"))
        & (F.col("number") <= F.coalesce("high", "number"))
        & (F.pmod("number", F.lit(2)) == F.coalesce("odd", F.pmod("number", F.lit(2))))
    )
    numbers = asked.select(*place, "number").distinct()
    by_number = numbers.join(some, place).where(covers).groupBy(*place, "number").agg(*fits)

    found = asked.join(by_street.withColumnsRenamed({"n": "n1", "code": "c1"}), place, "left").join(
        by_number.withColumnsRenamed({"n": "n2", "code": "c2"}), [*place, "number"], "left"
    )
    count = F.coalesce("n1", F.lit(0)) + F.coalesce("n2", F.lit(0))
    return found.select(
        "id",
        count.cast("bigint").alias("code_count"),
        F.when(count == 1, F.coalesce("c1", "c2")).alias("cep"),
    )
