"""Checking the lines of past exports against the streets of their day and of now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.functions.text import (
    DELIMITER,
    field_count,
    fold,
    replace_delimiter,
    street_label,
    strip_quotes,
)
from cepdim.schemas import DIMENSION_COLUMNS
from cepdim.sources.delimited import without_marks

EXPORT_FOLDER = r"^exportacao_([0-9]{4}-(?:0[1-9]|1[0-2]))/"


def exported_streets(lines: DataFrame) -> DataFrame:
    """(line_no, code, street, asked) of every line that names a code and a street.

    ``street`` is folded. ``asked`` is the export time: the first day after the month
    in the folder's name. Lines of other folders or without exactly eight fields are out.
    """
    month = F.regexp_extract("file_name", EXPORT_FOLDER, 1)
    fields = F.split("line", DELIMITER, -1)
    return (
        without_marks(lines)
        .where((month != "") & (field_count("line") == len(DIMENSION_COLUMNS)))
        .select(
            "line_no",
            F.get(fields, F.lit(0)).alias("code"),
            F.get(fields, F.lit(6)).alias("street"),
            F.add_months(F.concat(month, F.lit("-01")).cast("date"), 1).alias("asked"),
        )
        .where("code <> '' AND street <> ''")
        .withColumn("street", fold("street"))
    )


def audit_past_exports(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Whether exported streets were right when exported, and whether they are right now.

    ``history`` is every state of every street with the time it was valid. A state
    confirms a line that has its code and its label. ``known_then`` says whether any
    state valid at the export time had the code.

    Exports happen only at the start of months, so each state counts +1 from the month
    after it began and -1 from the month after it ended. The running sum of these counts
    is the number of states valid at an export: lines need no join over time ranges, and
    a code or street has one row a month at most, however many states and lines share it.
    """
    asked = exported_streets(lines)
    label = fold(strip_quotes(replace_delimiter(street_label("tlo_tx", "log_no"))))
    states = history.where(
        F.col("cep").isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    ).select(F.col("cep").alias("code"), label.alias("street"), "valid_from", "valid_to")

    def month_after(time: str) -> F.Column:
        return F.add_months(F.trunc(time, "month"), 1)

    # Rows of (code, street, month, states that began less those that ended, asked about?)
    events = states.select(
        "code", "street", month_after("valid_from").alias("month"), F.lit(1).alias("n")
    ).union(
        states.where("valid_to IS NOT NULL").select(
            "code", "street", month_after("valid_to"), F.lit(-1)
        )
    )
    counts = events.withColumn("wanted", F.lit(False)).union(
        asked.select("code", "street", F.col("asked").alias("month"), F.lit(0), F.lit(True))
    )
    counts = counts.groupBy("code", "street", "month").agg(
        F.sum("n").alias("n"), F.max("wanted").alias("wanted")
    )
    by_street = Window.partitionBy("code", "street").orderBy("month")
    valid_now = events.groupBy("code", "street").agg((F.sum("n") > 0).alias("right_now"))
    right = counts.withColumn("right_then", F.sum("n").over(by_street) > 0).where("wanted")
    by_code = Window.partitionBy("code").orderBy("month")
    known = (
        counts.groupBy("code", "month")
        .agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
        .withColumn("known_then", F.sum("n").over(by_code) > 0)
        .where("wanted")
    )
    return (
        asked.withColumnRenamed("asked", "month")
        .join(right.select("code", "street", "month", "right_then"), ["code", "street", "month"])
        .join(known.select("code", "month", "known_then"), ["code", "month"])
        .join(valid_now, ["code", "street"], "left")
        .select(
            "line_no",
            "known_then",
            "right_then",
            F.coalesce("right_now", F.lit(False)).alias("right_now"),
        )
    )
