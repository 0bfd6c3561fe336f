"""Audits of delimited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.text import DELIMITER, field_count


def audit_field_count(
    df: DataFrame, line: str = "line", expected: int = 8, sep: str = DELIMITER
) -> DataFrame:
    """Rows whose line does not split into ``expected`` fields.

    Adds ``field_count`` (one more than the number of delimiters; quotes have
    no special meaning). A narrow filter: no shuffle.
    """
    counted = df.withColumn("field_count", field_count(F.col(line), sep))
    return counted.where(F.col("field_count") != F.lit(expected))
