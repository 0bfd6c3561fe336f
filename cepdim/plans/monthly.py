"""Postal codes touched per month, kept as small mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.sources import store

# Detail of a summary: 2^15 registers (32 KiB), a standard error of about 0.6 %.
DETAIL = 15
MONTHS = 12


def count_months(rows: DataFrame, table: str) -> None:
    """Adds the codes of ``rows`` (cep, dt_atualizacao) to the monthly summaries in ``table``.

    The table holds one summary per month. A month counted before is merged with what is
    stored: a code counts once however often it comes, so counting rows again changes nothing.
    """
    # The prefix makes '' count too: the summaries pass over empty text.
    code = F.concat(F.lit("="), "cep")
    counted = (
        rows.where("cep IS NOT NULL AND dt_atualizacao IS NOT NULL")
        .groupBy(F.trunc("dt_atualizacao", "month").alias("month"))
        .agg(F.hll_sketch_agg(code, F.lit(DETAIL)).alias("codes"))
    )
    spark = rows.sparkSession
    if store.exists(spark, table):
        both = store.read(spark, table).unionByName(counted)
        counted = both.groupBy("month").agg(F.hll_union_agg("codes").alias("codes"))
    store.replace(counted, table)


def yearly_distinct_codes(spark: SparkSession, table: str) -> DataFrame:
    """Per month with rows, the estimated distinct codes of it and the eleven months before.

    Reads the summaries only.
    """
    months = store.read(spark, table)
    later = F.sequence(F.lit(0), F.lit(MONTHS - 1))
    spread = months.withColumn("ahead", F.explode(later)).select(
        F.add_months("month", F.col("ahead")).alias("month"), "codes"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("codes")).cast("double")
    return (
        spread.join(months.select("month"), "month", "left_semi")
        .groupBy("month")
        .agg(estimate.alias("codes"))
        .select(F.date_format("month", "yyyy-MM").alias("month"), "codes")
    )
