"""Where postal codes belong: ranges of one city, and what a refresh changes by region.

A well-formed code has eight digits: the first names the region, the first three the sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.functions.text import is_well_formed_code

SECTOR_DIGITS = 3


def coded_cities(dimension: DataFrame) -> DataFrame:
    """(codigo, cod_cidade) of the rows with a well-formed code and a city, repeats kept."""
    known = is_well_formed_code("codigo") & F.col("cod_cidade").isNotNull()
    return dimension.where(known).select("codigo", "cod_cidade")


def city_code_ranges(dimension: DataFrame) -> DataFrame:
    """Longest runs of neighbouring codes that all belong to the same single city.

    Codes are the distinct well-formed codes of the table in ascending order. A code
    that several cities use is in no range and ends the one before it; numbers that no
    row uses end nothing.

    Runs are found inside each sector, so that no task sorts more codes than a sector
    can hold (100,000). A run that goes on in the next sector is then joined up through
    one row per sector, at most 1,000 rows.
    """
    owner = F.when(F.min("cod_cidade") == F.max("cod_cidade"), F.min("cod_cidade"))
    codes = coded_cities(dimension).groupBy("codigo").agg(owner.alias("city"))
    sector = F.left("codigo", F.lit(SECTOR_DIGITS))
    in_order = Window.partitionBy("sector").orderBy("codigo")
    starts = ~F.lag("city").over(in_order).eqNullSafe(F.col("city"))
    runs = (
        codes.select(sector.alias("sector"), "codigo", "city")
        .withColumn("starts", starts.cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("sector", "run", "city")
        .agg(
            F.min("codigo").alias("first_code"),
            F.max("codigo").alias("last_code"),
            F.count("*").alias("code_count"),
        )
    )
    sectors = runs.groupBy("sector").agg(
        F.min_by("city", "first_code").alias("first_city"),
        F.max_by("city", "first_code").alias("last_city"),
        F.max("run").alias("runs"),
    )
    by_sector = Window.orderBy("sector")
    goes_on = F.coalesce(F.lag("last_city").over(by_sector) == F.col("first_city"), F.lit(False))
    earlier = by_sector.rowsBetween(Window.unboundedPreceding, -1)
    # A run that goes on takes the number of the last run before it.
    borders = (
        sectors.withColumn("joined", goes_on.cast("int"))
        .withColumn("before", F.coalesce(F.sum("runs").over(earlier), F.lit(0)))
        .withColumn("before", F.col("before") - F.sum("joined").over(by_sector))
        .select("sector", "before")
    )
    return (
        runs.where(F.col("city").isNotNull())
        .join(borders, "sector")
        .groupBy((F.col("before") + F.col("run")).alias("range"), F.col("city").alias("cod_cidade"))
        .agg(
            F.min("first_code").alias("first_code"),
            F.max("last_code").alias("last_code"),
            F.sum("code_count").alias("code_count"),
        )
        .drop("range")
    )


def refresh_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes that a refresh keeps, adds and removes: in total, by region, sector and city.

    Counts distinct pairs of a well-formed code and a city. Each level adds up to the
    one above: cities to their sector, sectors to their region, regions to the total.
    """
    tagged = coded_cities(old).select("*", F.lit(True).alias("was"), F.lit(False).alias("now"))
    tagged = tagged.union(coded_cities(new).select("*", F.lit(False), F.lit(True)))
    pairs = tagged.groupBy("codigo", "cod_cidade").agg(
        F.max("was").alias("was"), F.max("now").alias("now")
    )
    levels = pairs.select(
        F.left("codigo", F.lit(1)).alias("region"),
        F.left("codigo", F.lit(SECTOR_DIGITS)).alias("sector"),
        "cod_cidade",
        "was",
        "now",
    ).rollup("region", "sector", "cod_cidade")
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("sector") == 1, "region")
        .when(F.grouping("cod_cidade") == 1, "sector")
        .otherwise("city")
    )
    counted = levels.agg(
        level.alias("level"),
        F.count_if(F.col("was") & F.col("now")).alias("kept"),
        F.count_if(~F.col("was")).alias("added"),
        F.count_if(~F.col("now")).alias("removed"),
    )
    prefix = F.coalesce("sector", "region", F.lit("")).alias("prefix")
    return counted.select("level", prefix, "cod_cidade", "kept", "added", "removed")
