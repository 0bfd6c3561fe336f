"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cepdim.sources import paths


def shared_folder(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names.

    Where it is unset, a local session uses a folder beside its warehouse tables; on a
    cluster that folder may be one machine's own, so the job stops instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return paths.join(spark.conf.get("spark.sql.warehouse.dir"), "scratch")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return paths.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared folder, with the writer's ``options``, and read back.

    The rest of a job then starts from files that survive lost executors,
    and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
