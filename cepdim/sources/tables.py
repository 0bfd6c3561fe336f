"""Reading source tables with declared schemas, and conforming their types.

A source folder holds one dataset per table, named ``<table>.parquet`` (a
Parquet file or a folder of parts). Tables are always read with their
declared schema, never an inferred one, so postal codes stay text with their
leading zeros.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cepdim.schemas import SOURCE_TABLES, TABLE_SCHEMAS

# Types a staging table keeps; every other type is staged as text.
KEPT_TYPES = (IntegerType, StringType, BooleanType, DoubleType, TimestampType, TimestampNTZType)
# Longest text a staging column holds, in characters.
MAX_TEXT_LENGTH = 255
# Ceiling on a source query, in seconds.
QUERY_TIMEOUT_SECONDS = 360


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads one exported table with its declared schema.

    ``fmt`` is any Spark file format (``parquet`` reads ``<name>.parquet``,
    others read ``<name>``); for ``csv`` the declared schema keeps codes as
    text. ``fmt="jdbc"`` reads the table ``name`` of the database in
    ``options`` (``url`` and credentials; ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` split the read) and
    casts it to the declared schema, since the JDBC reader takes no schema.
    ``source_dir`` is unused then. Column names are lower case.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    if schema is None:
        raise ValueError(f"no declared schema for table {name!r}")
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).option("dbtable", name).load()
        by_lower = {c.lower(): c for c in df.columns}
        return df.select(
            *[
                F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name.lower())
                for f in schema.fields
            ]
        )
    reader = spark.read.schema(schema).options(**(options or {}))
    path = table_path(source_dir, name) if fmt == "parquet" else f"{source_dir.rstrip('/')}/{name}"
    df = reader.format(fmt).load(path)
    return df.select(*[F.col(f.name).alias(f.name.lower()) for f in schema.fields])


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """The named tables of a source folder, each with its declared schema."""
    return {name: read_table(spark, source_dir, name) for name in names}


def _plain_text(value: Column, kind: DataType) -> Column:
    """``value`` as text; decimals never get an exponent, whatever the session's settings."""
    text = value.cast("string")
    if not isinstance(kind, DecimalType) or kind.scale <= 6:
        return text
    # Only decimals this close to 0 may be written with an exponent; next to 1 they are not.
    digits = F.substring((F.abs(value) + F.lit(1)).cast("string"), 2, 40)
    sign = F.when(value < 0, "-0").otherwise("0")
    return F.when(F.abs(value) < F.lit(1e-6), F.concat(sign, digits)).otherwise(text)


def conform_types(df: DataFrame, max_len: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Staging types: INT, STRING, BOOLEAN, DOUBLE and timestamps kept, the rest text.

    Other types become their plain decimal text (a BIGINT 30000001 becomes
    '30000001'), NULL staying NULL. Any text value longer than ``max_len``
    characters (code points) fails the job. Column names become lower case;
    nothing else changes. One projection: no shuffle.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, KEPT_TYPES):
            c = _plain_text(c, f.dataType)
        if isinstance(f.dataType, StringType) or not isinstance(f.dataType, KEPT_TYPES):
            c = F.when(
                F.length(c) > F.lit(max_len),
                F.raise_error(
                    F.lit(f"column {f.name} holds text longer than {max_len} characters")
                ),
            ).otherwise(c)
        cols.append(c.alias(f.name.lower()))
    return df.select(*cols)


def run_query(
    spark: SparkSession,
    sql: str,
    read_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    output_dir: str,
    timeout: float = QUERY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Runs caller-supplied SQL over the given tables, within a time ceiling.

    The query runs in a session of its own, in which the tables that
    ``read_tables`` reads are views under their names; the caller's views and job
    group stay as they are. Its result is written to ``output_dir`` (a new
    folder) and read back. Once ``timeout`` seconds pass, every job of the query
    is cancelled, also those it starts later, and TimeoutError is raised.
    """
    session = spark.newSession()
    for setting in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        session.conf.set(setting, spark.conf.get(setting))
    sc = spark.sparkContext
    tag = f"source-query-{uuid.uuid4().hex}"
    finished, timed_out = threading.Event(), threading.Event()

    def watch() -> None:
        if finished.wait(timeout):
            return
        timed_out.set()
        while not finished.wait(0.2):
            sc.cancelJobsWithTag(tag)

    watcher = threading.Thread(target=watch, daemon=True)
    sc.addJobTag(tag)
    watcher.start()
    error = None
    try:
        for name, df in read_tables(session).items():
            df.createOrReplaceTempView(name)
        result = session.sql(sql)
        result.write.mode("errorifexists").parquet(output_dir)
    except Exception as exc:
        error = exc
    finally:
        finished.set()
        watcher.join()
        sc.removeJobTag(tag)
    if timed_out.is_set():
        raise TimeoutError(f"source query ran longer than {timeout} s") from error
    if error is not None:
        raise error
    return spark.read.schema(result.schema).parquet(output_dir)
