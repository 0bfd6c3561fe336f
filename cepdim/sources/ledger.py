"""Tables kept as changes: rows with the number of copies to add or remove.

A small change to a large table is appended as the rows that it adds and removes,
and the table's rows are what all changes add up to. Rows are equal when all their
columns are, NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.sources import store

COPIES = "copies"
# Copies of a row are made in blocks, so that no array grows with their number.
BLOCK = 1000


def counted(rows: DataFrame) -> DataFrame:
    """``rows`` as changes that add one copy each."""
    return rows.withColumn(COPIES, F.lit(1).cast("bigint"))


def net(changes: DataFrame) -> DataFrame:
    """One change per distinct row, without those that cancel out."""
    columns = [c for c in changes.columns if c != COPIES]
    return changes.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def changes_to(changes: DataFrame, wanted: DataFrame) -> DataFrame:
    """What is missing from ``changes`` so that they add up to the rows ``wanted``."""
    undone = changes.withColumn(COPIES, -F.col(COPIES))
    return net(undone.unionByName(counted(wanted)))


def rows_of(changes: DataFrame) -> DataFrame:
    """The rows that ``changes`` add up to, copies as rows of their own."""
    columns = [c for c in changes.columns if c != COPIES]
    blocks = F.expr(f"explode(sequence(0L, ({COPIES} - 1) div {BLOCK}))")
    within = F.expr(f"explode(sequence(1L, least({BLOCK}L, {COPIES} - {BLOCK} * __block)))")
    each = net(changes).where(F.col(COPIES) > 0).withColumn("__block", blocks)
    return each.withColumn("__copy", within).select(*columns)


def read(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The rows of a table of changes, as of a version (the latest by default)."""
    changes = store.read(spark, table, version)
    # A table that was replaced and not changed since holds every copy as a row.
    if len(store.version_info(spark, table, version).parts) == 1:
        return changes.drop(COPIES)
    return rows_of(changes)


def replace(rows: DataFrame, table: str, tag: str | None = None, **commit) -> int:
    """Replaces all rows of a table of changes, creating it when absent."""
    return store.replace(counted(rows), table, tag=tag, **commit)


def append(changes: DataFrame, table: str, tag: str | None = None, operation="append") -> None:
    """Appends changes in one commit. None at all are committed only under a ``tag``.

    ``changes`` hold each row once, as :func:`net` gives them.
    """
    part = store.write_part(changes, table)
    if part[1] or tag is not None:
        store.append(changes, table, tag=tag, part=part, operation=operation)


def versions(spark: SparkSession, table: str) -> DataFrame:
    """One row per version of a table of changes: what it added and removed, and its rows.

    ``rows_added`` and ``rows_removed`` count copies gained and lost against the version
    before. Each part of the data is read once for the version that brought it and once
    for a version that no longer has it, however many versions lie between. Only versions
    that differ by several parts have their rows compared: a part alone holds each row
    once, or only adds rows.
    """
    history = store.history(spark, table)
    single, several, before = [], [], set()
    for v in history:
        steps = [(part.rsplit("/", 1)[1], v.version, 1) for part in {*v.parts} - before]
        steps += [(part.rsplit("/", 1)[1], v.version, -1) for part in before - {*v.parts}]
        (single if len(steps) == 1 else several).extend(steps)
        before = {*v.parts}
    runs = [(v.version, v.operation, v.tag) for v in history]
    every = sorted({part for v in history for part in v.parts})
    data = store.read_parts(spark, table, history[-1].schema, every)
    columns = [c for c in data.columns if c != COPIES]
    part = F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+$", 1)

    def changed(steps: list[tuple[str, int, int]]) -> DataFrame:
        # A few rows, sent to the data: a join by part would bring all rows of a part to one task.
        listed = spark.createDataFrame(steps, "__part string, version bigint, __sign int")
        return (
            data.select("*", part.alias("__part"))
            .join(F.broadcast(listed), "__part")
            .withColumn("n", F.col(COPIES) * F.col("__sign"))
        )

    compared = changed(several).groupBy("version", *columns).agg(F.sum("n").alias("n"))
    counts = (
        changed(single)
        .select("version", "n")
        .union(compared.select("version", "n"))
        .groupBy("version")
        .agg(
            F.sum(F.greatest("n", F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed"),
        )
    )
    listed = spark.createDataFrame(runs, "version bigint, operation string, run_tag string")
    every_run = listed.join(counts, "version", "left").na.fill(0, ["rows_added", "rows_removed"])
    # One row per run, so the running total is over a short list.
    return every_run.withColumn(
        "row_count", F.expr("sum(rows_added - rows_removed) OVER (ORDER BY version)")
    )
