"""Publishing the dimension: backup, staging, full and incremental refresh.

Tables here are versioned table folders (:mod:`cepdim.sources.store`): a
replacement or an append becomes visible in one commit, a failure leaves the
previous version readable, and a commit tagged with a run id is never
repeated, so every job can be re-run after a stop. The dimension is kept as
changes (:mod:`cepdim.sources.ledger`), so a small change writes only its rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.functions.token import check_salt
from cepdim.operators.relational import FOLDED
from cepdim.plans import addresses, dimension
from cepdim.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA, SOURCE_TABLES
from cepdim.sources import ledger, paths, store
from cepdim.sources.delimited import load_folder, parse_files, write_legacy
from cepdim.sources.tables import conform_types, read_sources, read_table

# Steps of a full refresh, in order.
REFRESH_STEPS = ("backup", "stage", "build", "export", "replace")


class StoppedAfter(Exception):
    """Raised when a refresh is asked to stop after a step (``until``)."""


def read_dimension(
    spark: SparkSession, dimension_table: str, version: int | None = None
) -> DataFrame:
    """The rows of the published dimension (a given version, else the latest)."""
    return ledger.read(spark, dimension_table, version)


def backup_dimension(
    spark: SparkSession,
    dimension_table: str,
    backup_table: str,
    tag: str | None = None,
    version: int | None = None,
) -> int:
    """Appends every row of the dimension (a given version, else the latest) to the backup.

    Values and types are copied as they are, repeats kept, nothing removed;
    the dimension is only read. With ``tag``, a backup already taken under
    that tag is not taken again.
    """
    return store.append(read_dimension(spark, dimension_table, version), backup_table, tag=tag)


def publish_dimension(df: DataFrame, dimension_table: str, tag: str | None = None) -> int:
    """Replaces all rows of the dimension with ``df`` in one commit.

    The new rows are written and read back as a staged part before the
    commit that makes them current; the table keeps its schema.
    """
    rows = df.select(*DIMENSION_COLUMNS)
    return ledger.replace(rows, dimension_table, tag=tag, operation="publish")


def restore_version(
    spark: SparkSession, dimension_table: str, version: int, tag: str | None = None
) -> DataFrame:
    """Puts back the dimension as it was in ``version``; returns its rows."""
    store.restore(spark, dimension_table, version, tag=tag)
    return read_dimension(spark, dimension_table)


def stage_sources(
    spark: SparkSession,
    source_dir: str,
    staging_root: str,
    names: Sequence[str] = SOURCE_TABLES,
    tag: str | None = None,
) -> DataFrame:
    """Stages the source tables in their conformed types, replacing earlier copies.

    Every table is written first; only when all writes have passed (any text
    longer than 255 characters fails its write) are the staging tables
    replaced, each in one commit. Returns one row per staged column:
    table_name, column_name, staged_type, non_null and rows.
    """
    def write(name: str):
        df = conform_types(read_table(spark, source_dir, name))
        table = paths.join(staging_root, name)
        done = store.find_tag(spark, table, tag) if tag else None
        # The summary below reads every staged table, which checks it.
        return df, None if done else store.write_part(df, table, validate=False)

    # The six writes are independent Spark jobs; submitting them together
    # lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        staged = dict(zip(names, pool.map(write, names)))
    for name, (df, part) in staged.items():
        if part is not None:
            store.replace(df, paths.join(staging_root, name), tag=tag, part=part)
    return staging_summary(spark, staging_root, names)


def staging_summary(spark: SparkSession, staging_root: str, names: Sequence[str]) -> DataFrame:
    """Per staged column: its type, non-NULL values and the table's rows.

    One aggregation per table (a single row each), then unpivoted.
    """
    out = None
    for name in names:
        df = store.read(spark, paths.join(staging_root, name))
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("staged_type"),
                    F.col(f"__n{i}").alias("non_null"),
                )
                for i, c in enumerate(cols)
            ]
        )
        rows = counts.select(
            F.lit(name).alias("table_name"), F.inline(entries), F.col("__rows").alias("rows")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def staged_sources(spark: SparkSession, staging_root: str, names=SOURCE_TABLES) -> dict:
    """The staged tables, by name."""
    return {n: store.read(spark, paths.join(staging_root, n)) for n in names}


def materialize(df: DataFrame, table: str, tag: str | None = None) -> int:
    """Appends rows to a table, creating it when absent; never removes rows."""
    return store.append(df, table, tag=tag)


def _run_dir(dimension_table: str, run_id: str) -> str:
    return paths.join(dimension_table, "_runs", run_id)


def _step_done(spark: SparkSession, run_dir: str, step: str) -> dict | None:
    marker = paths.join(run_dir, f"{step}.json")
    if not paths.exists(spark, marker):
        return None
    return json.loads(paths.read_text(spark, marker))


def _mark(spark: SparkSession, run_dir: str, step: str, **facts) -> None:
    marker = paths.join(run_dir, f"{step}.json")
    if not paths.exists(spark, marker):
        paths.create_exclusive(spark, marker, json.dumps(facts))


def refresh_dimension(
    spark: SparkSession,
    source_dir: str,
    dimension_table: str,
    salt: str,
    backup_table: str | None = None,
    staging_root: str | None = None,
    export_dir: str | None = None,
    quarantine_dir: str | None = None,
    run_id: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """The whole job: back up, stage, build, export, then replace the dimension.

    Steps (the optional ones run when their target is given):

    1. ``backup``: the dimension as it was when the run started is appended
       to ``backup_table``, at most once per run;
    2. ``stage``: the sources are staged under ``staging_root`` and the build
       reads them from there;
    3. ``build``: the new rows are written as a staged part of the dimension;
    4. ``export``: the legacy ';' files replace ``export_dir``, refused rows
       go to ``quarantine_dir`` (default: ``<export_dir>_quarantine``);
    5. ``replace``: one commit makes the built rows the dimension's content.

    Progress is recorded under ``<dimension>/_runs/<run_id>``: calling again
    with the same ``run_id`` after a stop at any point skips finished steps
    and ends as one uninterrupted run would. ``until`` stops after the named
    step (raising :class:`StoppedAfter`), e.g. to build and export without
    publishing. A missing salt fails before anything is written. Returns the
    dimension's rows after the run.
    """
    check_salt(salt)
    if until is not None and until not in REFRESH_STEPS:
        raise ValueError(f"until must be one of {REFRESH_STEPS}")
    run_id = run_id or uuid.uuid4().hex
    run_dir = _run_dir(dimension_table, run_id)

    start = _step_done(spark, run_dir, "start")
    if start is None:
        current = store.versions(spark, dimension_table)
        _mark(spark, run_dir, "start", base_version=current[-1] if current else None)
        start = _step_done(spark, run_dir, "start")
    base_version = start["base_version"]

    def stop(step: str) -> None:
        if until == step:
            raise StoppedAfter(step)

    if backup_table is not None and base_version is not None:
        if _step_done(spark, run_dir, "backup") is None:
            backup_dimension(spark, dimension_table, backup_table, tag=run_id, version=base_version)
            _mark(spark, run_dir, "backup")
    stop("backup")

    if staging_root is not None:
        if _step_done(spark, run_dir, "stage") is None:
            stage_sources(spark, source_dir, staging_root, tag=run_id)
            _mark(spark, run_dir, "stage")
        sources = staged_sources(spark, staging_root)
    else:
        sources = read_sources(spark, source_dir)
    stop("stage")

    built = _step_done(spark, run_dir, "build")
    if built is None:
        rows = dimension.build_dimension(addresses.consolidate(sources, FOLDED), salt)
        part, count = store.write_part(
            ledger.counted(rows), dimension_table, name=f"run-{run_id}"
        )
        _mark(spark, run_dir, "build", part=part, rows=count)
        built = _step_done(spark, run_dir, "build")
    built_path = paths.join(dimension_table, built["part"])
    built_rows = spark.read.schema(DIMENSION_SCHEMA).parquet(built_path)
    stop("build")

    if export_dir is not None and _step_done(spark, run_dir, "export") is None:
        quarantine = quarantine_dir or f"{export_dir.rstrip('/')}_quarantine"
        write_legacy(built_rows, export_dir, quarantine)
        _mark(spark, run_dir, "export")
    stop("export")

    ledger.replace(
        built_rows,
        dimension_table,
        tag=run_id,
        part=(built["part"], built["rows"]),
        operation="full",
    )
    stop("replace")
    _mark(spark, run_dir, "replace")
    return read_dimension(spark, dimension_table)


def newest_month_lines(lines: DataFrame) -> DataFrame:
    """The lines of the newest export month (largest ``exportacao_YYYY-MM`` folder)."""
    month = F.regexp_extract(F.col("file_name"), r"exportacao_(\d{4}-\d{2})(/|$)", 1)
    tagged = lines.withColumn("__month", month)
    newest = tagged.where(F.col("__month") != "").agg(F.max("__month").alias("__newest"))
    return tagged.join(newest, F.col("__month") == F.col("__newest"), "inner").drop(
        "__month", "__newest"
    )


def reload_from_files(
    spark: SparkSession, lines: DataFrame, dimension_table: str, tag: str | None = None
) -> DataFrame:
    """Replaces the dimension with the parsed files of the newest export month.

    All of that month's files are parsed as delivered files are; if any is
    malformed the job fails and the dimension keeps its rows. Otherwise one
    commit replaces all rows. Returns the dimension's rows.
    """
    month = F.regexp_extract(F.col("file_name"), r"exportacao_(\d{4}-\d{2})(/|$)", 1)
    has_month = lines.where(month != "").limit(1).count() > 0
    if not has_month:
        raise ValueError("no exportacao_YYYY-MM files among the lines; the dimension is kept")
    loaded, quarantined = parse_files(newest_month_lines(lines))
    bad_files = quarantined.select("file_name").distinct().limit(20).collect()
    if bad_files:
        names = ", ".join(r["file_name"] for r in bad_files)
        raise ValueError(f"malformed files in the newest export month: {names}")
    publish_dimension(loaded.select(*DIMENSION_COLUMNS), dimension_table, tag=tag)
    return read_dimension(spark, dimension_table)


def load_export_folder(
    spark: SparkSession, folder: str, loaded_table: str, quarantine_table: str
) -> DataFrame:
    """Loads a folder of numbered ';' files (``<number>.csv``), each accepted or refused whole.

    Parsed lines are appended to ``loaded_table``; the lines of malformed files go to
    ``quarantine_table`` as they are. Returns the loaded lines: ``file_no``, ``line_pos``
    (from 1 within the file) and the eight dimension columns.
    """
    loaded, quarantined = load_folder(spark, folder)
    number = F.regexp_extract("file_name", r"([0-9]+)\.csv$", 1).cast("bigint")
    loaded = loaded.select(
        number.alias("file_no"), F.col("line_no").alias("line_pos"), *DIMENSION_COLUMNS
    )
    store.append(loaded, loaded_table)
    store.append(quarantined, quarantine_table)
    return store.read(spark, loaded_table)


def apply_changes(
    spark: SparkSession, new_rows: DataFrame, dimension_table: str, tag: str | None = None
) -> DataFrame:
    """Brings the dimension to ``new_rows`` by writing only what changed.

    The rows whose number of copies differs are appended in one commit, with the copies to
    add or remove. A second run with the same rows finds no change; it is committed only
    when it has a ``tag``, so that the history lists it. Returns the dimension's rows.
    """
    if not store.exists(spark, dimension_table):
        publish_dimension(new_rows, dimension_table, tag=tag)
    elif tag is None or store.find_tag(spark, dimension_table, tag) is None:
        published = store.read(spark, dimension_table)
        changes = ledger.changes_to(published, new_rows.select(*DIMENSION_COLUMNS))
        ledger.append(changes, dimension_table, tag=tag, operation="incremental")
    return read_dimension(spark, dimension_table)


def _latest(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """The row of each key that comes last by ``order_by``.

    The remaining columns only make the choice among equally late rows deterministic.
    """
    columns = rows.columns
    best = F.max(F.struct(*order_by, F.struct(*columns).alias("__row"))).alias("__best")
    return rows.groupBy(F.col(key).alias("__key")).agg(best).select("__best.__row.*")


def upsert_latest(df: DataFrame, table: str, key: str, order_by: str) -> DataFrame:
    """Merges rows into a table keyed by ``key``, keeping the latest ``order_by``.

    A row whose key is already staged replaces the staged row only when its
    ``order_by`` is later; a new key is inserted. Only the rows that win are
    appended, in one commit, and the table's rows are the latest of each key.
    Merging the same rows again, in any order or batches, changes and commits
    nothing. Returns the table's rows.
    """
    spark = df.sparkSession
    if not store.exists(spark, table):
        store.replace(_latest(df, key, order_by), table)
        return latest_rows(spark, table, key, order_by)
    # On equal times the staged row stays.
    staged = store.read(spark, table).withColumn("__staged", F.lit(1))
    both = staged.unionByName(df.withColumn("__staged", F.lit(0)))
    won = _latest(both, key, order_by, "__staged").where("__staged = 0").drop("__staged")
    part = store.write_part(won, table)
    if part[1]:
        store.append(won, table, part=part)
    return latest_rows(spark, table, key, order_by)


def latest_rows(spark: SparkSession, table: str, key: str, order_by: str) -> DataFrame:
    """The latest row of each key of a table that :func:`upsert_latest` fills."""
    return _latest(store.read(spark, table), key, order_by)


def restore_from_backup(
    spark: SparkSession, backup_table: str, dimension_table: str, run_id: str
) -> DataFrame:
    """Puts back the dimension as the refresh ``run_id`` found it.

    That refresh's backup append holds exactly those rows; they replace the
    dimension in one commit. Every call restores, also after later refreshes.
    Returns the dimension's rows.
    """
    rows = store.read_tagged(spark, backup_table, run_id)
    publish_dimension(rows, dimension_table)
    return read_dimension(spark, dimension_table)
