"""Running a set of SQL reports over staged tables, each on its own."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cepdim.sources import paths, store
from cepdim.sources.tables import QUERY_TIMEOUT_SECONDS, run_query

OUTCOME_SCHEMA = "report string, succeeded boolean, seconds double, error string"


def run_reports(
    spark: SparkSession,
    reports: Mapping[str, str],
    read_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    output_dir: str,
    timeout: float = QUERY_TIMEOUT_SECONDS,
) -> dict[str, DataFrame]:
    """Runs each report (name to SQL) over the given tables; returns the results by name.

    Each report has ``timeout`` seconds, a session of its own and a result folder under
    ``output_dir`` (a new folder). One that fails or takes longer has no result and stops
    no other. How each ended, with its error, is recorded in the table
    ``<output_dir>/outcomes``, also when a later report ends the process.
    """
    results = {}
    for number, (name, sql) in enumerate(reports.items(), start=1):
        started, error = time.monotonic(), None
        try:
            folder = paths.join(output_dir, f"report-{number}")
            results[name] = run_query(spark, sql, read_tables, folder, timeout)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        outcome = [(name, error is None, time.monotonic() - started, error)]
        store.append(
            spark.createDataFrame(outcome, OUTCOME_SCHEMA), paths.join(output_dir, "outcomes")
        )
    return results
