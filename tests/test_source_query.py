"""Caller SQL over the sources, with a time ceiling."""

from __future__ import annotations

import os
import time

import pytest

from cepdim.plans.reports import run_reports
from cepdim.sources.tables import read_sources, run_query
from tests.conftest import data_dir


def test_query_result_is_written_and_read(spark, workdir):
    out = run_query(
        spark,
        "SELECT ufe_sg, count(*) AS n FROM log_logradouro GROUP BY ufe_sg",
        lambda session: read_sources(session, data_dir("sf0.001")),
        os.path.join(workdir, "r"),
    )
    total = sum(r["n"] for r in out.collect())
    assert total == read_sources(spark, data_dir("sf0.001"))["log_logradouro"].count()


def test_query_past_its_ceiling_is_cancelled(spark, workdir):
    with pytest.raises(TimeoutError):
        run_query(
            spark,
            "SELECT sum(a.id * b.id) AS s FROM range(200000) a JOIN range(200000) b ON a.id % 7 = b.id % 7",
            lambda session: {},
            os.path.join(workdir, "slow"),
            timeout=2,
        )


def test_views_and_job_group_of_the_caller_stay(spark, workdir):
    spark.range(3).createOrReplaceTempView("numbers")
    spark.sparkContext.setJobGroup("mine", "a job group made up for the test")
    try:
        out = run_query(
            spark,
            "SELECT count(*) AS n FROM numbers",
            lambda session: {"numbers": session.range(5)},
            os.path.join(workdir, "r"),
        )
        assert out.first()["n"] == 5
        assert spark.table("numbers").count() == 3
        assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") == "mine"
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.catalog.dropTempView("numbers")


def test_ceiling_passed_between_jobs_raises(spark, workdir):
    def slow_tables(session):
        time.sleep(1)
        return {"numbers": session.range(5)}

    with pytest.raises(TimeoutError):
        run_query(spark, "SELECT * FROM numbers", slow_tables, os.path.join(workdir, "r"), timeout=0.3)
