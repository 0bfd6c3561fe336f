"""Backup, refresh (full, incremental, resumed), reload, upsert and restore."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cepdim import jobs
from cepdim.plans import publish
from cepdim.schemas import DIMENSION_SCHEMA
from cepdim.sources import ledger
from cepdim.sources.tables import read_table
from tests.conftest import data_dir

# A salt made up for the tests.
SALT = "fixture-salt"
SF = data_dir("sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark):
    return rows(jobs.build_postal_dimension(spark, SF, SALT))


@pytest.fixture(scope="module")
def old_dim(spark):
    return rows(read_table(spark, SF, "dim_postal"))


@pytest.fixture(scope="module")
def old_backup(spark):
    return rows(read_table(spark, SF, "dim_postal_backup"))


def test_upsert_keeps_latest_and_repeats_change_nothing(spark, workdir):
    streets = read_table(spark, SF, "log_logradouro")
    table = os.path.join(workdir, "streets")
    first = rows(publish.upsert_latest(streets, table, "log_nu", "dt_atualizacao"))
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) == streets.select("log_nu").distinct().count()
    half = streets.where(F.col("log_nu") % 2 == 0)
    rest = streets.where(F.col("log_nu") % 2 == 1)
    publish.upsert_latest(rest, table, "log_nu", "dt_atualizacao")
    again = rows(publish.upsert_latest(half, table, "log_nu", "dt_atualizacao"))
    assert again == first
    older = streets.limit(1).withColumn("dt_atualizacao", F.lit("2000-01-01").cast("timestamp_ntz"))
    assert rows(publish.upsert_latest(older, table, "log_nu", "dt_atualizacao")) == first


def test_history_counts_copies_and_earlier_versions_come_back(spark, workdir):
    # Rows made up for the test; the second has NULLs.
    row = ("01001000", "BRA", "SP", 1, "A", "B", "Rua C", "tok")
    bare = ("01001001", "BRA", None, None, None, None, None, None)
    table = os.path.join(workdir, "dim")

    def frame(data):
        return spark.createDataFrame(data, DIMENSION_SCHEMA)

    publish.publish_dimension(frame([row] * 2500 + [bare]), table, tag="a")
    publish.apply_changes(spark, frame([row] * 2300 + [bare] * 3), table, tag="b")
    for _ in range(2):  # a run that is repeated counts once
        publish.apply_changes(spark, frame([row] * 2300 + [bare] * 3), table, tag="c")
    assert rows(publish.read_dimension(spark, table)) == {row: 2300, bare: 3}
    assert rows(publish.restore_version(spark, table, 1, tag="d")) == {row: 2500, bare: 1}
    publish.publish_dimension(frame([]), table, tag="e")
    assert rows(publish.restore_version(spark, table, 2, tag="f")) == {row: 2300, bare: 3}
    assert [tuple(r) for r in ledger.versions(spark, table).orderBy("version").collect()] == [
        (1, "publish", "a", 2501, 0, 2501),
        (2, "incremental", "b", 2, 200, 2303),
        (3, "incremental", "c", 0, 0, 2303),
        (4, "restore", "d", 200, 2, 2501),
        (5, "publish", "e", 0, 2501, 0),
        (6, "restore", "f", 2303, 0, 2303),
    ]


def test_history_does_not_gather_the_rows_of_a_part(spark, workdir):
    # Rows made up for the test.
    row = ("01001000", "BRA", "SP", 1, "A", "B", "Rua C", "tok")
    table = os.path.join(workdir, "dim")
    for tag, copies in (("a", 2), ("b", 5)):
        publish.publish_dimension(spark.createDataFrame([row] * copies, DIMENSION_SCHEMA), table, tag=tag)
    history = ledger.versions(spark, table)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for parts too large to send
    try:
        plan = history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    dealt_by = re.findall(r"hashpartitioning\((\w+)", plan)
    assert dealt_by and "__part" not in dealt_by
    assert [(r.rows_added, r.rows_removed) for r in history.orderBy("version").collect()] == [(2, 0), (3, 0)]
