"""The jobs with broadcasting turned off, as on tables too big to broadcast.

Lookups, anti joins and joins back then run as sort-merge joins with AQE's
skew handling; results must not change.
"""

from __future__ import annotations

import pytest

from cepdim import jobs
from cepdim.operators.relational import exclude_covered
from cepdim.plans import sql_text, statements
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_over, rows_of, sql_rows

# A salt made up for the tests.
SALT = "fixture-salt"

CASES = [
    ("consolidated", lambda s, d: jobs.consolidate_addresses(s, d), statements.consolidated_addresses),
    (
        "consolidated_exact",
        lambda s, d: jobs.consolidate_addresses_exact(s, d),
        statements.consolidated_addresses_exact,
    ),
    ("hidden", lambda s, d: jobs.hidden_fallback_codes(s, d), lambda: sql_text("hidden_fallback_codes")),
    (
        "unmatched",
        lambda s, d: jobs.unmatched_street_lookups(s, d),
        lambda: sql_text("unmatched_street_lookups"),
    ),
    ("latest", lambda s, d: jobs.latest_street_per_code(s, d), lambda: sql_text("latest_street_per_code")),
    ("loaded", lambda s, d: jobs.load_postal_file(s, d), statements.postal_file_lines),
    (
        "change_set",
        lambda s, d: jobs.dimension_change_set(s, d, SALT),
        lambda: statements.dimension_change_set(SALT),
    ),
]


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sort_merge_plans_give_same_rows(no_broadcast, folder, name, job, sql):
    spark = no_broadcast
    path = data_dir(folder)
    df = job(spark, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert_same_rows(rows_of(df), sql_rows(duckdb_over(path), sql()))


def test_covering_codes_stay_in_all_partitions(no_broadcast):
    spark = no_broadcast
    rows = spark.createDataFrame([(str(i),) for i in range(1000)], "cep string")
    covering = spark.createDataFrame([(f"{i} ",) for i in range(0, 1000, 2)] + [(None,)], "cep string")
    parts = exclude_covered(rows, covering).rdd.map(lambda r: r.cep).glom().collect()
    assert sorted(int(cep) for part in parts for cep in part) == list(range(1, 1000, 2))
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hot_city_with_skew_splitting(no_broadcast, workdir):
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    spark = no_broadcast
    # Sources made up for the test from sf0.001: extra copies of the streets
    # of city 1 so that one city id holds about a third of all street rows.
    folder = os.path.join(workdir, "hot")
    shutil.copytree(data_dir("sf0.001"), folder)
    path = os.path.join(folder, "log_logradouro.parquet")
    streets = pq.read_table(path)
    hot = streets.filter(pc.equal(streets["loc_nu"], 1))
    copies = max(1, (streets.num_rows // 2) // max(1, hot.num_rows))
    grown = pa.concat_tables([streets] + [hot] * copies)
    os.chmod(path, 0o644)
    pq.write_table(grown, path)
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = rows_of(jobs.consolidate_addresses(spark, folder))
        latest = rows_of(jobs.latest_street_per_code(spark, folder))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    con = duckdb_over(folder)
    assert_same_rows(got, sql_rows(con, statements.consolidated_addresses()))
    assert_same_rows(latest, sql_rows(con, sql_text("latest_street_per_code")))
