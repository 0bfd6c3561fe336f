"""Property: the Spark merge equals its SQL statement on random small tables.

The tables are generated here from small alphabets, so that codes, states,
names and ids collide often, in case and trailing-space variants, with
NULLs and repeated rows.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cepdim import jobs
from cepdim.plans import statements
from cepdim.schemas import SOURCE_SCHEMAS
from tests.helpers import assert_same_rows, duckdb_over, rows_of, sql_rows

# A salt made up for the tests.
SALT = "fixture-salt"

CODES = st.sampled_from([None, "01000000", "01000000 ", "0100000A", "0100000a", "02000000", ""])
STATES = st.sampled_from([None, "SP", "sp", "SP ", " SP", "RJ"])
IDS = st.sampled_from([None, 1, 2, 3])
TEXT = st.sampled_from([None, "", "Rua", "RUA", "rua ", "A; 1", "A, 1", 'x"y', '""', "Sé", "SÉ"])

ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def value_strategy(name: str, type_name: str):
    if name in ("cep",):
        return CODES
    if name == "ufe_sg":
        return STATES
    if type_name in ("int", "bigint"):
        return IDS
    if type_name == "string":
        return TEXT
    return st.none()


def table_strategy(name: str):
    schema = SOURCE_SCHEMAS[name]
    row = st.tuples(*[value_strategy(f.name, f.dataType.simpleString()) for f in schema.fields])
    return st.lists(row, min_size=0, max_size=8).map(lambda rows: rows + rows[:2])


TABLES = st.fixed_dictionaries({name: table_strategy(name) for name in SOURCE_SCHEMAS})


def write_tables(tables) -> str:
    folder = tempfile.mkdtemp(prefix="cepdim-prop-")
    for name, rows in tables.items():
        schema = SOURCE_SCHEMAS[name]
        arrays = [
            pa.array([r[i] for r in rows], type=ARROW[f.dataType.simpleString()])
            for i, f in enumerate(schema.fields)
        ]
        table = pa.table(arrays, names=schema.fieldNames())
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(TABLES)
def test_merge_matches_sql(spark, tables):
    folder = write_tables(tables)
    con = duckdb_over(folder)
    assert_same_rows(
        rows_of(jobs.consolidate_addresses(spark, folder)),
        sql_rows(con, statements.consolidated_addresses()),
    )
    assert_same_rows(
        rows_of(jobs.consolidate_addresses_exact(spark, folder)),
        sql_rows(con, statements.consolidated_addresses_exact()),
    )
    assert_same_rows(
        rows_of(jobs.build_postal_dimension(spark, folder, SALT)),
        sql_rows(con, statements.published_dimension(SALT)),
    )
