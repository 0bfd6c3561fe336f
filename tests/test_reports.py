"""Diagnostic, dimension and file jobs against their SQL statements."""

from __future__ import annotations

import pytest

from cepdim import jobs
from cepdim.plans import sql_text, statements
from cepdim.plans.diagnostics import folded_duplicate_groups
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_over, rows_of, sql_rows

# A salt made up for the tests.
SALT = "fixture-salt"

CASES = [
    ("hidden_fallback_codes", jobs.hidden_fallback_codes, lambda: sql_text("hidden_fallback_codes")),
    ("unmatched_street_lookups", jobs.unmatched_street_lookups, lambda: sql_text("unmatched_street_lookups")),
    ("ambiguous_lookup_keys", jobs.ambiguous_lookup_keys, lambda: sql_text("ambiguous_lookup_keys")),
    ("malformed_postal_codes", jobs.malformed_postal_codes, lambda: sql_text("malformed_postal_codes")),
    ("latest_street_per_code", jobs.latest_street_per_code, lambda: sql_text("latest_street_per_code")),
    ("folded_duplicate_groups", jobs.folded_duplicate_groups, statements.folded_duplicate_groups),
    ("codes_with_several_rows", jobs.codes_with_several_rows, statements.codes_with_several_rows),
    ("read_source_table", jobs.read_source_table, statements.stored_streets),
    ("staged_postal_units", jobs.staged_postal_units, statements.staged_postal_units),
    ("audit_export_lines", jobs.audit_export_lines, statements.bad_export_lines),
    ("load_postal_file", jobs.load_postal_file, statements.postal_file_lines),
    ("street_history", jobs.street_history, lambda: sql_text("street_history")),
    ("retired_code_successors", jobs.retired_code_successors, lambda: sql_text("retired_code_successors")),
    ("audit_past_exports", jobs.audit_past_exports, statements.audit_past_exports),
    ("city_code_ranges", jobs.city_code_ranges, lambda: sql_text("city_code_ranges")),
    ("refresh_impact_by_region", jobs.refresh_impact_by_region, statements.refresh_impact),
    ("renamed_streets", jobs.renamed_streets, statements.renamed_streets),
    ("column_dependencies", jobs.column_dependencies, statements.column_dependencies),
]

SALTED = [
    ("build_postal_dimension", jobs.build_postal_dimension, statements.published_dimension),
    ("street_label_tokens", jobs.street_label_tokens, statements.street_label_tokens),
    ("token_mismatches", jobs.token_mismatches, statements.token_mismatches),
    ("dimension_change_set", jobs.dimension_change_set, statements.dimension_change_set),
    ("unexportable_dimension_rows", jobs.unexportable_dimension_rows, statements.unexportable_dimension_rows),
    ("rekeyed_street_tokens", jobs.rekeyed_street_tokens, statements.rekeyed_tokens),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same_rows(rows_of(job(spark, path)), sql_rows(duckdb_over(path), sql()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", SALTED, ids=[c[0] for c in SALTED])
def test_salted_matches_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same_rows(rows_of(job(spark, path, SALT)), sql_rows(duckdb_over(path), sql(SALT)))


def test_folded_groups_stay_in_all_partitions(spark):
    spellings = ("Rua Bela", "RUA BELA", "Rua Bela ", "Rua Bela")
    rows = [(f"{i:08}", "BRA", "SP", i, None, None, s) for i in range(200) for s in spellings[i % 2 * 3 :]]
    addresses = spark.createDataFrame(
        rows, "cep string, pais string, uf string, cod_cidade int, cidade string, bairro string, rua string"
    )
    parts = folded_duplicate_groups(addresses).rdd.map(tuple).glom().collect()
    assert sorted(r for part in parts for r in part) == [
        (f"{i:08}", "BRA", "SP", i, None, None, "RUA BELA", 3) for i in range(0, 200, 2)
    ]
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(
        duckdb_over(path)
        .execute(
            "SELECT upper(trim(ufe_sg)), count(DISTINCT cep) FROM log_logradouro GROUP BY 1"
        )
        .fetchall()
    )
    got = {r["state"]: r["codes"] for r in jobs.approx_distinct_codes_by_state(spark, path).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)
