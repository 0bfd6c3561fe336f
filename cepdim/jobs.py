"""Entry points over a source folder: read the tables, run a job.

Each function takes a Spark session and the folder holding the exported
tables (``<table>.parquet`` each) and returns a DataFrame. Jobs that need a
salt take it as a required argument; jobs that write take their target paths
as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cepdim.operators.audit import audit_field_count
from cepdim.operators.relational import EXACT, FOLDED
from cepdim.plans import (
    addresses,
    changes,
    diagnostics,
    dimension,
    past_exports,
    profile,
    regions,
    renamed,
)
from cepdim.sources.delimited import parse_files
from cepdim.sources.tables import conform_types, read_sources, read_table


def consolidate_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged address list, text compared case- and trailing-space-insensitively."""
    return addresses.consolidate(read_sources(spark, source_dir), FOLDED)


def consolidate_addresses_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged address list with byte-exact text comparison throughout."""
    return addresses.consolidate(read_sources(spark, source_dir), EXACT)


def street_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The street part of the merge on its own."""
    tables = read_sources(spark, source_dir, ("log_logradouro", "log_localidade", "log_bairro"))
    return addresses.street_addresses(tables, FOLDED)


def locality_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The locality part of the merge on its own."""
    tables = read_sources(spark, source_dir, ("log_localidade", "log_logradouro"))
    return addresses.locality_addresses(tables, FOLDED)


def mailbox_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The community-mailbox part of the merge on its own."""
    tables = read_sources(spark, source_dir, ("log_cpc", "log_localidade", "log_logradouro"))
    return addresses.mailbox_addresses(tables, FOLDED)


def large_user_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The large-recipient part of the merge on its own."""
    return addresses.large_user_addresses(read_sources(spark, source_dir), FOLDED)


def postal_unit_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postal-unit part of the merge on its own."""
    return addresses.postal_unit_addresses(read_sources(spark, source_dir), FOLDED)


# Street changes between full exports.


def street_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state a street has had, with the time it was valid."""
    return changes.street_history(
        read_table(spark, source_dir, "log_logradouro"),
        read_table(spark, source_dir, "log_logradouro_delta"),
    )


def retired_code_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every street code no longer in use, the code that applies now."""
    return changes.retired_code_successors(
        read_table(spark, source_dir, "log_logradouro"),
        read_table(spark, source_dir, "log_logradouro_delta"),
    )


def audit_past_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported lines that were wrong when exported, and those that went out of date since."""
    lines = read_table(spark, source_dir, "export_lines")
    return past_exports.audit_past_exports(lines, street_history(spark, source_dir))


def current_dimension(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """The rows the published dimension holds once all delivered street changes apply."""
    tables = read_sources(spark, source_dir)
    delivered = read_table(spark, source_dir, "log_logradouro_delta")
    tables["log_logradouro"] = changes.current_streets(tables["log_logradouro"], delivered)
    return dimension.build_dimension(addresses.consolidate(tables, FOLDED), salt)


# Checks on the sources and the merge.


def hidden_fallback_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fallback records hidden by a street with the same code."""
    return diagnostics.hidden_fallback_codes(read_sources(spark, source_dir))


def unmatched_street_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streets whose city or neighbourhood lookup finds nothing."""
    tables = read_sources(spark, source_dir, ("log_logradouro", "log_localidade", "log_bairro"))
    return diagnostics.unmatched_street_lookups(tables)


def ambiguous_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and neighbourhood keys carried by several lookup rows."""
    tables = read_sources(spark, source_dir, ("log_localidade", "log_bairro"))
    return diagnostics.ambiguous_lookup_keys(tables)


def malformed_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source records whose code is not exactly eight digits."""
    return diagnostics.malformed_postal_codes(read_sources(spark, source_dir))


def latest_street_per_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recently updated street rows of every code, ties kept."""
    tables = read_sources(spark, source_dir, ("log_logradouro",))
    return diagnostics.latest_street_per_code(tables)


def folded_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows that differ only in case or trailing spaces, and the kept spelling."""
    exact = addresses.consolidate(read_sources(spark, source_dir), EXACT)
    return diagnostics.folded_duplicate_groups(exact)


def codes_with_several_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes with more than one row in the merged address list."""
    merged = addresses.consolidate(read_sources(spark, source_dir), FOLDED)
    return diagnostics.codes_with_several_rows(merged)


def approx_distinct_codes_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct street codes per state."""
    tables = read_sources(spark, source_dir, ("log_logradouro",))
    return diagnostics.approx_distinct_codes_by_state(tables)


# Reading and typing the sources.


def read_source_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The street table as stored, read with its declared schema."""
    return read_table(spark, source_dir, "log_logradouro")


def staged_postal_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postal-unit table in staging types (ids as text, long text refused)."""
    return conform_types(read_table(spark, source_dir, "log_unid_oper"))


# Delivered ';' files.


def audit_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines that do not split into the eight dimension fields."""
    lines = read_table(spark, source_dir, "export_lines")
    return audit_field_count(lines).select("line_no", "file_name", "line", "field_count")


def load_postal_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered ';' files parsed into typed columns; malformed files left out whole."""
    loaded, _ = parse_files(read_table(spark, source_dir, "export_lines"))
    return loaded


# The published dimension.


def build_postal_dimension(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """The rows the published dimension holds, tokens made with ``salt``."""
    merged = addresses.consolidate(read_sources(spark, source_dir), FOLDED)
    return dimension.build_dimension(merged, salt)


def city_code_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken ranges of published codes that belong to a single city."""
    return regions.city_code_ranges(read_table(spark, source_dir, "dim_postal"))


def refresh_impact_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that a refresh would keep, add and remove, by region, sector and city."""
    old = read_table(spark, source_dir, "dim_postal")
    return regions.refresh_impact(old, _published_addresses(spark, source_dir))


def renamed_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Street names that vanished from the dimension, with the new names that replace them."""
    old = read_table(spark, source_dir, "dim_postal")
    return renamed.renamed_streets(old, _published_addresses(spark, source_dir))


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the published dimension determine which others."""
    return profile.column_dependencies(read_table(spark, source_dir, "dim_postal"))


def _published_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = addresses.consolidate(read_sources(spark, source_dir), FOLDED)
    return dimension.published_addresses(merged)


def street_label_tokens(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """The token of every distinct street label."""
    tables = read_sources(spark, source_dir, ("log_logradouro",))
    return dimension.street_label_tokens(tables, salt)


def token_mismatches(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """Published tokens checked against tokens recomputed with the owner's salt."""
    return dimension.token_mismatches(read_table(spark, source_dir, "dim_postal"), salt)


def dimension_change_set(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """Rows to add to and remove from the published dimension to reach a new build."""
    old = read_table(spark, source_dir, "dim_postal")
    return dimension.dimension_change_set(old, build_postal_dimension(spark, source_dir, salt))


def unexportable_dimension_rows(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """Built rows the legacy ';' export cannot carry, with the reason."""
    return dimension.unexportable_rows(build_postal_dimension(spark, source_dir, salt))


def recoded_addresses(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """Published addresses whose code no longer applies, with their present codes."""
    old = read_table(spark, source_dir, "dim_postal")
    return changes.recoded_addresses(old, build_postal_dimension(spark, source_dir, salt))


def rekeyed_street_tokens(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    """Street tokens published under an earlier salt, mapped to those of ``salt``."""
    old = read_table(spark, source_dir, "dim_postal")
    return dimension.rekeyed_tokens(old, build_postal_dimension(spark, source_dir, salt))
