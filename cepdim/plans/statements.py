"""Plain-SQL statements of what the jobs return, for checking them in DuckDB.

Each function returns one statement over the tables registered under their
own names. Statements that build on another (a built dimension is the merged
list plus tokens) are put together here from the ``.sql`` files.
"""

from __future__ import annotations

from itertools import combinations

from cepdim.plans import sql_text, with_relations
from cepdim.schemas import DIMENSION_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES

SOURCES = "cepdim.sources"


def salted_tokens(salt: str) -> str:
    """Tokens of relation ``token_input(v)`` for ``salt``."""
    return sql_text("salted_tokens").replace("__SALT_HEX__", salt.encode("utf-16-le").hex())


def consolidated_addresses() -> str:
    return sql_text("consolidated_addresses")


def consolidated_addresses_exact() -> str:
    return sql_text("consolidated_addresses_exact")


def published_dimension(salt: str) -> str:
    return with_relations(
        sql_text("published_dimension"),
        [
            ("consolidated_addresses", consolidated_addresses()),
            (
                "token_input",
                "SELECT DISTINCT rua AS v FROM consolidated_addresses WHERE rua <> ''",
            ),
            ("salted_tokens", salted_tokens(salt)),
        ],
    )


def street_label_tokens(salt: str) -> str:
    labels = (
        "SELECT DISTINCT replace(coalesce(tlo_tx, '') || ' ' || coalesce(log_no, ''), ';', ',')"
        " AS v FROM log_logradouro"
    )
    return with_relations(
        sql_text("street_label_tokens"),
        [("token_input", labels), ("salted_tokens", salted_tokens(salt))],
    )


def token_mismatches(salt: str) -> str:
    return with_relations(
        sql_text("token_mismatches"),
        [
            ("token_input", "SELECT DISTINCT rua AS v FROM dim_postal WHERE rua IS NOT NULL"),
            ("salted_tokens", salted_tokens(salt)),
        ],
    )


def dimension_change_set(salt: str) -> str:
    return with_relations(
        sql_text("dimension_change_set"), [("published_dimension", published_dimension(salt))]
    )


def unexportable_dimension_rows(salt: str) -> str:
    return with_relations(
        sql_text("unexportable_dimension_rows"),
        [("published_dimension", published_dimension(salt))],
    )


def codes_with_several_rows() -> str:
    return with_relations(
        sql_text("codes_with_several_rows"),
        [("consolidated_addresses", consolidated_addresses())],
    )


def folded_duplicate_groups() -> str:
    return with_relations(
        sql_text("folded_duplicate_groups"),
        [("consolidated_addresses_exact", consolidated_addresses_exact())],
    )


def postal_file_lines() -> str:
    return sql_text("postal_file_lines", SOURCES)


def bad_export_lines() -> str:
    return sql_text("bad_export_lines", SOURCES)


def staged_postal_units() -> str:
    return sql_text("staged_postal_units", SOURCES)


def stored_streets() -> str:
    return sql_text("stored_streets", SOURCES)


def backed_up_dimension() -> str:
    return sql_text("backed_up_dimension")


def latest_staged_streets() -> str:
    return sql_text("latest_staged_streets")


def newest_month_dimension() -> str:
    return with_relations(
        sql_text("newest_month_dimension"), [("postal_file_lines", postal_file_lines())]
    )


def legacy_export_lines(salt: str) -> str:
    return with_relations(
        sql_text("legacy_export_lines", SOURCES),
        [("published_dimension", published_dimension(salt))],
    )


def quoted_records() -> str:
    return sql_text("quoted_records", SOURCES)


def staging_summary() -> str:
    """Per source column: its staged type, non-NULL values and the table's rows."""
    kept = {"int", "string", "boolean", "double", "timestamp", "timestamp_ntz"}
    selects = []
    for table in SOURCE_TABLES:
        for f in SOURCE_SCHEMAS[table].fields:
            staged = f.dataType.simpleString()
            staged = staged if staged in kept else "string"
            selects.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"'{staged}' AS staged_type, count({f.name}) AS non_null, count(*) AS rows "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


def streamed_street_tokens(salt: str) -> str:
    """Every street row's id, label and token (one row per street row)."""
    label = "replace(coalesce(tlo_tx, '') || ' ' || coalesce(log_no, ''), ';', ',')"
    return with_relations(
        f"SELECT s.log_nu, {label} AS rua, t.token AS rua_hash "
        f"FROM log_logradouro s JOIN salted_tokens t ON t.v = {label}",
        [
            ("token_input", f"SELECT DISTINCT {label} AS v FROM log_logradouro"),
            ("salted_tokens", salted_tokens(salt)),
        ],
    )


def _over_published_addresses(name: str) -> str:
    """A statement over ``published_addresses``, the rows a new build would publish."""
    text = ("pais", "uf", "cidade", "bairro", "rua")
    cleaned = ", ".join(f"nullif(replace({c}, '\"', ''), '') AS {c}" for c in text)
    published = (
        "SELECT nullif(replace(cep, '\"', ''), '') AS codigo, cod_cidade, "
        f"{cleaned} FROM consolidated_addresses"
    )
    relations = [
        ("consolidated_addresses", consolidated_addresses()),
        ("published_addresses", published),
    ]
    return with_relations(sql_text(name), relations)


def refresh_impact() -> str:
    return _over_published_addresses("refresh_impact")


def renamed_streets() -> str:
    return _over_published_addresses("renamed_streets")


def audit_past_exports() -> str:
    return with_relations(
        sql_text("audit_past_exports"), [("street_history", sql_text("street_history"))]
    )


def rekeyed_tokens(salt: str) -> str:
    return with_relations(
        sql_text("rekeyed_tokens"), [("published_dimension", published_dimension(salt))]
    )


def column_dependencies() -> str:
    """One count per rule, put together for all pairs and triples of columns."""
    columns = DIMENSION_COLUMNS
    determinants = [(c,) for c in columns] + list(combinations(columns, 2))
    return "\nUNION ALL\n".join(
        f"SELECT '{','.join(d)}' AS determinant, '{c}' AS dependent,"
        " coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS value_count,"
        " coalesce(sum(n - most), 0)::BIGINT AS violations FROM ("
        f"SELECT sum(n) AS n, max(n) AS most FROM (SELECT {','.join(d)}, {c}, count(*) AS n"
        f" FROM dim_postal WHERE {' AND '.join(f'{k} IS NOT NULL' for k in d)} GROUP BY ALL)"
        f" GROUP BY {','.join(d)})"
        for d in determinants
        for c in columns
        if c not in d
    )
