"""The postal jobs, built from the generic operators and column functions.

Some jobs have a plain-SQL statement of their result beside their code
(``<name>.sql``), written over tables registered under their own names; the
test suite runs it in DuckDB to check the Spark job. ``statements`` puts the
composed ones together.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources


def sql_text(name: str, package: str = __name__) -> str:
    """The SQL statement ``<name>.sql`` of a package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_relations(sql: str, relations: Sequence[tuple[str, str]]) -> str:
    """Puts named sub-queries in front of a statement as common table expressions."""
    lines = sql.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).strip()
    ctes = ",\n".join(f"{name} AS (\n{sub.strip()}\n)" for name, sub in relations)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
