"""Generic DataFrame operators used by the postal jobs."""

from cepdim.operators.audit import audit_field_count
from cepdim.operators.relational import (
    EXACT,
    FOLDED,
    comparison_key,
    distinct_rows,
    enrich,
    exclude_covered,
    keep_top_rank,
    union_distinct,
    with_code,
)

__all__ = [
    "EXACT",
    "FOLDED",
    "audit_field_count",
    "comparison_key",
    "distinct_rows",
    "enrich",
    "exclude_covered",
    "keep_top_rank",
    "union_distinct",
    "with_code",
]
