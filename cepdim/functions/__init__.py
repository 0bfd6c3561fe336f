"""Column expressions used by the postal jobs."""

from cepdim.functions.text import (
    empty_to_null,
    field_count,
    fold,
    has_line_break,
    is_int_text,
    is_well_formed_code,
    quote_field,
    replace_delimiter,
    street_label,
    stringify,
    strip_quotes,
    to_line,
    to_quoted_line,
)
from cepdim.functions.token import pseudonymize, street_token, token_function

__all__ = [
    "empty_to_null",
    "field_count",
    "fold",
    "has_line_break",
    "is_int_text",
    "is_well_formed_code",
    "pseudonymize",
    "quote_field",
    "replace_delimiter",
    "street_label",
    "street_token",
    "stringify",
    "strip_quotes",
    "to_line",
    "to_quoted_line",
    "token_function",
]
