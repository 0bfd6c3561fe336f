"""Column expressions for address text: folding, labels and ';' lines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter of the published files.
DELIMITER = ";"
# What the street keeps instead of the delimiter.
DELIMITER_REPLACEMENT = ","


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Case-insensitive, trailing-space-insensitive comparison key.

    Lower case with trailing spaces (U+0020 only) removed. Leading spaces,
    accents, punctuation and the Unicode normal form still count, so
    ``'Sé '`` and ``'SÉ'`` fold alike but ``' Sé'`` does not.
    NULL folds to NULL.
    """
    return F.lower(F.rtrim(_col(c)))


def street_label(kind: Column | str, name: Column | str) -> Column:
    """Street type, one space, street name; a missing part counts as ''.

    Both parts missing give a single space, never NULL.
    """
    return F.concat(
        F.coalesce(_col(kind), F.lit("")), F.lit(" "), F.coalesce(_col(name), F.lit(""))
    )


def replace_delimiter(c: Column | str) -> Column:
    """Turns every ';' into ','; NULL stays NULL."""
    return F.replace(_col(c), F.lit(DELIMITER), F.lit(DELIMITER_REPLACEMENT))


def stringify(c: Column | str) -> Column:
    """The value as text, NULL as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def strip_quotes(c: Column | str) -> Column:
    """Removes every double quote."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """Makes '' NULL, as an unquoted empty field reads back."""
    return F.nullif(_col(c), F.lit(""))


def to_line(cols: Iterable[Column | str], sep: str = DELIMITER) -> Column:
    """Joins the fields into one line, NULL written as an empty field.

    ``concat_ws`` alone would skip NULLs and shift the later fields.
    """
    return F.concat_ws(sep, *[stringify(c) for c in cols])


def quote_field(c: Column | str, sep: str = DELIMITER) -> Column:
    """Renders one field so that it survives a reload exactly.

    NULL is an empty unquoted field; '' and any value holding the delimiter,
    a double quote, CR or LF is enclosed in quotes with inner quotes doubled;
    anything else is written bare, spaces kept.
    """
    v = _col(c).cast("string")
    needs_quotes = (
        (v == F.lit(""))
        | v.contains(sep)
        | v.contains('"')
        | v.contains("\r")
        | v.contains("\n")
    )
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(v)


def to_quoted_line(cols: Iterable[Column | str], sep: str = DELIMITER) -> Column:
    """Joins the fields into one record with :func:`quote_field` quoting."""
    return F.concat_ws(sep, *[quote_field(c, sep) for c in cols])


# What a double quote becomes on a finished line, per layout: the legacy
# layout removes quotes, the dump layout doubles them.
QUOTE_RULES = {"remove": "", "double": '""'}


def field_count(line: Column | str, sep: str = DELIMITER) -> Column:
    """Number of fields a line splits into: one more than its delimiters.

    An empty line has one field. Quotes have no special meaning.
    """
    c = _col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + F.lit(1)).cast(
        "int"
    )


def has_line_break(c: Column | str) -> Column:
    """True when the text holds a CR or an LF."""
    v = _col(c)
    return v.contains("\r") | v.contains("\n")


def is_well_formed_code(c: Column | str) -> Column:
    """True when the postal code is exactly eight ASCII digits.

    Spaces, hyphens, other lengths, non-ASCII digits and '' all fail; NULL
    gives NULL. Nothing is trimmed first.
    """
    v = _col(c)
    return (F.length(v) == 8) & (F.translate(v, "0123456789", "") == F.lit(""))


def is_int_text(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal integer in INT range.

    Spaces anywhere make it fail. NULL gives NULL.
    """
    v = _col(c)
    return v.rlike(r"^[+-]?[0-9]+\z") & v.try_cast("int").isNotNull()
