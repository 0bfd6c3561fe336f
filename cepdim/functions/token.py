"""Salted street token: a short, deterministic join key for street text.

The token is the first 20 characters of the standard Base64 encoding of
PBKDF2-HMAC-SHA1 over the text, with the UTF-8 bytes of the text as the
password, the UTF-16LE bytes (no byte-order mark) of the salt as the salt,
4 iterations and a 16-byte key. NULL and '' have no token.

Spark has no HMAC or PBKDF2 expression, so the token runs as an Arrow-batched
pandas UDF: one Python call per batch, each distinct value in the batch
hashed once. The token is a join key, not protection: it is fast to compute
and the salt is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters of the published token.
ITERATIONS = 4
KEY_BYTES = 16
TOKEN_CHARS = 20


def check_salt(salt: str | None) -> str:
    """The salt itself; fails when it is missing or empty."""
    if salt is None or not isinstance(salt, str) or salt == "":
        raise ValueError("a non-empty salt is required to compute street tokens")
    return salt


def token_function(
    salt: str, empty_as_null: bool = True
) -> Callable[[str | None], str | None]:
    """Plain Python version of the token, for one value at a time."""
    import base64
    import hashlib

    salt_bytes = check_salt(salt).encode("utf-16-le")

    def token(value: str | None) -> str | None:
        if value is None or (empty_as_null and value == ""):
            return None
        digest = hashlib.pbkdf2_hmac(
            "sha1", value.encode("utf-8"), salt_bytes, ITERATIONS, KEY_BYTES
        )
        return base64.b64encode(digest).decode("ascii")[:TOKEN_CHARS]

    return token


def _token_udf(salt: str, empty_as_null: bool):
    salt_bytes = check_salt(salt).encode("utf-16-le")
    iterations, key_bytes, chars = ITERATIONS, KEY_BYTES, TOKEN_CHARS

    # Defined inside this factory so that it is shipped to the Python workers
    # by value and they need only the standard library, not this package.
    def tokens(values):
        import base64
        import hashlib

        import pandas as pd

        keep = values.notna() & (values != "") if empty_as_null else values.notna()
        distinct = values[keep].unique()
        lookup = {
            v: base64.b64encode(
                hashlib.pbkdf2_hmac("sha1", v.encode("utf-8"), salt_bytes, iterations, key_bytes)
            ).decode("ascii")[:chars]
            for v in distinct
        }
        return pd.Series(values.map(lookup), dtype=object)

    return F.pandas_udf(tokens, "string")


def street_token(c: Column | str, salt: str, empty_as_null: bool = True) -> Column:
    """Token column of a text column; NULL gives NULL, and so does '' by default.

    The salt is required and has no default. ``empty_as_null=False`` hashes
    '' like any other text.
    """
    col = F.col(c) if isinstance(c, str) else c
    return _token_udf(salt, empty_as_null)(col)


def pseudonymize(df, column: str, salt: str, out: str = "rua_hash"):
    """Adds ``out``, the token of ``column``; NULL and '' get none."""
    return df.withColumn(out, street_token(column, salt))
