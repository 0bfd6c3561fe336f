"""Secrets in text: assigned passwords, access keys, long hex and random strings.

Three patterns find secrets by form. The rest are found by token efficiency:
a byte-pair vocabulary learned from ordinary text needs many tokens for a
random string, so few characters per token mark a string nobody wrote by hand.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

FOUND = ArrayType(
    StructType(
        [
            StructField("start", IntegerType(), False),
            StructField("rank", IntegerType(), False),
            StructField("kind", StringType(), False),
            StructField("end", IntegerType(), False),
        ]
    ),
    False,
)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that look random but identify something public.
KNOWN = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|(sha(1|224|256|384|512)|md5)[-:=_].*"  # named digests
    r"|[0-9+/_=.~-]+"  # numbers, dates and rulers
    r"|(([A-Z]?[a-z]+|[A-Z]+)([+/_=.~-]+|$))+"  # words, of any language, and names made of them
    r"|[vV]?[0-9]+(\.[0-9]+)++([.+-][A-Za-z0-9]{1,10})*"  # versions
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
    r"|[0-9a-fA-F]{128}"  # digests by length
)
# What may follow such a name: hex digits, or base 64 as long as a digest in it.
DIGEST = re.compile(
    r"[0-9a-fA-F-]+|[A-Za-z0-9+/_-]{22}==|[A-Za-z0-9+/_-]{27}=|[A-Za-z0-9+/_-]{43}="
    r"|[A-Za-z0-9+/_-]{64}|[A-Za-z0-9+/_-]{86}=="
)
DIGEST_NAME = re.compile(r"(sha-?\d*|md5|digest|checksum|integrity|commit|etag|uuid)\W{0,3}$", re.I)
# A link; its group is the host, which is public.
LINK = re.compile(r"(?:https?://|www\.)(?:[^\s/?#@]*@)?([^\s/?#@]*)\S*", re.I)
STEP = re.compile(r"[/=]")
LEAST = 16  # characters of a string that is tested, by default

# The pattern that splits text before byte-pair merging, as the vocabulary expects it.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@functools.cache
def _pieces(least: int) -> re.Pattern:
    """Strings of ``least`` characters or more; full stops at their ends belong to the sentence."""
    first = "[A-Za-z0-9+/_=-]"
    return re.compile(rf"(?<!{first}){first}[A-Za-z0-9+/_=.~-]{{{least - 1},}}(?<![.~])")


@functools.cache
def _encoding(vocabulary: str):
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_public(text: str, start: int, piece: str) -> bool:
    if KNOWN.fullmatch(piece):
        return True
    return bool(DIGEST.fullmatch(piece) and DIGEST_NAME.search(text[max(0, start - 16) : start]))


def _is_random(text: str, start: int, piece: str, vocabulary: str, ratio: float) -> bool:
    if _is_public(text, start, piece):
        return False
    return len(piece) < ratio * len(_encoding(vocabulary).encode_ordinary(piece))


def _disjoint(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, overlapping ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _without(
    start: int, end: int, cuts: list[tuple[int, int]], least: int
) -> list[tuple[int, int]]:
    """What is left of a stretch of text, less disjoint ``cuts``, in parts of ``least`` or more."""
    parts = []
    for at in range(max(0, bisect.bisect(cuts, (start,)) - 1), len(cuts)):
        first, last = cuts[at]
        if first >= end:
            break
        parts.append((start, first))
        start = max(start, last)
    return [(a, b) for a, b in [*parts, (start, end)] if b - a >= least]


def secrets_of(
    text: str | None, vocabulary: str, ratio: float, least: int = LEAST
) -> list[tuple[int, int, str, int]]:
    """``(start, rank of kind, kind, end)`` of each secret, in order.

    Positions count code points. Of a string that holds a secret found by form,
    only the rest is tested for randomness. In links, the user, each step of the
    path and each value are strings of their own.
    """
    if not text:
        return []
    found = [
        (m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6
    ]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    by_form = [(start, end) for start, _, _, end in found]
    links = list(LINK.finditer(text))
    hosts = [m.span(1) for m in links]
    marks = [i.span() for m in links for i in STEP.finditer(text, *m.span())]
    cuts = _disjoint(by_form + hosts + marks)
    for m in _pieces(least).finditer(text):
        if _is_public(text, m.start(), m[0]):
            continue
        for start, end in _without(m.start(), m.end(), cuts, least):
            if _is_random(text, start, text[start:end], vocabulary, ratio):
                found.append((start, 3, "random", end))
    return sorted(found)


def _vocabulary_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    vocabulary: str | None = None,
    ratio: float = 2.0,
    least: int = LEAST,
) -> DataFrame:
    """Adds ``secrets``: the spans ``(start, rank, kind, end)`` found in each text.

    ``vocabulary`` is a tiktoken rank file (by default ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names); strings of ``least`` characters or more with fewer
    than ``ratio`` characters per token count as random. Known digests, identifiers, versions
    and plain words do not, in any language. Texts are scanned whole, however long. Null and empty texts have no
    secrets; repeated rows are scanned alike; all other columns stay, and a
    column named ``secrets`` is replaced.
    """

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        path = _vocabulary_file(vocabulary)
        return pd.Series([secrets_of(t, path, ratio, least) for t in texts], dtype=object)

    return docs.withColumn("secrets", scan.asNondeterministic()(F.col(text)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: secrets of each form, a digest of their places, all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    by_form = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(by_form), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )


def _masked(text: str, spans: list[tuple[int, int, str, int]], mask: str) -> str:
    kept, at = [], 0
    for start, _, _, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def mask_secrets(
    docs: DataFrame,
    mask: str = "[secret]",
    vocabulary: str | None = None,
    ratio: float = 2.0,
    least: int = LEAST,
) -> DataFrame:
    """``docs`` with each secret in ``text`` (see ``find_secrets``) replaced by ``mask``.

    No row is dropped. Overlapping secrets become one mask. Rows without secrets, and null
    texts, stay as they are, and so do all other columns.
    """

    # Found and masked in one step, so that a task needs one Python worker, not two.
    @F.pandas_udf(StringType())
    def masked(texts: pd.Series) -> pd.Series:
        path = _vocabulary_file(vocabulary)
        return texts.map(lambda t: _masked(t, secrets_of(t, path, ratio, least), mask), na_action="ignore")

    rows = docs.select(F.struct("*").alias("row"))
    text = masked(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
