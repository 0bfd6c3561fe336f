"""Word hashes of whole Arrow string batches, computed with numpy.

Words are runs of characters other than ASCII white space. Folding lowers
letters and drops ASCII punctuation, so that copies that differ only in case
or punctuation have the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

# Bytes of text that are hashed at once.
PART_BYTES = 1 << 20

# A fixed random value per byte and an odd base: sums of value * base^position
# hash any stretch of bytes from two prefix sums.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    if n:
        factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and where each text's words begin.

    Returns ``(hashes, starts)``: the words of text ``i`` are
    ``hashes[starts[i]:starts[i + 1]]``. A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if fold:
        texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else None
    if data is None or not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = offsets - offsets[0]
    if fold:
        keep = ~_PUNCTUATION[data]
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        data, offsets = data[keep], kept_before[offsets]
    in_word = ~_SPACE[data]
    # A word also ends where its text ends, even with no space between texts.
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    before = np.concatenate(([False], in_word[:-1]))
    begins = np.flatnonzero(in_word & (~before | new_text[:-1]))
    after = np.concatenate((in_word[1:], [False]))
    ends = np.flatnonzero(in_word & (~after | new_text[1:])) + 1
    weights = _powers(_BASE, len(data))
    sums = np.concatenate(
        (np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * weights, dtype=np.uint64))
    )
    hashes = (sums[ends] - sums[begins]) * _powers(_INVERSE, len(data))[begins]
    return mix(hashes), np.searchsorted(begins, offsets)


def text_parts(texts: pa.Array, rows: int) -> Iterator[slice]:
    """Slices of at most ``rows`` texts and about a million bytes.

    Hashing needs some 40 bytes for each byte of a part, so long texts come in
    smaller parts. One text is never cut.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = int(np.searchsorted(sizes, before + PART_BYTES, side="right"))
        end = min(max(end, start + 1), start + rows)
        yield slice(start, end)
        start = end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + words[i : i + count]
    return mix(out)
