"""Longest common subsequences of hashed items (lines, runs of words)."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from cepdim.llm.words import mix


def label_occurrences(items: np.ndarray) -> np.ndarray:
    """Items made unique: the second copy of an item differs from the first, and so on."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(items))
    nth = np.empty(len(items), dtype=np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(nth > 0, mix(items + nth * np.uint64(0x9E3779B97F4A7C15)), items)


def _longest_rise(values: np.ndarray) -> np.ndarray:
    """Positions of a longest increasing subsequence."""
    if len(values) < 2 or (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    tails, at, before = [], [], np.empty(len(values), dtype=np.int64)
    for i, v in enumerate(values.tolist()):
        k = bisect_left(tails, v)
        before[i] = at[k - 1] if k else -1
        if k == len(tails):
            tails.append(v)
            at.append(i)
        else:
            tails[k], at[k] = v, i
    out = []
    i = at[-1]
    while i >= 0:
        out.append(i)
        i = before[i]
    return np.array(out[::-1])


def common_in_order(
    a: np.ndarray, b: np.ndarray, band: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of their common items, kept in the same order in both.

    Both arrays must hold each item once (see ``label_occurrences``). With
    ``band``, items that moved by more than that many places do not align.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if band is not None:
        near = np.abs(at_a - at_b) <= band
        at_a, at_b = at_a[near], at_b[near]
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    kept = _longest_rise(at_b)
    return at_a[kept], at_b[kept]
