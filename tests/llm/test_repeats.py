"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import numpy as np

from cepdim.llm import repeats


def every_period(words, least, times=3):
    """All runs, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            smaller = (run[q:] == run[: length - q] for q in range(1, period))
            if end > start and length >= max(least, times * period) and not any(smaller):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_every_period_tried():
    rng = random.Random(4)
    runs = 0
    for _ in range(1500):
        n = rng.randrange(120)
        words = [rng.randrange(rng.choice([1, 2, 4, 50])) for _ in range(n)]
        for _ in range(3 if n else 0):
            start, period = rng.randrange(n), rng.randrange(1, 12)
            for i in range(start + period, min(n, start + rng.randrange(80))):
                words[i] = words[i - period]
        least = rng.choice([1, 5, 24])
        expected = every_period(words, least)
        runs += len(expected)
        got = repeats.periodic_runs(np.array(words, dtype=np.int64), least)
        assert [tuple(r) for r in got.tolist()] == expected
    assert runs > 1000


def test_documents_keep_the_first_period(spark):
    # Texts made up for the test.
    texts = [None, "", "\t\n", "one two", "x " * 30, "start " + "a b\tc\n" * 9 + "a end", "  " * 24]
    rows = [(i, t, "kept out") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in repeats.collapse_runs(docs).collect()}
    assert got == {
        0: ([], ""),
        1: ([], ""),
        2: ([], ""),
        3: ([], "one two"),
        4: ([(0, 30, 1)], "x"),
        5: ([(1, 28, 3)], "start a b c end"),
        6: ([(0, 24, 1)], " "),
        7: ([(0, 30, 1)], "x"),
    }
    report = {r.doc_id: tuple(r)[1:6] for r in repeats.run_report(docs).collect()}
    assert report[3] == (0, None, None, None, None)
    assert report[5] == (1, 1, 28, 3, 9333)
    assert repeats.collapse_runs(docs.limit(0)).collect() == []
