"""Runs of repeated words against a search of every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ridgeline.llm.periodic_runs import find_periodic_runs, periodic_runs, run_report


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng: random.Random) -> list[int]:
    kinds = rng.choice([1, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 200))]
    for _ in range(rng.randint(0, 4)):
        root = [rng.randrange(kinds) for _ in range(rng.randint(1, 20))]
        at, length = rng.randint(0, len(words)), rng.randint(20, 90)
        words[at:at] = (root * (length // len(root) + 1))[:length]
    return words + words[rng.randint(0, len(words)):] * rng.choice([0, 0, 0, 4])


def test_same_runs_as_a_search_of_every_period():
    rng, n = random.Random(5), 0
    for _ in range(100):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        found = periodic_runs(np.array(sum(texts, []), np.int32), bounds)
        got = list(zip(found.start.tolist(), (found.stop - found.start).tolist(), found.period.tolist()))
        expected = [(start + int(at), length, period) for text, at in zip(texts, bounds) for start, length, period in all_runs(text)]
        assert got == expected
        n += len(got)
    assert n > 200


def test_runs_of_odd_rows(spark):
    """Nulls, empty and very long texts, repeated rows, a null id and a column named like a result."""
    loop = " ".join(["so", "it", "goes"] * 10)
    rows = [(1, loop, 0), (1, loop, 0), (2, None, 0), (3, " \n\t ", 0), (None, "a " * 24, 0), (4, "b " * 23, 0),
            (5, "x\n" * 100_000 + loop, 0), (6, "é é " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in find_periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(0, 30, 3)], "so it goes"), (1, [(0, 30, 3)], "so it goes"), (2, [], ""), (3, [], ""), (None, [(0, 24, 1)], "a"),
        (4, [], ("b " * 23).strip()), (5, [(0, 100_000, 1), (100_000, 30, 3)], "x so it goes"), (6, [(0, 30, 1)], "é é")], key=str)
    assert find_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_periodic_runs(docs, least_words=10)


def test_report_names_the_run_with_most_periods(spark):
    text = " ".join(["a", "b", "c", "d", "e", "f", "g", "h"] * 4 + ["x"] * 25 + ["y"] * 25)
    rows = run_report(spark.createDataFrame([(1, text), (2, "no run here")], "doc_id long, text string")).collect()
    first, second = sorted(rows, key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 32, 25, 1, 25_000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
