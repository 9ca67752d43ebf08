"""Periodic runs against a search over all periods and places."""

import random

import numpy as np
import pytest

from tickbars.llm import runs
from tickbars.llm.textblocks import scramble


def all_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end, period) for (start, end), period in found.items())


@pytest.mark.parametrize("shortest", [2, 4, 12, 20])
def test_runs_of_random_words(shortest):
    rng = random.Random(shortest)
    for n in range(150):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
        if n % 3:
            a, p = rng.randrange(n), rng.randint(1, n)
            words = [words[i if i < a else min(n - 1, a + (i - a) % p)] for i in range(n)]
        found = runs.find_runs(scramble(np.array(words, np.uint64)), n, shortest)
        assert [tuple(r) for r in found.tolist()] == all_runs(words, shortest)


def test_texts_without_their_repeats(spark):
    rng = random.Random(4)
    texts = ["ab cd " * 8 + "end", "x " * 50_000, "É\t \nü z " * 7, " a" * 11, " a" * 12, "one two", "a " * 6, "a " * 6, "", " \n ", None,
             " ".join(rng.choice("ab") for _ in range(500)), "start " + "long phrase of words that comes back " * 300 + "a" * 500_000]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id int, text string, runs string, size int").repartition(2)
    found = runs.mark_runs(docs)
    assert found.columns == ["doc_id", "text", "size", "runs", "collapsed"]
    for row in found.collect():
        words = (row["text"] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        if len(words) > 10_000:
            assert row["collapsed"] == "x" and row["runs"] == [(0, 50_000, 1)]
            continue
        expected = all_runs(words)
        repeated = {i for start, end, period in expected for i in range(start + period, end)}
        assert [tuple(r) for r in row["runs"]] == [(a, b - a, p) for a, b, p in expected]
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert runs.mark_runs(docs.limit(0)).count() == 0


def test_summary_of_the_longest_run(spark):
    row = runs.run_summary(spark.createDataFrame([(1, "q " + "a b " * 7 + "a z " + "c " * 15)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 1, 15, 2, 7500)
    row = runs.run_summary(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["exponent_milli"]) == (0, None, None)
