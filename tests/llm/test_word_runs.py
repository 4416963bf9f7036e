"""Runs of words against a search of every period, and Lyndon words against their definition."""

import random

import numpy as np
import pytest

from replicant.llm import word_runs


def plain_runs(words):
    """All runs, by trying each period at each place."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                phrase = words[start : start + period]
                if not any(period % d == 0 and phrase == phrase[:d] * (period // d) for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts(rng):
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [rng.randrange(4) for _ in range(rng.randrange(1, 7))] * rng.randrange(2, 7)
        yield words


def test_runs_match_a_search_of_every_period():
    for words in texts(random.Random(3)):
        assert word_runs.word_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_lyndon_words_match_their_definition():
    for letters in texts(random.Random(4)):
        n = len(letters)
        # The longest Lyndon word at i ends where a smaller suffix starts.
        want = [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]
        assert word_runs.lyndon_lengths(letters) == want, letters


def test_long_repeats_take_no_long_time():
    words = np.array([1, 2, 1, 3, 1, 2, 4] * 30_000 + [5] * 100_000, np.int64)
    assert word_runs.word_runs(words) == [(0, 210_000, 7), (210_000, 100_000, 1)]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "so so so so so so\tit is", "x"), (4, "so so so so so so\tit is", "x"), (None, "a b", "x"), (5, "go on " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.repeated_phrases(docs).collect())
    copy = ("4", [(0, 6, 1)], "so it is")
    assert found == [("1", [], ""), ("2", [], ""), ("3", [], ""), copy, copy, ("5", [(0, 100_000, 2)], "go on"), ("None", [], "a b")]
    assert word_runs.run_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["small", "odd"])
def test_digests_of_the_given_documents(spark, request, size):
    from hashlib import sha256
    docs = spark.read.parquet(f"{request.getfixturevalue(size)}/documents.parquet")
    rows = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    for doc in docs.collect():
        words = (doc.text or "").encode().split()
        if len(words) > 1500:
            continue
        runs, row = plain_runs(words), rows[doc.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(b" ".join(word for i, word in enumerate(words) if i not in dropped)).hexdigest()
