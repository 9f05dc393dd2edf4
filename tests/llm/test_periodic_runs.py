"""Periodic runs against a search that compares all words, on rows that each test builds."""

import hashlib
import random
import re

import numpy as np
import pytest
from weft.llm.periodic_runs import find_runs, lyndon_words, periodic_runs


def repeating(rng, alphabet, size):
    """Symbols with stretches that repeat a few of them."""
    found = []
    while len(found) < size:
        root = [rng.randrange(alphabet) for _ in range(rng.randrange(1, 6))]
        found += (root * rng.randrange(1, 8))[: rng.randrange(1, 30)]
    return found[:size]


def all_runs(words, copies=4, least=6):
    """Every run by comparing the words one period apart, for each period."""
    runs = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period if end > start else 0
            covered = any(s <= start and s + n >= start + length and period % p == 0 for s, n, p in runs)
            if length >= max(least, copies * period) and not covered:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_lyndon_words_and_their_groups():
    rng = random.Random(4)
    for _ in range(300):
        text = repeating(rng, rng.choice([1, 2, 3, 9]), rng.randrange(1, 40))
        words = [text[i : next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text))] for i in range(len(text))]
        length, group = lyndon_words(np.array(text))
        assert length.tolist() == [len(w) for w in words]
        assert all((group[i] == group[j]) == (words[i] == words[j]) for i in range(len(text)) for j in range(i))


@pytest.mark.parametrize("copies, least", [(3, 1), (4, 6), (5, 12)])
def test_runs_of_symbols(copies, least):
    rng = random.Random(copies)
    for _ in range(400):
        text = repeating(rng, rng.choice([1, 2, 3, 9]), rng.randrange(1, 80))
        assert find_runs(np.array(text), copies, least) == all_runs(text, copies, least)


def test_empty_table_and_too_few_copies(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(empty).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(empty, copies=3)
