"""Near copies that are all edits of one text: every pair over the similarity must end in one group."""

import random

import numpy as np
import pandas as pd

from kwatera.llm.near_duplicates import _parities, near_duplicate_groups


def _runs(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_edits_of_one_text_are_grouped_as_by_all_pairs(spark):
    # made-up texts: one text with one to six of its words replaced, some edits shared by several texts
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(0, 150, 6), draw.randrange(1, 7)):
            words[at] = f"x{draw.randrange(3)}at{at}" if i % 3 else f"y{i}"
        texts.append(" ".join(words))
    runs = [_runs(t) for t in texts]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            same = len(runs[i] & runs[j])
            if same >= 0.8 * (len(runs[i]) + len(runs[j]) - same):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.group_id for r in near_duplicate_groups(rows, "id", "text").collect()}
    assert len(set(got.values())) > 1
    assert got == {i: top(i) for i in range(len(texts))}


def test_parity_maps_never_differ_in_more_bits_than_the_sets_do_in_runs():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        runs = np.unique(draw.integers(0, 2**32, size, np.uint32))
        other = np.unique(np.append(runs[size // 5 :], draw.integers(0, 2**32, size // 7, np.uint32)))
        a, b = _parities(pd.Series([runs.tobytes(), other.tobytes()]))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(np.setxor1d(runs, other))


def test_no_texts_have_no_groups(spark):
    found = near_duplicate_groups(spark.createDataFrame([], "id long, text string"), "id", "text")
    assert found.columns == ["id", "group_id"] and found.isEmpty()
