import random

import numpy as np
import pytest

from horae.llm import spelling
from horae.llm.spelling import as_codes, group_spellings, near_counts, near_within


def is_near(a, b):
    """One inserted, deleted or replaced letter apart, by trying all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words(seed, count=400):
    """Words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    return sorted({"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_all_near_pairs(seed):
    words = made_words(seed)
    every = np.ones(len(words), bool)
    left = np.array([random.Random(w).random() < 0.4 for w in words])
    for length in range(5, 11):
        shorter = {(a, b) for a in words for b in words if a < b and min(len(a), len(b)) == length and is_near(a, b)}
        for first, second in ((every, every), (left, ~left)):
            found = [tuple(sorted((words[a], words[b]))) for a, b in zip(*near_within(words, first, second, length))]
            met = {(a, b) for a, b in shorter if first is every or left[words.index(a)] != left[words.index(b)]}
            assert len(found) == len(set(found)) and set(found) == met


def test_blocks_of_a_frequent_half(spark):
    """All words share their first letters, so that their bin takes many blocks."""
    words = ["prefix" + w for w in made_words(9, 150)]
    n = {w: 5 + i % 7 for i, w in enumerate(words)}
    rows = near_counts(spark.createDataFrame(list(n.items()), "word string, n long"), block_words=16).collect()
    near = {w: [x for x in words if is_near(w, x)] for w in words}
    assert {r.word: r.n_near for r in rows} == {w: len(x) for w, x in near.items() if x}
    assert {r.word: r.best.near for r in rows} == {w: min(x, key=lambda y: (-n[y], y)) for w, x in near.items() if x}


def test_forms_and_roots(spark):
    words = {"kitchen": 130, "kitchens": 26, "kitchenss": 5, "kitchem": 27, "garden": 4, "gardenia": 6, "Élèves": 5, "élèves": 5}
    rows = [(" ".join([word] * n),) for word, n in words.items()] + [(None,), ("",), ("short words",), ("kitchen2kitchen",)]
    found = {r.word: tuple(r)[1:] for r in group_spellings(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {
        "kitchen": (None, "kitchen", 132, 2, None),
        "kitchens": ("kitchen", "kitchen", 26, 2, 132),
        "kitchenss": ("kitchens", "kitchen", 5, 1, 26),
        "kitchem": (None, "kitchem", 27, 1, None),
        "gardenia": (None, "gardenia", 6, 0, None),
        # Only A-Z are lower-cased.
        "Élèves": (None, "Élèves", 5, 1, None),
        "élèves": (None, "élèves", 5, 1, None),
    }


def test_long_words_ties_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    long = "ab" * 5000
    rows = [(" ".join([long] * 25 + [long + "x"] * 5 + ["planet"] * 5 + ["planes"] * 25 + ["planed"] * 25), 1, 2)] * 2
    found = {r.word: r.form for r in group_spellings(spark.createDataFrame(rows, "text string, word int, n int")).collect()}
    assert found == {long: None, long + "x": long, "planet": "planed", "planes": None, "planed": None}
    empty = spark.createDataFrame([], "text string")
    assert group_spellings(empty).collect() == [] and group_spellings(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_codes_keep_order_and_length():
    assert as_codes(["ab", "é"]).tolist() == [[97, 98], [233, 0]]
