"""Vocabularies of thousands of terms give what a loop over all terms gives."""

import random

import pytest

from hirelake.operators import  term_search


def _word(rng):
    return "".join(rng.choices("abcdefgh", k=rng.randint(2, 5)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, " ".join(_word(rng) for _ in range(3)), " ".join(_word(rng) for _ in range(30)) + " Remote") for i in range(60)]
    return rows + [(100, None, None), (101, "", "")]


def test_finder_equals_a_loop():
    rng = random.Random(4)
    terms = [_word(rng) for _ in range(6000)] + ["", "ab", "ab"]
    find = term_search.TermFinder(terms)
    for text in ["", "ab", *(" ".join(_word(rng) for _ in range(20)) for _ in range(50))]:
        assert find(text) == [k for k, t in enumerate(terms) if t in text]
    assert term_search.TermFinder([])("ab") == []
