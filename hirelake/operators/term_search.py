"""Which of many terms occur in a text, found in one pass over the text.

Small vocabularies are searched by expressions, one for each term. Beyond some
hundred terms an Aho-Corasick automaton takes over, whose time does not depend
on how many terms there are.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EXPRESSION_TERMS = 500


class TermFinder:
    """Finds the numbers of all terms that are substrings of a text, in rising order."""

    def __init__(self, terms: Sequence[str]):
        numbers: dict[str, list[int]] = {}
        for k, term in enumerate(terms):
            numbers.setdefault(term, []).append(k)
        self.always = numbers.pop("", [])
        self.automaton = ahocorasick.Automaton()
        for term, found in numbers.items():
            self.automaton.add_word(term, found)
        self.automaton.make_automaton()

    def __call__(self, text: str) -> list[int]:
        found = set(self.always)
        if len(self.automaton):
            found.update(k for _, numbers in self.automaton.iter(text) for k in numbers)
        return sorted(found)


def by_terms(terms: Sequence[str], summary: Callable, result: str, data_type: pa.DataType, *texts: Column) -> Column:
    """summary(numbers of the terms in the first text, *all texts) for every row; a null text counts as ''."""

    @F.arrow_udf(result)
    def summarised(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        find = TermFinder(terms)
        for columns in batches:
            rows = zip(*([t or "" for t in c.to_pylist()] for c in columns))
            yield pa.array([summary(find(row[0]), *row) for row in rows], data_type)

    return summarised(*texts, F.lit(""))
