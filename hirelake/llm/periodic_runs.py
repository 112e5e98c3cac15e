"""Stretches of a text that repeat with a fixed period, such as looping generator output.

A run is a stretch of words in which words one period apart are identical, for
its smallest period q, at least four periods and six words long, and as long as
it can be. A run with q from B to 2B-1 holds a whole block of B words, aligned
to multiples of B, that stands again q words later. So for B = 1, 2, 4, ... each
block is slid over the words that follow it: the sum of squared differences of
word numbers is zero where the block stands again. All those sums come from one
convolution, a number-theoretic transform that is exact in whole numbers. Every
distance found is then extended word by word, which also settles chance zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
PRIME = 7 * 2**20 + 1
GENERATOR = 3
LARGEST_BLOCK = 4096  # Longer periods are found by the first 4096 words of their block.
WORDS_AT_ONCE = 1 << 17
RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME, between -PRIME/2 and PRIME/2, in place. x holds whole numbers below 2^53 as floats."""
    times = x * (1.0 / PRIME)
    np.rint(times, out=times)
    times *= PRIME
    x -= times
    return x


def _powers(root: int, exponents: np.ndarray, order: int) -> np.ndarray:
    table = np.empty(order)
    value = 1
    for k in range(order):
        table[k] = value
        value = value * root % PRIME
    return _reduced(table[exponents % order])


class _Transform:
    """Number-theoretic transform of rows of 2b numbers as matrix products, split as rows x columns.

    Products of reduced numbers stay below 2^46 and at most 128 are summed, so
    floats hold every sum exactly. Coefficient k = i + rows * j lies at (i, j).
    """

    def __init__(self, b: int):
        n = 2 * b
        self.b, self.n = b, n
        self.rows = 1 if n <= 64 else 1 << ((n.bit_length() - 1) // 2)
        self.cols = n // self.rows
        root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
        back = pow(root, -1, PRIME)
        i, j = np.arange(self.rows), np.arange(self.cols)
        self.by_row = _powers(root, np.outer(i, i) * self.cols, n)
        self.turn = _powers(root, np.outer(i, j), n)
        self.by_col = _powers(root, np.outer(j, j) * self.rows, n)
        share = pow(n, -1, PRIME)
        half = self.rows // 2 or 1  # Only shifts below b are wanted, the upper half of the numbers.
        self.row_back = _powers(back, np.outer(i, i) * self.cols, n)[:half]
        self.turn_back = _powers(back, np.outer(i, j), n)
        self.col_back = _reduced(_powers(back, np.outer(j, j) * self.rows, n) * share)
        k = (i[:, None] + self.rows * j).ravel()
        place = np.empty(n, np.int64)
        place[k] = np.arange(n)
        self.mirrored = place[-k % n]
        self.sign = 1.0 - 2.0 * (k % 2)

    def forward(self, cells: np.ndarray) -> np.ndarray:
        """Coefficients of each cell of b numbers, followed by b zeros."""
        x = np.zeros((len(cells), self.n))
        x[:, : self.b] = cells
        if self.rows > 1:
            x = _reduced(self.by_row @ x.reshape(-1, self.rows, self.cols))
            x = _reduced(x * self.turn)
        return _reduced(x.reshape(-1, self.cols) @ self.by_col).reshape(-1, self.n)

    def first_half_back(self, x: np.ndarray) -> np.ndarray:
        x = _reduced(x.reshape(-1, self.cols) @ self.col_back)
        if self.rows > 1:
            x = _reduced(x.reshape(-1, self.rows, self.cols) * self.turn_back)
            x = _reduced(self.row_back @ x)
        return x.reshape(-1, self.n if self.rows == 1 else self.b)[:, : self.b]


_transform = cache(_Transform)


def _standing_again(values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance): aligned blocks that stand again scale to 2*scale-1 words later, as do the blocks after them.

    values: the reduced number of each word. A few pairs may be wrong, since a
    sum can be zero modulo PRIME by chance.
    """
    b = min(scale, LARGEST_BLOCK)
    step = scale // b
    cells = -(-len(values) // b)
    padded = np.zeros((cells + 2 * step + 2) * b)
    padded[: len(values)] = values
    t = _transform(b)
    coefficients = t.forward(padded.reshape(-1, b))
    squares = np.concatenate([[0.0], np.cumsum(_reduced(padded * padded))])
    energy = (squares[b:-1] - squares[: -b - 1]).reshape(-1, b)
    own = slice(0, cells, step)
    blocks = np.arange(0, cells, step)
    mirrored = coefficients[own].take(t.mirrored, axis=1)
    starts, distances = [], []
    for r in range(step):
        first, second = (slice(k, k + cells, step) for k in (step + r, step + r + 1))
        window = t.sign * coefficients[second]
        window += coefficients[first]
        sums = -2 * t.first_half_back(_reduced(mirrored * _reduced(window)))
        sums += energy[own, :1]
        sums += energy[first]
        again = np.abs(_reduced(sums)) < 0.5
        block, shift = np.nonzero(again[:-1] & again[1:])
        starts.append(blocks[block] * b)
        distances.append(shift + scale + r * b)
    return np.concatenate(starts), np.concatenate(distances)


def _agreeing(words: np.ndarray, at: int, distance: int, limit: int, step: int) -> int:
    """How many words from `at` on, going by step up to limit, equal the word `distance` further."""
    found, size = 0, 64
    while True:
        left = (limit - at) * step
        if left <= 0:
            return found
        take = min(size, left)
        span = slice(at, at + take) if step > 0 else slice(at - take + 1, at + 1)
        same = words[span] == words[span.start + distance : span.stop + distance]
        same = same if step > 0 else same[::-1]
        if not same.all():
            return found + int(np.argmin(same))
        found, at, size = found + take, at + take * step, size * 2


def _is_smallest_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the first `period` words of a run are no repetition of a shorter stretch."""
    part, rest, factor = words[start : start + period], period, 2
    while rest > 1:
        factor = factor if factor * factor <= rest else rest
        if rest % factor == 0:
            if np.array_equal(part, np.roll(part, period // factor)):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def runs_of_texts(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in texts that lie one after the other, longest text first.

    words: word numbers; starts: where each text begins, and the end of the last.
    """
    found: list[tuple[int, int, int]] = []
    lengths = np.diff(starts)
    values = _reduced(words + 1.0)
    scale = 1
    while True:
        texts = int(np.count_nonzero(lengths >= max(MIN_WORDS, MIN_PERIODS * scale)))
        if not texts:
            return found
        size = int(starts[texts])
        at, distance = _standing_again(values[:size], scale)
        b = min(scale, LARGEST_BLOCK)
        if b >= 8:
            # Inside a run of short period a block stands again very often. A longer period can only lead
            # from there to another such run, and then it maps the end of the one to the end of the other.
            tail = np.full(size + 2 * scale + b, -1)
            for s, length, period in found:
                if period * 4 <= b <= length:
                    tail[s : s + length - b + 1] = s + length
            mapped = (tail[at] < 0) | (tail[np.minimum(at + distance, len(tail) - 1)] == tail[at] + distance)
            at, distance = at[mapped], distance[mapped]
        order = np.lexsort((at, distance))
        last, until = 0, 0
        for p, d in zip(at[order].tolist(), distance[order].tolist()):
            if d == last and p < until:
                continue
            text = int(np.searchsorted(starts, p, "right")) - 1
            low, high = int(starts[text]), int(starts[text + 1])
            ahead = _agreeing(words, p, d, high - d, 1)
            behind = _agreeing(words, p - 1, d, low - 1, -1) if ahead else 0
            last, until = d, p + max(ahead, 1)
            length = ahead + behind + d
            if ahead and length >= max(MIN_WORDS, MIN_PERIODS * d) and _is_smallest_period(words, p - behind, d):
                found.append((p - behind, length, d))
        scale *= 2


def _batches_of_texts(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """Numbers of the texts that can hold a run, longest first, in groups of some 130,000 words."""
    chosen = sorted((k for k, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda k: -len(texts[k]))
    group, size = [], 0
    for k in chosen:
        if group and size + len(texts[k]) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(k)
        size += len(texts[k])
    if group:
        yield group


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start, then period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for group in _batches_of_texts(texts):
        together = pa.array(list(chain.from_iterable(texts[k] for k in group)), pa.large_binary())
        words = together.dictionary_encode().indices.to_numpy().astype(np.int64)
        starts = np.concatenate([[0], np.cumsum([len(texts[k]) for k in group])])
        for start, length, period in sorted(runs_of_texts(words, starts), key=lambda r: (r[0], r[2])):
            text = int(np.searchsorted(starts, start, "right")) - 1
            runs[group[text]].append((start - int(starts[text]), length, period))
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run contains after its first period, joined by one space."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k])


def periodic_runs(text: Column) -> Column:
    """struct(runs, collapsed) of a text column: every periodic run, and the text with each run cut to one period.

    Words are runs of anything but ASCII white space, numbered from 0. runs is
    sorted by start, then period. A null, empty or blank text has no runs and
    collapses to the empty string; a text of any length is searched as a whole.
    """

    @F.arrow_udf(RUNS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [(t or "").encode("utf-8").split() for t in batch.to_pylist()]
            runs = find_runs(texts)
            flat = np.array([r for text in runs for r in text], np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
            collapsed = pa.array([_collapsed(t, r).decode("utf-8") for t, r in zip(texts, runs)], pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), collapsed], ["runs", "collapsed"])

    return found(text)
