"""Finding personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers in their standard forms. What they leave of a text's numeric passages
is searched by a semi-Markov model: it scores whole candidate spans (how many
digits in how many groups, checksum, brackets, what touches the span) and picks
the boundaries and kinds that are best together by dynamic programming over
spans of bounded length.

The model is trained on passages of the corpus that the patterns have labelled.
To learn other ways of writing, each is also seen with the sign and country code
of its phone numbers left out, and, as counter-examples, with a wrong check digit in
its card numbers, with half of its addresses, and with all its numbers cut short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.columns import hashed_sample

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMERIC = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
MAX_ATOMS = 16
# Longer passages aren't learnt from.
MAX_PASSAGE = 200
ATOMS_AT_ONCE = 500
# Log-odds that a span found by the model must have over being plain text.
MIN_SCORE = 2.0

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    """From each '@' outwards, so that long words without one cost nothing."""
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and non-overlapping within each kind."""
    spans = list(_emails(text)) if "@" in text else []
    if not re.search(r"[0-9]", text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """Properties of a whole candidate span and of the characters that touch it, as zeros and ones."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    n = sum(map(len, groups))
    before, after = text[start - 1 : start], text[end : end + 1]
    marks = set(re.sub(r"[0-9A-Za-z]", "", span))
    letters = re.search(r"[A-Za-z]", span) is not None
    numeric = not letters and "@" not in marks
    return np.array([
        1,
        "@" in marks and re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", span) is not None,
        "@" in marks,
        letters,
        numeric and n < 9,
        numeric and 9 <= n <= 11,
        numeric and 12 <= n <= 15,
        numeric and 16 <= n <= 19,
        n > 19,
        numeric and 12 <= n <= 19 and passes_luhn("".join(groups)),
        numeric and marks == {"."} and len(groups) == 4 and max(map(len, groups)) <= 3 and max(map(int, groups)) <= 255,
        span[0] == "+",
        span[0] == "+" and numeric and 9 <= n <= 15 and len(marks) > 1,
        numeric and 9 <= n <= 11 and len(groups) == 3 and bool(marks & set("()-")) and span.count("(") == span.count(")"),
        before == " " and text[start - 2 : start - 1].isdigit(),
        numeric and 2 <= len(groups) <= 5 and bool(marks & set("()-")),
        span.count("(") != span.count(")"),
        bool(marks - set("+()-. @_%")),
        span[-1] in " -.(+",
        span[0] in " -.)",
        bool(before) and (before.isalnum() or before in "+-.@("),
        bool(after) and (after.isalnum() or after in "-@)"),
        after == "." and text[end + 1 : end + 2].isalnum(),
        len(groups) > 5,
    ], float)


FEATURES = len(span_features("0", 0, 1))


def atom_edges(text: str) -> list[int]:
    """Where the smallest pieces of a text start, and its end."""
    return [m.start() for m in ATOM.finditer(text)] + [len(text)]


def all_spans(text: str, edges: list[int]) -> list[tuple[int, int]]:
    """Spans (from, to), counted in atoms, that neither start nor end with white space."""
    return [
        (i, j)
        for j in range(1, len(edges))
        for i in range(max(0, j - MAX_ATOMS), j)
        if not text[edges[i]].isspace() and not text[edges[j] - 1].isspace()
    ]


def features_of(text: str, edges: list[int], spans: list[tuple[int, int]]) -> np.ndarray:
    rows = [span_features(text, edges[i], edges[j]) for i, j in spans]
    return np.stack(rows) if rows else np.zeros((0, FEATURES))


def character_sums(text: str, edges: list[int]) -> np.ndarray:
    """How many digits, ASCII letters, '@', dots and white space come before each edge."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = codes | 32
    kinds = [(codes >= 48) & (codes <= 57), (lower >= 97) & (lower <= 122), codes == 64, codes == 46, (codes == 32) | (codes == 10)]
    return np.stack([np.concatenate([[0], np.cumsum(k)])[edges] for k in kinds])


def likely_spans(sums: np.ndarray, ends: range) -> list[tuple[int, int]]:
    """Spans that end at one of ends and can be personal data.

    They have an '@', or no letter and either 9 to 19 digits or four numbers
    parted by dots. Counting characters rules out all others at once, so long
    encoded passages cost little.
    """
    j = np.repeat(np.arange(ends.start, ends.stop), MAX_ATOMS)
    i = j - np.tile(np.arange(MAX_ATOMS, 0, -1), len(ends))
    i, j = i[i >= 0], j[i >= 0]
    digits, letters, at, dots, _ = sums[:, j] - sums[:, i]
    blanks = sums[4]
    numbers = (digits >= 9) & (digits <= 19) | (dots == 3) & (j - i == 7)
    inked = (blanks[i + 1] == blanks[i]) & (blanks[j] == blanks[j - 1])
    found = ((at > 0) | (letters == 0) & numbers) & inked
    return list(zip(i[found].tolist(), j[found].tolist()))


def best_spans(text: str, weights: np.ndarray) -> list[tuple[float, Span]]:
    """Score and span of the best segmentation of a text of any length.

    Only the best way to each atom is kept, and features are computed for a
    few hundred atoms at once, so time and memory grow with the text's length.
    """
    edges = atom_edges(text)
    n = len(edges) - 1
    sums = character_sums(text, edges)
    value, back = [0.0] * (n + 1), [None] * (n + 1)
    reached = 0
    for first in range(1, n + 1, ATOMS_AT_ONCE):
        spans = likely_spans(sums, range(first, min(first + ATOMS_AT_ONCE, n + 1)))
        if not spans:
            continue
        scores = features_of(text, edges, spans) @ weights
        for (i, j), kind, score in zip(spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
            while reached < j:
                reached += 1
                value[reached] = value[reached - 1]
            if value[i] + score > value[j]:
                value[j], back[j] = value[i] + score, (i, kind, score)
    found, j = [], reached
    while j:
        if back[j] is None:
            j -= 1
        else:
            i, kind, score = back[j]
            found.append((score, (KINDS[kind], edges[i], edges[j])))
            j = i
    return found[::-1]


@dataclass
class Passage:
    """Candidate spans of a short text: atoms lists its smallest pieces, from and to count them."""

    text: str

    def __post_init__(self):
        self.edges = atom_edges(self.text)
        self.n = len(self.edges) - 1
        self.spans = all_spans(self.text, self.edges)
        self.features = features_of(self.text, self.edges, self.spans)

    def gold(self, spans: list[Span]) -> list[tuple[int, int]]:
        """(candidate, kind) of the given spans, as far as they are candidates."""
        at = {(self.edges[i], self.edges[j]): k for k, (i, j) in enumerate(self.spans)}
        return [(at[a, b], KINDS.index(kind)) for kind, a, b in spans if (a, b) in at]

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each candidate and kind over all segmentations; plain atoms score 0."""
        into: list[list[int]] = [[] for _ in range(self.n + 1)]
        out: list[list[int]] = [[] for _ in range(self.n + 1)]
        for k, (i, j) in enumerate(self.spans):
            into[j].append(k)
            out[i].append(k)
        whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
        forward, backward = np.zeros(self.n + 1), np.zeros(self.n + 1)
        for j in range(1, self.n + 1):
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[self.spans[k][0]] + whole[k] for k in into[j])])
        for i in range(self.n - 1, -1, -1):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[self.spans[k][1]] + whole[k] for k in out[i])])
        ends = np.array([forward[i] + backward[j] for i, j in self.spans])
        return np.exp(scores + ends[:, None] - forward[-1]) if len(scores) else scores


def numeric_passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of words that hold a digit or '@' and are one character apart."""
    start = end = None
    for m in WORD.finditer(text):
        if not NUMERIC.search(m[0]):
            continue
        if end is not None and m.start() == end + 1:
            end = m.end()
            continue
        if end is not None:
            yield start, end
        start, end = m.span()
    if end is not None:
        yield start, end


@dataclass
class SpanModel:
    """weights: features x kinds; None until there was something to learn from."""

    weights: np.ndarray | None

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The patterns' spans, and those that the model adds beside them."""
        if not text or not NUMERIC.search(text):
            return [], []
        base = in_order(pattern_spans(text))
        if self.weights is None:
            return base, []
        added = []
        for a, b in numeric_passages(text):
            for x, y in _between(a, b, base):
                added += self._search(text, x, y)
        return base, added

    def _search(self, text: str, start: int, end: int) -> Iterator[Span]:
        passage = text[start:end]
        if sum(c.isdigit() for c in passage) >= 9 or "@" in passage:
            for score, (kind, a, b) in best_spans(passage, self.weights):
                if score >= MIN_SCORE:
                    yield kind, start + a, start + b


def _between(start: int, end: int, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of start to end that no taken span covers; taken is in order of start."""
    for _, a, b in taken:
        if b <= start:
            continue
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [
            (doc_id, text[a:b])
            for doc_id, text in zip(pdf["doc_id"], pdf["text"])
            for a, b in numeric_passages(text)
            if b - a <= MAX_PASSAGE
        ]
        yield pd.DataFrame(found, columns=["doc_id", "passage"])


def _training_set(texts: list[str]) -> list[tuple[Passage, list[tuple[int, int]]]]:
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        examples.append((text, spans))
        firsts = {kind: text[a:b] for kind, a, b in reversed(spans)}
        if phone := firsts.get("phone"):
            local = re.sub(r"^\+[0-9]+[ .-]*", "", phone)
            if sum(c.isdigit() for c in local) >= 9:
                examples.append((local, [("phone", 0, len(local))]))
        if card := firsts.get("card"):
            examples.append((card[:-1] + str((int(card[-1]) + 1) % 10), []))
        if email := firsts.get("email"):
            examples += [(email.partition("@")[0] + "@", []), ("@" + email.partition("@")[2], []), ("@", [])]
        if spans:
            short = re.sub(r"([0-9])[0-9]+", r"\1", text)
            examples.append((short, pattern_spans(short)))
    passages = [(Passage(t), s) for t, s in examples]
    return [(p, p.gold(s)) for p, s in passages if p.spans]


def train(texts: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
    """Maximise the conditional likelihood of the patterns' labels by gradient ascent with steps scaled per weight."""
    examples = _training_set(texts)
    if not any(gold for _, gold in examples):
        return SpanModel(None)
    weights, speed = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-8)
    for _ in range(rounds):
        slope = -decay * weights * len(examples)
        for passage, gold in examples:
            slope -= passage.features.T @ passage.marginals(passage.features @ weights)
            for k, kind in gold:
                slope[:, kind] += passage.features[k]
        slope /= len(examples)
        speed = 0.8 * speed + 0.2 * slope**2
        weights += rate * slope / np.sqrt(speed)
    return SpanModel(weights)


def learn_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000, sample_passages: int = 200
) -> SpanModel:
    """Train on sample_passages numeric passages at most, from sample_rows documents chosen by a hash of their id."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = hashed_sample(texts.select("doc_id"), "doc_id", sample_rows)
    rows = (
        texts.join(F.broadcast(ids.distinct()), "doc_id", "left_semi")
        .where(F.col("text").rlike("[0-9@]"))
        .mapInPandas(_examples, f"doc_id {docs.schema[id_col].dataType.simpleString()}, passage string")
        .select("passage")
        .distinct()
        .orderBy(F.xxhash64("passage"), "passage")
        .limit(sample_passages)
        .collect()
    )
    return train([r["passage"] for r in rows])


def personal_spans(model: SpanModel, text: Column) -> Column:
    """Struct of two arrays of (kind, start, end): `base` from the patterns and `added` by the model.

    Positions count code points, end exclusive. Null and empty texts have none.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    spans = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.spans(t) for t in texts]
            yield pd.DataFrame(
                [[[{"kind": k, "start": a, "end": b} for k, a, b in part] for part in both] for both in found],
                columns=["base", "added"],
            )

    return find(text)
