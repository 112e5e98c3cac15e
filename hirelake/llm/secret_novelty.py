"""Secret scanning by pattern, and by novelty against a primed compressor.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings. Other secrets have no pattern, but they are random: a compressor that
already knows common identifiers and the text around a string still can't
shorten it. So a long string near a word such as "key" or "credential" is
compressed once with and once without it, and reported if it adds nearly as
many bytes as random characters would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Words that make a string near them sensitive.
SENSITIVE = ("key", "secret", "token", "passw", "credential", "auth", "bearer", "private", "signature", "login")
REACH, AROUND = 40, 200
# Bytes that each character adds: random letters and digits cost about 0.75, words and identifiers under 0.6.
MIN_NOVELTY = 0.68
PARTS = 8

Span = tuple[str, int, int]


def _sensitive(text: str) -> bool:
    text = text.lower()
    return any(word in text for word in SENSITIVE)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three fixed patterns, leftmost and non-overlapping within each."""
    spans: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


@dataclass
class NoveltyScanner:
    """identifiers: common words of the corpus, which prime the compressor."""

    identifiers: bytes

    def __post_init__(self):
        primed = zstandard.ZstdCompressionDict(self.identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=6, dict_data=primed if self.identifiers else None)

    def __reduce__(self):
        return NoveltyScanner, (self.identifiers,)

    def novelty(self, candidate: str, around: str) -> float:
        """Compressed bytes that the candidate adds to the text around it, per character."""
        known = around.encode("utf-8", "surrogatepass")
        size = len(self.compressor.compress(known))
        return (len(self.compressor.compress(known + candidate.encode())) - size) / len(candidate)

    def spans(self, text: str | None) -> list[Span]:
        """All spans in order of start and kind; novel ones don't overlap those of the patterns."""
        if not text:
            return []
        found = pattern_spans(text)
        if _sensitive(text):
            taken = bytearray(len(text))
            for _, a, b in found:
                taken[a:b] = b"\1" * (b - a)
            for m in CANDIDATE.finditer(text):
                a, b = m.span()
                if taken.find(1, a, b) >= 0 or not _sensitive(text[max(0, a - REACH) : a]):
                    continue
                around = text[max(0, a - AROUND) : a] + text[b : b + AROUND]
                if self.novelty(m[0], around) >= MIN_NOVELTY:
                    found.append(("novel", a, b))
        return in_order(found, KINDS)


def learn_identifiers(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    words: int = 4000,
    min_documents: int = 3,
) -> NoveltyScanner:
    """Prime a scanner with the words that most documents of each source have, counted over all documents.

    The sources take turns, each with its next most common word, so a large one
    can't fill the dictionary. Words of fewer than min_documents documents may
    be secrets themselves and are left out. Without a source_col, all documents are one source.
    """
    source = F.col(source_col) if source_col in docs.columns else F.lit(None).cast("string")
    counts = (
        docs.select(source.alias("source"), F.explode(F.array_distinct(F.split(text_col, r"[^A-Za-z_]+"))).alias("word"))
        .where(F.length("word").between(2, 40))
        .groupBy("source", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("word")))
        .where(F.col("total") >= min_documents)
        .withColumn("part", F.pmod(F.xxhash64("word"), F.lit(PARTS)))
    )
    # Ranked in parts first, so that no task sorts all words of a large source. By hash, each part
    # has about an equal share of a source's first words; half as many again and 100 leave ample room.
    order = [F.desc("n"), F.desc("total"), "word"]
    for keys, most in ((["source", "part"], words * 3 // (2 * PARTS) + 100), (["source"], words)):
        counts = counts.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("turn") <= most)
    common = (
        counts.groupBy("word")
        .agg(F.min("turn").alias("turn"), F.max("total").alias("total"))
        .orderBy("turn", F.desc("total"), "word")
        .limit(words)
        .collect()
    )
    return NoveltyScanner(" ".join(r["word"] for r in reversed(common)).encode())


def secret_spans(scanner: NoveltyScanner, text: Column) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; empty for null and empty texts."""
    shared = SparkSession.active().sparkContext.broadcast(scanner)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in shared.value.spans(t)] for t in texts])

    return scan(text)
