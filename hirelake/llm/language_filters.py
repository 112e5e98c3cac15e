"""Language identification with bit-sliced Bloom filters of character trigrams.

One table of slots serves all languages: slot s holds a bit per language, so
and-ing the slots of a trigram gives at once every language whose filter has
it. A text is in the language with the largest share of its trigrams, after
taking out what the filter's false positives add.

Filters are learnt from a bounded sample of labelled documents per language;
a trigram belongs to a language where it is at least a quarter as common as in
the language that uses it most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
PIECE = 1 << 20
SLOT_BITS = 18
LANGUAGES_PER_WORD = 64
# Odd 64-bit multipliers, one per probe of the filter.
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """The text's lower-case letter trigrams as exact 63-bit codes, a million characters at a time.

    Everything but letters counts as one space, also at both ends.
    """
    for at in range(0, len(text or ""), PIECE):
        letters = NOT_LETTERS.sub(" ", text[at : at + PIECE].lower()).strip()
        if any(map(str.isalpha, letters)):  # Signs such as ½ pass the pattern, but are no letters.
            c = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            yield c[:-2] << np.uint64(42) | c[1:-1] << np.uint64(21) | c[2:]


def slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint64(k)) >> np.uint64(64 - SLOT_BITS) for k in PROBES]


@dataclass
class LanguageFilters:
    """languages: names in bit order. table: slots x words of 64 languages."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self):
        bits = range(len(self.languages))
        fill = [float((self._bit(self.table[:, b // 64], b)).mean()) for b in bits]
        self.false_rate = np.array(fill) ** len(PROBES)

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return masks >> np.uint64(language % LANGUAGES_PER_WORD) & np.uint64(1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the corrected share of trigrams it has; ('und', 0) without letters or languages."""
        hits, n = np.zeros(len(self.languages)), 0
        for codes in trigrams(text):
            n += len(codes)
            where = slots(codes)
            for w in range(self.table.shape[1]):
                column = self.table[:, w]
                masks = column[where[0]] & column[where[1]] & column[where[2]]
                for b in range(w * 64, min(len(self.languages), w * 64 + 64)):
                    hits[b] += np.count_nonzero(masks & np.uint64(1 << b % 64))
        if not n or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((hits / n - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for language, texts in pdf.groupby("language")["text"]:
            for text in texts:
                for codes in trigrams(text):
                    code, n = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"language": language, "code": code.astype(np.int64), "n": n})


def _slot_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        bit = np.left_shift(np.uint64(1), (pdf["position"] % 64).to_numpy().astype(np.uint64)).view(np.int64)
        for where in slots(pdf["code"].to_numpy().astype(np.uint64)):
            yield pd.DataFrame({"slot": where.astype(np.int64), "word": pdf["position"] // 64, "bits": bit})


def learn_filters(
    labelled: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    id_col: str = "doc_id",
    docs_per_language: int = 2000,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit the filters on about docs_per_language documents of each language, chosen by a hash of their id.

    Rows without a text or language are left out. What comes to the driver is
    bounded by the number of languages and the fixed size of the table.
    """
    rows = labelled.select(
        F.col(language_col).alias("language"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("pick")
    ).where(F.col("language").isNotNull() & F.col("text").isNotNull())
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    words = max(1, -(-len(languages) // LANGUAGES_PER_WORD))
    table = np.zeros((1 << SLOT_BITS, words), np.uint64)
    if not languages:
        return LanguageFilters([], table)
    spark = labelled.sparkSession
    names = spark.createDataFrame(
        [(k, i, min(1.0, docs_per_language / sizes[k])) for i, k in enumerate(languages)],
        "language string, position int, share double",
    )
    sample = rows.join(F.broadcast(names), "language").where(
        F.pmod("pick", F.lit(1 << 30)) < F.col("share") * (1 << 30)
    )
    counts = (
        sample.select("language", "text")
        .mapInPandas(_count_trigrams, "language string, code long, n long")
        .groupBy("language", "code")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "language").withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(Window.partitionBy("code"))
    own = rates.withColumn("most", most).where(F.col("rate") >= min_ratio * F.col("most"))
    bits = (
        own.join(F.broadcast(names), "language")
        .select("code", "position")
        .mapInPandas(_slot_bits, "slot long, word int, bits long")
        .groupBy("slot", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .toPandas()
    )
    table[bits["slot"], bits["word"]] = bits["bits"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, table)


def predict_language(filters: LanguageFilters, text: Column) -> Column:
    """Struct of lang_pred and score for a text column; null and letterless texts are 'und' with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
