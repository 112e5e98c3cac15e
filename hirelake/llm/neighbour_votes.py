"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

A text is a vector of hashed terms of two kinds: its words, and trigrams of
character classes (case, digits, each punctuation mark), which tell how it is
written in any language. Repeated neighbouring words count as a term of their
own. A truncated singular value decomposition of a bounded labelled sample
gives the latent space. The sample's vectors are broadcast, every text is
compared with all of them, block by block, and its nearest neighbours vote
with the weight of their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.columns import hashed_sample

WORD_TERMS = 1024
STYLE_TERMS = 1024
TERMS = WORD_TERMS + STYLE_TERMS
BLOCK = 256
PIECE = 1 << 20


def _classes() -> np.ndarray:
    """Class of each byte: letters by case, digits, white space, and every other ASCII mark as itself."""
    kind = np.arange(256, dtype=np.uint32)
    kind[ord("a") : ord("z") + 1] = kind[128:] = ord("a")
    kind[ord("A") : ord("Z") + 1] = ord("A")
    kind[ord("0") : ord("9") + 1] = ord("0")
    return kind


CLASSES = _classes()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def term_vector(text: str | None) -> np.ndarray:
    """Damped counts of the text's terms, each kind scaled to length one; zeros for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, style = np.zeros(WORD_TERMS), np.zeros(STYLE_TERMS)
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE]
        ids = np.fromiter(map(xxhash.xxh32_intdigest, piece.lower().split()), np.uint32)
        if not len(ids):
            continue
        words += np.bincount(ids % (WORD_TERMS - 1), minlength=WORD_TERMS)
        words[-1] += np.count_nonzero(ids[1:] == ids[:-1])
        c = CLASSES[np.frombuffer(piece, np.uint8)]
        if len(c) > 2:
            codes = (c[:-2] << np.uint32(16) | c[1:-1] << np.uint32(8) | c[2:]) * np.uint32(0x9E3779B1)
            style += np.bincount(codes >> np.uint32(22), minlength=STYLE_TERMS)
    return np.concatenate([_unit(np.sqrt(words)), _unit(np.sqrt(style))]).astype(np.float32)


@dataclass
class NeighbourModel:
    """terms: weighted projection of terms to the latent space. vectors, labels: the labelled sample."""

    terms: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float = 8.0

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of the neighbours' weighted votes for label 1; 0 for texts without words or with no sample."""
        rows = np.stack([term_vector(t) for t in texts])
        if not len(self.labels):
            return np.zeros(len(texts))
        cosines = _unit(rows @ self.terms) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(float) ** self.sharpness
        votes = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.where(rows.any(1), np.clip(votes, 0, 1), 0.0)


def latent_space(rows: np.ndarray, dimensions: int, seed: int = 1) -> np.ndarray:
    """Terms x dimensions: inverse document frequency times the leading right singular vectors, by subspace iteration."""
    weight = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))) + 0.1
    weighted = rows * weight.astype(np.float32)
    basis = np.random.default_rng(seed).standard_normal((rows.shape[1], min(dimensions + 16, *rows.shape)))
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
    return (weight[:, None] * (basis @ turn.T)[:, :dimensions]).astype(np.float32)


def _term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for at in range(0, len(pdf), BLOCK):
            part = pdf.iloc[at : at + BLOCK]
            terms = [term_vector(t).astype(np.float16).tobytes() for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "terms": terms})


def learn_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 4000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> NeighbourModel:
    """Fit on sample_rows labelled documents at most, chosen by a hash of their id.

    Rows without a label or text are left out. Labels are 0 or 1.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull()
    )
    picked = hashed_sample(known, "doc_id", sample_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    rows = (
        texts.join(F.broadcast(picked), "doc_id")
        .mapInPandas(_term_rows, f"doc_id {docs.schema[id_col].dataType.simpleString()}, label double, terms binary")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .toPandas()
    )
    if rows.empty:
        empty = np.zeros((0, 1), np.float32)
        return NeighbourModel(np.zeros((TERMS, 1), np.float32), empty, np.zeros(0), neighbours)
    matrix = np.stack([np.frombuffer(t, np.float16) for t in rows["terms"]]).astype(np.float32)
    terms = latent_space(matrix, dimensions)
    return NeighbourModel(terms, _unit(matrix @ terms).astype(np.float32), rows["label"].to_numpy(float), neighbours)


def quality_score(model: NeighbourModel, text: Column) -> Column:
    """Score from 0 to 1 for a text column; higher means that label 1 is likelier. Texts without words score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [shared.value.score(list(texts.iloc[at : at + BLOCK])) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    return score(text)
