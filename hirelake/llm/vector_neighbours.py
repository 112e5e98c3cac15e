"""Nearest vectors of many queries, found by counting collisions on random lines.

Every vector is projected on a few dozen random lines, each kept as an array
sorted by projection. On each line a window around the query takes in the
vectors whose projections are close; all windows widen together until the
search may end. A vector that lies in enough windows is close with high
probability, and only such vectors are measured exactly.

The table is cut into blocks of bounded size by a hash of the id, and each
block answers all queries, themselves in blocks. No vector or query travels
through the driver, and a family of equal vectors spreads over all blocks.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 32_768
LINES = 64
# Windows end up this many times as wide as the distance of the worst neighbour found. A vector at that
# distance then lies in a window with chance 2 * Phi(HALF_WIDTH) - 1.
HALF_WIDTH = 0.5
FOUND_AT_LEAST = 0.97


def collision_threshold(lines: int, half_width: float, found_at_least: float) -> int:
    """Most collisions to ask for so that a true neighbour has them with chance found_at_least."""
    p = 2 * NormalDist().cdf(half_width) - 1
    chance = 1.0
    for needed in range(lines + 1):
        if chance < found_at_least:
            return needed - 1
        chance -= math.comb(lines, needed) * p**needed * (1 - p) ** (lines - needed)
    return lines


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(1).standard_normal((vectors.shape[1], LINES))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0).T.astype(np.int32).ravel()
        self.places = np.sort(places, axis=0).T.copy()
        self.spread = float(places.std())
        self.needed = collision_threshold(LINES, HALF_WIDTH, FOUND_AT_LEAST)
        self.slack = 1e-9 * (1 + float(np.abs(places).max()))  # Equal vectors may differ in their last digits.

    def _windows(self, at: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """First and last+1 place of each line's window, counted through all lines."""
        n = len(self.ids)
        low = [np.searchsorted(line, p - radius - self.slack, "left") for line, p in zip(self.places, at)]
        high = [np.searchsorted(line, p + radius + self.slack, "right") for line, p in zip(self.places, at)]
        starts = np.arange(LINES) * n
        return starts + low, starts + high

    def _entries(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Vectors that stand from low to high on each line, one after the other."""
        return np.concatenate([self.order[a:b] for a, b in zip(low.tolist(), high.tolist()) if a < b] or [self.order[:0]])

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors with another id, nearest first, ties by id."""
        n = len(self.ids)
        at = query @ self.lines
        counts = np.zeros(n, np.int64)
        measured = self.ids == query_id
        wanted = min(k, n - int(measured.sum()))
        near, distances = np.empty(0, np.int64), np.empty(0)
        radius = self.spread / 8
        low = high = None
        while len(near) < wanted or (wanted and radius < HALF_WIDTH * distances[wanted - 1]):
            if len(near) >= wanted:
                radius = HALF_WIDTH * distances[wanted - 1]
            elif low is not None:
                radius = radius * 2 + self.slack
            wider_low, wider_high = self._windows(at, radius)
            rings = [(wider_low, wider_high)] if low is None else [(wider_low, low), (high, wider_high)]
            for ring in rings:
                counts += np.bincount(self._entries(*ring), minlength=n)
            low, high = wider_low, wider_high
            new = np.flatnonzero((counts >= self.needed) & ~measured)
            measured[new] = True
            apart = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            near, distances = np.concatenate([near, new]), np.concatenate([distances, apart])
            best = np.lexsort((self.ids[near], distances))[:k]
            near, distances = near[best], distances[best]
        return self.ids[near], distances


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _without_repeated_ids(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, of rows that share an id the one with the smallest vector."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors of each row where is_query holds.

    score is the Euclidean distance in double precision, rank counts from 1,
    ties go to the smaller id. A true neighbour is found with a chance of at
    least 0.97, whatever the vectors. A query is never its own neighbour, and
    rows that share an id are one vector, the smallest. Rows with a null id,
    and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part. Vectors of different lengths are not compared.
    Fewer than k other vectors give fewer rows, an empty table none.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"), is_query.alias("asks")
    )
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = (max(1, math.ceil(c / ROWS_PER_BLOCK)) for c in found)

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Rows with a block of their own by hash, repeated for each block of the other side."""
        return part.select(
            "id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def search(key: tuple, block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(queries):
            index = CollisionIndex(*_without_repeated_ids(block))
            for query_id, query in zip(*_without_repeated_ids(queries)):
                ids, distances = index.nearest(query_id, query, k)
                out.append((np.full(len(ids), query_id), ids, distances))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    cell = ["length", "block", "query_block"]
    near = (
        dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*cell)
        .cogroup(dealt(rows.where("asks"), "query_block", query_blocks, "block", blocks).groupBy(*cell))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
