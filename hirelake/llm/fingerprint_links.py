"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 places, set where most of the text's
word shingles have it set in their hash, so close texts differ in few bits.
Fingerprints are cut into blocks; two that differ in at most d bits agree on
all blocks but d, so every choice of d blocks to leave out gives a join key,
and the Hamming distance decides inside the join. The keys fix most of the
bits, which keeps the rows that meet on one key few even inside a large family
of near copies. Equal fingerprints are one node, so exact copies never pair up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.components import connected_components
from hirelake.plans.lineage import cut_lineage

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
EVERY_BYTE = np.uint64(0x0101010101010101)

SEED = 42


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first.

    A byte of a word counts one bit in eight, so 255 hashes are summed before a byte could overflow.
    """
    spread = hashes >> np.arange(8, dtype=np.uint64)[:, None] & EVERY_BYTE
    sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=1)
    return sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.ravel()


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if count > 1 else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
        ones += set_bits(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pd.Series], shingle_words: int) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) per row; the fingerprint's 64 bits are kept in a signed long."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _fingerprint_batches(batches, shingle_words)

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def _block_masks(max_bits: int) -> list[int]:
    """Masks of the bits that stay when max_bits of the blocks are left out, for each choice, as signed longs."""
    n = max_bits + 4
    edges = [BITS * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [((1 << BITS) - 1) & ~sum(left_out) for left_out in combinations(blocks, max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) of all nodes whose fingerprints differ in 1 to max_bits bits.

    nodes: (node, fingerprint) with each fingerprint once.
    """
    keys = nodes.select(
        "node",
        "fingerprint",
        F.explode(
            F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in
                      enumerate(_block_masks(max_bits))])
        ).alias("block"),
    )
    a, b = keys.alias("a"), keys.alias("b")
    return a.join(
        b,
        (F.col("a.block") == F.col("b.block"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_bits),
    ).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row; component_id is the smallest doc_id reachable over close pairs.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Rows that share a doc_id are one document. Rows with a null doc_id link like
    any other, and get null only if no document they reach has an id. Other
    columns are not used and not returned.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    lowest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    repeated = marked.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    same_id = marked.join(repeated.where(F.col("a") != F.col("b")), "doc_id").select(
        F.col("fingerprint").alias("src"), F.col("a").alias("dst")
    )
    nodes = lowest.select(F.col("fingerprint").alias("node"), "fingerprint")
    found = connected_components(close_pairs(nodes, max_bits).unionByName(same_id))
    grouped = lowest.join(found, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = grouped.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
