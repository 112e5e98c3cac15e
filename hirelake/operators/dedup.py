"""Exact deduplication of postings by identity key (fingerprint).

Arrival order is the `seq` column, never physical row order, so results do
not depend on partitioning. "First per key" is a grouped min over seq,
which Spark computes with a map-side partial aggregate before the shuffle:
a hot key costs one partial row per task, not one row per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import fingerprint


def add_fingerprint(df: DataFrame, col: str = "fingerprint") -> DataFrame:
    return df.withColumn(col, fingerprint("title", "company", "apply_link"))


def fingerprint_postings(postings: DataFrame) -> DataFrame:
    return postings.select("seq", fingerprint("title", "company", "apply_link").alias("fingerprint"))


def keep_first(df: DataFrame, key: str | list[str] = "fingerprint", order: str = "seq") -> DataFrame:
    """One row per key: the full row with the smallest `order` value.

    Uses min_by over a struct of the row, an aggregate with a partial
    (map-side) phase, so skewed keys are pre-combined before shuffling.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("__first"))
    return agg.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in others])


def first_per_fingerprint(postings: DataFrame) -> DataFrame:
    """fingerprint, smallest seq and number of copies per distinct fingerprint."""
    fp = fingerprint_postings(postings)
    return fp.groupBy("fingerprint").agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))


def drop_known(fingerprinted: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows whose fingerprint is not stored as a job (left anti join)."""
    known = jobs.select("fingerprint").where(F.col("fingerprint").isNotNull())
    return fingerprinted.join(known, on="fingerprint", how="left_anti")
