"""From raw documents to a sharded training mixture, stage by stage.

Each stage takes the documents that the stage before has kept, and its result
is written as Parquet before the next one starts, so a lost machine costs one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import fingerprint_links, neighbour_votes, queries, shard_permutation, source_mixing, string_tiling
from hirelake.plans.lineage import checkpoint_dir
from hirelake.sources.tables import read_table

ROW = "__row"


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart where ids are missing or repeated; only equal rows share it."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good ones."""
    model = queries.quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(neighbour_votes.quality_score(model, F.col("text")) >= queries.MIN_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without id only where none has one.

    Different texts under one id are different documents. Of equal rows one stays.
    """
    keyed = docs.withColumn(ROW, F.struct(F.col("doc_id").isNull(), F.col("doc_id"), row_key(docs)))
    found = fingerprint_links.near_duplicate_components(keyed, id_col=ROW)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(ROW)).distinct()
    return keyed.join(kept, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't contain most of a benchmark item."""
    keyed = docs.withColumn(ROW, row_key(docs))
    leaks = string_tiling.leaked_items(keyed, read_table(spark, folder, "benchmark"), id_col=ROW)
    return keyed.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; documents of small sources up to twice, so that large ones don't prevail."""
    plan = source_mixing.mixing_plan(docs)
    return source_mixing.mix_sources(docs, plan, pass_col="__pass", place_col="__place").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shuffled mixture with the shard and slot of every row."""
    return shard_permutation.shard_rows(docs, queries.SHARDS, keys=["doc_id", "text"])


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_of_near_duplicates", keep_one_of_near_duplicates),
    ("drop_leaks", drop_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in folder; what they write lies in the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the stages' results")
    docs = read_table(spark, folder, "documents")
    out = f"{base}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
