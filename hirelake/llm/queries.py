"""Corpus preparation queries: each takes (spark, folder) and returns a DataFrame over `documents` in that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    fingerprint_links,
    language_filters,
    line_frequency,
    neighbour_votes,
    periodic_runs,
    personal_spans,
    phrase_mining,
    secret_novelty,
    shard_permutation,
    source_mixing,
    string_tiling,
    vector_neighbours,
)
from hirelake.sources.tables import read_table

MIN_SCORE = 0.3
SHARDS = 40
QUERY_STEP = 100
MIN_DOCUMENT_WORDS = 10
MAX_REPEATED_PERCENT = 20


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to folds-1 of a document by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def boilerplate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition statistics of every document, and whether it stays once boilerplate lines are gone."""
    found = line_frequency.line_frequency_filter(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < MIN_DOCUMENT_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        F.size("removed").cast("long").alias("n_boilerplate_lines"),
        F.col("lost_words").alias("n_boilerplate_words"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    filters = language_filters.learn_filters(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_filters.predict_language(filters, F.col("text")).alias("p")
    )
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain most of a benchmark item, with the item and how much of it."""
    leaks = string_tiling.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_passages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near duplicates."""
    found = fingerprint_links.near_duplicate_components(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: every document once per pass in which its source is read, and its place in that pass."""
    docs = read_table(spark, folder, "documents")
    plan = source_mixing.mixing_plan(docs)
    return source_mixing.mix_sources(docs.select("doc_id", "source"), plan)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = personal_spans.learn_spans(docs)
    found = docs.select("doc_id", personal_spans.personal_spans(model, F.col("text")).alias("s"))
    order = F.array(*[F.lit(k) for k in personal_spans.KINDS])
    every = _in_order(F.concat("s.base", "s.added"), order)
    return found.select(
        "doc_id",
        *[count_kind(F.col("s.base"), k).alias(f"n_{k}") for k in personal_spans.KINDS],
        F.sha2(joined(F.col("s.base")), 256).alias("base_sha256"),
        joined(every).alias("spans"),
    )


def _in_order(spans: Column, kinds: Column) -> Column:
    """Spans sorted by start, then by their kind's place in kinds."""
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return F.array_sort(keyed)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        neighbour_votes.quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def quality_model(docs: DataFrame, labels: DataFrame) -> neighbour_votes.NeighbourModel:
    return neighbour_votes.learn_neighbours(docs, labels.where(id_fold(F.col("doc_id"), 5) != 0))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    scanner = secret_novelty.learn_identifiers(docs)
    found = docs.select("doc_id", secret_novelty.secret_spans(scanner, F.col("text")).alias("s")).withColumn(
        "base", F.filter("s", lambda x: x["kind"] != "novel")
    )
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("s")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle whose shards differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_permutation.shard_rows(docs, SHARDS, keys=["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words per language that stand together most exclusively."""
    return phrase_mining.collocations(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_neighbours.nearest_vectors(vectors, F.col("vec_id") % QUERY_STEP == 0)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the run with the most periods, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.runs", "f.collapsed")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def more_periods(best: Column, run: Column) -> Column:
        a = run["length"].cast("decimal(19,0)") * best["period"]
        b = best["length"].cast("decimal(19,0)") * run["period"]
        return F.when(best.isNull() | (a > b), run).otherwise(best)

    # Runs come by start, then period, so the first of equals stays.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more_periods)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
