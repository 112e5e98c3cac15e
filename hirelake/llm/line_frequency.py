"""Boilerplate removal by cross-document line frequency.

Lines that many documents of one host carry (menus, licence notes, footers)
are boilerplate. Each line is normalised and hashed, the distinct documents
that carry it are counted per host, lines above the limits are removed, and a
document of which too little is left is rejected. Exact copies of a document
count once, and the first document of a host to carry a line keeps it, so no
text vanishes from the corpus.

Everything here is column expressions; the text is read once and only hashes
and counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.columns import bind
from hirelake.plans.lineage import cut_lineage

GAP = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def _covered_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more; hashes: one per window, in order."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))

    starts = F.array_sort(F.transform(bind(ordered, repeated), lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def repeated_words(words: Column) -> Column:
    """Number of words lying in a five-word window that the text repeats."""
    n = F.size(words)
    hashes = F.when(
        n >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return bind(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered_words(h))
    )


def normalised_line(line: Column) -> Column:
    """Letters and digits in lower case with single spaces; digits read alike, so counters don't hide a line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), r"\p{N}+", "0"))


def line_keys(text: Column) -> Column:
    """Array of the hash and number of words of each line that has a letter or digit."""
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), normalised_line), lambda x: x != "")
    return F.transform(
        lines, lambda x: F.struct(F.xxhash64(x).alias("key"), (F.size(F.split(x, " "))).alias("words"))
    )


def text_statistics(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row: word, symbol and repetition counts, and the hashed lines."""
    text = F.col("text")
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    split = base.select(
        "doc_id",
        F.xxhash64("host").alias("host"),
        F.xxhash64("text").alias("text_key"),
        words_of(text).alias("words"),
        F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(HAS_WORD)).alias("lines"),
        F.length(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_SYMBOL, "")).alias("n_symbols"),
        line_keys(text).alias("keys"),
    )
    return split.select(
        "doc_id",
        "host",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "keys",
    )


def frequent_lines(lines: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """(host, key, first): lines above both limits, and the smallest document id that carries each.

    lines: (host, text_key, doc_id, key), where a null key stands for the document itself.
    """
    texts = lines.groupBy("host", "key", "text_key").agg(F.min("doc_id").alias("first"))
    counts = texts.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("first").alias("first"))
    totals = counts.where(F.col("key").isNull()).select("host", F.col("n_docs").alias("host_docs"))
    return (
        counts.where(F.col("key").isNotNull() & (F.col("n_docs") > max_docs))
        .join(totals, "host")
        .where(F.col("n_docs") > max_share * F.col("host_docs"))
        .select("host", "key", "first")
    )


def line_frequency_filter(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_docs: int = 20,
    max_share: float = 0.001,
    min_words: int = 10,
    min_share_left: float = 0.3,
) -> DataFrame:
    """One row per document with its statistics, the boilerplate lines removed from it and the verdict.

    A line is removed where more than max_docs distinct documents of the host
    and more than max_share of them carry it. A document is depleted when it
    lost lines and fewer than min_words words or min_share_left of its words
    are left. `removed` holds the keys of the removed lines; strip_lines()
    applies them to the text.

    A null or empty text has no words and is not depleted. A null host is a
    host of its own. Repeated rows each get a row with the same values; other
    columns are not used and not returned.
    """
    stats = cut_lineage(text_statistics(docs, id_col, text_col, host_col))
    lines = stats.select(
        "host",
        "text_key",
        "doc_id",
        F.explode(
            F.array_union(F.array(F.lit(None).cast("long")), F.transform("keys", lambda x: x["key"]))
        ).alias("key"),
    )
    frequent = frequent_lines(lines, max_docs, max_share)
    removed = (
        lines.join(frequent, ["host", "key"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "host", "text_key")
        .agg(F.collect_set("key").alias("removed"))
        .select(F.col("doc_id").alias("id"), F.col("host").alias("h"), F.col("text_key").alias("t"), "removed")
    )
    joined = stats.join(
        removed,
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("host") == F.col("h")) & (F.col("text_key") == F.col("t")),
        "left",
    ).withColumn("removed", F.coalesce("removed", F.array().cast("array<bigint>")))
    lost = F.aggregate(
        F.filter("keys", lambda x: F.array_contains("removed", x["key"])),
        F.lit(0).cast("long"),
        lambda a, x: a + x["words"],
    )
    total = F.aggregate("keys", F.lit(0).cast("long"), lambda a, x: a + x["words"])
    counted = joined.withColumn("lost_words", lost).withColumn("line_words", total)
    left = F.col("line_words") - F.col("lost_words")
    return counted.select(
        "doc_id",
        "text_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "removed",
        "lost_words",
        ((F.col("lost_words") > 0) & (left < F.greatest(F.lit(min_words), min_share_left * F.col("line_words")))).alias(
            "depleted"
        ),
    )


def strip_lines(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with the boilerplate lines cut out of the text and depleted documents left out."""
    found = verdicts.select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__text"), "removed", "depleted"
    ).distinct()
    kept = docs.alias("d").join(
        found.alias("v"),
        F.col(f"d.{id_col}").eqNullSafe(F.col("v.__id")) & (F.xxhash64(f"d.{text_col}") == F.col("v.__text")),
    )
    clean = F.array_join(
        F.filter(
            F.split(f"d.{text_col}", "\n"), lambda x: ~F.array_contains("v.removed", F.xxhash64(normalised_line(x)))
        ),
        "\n",
    )
    return kept.where(~F.col("v.depleted")).select(
        *[clean.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    )
