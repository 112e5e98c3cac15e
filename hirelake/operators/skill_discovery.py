"""Finding words and phrases that go with a skill but are missing from the taxonomy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import contains_any, norm
from hirelake.operators.relevance import Taxonomy
from hirelake.operators.term_search import MAX_EXPRESSION_TERMS, by_terms

# What stands between words.
NO_WORDS = r"[^\p{L}\p{M}\p{Nd}#+.]+"
PHRASES_AT_ONCE = 1_000_000
# Stands for all texts where others stand for the texts with a skill.
ANY = -1


def skills_in(text: Column, taxonomy: Taxonomy) -> Column:
    """Places in the taxonomy of the skills of which a term occurs in the text."""
    if len(taxonomy.terms) <= MAX_EXPRESSION_TERMS:
        found = [F.when(contains_any(text, [t for _, t in s.terms]), F.lit(k)) for k, s in enumerate(taxonomy.skills)]
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<int>")
    owners = [(term, k) for k, skill in enumerate(taxonomy.skills) for _, term in skill.terms]
    return by_terms(
        [term for term, _ in owners], lambda found, *_: sorted({owners[n][1] for n in found}), "array<int>", pa.list_(pa.int32()), text
    )


def phrase_counts(texts: DataFrame) -> DataFrame:
    """(phrase, skill, both): how many texts with a skill have a phrase of one to three consecutive words.

    texts has the columns text and skills. Each task counts PHRASES_AT_ONCE phrases or so at once and
    gives the counts of every such part, which are to be summed up.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, beside, met = {}, defaultdict(list), 0
        for batch in batches:
            for text, skills in zip(batch["words"].to_pylist(), batch["skills"].to_pylist()):
                words = [w for w in (w.rstrip(".") for w in text.split(" ")) if w]
                phrases = {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}
                own = np.array([numbers.setdefault(p, len(numbers)) for p in phrases], np.int32)
                for skill in skills:
                    beside[skill].append(own)
                met += len(own)
                if met >= PHRASES_AT_ONCE:
                    yield from rows(numbers, beside)
                    numbers, beside, met = {}, defaultdict(list), 0
        yield from rows(numbers, beside)

    def rows(numbers: dict[str, int], beside: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        phrases = pa.array(numbers, pa.string())
        for skill, parts in beside.items():
            both = np.bincount(np.concatenate(parts))
            at = np.flatnonzero(both)
            columns = [phrases.take(pa.array(at)), pa.array(np.full(len(at), skill, np.int32)), pa.array(both[at])]
            yield pa.RecordBatch.from_arrays(columns, names=["phrase", "skill", "both"])

    words = F.regexp_replace("text", NO_WORDS, " ").alias("words")
    return texts.select(words, "skills").mapInArrow(counted, "phrase string, skill int, both long")


def discover_skill_terms(postings: DataFrame, taxonomy: Taxonomy, min_texts: int = 20) -> DataFrame:
    """Phrases in min_texts descriptions or more, with the skill of whose texts the largest share has the phrase.

    Equal descriptions count once, and phrases that hold a known term are left
    out. `lift` tells how much more frequent the phrase is beside the skill
    than in all texts. Counts are combined before they are shuffled.
    """
    texts = postings.select(norm("description").alias("text")).where(F.col("text") != "").distinct()
    texts = texts.select("text", F.concat(F.array(F.lit(ANY)), skills_in(F.col("text"), taxonomy)).alias("skills"))
    # A few MB of texts hold millions of phrases, so they are dealt out by number of tasks and not by size. Both
    # counts below read what is dealt out here, with the skills already found.
    texts = texts.repartition(4 * texts.sparkSession.sparkContext.defaultParallelism, "text")
    # No list is empty. A plain explode would test that first, below the distinct texts, with a search per term of its own.
    totals = texts.select(F.explode_outer("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("total"))
    both = phrase_counts(texts).groupBy("phrase", "skill").agg(F.sum("both").alias("both")).join(totals, on="skill")
    share = F.struct((F.col("both") / F.col("total")).alias("share"), (-F.col("skill")).alias("order"))
    found = both.groupBy("phrase").agg(
        F.max(F.when(F.col("skill") == ANY, F.col("both"))).alias("texts"), F.max(F.when(F.col("skill") == ANY, F.col("total"))).alias("every"),
        F.max(F.when(F.col("skill") != ANY, share)).alias("best"),
    )
    # As one condition, the search for known terms stays above the counts and runs once per frequent phrase.
    frequent = (F.col("texts") >= min_texts) & F.col("best").isNotNull()
    found = found.where(F.when(frequent, F.size(skills_in(F.col("phrase"), taxonomy)) == 0))
    names = F.array(*[F.lit(s.name) for s in taxonomy.skills]).cast("array<string>")
    return found.select(
        "phrase", "texts", F.get(names, -F.col("best.order")).alias("skill"), (F.col("best.share") * F.col("every") / F.col("texts")).alias("lift")
    )
