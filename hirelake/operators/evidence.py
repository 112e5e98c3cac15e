"""Salary and office evidence from search-result snippets.

Per (company, title) or per company, only the top five results count.
Both are grouped aggregates (arg-min and set union) with a map-side
partial phase, so a company with many snippets is pre-combined per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import col_or_empty
from hirelake.operators.salary import extract_expr
from hirelake.operators.tagging import CityVocabulary, cities_expr

TOP_RESULTS = 5
EVIDENCE_SUFFIX = " (web research)"


def salary_evidence(snippets: DataFrame) -> DataFrame:
    """Per (company, title): the first top-five snippet stating a pay range, as evidence text."""
    s = snippets.where(
        (F.col("kind") == "salary") & (col_or_empty("company") != "") & (col_or_empty("title") != "")
        & F.col("rank").between(1, TOP_RESULTS)
    )
    s = s.withColumn("found", extract_expr(col_or_empty("text"))).where(F.col("found") != "")
    order = F.struct("rank", F.col("text").isNull().alias("__null"), col_or_empty("text").alias("__t"))
    best = s.groupBy("company", "title").agg(F.min_by(F.struct("rank", "found"), order).alias("b"))
    return best.select(
        "company", "title", F.col("b.rank").alias("rank"), F.concat(F.col("b.found"), F.lit(EVIDENCE_SUFFIX)).alias("evidence")
    )


def office_evidence(snippets: DataFrame, vocab: CityVocabulary) -> DataFrame:
    """Per company with office snippets: cities named in its top-five snippets, in vocabulary order.

    The snippets are joined by a space first, so a name may run over two of them.
    """
    office = snippets.where(F.col("kind") == "office")
    ranked = F.when(F.col("rank").between(1, TOP_RESULTS), F.struct("rank", F.lower(col_or_empty("text")).alias("t")))
    joined = office.groupBy("company").agg(F.sort_array(F.collect_list(ranked)).alias("top")).select(
        "company", F.array_join(F.transform("top", lambda x: x["t"]), " ").alias("t")
    )
    return joined.select("company", cities_expr(F.col("t"), vocab).alias("cities"))
