"""An index from trigrams to jobs, so that a text search reads few jobs instead of all.

A job can only contain a search text if it contains all its trigrams. The index
lists the trigrams of every job's searched fields, sorted, so that a search
reads the few files that hold its own ones. What it finds is then searched as
without an index.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3
MAX_LISTED_IDS = 1000  # Up to here the jobs' ids go into the scan's filter, beyond it they are joined.


def trigram_index(jobs: DataFrame) -> DataFrame:
    """(gram, id) for every distinct trigram of a job's lower-case title, company and joined skills, ordered by gram."""
    fields = F.array(*[F.coalesce(F.lower(c), F.lit("")) for c in ("title", "company")], F.coalesce(F.lower(F.array_join("skills", ",")), F.lit("")))
    grams = F.transform(
        F.filter(fields, lambda t: F.length(t) >= GRAM),
        lambda t: F.transform(F.sequence(F.lit(1), F.length(t) - (GRAM - 1)), lambda i: F.substring(t, i, F.lit(GRAM))),
    )
    rows = jobs.select(F.explode(F.array_distinct(F.flatten(grams))).alias("gram"), "id")
    return rows.repartitionByRange("gram", "id").sortWithinPartitions("gram", "id")


def needed_grams(q: str) -> list[str]:
    """Trigrams that every match of a search text contains; % and _ are wildcards, which no trigram spans."""
    parts = re.split("[%_]", (q or "").lower())
    return sorted({part[i : i + GRAM] for part in parts for i in range(len(part) - GRAM + 1)})


def possible_matches(jobs: DataFrame, index: DataFrame, q: str) -> DataFrame:
    """Jobs that may match a search text: those with all its trigrams, or all jobs if it has none.

    Ids rise in the order in which jobs are stored, so jobs above the index's
    highest id are new and stay in the search.
    """
    grams = needed_grams(q)
    if not grams:
        return jobs
    ids = index.where(F.col("gram").isin(grams)).groupBy("id").agg(F.count_distinct("gram").alias("n")).where(F.col("n") == len(grams)).select("id")
    listed = [r[0] for r in ids.limit(MAX_LISTED_IDS + 1).collect()]
    newest = index.agg(F.max("id")).first()[0]
    is_new = F.lit(True) if newest is None else F.col("id") > newest
    if len(listed) <= MAX_LISTED_IDS:
        return jobs.where(F.col("id").isin(listed) | is_new)
    return jobs.where(~is_new).join(ids, "id", "left_semi").unionByName(jobs.where(is_new))
