"""Reading the stored tables and the small vocabularies.

Tables are Parquet folders or files named after the table. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
Vocabularies (skill terms, city terms, company names) are bounded lookup
lists that operators turn into literal expressions, so they are read once
on the driver behind an explicit size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTING_COLUMNS = [
    "seq", "source", "external_id", "title", "company", "location",
    "description", "apply_link", "posted_at", "salary_text", "experience",
]

TEXT_POSTING_COLUMNS = [
    "source", "external_id", "title", "company", "location",
    "description", "apply_link", "posted_at", "salary_text", "experience",
]

# Upper bound on vocabulary rows, so that a vocabulary fits into every task's
# memory. A table beyond it is a data error rather than a vocabulary.
MAX_VOCABULARY_ROWS = 1_000_000


def table_path(folder: str, name: str) -> str:
    """Path of a table inside a folder, on whatever store the folder names."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def collect_vocabulary(df: DataFrame, what: str) -> list:
    """Bring a bounded vocabulary table to the driver, refusing oversized ones."""
    rows = df.limit(MAX_VOCABULARY_ROWS + 1).collect()
    if len(rows) > MAX_VOCABULARY_ROWS:
        raise ValueError(
            f"{what} has more than {MAX_VOCABULARY_ROWS} rows; "
            "vocabularies are sent to every task and must fit into its memory"
        )
    return rows


def latest_time(spark: SparkSession, folder: str):
    """The latest event time recorded in jobs, applications and run_log.

    Reports that speak of 'today' or an age need a reference instant; by
    default it is the end of the recorded data. Returned as a scalar
    subquery Column, so nothing is collected.
    """
    jobs = read_table(spark, folder, "jobs").select(F.max("created_at").alias("t"))
    apps = read_table(spark, folder, "applications").select(F.max("attempted_at").alias("t"))
    runs = read_table(spark, folder, "run_log").select(F.max("started_at").alias("t"))
    allt = jobs.unionByName(apps).unionByName(runs)
    return allt.select(F.max("t")).scalar()
