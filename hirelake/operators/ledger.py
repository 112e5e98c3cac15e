"""The application ledger: delivery and status events against stored jobs.

The ledger is append-only. A job's delivery state and status are views
over it (anti joins and arg-max aggregates), never in-place updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.functions.timefmt import age_text

DIGEST_SIZE = 150
HISTORY_SIZE = 500
EMAIL_PORTAL = "email_digest"
DELIVERED_STATUSES = ["emailed", "applied"]
DECISIVE_STATUSES = ["applied", "failed"]
LEDGER_STATUSES = ["emailed", "applied", "failed"]
LEDGER_COLUMNS = ["id", "job_id", "portal", "status", "details", "attempted_at", "run_id"]


def unsent_jobs(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Jobs never emailed nor applied to; failed attempts do not exclude."""
    delivered = applications.where(F.col("status").isin(DELIVERED_STATUSES)).select(
        F.col("job_id").alias("id")
    )
    return jobs.join(delivered, on="id", how="left_anti")


def build_digest(jobs: DataFrame, applications: DataFrame, k: int = DIGEST_SIZE) -> DataFrame:
    """The top-k unsent jobs by score then id (both descending), numbered from 1.

    The ordered limit plans as a TakeOrderedAndProject: every task keeps its
    own top k and only those reach the final merge, so the digest costs one
    bounded exchange whatever the table size.
    """
    unsent = unsent_jobs(
        jobs.select("id", "title", "company", "skills", "is_mnc", "is_product_based", "indian_cities",
                    "apply_link", "salary", "relevance_score"),
        applications.select("job_id", "status"),
    )
    top = unsent.orderBy(F.desc_nulls_last("relevance_score"), F.desc("id")).limit(k)
    # The window runs over at most k rows that a single task already holds.
    numbered = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("relevance_score"), F.desc("id"))).cast("int"),
    )
    return numbered.select(
        "rank",
        F.col("id").alias("job_id"),
        "title",
        "company",
        F.array_join(F.coalesce("skills", F.array().cast("array<string>")), ", ").alias("skills"),
        yes_no("is_mnc").alias("is_mnc"),
        yes_no("is_product_based").alias("is_product"),
        F.when(F.size(F.coalesce("indian_cities", F.array())) > 0, F.array_join("indian_cities", ", "))
        .otherwise(F.lit("—"))
        .alias("cities"),
        F.col("apply_link").alias("link"),
        "salary",
    )


def yes_no(c: str) -> Column:
    """'Yes' for a true flag, else 'No'."""
    return F.when(F.col(c), F.lit("Yes")).otherwise(F.lit("No"))


def delivery_events(digest: DataFrame, as_of: Column, run_id: int, delivered: bool) -> DataFrame:
    """One emailed event per digest row after a confirmed delivery; empty otherwise."""
    events = digest.select(
        F.col("job_id").cast("bigint").alias("job_id"),
        F.lit(EMAIL_PORTAL).alias("portal"),
        F.lit("emailed").alias("status"),
        F.lit("").alias("details"),
        as_of.cast("timestamp").alias("attempted_at"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )
    return events if delivered else events.limit(0)


def number_events(events: DataFrame, applications: DataFrame, id_base: Column | None = None) -> DataFrame:
    """Give new events unique ids above every id already in the ledger.

    The new ids are max(existing id) + a dense rank of the events by
    (job_id, status, attempted_at); the window covers only the new batch.
    """
    base = applications.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar() if id_base is None else id_base
    w = Window.orderBy("job_id", "status", "attempted_at", "portal")
    return events.withColumn("id", (base + F.row_number().over(w)).cast("bigint")).select(*LEDGER_COLUMNS)


def status_decisions(jobs: DataFrame, applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decided, rejected): the latest applied/failed event per known job, and orphan events.

    The latest event is max_by over (attempted_at, id), a partial aggregate,
    so a job with many events is pre-combined map-side.
    """
    known = jobs.select(F.col("id").alias("job_id"))
    decisive = applications.where(F.col("status").isin(DECISIVE_STATUSES))
    matched = decisive.join(known, on="job_id", how="left_semi")
    rejected = applications.join(known, on="job_id", how="left_anti")
    decided = matched.groupBy("job_id").agg(
        F.max_by(F.struct("status", "attempted_at"), F.struct("attempted_at", "id")).alias("d")
    ).select(
        "job_id",
        F.col("d.status").alias("new_status"),
        F.col("d.attempted_at").alias("last_event_at"),
    )
    return decided, rejected


def apply_status_events(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """id, current status and the time of the deciding event for every job."""
    decided, _ = status_decisions(jobs.select("id"), applications.select("id", "job_id", "status", "attempted_at"))
    out = jobs.select("id", "status").join(decided.withColumnRenamed("job_id", "id"), on="id", how="left")
    return out.select("id", F.coalesce("new_status", "status").alias("status"), "last_event_at")


def merged_job_status(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """The jobs table with status replaced by the ledger's decision; other columns unchanged."""
    decided, _ = status_decisions(jobs.select("id"), applications.select("id", "job_id", "status", "attempted_at"))
    joined = jobs.join(decided.withColumnRenamed("job_id", "id"), on="id", how="left")
    cols = [F.coalesce("new_status", "status").alias("status") if c == "status" else F.col(c) for c in jobs.columns]
    return joined.select(*cols)


def lookup_jobs(ids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Resolve job ids to link, title and company; found marks known ids."""
    distinct_ids = ids.select(F.col("job_id")).distinct()
    j = jobs.select(F.col("id").alias("job_id"), "apply_link", "title", "company", F.lit(True).alias("__hit"))
    out = distinct_ids.join(j, on="job_id", how="left")
    return out.select("job_id", F.coalesce("__hit", F.lit(False)).alias("found"), "apply_link", "title", "company")


def application_history(applications: DataFrame, jobs: DataFrame, as_of: Column, n: int | None = HISTORY_SIZE) -> DataFrame:
    """Newest ledger events joined to their job, with their age relative to as_of."""
    j = jobs.select(F.col("id").alias("job_id"), "title", "company", "apply_link")
    joined = applications.join(j, on="job_id", how="inner")
    ordered = joined.orderBy(F.desc("attempted_at"), F.desc("id"))
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select(
        "id", "job_id", "portal", "status", "details", "attempted_at", "title", "company", "apply_link",
        age_text(F.col("attempted_at"), as_of).alias("age"),
    )


def ledger_integrity(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Events breaking a ledger rule, with the first rule broken.

    Rules in order: orphan, bad_status, before_created, repeat (an equal
    event with a smaller id exists), emailed_without_run.
    """
    j = jobs.select(F.col("id").alias("job_id"), F.col("created_at").alias("__created"), F.lit(True).alias("__known"))
    ev = applications.join(j, on="job_id", how="left")
    same = Window.partitionBy("job_id", "status", "portal", "details", "attempted_at")
    ev = ev.withColumn("__first_id", F.min("id").over(same))
    rule = (
        F.when(F.col("__known").isNull(), F.lit("orphan"))
        .when(~F.coalesce(F.col("status").isin(LEDGER_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(F.col("attempted_at") < F.col("__created"), F.lit("before_created"))
        .when(F.col("__first_id") < F.col("id"), F.lit("repeat"))
        .when((F.col("status") == "emailed") & F.col("run_id").isNull(), F.lit("emailed_without_run"))
    )
    return ev.select("id", "job_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def dedupe_ledger(applications: DataFrame) -> DataFrame:
    """The ledger without repeated events, keeping the smallest id of each set.

    Repeats are equal in every column but id (nulls equal). Grouping uses
    a partial min aggregate, so heavily repeated events combine map-side.
    """
    keys = [c for c in LEDGER_COLUMNS if c != "id"]
    # groupBy treats nulls as equal keys, which is the rule wanted here.
    return applications.groupBy(*keys).agg(F.min("id").alias("id")).select(*LEDGER_COLUMNS)


def digest_per_run(applications: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per delivering run: emailed events, distinct jobs, first and last time, logged count."""
    ev = applications.where((F.col("status") == "emailed") & F.col("run_id").isNotNull())
    per = ev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("job_id").alias("jobs"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )
    runs = run_log.select(F.col("id").alias("run_id"), F.col("email_count").alias("logged_email_count"))
    return per.join(runs, on="run_id", how="left").select(
        "run_id", "events", "jobs", "first_at", "last_at", "logged_email_count"
    )


def time_to_apply(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Per job applied to: first applied time, hours since storage, and whether emailed before."""
    ev = applications.where(F.col("status").isin("applied", "emailed")).groupBy("job_id").agg(
        F.min(F.when(F.col("status") == "applied", F.col("attempted_at"))).alias("first_applied_at"),
        F.min(F.when(F.col("status") == "emailed", F.col("attempted_at"))).alias("first_emailed_at"),
    ).where(F.col("first_applied_at").isNotNull())
    j = jobs.select(F.col("id").alias("job_id"), "created_at")
    out = ev.join(j, on="job_id", how="inner")
    hours = (F.unix_micros("first_applied_at") - F.unix_micros("created_at")).cast("double") / 3.6e9
    return out.select(
        F.col("job_id").alias("id"),
        "first_applied_at",
        hours.alias("hours"),
        F.coalesce(F.col("first_emailed_at") <= F.col("first_applied_at"), F.lit(False)).alias("emailed_before"),
    )
