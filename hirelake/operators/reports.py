"""Browsing, counting and reporting over stored jobs and runs.

Searches and facets are filter predicates (pushed into the scan where
they can be); counters are single aggregates; limits are ordered limits
(TakeOrderedAndProject), so no report sorts the whole table globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import col_or_empty
from hirelake.functions.timefmt import age_text, utc_day

BROWSE_LIMIT = 500
JSON_LIMIT = 200
RUN_PAGE_SIZES = (1, 10, 50)


def search_predicate(q: str) -> Column:
    """lower(title), lower(company) or lower(skills joined by ',') LIKE '%q%'; % and _ in q are wildcards, a backslash is itself."""
    plain = (q or "").lower().replace("\\", "\\\\")
    pattern = f"%{plain}%"
    skills = F.lower(F.array_join("skills", ","))
    return (
        F.coalesce(F.lower("title").like(pattern), F.lit(False))
        | F.coalesce(F.lower("company").like(pattern), F.lit(False))
        | F.coalesce(skills.like(pattern), F.lit(False))
    )


def search_jobs(jobs: DataFrame, q: str = "", limit: int | None = BROWSE_LIMIT) -> DataFrame:
    """Jobs matching the search text, newest (largest id) first."""
    hits = jobs.filter(search_predicate(q)) if q else jobs
    hits = hits.orderBy(F.desc("id"))
    if limit is not None:
        hits = hits.limit(limit)
    return hits.select("id", "title", "company", "created_at")


def period_predicate(period: str, as_of: Column) -> Column:
    """today: the as_of UTC day; yesterday: the day before; anything else: earlier still."""
    d = utc_day(as_of)
    day = utc_day(F.col("created_at"))
    if period == "today":
        return day == d
    if period == "yesterday":
        return day == F.date_sub(d, 1)
    return day < F.date_sub(d, 1)


def filter_period(jobs: DataFrame, as_of: Column, period: str) -> DataFrame:
    return jobs.filter(period_predicate(period, as_of)).select("id", "created_at")


def _number(text: str | None):
    try:
        v = float(str(text).strip())
    except (TypeError, ValueError):
        return None
    return v if v == v else None


def facet_predicate(
    skill: str | None = None,
    mnc: str | None = None,
    product: str | None = None,
    status: str | None = None,
    min_score: str | None = None,
    max_score: str | None = None,
) -> Column:
    """Conjunction of the given facets; blank or unparseable facets are ignored."""
    ok = F.lit(True)
    skill = (skill or "").strip()
    if skill:
        s = skill.lower()
        ok = ok & (
            F.lower(F.array_join(F.coalesce("skills", F.array().cast("array<string>")), ",")).contains(s)
            | F.lower(col_or_empty("description")).contains(s)
            | F.lower(col_or_empty("title")).contains(s)
        )
    for value, column in ((mnc, "is_mnc"), (product, "is_product_based")):
        v = (value or "").strip()
        if v == "yes":
            ok = ok & F.coalesce(F.col(column), F.lit(False))
        elif v == "no":
            ok = ok & ~F.coalesce(F.col(column), F.lit(False))
    st = (status or "").strip()
    if st:
        ok = ok & (F.col("status") == F.lit(st))
    score = F.coalesce(F.col("relevance_score"), F.lit(0.0))
    lo, hi = _number((min_score or "").strip() or None), _number((max_score or "").strip() or None)
    if lo is not None:
        ok = ok & (score >= F.lit(lo))
    if hi is not None:
        ok = ok & (score <= F.lit(hi))
    return ok


def experience_predicate(years: str | None) -> Column:
    """Whether the job's experience text admits the given years.

    'a to b' / 'a-b' keeps a <= years <= b; else 'n yr' / 'n+ years' keeps
    years >= n; other text is kept. Unparseable years keep everything.
    """
    try:
        y = int(str(years).strip())
    except (TypeError, ValueError):
        return F.lit(True)
    text = col_or_empty("experience")
    rng = r"(\d+)\s*(?:to|-)\s*(\d+)"
    minimum = r"(?i)(\d+)\+?\s*(?:yr|year)"
    a = F.regexp_extract(text, rng, 1).try_cast("bigint")
    b = F.regexp_extract(text, rng, 2).try_cast("bigint")
    n = F.regexp_extract(text, minimum, 1).try_cast("bigint")
    return (
        F.when(text.rlike(rng), (a <= y) & (F.lit(y) <= b))
        .when(text.rlike(minimum), F.lit(y) >= n)
        .otherwise(F.lit(True))
    )


def browse_jobs(
    jobs: DataFrame,
    as_of: Column,
    period: str = "today",
    q: str = "",
    limit: int | None = BROWSE_LIMIT,
    years: str | None = None,
    **facets,
) -> DataFrame:
    """Listing page: search and period, newest `limit` by id, then facets and experience.

    Facets apply after the limit, so older matches beyond it stay hidden.
    limit=None filters the whole table.
    """
    page = jobs.filter(period_predicate(period, as_of))
    if q:
        page = page.filter(search_predicate(q))
    if limit is not None:
        page = page.orderBy(F.desc("id")).limit(limit)
    page = page.filter(facet_predicate(**facets) & experience_predicate(years))
    return page.select("id", "title", "company", "relevance_score", "created_at")


def period_counts(jobs: DataFrame, as_of: Column) -> DataFrame:
    """Jobs created today, yesterday and earlier, in one aggregate."""
    d = utc_day(as_of)
    day = utc_day(F.col("created_at"))
    return jobs.agg(
        F.count_if(day == d).alias("today"),
        F.count_if(day == F.date_sub(d, 1)).alias("yesterday"),
        F.count_if(day < F.date_sub(d, 1)).alias("older"),
    )


def status_totals(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Total jobs and applied/emailed/failed event counts; zeros when empty.

    One global aggregate over both tables stacked: each job row contributes
    to the job total, each ledger row to its status count.
    """
    stacked = jobs.select(F.lit(True).alias("is_job"), F.lit(None).cast("string").alias("status")).unionByName(
        applications.select(F.lit(False).alias("is_job"), "status")
    )
    return stacked.agg(
        F.count_if(F.col("is_job")).alias("total_jobs"),
        F.count_if(F.col("status") == "applied").alias("applied"),
        F.count_if(F.col("status") == "emailed").alias("emailed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def source_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per source, largest first, ties by source name."""
    return jobs.groupBy("source").agg(F.count(F.lit(1)).alias("jobs")).orderBy(F.desc("jobs"), F.asc("source"))


def recent_runs(run_log: DataFrame, as_of: Column, k: int = 50) -> DataFrame:
    """The k latest runs with duration (s, half-even), age and a running marker."""
    if k not in RUN_PAGE_SIZES:
        raise ValueError(f"k must be one of {RUN_PAGE_SIZES}")
    top = run_log.orderBy(F.desc("id")).limit(k)
    dur = (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("double") / 1e6
    return top.select(
        "id", "started_at", "finished_at", "fetched_count", "stored_count", "email_count", "errors",
        F.when(F.col("finished_at").isNotNull(), F.rint(dur).cast("bigint")).alias("duration_s"),
        F.when(F.col("finished_at").isNull(), F.lit("running")).otherwise(F.lit("finished")).alias("state"),
        age_text(F.col("started_at"), as_of).alias("age"),
    )
