"""Queries over the stored tables: jobs, the application ledger and run records.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. Queries that need a reference instant ('today',
ages) use the end of the recorded data unless given one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import fingerprint, keep_flagged
from hirelake.operators import analytics, enrich, ledger, market, relevance, repeats, reports, search_index, similarity_join, tagging
from hirelake.plans.storing import new_folder, stored
from hirelake.sources.numbered import NumberedTable
from hirelake.sources.tables import latest_time, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _as_of(spark: SparkSession, folder: str, as_of: Column | None) -> Column:
    return latest_time(spark, folder) if as_of is None else as_of


def search_jobs(spark: SparkSession, folder: str, q: str = "", limit: int | None = 500, index: str | None = None) -> DataFrame:
    """Stored jobs whose title, company or skills contain q, newest first; quicker with an index from index_jobs."""
    return reports.search_jobs(_searched(spark, folder, q, index), q, limit)


def index_jobs(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Write the search index of the stored jobs as the newest one in folder out, and return that folder."""
    out = out or new_folder(spark, "search")
    stored(search_index.trigram_index(_t(spark, folder, "jobs")), out, "trigrams")
    return out


def _searched(spark: SparkSession, folder: str, q: str, index: str | None) -> DataFrame:
    """The stored jobs, narrowed by the index if there is one."""
    jobs = _t(spark, folder, "jobs")
    if index is None:
        return jobs
    return search_index.possible_matches(jobs, NumberedTable(spark, f"{index}/trigrams").read_latest(), q)


def filter_period(spark: SparkSession, folder: str, period: str = "today", as_of: Column | None = None) -> DataFrame:
    """Stored jobs created on the reference day (or yesterday, or earlier)."""
    return reports.filter_period(_t(spark, folder, "jobs"), _as_of(spark, folder, as_of), period)


def filter_facets(spark: SparkSession, folder: str, **facets) -> DataFrame:
    """Stored jobs narrowed by skill text, company flags, status and score bounds."""
    return _t(spark, folder, "jobs").filter(reports.facet_predicate(**facets)).select("id")


def filter_experience(spark: SparkSession, folder: str, years: str | None = "5") -> DataFrame:
    """Stored jobs whose stated experience admits the given years."""
    return _t(spark, folder, "jobs").filter(reports.experience_predicate(years)).select("id")


def browse_jobs(spark: SparkSession, folder: str, period: str = "older", q: str = "",
                limit: int | None = 500, as_of: Column | None = None, years: str | None = None,
                index: str | None = None, **facets) -> DataFrame:
    """The job listing page: search and period, newest 500, then facets and experience; index as in search_jobs."""
    return reports.browse_jobs(_searched(spark, folder, q, index), _as_of(spark, folder, as_of), period, q, limit, years, **facets)


def period_counts(spark: SparkSession, folder: str, as_of: Column | None = None) -> DataFrame:
    """Stored jobs created today, yesterday and earlier."""
    return reports.period_counts(_t(spark, folder, "jobs"), _as_of(spark, folder, as_of))


def status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total stored jobs and applied, emailed and failed events."""
    return reports.status_totals(_t(spark, folder, "jobs"), _t(spark, folder, "applications"))


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs per source, largest first."""
    return reports.source_counts(_t(spark, folder, "jobs"))


def recent_runs(spark: SparkSession, folder: str, k: int = 50, as_of: Column | None = None) -> DataFrame:
    """The latest runs with duration, age and a running marker."""
    return reports.recent_runs(_t(spark, folder, "run_log"), _as_of(spark, folder, as_of), k)


def unsent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs never emailed nor applied to."""
    return ledger.unsent_jobs(
        _t(spark, folder, "jobs"), _t(spark, folder, "applications")
    ).select("id", "title", "company", "relevance_score", "created_at")


def build_digest(spark: SparkSession, folder: str, k: int = ledger.DIGEST_SIZE) -> DataFrame:
    """The daily digest: top unsent jobs by score then id, numbered, with display columns."""
    return ledger.build_digest(_t(spark, folder, "jobs"), _t(spark, folder, "applications"), k)


def lookup_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every job id named in the ledger resolved to link, title and company."""
    return ledger.lookup_jobs(_t(spark, folder, "applications"), _t(spark, folder, "jobs"))


def application_history(spark: SparkSession, folder: str, n: int | None = ledger.HISTORY_SIZE,
                        as_of: Column | None = None) -> DataFrame:
    """Newest ledger events with their job and age."""
    return ledger.application_history(
        _t(spark, folder, "applications"), _t(spark, folder, "jobs"), _as_of(spark, folder, as_of), n
    )


def apply_status_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each stored job's current status from its latest applied or failed event; events of unknown jobs go to folder out."""
    jobs, events = _t(spark, folder, "jobs"), _t(spark, folder, "applications")
    stored(ledger.status_decisions(jobs, events)[1], out, "rejected_events")
    return ledger.apply_status_events(jobs, events)


def upsert_job_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The jobs table with status merged from the ledger, stored whole in folder out (key columns shown)."""
    out = out or new_folder(spark, "results")
    jobs, events = _t(spark, folder, "jobs"), _t(spark, folder, "applications")
    stored(ledger.status_decisions(jobs, events)[1], out, "rejected_events")
    merged = stored(ledger.merged_job_status(jobs, events), out, "jobs")
    return merged.select("id", "fingerprint", "status", "created_at", "run_id")


def record_delivery(spark: SparkSession, folder: str, delivered: bool = True, run_id: int | None = None,
                    as_of: Column | None = None, out: str | None = None) -> DataFrame:
    """Emailed events for the current digest after a confirmed delivery, stored with new ids in folder out."""
    events = _t(spark, folder, "applications")
    if run_id is None:
        run_id = int(_t(spark, folder, "run_log").agg(F.max("id")).first()[0] or 0) + 1
    new = ledger.delivery_events(build_digest(spark, folder), _as_of(spark, folder, as_of), run_id, delivered)
    if delivered:
        new = stored(ledger.number_events(new, events), out, "applications")
    return new.select("job_id", "portal", "status", "details", "attempted_at", "run_id")


def ledger_integrity(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ledger events breaking a rule, with the first rule broken; set aside in folder out."""
    return stored(ledger.ledger_integrity(_t(spark, folder, "applications"), _t(spark, folder, "jobs")), out, "quarantine")


def dedupe_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ledger without repeated events, stored in folder out."""
    return stored(ledger.dedupe_ledger(_t(spark, folder, "applications")), out, "applications")


def digest_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivering run: emailed events, distinct jobs and the logged count."""
    return ledger.digest_per_run(_t(spark, folder, "applications"), _t(spark, folder, "run_log"))


def time_to_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per job applied to: hours from storage to the first applied event."""
    return ledger.time_to_apply(_t(spark, folder, "jobs"), _t(spark, folder, "applications"))


def classify_portals(spark: SparkSession, folder: str) -> DataFrame:
    """Application portal of each stored job's link."""
    return enrich.classify_portals(_t(spark, folder, "jobs"))


def job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting view of stored jobs."""
    return enrich.job_report(_t(spark, folder, "jobs"))


def jobs_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """(id, rule) for every stored job breaking a table rule."""
    jobs = _t(spark, folder, "jobs")
    runs = _t(spark, folder, "run_log").select(F.col("id").alias("run_id"), F.lit(True).alias("__run"))
    dup = jobs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    j = jobs.join(dup, on="fingerprint", how="left").join(runs, on="run_id", how="left")
    score = F.col("relevance_score")
    rules = [
        ("dup_fingerprint", F.col("__n").isNotNull()),
        ("fingerprint_mismatch", ~F.coalesce(F.col("fingerprint") == fingerprint("title", "company", "apply_link"), F.lit(False))),
        ("score_range", score.isNull() | (score < 0) | (score > 100) | (score != F.floor(score))),
        ("bad_status", ~F.coalesce(F.col("status").isin("not_applied", "applied", "failed"), F.lit(False))),
        ("unknown_run", F.col("__run").isNull()),
        ("empty_key", F.coalesce(F.length("title"), F.lit(0)) * F.coalesce(F.length("company"), F.lit(0))
         * F.coalesce(F.length("apply_link"), F.lit(0)) == 0),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return j.select("id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"))


def _arrays_differ(a: str, b: str) -> Column:
    return ~F.coalesce(F.col(a) == F.col(b), F.lit(False))


def rescore_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs whose score or skills change under the current taxonomy."""
    tax = relevance.load_taxonomy(_t(spark, folder, "skill_terms"))
    jobs = _t(spark, folder, "jobs").select(
        "id", "title", "description", F.col("relevance_score").alias("old_score"), F.col("skills").alias("old_skills")
    )
    fresh = relevance.add_relevance(jobs, tax, score_col="new_score", skills_col="new_skills")
    differs = ~F.coalesce(F.col("old_score") == F.col("new_score"), F.lit(False)) | _arrays_differ(
        "old_skills", "new_skills"
    )
    return keep_flagged(fresh, differs, ["id", "old_score", "new_score", "old_skills", "new_skills"])


def retag_companies_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs whose company flags or cities disagree with a fresh computation."""
    kinds = tagging.load_company_kinds(_t(spark, folder, "company_kinds"))
    cities = tagging.load_cities(_t(spark, folder, "city_terms"))
    jobs = _t(spark, folder, "jobs")
    staged = jobs.select(
        "id", "is_mnc", "is_product_based", "indian_cities", F.lower(F.col("company")).alias("__c"),
        tagging.cities_expr(tagging.city_text("title", "description", "location"), cities).alias("new_cities"),
    )
    m, p = tagging.company_flags(F.col("__c"), kinds)
    staged = staged.select("*", m.alias("new_is_mnc"), p.alias("new_is_product_based"))
    differs = (
        ~F.coalesce(F.col("is_mnc") == F.col("new_is_mnc"), F.lit(False))
        | ~F.coalesce(F.col("is_product_based") == F.col("new_is_product_based"), F.lit(False))
        | _arrays_differ("indian_cities", "new_cities")
    )
    return keep_flagged(staged, differs, ["id", "new_is_mnc", "new_is_product_based", "new_cities"])


REENRICHED = ["skills", "indian_cities", "is_mnc", "is_product_based", "salary", "relevance_score"]


def reenriched_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored job with a fresh enrichment of the six derived columns."""
    vocab = enrich.load_vocabularies(
        _t(spark, folder, "skill_terms"), _t(spark, folder, "city_terms"), _t(spark, folder, "company_kinds")
    )
    jobs = _t(spark, folder, "jobs")
    base = jobs.select(
        "id", "title", "company", "location", "description", "apply_link", "experience",
        *[F.col(c).alias(f"old_{c}") for c in REENRICHED],
    ).withColumn("salary_text", F.lit(""))
    return enrich.add_enrichment(base, vocab)


def with_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """jobs with the columns of changes replaced where changes has a row for the job's id."""
    names = [c for c in changes.columns if c != "id"]
    new = changes.select("id", F.struct(*names).alias("__new"))
    return jobs.join(new, on="id", how="left").select(
        *[F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
          for c in jobs.columns]
    )


def reenrich_jobs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored jobs whose fresh enrichment differs, with the six new values; the updated jobs table goes to folder out."""
    out = out or new_folder(spark, "results")
    fresh = reenriched_jobs(spark, folder)
    differs = F.lit(False)
    for c in REENRICHED:
        differs = differs | ~F.coalesce(F.col(c) == F.col(f"old_{c}"), F.lit(False))
    changes = stored(keep_flagged(fresh, differs, ["id", *REENRICHED]), out, "changes")
    stored(with_changes(_t(spark, folder, "jobs"), changes), out, "jobs")
    return changes


def merge_duplicate_jobs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored jobs that repeat an earlier job: id, the job kept instead, and how many ledger events move to it.

    Folder out gets the jobs without the copies, their status set anew, and the
    ledger with the copies' events pointed to the kept jobs.
    """
    out = out or new_folder(spark, "results")
    jobs, events = _t(spark, folder, "jobs"), _t(spark, folder, "applications")
    copies = stored(repeats.merge_duplicate_jobs(jobs), out, "copies")
    moved = events.join(copies.withColumnRenamed("id", "job_id"), on="job_id", how="left").withColumn(
        "job_id", F.coalesce("kept_id", "job_id")
    )
    moved = stored(moved.select(*events.columns), out, "applications")
    stored(ledger.merged_job_status(jobs.join(copies, on="id", how="left_anti"), moved), out, "jobs")
    counts = events.groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("events"))
    return copies.join(counts, on="id", how="left").select("id", "kept_id", F.coalesce("events", F.lit(0)).alias("events"))


def research_salaries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Estimated salaries of stored jobs replaced by ranges that searches found; the updated jobs table goes to folder out."""
    out = out or new_folder(spark, "results")
    jobs = _t(spark, folder, "jobs")
    changes = stored(market.research_salaries(jobs, _t(spark, folder, "snippets")), out, "changes")
    stored(with_changes(jobs, changes.select("id", F.col("new_salary").alias("salary"))), out, "jobs")
    return changes


def salary_band_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of stored jobs' pay bounds per named city and seniority."""
    return market.salary_band_by_city(_t(spark, folder, "jobs"))


def plan_searches(spark: SparkSession, folder: str, as_of: Column | None = None, max_age_days: int = 90) -> DataFrame:
    """Roles with estimated pay that are due for a search: employer, title, number of jobs and the last search."""
    return market.plan_searches(_t(spark, folder, "jobs"), _t(spark, folder, "searches"), _as_of(spark, folder, as_of), max_age_days)


def discover_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Employers with a career board that is not collected yet."""
    return market.discover_boards(_t(spark, folder, "jobs"), _t(spark, folder, "boards"))


def stalled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that never finished and how long it took until the next one started."""
    return market.stalled_runs(_t(spark, folder, "run_log"))


def repost_rate_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each employer's postings that repeat a stored job."""
    return market.repost_rate_by_company(_t(spark, folder, "postings"), _t(spark, folder, "jobs"))


def drop_reposts(spark: SparkSession, folder: str) -> DataFrame:
    """Postings repeating no stored job by the repost rule."""
    return similarity_join.drop_reposts(
        _t(spark, folder, "postings").select("seq", "title", "company"), _t(spark, folder, "jobs")
    ).select("seq")


def drop_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that are no near copy of a stored job."""
    return similarity_join.drop_near_duplicates(
        _t(spark, folder, "postings").select("seq", "title", "company"), _t(spark, folder, "jobs")
    ).select("seq")


def repost_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Repost families of stored jobs."""
    return similarity_join.repost_clusters(_t(spark, folder, "jobs").select("id", "title", "company"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of stored jobs."""
    return similarity_join.near_duplicate_groups(_t(spark, folder, "jobs").select("id", "title", "company"))


def skill_demand_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and share of stored jobs per skill."""
    return analytics.skill_demand_monthly(_t(spark, folder, "jobs"))


def company_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Hiring activity per normalised employer."""
    return analytics.company_leaderboard(_t(spark, folder, "jobs"))


def portal_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per portal: jobs emailed, applied to and failed."""
    return analytics.portal_funnel(_t(spark, folder, "jobs"), _t(spark, folder, "applications"))


def backlog_age(spark: SparkSession, folder: str, as_of: Column | None = None) -> DataFrame:
    """Age profile of unsent stored jobs."""
    unsent = ledger.unsent_jobs(_t(spark, folder, "jobs"), _t(spark, folder, "applications"))
    return analytics.backlog_age(unsent, _as_of(spark, folder, as_of))


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health of collection runs."""
    return analytics.run_health_daily(_t(spark, folder, "run_log"))


def salary_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stated, estimated and other salary labels per source, with mean lakh bounds."""
    return analytics.salary_label_summary(_t(spark, folder, "jobs"))


def city_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs per named city with multinational and product shares."""
    return analytics.city_demand(_t(spark, folder, "jobs"))


def approx_daily_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct employers per day."""
    return analytics.approx_daily_companies(_t(spark, folder, "jobs"))


def score_quantiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of score per source."""
    return analytics.score_quantiles_by_source(_t(spark, folder, "jobs"))


def approx_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Skills carried by more than a tenth of stored jobs, with counts."""
    return analytics.approx_top_skills(_t(spark, folder, "jobs"))


def export_records(jobs: DataFrame) -> DataFrame:
    """Stored jobs as flat records: comma-joined lists, 0/1 flags, ISO-8601 UTC times."""
    utc = F.to_utc_timestamp("created_at", F.current_timezone())
    fraction = F.when(F.unix_micros("created_at") % 1000000 == 0, "").otherwise(F.date_format(utc, ".SSSSSS"))
    iso = F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
    return jobs.select(
        "id", "source", "external_id", "title", "company", "location", "description", "apply_link",
        F.array_join("skills", ",").alias("skills"),
        F.col("is_mnc").cast("int").alias("is_mnc"),
        F.col("is_product_based").cast("int").alias("is_product_based"),
        F.array_join("indian_cities", ",").alias("indian_cities"),
        "salary", "experience", "relevance_score", "fingerprint", "status", iso.alias("created_at"), "run_id",
    )


def export_jobs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored jobs as flat records, also written as JSON lines files to the new folder out."""
    records = export_records(_t(spark, folder, "jobs"))
    records.write.option("ignoreNullFields", "false").json(out or new_folder(spark, "export"))
    return records


JOB_TYPES = {
    "id": "bigint", "source": "string", "external_id": "string", "title": "string", "company": "string",
    "location": "string", "description": "string", "apply_link": "string", "skills": "array<string>",
    "is_mnc": "boolean", "is_product_based": "boolean", "indian_cities": "array<string>", "salary": "string",
    "experience": "string", "relevance_score": "double", "fingerprint": "string", "status": "string",
    "created_at": "timestamp", "run_id": "bigint",
}
JOB_DEFAULTS = {"experience": "", "status": "not_applied", "salary": "", "source": "", "external_id": ""}


def conform_jobs(jobs: DataFrame) -> DataFrame:
    """Any older or flat jobs table in the typed schema.

    Comma-joined list columns (`skills`, `indian_cities`, or their `_csv`
    forms) become arrays, 0/1 flags become booleans, ISO text times become
    timestamps, and missing columns take their defaults.
    """
    cols = {c.lower(): c for c in jobs.columns}
    out = []
    for name, typ in JOB_TYPES.items():
        src = cols.get(name) or cols.get(f"{name}_csv")
        if src is None:
            default = JOB_DEFAULTS.get(name)
            out.append((F.lit(default) if default is not None else F.lit(None)).cast(typ).alias(name))
            continue
        field = jobs.schema[src].dataType.simpleString()
        c = F.col(src)
        if typ == "array<string>" and field == "string":
            c = F.when((c.isNull()) | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, ","))
        elif typ == "boolean" and field != "boolean":
            c = F.coalesce(c.cast("string").isin("1", "true", "True"), F.lit(False))
        elif typ == "timestamp" and field == "string":
            c = F.to_timestamp(c)
        out.append(c.cast(typ).alias(name))
    return jobs.select(*out)


def conform_ledger(applications: DataFrame) -> DataFrame:
    """The ledger in its typed schema; a missing run_id is null, missing details are ''."""
    cols = set(applications.columns)
    details = F.col("details").cast("string") if "details" in cols else F.lit("")
    return applications.select(
        F.col("id").cast("bigint"), F.col("job_id").cast("bigint"), F.col("portal").cast("string"),
        F.col("status").cast("string"), F.coalesce(details, F.lit("")).alias("details"),
        F.col("attempted_at").cast("timestamp"),
        (F.col("run_id") if "run_id" in cols else F.lit(None)).cast("bigint").alias("run_id"),
    )


def conform_runs(run_log: DataFrame) -> DataFrame:
    """Run records in their typed schema; missing counters are 0 and errors ''."""
    cols = set(run_log.columns)

    def num(c):
        return F.coalesce(F.col(c).cast("bigint") if c in cols else F.lit(None).cast("bigint"), F.lit(0)).alias(c)

    finished = F.col("finished_at") if "finished_at" in cols else F.lit(None)
    return run_log.select(
        F.col("id").cast("bigint"), F.col("started_at").cast("timestamp"), finished.cast("timestamp").alias("finished_at"),
        num("fetched_count"), num("stored_count"), num("email_count"),
        F.coalesce(F.col("errors").cast("string") if "errors" in cols else F.lit(None).cast("string"), F.lit("")).alias("errors"),
        num("dup"), num("not_remote"), num("filtered"), num("invalid"),
    )


def conform_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Jobs, ledger and run records in their typed schema, each stored in folder out; returns all rows, told apart by `table`."""
    typed = {"jobs": conform_jobs, "applications": conform_ledger, "run_log": conform_runs}
    out = out or new_folder(spark, "results")
    parts = [stored(load(_t(spark, folder, name)), out, name).select(F.lit(name).alias("table"), "*") for name, load in typed.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
