"""Reports, ledger views and run funnel on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from hirelake.functions.timefmt import age_text
from hirelake.operators import ledger, reports

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC)
JOBS = "id long, title string, company string, skills array<string>, is_mnc boolean, is_product_based boolean, " \
       "indian_cities array<string>, apply_link string, salary string, relevance_score double, created_at timestamp, " \
       "status string, source string, description string, experience string"
APPS = "id long, job_id long, portal string, status string, details string, attempted_at timestamp, run_id long"


def _jobs(spark):
    def t(d, h=12):
        return dt.datetime(2024, 1, d, h, tzinfo=UTC)

    rows = [
        (1, "Dev", "Acme", ["dotnet"], True, False, [], "l1", "s", 50.0, t(30), "not_applied", "a", "", "3 to 5 Yrs"),
        (2, "Eng", "Beta", [], False, True, ["Pune"], "l2", "s", 80.0, t(29), "not_applied", "b", "", "6-9 Yrs"),
        (3, "Ops", "Gamma", ["angular", "dotnet"], False, False, None, "l3", "s", 80.0, t(10), "applied", "a", "", "4+ years"),
        (4, "QA", "Delta", None, None, None, [], "l4", None, None, dt.datetime(2024, 2, 2, tzinfo=UTC), "failed", "a", "", ""),
    ]
    return spark.createDataFrame(rows, JOBS)


def _apps(spark):
    def t(d):
        return dt.datetime(2024, 1, d, 18, tzinfo=UTC)

    rows = [(10, 1, "email_digest", "emailed", "", t(30), 5), (11, 3, "linkedin", "failed", "x", t(11), None),
            (12, 3, "linkedin", "applied", "", t(12), None), (13, 99, "generic", "applied", "", t(12), None),
            (14, 2, "generic", "failed", "", t(29), None), (15, 2, "generic", "failed", "", t(29), None)]
    return spark.createDataFrame(rows, APPS)


def test_unsent_and_digest(spark):
    jobs, apps = _jobs(spark), _apps(spark)
    assert {r.id for r in ledger.unsent_jobs(jobs, apps).collect()} == {2, 4}
    d = ledger.build_digest(jobs, apps).collect()
    assert [(r.rank, r.job_id, r.cities, r.is_product) for r in d] == [(1, 2, "Pune", "Yes"), (2, 4, "—", "No")]


def test_period_counts_and_filters(spark):
    jobs = _jobs(spark)
    as_of = F.lit(AS_OF)
    c = reports.period_counts(jobs, as_of).collect()[0]
    assert (c.today, c.yesterday, c.older) == (1, 1, 1)
    assert {r.id for r in reports.filter_period(jobs, as_of, "bogus").collect()} == {3}
    assert {r.id for r in jobs.filter(reports.experience_predicate("5")).collect()} == {1, 3, 4}
    assert {r.id for r in jobs.filter(reports.experience_predicate("x")).collect()} == {1, 2, 3, 4}
    facets = reports.facet_predicate(skill=" DOTNET ", mnc="no", status="", min_score="60", max_score="abc")
    assert {r.id for r in jobs.filter(facets).collect()} == {3}
    assert [r.id for r in reports.search_jobs(jobs, "a_g", limit=None).collect()] == [3]


def test_status_events_and_totals(spark):
    jobs, apps = _jobs(spark), _apps(spark)
    got = {r.id: r.status for r in ledger.apply_status_events(jobs, apps).collect()}
    assert got == {1: "not_applied", 2: "failed", 3: "applied", 4: "failed"}
    t = reports.status_totals(jobs, apps).collect()[0]
    assert (t.total_jobs, t.applied, t.emailed, t.failed) == (4, 2, 1, 3)
    empty = reports.status_totals(jobs.limit(0), apps.limit(0)).collect()[0]
    assert tuple(empty) == (0, 0, 0, 0)
    rules = {r.id: r.rule for r in ledger.ledger_integrity(apps, jobs).collect()}
    assert rules == {13: "orphan", 15: "repeat"}
    assert {r.id for r in ledger.dedupe_ledger(apps).collect()} == {10, 11, 12, 13, 14}


def test_age_text(spark):
    df = spark.createDataFrame([(AS_OF - dt.timedelta(seconds=s),) for s in (59, 60, 3599, 3600, 86399, 86400 * 3, -5)], "t timestamp")
    got = [r.a for r in df.select(age_text(F.col("t"), F.lit(AS_OF)).alias("a")).collect()]
    assert got == ["59s ago", "1m ago", "59m ago", "1h ago", "23h ago", "3d ago", "-5s ago"]
