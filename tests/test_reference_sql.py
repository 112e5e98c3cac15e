"""Queries compared with their DuckDB reference SQL over the same tables."""

import math
import os

import duckdb
import pytest

from hirelake.plans import ingestion, reference_sql, postings, stored

QUERIES = {
    "status_totals": stored.status_totals, "source_counts": stored.source_counts,
    "unsent_jobs": stored.unsent_jobs, "build_digest": stored.build_digest, "lookup_jobs": stored.lookup_jobs,
    "digest_per_run": stored.digest_per_run, "dedupe_ledger": stored.dedupe_ledger,
    "classify_portals": stored.classify_portals, "city_demand": stored.city_demand, "keep_first": postings.keep_first,
    "relanded_payloads": ingestion.relanded_payloads,
    "apply_status_events": stored.apply_status_events, "portal_funnel": stored.portal_funnel,
    "time_to_apply": stored.time_to_apply,
    "period_counts": stored.period_counts,
    "backlog_age": stored.backlog_age,
    "stalled_runs": stored.stalled_runs, "salary_band_by_city": stored.salary_band_by_city,
    "discover_boards": stored.discover_boards, "feed_overlap": postings.feed_overlap,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("jobs", "applications", "run_log", "postings", "payloads", "boards"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = con.execute(reference_sql.REFERENCE_SQL[name]).fetchall()
    df = QUERIES[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
    assert name in QUERIES
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)
