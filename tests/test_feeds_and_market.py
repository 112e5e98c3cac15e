"""Feed health, outages and market reports on small hand-worked tables."""

import datetime as dt
from hirelake.sources import feed_health

PAYLOADS = "payload_id bigint, feed string, context string, url string, fetched_at timestamp, http_status int, body string"


def _payloads(spark, rows):
    day = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, f, "", "u", day + dt.timedelta(days=i), s, b) for i, f, s, b in rows], PAYLOADS)


def test_failed_payloads_and_their_recovery(spark):
    rows = [(1, "remotive", 500, "{}"), (2, "remotive", 200, '{"jobs": []} x'), (3, "remotive", 200, " "),
            (70000, "remotive", 200, '{"jobs": []}'), (4, "indeed_in", 200, "<rss>"), (5, "shine", 200, "<p")]
    got = {(r.payload_id, r.reason, r.recovered_by) for r in feed_health.quarantine_payloads(_payloads(spark, rows)).collect()}
    assert got == {(1, "status", 70000), (2, "unparseable", 70000), (3, "unparseable", 70000), (4, "unparseable", None)}


def test_items_are_counted_before_filtering(spark):
    rows = [(1, "remotive", 200, '{"jobs": [null, 5, {"id": 1}]}'), (2, "career_page", 200, '{"jobs": [null, 5, {"id": 1}]}'),
            (3, "remotive", 404, '{"jobs": [{}]}')]
    health = feed_health.source_health(feed_health.payload_contents(_payloads(spark, rows)))
    assert {tuple(r) for r in health.collect()} == {("remotive", 2, 1, 3, 2), ("career_page", 1, 0, 3, 2)}


def test_outages_last_until_the_next_listing(spark):
    good, empty = '[{"id": 1}]', '[{"legal": "x"}]'
    rows = [(1, "remoteok", 200, empty), (2, "remoteok", 500, ""), (3, "remoteok", 200, good), (4, "remoteok", 200, good),
            (5, "remoteok", 200, "[]"), (6, "remotive", 200, '{"jobs": [{}]}')]
    got = feed_health.feed_outages(feed_health.payload_contents(_payloads(spark, rows))).collect()
    assert {(r.first_id, r.payloads, r.failed, r.started_at.day, r.ended_at and r.ended_at.day) for r in got} == {
        (1, 2, 1, 2, 4), (5, 1, 0, 6, None)}


def test_bodies_reach_python_a_few_at_a_time(spark):
    """An Arrow batch would hold thousands of whole bodies."""
    health = feed_health.source_health(feed_health.payload_contents(_payloads(spark, [(1, "shine", 200, "<p")])))
    plan = health._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
