"""Edges of single rules, on small hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions.timefmt import utc_day, utc_hour
from hirelake.operators import reports
from hirelake.operators.evidence import office_evidence


@pytest.fixture
def indian_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_and_hours_are_utc_in_any_session(indian_session):
    late = F.timestamp_seconds(F.lit(1735761600 + 900))  # 2025-01-01 20:15 UTC
    row = indian_session.range(1).select(utc_day(late).alias("day"), F.unix_seconds(utc_hour(late)).alias("hour")).first()
    assert row["day"] == dt.date(2025, 1, 1) and row["hour"] == 1735761600


def test_backslash_in_a_search_is_plain_text(spark):
    jobs = spark.createDataFrame(
        [(1, "C\\D tester", "x", ["a"], None), (2, "CD tester", "x", ["a"], None)],
        "id long, title string, company string, skills array<string>, created_at timestamp")
    assert [r.id for r in reports.search_jobs(jobs, "c\\d").collect()] == [1]
    assert [r.id for r in reports.search_jobs(jobs, "c%d").collect()] == [2, 1]
