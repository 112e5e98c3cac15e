"""Queries that turn landed payloads into postings and report on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.storing import stored
from hirelake.sources import feed_health
from hirelake.sources import payloads as P
from hirelake.sources.tables import POSTING_COLUMNS, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def ingest_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Postings from the JSON API feeds."""
    return P.ingest_json_feed(_t(spark, folder, "payloads")).select(*POSTING_COLUMNS)


def ingest_career_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Remote, on-topic postings from employer career boards."""
    return P.ingest_career_boards(_t(spark, folder, "payloads"), _t(spark, folder, "boards")).select(*POSTING_COLUMNS)


def ingest_hiring_thread(spark: SparkSession, folder: str) -> DataFrame:
    """On-topic comments of the forum hiring thread as postings."""
    return P.ingest_hiring_thread(_t(spark, folder, "payloads")).select(*POSTING_COLUMNS)


def ingest_rss(spark: SparkSession, folder: str) -> DataFrame:
    """RSS job items, first per country and link."""
    return P.ingest_rss(_t(spark, folder, "payloads")).select(*POSTING_COLUMNS)


def ingest_html_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One posting per result card of scraped pages."""
    return P.ingest_html_cards(_t(spark, folder, "payloads")).select(*POSTING_COLUMNS)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All feeds' postings in one table, duplicates kept."""
    return P.union_sources(_t(spark, folder, "payloads"), _t(spark, folder, "boards"), exclude_relanded=False)


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed body of every layout as postings; re-landed copies and bad bodies yield nothing."""
    return P.union_sources(_t(spark, folder, "payloads"), _t(spark, folder, "boards"), exclude_relanded=True)


def source_health(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per feed: payloads, failures, items and non-object items; failed payloads are set aside in folder out."""
    payloads = _t(spark, folder, "payloads")
    stored(feed_health.failed_payloads(payloads), out, "quarantine")
    return feed_health.source_health(feed_health.payload_contents(payloads))


def quarantine_payloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Failed payloads with the reason and the next good fetch of the same page; their bodies are set aside in folder out."""
    payloads = _t(spark, folder, "payloads")
    stored(feed_health.failed_payloads(payloads), out, "quarantine")
    return feed_health.quarantine_payloads(payloads)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in which a feed delivered nothing usable, with their length and end."""
    return feed_health.feed_outages(feed_health.payload_contents(_t(spark, folder, "payloads")))


def relanded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads repeating an earlier body of the same feed and context."""
    return P.relanded_payloads(_t(spark, folder, "payloads"))
