"""Streaming jobs end in the same rows as their batch counterparts."""

from pyspark.sql import functions as F

from hirelake.plans import ingestion, postings, stored
from hirelake.streaming import jobs as J


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_stream_dedup_equals_batch(spark, sf_small):
    assert _same(J.stream_dedup_postings(spark, sf_small), postings.keep_first(spark, sf_small).select("fingerprint", "seq"))


def test_stream_job_status_equals_batch(spark, sf_small):
    assert _same(J.stream_job_status(spark, sf_small), stored.apply_status_events(spark, sf_small))


def test_stream_feed_hourly_counts(spark, sf_small):
    got = J.stream_feed_hourly(spark, sf_small)
    want = spark.read.parquet(f"{sf_small}/payloads.parquet").groupBy(
        "feed", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("http_status") != 200).alias("failed"))
    assert _same(got, want)


def test_stream_ingest_equals_batch(spark, sf_small):
    assert _same(J.stream_ingest_payloads(spark, sf_small), ingestion.ingest_payloads(spark, sf_small))
