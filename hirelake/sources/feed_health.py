"""How well the feeds deliver: failed bodies, listing counts and outages.

Every body is read once; what follows works on a few numbers per payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.timefmt import utc_day
from hirelake.operators.sequences import add_nearest
from hirelake.sources.html_cards import HTML_FEEDS, card_count, json_well_formed, xml_well_formed
from hirelake.sources.payloads import JSON_LAYOUTS, is_object, item_list, layout_of, rss_items

STRETCH = 16  # Payload numbers are compared in stretches of 2^16.


def failure_reason(feed: Column, status: Column, body: Column) -> Column:
    """'status' for a response other than 200, 'unparseable' for a body that isn't one whole document, else null."""
    is_xml, is_html = feed.startswith("indeed_"), feed.isin(*HTML_FEEDS)
    xml_ok = xml_well_formed(F.when(is_xml, body))
    json_ok = json_well_formed(F.when(~is_xml & ~is_html, body))
    parses = F.when(is_html, True).when(is_xml, xml_ok).otherwise(json_ok)
    return F.when(~F.coalesce(status == 200, F.lit(False)), "status").when(~parses, "unparseable")


def payload_contents(payloads: DataFrame) -> DataFrame:
    """Per payload: why it failed, its listing items, those that aren't objects, and the usable ones."""
    feed, body = F.col("feed"), F.col("body")
    layout = layout_of(feed)
    boards = F.coalesce(F.get_json_object(body, "$.jobs"), F.get_json_object(body, "$.hits"), body)
    listed = F.when(layout.isin(*JSON_LAYOUTS), item_list(layout, body)).when(feed.isin("career_page", "whoishiring"), boards)
    read = payloads.select(
        "payload_id", "feed", "context", "url", "http_status", "fetched_at",
        failure_reason(feed, F.col("http_status"), body).alias("reason"),
        F.from_json(listed, "array<string>").alias("items"),
        F.size(rss_items(F.when(feed.startswith("indeed_"), body))).alias("rss"),
        card_count(feed, F.when(feed.isin(*HTML_FEEDS), body)).alias("cards"),
    )
    objects = F.filter("items", is_object)
    usable = F.when(feed == "remoteok", F.filter(objects, lambda x: F.get_json_object(x, "$.id").isNotNull())).otherwise(objects)
    good = F.col("reason").isNull()

    def count(n: Column) -> Column:
        return F.when(good, F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))).otherwise(0).cast("bigint")

    others = F.coalesce(F.when(F.col("rss") > 0, F.col("rss")), F.col("cards"))
    return read.select(
        "payload_id", "feed", "context", "url", "http_status", "fetched_at", "reason",
        count(F.coalesce(F.size("items"), others)).alias("item_rows"),
        count(F.size("items") - F.size(objects)).alias("bad_items"),
        count(F.coalesce(F.size(usable), others)).alias("listings"),
    )


def source_health(contents: DataFrame) -> DataFrame:
    """Per feed: payloads, failed ones, listing items and items that aren't objects."""
    return contents.groupBy("feed").agg(
        F.count(F.lit(1)).alias("payloads"), F.count("reason").alias("failed"),
        F.sum("item_rows").alias("item_rows"), F.sum("bad_items").alias("bad_items"),
    )


def failed_payloads(payloads: DataFrame) -> DataFrame:
    """The failed payloads as landed, bodies included, with the reason."""
    reason = failure_reason(F.col("feed"), F.col("http_status"), F.col("body"))
    return payloads.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """Failed payloads, each with the next payload of the same page that did not fail."""
    reason = failure_reason(F.col("feed"), F.col("http_status"), F.col("body"))
    judged = payloads.select("payload_id", "feed", "context", "url", "http_status", reason.alias("reason"))
    sound = F.when(F.col("reason").isNull(), F.col("payload_id"))
    found = add_nearest(judged, ["feed", "context", "url"], ["payload_id"], sound,
                        F.shiftright("payload_id", STRETCH), "recovered_by", following=True)
    return found.where(F.col("reason").isNotNull()).select("payload_id", "feed", "http_status", "reason", "recovered_by")


def feed_outages(contents: DataFrame) -> DataFrame:
    """Spans in which a feed delivered nothing usable: failed or empty payloads without a good one between them."""
    good = F.col("listings") > 0
    order = ["fetched_at", "payload_id"]
    c = add_nearest(contents.select("feed", *order, "reason", "listings"), ["feed"], order,
                    F.when(good, F.col("payload_id")), utc_day(F.col("fetched_at")), "last_good")
    c = c.withColumn("last_good", F.coalesce("last_good", F.lit(-1)))
    spans = c.where(~good).groupBy("feed", "last_good").agg(
        F.min_by("payload_id", F.struct(*order)).alias("first_id"), F.count(F.lit(1)).alias("payloads"),
        F.count("reason").alias("failed"), F.min("fetched_at").alias("started_at"),
    )
    ends = c.where(good).select("feed", "last_good", F.col("fetched_at").alias("ended_at"))
    return spans.join(ends, on=["feed", "last_good"], how="left").select(
        "feed", "first_id", "payloads", "failed", "started_at", "ended_at"
    )
