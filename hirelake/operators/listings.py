"""What collection runs saw of each listing over time.

A listing is a feed's own id within that feed. Runs see the same listing again
and again, so its sightings tell how it changed and when it went away.
Sightings of one listing are at most a few per run, which bounds the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.functions.text import norm

LISTING = ["source", "external_id"]
SHOWN = ["title", "company", "location", "salary_text"]


def identified(sightings: DataFrame) -> DataFrame:
    """Sightings that carry the feed's own id."""
    return sightings.where(F.col("external_id") != "")


def listing_history(sightings: DataFrame) -> DataFrame:
    """One row per version of a listing: a stretch of sightings that show the same title, employer, place and pay.

    A version is valid until the next one starts; `changed` names what differs
    from the version before. Case and white space make no difference. All
    windows share one shuffle by listing.
    """
    listing = Window.partitionBy(*LISTING)
    in_order = listing.orderBy("seen_at", "sighting_id")
    rows = identified(sightings).select(*LISTING, "sighting_id", "seen_at", F.struct(*[norm(c).alias(c) for c in SHOWN]).alias("shown"))
    rows = rows.withColumn("before", F.lag("shown").over(in_order))
    differing = F.array_compact(F.array(*[F.when(F.col(f"shown.{c}") != F.col(f"before.{c}"), c) for c in SHOWN]))
    rows = rows.withColumn("changed", differing)
    starts = F.col("before").isNull() | (F.size("changed") > 0)
    versions = (
        rows.withColumn("version", F.sum(starts.cast("int")).over(in_order).cast("int"))
        .groupBy(*LISTING, "version")
        # Only a version's first sighting differs from the one before.
        .agg(F.min("seen_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"), F.max("changed").alias("changed"))
    )
    return versions.select(
        *LISTING, "version", "valid_from", F.lead("valid_from").over(listing.orderBy("version")).alias("valid_to"), "sightings", "changed"
    )


def update_history(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """The history after further sightings, late ones included.

    Sightings are only ever added, so a listing has new ones when it has more
    than its versions count. Those listings are worked out again, all others stay.
    """
    known = history.groupBy(*LISTING).agg(F.sum("sightings").alias("known"))
    seen = identified(sightings).groupBy(*LISTING).agg(F.count(F.lit(1)).alias("seen"))
    touched = seen.join(known, on=LISTING, how="left").where(F.col("known").isNull() | (F.col("known") != F.col("seen"))).select(*LISTING)
    again = listing_history(sightings.join(touched, on=LISTING, how="left_semi"))
    return history.join(touched, on=LISTING, how="left_anti").unionByName(again)


def retired_jobs(jobs: DataFrame, sightings: DataFrame, run_log: DataFrame, misses: int = 3) -> DataFrame:
    """Stored jobs whose listing the last `misses` runs or more of its feed no longer saw.

    Runs in which the feed delivered nothing say nothing about a listing and
    don't count, nor do sightings by unknown runs. Jobs that were never seen
    stay. A job is back as soon as its listing is seen again.
    """
    run = F.struct("started_at", F.col("run_id").alias("id"))
    runs = run_log.select(F.col("id").alias("run_id"), "started_at")
    seen = sightings.select(*LISTING, "run_id", "seen_at").join(runs, on="run_id").select(*LISTING, run.alias("run"), "seen_at")
    later = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("run"))) - 1
    feed_runs = seen.select("source", "run").distinct().withColumn("missed", later.cast("bigint"))
    last = identified(seen).groupBy(*LISTING).agg(F.max(F.struct("run", "seen_at")).alias("last"))
    vanished = last.select(*LISTING, "last.run", "last.seen_at").join(feed_runs.where(F.col("missed") >= misses), on=["source", "run"])
    return jobs.select("id", *LISTING).join(vanished, on=LISTING).select(
        "id", F.col("run.id").alias("last_run_id"), F.col("seen_at").alias("last_seen_at"), "missed"
    )
