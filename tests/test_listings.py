"""Listing history, vanished listings and due searches against hand-worked rows and plain loops."""

import datetime as dt
from itertools import groupby

from hirelake.operators import listings
from hirelake.plans import listings as plans

SIGHTINGS = "sighting_id bigint, run_id bigint, seen_at timestamp, source string, external_id string, title string, company string, location string, salary_text string"
DAY = dt.datetime(2025, 3, 1)


def at(day):
    return DAY + dt.timedelta(days=day)


def sighting(i, day, title, ext="a", pay=None, run=1, place="Pune"):
    return (i, run, at(day), "remotive", ext, title, "Ostrel", place, pay)


def test_versions_and_late_sightings(spark):
    rows = [sighting(1, 1, "Dev"), sighting(2, 2, " DEV "), sighting(3, 3, "Lead", pay="9 LPA"), sighting(4, 4, "dev"),
            sighting(5, 4, "x", ext=None), sighting(6, 4, "x", ext=""), sighting(7, 4, "Cook", ext="b")]
    history = listings.listing_history(spark.createDataFrame(rows, SIGHTINGS))
    got = {(r.external_id, r.version): (r.valid_from, r.valid_to, r.sightings, r.changed) for r in history.collect()}
    assert got == {
        ("a", 1): (at(1), at(3), 2, []), ("a", 2): (at(3), at(4), 1, ["title", "salary_text"]),
        ("a", 3): (at(4), None, 1, ["title", "salary_text"]), ("b", 1): (at(4), None, 1, []),
    }
    later = spark.createDataFrame(rows + [sighting(8, 2.5, "Dev", place="Goa"), sighting(9, 5, "New", ext="c")], SIGHTINGS)
    assert sorted(listings.update_history(history, later).collect()) == sorted(listings.listing_history(later).collect())


def test_history_equals_a_plain_loop(spark, odd):
    def plain(text):
        return " ".join((text or "").lower().split())

    table = spark.read.parquet(f"{odd}/sightings.parquet")
    rows = sorted((r for r in table.collect() if r.external_id), key=lambda r: (r.source, r.external_id, r.seen_at, r.sighting_id))
    expected = set()
    for key, seen in groupby(rows, key=lambda r: (r.source, r.external_id)):
        runs = [(shown, list(g)) for shown, g in groupby(seen, key=lambda r: [plain(r[c]) for c in listings.SHOWN])]
        expected |= {(*key, n, g[0].seen_at, len(g)) for n, (_, g) in enumerate(runs, 1)}
    found = plans.listing_history(spark, odd).select("source", "external_id", "version", "valid_from", "sightings")
    assert {tuple(r) for r in found.collect()} == expected


def test_stored_history_is_brought_up_to_date(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [sighting(1, 1, "Dev"), sighting(2, 2, "Lead")]
    spark.createDataFrame(rows[1:], SIGHTINGS).write.parquet(f"{folder}/sightings.parquet")
    assert plans.listing_history(spark, folder, out).count() == 1
    spark.createDataFrame(rows[:1], SIGHTINGS).write.mode("append").parquet(f"{folder}/sightings.parquet")
    assert [(r.version, r.valid_from) for r in plans.listing_history(spark, folder, out).orderBy("version").collect()] == [(1, at(1)), (2, at(2))]


def test_vanished_listings(spark):
    runs = spark.createDataFrame([(i, at(i)) for i in range(1, 6)], "id bigint, started_at timestamp")
    seen = [sighting(1, 1, "a", "a", run=1), sighting(2, 1.5, "a", "a", run=1), sighting(3, 2, "b", "b", run=2), sighting(4, 3, "c", None, run=3),
            sighting(5, 5, "b", "b", run=5), sighting(6, 6, "a", "a", run=77), sighting(7, 2, "d", "d", run=2)]
    jobs = spark.createDataFrame(
        [(1, "remotive", "a"), (2, "remotive", "b"), (3, "remotive", None), (4, "remotive", "never"), (5, "remotive", "a"), (6, "jobicy", "a"), (7, "remotive", "d")],
        "id bigint, source string, external_id string",
    )
    got = listings.retired_jobs(jobs, spark.createDataFrame(seen, SIGHTINGS), runs)
    assert {tuple(r) for r in got.collect()} == {(1, 1, at(1.5), 3), (5, 1, at(1.5), 3)}


def test_open_digest_leaves_out_vanished_jobs(spark, odd):
    gone = {r.id for r in plans.retire_jobs(spark, odd).collect()}
    digest = {r.job_id for r in plans.build_open_digest(spark, odd, k=10**6).collect()}
    assert gone and digest and not gone & digest
