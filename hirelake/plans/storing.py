"""Collection runs that store what they find.

The tables of a folder stay as they are. What runs add lies in a store: a
folder of its own with jobs, ledger events and run rows by run number. A run
that is repeated, or taken up again after a crash, changes nothing it has
already stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import enrich, ledger
from hirelake.operators.segment_join import cut_texts, gram_counts
from hirelake.operators.similarity_join import title_company_text
from hirelake.plans import collection
from hirelake.plans.lineage import checkpoint_dir, cut_lineage
from hirelake.sources import payloads
from hirelake.sources.numbered import NumberedTable
from hirelake.sources.tables import read_table


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder's path under the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored results")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write rows as the newest version of table `name` in folder out (a fresh one if None) and read them back."""
    spark = rows.sparkSession
    table = NumberedTable(spark, f"{out or new_folder(spark, 'results')}/{name}")
    table.write(rows, max(table.parts(), default=0) + 1)
    return table.read_latest()


class CollectionStore:
    """The tables of a folder together with what runs have added in a store."""

    def __init__(self, spark: SparkSession, folder: str, path: str | None = None):
        self.spark, self.folder = spark, folder
        self.path = path or new_folder(spark, "collection")
        self.new_jobs = NumberedTable(spark, f"{self.path}/jobs")
        self.new_events = NumberedTable(spark, f"{self.path}/applications")
        self.opened = NumberedTable(spark, f"{self.path}/opened_runs")
        self.closed = NumberedTable(spark, f"{self.path}/closed_runs")
        self.gram_counts = NumberedTable(spark, f"{self.path}/gram_counts")
        self.first_segments = NumberedTable(spark, f"{self.path}/first_segments")
        self.new_segments = NumberedTable(spark, f"{self.path}/new_segments")

    def _with_added(self, name: str, added: DataFrame | None) -> DataFrame:
        base = read_table(self.spark, self.folder, name)
        return base if added is None else base.unionByName(added.select(*base.columns))

    def jobs(self, before: int | None = None) -> DataFrame:
        """Stored jobs as they stood before a run (default: now)."""
        return self._with_added("jobs", self.new_jobs.read_all(before))

    def applications(self, before: int | None = None) -> DataFrame:
        """The ledger as it stood before a run (default: now)."""
        return self._with_added("applications", self.new_events.read_all(before))

    def _cut(self, jobs: DataFrame) -> DataFrame:
        texts = jobs.select(title_company_text().alias("s")).distinct()
        self.gram_counts.write(gram_counts(texts), 0)
        return cut_texts(texts, self.gram_counts.read_latest())

    def segments(self, before: int | None = None) -> DataFrame:
        """Segments of the stored jobs' texts, to find near copies in, as they stood before a run (default: now).

        The folder's jobs are cut once for the store, later ones when they are stored.
        """
        if not self.first_segments.parts():
            self.first_segments.write(self._cut(read_table(self.spark, self.folder, "jobs")), 0)
        first, added = self.first_segments.read_latest(), self.new_segments.read_all(before)
        return first if added is None else first.unionByName(added)

    def add_jobs(self, rows: DataFrame, number: int) -> None:
        """Store the jobs of a run and the segments of their texts."""
        self.new_jobs.write(rows, number)
        if number not in self.new_segments.parts():
            self.new_segments.write(self._cut(self.new_jobs.read_part(number)), number)

    def run_log(self) -> DataFrame:
        """Run rows: closed ones, and open ones of runs that have not ended."""
        runs, opened = self._with_added("run_log", self.closed.read_all()), self.opened.read_all()
        if opened is None:
            return runs
        return runs.unionByName(opened.join(runs.select("id"), on="id", how="left_anti").select(*runs.columns))


def job_rows(postings: DataFrame, saved: DataFrame, vocab: enrich.Vocabularies, as_of: Column) -> DataFrame:
    """Enriched job rows of the saved postings (seq, run_id)."""
    chosen = postings.join(saved.select("seq"), on="seq", how="left_semi")
    rows = enrich.enrich_postings(chosen, vocab, as_of).join(saved.select("seq", "run_id"), on="seq")
    return rows.withColumn("status", F.lit("not_applied")).withColumnRenamed("seq", "id")


def load_vocabularies(spark: SparkSession, folder: str) -> enrich.Vocabularies:
    return enrich.load_vocabularies(*(read_table(spark, folder, t) for t in ("skill_terms", "city_terms", "company_kinds")))


def open_row(spark: SparkSession, run_id: int, started_at: Column) -> DataFrame:
    """The run_log row of a run that has only started."""
    no_counts = spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in ("fetched", *collection.OUTCOMES)])
    return collection.run_row(no_counts, run_id, started_at, None, 0, "")


def land_payloads(store: CollectionStore, run_id: int) -> DataFrame:
    """Postings of the payloads that no earlier run has parsed, without copies of what earlier payloads listed.

    Unparsed payloads are first sought by id alone, so that the bodies of
    earlier ones are not read again unless a payload came late.
    """
    spark, landed = store.spark, read_table(store.spark, store.folder, "payloads")
    parsed, postings = (NumberedTable(spark, f"{store.path}/{t}") for t in ("parsed_payloads", "postings"))
    if run_id not in parsed.parts():
        earlier, fresh = parsed.read_all(run_id), landed
        if earlier is not None:
            known = earlier.select("payload_id")
            lowest = landed.select("payload_id").join(known, "payload_id", "left_anti").agg(F.min("payload_id")).first()[0]
            fresh = landed.where(F.col("payload_id") >= F.lit(lowest).cast("bigint")).join(known, "payload_id", "left_anti")
        postings.write(payloads.union_sources(fresh, read_table(spark, store.folder, "boards"), exclude_relanded=False), run_id)
        arrived = F.when(F.col("http_status") == 200, F.sha2("body", 256))
        parsed.write(fresh.select("payload_id", "feed", "context", arrived.alias("digest"), F.length("body").alias("chars")), run_id)
    bodies = parsed.read_all(run_id + 1).where(F.col("digest").isNotNull())
    listed = payloads.first_per_link(payloads.without_copies(postings.read_all(run_id + 1), bodies))
    return listed.join(postings.read_part(run_id).select("seq"), "seq", "left_semi")


def collect(store: CollectionStore, postings: DataFrame, run_id: int, as_of: Column,
            deliver: Callable[[DataFrame], bool] | None = None) -> None:
    """One run: open its row, store new jobs, deliver the digest, record the delivery, close the row.

    Run numbers grow. deliver gets the digest and tells whether it arrived;
    only then are the digest's jobs marked as emailed. A run that breaks
    between delivery and record delivers again when it is repeated.
    """
    if run_id in store.closed.parts():
        return
    spark = store.spark
    vocab = load_vocabularies(spark, store.folder)
    store.opened.write(open_row(spark, run_id, as_of), run_id)

    outcomes = cut_lineage(collection.posting_outcomes(postings, store.jobs(run_id), vocab.taxonomy, store.segments(run_id)))
    saved = outcomes.where(F.col("outcome") == "saved").withColumn("run_id", F.lit(run_id).cast("bigint"))
    store.add_jobs(job_rows(postings, saved, vocab, as_of), run_id)

    known_events = store.applications(run_id)
    digest = cut_lineage(ledger.build_digest(store.jobs(run_id + 1), known_events))
    delivered = deliver is not None and deliver(digest)
    events = ledger.delivery_events(digest, as_of, run_id, delivered)
    store.new_events.write(ledger.number_events(events, known_events), run_id)

    emailed = store.new_events.read_all(run_id + 1).where(F.col("run_id") == run_id).count()
    store.closed.write(collection.run_row(collection.run_funnel(outcomes), run_id, as_of, as_of, emailed, ""), run_id)
