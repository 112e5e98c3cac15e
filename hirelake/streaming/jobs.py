"""Incremental jobs on Structured Streaming.

Each job reads a table as a stream of landed files, keeps its state in
Spark's state store (checkpointed with the query), and adds what a micro-batch
changed as one part of a Parquet table. A part is written once, so a replayed
micro-batch counts nothing twice.

The `(spark, folder)` functions run a job over everything landed so far and
return the current result. Given the same working folder again, they go on
where they stopped; by default each call starts in a fresh one under the
session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import fingerprint
from hirelake.functions.timefmt import utc_hour
from hirelake.operators.ledger import DECISIVE_STATUSES
from hirelake.plans.collection import payload_number, payload_runs, posting_outcomes
from hirelake.plans.lineage import cut_lineage
from hirelake.plans.storing import CollectionStore, job_rows, load_vocabularies, new_folder
from hirelake.sources import payloads as P
from hirelake.sources.feed_health import failed_payloads
from hirelake.sources.numbered import NumberedTable
from hirelake.sources.tables import POSTING_COLUMNS, latest_time, read_table, table_path

EPOCH = "__epoch"


# State on the executors' disks, of which every micro-batch saves only its changes. Keys are remembered
# for ever here, so they can't all stay in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with these settings, as they were again afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_until_caught_up(stream: DataFrame, output_mode: str, on_batch: Callable, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    with settings(stream.sparkSession, STATE_STORE):
        # A started query keeps the settings of its start.
        q = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def newest_per_key(table: NumberedTable, keys: list[str], empty: str) -> DataFrame:
    """Current rows of a table to which every micro-batch adds the keys it changed: the newest row of each key."""
    spark, parts = table.spark, table.parts()
    if not parts:
        return spark.createDataFrame([], empty)
    rows = table.read_all()
    others = F.struct(*[c for c in rows.columns if c not in keys and c != EPOCH])
    return rows.groupBy(*keys).agg(F.max_by(others, F.col(EPOCH)).alias("r")).select(*keys, "r.*")


def changed_rows(table: NumberedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that adds a micro-batch's changed rows, marked with its number."""
    return lambda batch, epoch: table.write(batch.withColumn(EPOCH, F.lit(epoch)), epoch)


def _stream(spark: SparkSession, folder: str, name: str, max_files: int = 1000) -> DataFrame:
    """The table's landed files as a stream: the files in its folder, or the one file of that name."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def dedup_postings_stream(postings: DataFrame) -> DataFrame:
    """Smallest seq per fingerprint; the state keeps every fingerprint ever seen."""
    fp = postings.select(fingerprint("title", "company", "apply_link").alias("fingerprint"), "seq")
    return fp.groupBy("fingerprint").agg(F.min("seq").alias("seq"))


def stream_dedup_postings(spark: SparkSession, folder: str, work: str | None = None, max_files: int = 1000) -> DataFrame:
    """First posting per fingerprint, maintained as postings land."""
    work = work or new_folder(spark, "dedup")
    first = NumberedTable(spark, f"{work}/result")
    stream = dedup_postings_stream(_stream(spark, folder, "postings", max_files))
    run_until_caught_up(stream, "update", changed_rows(first), f"{work}/checkpoint")
    return newest_per_key(first, ["fingerprint"], "fingerprint string, seq bigint")


def feed_hourly_stream(payloads: DataFrame) -> DataFrame:
    """Payloads and failures per feed and UTC hour; no watermark, so late payloads still count."""
    return payloads.groupBy("feed", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("http_status") != 200).alias("failed")
    )


def stream_feed_hourly(spark: SparkSession, folder: str, work: str | None = None, max_files: int = 1000) -> DataFrame:
    """Hourly payload and failure counts per feed, updated as payloads land."""
    work = work or new_folder(spark, "feed-hourly")
    hours = NumberedTable(spark, f"{work}/result")
    stream = feed_hourly_stream(_stream(spark, folder, "payloads", max_files))
    run_until_caught_up(stream, "update", changed_rows(hours), f"{work}/checkpoint")
    return newest_per_key(hours, ["feed", "hour"], "feed string, hour timestamp, payloads bigint, failed bigint")


def job_status_stream(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Latest applied/failed event per known job; older late events never win."""
    known = jobs.select(F.col("id").alias("job_id"))
    decisive = applications.where(F.col("status").isin(DECISIVE_STATUSES)).join(known, on="job_id", how="left_semi")
    return decisive.groupBy("job_id").agg(
        F.max_by(F.struct("status", "attempted_at", "id"), F.struct("attempted_at", "id")).alias("d")
    ).select("job_id", F.col("d.status").alias("status"), F.col("d.attempted_at").alias("last_event_at"),
             F.col("d.id").alias("event_id"))


def stream_job_status(spark: SparkSession, folder: str, work: str | None = None, max_files: int = 1000) -> DataFrame:
    """Each job's current status, maintained from ledger events as they arrive."""
    work = work or new_folder(spark, "job-status")
    decided = NumberedTable(spark, f"{work}/status")
    jobs = read_table(spark, folder, "jobs")
    stream = job_status_stream(_stream(spark, folder, "applications", max_files), jobs)
    run_until_caught_up(stream, "update", changed_rows(decided), f"{work}/checkpoint")
    status = newest_per_key(decided, ["job_id"], "job_id bigint, status string, last_event_at timestamp, event_id bigint")
    s = status.select(F.col("job_id").alias("id"), F.col("status").alias("new_status"), "last_event_at")
    return jobs.select("id", "status").join(s, on="id", how="left").select(
        "id", F.coalesce("new_status", "status").alias("status"), "last_event_at"
    )


def stream_ingest_payloads(spark: SparkSession, folder: str, work: str | None = None, max_files: int = 1000) -> DataFrame:
    """Postings parsed from payloads as they land; failed payloads go to a quarantine table with their reason.

    Micro-batches only add rows. What spans batches (re-landed bodies, and items
    listed again under the same link) is settled when the result is read, so the
    order in which files land doesn't matter.
    """
    work = work or new_folder(spark, "ingest")
    boards = read_table(spark, folder, "boards")
    postings, bodies, quarantine = (NumberedTable(spark, f"{work}/{t}") for t in ("postings", "bodies", "quarantine"))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        bodies.write(P.body_keys(P.successful(batch)), epoch)
        quarantine.write(failed_payloads(batch), epoch)
        postings.write(P.union_sources(batch, boards), epoch)

    run_until_caught_up(_stream(spark, folder, "payloads", max_files), "append", on_batch, f"{work}/checkpoint")
    if not postings.parts():
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'seq' else 'string'}" for c in POSTING_COLUMNS))
    return P.first_per_link(P.without_copies(postings.read_all(), bodies.read_all()))


def run_stream(spark: SparkSession, folder: str, work: str | None = None, max_files: int = 1000) -> DataFrame:
    """Collection run continuously over postings as they land: id, fingerprint, relevance_score and payload of each stored job.

    Payloads are judged in their order, each against the jobs stored before it.
    A micro-batch may bring many payloads; it stores its jobs and one run row
    per payload. Late postings are judged with the micro-batch they come in.
    """
    store = CollectionStore(spark, folder, work or new_folder(spark, "collection"))
    vocab = load_vocabularies(spark, folder)
    as_of = latest_time(spark, folder)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        judged = cut_lineage(
            posting_outcomes(batch, store.jobs(epoch), vocab.taxonomy, store.segments(epoch), by_payload=True)
        )
        judged = judged.withColumn("run_id", payload_number("seq"))
        store.add_jobs(job_rows(batch, judged.where(F.col("outcome") == "saved"), vocab, as_of), epoch)
        store.closed.write(payload_runs(judged, as_of), epoch)

    run_until_caught_up(_stream(spark, folder, "postings", max_files), "append", on_batch, f"{store.path}/checkpoint")
    jobs = store.new_jobs.read_all()
    if jobs is None:
        return spark.createDataFrame([], "id bigint, fingerprint string, relevance_score double, batch bigint")
    return jobs.select("id", "fingerprint", "relevance_score", F.col("run_id").alias("batch"))
