"""Queries over the sightings of listings: their history, their pay and the jobs that have vanished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import ledger, listings, pay_model
from hirelake.plans.lineage import cut_lineage
from hirelake.plans.storing import new_folder, stored
from hirelake.sources.numbered import NumberedTable
from hirelake.sources.tables import read_table


def listing_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Versions of every listing, stored in folder out; what out holds from an earlier call is brought up to date."""
    out = out or new_folder(spark, "listings")
    sightings = read_table(spark, folder, "sightings")
    history = NumberedTable(spark, f"{out}/listing_history").read_latest()
    rows = listings.listing_history(sightings) if history is None else listings.update_history(history, sightings)
    return stored(rows, out, "listing_history")


def retire_jobs(spark: SparkSession, folder: str, misses: int = 3) -> DataFrame:
    """Stored jobs whose listing has vanished from its feed."""
    jobs, sightings, run_log = (read_table(spark, folder, t) for t in ("jobs", "sightings", "run_log"))
    return listings.retired_jobs(jobs, sightings, run_log, misses)


def build_open_digest(spark: SparkSession, folder: str, misses: int = 3, k: int = ledger.DIGEST_SIZE) -> DataFrame:
    """The daily digest without jobs whose listing has vanished."""
    still_open = read_table(spark, folder, "jobs").join(retire_jobs(spark, folder, misses).select("id"), on="id", how="left_anti")
    return ledger.build_digest(still_open, read_table(spark, folder, "applications"), k)


def learn_salaries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stated and predicted yearly pay of every listing in lakhs; the models learnt for it are saved in the new folder out."""
    described = cut_lineage(pay_model.described_listings(read_table(spark, folder, "sightings")))
    models = pay_model.learn_pay(described)
    pay_model.save_models(models, out or new_folder(spark, "pay-models"))
    return pay_model.price_listings(described, models)


def price_listings(spark: SparkSession, folder: str, models: str) -> DataFrame:
    """As learn_salaries, with the models that an earlier call saved in folder models."""
    described = pay_model.described_listings(read_table(spark, folder, "sightings"))
    return pay_model.price_listings(described, pay_model.load_models(spark, models))
