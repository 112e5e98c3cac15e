"""Pay of listings, learnt from those that state it.

A ridge regression on the words of title and place, seniority, region, employer
and feed predicts the logarithm of yearly pay. Listings are dealt into folds by title
and employer, and each fold is priced by a model learnt from the others, so a
listing's own pay and that of the same role elsewhere never shape its price.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import norm
from hirelake.operators.listings import LISTING, SHOWN, identified
from hirelake.operators.salary import level_expr, region_expr, with_normalized

FOLDS = 5
FEATURES = 1 << 14
# A feature's weight is drawn to zero as if by this many listings of average pay.
PRIOR_LISTINGS = 1.0
WORDS = r"[\p{L}\p{M}\p{N}#+.]+"
ROLE = ["title_key", "company_key"]


def _words(text: str, mark: str) -> Column:
    return F.transform(F.regexp_extract_all(norm(text), F.lit(WORDS), 0), lambda w: F.concat(F.lit(mark), w))


def described_listings(sightings: DataFrame) -> DataFrame:
    """Every listing as its newest sighting shows it: stated pay in lakhs if any, fold and features."""
    newest = identified(sightings).groupBy(*LISTING).agg(
        F.max_by(F.struct(*SHOWN), F.struct("seen_at", "sighting_id")).alias("shown")
    ).select(*LISTING, "shown.*")
    priced = with_normalized(newest, F.col("salary_text"), F.col("location"), "n")
    single = {"employer": norm("company"), "feed": F.col("source"), "level": level_expr(F.col("title")), "region": region_expr(F.col("location"))}
    facts = F.array_compact(F.array(*[F.concat(F.lit(f"{name} "), value) for name, value in single.items()]))
    rows = priced.select(
        *LISTING,
        ((F.col("n_lo") + F.col("n_hi")) / 2).alias("stated"),
        norm("title").alias("title_key"),
        norm("company").alias("company_key"),
        F.concat(_words("title", "title "), _words("location", "place "), facts).alias("facts"),
    ).withColumn("fold", F.pmod(F.xxhash64(*ROLE), F.lit(FOLDS)).cast("int"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="facts", outputCol="features").transform(rows).drop("facts")


def learn_pay(listings: DataFrame) -> dict[int, LinearRegressionModel]:
    """A model for each fold, learnt from the other folds; empty unless two folds or more state pay."""
    stated = listings.where(F.col("stated") > 0).select("fold", "features", F.log("stated").alias("label"))
    sizes = {r["fold"]: r["count"] for r in stated.groupBy("fold").count().collect()}
    if len(sizes) < 2:
        return {}
    models = {}
    for fold in range(FOLDS):
        n = sum(size for other, size in sizes.items() if other != fold)
        fit = LinearRegression(maxIter=50, regParam=PRIOR_LISTINGS / n, standardization=False, solver="l-bfgs")
        models[fold] = fit.fit(stated.where(F.col("fold") != fold))
    return models


def save_models(models: dict[int, LinearRegressionModel], path: str) -> None:
    for fold, model in models.items():
        model.save(f"{path}/fold-{fold}")


def load_models(spark: SparkSession, path: str) -> dict[int, LinearRegressionModel]:
    return {fold: LinearRegressionModel.load(f"{path}/fold-{fold}") for fold in range(FOLDS)}


def price_listings(listings: DataFrame, models: dict[int, LinearRegressionModel]) -> DataFrame:
    """source, external_id, stated and predicted pay; without models the mean over other roles is predicted."""
    if not models:
        return _price_by_mean(listings)
    for fold, model in models.items():
        listings = model.copy({model.predictionCol: f"fold_{fold}"}).transform(listings)
    own = F.get(F.array(*[f"fold_{fold}" for fold in range(FOLDS)]), F.col("fold"))
    return listings.select(*LISTING, "stated", F.exp(own).alias("predicted"))


def _price_by_mean(listings: DataFrame) -> DataFrame:
    """Mean stated pay of all other roles; a listing that states no pay may also take that of its own role."""
    pay = F.when(F.col("stated") > 0, F.col("stated"))
    every = listings.agg(F.struct(F.sum(pay).alias("pay"), F.count(pay).alias("n"))).scalar()
    roles = listings.groupBy(*ROLE).agg(F.sum(pay).alias("pay"), F.count(pay).alias("n"))
    rest = (every["pay"] - F.coalesce("pay", F.lit(0.0))) / F.nullif(every["n"] - F.col("n"), F.lit(0))
    whole = F.when(F.col("stated").isNull(), every["pay"] / F.nullif(every["n"], F.lit(0)))
    return listings.join(roles, on=ROLE).select(*LISTING, "stated", F.coalesce(rest, whole).alias("predicted"))
