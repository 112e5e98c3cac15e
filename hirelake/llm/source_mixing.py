"""Mixing sources to target weights by a temperature on their token shares.

A source with share p of the corpus gets weight proportional to p^t: t = 1
keeps the natural mix, t = 0 makes all sources equal. The exponent is found by
bisection, so that the weights reach a target entropy or no source is repeated
beyond a limit relative to the others. The weights are then realised over a
token budget: a source is read in whole passes, each a fresh permutation of
its documents, and the last pass stops where the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.lineage import cut_lineage

STEPS_PER_PASS = 4
PASSES = 8
RANGE_BITS = 12
BROADCAST_SOURCES = 100_000


def _moments(sources: DataFrame, exponents: list[float]) -> list[dict]:
    """For each exponent: entropy of the weights, and the most passes any source needs per pass of the rarest read one."""
    aggs = []
    for i, t in enumerate(exponents):
        power = F.pow("share", F.lit(t))
        aggs += [
            F.sum(power).alias(f"z{i}"),
            F.sum(power * F.log("share") * t).alias(f"l{i}"),
            F.max(power / F.col("share")).alias(f"most{i}"),
            F.min(power / F.col("share")).alias(f"least{i}"),
        ]
    row = sources.agg(F.log(F.count(F.lit(1))).alias("full"), *aggs).first()
    return [
        {
            "entropy": (math.log(row[f"z{i}"]) - row[f"l{i}"] / row[f"z{i}"]) / row["full"] if row["full"] else 1.0,
            "repeats": row[f"most{i}"] / row[f"least{i}"],
        }
        for i in range(len(exponents))
    ]


def find_exponent(sources: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The exponent in 0 to 1 closest to the natural mix (entropy) or to equal weights (repeats) that meets the target.

    Both measures fall as the exponent grows. Each pass over the sources tries
    fifteen exponents, which is four steps of bisection.
    """

    def too_high(m: dict) -> bool:
        return m["entropy"] >= target_entropy if target_entropy is not None else m["repeats"] > max_repeats

    low, high = 0.0, 1.0
    ends = _moments(sources, [low, high])
    if not too_high(ends[0]):
        return low
    if too_high(ends[1]):
        return high
    for _ in range(PASSES):
        n = 1 << STEPS_PER_PASS
        grid = [low + (high - low) * k / n for k in range(n + 1)]
        inner = [too_high(m) for m in _moments(sources, grid[1:-1])]
        k = sum(inner)
        low, high = grid[k], grid[k + 1]
    return low if target_entropy is not None else high


def _order(pass_number: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), pass_number.cast("long"), "doc_id")


def _cut(last_pass: DataFrame) -> DataFrame:
    """(source_key, cut): the permutation key up to which the last pass of each source is read.

    last_pass: (source_key, tokens, place, rest). The range that holds the cut
    is found from sums over 4,096 ranges of the key, then only its rows are ranked.
    """
    ranged = last_pass.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    sums = ranged.groupBy("source_key", "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy("source_key").orderBy("range"))
    edge = (
        sums.withColumn("before", upto - F.col("n"))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
        .select("source_key", "range", "before")
    )
    inside = ranged.join(edge, ["source_key", "range"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("source_key", "range").orderBy("place"))
    return (
        inside.withColumn("upto", running).where(F.col("upto") >= F.col("rest")).groupBy("source_key").agg(F.min("place").alias("cut"))
    )


def mixing_plan(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = 2.0,
    budget_tokens: int | None = None,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per source: source_key, tokens, weight, whole passes, and the key at which one more pass is cut.

    target_entropy is a share of the entropy of equal weights; without it,
    max_repeats bounds how often one source is read for one pass of another.
    Without a budget the mix takes the fewest tokens with which every document
    is read at least once. A null source is a source of its own. Documents
    count one token at least, so that empty texts can be placed.
    """
    tokens = F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"))).cast("long")
    sized = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), source_key(F.col(source_col)).alias("source_key"), tokens.alias("tokens"))
    )
    sums = cut_lineage(sized.groupBy("source_key").agg(F.sum("tokens").alias("tokens")))
    all_tokens = sums.agg(F.sum("tokens")).first()[0]
    if not all_tokens:
        return sums.select("source_key", "tokens", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("passes"), F.lit(0).cast("long").alias("cut"))
    sources = sums.withColumn("share", F.col("tokens") / F.lit(all_tokens))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    total, least = sources.agg(F.sum(power), F.min(power / F.col("share"))).first()
    budget = budget_tokens if budget_tokens is not None else all_tokens * total / least
    # Rounded, so that a source due exactly one pass isn't cut a token short.
    reads = F.round(power / total * float(budget) / F.col("tokens"), 9)
    plan = sources.select("source_key", "tokens", (power / total).alias("weight"), reads.alias("reads")).select(
        "source_key",
        "tokens",
        "weight",
        F.floor("reads").cast("long").alias("passes"),
        F.round((F.col("reads") - F.floor("reads")) * F.col("tokens")).cast("long").alias("rest"),
    )
    plan = cut_lineage(plan)
    last = sized.join(_small(plan).where(F.col("rest") > 0).select("source_key", "rest", "passes"), "source_key")
    cuts = _cut(last.select("source_key", "tokens", _order(F.col("passes"), seed).alias("place"), "rest"))
    return plan.join(cuts, "source_key", "left").select("source_key", "tokens", "weight", "passes", "cut")


def source_key(source: Column) -> Column:
    return F.when(source.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(source))


def _small(plan: DataFrame) -> DataFrame:
    """The plan marked for broadcast if it has few sources; else Spark joins it by shuffling."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 1,
    id_col: str = "doc_id",
    source_col: str = "source",
    pass_col: str = "pass",
    place_col: str = "place",
) -> DataFrame:
    """docs with each row repeated once per pass in which the plan reads it, and the number of the pass and place in it.

    Sorting a source's rows by pass and place gives its block permutations.
    Existing columns of these names are replaced.
    """
    plain = docs.drop(pass_col, place_col).withColumn("__source", source_key(F.col(source_col)))
    reads = _small(cut_lineage(plan)).select(
        F.col("source_key").alias("__source"), F.col("passes").alias("__passes"), F.col("cut").alias("__cut")
    )
    last = F.xxhash64(F.lit(seed), F.col("__passes"), F.col(id_col)) <= F.col("__cut")
    times = F.col("__passes") + F.when(last, 1).otherwise(0)
    repeated = plain.join(reads, "__source").where(times > 0).withColumn(
        pass_col, F.explode(F.sequence(F.lit(0).cast("long"), times - 1))
    )
    return repeated.withColumn(place_col, F.xxhash64(F.lit(seed), F.col(pass_col), F.col(id_col))).drop(
        "__source", "__passes", "__cut"
    )
