"""Shuffling a corpus into shards by a keyed permutation of global row numbers.

Rows are numbered 0 to N-1 in the order of a hash of their key, whatever files
they lie in. A Feistel network permutes the numbers of a slightly larger
rectangle a x b >= N; a number that lands at N or above is permuted again until
it falls below N. Shard and slot are the remainder and quotient of the permuted
number, so they can be computed for any row number without the data, shard
sizes differ by one row at most, and the same seed gives the same shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.columns import bind

ROUNDS = 6
WALKS = 64
ROWS_PER_BUCKET = 20_000


def quotient(number: Column, by: int) -> Column:
    """Whole quotient, exact below 2^53."""
    return ((number - number % by) / F.lit(by)).cast("long")


def _sides(n: int) -> tuple[int, int]:
    """a, b with a * b >= n and as little above as a near-square allows."""
    a = math.isqrt(max(n - 1, 0)) + 1
    return a, max(1, -(-n // a))


def _feistel(number: Column, a: int, b: int, seed: int) -> Column:
    rounds = F.array(*[F.struct(F.lit(r).alias("r"), F.lit((a, b)[r % 2]).cast("long").alias("m")) for r in range(ROUNDS)])
    halves = F.struct((number % a).alias("x"), quotient(number, a).alias("y"))
    return F.aggregate(
        rounds,
        halves,
        lambda s, k: F.struct(
            s["y"].alias("x"), F.pmod(s["x"] + F.pmod(F.xxhash64(F.lit(seed), k["r"], s["y"]), k["m"]), k["m"]).alias("y")
        ),
        lambda s: s["x"] + s["y"] * a,
    )


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row `number` (a long) in a keyed permutation of 0 to n-1.

    At most a of the a * b numbers lie at n or above, so up to n = 4096 the
    walk always ends within WALKS steps; beyond, each step fails with a chance
    under 1/64. A walk that did not end would raise an error, not misplace a row.
    """
    a, b = _sides(n)
    first = _feistel(number, a, b, seed)
    walked = F.aggregate(
        F.array_repeat(F.lit(0), WALKS), first, lambda v, _: F.when(v < n, v).otherwise(_feistel(v, a, b, seed))
    )
    return bind(
        walked, lambda v: F.when(v < n, v).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))
    )


def numbered(docs: DataFrame, keys: list[str], n: int, number_col: str) -> DataFrame:
    """docs with global row numbers 0 to n-1 in the order of a hash of the keys.

    The hash range is cut into buckets of some 20,000 rows; a row's number is
    the count of rows in lower buckets plus its rank in its own. Only bucket
    counts meet in one place.
    """
    bits = max(6, min(30, math.ceil(math.log2(max(1, n / ROWS_PER_BUCKET)))))
    order = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    marked = docs.withColumn("__order", order).withColumn("__bucket", F.shiftright("__order", 64 - bits))
    counts = docs.select(F.shiftright(order, 64 - bits).alias("__bucket")).groupBy("__bucket").agg(
        F.count(F.lit(1)).alias("__n")
    )
    lower = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__bucket", F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy("__order", *[F.col(f"`{k}`") for k in keys]))
    ranked = marked.withColumn("__rank", rank)
    return ranked.join(starts, "__bucket").withColumn(number_col, F.col("__start") + F.col("__rank") - 1).drop(
        "__order", "__bucket", "__rank", "__start"
    )


def shard_rows(
    docs: DataFrame, shards: int, keys: list[str] | None = None, seed: int = 1
) -> DataFrame:
    """docs with row_number, shard (0 to shards-1) and slot (0 upwards without gaps) for every row.

    keys: columns that tell rows apart, by default all; rows equal in them are
    interchangeable. Columns of docs named row_number, shard or slot are
    replaced. Null values are keys like any other; an empty table stays empty.
    """
    plain = docs.drop("row_number", "shard", "slot")
    n = plain.count()
    placed = numbered(plain, keys or plain.columns, n, "row_number").withColumn(
        "__place", permuted(F.col("row_number"), n, seed)
    )
    return placed.withColumns(
        {
            "shard": (F.col("__place") % shards).cast("int"),
            "slot": quotient(F.col("__place"), shards),
        }
    ).drop("__place")
