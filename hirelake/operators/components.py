"""Connected components of a link table, for duplicate families of any shape.

Every node ends up pointing at the smallest node it can reach. A round does
two things: all smaller neighbours of a node are linked to the smallest of
them, then every link is moved on to where its lower end points. Distances
to the root shrink by a factor each round, so a chain of a million links
needs tens of rounds, not a million. The loop ends when a round changes
nothing; there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans.lineage import cut_lineage


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
    return row["n"], row["x"]


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("lowest"))


def _round(links: DataFrame) -> DataFrame:
    lowest = _lowest(links)
    siblings = links.join(lowest.hint("merge"), F.col("high") == F.col("at")).where(F.col("low") != F.col("lowest"))
    gathered = lowest.select(F.col("at").alias("high"), F.col("lowest").alias("low")).unionByName(
        siblings.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    ).distinct()
    moved = gathered.join(_lowest(gathered).hint("merge"), F.col("low") == F.col("at"), "left")
    return moved.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node of its component.

    edges: (src, dst) of one orderable type, read in both directions. Nulls,
    self-links and repeated links are ignored; an empty table gives no rows.
    """
    links = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    before = _signature(links)
    while before[0]:
        links = cut_lineage(_round(links))
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
