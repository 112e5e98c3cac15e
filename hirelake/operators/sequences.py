"""Looking at neighbouring rows of long sequences without one task per sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def add_nearest(rows: DataFrame, keys: list[str], order: list[str], value: Column, block: Column, name: str,
                following: bool = False) -> DataFrame:
    """Add the closest non-null value among the rows before each row (or after it, with following).

    Rows are ordered by `order` within equal keys. `block` cuts each sequence
    into stretches and must never fall as the order rises. Tasks sort single
    stretches; between stretches only one row each is compared, so a key that
    holds most of the table is still spread over many tasks.
    """
    def directed(columns: list[str]) -> list[Column]:
        return [F.desc(c) if following else F.asc(c) for c in columns]

    staged = rows.withColumn("__value", value).withColumn("__block", block)
    inside = Window.partitionBy(*keys, "__block").orderBy(*directed(order)).rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("__value").isNotNull(), F.struct(*order))
    edge = (F.min_by if following else F.max_by)("__value", place)
    edges = staged.groupBy(*keys, "__block").agg(edge.alias("__edge"))
    across = Window.partitionBy(*keys).orderBy(*directed(["__block"])).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("__outside", F.last("__edge", ignorenulls=True).over(across)).drop("__edge")
    near = staged.withColumn("__inside", F.last("__value", ignorenulls=True).over(inside))
    return near.join(edges, on=[*keys, "__block"], how="left").select(
        *rows.columns, F.coalesce("__inside", "__outside").alias(name)
    )
