"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """body(value) with value computed once, however often body mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashed_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most size rows, those with the smallest hash of their id.

    Rows that can't be among them are dropped where they are read, so about
    twice the sample meets in one place, whatever the size of the table.
    """
    share = min(1.0, (2 * size + 100) / max(1, rows.count()))
    pick = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 34)
    return rows.where(pick <= share * (1 << 30)).orderBy(pick, id_col).limit(size)
