from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm.queries import document_shards
from hirelake.llm.shard_permutation import permuted, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 100, 4097, 20000])
def test_permutation_reaches_every_place_once(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 1)).collect()]
    assert sorted(places) == list(range(n))
    if n >= 100:
        assert places != sorted(places)
        assert places != [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 2)).collect()]


def test_shards_are_even_gapless_and_independent_of_the_files(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    first = shard_rows(docs.repartition(7), 40, ["doc_id"]).collect()
    again = shard_rows(docs.repartition(3), 40, ["doc_id"]).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in first} == {r["doc_id"]: (r["shard"], r["slot"]) for r in again}
    sizes = Counter(r["shard"] for r in first)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in first if r["shard"] == s) == list(range(n))


def test_the_place_follows_from_the_row_number(spark):
    rows = shard_rows(spark.range(500), 8)
    place = permuted(F.col("row_number"), 500, 1)
    assert rows.where((place % 8 != F.col("shard")) | (F.floor(place / 8) != F.col("slot"))).count() == 0


def test_repeated_rows_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a"), (1, "b")], "doc_id long, text string")
    rows = shard_rows(docs, 2, ["doc_id"]).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert shard_rows(docs.limit(0), 2).count() == 0


def test_repeated_ids_keep_their_place_in_any_files(spark, tmp_path):
    rows = spark.range(400).select(F.expr("id div 2").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    places = []
    for files in (1, 7):
        folder = str(tmp_path / str(files))
        rows.repartition(files).write.parquet(f"{folder}/documents.parquet")
        places.append(sorted(map(tuple, document_shards(spark, folder).select("text_crc32", "shard", "slot").collect())))
    assert places[0] == places[1]
