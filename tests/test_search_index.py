"""Searches through the trigram index find what searches through all jobs find."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators import search_index
from hirelake.plans import stored


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"Cook {i % 7} at 100% pay", f"Inn_{i % 5}\\Bar", ["C#", "Azure"] if i % 3 else []) for i in range(500)]
    rows += [(900, "İzmir Émile", "ab", None), (600, "x", "", [])]
    jobs = spark.createDataFrame(rows, "id bigint, title string, company string, skills array<string>")
    jobs.withColumn("created_at", F.current_timestamp()).write.parquet(f"{folder}/jobs.parquet")
    return folder, stored.index_jobs(spark, folder)


@pytest.mark.parametrize("q", ["", "co", "cook 3", "COOK", "inn_4\\", "in%bar", "100%", "_nn_2", "c#,az", "émile", "no such job", "ab"])
def test_equal_rows(spark, table, q, monkeypatch):
    folder, index = table
    want = sorted(r.id for r in stored.search_jobs(spark, folder, q, None).collect())
    assert sorted(r.id for r in stored.search_jobs(spark, folder, q, None, index).collect()) == want
    monkeypatch.setattr(search_index, "MAX_LISTED_IDS", 3)
    assert sorted(r.id for r in stored.search_jobs(spark, folder, q, None, index).collect()) == want


def test_reads_fewer_jobs(spark, table):
    folder, index = table
    jobs = spark.read.parquet(f"{folder}/jobs.parquet")
    grams = stored.NumberedTable(spark, f"{index}/trigrams").read_latest()
    assert search_index.possible_matches(jobs, grams, "émile").count() == 1
    assert search_index.needed_grams("in%bark_x") == ["ark", "bar"]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = search_index.possible_matches(jobs, grams, "émile")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(EqualTo(id,900),GreaterThan(id,900))]" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_jobs_stored_after_the_index_are_found(spark, table, monkeypatch):
    folder, index = table
    jobs = spark.read.parquet(f"{folder}/jobs.parquet")
    grams = stored.NumberedTable(spark, f"{index}/trigrams").read_latest()
    later = jobs.unionByName(jobs.where("id = 3").withColumn("id", F.lit(2000).cast("bigint")))
    for limit in (1000, 3):
        monkeypatch.setattr(search_index, "MAX_LISTED_IDS", limit)
        found = search_index.possible_matches(later, grams, "cook 3").where("title like 'Cook 3%'")
        assert found.count() == jobs.where("title like 'Cook 3%'").count() + 1


def test_listing_page_through_the_index(spark, sf_small):
    index = stored.index_jobs(spark, sf_small)
    pages = [stored.browse_jobs(spark, sf_small, q="engineer", index=i).collect() for i in (None, index)]
    assert pages[0] and pages[0] == pages[1]
