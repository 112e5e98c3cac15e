"""Runs that store their results: repeats change nothing, and stops and restarts lose nothing."""

import os

import pytest
from pyspark.sql import functions as F
from hirelake.plans import ingestion, postings, stored
from hirelake.sources.numbered import NumberedTable
from hirelake.streaming import jobs as J

TITLE = "Senior Remote .NET Core C# Developer, Azure and Angular"
# Made-up employers: the second is close to the first and to the third, but the first and third are not close.
CHAIN = ["Qwertyuiopasdfghjklz", "12345yuiopasdfghjklz", "12345yuiopasdfg67890"]


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _linked_folder(source, target, without):
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(source):
        if name != f"{without}.parquet":
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    return str(target)


def _add_file(rows, folder, name):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _posting(payload, place, company, link):
    return ((payload << 20) + place, "remotive", "x", TITLE, company, "Remote", "Remote .NET and C# work", link, "", "", "")


def test_number_of_a_part_is_written_once(spark, tmp_path):
    table = NumberedTable(spark, str(tmp_path / "t"))
    assert table.read_all() is None
    table.write(spark.range(3), 1)
    table.write(spark.range(9), 1)
    table.write(spark.range(5), 2)
    assert (table.read_all().count(), table.read_latest().count(), table.read_all(before=2).count()) == (8, 5, 3)


def test_stream_compares_each_payload_with_earlier_ones_across_restarts(spark, sf_small, tmp_path):
    folder = _linked_folder(sf_small, tmp_path / "in", "postings")
    schema = spark.read.parquet(f"{sf_small}/postings.parquet").schema
    first = [_posting(1, 0, CHAIN[0], "https://a.example/1"), _posting(1, 1, CHAIN[0], "https://a.example/2"),
             _posting(2, 0, CHAIN[1], "https://a.example/3"), _posting(2, 1, CHAIN[0], "https://a.example/4")]
    second = [_posting(3, 0, CHAIN[2], "https://a.example/5"), _posting(3, 1, CHAIN[2], "HTTPS://A.example/5 ")]
    third = [_posting(4, 0, CHAIN[1], "https://a.example/6")]
    work = str(tmp_path / "work")
    for rows in (first, second, third):
        _add_file(spark.createDataFrame(rows, schema), folder, "postings")
        result = J.run_stream(spark, folder, work=work)
    # Both links of payload 1 stay; the middle of the chain never does, so its end is new.
    want = {(1 << 20, 1), ((1 << 20) + 1, 1), (3 << 20, 3)}
    assert {(r.id, r.batch) for r in result.collect()} == want
    assert {(r.id, r.batch) for r in J.run_stream(spark, folder).collect()} == want


@pytest.mark.parametrize("table, job, batch", [
    ("payloads", J.stream_ingest_payloads, ingestion.ingest_payloads),
    ("postings", J.stream_dedup_postings, lambda s, d: postings.keep_first(s, d).select("fingerprint", "seq")),
    ("applications", J.stream_job_status, stored.apply_status_events),
])
def test_stream_over_three_files_and_a_restart_equals_batch(spark, sf_small, tmp_path, table, job, batch):
    folder = _linked_folder(sf_small, tmp_path / "in", table)
    rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
    third = F.pmod(F.xxhash64(rows.columns[0]), F.lit(3))
    work = str(tmp_path / "work")
    _add_file(rows.where(third == 2), folder, table)
    job(spark, folder, work=work, max_files=1)
    _add_file(rows.where(third == 0), folder, table)
    _add_file(rows.where(third == 1), folder, table)
    assert _same(job(spark, folder, work=work, max_files=1), batch(spark, sf_small))
