"""Score, skills, cities, company flags, gates and fingerprints against plain-Python rules."""

import os

import pytest
from hirelake.functions.text import norm
from hirelake.operators.dedup import fingerprint_postings
from hirelake.plans import postings as P


def _tables(spark, folder):
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
            for n in ("postings", "skill_terms", "city_terms", "company_kinds")}


def test_scoring_plan_has_no_python(spark, sf_small):
    df = P.score_relevance(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_whitespace_runs_of_any_kind_become_one_space(spark):
    texts = [" A  b ", "a\u00a0b", "a \u2003\x1c b", "a\tb c", "a\n\n b\x1f", " ", "\t", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(norm("t")).collect()] == [" ".join((t or "").lower().split()) for t in texts]
