import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.llm import source_mixing as sm

SIZES = {"big": 300, "mid": 60, "small": 20, None: 30}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"{s}{i}", "two words" if i % 2 else None, s, 7) for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, text string, source string, passes int")


def entropy(weights):
    return -sum(w * math.log(w) for w in weights) / math.log(len(weights))


def test_every_document_is_read_and_repeats_are_bounded(docs):
    mixed = sm.mix_sources(docs, sm.mixing_plan(docs, max_repeats=2.0)).collect()
    times = Counter(r["doc_id"] for r in mixed)
    assert set(times) == {r["doc_id"] for r in docs.collect()}
    assert max(times.values()) == 2 and all(times[f"big{i}"] == 1 for i in range(300))
    assert sum(times[f"small{i}"] for i in range(20)) >= 39


def test_target_entropy_is_met(docs):
    for target in (0.7, 0.9):
        weights = [r["weight"] for r in sm.mixing_plan(docs, target_entropy=target).collect()]
        assert sum(weights) == pytest.approx(1) and entropy(weights) == pytest.approx(target, abs=1e-4)
    natural = [r["weight"] for r in sm.mixing_plan(docs, target_entropy=0.1).collect()]
    assert max(natural) == pytest.approx(450 / 615, abs=1e-6)


def test_a_budget_is_spent_by_weight_in_permuted_passes(docs):
    plan = sm.mixing_plan(docs, max_repeats=1000.0, budget_tokens=1200)
    mixed = sm.mix_sources(docs, plan).collect()
    tokens, passes = Counter(), defaultdict(list)
    for r in sorted(mixed, key=lambda r: (r["pass"], r["place"])):
        tokens[r["source"]] += 2 if r["text"] else 1
        passes[r["source"], r["pass"]].append(r["doc_id"])
    assert all(300 <= n <= 301 for n in tokens.values())  # Four equal weights, at most one document too many.
    assert sorted(passes["small", 0]) == sorted(passes["small", 1]) and passes["small", 0] != passes["small", 1]
    assert len(passes["small", 10]) == 20 or len(passes["small", 9]) <= 20


def test_odd_tables(spark, docs):
    assert sm.mix_sources(docs.limit(0), sm.mixing_plan(docs.limit(0))).count() == 0
    one = docs.where("doc_id = 'mid3'")
    twice = one.unionByName(one)
    assert sm.mix_sources(twice, sm.mixing_plan(twice)).count() == 2
