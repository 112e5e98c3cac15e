import random

import pytest
from pyspark.sql import functions as F

from hirelake.llm import periodic_runs as P
from hirelake.llm.queries import run_report


def brute_force(words):
    """Every run of a list of words, by comparing each word with the one q further for every period q."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q):
                part = words[start : start + q]
                if not any(q % d == 0 and part == part[:d] * (q // d) for d in range(1, q)):
                    runs.append((start, length, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def random_text(rng):
    letters = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]
    words = []
    while len(words) < rng.randint(0, 300):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 30))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
    return words


def test_equals_comparing_every_word():
    rng = random.Random(5)
    texts = [random_text(rng) for _ in range(400)]
    assert P.find_runs(texts) == [brute_force(t) for t in texts]


def test_long_periods_and_texts_of_one_word(monkeypatch):
    monkeypatch.setattr(P, "LARGEST_BLOCK", 8)
    rng = random.Random(6)
    texts = [random_text(rng) * rng.choice([1, 4]) for _ in range(100)] + [[b"x"] * 5000, [b"x", b"y"] * 700]
    expected = [brute_force(t) for t in texts[:100]] + [[(0, 5000, 1)], [(0, 1400, 2)]]
    assert P.find_runs(texts) == expected


def test_very_long_text():
    rng = random.Random(7)
    part = [b"%d" % rng.randrange(50_000) for _ in range(30_000)]
    words = [b"start"] + part * 5 + [b"end"]
    assert P.find_runs([words]) == [[(1, 150_000, 30_000)]]


def test_report(spark):
    rows = [
        (1, "we like it so so so so so so much"),
        (2, None), (3, ""), (4, " \t\n"), (5, "one\ttwo one\x0btwo one two one two"), (5, "one\ttwo one\x0btwo one two one two"),
        (None, "no run at all"),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in run_report(docs).collect()}
    one = found[1]
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (1, 3, 6, 1, 6000)
    sha = spark.range(1).select(F.sha2(F.lit("3,6,1\n"), 256), F.sha2(F.lit("we like it so much"), 256), F.sha2(F.lit(""), 256)).first()
    assert (one["runs_sha256"], one["collapsed_sha256"]) == (sha[0], sha[1])
    for empty in (2, 3, 4):
        assert (found[empty]["n_runs"], found[empty]["start"], found[empty]["runs_sha256"], found[empty]["collapsed_sha256"]) == (0, None, sha[2], sha[2])
    assert (found[5]["start"], found[5]["length"], found[5]["period"]) == (0, 8, 2)
    assert found[None]["n_runs"] == 0
    assert run_report(docs).count() == len(rows)
    assert run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, best", [("a a a a a a b c c c c c c", 0), ("a b a b a b a b x c c c c c c c", 9)])
def test_most_periods_first_of_equals(spark, text, best):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert run_report(docs).first()["start"] == best
