import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from hirelake.llm import fingerprint_links as fl


def plain_simhash(text, k):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 50, 255, 257, 258, 900])
def test_simhash_equals_the_definition(words):
    rng = random.Random(words)
    text = " ".join(rng.choice(["One", "ÉTÉ", "two x", "three", "#4"]) for _ in range(words))
    assert fl.simhash(text, 3) == plain_simhash(text, 3)


def test_long_texts_are_summed_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 91}" for i in range(500))
    whole = fl.simhash(text, 3)
    monkeypatch.setattr(fl, "SHINGLES_AT_ONCE", 7)
    assert fl.simhash(text, 3) == whole == plain_simhash(text, 3)


def test_spark_hashes_shingles_alike(spark):
    row = spark.sql("select xxhash64('a b c') as h").first()
    assert row["h"] % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42)


def test_close_pairs_equal_comparing_all(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for x in list(prints)[:30]:
        for bits in (1, 2, 2, 3):
            y = x
            for b in rng.sample(range(64), bits):
                y ^= 1 << b
            prints.add(y)
    prints = sorted(prints)
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    found = fl.close_pairs(spark.createDataFrame(rows, "node long, fingerprint long"), 2).collect()
    expected = {
        (i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2
    }
    assert {(max(r), min(r)) for r in map(tuple, found)} == expected


def test_components_follow_chains_copies_and_odd_rows(spark, monkeypatch):
    """Fingerprints are set by hand: 10-11-12 is a chain in steps of two bits, 13 is four bits off its end."""
    prints = {10: 0b0, 11: 0b11, 12: 0b1111, 13: 0b11111111, 14: 0b1111, 9: 0b1111}
    rows = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")
    monkeypatch.setattr(fl, "fingerprints", lambda docs, *_: docs)
    found = {r["doc_id"]: r["component_id"] for r in fl.near_duplicate_components(rows).collect()}
    assert found == {9: 9, 10: 9, 11: 9, 12: 9, 14: 9, 13: 13}


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(5, None), (4, ""), (3, "a b c d"), (3, "a b c d"), (8, "A B\nC  D"), (3, "quite another text here")],
        "doc_id long, text string",
    ).withColumn("component_id", F.lit("clash"))
    found = fl.near_duplicate_components(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (3, 3), (3, 3), (4, 4), (5, 4), (8, 3)]
    assert fl.near_duplicate_components(docs.limit(0)).count() == 0


def test_rows_without_id_link_others(spark):
    """Fingerprints one bit apart in a row: the middle one has no id and still connects its neighbours."""
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words[:n]) for n in range(300, 400)]
    marks = {t: fl.simhash(t, 3) for t in texts}
    near = next(
        (a, b, c) for a in texts for b in texts for c in texts
        if 0 < (marks[a] ^ marks[b]).bit_count() <= 2 and 0 < (marks[b] ^ marks[c]).bit_count() <= 2 < (marks[a] ^ marks[c]).bit_count()
    )
    docs = spark.createDataFrame(list(zip((8, None, 5), near)), "doc_id long, text string")
    assert [r["component_id"] for r in fl.near_duplicate_components(docs).collect()] == [5, 5, 5]
