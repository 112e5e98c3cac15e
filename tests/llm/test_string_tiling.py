import random

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import string_tiling as st


def plain_tiles(doc, item, least):
    """Greedy string tiling by trying every pair of places."""
    used_d, used_i, marked = set(), set(), 0
    while True:
        best, found = least - 1, []
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while (
                    d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n]
                    and d + n not in used_d and i + n not in used_i
                ):
                    n += 1
                if n > best:
                    best, found = n, []
                if n == best and n >= least:
                    found.append((d, i))
        if not found:
            return marked
        for d, i in found:
            if not used_d & set(range(d, d + best)) and not used_i & set(range(i, i + best)):
                used_d |= set(range(d, d + best))
                used_i |= set(range(i, i + best))
                marked += best


def test_tiles_equal_the_plain_algorithm():
    rng = random.Random(3)
    for _ in range(150):
        item = [rng.randrange(6) for _ in range(rng.randrange(3, 25))]
        doc = [rng.randrange(6) for _ in range(rng.randrange(0, 30))] + item[rng.randrange(3) :] + [9]
        tiles = st.tile(np.array(doc, np.uint64), np.array(item, np.uint64), 3)
        for d, i, n in tiles:
            assert doc[d : d + n] == item[i : i + n]
        assert len({i + k for _, i, n in tiles for k in range(n)}) == sum(n for _, _, n in tiles)
        assert sum(n for _, _, n in tiles) == plain_tiles(doc, item, 3)


def passage(name, n=20):
    return " ".join(f"{name}{i}" for i in range(n))


def test_leaks_are_found_in_any_order_and_clean_texts_are_not(spark):
    a, b = passage("a"), passage("b", 12)
    swapped = " ".join(a.split()[10:] + ["between"] + a.split()[:10])
    docs = [
        (1, f"Intro text. {a.upper()}! And more"), (2, swapped), (3, passage("a", 9)), (4, f"{b} {a}"), (5, None), (6, ""),
        (7, passage("z", 40)), (4, f"{b} {a}"), (8, f"{passage('f', 3000)} {b}"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(1, a), (2, b), (3, None), (4, "too short"), (2, b)], "item_id long, text string")
    found = st.leaked_items(docs, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 1), (4, 1), (4, 1), (4, 2), (4, 2), (8, 2)]
    tiles = found.where("doc_id = 2").first()["tiles"]
    assert sorted((t["doc_word"], t["item_word"], t["words"]) for t in tiles) == [(0, 10, 10), (11, 0, 10)]
    assert found.where("doc_id = 8").first()["tiles"][0]["doc_word"] == 3000
    assert st.leaked_items(docs.limit(0), items).count() == 0
    assert st.leaked_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "so: name the capital, please"), (2, "name a capital"), (3, "the capital")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Name the capital"), (2, "capital")], "item_id long, text string")
    assert [tuple(r)[:3] for r in st.leaked_items(docs, items).collect()] == [(1, 1, 1.0)]


def test_a_phrase_that_many_share_brings_no_pair(spark):
    stem = "which of the following is"
    docs = [(i, f"{stem} {passage(f'd{i}_', 8)}") for i in range(1000)]
    items = [(i, f"{stem} {passage(f'i{i}_', 10)}") for i in range(1000)]
    docs[7] = (7, f"before {items[3][1]} after")

    def rows(pairs, id_name, tokens):
        found = [(i, t.view("int64").tolist(), st.seed_hashes(t, 5).view("int64").tolist()) for i, t in ((i, st.tokens_of(x)) for i, x in pairs)]
        return spark.createDataFrame(found, f"{id_name} long, {tokens} array<long>, seeds array<long>")

    pairs = st.pairs_to_tile(rows(docs, "text_key", "tokens"), rows(items, "item_id", "item_tokens"), 5, 0.8)
    assert [tuple(r) for r in pairs.collect()] == [(7, 3)]


def test_no_leak_is_missed_by_leaving_out_frequent_seeds():
    rng = random.Random(5)
    for _ in range(300):
        item = np.array([rng.randrange(5) for _ in range(rng.randrange(3, 16))], np.uint64)
        doc = np.array([rng.randrange(5) for _ in range(20)] + list(item[rng.randrange(4) :]), np.uint64)
        seeds = set(st.window_hashes(doc, 3).view("int64").tolist())
        chosen = st.deciding_seeds(item, {s: rng.randrange(1, 9) for s in seeds}, 3, 0.8)
        if sum(n for _, _, n in st.tile(doc, item, 3)) / len(item) >= 0.8:
            assert seeds & set(chosen)
