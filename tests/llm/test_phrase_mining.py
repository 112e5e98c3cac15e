import random
import re
from collections import Counter

import numpy as np
import pytest

from hirelake.llm import phrase_mining as P
from hirelake.llm.queries import frequent_collocations
from hirelake.sources.tables import read_table


def brute_force(rows, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in a dictionary."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < min_count:
                continue
            longer = [b for p, b in found.items() if len(phrase) == 2 and len(p) == 3 and b >= min_count and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def random_rows(seed):
    rng = random.Random(seed)
    words = ["Of", "the", "a", "É", "x y", "new", "york", "city", "\x1c", "red"]
    texts = ["".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t ", ". ", "\n", ","]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    odd = [(None, "new york city " * 40), ("en", None), ("en", ""), ("en", " \t"), ("en", "..!?"), ("und", "new york")]
    return [(rng.choice(["en", "en", "de"]), t) for t in texts] + odd


@pytest.mark.parametrize("filter_bytes", [1 << 27, 0])
def test_equals_counting_all_phrases(spark, monkeypatch, filter_bytes):
    """With and without a filter small enough to send out."""
    monkeypatch.setattr(P, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(P, "TEXT_PER_PARTITION", 4000)
    monkeypatch.setattr(P, "TEXT_AT_ONCE", 3000)
    rows = random_rows(1)
    docs = spark.createDataFrame([(l, t, "x", 1) for l, t in rows], "lang string, text string, phrase string, count int")
    assert sorted(tuple(r) for r in P.collocations(docs, top=40).collect()) == brute_force(rows, 10, 40)


def test_given_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("lang", "text").collect()
    found = frequent_collocations(spark, sf_small)
    assert sorted(tuple(r) for r in found.collect()) == brute_force([tuple(r) for r in docs], 10, 2000)


def test_empty_table(spark):
    assert P.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_merged_summaries_keep_every_frequent_item():
    rng = np.random.default_rng(2)
    parts = [np.unique(rng.zipf(1.3, 500).clip(max=10**6).astype(np.uint32), return_counts=True) for _ in range(60)]
    true = Counter()
    for items, counts in parts:
        true.update(dict(zip(items.tolist(), counts.tolist())))
    capacity = sum(true.values()) // 50 + 1
    items, counts, error = P.merged(iter(parts), capacity)
    kept = dict(zip(items.tolist(), counts.tolist()))
    assert len(kept) <= capacity and error < 50
    assert all(kept.get(i, 0) <= c <= kept.get(i, 0) + error for i, c in true.items())
    assert len(kept) < len(true)
