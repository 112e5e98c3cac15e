"""Personal data and secrets. All addresses, numbers and credentials here are made up for the tests."""

import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import personal_spans as ps
from hirelake.llm import queries
from hirelake.llm import secret_novelty as sn

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
GOOD_CARD, BAD_CARD = "4539 1488 0343 6467", "4539 1488 0343 6468"


def plain_personal(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


def plain_secrets(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def scrambled(parts, n):
    rng = random.Random(n)
    return "".join(rng.choice(parts) for _ in range(30))


def test_personal_patterns_equal_the_definitions():
    parts = ["ann.lee@mail.example.org", "@", "a_b", ".", "1.2.3.4", "300.1.1.1", GOOD_CARD, BAD_CARD, "+1 (555) 010-9999", " ", "-", "é", "7", "x"]
    for n in range(1500):
        text = scrambled(parts, n)
        assert ps.in_order(ps.pattern_spans(text)) == plain_personal(text), text


def test_secret_patterns_equal_the_definitions():
    parts = ["Password", "=", ' : "', "api_key", "TOKEN", "AKIA", "ABCDEFGH12345678", "deadbeef0123", "zz", " ", "'", "ſecret", "h/=.x1"]
    for n in range(1500):
        text = scrambled(parts, n)
        assert sn.in_order(sn.pattern_spans(text), sn.KINDS) == plain_secrets(text), text


def luhn_number(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if ps.passes_luhn(body + d))


def test_the_model_adds_other_ways_of_writing_and_no_plain_numbers():
    rng = random.Random(1)
    train = []
    for i in range(60):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        train.append(rng.choice([phone, ip, luhn_number(rng), f"u{i}.x@mail{i}.example.com", f"{phone} {luhn_number(rng)}", "3.0", "2019"]))
    model = ps.train(train)
    base, added = model.spans("call (415) 555-2671 or +1 (415) 555-2671 now")
    assert base == [("phone", 23, 40)] and added == [("phone", 5, 19)]
    numbers = [f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}" for _ in range(300)]
    assert model.spans("\n".join(numbers)) == ([], [("phone", 15 * i, 15 * i + 14) for i in range(300)])
    for clean in ("version 3.0 of 2019", f"number {BAD_CARD.replace(' ', '')} fails its check", "1 2 3 4 5 6 7", "pages 10-12 and 14-19", ""):
        assert model.spans(clean) == ([], []), clean


def test_nothing_to_train_on():
    assert ps.train(["2019", "3.0"]).spans("1.2.3.4") == ([("ip", 0, 7)], [])


def test_spans_of_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é ann@example.org"), (3, "é ann@example.org"), (4, "1" * 50_000), (5, "a" * 50_000 + "@"), (6, "(" * 50_000)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("s", F.lit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r["doc_id"], r["n_email"], r["spans"]) for r in queries.personal_data(spark, str(tmp_path)).collect())
    assert found == [(1, 0, ""), (2, 0, ""), (3, 1, "email:2:17"), (3, 1, "email:2:17"), (4, 0, ""), (5, 0, ""), (6, 0, "")]
    secrets = queries.leaked_secrets(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["spans"]) for r in secrets) == [
        (1, ""), (2, ""), (3, ""), (3, ""), (4, "hex:0:50000"), (5, "hex:0:50000"), (6, "")
    ]


def test_identifiers_of_small_sources_are_known(spark):
    large = [("large", " ".join(f"word{chr(97 + i)}" for i in range(26)))] * 700
    small = [("small", "call getHttpServletRequestAttribute")] * 3 + [("small", "hapaxlegomenon")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(large + small)], "doc_id long, source string, text string")
    scanner = sn.learn_identifiers(docs, words=10)
    known = scanner.identifiers.decode().split()
    assert len(known) == 10 and "getHttpServletRequestAttribute" in known and "hapaxlegomenon" not in known
    assert scanner.spans("the key is getHttpServletRequestAttribute here") == []


def test_random_strings_in_sensitive_context_are_novel():
    scanner = sn.NoveltyScanner(b"connection database configuration session signature service credential user name value")
    rng = random.Random(4)
    found = 0
    for _ in range(50):
        key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32))
        text = f"the service credential is {key} for the user"
        found += scanner.spans(text) == [("novel", 26, 58)]
        assert scanner.spans(f"the parcel is {key} for them") == []
    assert found >= 48
    assert scanner.spans("credential: database_connection_configuration_service_name") == []
    assert scanner.spans("private ================================ line") == []


def test_span_search_equals_trying_every_segmentation():
    texts = [f"call +1 (555) 010-99{n} or write to ann{n}@mail.example.org" for n in range(10, 30)] + [f"card {GOOD_CARD} ip 10.0.{n}.7" for n in range(20)]
    weights = ps.train([t[a:b] for t in texts for a, b in ps.numeric_passages(t)]).weights

    def best(n, edges, into):
        if n == 0:
            return 0.0
        return max([best(n - 1, edges, into)] + [score + best(i, edges, into) for i, score in into.get(n, [])])

    rng = random.Random(4)
    parts = ["555", "010", "9999", "12", "@", ".", "-", " ", "(", ")", "ann", "/", "123456789"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(9))
        edges = ps.atom_edges(text)
        spans = ps.all_spans(text, edges)
        into = {}
        for (i, j), score in zip(spans, (ps.features_of(text, edges, spans) @ weights).max(axis=1)):
            if score > 0:
                into.setdefault(j, []).append((i, score))
        assert abs(sum(score for score, _ in ps.best_spans(text, weights)) - best(len(edges) - 1, edges, into)) < 1e-9, text


def test_long_encoded_passages_hold_no_spans():
    text = "".join(random.Random(2).choices(string.ascii_letters + string.digits + "+/", k=200_000))
    edges = ps.atom_edges(text)
    assert len(ps.likely_spans(ps.character_sums(text, edges), range(1, len(edges)))) < 50
    assert ps.best_spans(text, np.full((ps.FEATURES, len(ps.KINDS)), -1.0)) == []
