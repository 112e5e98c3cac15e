import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm import line_frequency as lf
from hirelake.llm import queries

TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c d e f a b c d e",
    "x x x x x x x x",
    "p q r s t\np q r s t\n\n#tag $5 <b>|été \U0001f600\n \n \np q r s t",
    "no-break space stays one word\n" * 3,
    " ".join(f"w{i % 37}" for i in range(3000)),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
    )


def test_statistics_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    stats = lf.text_statistics(docs, "doc_id", "text", "source").collect()
    assert len(stats) == len(TEXTS)
    for r in stats:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == counted(TEXTS[r["doc_id"]]), r["doc_id"]


@pytest.fixture(scope="module")
def site(spark):
    """Thirty pages of one host share a footer, three are little else; another host has the footer once."""
    own = [f"page {chr(97 + i % 26)}{'abc'[i // 26]} tells its very own story in more than a dozen plain words" for i in range(33)]
    rows = [(i, f"{own[i]}\nAll rights reserved, 2020", "big", 0) for i in range(30)]
    rows += [(i, f"Hi {chr(97 + i - 30)}\nAll rights reserved: {i}", "big", 0) for i in range(30, 33)]
    rows += [(50, "All rights reserved, 2020", "small", 0), (51, None, None, 0), (52, "", None, 0)]
    rows += [(60 + i, "a copied page of twelve words that is the same every single time", "big", 0) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, removed int")


def test_boilerplate_goes_and_depleted_pages_are_rejected(site):
    rows = {r["doc_id"]: r for r in lf.line_frequency_filter(site, max_docs=20, max_share=0.01).collect()}
    assert rows[0]["removed"] == [] and not rows[0]["depleted"]  # The first page keeps the line.
    assert all(len(rows[i]["removed"]) == 1 and not rows[i]["depleted"] for i in range(1, 30))
    assert all(rows[i]["depleted"] for i in range(30, 33))
    assert not rows[50]["removed"] and not rows[51]["depleted"] and not rows[52]["depleted"]
    assert not any(rows[60 + i]["removed"] for i in range(40))  # Exact copies count as one document.


def test_strip_lines_keeps_the_columns_and_the_other_lines(site):
    clean = lf.strip_lines(site, lf.line_frequency_filter(site, max_docs=20, max_share=0.01))
    assert clean.columns == site.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert len(texts) == 73 and "rights" in texts[0]
    assert not any("rights" in texts[i] for i in range(1, 30)) and texts[5].startswith("page f")


def test_repeated_rows_and_empty_tables(spark, site):
    doubled = site.where("doc_id < 3").unionByName(site.where("doc_id < 3"))
    assert lf.line_frequency_filter(doubled).count() == 6
    assert lf.line_frequency_filter(site.limit(0)).count() == 0


def test_query_rules(spark, tmp_path):
    rows = [(1, "too short", "a"), (2, "a b c d e f g h a b c d e", "a"), (3, " ".join(f"w{i}" for i in range(12)), None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in queries.boilerplate_verdicts(spark, str(tmp_path)).collect()}
    assert found == {1: (True, False), 2: (True, False), 3: (False, True)}
