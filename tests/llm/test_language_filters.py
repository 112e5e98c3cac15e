import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import language_filters as lf
from hirelake.llm import queries


def words(stems, n):
    return " ".join(stems[i * i % len(stems)] + stems[i % len(stems)] for i in range(n))


ONE, TWO = ["kel", "mor", "tin", "vas"], ["üss", "ong", "bri", "dwe"]


def model(spark):
    rows = [(i, words(ONE, 9 + i), "aa") for i in range(20)] + [(40 + i, words(TWO, 9 + i), "bb") for i in range(20)]
    rows += [(90, None, "aa"), (91, "kelmor", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("code", F.lit("clash"))
    return lf.learn_filters(docs)


def test_learnt_filters_tell_languages_apart(spark):
    m = model(spark)
    assert m.languages == ["aa", "bb"]
    assert m.predict(words(ONE, 30))[0] == "aa" and m.predict(words(TWO, 30).upper())[0] == "bb"
    assert m.predict(None) == m.predict("") == m.predict("12, 34_!") == m.predict("½ ² Ⅷ") == ("und", 0.0)


def test_filters_return_every_language_that_has_a_trigram(spark):
    m = model(spark)
    for stems, bit in ((ONE, 1), (TWO, 2)):
        codes = np.concatenate(list(lf.trigrams(words(stems, 9))))
        masks = np.bitwise_and.reduce([m.table[s, 0] for s in lf.slots(codes)])
        assert (masks & np.uint64(bit)).all()


def test_more_languages_than_a_word_has_bits():
    table = np.zeros((1 << lf.SLOT_BITS, 2), np.uint64)
    for codes in lf.trigrams("only the last language knows this"):
        for s in lf.slots(codes):
            table[s, 1] |= np.uint64(1 << 5)
    m = lf.LanguageFilters([f"l{i:02}" for i in range(70)], table)
    assert m.predict("this language") [0] == "l69"


def test_long_texts_are_read_to_the_end(monkeypatch):
    monkeypatch.setattr(lf, "PIECE", 10)
    assert sum(len(c) for c in lf.trigrams("abcdefghij" * 5)) == 50


def test_nothing_to_learn_from(spark):
    m = lf.learn_filters(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert m.predict("any text") == ("und", 0.0)


def test_held_out_accuracy(spark, sf_mid):
    found = queries.document_languages(spark, sf_mid)
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
