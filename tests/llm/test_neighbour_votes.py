import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import neighbour_votes as nv
from hirelake.llm import queries


def test_score_is_the_weighted_vote_of_the_nearest():
    rng = np.random.default_rng(2)
    texts = ["Some words here.", "MORE!! WORDS!!", "Some other words here.", "and so on, and on"]
    vectors = nv._unit(rng.standard_normal((50, 8))).astype(np.float32)
    labels = rng.integers(0, 2, 50).astype(float)
    model = nv.NeighbourModel(rng.standard_normal((nv.TERMS, 8)).astype(np.float32), vectors, labels, 7)
    for text, score in zip(texts, model.score(texts)):
        v = nv.term_vector(text) @ model.terms
        cosines = vectors @ (v / np.linalg.norm(v))
        near = np.argsort(-cosines)[:7]
        weight = np.maximum(cosines[near], 1e-6).astype(float) ** model.sharpness
        assert abs(score - (weight * labels[near]).sum() / weight.sum()) < 1e-3


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Good text."), (3, "Good text.")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    model = nv.learn_neighbours(docs.withColumn("label", F.lit(5)), labels)
    assert [r[0] for r in docs.orderBy("doc_id").select(nv.quality_score(model, F.col("text"))).collect()] == [0, 0, 1, 1]
    nothing = nv.learn_neighbours(docs, labels.limit(0))
    assert {r[0] for r in docs.select(nv.quality_score(nothing, F.col("text"))).collect()} == {0.0}


def test_held_out_accuracy(spark, sf_mid):
    found = queries.document_quality(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
