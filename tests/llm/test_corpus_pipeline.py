import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once_and_shard_them(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    result = corpus_pipeline.run(spark, sf_mid)
    assert set(docs.columns) < set(result.columns)
    kept = result.select("doc_id").distinct()
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").join(kept, "doc_id")
    assert labels.where("quality = 0").count() <= 0.02 * labels.count()
    copies = docs.join(kept, "doc_id").groupBy("text").count().where("count > 1")
    assert copies.count() == 0
    sizes = [r["n"] for r in result.groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 1


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for table in (docs, docs.limit(0)):
        table = table.withColumn("label", F.lit(1)).withColumn("pass", F.lit("clash"))
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, odd)
            if name != "shard":
                assert out.columns == table.columns, name
                table = out
        out.count()


def test_missing_and_repeated_ids_lose_no_document(spark, sf_small):
    """Rows 1 to 3 are different documents; the fourth repeats the second and the fifth nearly repeats the first."""
    texts = [" ".join(f"{word}{k}" for k in range(80)) for word in ("oak", "elm", "fir")]
    rows = [(None, texts[0], "a"), (7, texts[1], "a"), (7, texts[2], "a"), (7, texts[1], "a"), (9, texts[0] + " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf_small)
    assert sorted((r["doc_id"], r["text"]) for r in one.collect()) == sorted([(9, texts[0] + " "), (7, texts[1]), (7, texts[2])])
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("size(split(text, ' ')) > 9").first()["text"]
    leaky = docs.unionByName(spark.createDataFrame([(None, item, "a"), (7, item, "a")], docs.schema))
    assert corpus_pipeline.drop_leaks(spark, leaky, sf_small).exceptAll(docs).count() == 0
    assert corpus_pipeline.drop_leaks(spark, leaky, sf_small).count() == len(rows)
