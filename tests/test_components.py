import random

from pyspark.sql import functions as F

from hirelake.operators.components import connected_components


def roots(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r["node"] for r in found}) == len(found)
    return {r["node"]: r["root"] for r in found}


def test_long_chain_is_one_component(spark):
    order = list(range(150))
    random.Random(1).shuffle(order)
    assert roots(spark, list(zip(order, order[1:]))) == dict.fromkeys(range(150), 0)


def test_random_graphs_equal_a_plain_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(7, i) for i in range(250, 300)]
    smallest = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in range(300):
        for a, b in edges:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert roots(spark, edges) == smallest


def test_no_links(spark):
    assert roots(spark, [(1, 1), (None, 2)]) == {}
    assert connected_components(spark.range(0).select(F.col("id").alias("src"), F.col("id").alias("dst"))).count() == 0
