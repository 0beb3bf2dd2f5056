"""How often a round of connected components sends its links over the network."""

from helpers import bag
from pyspark.sql import functions as F
from test_exchanges import exchanges

from orthoplex.operators.graph import _join_greater, _join_lesser, connected_components, markov_clusters


def test_a_round_of_components_sends_links_on_once_per_step(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "a"), ("c", "b"), ("d", "c"), ("d", "c")], "high string, low string")
    assert exchanges(_join_lesser(_join_greater(links))) <= 4
    found = connected_components(links.toDF("src", "dst"))
    assert bag(found.collect()) == bag([(v, "a") for v in "abcd"])


def test_parts_of_a_hub_join_by_themselves(spark):
    hub = spark.range(1000).select(F.lit(1000).cast("long").alias("high"), F.col("id").alias("low"))
    parts = _join_lesser(hub, 8)
    assert parts.where("high = 1000").count() == 8
    assert _join_lesser(parts).where("high = 1000").collect() == [(1000, 0)]
    found = connected_components(hub.toDF("src", "dst"))
    assert found.count() == 1001 and found.where("label != 0").isEmpty()


def test_markov_clustering_takes_an_edge_in_one_direction(spark):
    edges = [("b", "a", 1.0), ("b", "c", 1.0), ("a", "c", 1.0), ("d", "e", 1.0), ("f", "e", 1.0), ("d", "f", 1.0), ("c", "d", 0.05)]
    once = spark.createDataFrame(edges, "src string, dst string, weight double")
    both = once.unionByName(once.selectExpr("dst AS src", "src AS dst", "weight"))
    expected = [(v, "a") for v in "abc"] + [(v, "d") for v in "def"]
    assert bag(markov_clusters(once).collect()) == bag(markov_clusters(both).collect()) == bag(expected)
