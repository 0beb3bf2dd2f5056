"""Agreement of two groupings against counting all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orthoplex.operators.summaries import grouping_agreement
from orthoplex.plans import graph_jobs


@pytest.mark.parametrize("memberships", [1, 3])
def test_agreement_counts_each_pair_once(spark, memberships):
    rng = random.Random(memberships)
    groupings = [
        {(f"s{i}", f"g{rng.randrange(8)}") for i in range(60) if rng.random() < 0.9 for _ in range(rng.randint(1, memberships))}
        for _ in range(2)
    ]
    shared = {s for s, _ in groupings[0]} & {s for s, _ in groupings[1]}
    together = []
    for grouping in groupings:
        held = {s: {g for x, g in grouping if x == s} for s in shared}
        together.append({p for p in combinations(sorted(shared), 2) if held[p[0]] & held[p[1]]})
    got = grouping_agreement(*(spark.createDataFrame(sorted(g), "sequence_id string, group string") for g in groupings)).first()
    one, two, both = *map(len, together), len(together[0] & together[1])
    assert tuple(got) == (len(shared), one, two, both, both / one, both / two)


def test_agreement_of_nothing(spark):
    none = spark.createDataFrame([], "sequence_id string, group string")
    assert tuple(grouping_agreement(none, none).first()) == (0, 0, 0, 0, None, None)


def test_markov_groups_are_made_once_for_all_that_is_counted(spark, data_root, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def group(sequence_id):
        made.add(1)
        return sequence_id

    groups = spark.range(10).select(F.udf(group)(F.col("id").cast("string")).alias("sequence_id"), F.lit("g").alias("group_id"))
    monkeypatch.setattr(graph_jobs, "markov_cluster_groups", lambda spark, tables_dir: groups)
    graph_jobs.orthogroup_agreement(spark, f"{data_root}/sf0.001").collect()
    assert made.value == 10
