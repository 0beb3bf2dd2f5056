"""How often pair inference sends its hits over the network, and that it finds the same rows."""

from helpers import bag, hits_df

from orthoplex.operators.coorthologs import (
    candidate_hits,
    coorthologs_among,
    non_ortholog_candidates,
    scored_coorthologs,
    unordered_candidates,
)
from orthoplex.operators.orthologs import best_hits, mutual_hits, rated_hits, reciprocal_best_hits
from orthoplex.operators.summaries import group_pair_support, group_pair_support_by_kind
from orthoplex.plans.pairs import PairInference

HITS = """
1|a 2|x 1 2 1.0 -50 90 90
1|a 2|x 1 2 1.0 -50 90 90
1|a 2|y 1 2 2.0 -50 90 90
1|b 2|y 1 2 3.0 -60 90 20
1|b 2|x 1 2 3.0 -40 90 90
2|x 1|a 2 1 1.0 -45 90 90
2|y 1|a 2 1 1.0 -4 90 90
2|x 1|b 2 1 5.0 -30 90 90
"""


PAIRS = [("ortholog", "1|a", "2|x"), ("coortholog", "1|a", "2|x"), ("ortholog", "1|a", "2|y"), ("betterhit", "1|a", "1|b")]


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_best_hits_exchange_the_hits_once(spark):
    best = best_hits(hits_df(spark, HITS))
    assert exchanges(best) == 1
    # The best hit of 1|b fails the coverage gate and still keeps the next one out.
    assert bag(best.select("query_id", "subject_id").collect()) == bag(
        [("1|a", "2|x"), ("1|a", "2|x"), ("2|x", "1|a")]
    )


def test_candidate_hits_exchange_the_hits_once_by_query(spark):
    candidates = spark.createDataFrame(
        [("1|a", "2|x"), ("1|a", "2|x"), ("1|b", "2|x"), ("1|a", "2|y"), ("1|c", "2|z")], "sequence_id_a string, sequence_id_b string"
    )
    found = candidate_hits(candidates, hits_df(spark, HITS))
    assert exchanges(found) == 1
    assert bag(found.select("sequence_id_a", "sequence_id_b", "_forward", "query_taxon_id", "evalue_exp").collect()) == bag(
        [
            ("1|a", "2|x", True, 1, -50),
            ("1|a", "2|x", True, 1, -50),
            ("1|a", "2|y", True, 1, -50),
            ("1|b", "2|x", True, 1, -40),
            ("1|a", "2|x", False, 2, -45),
            ("1|b", "2|x", False, 2, -30),
        ]
    )


def test_candidates_reach_in_paralogs_of_both_ends(spark):
    pair = "sequence_id_a string, sequence_id_b string"
    inparalogs = spark.createDataFrame([("1|a", "1|b"), ("1|b", "1|c"), ("2|x", "2|y")], pair)
    orthologs = spark.createDataFrame([("1|b", "2|x"), ("1|b", "2|x")], pair)
    expected = [("1|a", "2|x"), ("1|c", "2|x"), ("1|b", "2|y"), ("1|a", "2|y"), ("1|c", "2|y")]
    assert bag(unordered_candidates(inparalogs, orthologs).collect()) == bag(expected)


def test_mutual_hits_give_orthologs_and_what_coorthologs_are_chosen_from(spark):
    hits = hits_df(spark, HITS)
    mutual = mutual_hits(rated_hits(hits))
    orthologs = mutual.where("is_ortholog").drop("is_ortholog")
    assert bag(orthologs.collect()) == bag(reciprocal_best_hits(best_hits(hits)).collect())
    candidates = spark.createDataFrame([("1|a", "2|x"), ("1|b", "2|x"), ("1|b", "2|y")], "sequence_id_a string, sequence_id_b string")
    expected = scored_coorthologs(non_ortholog_candidates(candidates, orthologs), hits)
    assert expected.count() == 1
    assert bag(coorthologs_among(mutual, candidates).collect()) == bag(expected.collect())


def test_pair_inference_looks_for_reverse_hits_once(spark, scratch):
    job = PairInference(spark, hits_df(spark, HITS), scratch)
    job.run()
    assert not {"best_hits", "candidate_hits", "coortholog_candidates"} & set(job.computed)
    assert exchanges(rated_hits(job.repaired())) == 1


def _support(spark, count):
    """Rows of a count of supported pairs, and its exchanges for tables too large to be sent to every executor."""
    rows = spark.createDataFrame(PAIRS, "kind string, sequence_id_a string, sequence_id_b string")
    groups = spark.createDataFrame([("g",), ("h",)], "group_id string")
    members = spark.createDataFrame([("g", "1|a", 1), ("g", "2|x", 2), ("h", "2|y", 2)], "group_id string, sequence_id string, taxon_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = count(groups, members, rows)
        sent = exchanges(found)  # of the plan as it is before it runs
        return found.collect(), sent
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_group_pair_support_sends_pairs_once_to_their_groups(spark):
    found, sent = _support(spark, group_pair_support)
    assert sent == 9
    assert bag(found) == bag([("g", 2, 1, 1), ("h", 1, 0, 0)])


def test_group_pair_support_by_kind_sends_pairs_once_to_their_groups(spark):
    found, sent = _support(spark, group_pair_support_by_kind)
    assert sent == 7
    assert bag(found) == bag([("g", 1, 0, 1), ("h", 0, 0, 0)])
