"""Hand-worked pair inference over a 26-hit table (all ids and values made up)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from orthoplex.operators.hits import repair_zero_evalues
from orthoplex.plans.pairs import PairInference, infer_pair_tables
from orthoplex.sources.hits import valid_hits

from helpers import hits_df

GOLDEN_HITS = """
10|a1 9|b1 10 9 1 -50 80 90
9|b1 10|a1 9 10 1 -50 80 90
10|a1 10|a2 10 10 1 -80 80 90
10|a2 10|a1 10 10 1 -80 80 90
9|b1 9|b2 9 9 0 0 80 90
9|b2 9|b1 9 9 1 -100 80 90
10|a2 9|b1 10 9 2 -30 80 90
9|b1 10|a2 9 10 5 -31 80 90
10|a2 9|b2 10 9 1 -20 80 90
9|b2 10|a2 9 10 1 -20 80 90
10|a1 9|b2 10 9 1 -10 80 90
10|a3 9|b3 10 9 9 -5 80 50
9|b3 10|a3 9 10 1 -5 80 50
10|a4 9|b4 10 9 1 -60 80 40
10|a4 9|b5 10 9 1 -40 80 90
9|b5 10|a4 9 10 1 -40 80 90
20|c1 20|c1 20 20 0 0 100 100
20|c1 20|c2 20 20 1 -10 80 90
20|c2 20|c1 20 20 1 -10 80 90
10|a5 10|a6 10 10 1 -40 80 90
10|a6 10|a5 10 10 1 -40 80 90
10|a1 10|a1 10 10 0 0 100 100
10|a3 30|d1 10 30 1 -15 80 90
30|d1 10|a3 30 10 1 -15 80 90
10|a3 30|d2 10 30 1 -15 80 90
30|d2 10|a3 30 10 1 -25 80 90
"""


def _tables(spark, text=GOLDEN_HITS):
    """The four tables from the staged job, which writes each stage once."""
    return PairInference(spark, hits_df(spark, text), tempfile.mkdtemp(prefix="orthoplex-golden-")).run()


def _scores(df, taxa=("taxon_id_a", "taxon_id_b")):
    return {
        (r["sequence_id_a"], r["sequence_id_b"]): (round(r["unnormalized_score"], 6), round(r["normalized_score"], 6))
        for r in df.collect()
    }


@pytest.fixture(scope="module")
def golden(spark):
    return _tables(spark)


def test_orthologs(golden):
    assert _scores(golden.orthologs) == {
        ("10|a1", "9|b1"): (50.0, 1.834092),
        ("10|a3", "9|b3"): (4.522879, 0.165908),
        ("10|a3", "30|d1"): (15.0, 0.857143),
        ("10|a3", "30|d2"): (20.0, 1.142857),
    }
    # Ids order as text while taxa keep their own values.
    row = golden.orthologs.where(F.col("sequence_id_a") == "10|a1").first()
    assert (row["taxon_id_a"], row["taxon_id_b"]) == (10, 9)


def test_low_coverage_best_hit_shadows_runner_up(golden):
    pairs = {(r[0], r[1]) for r in golden.orthologs.select("sequence_id_a", "sequence_id_b").collect()}
    assert ("10|a4", "9|b5") not in pairs


def test_inparalogs(golden):
    assert _scores(golden.inparalogs) == {
        ("10|a1", "10|a2"): (80.0, 1.0),
        ("10|a5", "10|a6"): (40.0, 0.5),
        ("9|b1", "9|b2"): (100.5, 1.0),
        ("20|c1", "20|c2"): (10.0, 1.0),
    }


def test_coorthologs(golden):
    assert _scores(golden.coorthologs) == {
        ("10|a2", "9|b1"): (30.0, 1.2),
        ("10|a2", "9|b2"): (20.0, 0.8),
    }


def test_better_hits(golden):
    rows = {(r["query_id"], r["subject_id"]) for r in golden.better_hits.collect()}
    assert golden.better_hits.count() == 9
    assert ("20|c1", "20|c1") in rows
    assert ("10|a1", "10|a1") not in rows


def test_repeated_rows_weight_pairs(spark):
    lines = [l for l in GOLDEN_HITS.strip().splitlines()]
    repeated = "\n".join(lines + [lines[0], lines[2], lines[6]])
    t = _tables(spark, repeated)
    assert t.orthologs.count() == 5
    assert t.coorthologs.count() == 3
    assert t.better_hits.count() == 9
    assert t.inparalogs.count() == 4


def test_all_zero_evalues_give_no_pairs(spark):
    t = _tables(spark, "1|x 2|y 1 2 0 0 90 90\n2|y 1|x 2 1 0 0 90 90")
    assert t.orthologs.count() == 0 and t.inparalogs.count() == 0


def test_zero_mantissa_with_exponent_is_not_repaired(spark):
    t = _tables(spark, "1|x 2|y 1 2 0 -7 90 90\n2|y 1|x 2 1 1 -50 90 90")
    assert [round(r["unnormalized_score"], 6) for r in t.orthologs.collect()] == [28.5]


def test_pair_laws(golden):
    for df in (golden.orthologs, golden.inparalogs, golden.coorthologs):
        assert df.where(F.col("sequence_id_a") >= F.col("sequence_id_b")).count() == 0
    keys = [
        {(r[0], r[1]) for r in df.select("sequence_id_a", "sequence_id_b").collect()}
        for df in (golden.orthologs, golden.inparalogs, golden.coorthologs)
    ]
    assert not (keys[0] & keys[1]) and not (keys[0] & keys[2]) and not (keys[1] & keys[2])


def test_row_order_and_partitioning_do_not_matter(spark, golden):
    # The one-plan form over shuffled, repartitioned input gives the staged job's pairs.
    shuffled = "\n".join(reversed(GOLDEN_HITS.strip().splitlines()))
    hits = hits_df(spark, shuffled).repartition(7)
    t = infer_pair_tables(repair_zero_evalues(valid_hits(hits)))
    assert _scores(t.orthologs) == _scores(golden.orthologs)
    assert _scores(t.coorthologs) == _scores(golden.coorthologs)
