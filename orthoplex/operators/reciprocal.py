"""The reciprocal join and the per-taxon-pair normalization shared by all pairs.

A pair (a, b) with a < b as binary text is formed by every a-to-b row and every
b-to-a row of a directed hit relation. Both directions are keyed by the
unordered id pair, so the join is one equi-join on (a, b); repeated rows
multiply, which is what weights the later means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.evalue import pair_score


def both_directions(
    directed: DataFrame, keep_forward: Sequence[str | Column], keep_backward: Sequence[str | Column] = ()
) -> DataFrame:
    """Join every a-to-b row of a directed relation with every b-to-a row.

    ``directed`` has ``query_id, subject_id, evalue_exp, evalue_mant`` plus what is kept of
    either row. The e-values are ``_x1, _m1`` and ``_x2, _m2``. Self rows never pair.
    Rows are keyed by their unordered id pair; the a-to-b and b-to-a halves
    are two filters of that keyed relation, joined on the key. ``directed`` is read
    once per half, and adaptive execution may split a skewed partition of the join: pass a written (or cached) relation when it is expensive, as the
    staged pair job does.
    """
    keyed = directed.where(F.col("query_id") != F.col("subject_id")).select(
        F.least("query_id", "subject_id").alias("sequence_id_a"),
        F.greatest("query_id", "subject_id").alias("sequence_id_b"),
        (F.col("query_id") < F.col("subject_id")).alias("_forward"),
        *(c for c in directed.columns if c not in ("query_id", "subject_id")),
    )
    fwd = keyed.where(F.col("_forward")).select(
        "sequence_id_a",
        "sequence_id_b",
        *keep_forward,
        F.col("evalue_exp").alias("_x1"),
        F.col("evalue_mant").alias("_m1"),
    )
    bwd = keyed.where(~F.col("_forward")).select(
        "sequence_id_a",
        "sequence_id_b",
        *keep_backward,
        F.col("evalue_exp").alias("_x2"),
        F.col("evalue_mant").alias("_m2"),
    )
    return fwd.join(bwd, ["sequence_id_a", "sequence_id_b"])


def reciprocal_join(directed: DataFrame, zero_mant: float, keep: list[str]) -> DataFrame:
    """Pair the rows of :func:`both_directions` and score each pair; ``keep`` columns are those of the a-to-b row."""
    joined = both_directions(directed, keep)
    score = pair_score(F.col("_m1"), F.col("_x1"), F.col("_m2"), F.col("_x2"), zero_mant)
    return joined.select("sequence_id_a", "sequence_id_b", *keep, score.alias("unnormalized_score"))


def taxon_pair_scores(pairs: DataFrame) -> DataFrame:
    """Key each pair by its unordered taxon pair, compared as numbers."""
    return pairs.select(
        F.least("taxon_id_a", "taxon_id_b").alias("smaller_tax_id"),
        F.greatest("taxon_id_a", "taxon_id_b").alias("bigger_tax_id"),
        "unnormalized_score",
    )


def taxon_pair_avg_score(pairs: DataFrame) -> DataFrame:
    """Mean score per unordered taxon pair; repeated rows weight the mean.

    The result has one row per taxon pair that shares a pair, which grows with
    the square of the number of species, so it is an ordinary aggregate.
    """
    return (
        taxon_pair_scores(pairs)
        .groupBy("smaller_tax_id", "bigger_tax_id")
        .agg(F.avg("unnormalized_score").alias("avg_score"))
    )


def normalize_by_taxon_pair(pairs: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Divide each pair's score by the mean of its unordered taxon pair.

    ``means`` is the result of :func:`taxon_pair_avg_score`, derived from ``pairs`` when not given. When it
    has been written, its size is known from the start, and a small one costs no exchange of the pairs.

    A mean of 0 gives a NULL normalized score instead of a division error.
    Adaptive execution broadcasts the means when they turn out small; otherwise the
    join shuffles on the taxon pair and splits partitions that are skewed.
    """
    avg = means if means is not None else taxon_pair_avg_score(pairs)
    keyed = pairs.withColumn("smaller_tax_id", F.least("taxon_id_a", "taxon_id_b")).withColumn(
        "bigger_tax_id", F.greatest("taxon_id_a", "taxon_id_b")
    )
    return keyed.join(avg, ["smaller_tax_id", "bigger_tax_id"]).select(
        "sequence_id_a",
        "sequence_id_b",
        "taxon_id_a",
        "taxon_id_b",
        "unnormalized_score",
        F.try_divide(F.col("unnormalized_score"), F.col("avg_score")).alias("normalized_score"),
    )


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Both directions of each (sequence_id_a, sequence_id_b) edge, deduplicated."""
    forward = edges.select(F.col("sequence_id_a").alias("from_id"), F.col("sequence_id_b").alias("to_id"))
    backward = edges.select(F.col("sequence_id_b").alias("from_id"), F.col("sequence_id_a").alias("to_id"))
    return forward.unionByName(backward).distinct()
