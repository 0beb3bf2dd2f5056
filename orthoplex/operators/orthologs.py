"""Orthologs: reciprocal best hits between taxa, normalized per taxon pair.

Inputs are valid hits with repaired e-values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthoplex.functions.evalue import evalue_key, is_significant, pair_score
from orthoplex.operators.reciprocal import (
    both_directions,
    normalize_by_taxon_pair,
    reciprocal_join,
    taxon_pair_avg_score,
    taxon_pair_scores,
)
from orthoplex.schemas import DEFAULT_CUTOFFS, Cutoffs

BEST_HIT_COLUMNS = [
    "query_id",
    "subject_id",
    "query_taxon_id",
    "subject_taxon_id",
    "evalue_exp",
    "evalue_mant",
]


def rated_hits(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, within: Sequence[str] = ()) -> DataFrame:
    """Significant hits into foreign taxa, each with ``is_best``: whether it is among its query's best there.

    A hit is among the best when its mantissa is below the
    near-zero cutoff, or its (exponent, mantissa) equals the best of its
    (query, subject taxon), that best taken over all inter-taxon hits before
    the gates. All tied rows are best. With ``within``, hits compete only with those that agree in
    these columns, which come first in the result.

    Hits are exchanged once, by query. A search lists the hits of a query together, so they travel
    together too and compress well, and no query has more of them than one task can sort.
    """
    keys = [*within, "query_id", "subject_taxon_id"]
    foreign = hits.where(F.col("query_taxon_id") != F.col("subject_taxon_id")).dropna(subset=keys)
    by_query = foreign.select(*within, *BEST_HIT_COLUMNS, is_significant(cutoffs).alias("_significant")).repartition("query_id")
    best = by_query.withColumn("_best", F.min(evalue_key()).over(Window.partitionBy(*keys)))
    is_best = (F.col("evalue_mant") < F.lit(cutoffs.best_hit_zero_mant)) | (
        (F.col("evalue_exp") == F.col("_best.evalue_exp")) & (F.col("evalue_mant") == F.col("_best.evalue_mant"))
    )
    return best.where("_significant").select(*within, *BEST_HIT_COLUMNS, is_best.alias("is_best"))


def best_hits(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, within: Sequence[str] = ()) -> DataFrame:
    """Each query's best significant hits into each foreign taxon, as :func:`rated_hits` finds them."""
    return rated_hits(hits, cutoffs, within).where("is_best").drop("is_best")


def mutual_hits(rated: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Scored pairs of foreign sequences with significant hits both ways, smaller id first.

    Where some hits both ways are best ones, the pair is an ortholog: its rows are those of its best hits
    and have ``is_ortholog`` set, just as :func:`reciprocal_best_hits` gives them. Other pairs have a row for every two
    hits, scored as co-orthologs. So the hits meet their reverse ones once for both kinds of pairs.
    """
    directed = rated.select(
        "query_id",
        "subject_id",
        F.col("query_taxon_id").alias("taxon_id_a"),
        F.col("subject_taxon_id").alias("taxon_id_b"),
        "is_best",
        "evalue_exp",
        "evalue_mant",
    )
    met = both_directions(directed, ["taxon_id_a", "taxon_id_b", F.col("is_best").alias("_best1")], [F.col("is_best").alias("_best2")])
    met = met.withColumn("is_ortholog", F.col("_best1") & F.col("_best2"))
    any_best = F.max("is_ortholog").over(Window.partitionBy("sequence_id_a", "sequence_id_b"))
    evalues = [F.col(c) for c in ("_m1", "_x1", "_m2", "_x2")]
    score = F.when(F.col("is_ortholog"), pair_score(*evalues, cutoffs.pair_score_zero_mant)).otherwise(
        pair_score(*evalues, cutoffs.coortholog_score_zero_mant)
    )
    return (
        met.withColumn("_any_best", any_best)
        .where(F.col("is_ortholog") | ~F.col("_any_best"))
        .select("sequence_id_a", "sequence_id_b", "taxon_id_a", "taxon_id_b", score.alias("unnormalized_score"), "is_ortholog")
    )


def reciprocal_best_hits(best: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Pairs that are best hits in both directions, smaller id first."""
    directed = best.select(
        "query_id",
        "subject_id",
        F.col("query_taxon_id").alias("taxon_id_a"),
        F.col("subject_taxon_id").alias("taxon_id_b"),
        "evalue_exp",
        "evalue_mant",
    )
    return reciprocal_join(directed, cutoffs.pair_score_zero_mant, ["taxon_id_a", "taxon_id_b"])


def ortholog_taxon_pair_scores(rbh: DataFrame) -> DataFrame:
    """Reciprocal best pairs keyed by their unordered taxon pair."""
    return taxon_pair_scores(rbh)


def ortholog_avg_score(rbh: DataFrame) -> DataFrame:
    """Mean reciprocal-best score per unordered taxon pair."""
    return taxon_pair_avg_score(rbh)


def orthologs_from_best(best: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Normalized ortholog pairs from a best-hit relation."""
    return normalize_by_taxon_pair(reciprocal_best_hits(best, cutoffs))


def orthologs(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Normalized ortholog pairs from repaired hits."""
    return orthologs_from_best(best_hits(hits, cutoffs), cutoffs)
