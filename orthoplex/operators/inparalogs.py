"""In-paralogs: same-taxon pairs at least as close as anything outside the taxon.

Inputs are valid hits with repaired e-values, and the ortholog pairs, whose
sequences anchor the per-taxon normalizing mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.evalue import is_significant
from orthoplex.operators.hits import best_inter_taxon_score
from orthoplex.operators.reciprocal import reciprocal_join
from orthoplex.schemas import DEFAULT_CUTOFFS, Cutoffs

BETTER_HIT_COLUMNS = ["query_id", "subject_id", "taxon_id", "evalue_exp", "evalue_mant"]


def better_hits(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Distinct significant same-taxon hits that beat or tie the best foreign hit.

    Two kinds of rows: non-self hits of a query whose mantissa is near zero or
    whose e-value is at least as good as the query's best inter-taxon e-value;
    and every hit, self-hits included, of a query with no inter-taxon hit at
    all. A query has a best inter-taxon e-value exactly when it has some
    inter-taxon hit, so one left join on the query decides both kinds.
    """
    best = best_inter_taxon_score(hits).select(
        "query_id", F.col("evalue_exp").alias("_bx"), F.col("evalue_mant").alias("_bm")
    )
    same_taxon = hits.where(
        (F.col("query_taxon_id") == F.col("subject_taxon_id")) & is_significant(cutoffs)
    )
    joined = same_taxon.join(best, "query_id", "left")
    beats_best = (
        (F.col("evalue_mant") < F.lit(cutoffs.better_hit_zero_mant))
        | (F.col("evalue_exp") < F.col("_bx"))
        | ((F.col("evalue_exp") == F.col("_bx")) & (F.col("evalue_mant") <= F.col("_bm")))
    )
    keep = F.col("_bx").isNull() | ((F.col("query_id") != F.col("subject_id")) & beats_best)
    return (
        joined.where(keep)
        .select(
            "query_id",
            "subject_id",
            F.col("query_taxon_id").alias("taxon_id"),
            "evalue_exp",
            "evalue_mant",
        )
        .distinct()
    )


def reciprocal_better_hits(better: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Same-taxon pairs present in both directions of the better hits."""
    return reciprocal_join(better, cutoffs.pair_score_zero_mant, ["taxon_id"])


def inparalog_taxon_avg(inpairs: DataFrame) -> DataFrame:
    """Mean score of all reciprocal better pairs of each taxon."""
    return inpairs.groupBy("taxon_id").agg(F.avg("unnormalized_score").alias("average"))


def ortholog_sequence_ids(orthologs: DataFrame) -> DataFrame:
    """Distinct sequences that are an end of at least one ortholog pair."""
    return (
        orthologs.select(F.explode(F.array("sequence_id_a", "sequence_id_b")).alias("sequence_id"))
        .distinct()
    )


def anchored_inparalog_avg(inpairs: DataFrame, anchor_ids: DataFrame) -> DataFrame:
    """Mean score per taxon over pairs with at least one end among ``anchor_ids``.

    Each end is tested with its own left join against the distinct anchors, so
    a pair anchored at both ends still counts once.
    """
    ids_a = anchor_ids.select(F.col("sequence_id").alias("sequence_id_a"), F.lit(True).alias("_anchor_a"))
    ids_b = anchor_ids.select(F.col("sequence_id").alias("sequence_id_b"), F.lit(True).alias("_anchor_b"))
    flagged = inpairs.join(ids_a, "sequence_id_a", "left").join(ids_b, "sequence_id_b", "left")
    anchored = flagged.where(F.col("_anchor_a").isNotNull() | F.col("_anchor_b").isNotNull())
    return anchored.groupBy("taxon_id").agg(F.avg("unnormalized_score").alias("average"))


def inparalog_avg_score(taxon_avg: DataFrame, anchored_avg: DataFrame) -> DataFrame:
    """The anchored mean of a taxon when it has one, otherwise its overall mean."""
    return taxon_avg.join(
        anchored_avg.select("taxon_id", F.col("average").alias("_anchored")), "taxon_id", "left"
    ).select("taxon_id", F.coalesce("_anchored", "average").alias("avg_score"))


def normalize_inparalogs(inpairs: DataFrame, avg_score: DataFrame) -> DataFrame:
    """Divide each in-paralog score by its taxon's normalizing mean (NULL for 0).

    The means have one row per species. Adaptive execution broadcasts them when they
    turn out small, and splits the partition of a species with many pairs otherwise.
    """
    return inpairs.join(avg_score, "taxon_id").select(
        "sequence_id_a",
        "sequence_id_b",
        "taxon_id",
        "unnormalized_score",
        F.try_divide(F.col("unnormalized_score"), F.col("avg_score")).alias("normalized_score"),
    )


def inparalogs_from_better(
    better: DataFrame, orthologs: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Normalized in-paralog pairs from better hits and the ortholog pairs."""
    inpairs = reciprocal_better_hits(better, cutoffs)
    avg = inparalog_avg_score(
        inparalog_taxon_avg(inpairs),
        anchored_inparalog_avg(inpairs, ortholog_sequence_ids(orthologs)),
    )
    return normalize_inparalogs(inpairs, avg)
