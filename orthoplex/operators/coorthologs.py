"""Co-orthologs: mutually similar pairs linked through an ortholog and in-paralogs.

Candidates are the end points of in-paralog -> ortholog paths (two hops) and
in-paralog -> ortholog -> in-paralog paths (three hops). An ortholog whose ends
have p and q in-paralogs yields p*q three-hop paths; none is dropped, but the
intermediate end points are deduplicated before the next hop so repeated
routes do not multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthoplex.functions.evalue import is_significant, pair_score
from orthoplex.operators.reciprocal import normalize_by_taxon_pair, taxon_pair_avg_score
from orthoplex.schemas import DEFAULT_CUTOFFS, Cutoffs

EDGE_COLUMNS = ["sequence_id_a", "sequence_id_b"]


def _both_ways(edges: DataFrame, src: str, dst: str) -> DataFrame:
    forward = edges.select(F.col("sequence_id_a").alias(src), F.col("sequence_id_b").alias(dst))
    backward = edges.select(F.col("sequence_id_b").alias(src), F.col("sequence_id_a").alias(dst))
    return forward.unionByName(backward).distinct()


def two_hop_paths(inparalogs: DataFrame, orthologs: DataFrame) -> DataFrame:
    """Distinct (x, z): x in-paralog of y, y ortholog of z, edges either way."""
    ip = _both_ways(inparalogs, "x", "y")
    orth = _both_ways(orthologs, "y", "z")
    return (
        ip.join(orth, "y")
        .select(F.col("x").alias("sequence_id_a"), F.col("z").alias("sequence_id_b"))
        .distinct()
    )


def three_hop_paths(inparalogs: DataFrame, orthologs: DataFrame) -> DataFrame:
    """Distinct (x, w) of in-paralog, ortholog, in-paralog paths, edges either way."""
    hop = two_hop_paths(inparalogs, orthologs).select(
        F.col("sequence_id_a").alias("x"), F.col("sequence_id_b").alias("z")
    )
    ip = _both_ways(inparalogs, "z", "w")
    return (
        hop.join(ip, "z")
        .select(F.col("x").alias("sequence_id_a"), F.col("w").alias("sequence_id_b"))
        .distinct()
    )


def _unordered(paths: DataFrame) -> DataFrame:
    return paths.select(
        F.least("sequence_id_a", "sequence_id_b").alias("sequence_id_a"),
        F.greatest("sequence_id_a", "sequence_id_b").alias("sequence_id_b"),
    )


def coortholog_candidates(two_hop: DataFrame, three_hop: DataFrame) -> DataFrame:
    """Distinct unordered end-point pairs of the two- and three-hop paths."""
    return _unordered(two_hop).unionByName(_unordered(three_hop)).distinct()


def unordered_candidates(inparalogs: DataFrame, orthologs: DataFrame) -> DataFrame:
    """:func:`coortholog_candidates` computed for unordered pairs only.

    Reversing a path swaps its ends, so for unordered pairs it is enough to walk each
    ortholog in its stored direction: first from its one end to in-paralogs, then from
    its other end, for the ortholog itself and for what the first step has reached. Rows are
    exchanged by the id that the next step joins on, and repeated ones are dropped where they arrive.
    """
    forward = inparalogs.select(F.col("sequence_id_a").alias("_from"), F.col("sequence_id_b").alias("_to"))
    near = forward.unionByName(forward.select(F.col("_to").alias("_from"), F.col("_from").alias("_to")))
    near = near.repartition("_from").distinct()
    ends = orthologs.select(*EDGE_COLUMNS)
    first = (
        ends.join(near, F.col("sequence_id_a") == F.col("_from"))
        .select(F.col("_to").alias("sequence_id_a"), "sequence_id_b")
        .repartition("sequence_id_b")
        .distinct()
    )
    # What the first step has reached stays as it is, too: each sequence is also near itself.
    itself = near.select("_from", F.col("_from").alias("_to")).distinct()
    beyond = first.join(near.unionByName(itself), F.col("sequence_id_b") == F.col("_from"), "left").select(
        "sequence_id_a", F.coalesce("_to", "sequence_id_b").alias("sequence_id_b")
    )
    second = ends.join(near, F.col("sequence_id_b") == F.col("_from")).select("sequence_id_a", F.col("_to").alias("sequence_id_b"))
    return _unordered(beyond).unionByName(_unordered(second)).distinct()


def non_ortholog_candidates(candidates: DataFrame, orthologs: DataFrame) -> DataFrame:
    """Candidates that are not already ortholog pairs."""
    return candidates.join(orthologs.select(*EDGE_COLUMNS), EDGE_COLUMNS, "left_anti")


def candidate_hits(candidates: DataFrame, hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Significant hits between the ends of a candidate pair, keyed by the pair.

    Candidates are laid among the hits, once in each direction, and mark those that they meet. All
    are exchanged by query alone: a query's hits travel together, which takes less room than a key
    of both ids. Each row keeps its direction (``_forward``: query is the smaller id).
    """
    found = hits.where(is_significant(cutoffs)).select(
        "query_id", "subject_id", "query_taxon_id", "subject_taxon_id", "evalue_exp", "evalue_mant", F.lit(False).alias("_wanted")
    )
    a, b = EDGE_COLUMNS
    there = candidates.select(F.col(a).alias("query_id"), F.col(b).alias("subject_id"), F.lit(True).alias("_wanted"))
    back = candidates.select(F.col(b).alias("query_id"), F.col(a).alias("subject_id"), F.lit(True).alias("_wanted"))
    rows = found.unionByName(there.unionByName(back), allowMissingColumns=True).dropna(subset=["query_id", "subject_id"])
    met = F.max("_wanted").over(Window.partitionBy("query_id", "subject_id"))
    return (
        rows.repartition("query_id")
        .withColumn("_met", met)
        .where(F.col("_met") & ~F.col("_wanted"))
        .select(
            F.least("query_id", "subject_id").alias(a),
            F.greatest("query_id", "subject_id").alias(b),
            (F.col("query_id") < F.col("subject_id")).alias("_forward"),
            "query_taxon_id",
            "subject_taxon_id",
            "evalue_exp",
            "evalue_mant",
        )
    )


def score_candidate_hits(on_candidates: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Pair every a-to-b candidate hit with every b-to-a one and score it.

    Repeated hits multiply rows; a candidate lacking either direction drops out.
    """
    ab = on_candidates.where(F.col("_forward")).select(
        *EDGE_COLUMNS,
        F.col("query_taxon_id").alias("taxon_id_a"),
        F.col("subject_taxon_id").alias("taxon_id_b"),
        F.col("evalue_exp").alias("_x1"),
        F.col("evalue_mant").alias("_m1"),
    )
    ba = on_candidates.where(~F.col("_forward")).select(
        *EDGE_COLUMNS, F.col("evalue_exp").alias("_x2"), F.col("evalue_mant").alias("_m2")
    )
    score = pair_score(F.col("_m1"), F.col("_x1"), F.col("_m2"), F.col("_x2"), cutoffs.coortholog_score_zero_mant)
    return ab.join(ba, EDGE_COLUMNS).select(
        *EDGE_COLUMNS, "taxon_id_a", "taxon_id_b", score.alias("unnormalized_score")
    )


def coorthologs_among(mutual: DataFrame, candidates: DataFrame) -> DataFrame:
    """The scored co-orthologs among :func:`~orthoplex.operators.orthologs.mutual_hits`: candidates that are no orthologs.

    Gives the rows of :func:`scored_coorthologs` without another look at the hits.
    """
    return mutual.where("not is_ortholog").drop("is_ortholog").join(candidates, EDGE_COLUMNS, "left_semi")


def scored_coorthologs(
    candidates: DataFrame, hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Score candidates that have a significant hit each way, best or not."""
    return score_candidate_hits(candidate_hits(candidates, hits, cutoffs), cutoffs)


def coortholog_avg_score(scored: DataFrame) -> DataFrame:
    """Mean co-ortholog score per unordered taxon pair, over co-orthologs only."""
    return taxon_pair_avg_score(scored)


def coorthologs_from_pairs(
    inparalogs: DataFrame, orthologs: DataFrame, hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Normalized co-ortholog pairs from the in-paralog and ortholog pairs."""
    candidates = non_ortholog_candidates(unordered_candidates(inparalogs, orthologs), orthologs)
    return normalize_by_taxon_pair(scored_coorthologs(candidates, hits, cutoffs))
