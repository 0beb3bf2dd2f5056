"""Hit preparation: zero repair, gates and best e-values per query.

Inputs are valid hits (``sources.hits.valid_hits``). Best scores are found
before any gate, so a rejected top hit still shadows the runner-up; aggregation
uses ``min`` over an (exponent, mantissa) struct, which Spark pre-aggregates on
the map side, so a query species holding a large share of all rows does not
land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthoplex.functions.evalue import evalue_key, is_significant, is_zero_evalue
from orthoplex.schemas import DEFAULT_CUTOFFS, Cutoffs


def min_nonzero_exponent(hits: DataFrame) -> DataFrame:
    """One row: the least exponent among hits with a non-zero mantissa (NULL if none)."""
    return hits.where(F.col("evalue_mant") != 0).agg(
        F.min("evalue_exp").cast("int").alias("min_evalue_exp")
    )


def repair_zero_evalues(hits: DataFrame, min_exp: DataFrame | None = None) -> DataFrame:
    """Give (0, 0) e-values the exponent one below the least real exponent.

    ``min_exp`` is the one-row result of :func:`min_nonzero_exponent`, derived
    from ``hits`` when not given, and is attached by a broadcast join on a constant key (it has one row).
    Without any non-zero mantissa the zero rows keep exponent 0 and so fail the
    exponent gate.
    """
    one_row = min_exp if min_exp is not None else min_nonzero_exponent(hits)
    base = one_row.select(F.col("min_evalue_exp").alias("_base"), F.lit(1).alias("_one"))
    with_base = hits.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one")
    return _repair(with_base, F.col("_base")).select(*hits.columns)


def repair_zero_evalues_with(hits: DataFrame, min_exp: int | None) -> DataFrame:
    """:func:`repair_zero_evalues` with the least exponent already computed.

    A pipeline computes the one value once and passes it as a literal, which
    keeps the repair a plain projection in every branch that reads the hits.
    """
    return _repair(hits, F.lit(min_exp).cast("int"))


def _repair(hits: DataFrame, base) -> DataFrame:
    repaired = F.when(is_zero_evalue() & base.isNotNull(), (base - 1).cast("int")).otherwise(
        F.col("evalue_exp")
    )
    return hits.withColumn("evalue_exp", repaired)


def inter_taxon_hits(hits: DataFrame) -> DataFrame:
    """Hits between different taxa, five columns."""
    return hits.where(F.col("query_taxon_id") != F.col("subject_taxon_id")).select(
        "query_id", "subject_id", "subject_taxon_id", "evalue_mant", "evalue_exp"
    )


def significant_hits(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Hits that pass the exponent gate and the coverage gate (both inclusive)."""
    return hits.where(is_significant(cutoffs))


def best_query_taxon_score(hits: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Best e-value of each query within each foreign taxon, before any gate.

    ``within`` names columns that keep hits apart, such as ``run_id`` for the best of each run.
    """
    best = (
        hits.where(F.col("query_taxon_id") != F.col("subject_taxon_id"))
        .groupBy(*within, "query_id", "subject_taxon_id")
        .agg(F.min(evalue_key()).alias("best"))
    )
    return best.select(
        *within,
        "query_id",
        "subject_taxon_id",
        F.col("best.evalue_exp").alias("evalue_exp"),
        F.col("best.evalue_mant").alias("evalue_mant"),
    )


def best_inter_taxon_score(hits: DataFrame) -> DataFrame:
    """Best e-value of each query over all foreign taxa, before any gate.

    The minimum over all inter-taxon hits equals the minimum over the
    per-taxon bests, so it is aggregated straight from the hits.
    """
    best = (
        hits.where(F.col("query_taxon_id") != F.col("subject_taxon_id"))
        .groupBy("query_id")
        .agg(F.min(evalue_key()).alias("best"))
    )
    return best.select(
        "query_id",
        F.col("best.evalue_exp").alias("evalue_exp"),
        F.col("best.evalue_mant").alias("evalue_mant"),
    )


def distinct_queries(hits: DataFrame) -> DataFrame:
    """Every sequence that occurs as a query, compared as exact text."""
    return hits.select("query_id").distinct()


def queries_without_foreign_hit(hits: DataFrame) -> DataFrame:
    """Queries none of whose hits reaches another taxon, of any quality."""
    return (
        hits.groupBy("query_id")
        .agg(F.max((F.col("query_taxon_id") != F.col("subject_taxon_id")).cast("int")).alias("foreign"))
        .where(F.col("foreign") == 0)
        .select("query_id")
    )


def best_hit_ranks(hits: DataFrame) -> DataFrame:
    """Rank of every inter-taxon hit among its query's hits into the same taxon.

    Rank is 1 plus the number of strictly better rows; ties share a rank.
    Rows are first collapsed to one count per distinct e-value of a (query,
    taxon) group, so the running count is taken over distinct e-values, whose
    number is bounded by the e-value precision rather than by the group's row
    count; the ranks are then joined back to the rows.
    """
    inter = inter_taxon_hits(hits)
    keys = ["query_id", "subject_taxon_id", "evalue_exp", "evalue_mant"]
    per_value = inter.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    w = (
        Window.partitionBy("query_id", "subject_taxon_id")
        .orderBy("evalue_exp", "evalue_mant")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_value.select(
        *keys, (F.lit(1) + F.coalesce(F.sum("n").over(w), F.lit(0))).cast("bigint").alias("hit_rank")
    )
    return inter.join(ranks, keys).select(
        "query_id", "subject_id", "subject_taxon_id", "evalue_exp", "evalue_mant", "hit_rank"
    )
