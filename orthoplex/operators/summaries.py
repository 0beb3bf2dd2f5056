"""Summaries over hits, pair tables and ancestor reports.

All of them are grouped aggregates: Spark combines partial counts on the map
side, so a species or taxon pair holding a large share of the rows costs one
partial row per task, not one task holding all of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.evalue import is_significant, is_zero_evalue
from orthoplex.operators.hits import repair_zero_evalues_with
from orthoplex.schemas import DEFAULT_CUTOFFS, PAIR_KINDS, Cutoffs
from orthoplex.sources.hits import invalid_reason


def pair_kinds_only(rows: DataFrame) -> DataFrame:
    """Stacked pair rows without the better-hit rows."""
    return rows.where(F.col("kind").isin(*PAIR_KINDS))


def pair_counts_by_taxon_pair(rows: DataFrame) -> DataFrame:
    """Rows, distinct pairs and mean normalized score per (kind, unordered taxon pair)."""
    keyed = pair_kinds_only(rows).select(
        "kind",
        F.least("taxon_id_a", "taxon_id_b").alias("smaller_tax_id"),
        F.greatest("taxon_id_a", "taxon_id_b").alias("bigger_tax_id"),
        "sequence_id_a",
        "sequence_id_b",
        "normalized_score",
    )
    keys = ["kind", "smaller_tax_id", "bigger_tax_id"]
    # Collapse to distinct pairs first so the distinct count is a plain count.
    per_pair = keyed.groupBy(*keys, "sequence_id_a", "sequence_id_b").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("normalized_score").alias("_sum"),
        F.count("normalized_score").alias("_scored"),
    )
    return per_pair.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean_normalized_score"),
    )


def pair_count_rollup(rows: DataFrame) -> DataFrame:
    """Pair rows counted per (kind, taxon_id_a), per kind, and in total."""
    counts = pair_kinds_only(rows).groupBy("kind", "taxon_id_a").agg(F.count(F.lit(1)).alias("n_rows"))
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    no_taxon = F.lit(None).cast("bigint").alias("taxon_id_a")
    taxa = counts.select(F.lit("taxon").alias("level"), "kind", "taxon_id_a", "n_rows")
    kinds = counts.groupBy("kind").agg(n_rows).select(F.lit("kind").alias("level"), "kind", no_taxon, "n_rows")
    # A total without groups has its row even when there are no pairs.
    total = counts.agg(n_rows).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("kind"), no_taxon, "n_rows")
    return taxa.unionByName(kinds).unionByName(total)


def taxon_hit_summary(hits: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Counts that describe each query species' hits (valid hits, before repair)."""

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    same = F.col("query_taxon_id") == F.col("subject_taxon_id")
    return hits.groupBy("query_taxon_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hits"),
        n(F.col("query_id") == F.col("subject_id")).alias("n_self"),
        n(same).alias("n_same_taxon"),
        n(~same).alias("n_foreign"),
        n(is_zero_evalue()).alias("n_zero"),
        n(is_significant(cutoffs)).alias("n_significant"),
        F.count_distinct("query_id").cast("bigint").alias("n_queries"),
    )


def sequences_without_pairs(hits: DataFrame, rows: DataFrame) -> DataFrame:
    """Ids of valid hits that end no ortholog, in-paralog or co-ortholog pair."""
    ids = (
        hits.select(F.col("query_id").alias("sequence_id"), F.col("query_taxon_id").alias("taxon_id"))
        .unionByName(hits.select(F.col("subject_id").alias("sequence_id"), F.col("subject_taxon_id").alias("taxon_id")))
        .groupBy("sequence_id")
        .agg(F.min("taxon_id").alias("taxon_id"))
    )
    paired = pair_kinds_only(rows).select(
        F.explode(F.array("sequence_id_a", "sequence_id_b")).alias("sequence_id")
    )
    return ids.join(paired, "sequence_id", "left_anti")


def groups_per_ancestor(report: DataFrame) -> DataFrame:
    """Groups and sequences per ancestor clade over multi-species groups with status ok."""
    return (
        report.where((F.col("n_taxa") >= 2) & (F.col("status") == "ok"))
        .groupBy("ancestor_id")
        .agg(
            F.first("ancestor_name", ignorenulls=True).alias("ancestor_name"),
            F.count(F.lit(1)).cast("bigint").alias("n_groups"),
            F.sum("n_sequences").cast("bigint").alias("n_sequences"),
        )
    )


def phylostrata_per_taxon(report: DataFrame, composition: DataFrame) -> DataFrame:
    """Per (species, ancestor clade): groups holding the species and its sequences in them."""
    ancestors = report.where(F.col("ancestor_id").isNotNull()).select("group_id", "ancestor_id")
    return (
        composition.join(ancestors, "group_id")
        .groupBy("taxon_id", "ancestor_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_groups"),
            F.sum("n_sequences").cast("bigint").alias("n_sequences"),
        )
    )


def _readable_members(members: DataFrame) -> DataFrame:
    return members.where(F.col("taxon_id").isNotNull()).select("group_id", "sequence_id").distinct()


def _pairs_in_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` with each group that holds both of their sequences."""
    first = members.withColumnRenamed("sequence_id", "sequence_id_a")
    second = members.withColumnRenamed("sequence_id", "sequence_id_b")
    return pairs.join(first, "sequence_id_a").join(second, ["group_id", "sequence_id_b"], "left_semi")


def group_pair_support(groups: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """Member pairs of each group that an inferred pair supports.

    Pairs are looked up from the pair side: each inferred pair is joined to
    the groups holding its first sequence, then kept where the group also
    holds the second. The work grows with the inferred pairs times the groups
    a sequence belongs to, never with the square of a group's size. Repeated pairs are
    dropped where the first join wants them, so that they travel once for both.
    """
    distinct_members = _readable_members(members)
    sizes = distinct_members.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pair_kinds_only(rows).select("sequence_id_a", "sequence_id_b").repartition("sequence_id_a").distinct()
    supported = _pairs_in_groups(pairs, distinct_members).groupBy("group_id").agg(F.count(F.lit(1)).alias("_supported"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        groups.select("group_id")
        .join(sizes, "group_id", "left")
        .join(supported, "group_id", "left")
        .select(
            "group_id",
            n.alias("n_members"),
            (n * (n - 1) / 2).cast("bigint").alias("n_possible"),
            F.coalesce(F.col("_supported"), F.lit(0)).cast("bigint").alias("n_supported"),
        )
    )


def group_pair_support_by_kind(groups: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """Member pairs of each group that an ortholog, in-paralog or co-ortholog pair supports."""
    pairs = pair_kinds_only(rows).select("kind", "sequence_id_a", "sequence_id_b").repartition("sequence_id_a").distinct()
    counts = (
        _pairs_in_groups(pairs, _readable_members(members))
        .groupBy("group_id")
        .agg(*(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PAIR_KINDS))
    )
    return (
        groups.select("group_id")
        .join(counts, "group_id", "left")
        .select("group_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in PAIR_KINDS))
    )


def approx_distinct_queries_per_taxon(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct query ids per query species."""
    return hits.groupBy("query_taxon_id").agg(
        F.approx_count_distinct("query_id", rsd).cast("bigint").alias("n_queries_est")
    )


def heavy_query_taxa(hits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Species that are the query of at least ``min_share`` of all hit rows.

    A per-species count is a map-side combined aggregate whose shuffle holds
    one row per species and task, so it is already cheap; the total comes
    from the same counts. The counts are exact, within any tolerance.
    """
    counts = hits.groupBy("query_taxon_id").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("_total"), F.lit(1).alias("_one"))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            "query_taxon_id",
            F.col("n_est").cast("bigint").alias("n_est"),
            (F.col("n_est") / F.col("_total")).alias("share_est"),
        )
        .where(F.col("share_est") >= F.lit(min_share))
    )


def approx_ortholog_score_quantiles(orthologs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ortholog scores per taxon pair."""
    keyed = orthologs.select(
        F.least("taxon_id_a", "taxon_id_b").alias("smaller_tax_id"),
        F.greatest("taxon_id_a", "taxon_id_b").alias("bigger_tax_id"),
        "unnormalized_score",
    )
    q = F.percentile_approx("unnormalized_score", [0.5, 0.9], accuracy)
    return (
        keyed.groupBy("smaller_tax_id", "bigger_tax_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select("smaller_tax_id", "bigger_tax_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def sample_hits(hits: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its values.

    The decision is a pure function of the row and the seed, so a rerun keeps
    the same rows and identical rows are kept or dropped together.
    """
    cols = [
        "query_id",
        "subject_id",
        "query_taxon_id",
        "subject_taxon_id",
        "evalue_mant",
        "evalue_exp",
        "percent_match",
        "run_id",
    ]
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets))
    return hits.select(*cols).where(h < F.lit(int(fraction * buckets)))


def pairs_together(members: DataFrame) -> DataFrame:
    """One row, ``pairs``: how many pairs of sequences share at least one group.

    Sequences in just the same groups are alike, so pairs are counted between such classes. Only
    classes that meet in a group are joined, each two of them once however many groups they share.
    """
    alike = members.groupBy("sequence_id").agg(F.sort_array(F.collect_set("group")).alias("groups"))
    classes = alike.groupBy("groups").agg(F.count(F.lit(1)).alias("n"))
    seats = classes.withColumn("group", F.explode("groups"))
    others = seats.select("group", F.col("groups").alias("other"), F.col("n").alias("m"))
    across = seats.join(others, "group").where("groups < other").select("groups", "other", "n", "m").distinct()
    counts = across.select((F.col("n") * F.col("m")).alias("pairs")).unionByName(
        classes.select(F.expr("n * (n - 1) div 2").alias("pairs"))
    )
    return counts.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"))


def grouping_agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pair-level agreement of two groupings of the same sequences, as one row.

    ``first`` and ``second`` hold ``(sequence_id, group)``; a sequence may sit
    in several groups of a grouping. Only sequences present in both count.
    A pair is together in a grouping when some group holds both ends, and counts once however
    many groups do. No pair is ever emitted: the work grows with the members, not with the
    square of a group.
    """
    a = first.select("sequence_id", F.col("group").alias("_g1")).distinct()
    b = second.select("sequence_id", F.col("group").alias("_g2")).distinct()
    shared = a.select("sequence_id").distinct().join(b.select("sequence_id").distinct(), "sequence_id")
    a = a.join(shared, "sequence_id", "left_semi")
    b = b.join(shared, "sequence_id", "left_semi")
    # Two sequences are together in both groupings if they share a group of the one and a group of the other.
    crossed = a.join(b, "sequence_id").select("sequence_id", F.struct("_g1", "_g2").alias("group"))
    pairs_a = pairs_together(a.withColumnRenamed("_g1", "group")).withColumnRenamed("pairs", "pairs_first")
    pairs_b = pairs_together(b.withColumnRenamed("_g2", "group")).withColumnRenamed("pairs", "pairs_second")
    both = pairs_together(crossed).withColumnRenamed("pairs", "pairs_both")
    n_shared = shared.agg(F.count(F.lit(1)).cast("bigint").alias("n_sequences"))
    row = n_shared.withColumn("_one", F.lit(1))
    for part in (pairs_a, pairs_b, both):
        row = row.join(F.broadcast(part.withColumn("_one", F.lit(1))), "_one")
    return row.select(
        "n_sequences",
        "pairs_first",
        "pairs_second",
        "pairs_both",
        F.try_divide(F.col("pairs_both"), F.col("pairs_first")).alias("precision"),
        F.try_divide(F.col("pairs_both"), F.col("pairs_second")).alias("recall"),
    )


def hit_count_cube(hits: DataFrame, min_exp: int | None, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Hit rows and distinct queries by query species, subject species and significance, with every subtotal.

    All rows count; ``significant`` is NULL for invalid ones. ``min_exp`` is the least exponent, by which
    zero e-values are repaired. ``level`` tells the NULL of a dimension that a row sums over from one in
    the data: it adds 4, 2 and 1 for the three dimensions in turn. One pass over the hits counts
    them per query, and every level sums these counts by itself, so that no task holds the
    queries of all levels at once.
    """
    # Validity is that of the row as it came, before the repair.
    rows = repair_zero_evalues_with(hits.withColumn("_invalid", invalid_reason()), min_exp).select(
        "query_taxon_id",
        "subject_taxon_id",
        "query_id",
        F.when(F.col("_invalid").isNull(), is_significant(cutoffs)).alias("significant"),
    )
    dimensions = ["query_taxon_id", "subject_taxon_id", "significant"]
    # With all rows of a query in one partition, no level shuffles more than its sums.
    per_query = rows.repartition("query_id").groupBy(*dimensions, "query_id").agg(F.count(F.lit(1)).alias("n_hits")).checkpoint()

    def counted(level: int) -> DataFrame:
        kept = [d for bit, d in zip((4, 2, 1), dimensions) if not level & bit]
        queries = per_query.groupBy(*kept, "query_id").agg(F.sum("n_hits").alias("n_hits"))
        counts = queries.groupBy(*kept).agg(F.sum("n_hits").alias("n_hits"), F.count("query_id").alias("n_queries"))
        summed_over = {d: F.lit(None).cast(rows.schema[d].dataType) for d in dimensions if d not in kept}
        # Without hits there is no total either.
        return counts.where("n_hits IS NOT NULL").withColumns({"level": F.lit(level), **summed_over})

    columns = ["level", *dimensions, "n_hits", "n_queries"]
    return reduce(DataFrame.unionByName, (counted(level).select(*columns) for level in range(8)))
