"""Gene groups: members, composition, outliers, sizes, coverage and ancestors.

Groups come from :func:`orthoplex.sources.groups.read_groups`. Every group
keeps a row through every step (empty, malformed and unknown-taxon groups
included), so the joins run outward from the list of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.ids import member_taxon


def group_members(groups: DataFrame) -> DataFrame:
    """One row per member token; a group without members gives one NULL row."""
    exploded = groups.select("group_id", F.posexplode_outer("members").alias("pos", "sequence_id"))
    return exploded.select(
        "group_id",
        F.col("pos").cast("int").alias("pos"),
        "sequence_id",
        member_taxon("sequence_id").alias("taxon_id"),
    )


def group_composition(members: DataFrame) -> DataFrame:
    """Sequences per (group, taxon); repeats count again, malformed tokens never."""
    return (
        members.where(F.col("taxon_id").isNotNull())
        .groupBy("group_id", "taxon_id")
        .agg(F.count(F.lit(1)).alias("n_sequences"))
    )


def drop_outlier_taxa(composition: DataFrame, threshold: int = 10) -> DataFrame:
    """Drop a lone sequence's taxon from a two-taxon group the other taxon dominates.

    The row goes when its group has exactly two taxa, its count is 1, and the
    other count is above 1 and at least ``threshold``. Group statistics are a
    group-by joined back, not a window, so a huge group is pre-aggregated.
    """
    stats = composition.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("_n_taxa"), F.max("n_sequences").alias("_max")
    )
    drop = (
        (F.col("_n_taxa") == 2)
        & (F.col("n_sequences") == 1)
        & (F.col("_max") > 1)
        & (F.col("_max") >= F.lit(threshold))
    )
    return composition.join(stats, "group_id").where(~drop).select("group_id", "taxon_id", "n_sequences")


def group_sizes(groups: DataFrame, composition: DataFrame) -> DataFrame:
    """Taxa and sequences of every group; 0 and 0 without a well-formed member."""
    sizes = composition.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_taxa"), F.sum("n_sequences").alias("n_sequences")
    )
    return groups.select("group_id").join(sizes, "group_id", "left").select(
        "group_id",
        F.coalesce("n_taxa", F.lit(0)).cast("bigint").alias("n_taxa"),
        F.coalesce("n_sequences", F.lit(0)).cast("bigint").alias("n_sequences"),
    )


def clade_coverage(composition: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per (group, clade): distinct taxa at or under the clade and the farthest distance.

    Composition rows are already one per (group, taxon), so a plain count is a
    count of distinct taxa. Unknown taxa have no lineage and add nothing.
    """
    return (
        composition.select("group_id", "taxon_id")
        .join(lineage, "taxon_id")
        .groupBy("group_id", F.col("ancestor_id").alias("clade_id"))
        .agg(
            F.count(F.lit(1)).alias("n_taxa_under"),
            F.max("distance").cast("int").alias("max_distance"),
        )
    )


def last_common_ancestor(
    groups: DataFrame, composition: DataFrame, coverage: DataFrame, nodes: DataFrame
) -> DataFrame:
    """The last common ancestor of each group's taxa, with a status.

    With one taxon the answer is that taxon, even if unknown. With several it
    is the covering clade with the least farthest distance: the common
    ancestors of a set of taxa form one chain, and going up that chain the
    farthest distance strictly grows, so the nearest covering node is unique.
    """
    known = nodes.select(F.col("tax_id").alias("taxon_id"), F.lit(1).alias("_known"))
    stats = (
        composition.join(known, "taxon_id", "left")
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("_n_taxa"),
            F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("_unknown"),
            F.min("taxon_id").alias("_some_taxon"),
        )
    )
    sizes = coverage.join(stats.select("group_id", "_n_taxa"), "group_id")
    covering = (
        sizes.where(F.col("n_taxa_under") == F.col("_n_taxa"))
        .groupBy("group_id")
        .agg(F.min_by("clade_id", "max_distance").alias("_lca"))
    )
    joined = groups.select("group_id").join(stats, "group_id", "left").join(covering, "group_id", "left")
    n_taxa = F.coalesce(F.col("_n_taxa"), F.lit(0))
    unknown = F.coalesce(F.col("_unknown"), F.lit(0)) > 0
    ancestor = (
        F.when(n_taxa == 0, F.lit(None).cast("bigint"))
        .when(n_taxa == 1, F.col("_some_taxon"))
        .when(unknown, F.lit(None).cast("bigint"))
        .otherwise(F.col("_lca"))
    )
    status = (
        F.when(n_taxa == 0, "empty")
        .when(unknown, "unknown_taxon")
        .when(ancestor.isNull(), "disconnected")
        .otherwise("ok")
    )
    return joined.select("group_id", ancestor.alias("ancestor_id"), status.alias("status"))


def named_ancestors(lca: DataFrame, sizes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each group's ancestor with its stored name and the group's sizes."""
    names = nodes.select(F.col("tax_id").alias("ancestor_id"), F.col("tax_name").alias("ancestor_name"))
    return (
        lca.join(sizes, "group_id")
        .join(names, "ancestor_id", "left")
        .select("group_id", "ancestor_id", "ancestor_name", "n_taxa", "n_sequences", "status")
    )


def clade_panel(named: DataFrame, coverage: DataFrame, nodes: DataFrame, panels: DataFrame) -> DataFrame:
    """Coverage of each listed subclade for groups whose ancestor has a panel.

    Counts are distinct taxa of the group under the clade, 0 when none.
    """
    panel_rows = panels.select("ancestor_id", "pos", "clade_id").distinct()
    names = nodes.select(F.col("tax_id").alias("clade_id"), F.col("tax_name").alias("clade_name"))
    return (
        named.where(F.col("n_taxa") >= 2)
        .select("group_id", "ancestor_id")
        .join(panel_rows, "ancestor_id")
        .join(coverage.select("group_id", "clade_id", "n_taxa_under"), ["group_id", "clade_id"], "left")
        .join(names, "clade_id", "left")
        .select(
            "group_id",
            F.col("pos").cast("int").alias("pos"),
            "clade_id",
            "clade_name",
            F.coalesce("n_taxa_under", F.lit(0)).cast("bigint").alias("n_taxa_under"),
        )
    )
