"""Comparing two releases of the gene groups: which group carries on which, and under what label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_groups(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_group_id, new_group_id, n_shared`` of groups that are each other's partner.

    A group's partner is the one of the other release that shares most members with it; ties go to
    the least id. ``old`` and ``new`` have one row per group and member.
    """
    shared = (
        old.select("sequence_id", F.col("group_id").alias("old_group_id"))
        .join(new.select("sequence_id", F.col("group_id").alias("new_group_id")), "sequence_id")
        .groupBy("old_group_id", "new_group_id")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )

    def partners(side: str, other: str) -> DataFrame:
        first = F.min(F.struct((-F.col("n_shared")).alias("_fewer"), other))
        return shared.groupBy(side).agg(first[other].alias(other))

    both = ["old_group_id", "new_group_id"]
    return shared.join(partners(*both), both, "left_semi").join(partners(*reversed(both)), both, "left_semi")


def release_changes(old: DataFrame, old_lca: DataFrame, new: DataFrame, new_lca: DataFrame) -> DataFrame:
    """One row per match and per unmatched group of either release, with sizes and ancestors.

    ``old_lca`` and ``new_lca`` list every group, those without members included.
    """

    def described(members: DataFrame, lca: DataFrame, side: str) -> DataFrame:
        sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
        return lca.join(sizes, "group_id", "left").select(
            F.col("group_id").alias(f"{side}_group_id"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias(f"n_{side}"),
            F.col("ancestor_id").alias(f"{side}_ancestor_id"),
        )

    matches, after = matched_groups(old, new), described(new, new_lca, "new")
    carried = described(old, old_lca, "old").join(matches.join(after, "new_group_id"), "old_group_id", "left")
    added = after.join(matches, "new_group_id", "left_anti")
    return carried.unionByName(added, allowMissingColumns=True).select(
        "old_group_id",
        "new_group_id",
        "n_old",
        "n_new",
        F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
        "old_ancestor_id",
        "new_ancestor_id",
    )


def release_lines(new: DataFrame, changes: DataFrame) -> DataFrame:
    """Text lines of the new groups, label first; a group that carries on an old one keeps its label."""
    labels = changes.where("new_group_id IS NOT NULL").select(
        F.col("new_group_id").alias("group_id"), F.coalesce("old_group_id", "new_group_id").alias("label")
    )
    line = F.concat_ws(" ", "label", F.sort_array(F.collect_list("sequence_id")))
    return new.join(labels, "group_id").groupBy("label").agg(line.alias("line")).select("line")
