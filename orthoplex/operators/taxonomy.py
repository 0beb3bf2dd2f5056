"""Taxonomy: clean nodes, structural faults and the ancestor closure.

The closure (every ancestor of every node with its distance) is built by
pointer doubling: round k knows, for each node, all ancestors closer than 2^k
and the ancestor exactly 2^k steps up, and one join of each doubles both. A
tree of depth D needs about log2(D) rounds instead of D parent-by-parent
joins. Each round is checkpointed to the shared checkpoint folder, so the plan
stays one round deep and a lost executor does not replay earlier rounds.

A root is a node whose parent is itself, NULL, or not a node. Cycles never
reach a root; a node is known to be on a cycle once its own id shows up among
its ancestors, and chains that run into a known cycle stop being doubled, so
the rounds end once every chain has either reached its root or a cycle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CleanTaxonomy:
    """Nodes kept by :func:`clean_taxonomy` and the ids set aside."""

    nodes: DataFrame
    conflicts: DataFrame


def clean_taxonomy(rows: DataFrame) -> CleanTaxonomy:
    """One row per id whose rows all agree; ids with differing rows set aside.

    Exact repeats collapse (NULLs compare equal); values are kept exactly as
    stored, names untrimmed.
    """
    distinct_rows = rows.select("tax_id", "parent_id", "rank", "tax_name").distinct()
    variants = distinct_rows.groupBy("tax_id").agg(F.count(F.lit(1)).alias("_variants"))
    single = variants.where(F.col("_variants") == 1).select("tax_id")
    nodes = distinct_rows.join(single, "tax_id", "left_semi")
    conflicts = variants.where(F.col("_variants") > 1).select("tax_id")
    return CleanTaxonomy(nodes, conflicts)


def parent_steps(nodes: DataFrame) -> DataFrame:
    """Edges (tax_id -> parent_id) of nodes that are not roots."""
    parents = nodes.select(F.col("tax_id").alias("parent_id"))
    return (
        nodes.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("tax_id")))
        .select("tax_id", "parent_id")
        .join(parents, "parent_id", "left_semi")
    )


def root_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes whose parent is itself, NULL or not a node."""
    return nodes.select("tax_id").join(parent_steps(nodes).select("tax_id"), "tax_id", "left_anti")


@dataclass(frozen=True)
class Closure:
    """Ancestors of every node, and the nodes found on a cycle.

    ``ancestors`` has ``(tax_id, ancestor_id, distance)`` with the node itself
    at distance 0. For a node whose chain reaches a root the rows are exactly
    its chain, root included. For a node on or above a cycle they are the
    nodes reached before the chain closed on itself, each at its least
    distance.
    """

    ancestors: DataFrame
    cyclic: DataFrame
    rounds: int


_CLOSURE, _JUMP, _CYCLE = "closure", "jump", "cycle"


def _state(kind: str, df: DataFrame, ancestor: str | None, distance) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        "tax_id",
        (F.col(ancestor) if ancestor else F.lit(None)).cast("bigint").alias("ancestor_id"),
        (distance if distance is not None else F.lit(None)).cast("int").alias("distance"),
    )


def ancestor_closure(nodes: DataFrame, max_rounds: int = 64) -> Closure:
    """Pointer-doubling closure of the parent links of ``nodes``.

    The closure so far, the jump pointers and the nodes known to be on a cycle
    travel together as one tagged state table, checkpointed once per round.
    """
    state = (
        _state(_CLOSURE, nodes, "tax_id", F.lit(0))
        .unionByName(_state(_JUMP, parent_steps(nodes), "parent_id", F.lit(None)))
        .checkpoint()
    )
    step = 1
    rounds = 0

    def part(kind: str) -> DataFrame:
        return state.where(F.col("kind") == kind)

    while rounds < max_rounds and not part(_JUMP).isEmpty():
        rounds += 1
        closure = part(_CLOSURE).select("tax_id", "ancestor_id", "distance")
        jump = part(_JUMP).select("tax_id", F.col("ancestor_id").alias("jump_id"))
        cyclic = part(_CYCLE).select("tax_id")
        # Ancestors 2^k to 2^(k+1) - 1 steps up are those of the node 2^k up.
        reach = closure.select(
            F.col("tax_id").alias("jump_id"), "ancestor_id", (F.col("distance") + step).alias("distance")
        )
        reached = jump.join(reach, "jump_id").select("tax_id", "ancestor_id", "distance")
        extended = (
            closure.unionByName(reached).groupBy("tax_id", "ancestor_id").agg(F.min("distance").alias("distance"))
        )
        # A node that reaches itself again (distance > 0) is on a cycle.
        found = (
            reached.where(F.col("tax_id") == F.col("ancestor_id")).select("tax_id").unionByName(cyclic).distinct()
        )
        doubled = jump.join(
            jump.select(F.col("tax_id").alias("jump_id"), F.col("jump_id").alias("_next")), "jump_id"
        ).select("tax_id", F.col("_next").alias("jump_id"))
        # A chain that has entered a cycle never reaches a root: stop doubling it.
        next_jump = doubled.join(found, "tax_id", "left_anti").join(
            found.withColumnRenamed("tax_id", "jump_id"), "jump_id", "left_anti"
        )
        state = (
            _state(_CLOSURE, extended, "ancestor_id", F.col("distance"))
            .unionByName(_state(_JUMP, next_jump, "jump_id", None))
            .unionByName(_state(_CYCLE, found, None, None))
            .checkpoint()
        )
        step *= 2
    if not part(_JUMP).isEmpty():
        raise RuntimeError(f"taxonomy closure did not finish in {max_rounds} doubling rounds")
    closure = part(_CLOSURE).select("tax_id", "ancestor_id", "distance")
    return Closure(closure, part(_CYCLE).select("tax_id"), rounds)


def node_roots(nodes: DataFrame, closure: Closure) -> DataFrame:
    """Root and depth of every node; NULL for nodes on or above a cycle."""
    roots = root_nodes(nodes).select(F.col("tax_id").alias("ancestor_id"))
    reached = closure.ancestors.join(roots, "ancestor_id").select(
        "tax_id", F.col("ancestor_id").alias("root_id"), F.col("distance").alias("depth")
    )
    return nodes.select("tax_id").join(reached, "tax_id", "left").select(
        "tax_id", "root_id", F.col("depth").cast("int").alias("depth")
    )


def complete_reach(closure: Closure) -> DataFrame:
    """Distinct (tax_id, ancestor_id) reach, with whole cycles for cyclic chains.

    A chain that runs into a cycle reaches every node of that cycle; the
    doubling may stop before it has listed them all, so each cycle node a
    chain reached contributes the rest of its cycle.
    """
    reach = closure.ancestors.select("tax_id", "ancestor_id")
    cycle_nodes = closure.cyclic.select(F.col("tax_id").alias("_cycle_id"))
    via_cycle = (
        reach.join(cycle_nodes, reach["ancestor_id"] == cycle_nodes["_cycle_id"])
        .select("tax_id", "_cycle_id")
        .join(
            reach.select(F.col("tax_id").alias("_cycle_id"), F.col("ancestor_id")),
            "_cycle_id",
        )
        .select("tax_id", "ancestor_id")
    )
    return reach.unionByName(via_cycle).distinct()


def taxonomy_problems(clean: CleanTaxonomy, closure: Closure) -> DataFrame:
    """Structural faults: one row per (tax_id, problem)."""
    nodes = clean.nodes
    kept_ids = nodes.select(F.col("tax_id").alias("parent_id"))
    conflicting = clean.conflicts.select("tax_id", F.lit("conflicting_repeat").alias("problem"))
    null_parent = nodes.where(F.col("parent_id").isNull()).select(
        "tax_id", F.lit("null_parent").alias("problem")
    )
    missing_parent = (
        nodes.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("tax_id")))
        .join(kept_ids, "parent_id", "left_anti")
        .select("tax_id", F.lit("missing_parent").alias("problem"))
    )
    cycle = closure.cyclic.select("tax_id", F.lit("cycle").alias("problem"))
    roots = node_roots(nodes, closure)
    detached = (
        roots.where(F.col("root_id").isNull() | (F.col("root_id") != 1))
        .join(closure.cyclic, "tax_id", "left_anti")
        .select("tax_id", F.lit("detached").alias("problem"))
    )
    return (
        conflicting.unionByName(null_parent)
        .unionByName(missing_parent)
        .unionByName(cycle)
        .unionByName(detached)
    )


def clade_species_counts(nodes: DataFrame, closure: Closure) -> DataFrame:
    """Species nodes at or under every node, following parent chains."""
    species = nodes.where(F.col("rank") == "species").select("tax_id")
    counts = (
        complete_reach(closure)
        .join(species, "tax_id", "left_semi")
        .groupBy(F.col("ancestor_id").alias("tax_id"))
        .agg(F.count(F.lit(1)).alias("n_species"))
    )
    return nodes.select("tax_id").join(counts, "tax_id", "left").select(
        "tax_id", F.coalesce("n_species", F.lit(0)).cast("bigint").alias("n_species")
    )


class LineageTooDeep(RuntimeError):
    """A taxon in use needs more parent steps than allowed to reach a root."""


def taxon_lineage(taxa: DataFrame, nodes: DataFrame, closure: Closure, max_depth: int = 100) -> DataFrame:
    """Ancestors of ``taxa`` (a ``taxon_id`` column) that are nodes, up to their root.

    Fails with :class:`LineageTooDeep` when a taxon in use is on or above a
    cycle, or its root is more than ``max_depth`` steps away.
    """
    in_use = taxa.select(F.col("taxon_id").alias("tax_id")).distinct().join(
        nodes.select("tax_id"), "tax_id", "left_semi"
    )
    roots = node_roots(nodes, closure)
    too_deep = in_use.join(roots, "tax_id").where(
        F.col("root_id").isNull() | (F.col("depth") > max_depth)
    )
    bad = too_deep.limit(1).collect()
    if bad:
        raise LineageTooDeep(
            f"taxon {bad[0]['tax_id']} needs more than {max_depth} parent steps to reach a root"
        )
    return closure.ancestors.join(in_use, "tax_id", "left_semi").select(
        F.col("tax_id").alias("taxon_id"), "ancestor_id", F.col("distance").cast("int").alias("distance")
    )


def pair_last_common_ancestor(orthologs: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Per unordered taxon pair of ``orthologs``: nearest common ancestor, row count, mean score.

    Pairs are aggregated first, so the lineage joins see one row per taxon
    pair. The common ancestors of two nodes form one chain; the nearest is
    the one closest to the first taxon. Unknown taxa have no lineage and get
    a NULL ancestor.
    """
    pairs = (
        orthologs.select(
            F.least("taxon_id_a", "taxon_id_b").alias("smaller_tax_id"),
            F.greatest("taxon_id_a", "taxon_id_b").alias("bigger_tax_id"),
            "unnormalized_score",
        )
        .groupBy("smaller_tax_id", "bigger_tax_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_orthologs"),
            F.avg("unnormalized_score").alias("avg_score"),
        )
    )
    up_small = ancestors.select(
        F.col("tax_id").alias("smaller_tax_id"), "ancestor_id", F.col("distance").alias("_d")
    )
    up_big = ancestors.select(F.col("tax_id").alias("bigger_tax_id"), "ancestor_id")
    common = (
        pairs.select("smaller_tax_id", "bigger_tax_id")
        .join(up_small, "smaller_tax_id")
        .join(up_big, ["bigger_tax_id", "ancestor_id"])
        .groupBy("smaller_tax_id", "bigger_tax_id")
        .agg(F.min_by("ancestor_id", "_d").alias("lca_id"))
    )
    return pairs.join(common, ["smaller_tax_id", "bigger_tax_id"], "left").select(
        "smaller_tax_id", "bigger_tax_id", "lca_id", "n_orthologs", "avg_score"
    )
