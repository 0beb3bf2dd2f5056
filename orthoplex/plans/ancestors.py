"""The ancestor report: group lines and a taxonomy to one nested row per group.

Steps: parse the lines (repeated labels set aside), explode members and count
sequences per taxon, optionally drop lone outlier taxa, climb the taxonomy
once for all taxa in use, reduce the coverage per group to its last common
ancestor, and nest the clade panel and the composition into arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthoplex.operators import groups as g
from orthoplex.operators.taxonomy import Closure, ancestor_closure, clean_taxonomy, taxon_lineage
from orthoplex.session import written
from orthoplex.sources.groups import read_groups


@dataclass
class AncestorInputs:
    """Everything the report is computed from, derived once."""

    groups: DataFrame
    composition: DataFrame
    nodes: DataFrame
    closure: Closure
    panels: DataFrame


def prepare(
    lines: DataFrame,
    taxonomy_rows: DataFrame,
    panels: DataFrame,
    outlier_threshold: int | None = None,
    closure: Closure | None = None,
    folder: str | None = None,
) -> AncestorInputs:
    """Parse groups, count members and build the taxonomy closure.

    With a ``folder``, the groups and their composition are written there, so that the many
    steps that read them do not parse the lines again.
    """
    groups = read_groups(lines)
    if folder is not None:
        groups = written(groups, f"{folder}/groups")
    composition = g.group_composition(g.group_members(groups))
    if outlier_threshold is not None:
        composition = g.drop_outlier_taxa(composition, outlier_threshold)
    if folder is not None:
        composition = written(composition, f"{folder}/composition")
    nodes = clean_taxonomy(taxonomy_rows).nodes
    if closure is None:
        closure = ancestor_closure(nodes)
    return AncestorInputs(groups, composition, nodes, closure, panels)


@dataclass
class AncestorTables:
    """Intermediate tables of the report, for queries that stop part way."""

    sizes: DataFrame
    lineage: DataFrame
    coverage: DataFrame
    lca: DataFrame
    named: DataFrame
    panel: DataFrame


def ancestor_tables(inputs: AncestorInputs, max_depth: int = 100) -> AncestorTables:
    sizes = g.group_sizes(inputs.groups, inputs.composition)
    lineage = taxon_lineage(inputs.composition, inputs.nodes, inputs.closure, max_depth)
    coverage = g.clade_coverage(inputs.composition, lineage)
    lca = g.last_common_ancestor(inputs.groups, inputs.composition, coverage, inputs.nodes)
    named = g.named_ancestors(lca, sizes, inputs.nodes)
    panel = g.clade_panel(named, coverage, inputs.nodes, inputs.panels)
    return AncestorTables(sizes, lineage, coverage, lca, named, panel)


def ancestor_report(inputs: AncestorInputs, max_depth: int = 100) -> DataFrame:
    """One row per group: ancestor, sizes, status, panel and composition arrays.

    Arrays are gathered per group after aggregation: a panel has at most the
    listed subclades, a composition at most one entry per species.
    """
    t = ancestor_tables(inputs, max_depth)
    panel = t.panel.groupBy("group_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("pos", "clade_id", "clade_name", "n_taxa_under"))),
            lambda p: F.struct(
                p["clade_id"].alias("clade_id"),
                p["clade_name"].alias("clade_name"),
                p["n_taxa_under"].alias("n_taxa_under"),
            ),
        ).alias("panel")
    )
    composition = inputs.composition.groupBy("group_id").agg(
        F.sort_array(F.collect_list(F.struct("taxon_id", "n_sequences"))).alias("composition")
    )
    empty_panel = F.array().cast("array<struct<clade_id:bigint,clade_name:string,n_taxa_under:bigint>>")
    empty_comp = F.array().cast("array<struct<taxon_id:bigint,n_sequences:bigint>>")
    return (
        t.named.join(panel, "group_id", "left")
        .join(composition, "group_id", "left")
        .select(
            "group_id",
            "ancestor_id",
            "ancestor_name",
            "n_taxa",
            "n_sequences",
            "status",
            F.coalesce("panel", empty_panel).alias("panel"),
            F.coalesce("composition", empty_comp).alias("composition"),
        )
    )


def report_lines(report: DataFrame) -> DataFrame:
    """Render report rows as tab-separated text lines, ``(group_id, line)``.

    One taxon: label, taxon, name, 1, taxon, count. None: label and
    ``Sum: 0``. Several: label, ancestor, name, number of taxa, the (clade
    name, count) pairs of the panel with 0 written empty, the (taxon, count)
    pairs by taxon id, and ``Sum: N``. NULLs print as empty fields, so field
    positions never shift.
    """

    def text(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    first = F.get("composition", 0)
    single = F.array(
        text(F.col("group_id")),
        text(first["taxon_id"]),
        text(F.col("ancestor_name")),
        F.lit("1"),
        text(first["taxon_id"]),
        text(first["n_sequences"]),
    )
    empty = F.array(text(F.col("group_id")), F.lit("Sum: 0"))
    panel_fields = F.flatten(
        F.transform(
            "panel",
            lambda p: F.array(
                text(p["clade_name"]),
                F.when(p["n_taxa_under"] == 0, F.lit("")).otherwise(text(p["n_taxa_under"])),
            ),
        )
    )
    comp_fields = F.flatten(
        F.transform("composition", lambda c: F.array(text(c["taxon_id"]), text(c["n_sequences"])))
    )
    several = F.concat(
        F.array(
            text(F.col("group_id")),
            text(F.col("ancestor_id")),
            text(F.col("ancestor_name")),
            text(F.col("n_taxa")),
        ),
        panel_fields,
        comp_fields,
        F.array(F.concat(F.lit("Sum: "), text(F.col("n_sequences")))),
    )
    fields = F.when(F.col("n_taxa") == 0, empty).when(F.col("n_taxa") == 1, single).otherwise(several)
    return report.select("group_id", F.array_join(fields, "\t").alias("line"))
