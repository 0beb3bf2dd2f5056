"""Group, taxonomy and ancestor-report jobs over a dataset folder.

One function per query, each taking a session and the folder of input tables.
The taxonomy closure is built once per taxonomy file and stored; report jobs
that must persist output write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orthoplex.operators import clades as cl
from orthoplex.operators import groups as g
from orthoplex.operators import taxonomy as tx
from orthoplex.plans import ancestors as anc
from orthoplex.plans.closures import stored_closure
from orthoplex.plans.tables import load_clade_panels, load_group_lines, load_taxonomy_rows, table_path
from orthoplex.session import new_job_dir
from orthoplex.sources import groups as group_source

OUTLIER_THRESHOLD = 10
MAX_DEPTH = 100


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_source.read_groups(load_group_lines(spark, tables_dir))


def _composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.group_composition(g.group_members(_groups(spark, tables_dir)))


def _nodes_and_closure(spark: SparkSession, tables_dir: str):
    nodes = tx.clean_taxonomy(load_taxonomy_rows(spark, tables_dir)).nodes
    return nodes, stored_closure(spark, table_path(tables_dir, "taxonomy"), nodes)


def _inputs(spark: SparkSession, tables_dir: str, outlier_threshold: int | None = None) -> anc.AncestorInputs:
    _, closure = _nodes_and_closure(spark, tables_dir)
    return anc.prepare(
        load_group_lines(spark, tables_dir),
        load_taxonomy_rows(spark, tables_dir),
        load_clade_panels(spark, tables_dir),
        outlier_threshold,
        closure,
        new_job_dir(spark, "parsed_groups"),
    )


def read_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with their member tokens; lines of repeated labels are written aside."""
    lines = load_group_lines(spark, tables_dir)
    group_source.repeated_label_lines(lines).write.parquet(
        f"{new_job_dir(spark, 'read_groups')}/repeated_labels"
    )
    return group_source.read_groups(lines)


def group_line_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_source.group_line_problems(load_group_lines(spark, tables_dir))


def group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.group_members(_groups(spark, tables_dir))


def group_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _composition(spark, tables_dir)


def drop_outlier_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.drop_outlier_taxa(_composition(spark, tables_dir), OUTLIER_THRESHOLD)


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = _groups(spark, tables_dir)
    return g.group_sizes(groups, g.group_composition(g.group_members(groups)))


def top_groups_by_size(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` largest groups by sequences, then taxa, then label as text.

    ``orderBy(...).limit(n)`` plans as a top-k that keeps n rows per task and
    merges them, so no task ever holds more than n candidates per partition.
    The ranks are numbered over those n rows only, so the single-partition
    window below never sees more than n rows.
    """
    top = (
        group_sizes(spark, tables_dir)
        .orderBy(F.col("n_sequences").desc(), F.col("n_taxa").desc(), F.col("group_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("n_sequences").desc(), F.col("n_taxa").desc(), F.col("group_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "group_id", "n_taxa", "n_sequences")


def read_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean taxonomy nodes; ids with conflicting rows are written aside."""
    clean = tx.clean_taxonomy(load_taxonomy_rows(spark, tables_dir))
    clean.conflicts.write.parquet(f"{new_job_dir(spark, 'read_taxonomy')}/conflicting_ids")
    return clean.nodes


def taxonomy_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = tx.clean_taxonomy(load_taxonomy_rows(spark, tables_dir))
    return tx.taxonomy_problems(clean, stored_closure(spark, table_path(tables_dir, "taxonomy"), clean.nodes))


def taxonomy_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, closure = _nodes_and_closure(spark, tables_dir)
    return tx.node_roots(nodes, closure)


def clade_species_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, closure = _nodes_and_closure(spark, tables_dir)
    return tx.clade_species_counts(nodes, closure)


def taxon_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return tx.taxon_lineage(inputs.composition, inputs.nodes, inputs.closure, MAX_DEPTH)


def clade_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anc.ancestor_tables(_inputs(spark, tables_dir), MAX_DEPTH).coverage


def last_common_ancestor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anc.ancestor_tables(_inputs(spark, tables_dir), MAX_DEPTH).lca


def named_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anc.ancestor_tables(_inputs(spark, tables_dir), MAX_DEPTH).named


def clade_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anc.ancestor_tables(_inputs(spark, tables_dir), MAX_DEPTH).panel


def clade_marker_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every clade, the groups that nearly all of its species hold as a single copy."""
    inputs = _inputs(spark, tables_dir)
    lineage = tx.taxon_lineage(inputs.composition, inputs.nodes, inputs.closure, MAX_DEPTH)
    return cl.clade_marker_groups(inputs.composition, lineage, inputs.nodes)


def gene_gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups gained, lost and present at every clade of the species tree."""
    inputs = _inputs(spark, tables_dir)
    t = anc.ancestor_tables(inputs, MAX_DEPTH)
    return cl.gene_gain_loss(t.lca, t.coverage, t.lineage, inputs.nodes, inputs.closure.ancestors)


def ancestor_raising_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the one species that alone lifts the group's ancestor up the tree."""
    inputs = _inputs(spark, tables_dir)
    t = anc.ancestor_tables(inputs, MAX_DEPTH)
    return cl.ancestor_raising_species(t.named, inputs.composition, t.coverage, t.lineage, inputs.closure.ancestors)


def _written_report(spark: SparkSession, tables_dir: str, job: str, threshold: int | None) -> DataFrame:
    report = anc.ancestor_report(_inputs(spark, tables_dir, threshold), MAX_DEPTH)
    path = f"{new_job_dir(spark, job)}/report"
    report.write.parquet(path)
    return spark.read.parquet(path)


def ancestor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ancestor job, written as Parquet and read back."""
    return _written_report(spark, tables_dir, "ancestor_report", None)


def ancestor_report_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ancestor report after dropping lone outlier taxa (threshold 10)."""
    return _written_report(spark, tables_dir, "ancestor_report_filtered", OUTLIER_THRESHOLD)


def write_ancestor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines written as a text folder, read back as ``(group_id, line)``."""
    report = anc.ancestor_report(_inputs(spark, tables_dir), MAX_DEPTH)
    path = f"{new_job_dir(spark, 'write_ancestor_report')}/lines"
    anc.report_lines(report).select("line").write.text(path)
    return spark.read.text(path).select(
        F.substring_index("value", "\t", 1).alias("group_id"), F.col("value").alias("line")
    )
