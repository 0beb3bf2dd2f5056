"""Jobs over the inferred pair graph and the taxonomy of pair species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators import graph as gr
from orthoplex.operators import labels as lb
from orthoplex.operators import taxonomy as tx
from orthoplex.plans.summary_jobs import _pair_rows
from orthoplex.plans.pair_jobs import _staged
from orthoplex.plans.closures import stored_closure
from orthoplex.plans.tables import load_curated_pairs, load_taxonomy_rows, table_path
from orthoplex.session import new_job_dir, written


def pair_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of all ortholog, in-paralog and co-ortholog pairs."""
    rows = _pair_rows(spark, tables_dir, "pair_graph_components")
    return gr.component_table(gr.connected_components(gr.pair_edges(rows).where("src < dst")))


def markov_cluster_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene groups from Markov clustering of the weighted pair graph.

    One row per sequence of the pair graph with its ``group_id`` (the least
    sequence id of its cluster) and the cluster's size.
    """
    rows = _pair_rows(spark, tables_dir, "markov_cluster_groups")
    clusters = gr.markov_clusters(gr.pair_edges(rows).where("src < dst"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return clusters.join(sizes, "cluster_id").select(
        F.col("vertex").alias("sequence_id"), F.col("cluster_id").alias("group_id"), "group_size"
    )


def ortholog_pair_lca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unordered species pair with orthologs: their last common ancestor, count and mean score."""
    orth = _staged(spark, tables_dir, "ortholog_pair_lca").orthologs()
    nodes = tx.clean_taxonomy(load_taxonomy_rows(spark, tables_dir)).nodes
    closure = stored_closure(spark, table_path(tables_dir, "taxonomy"), nodes)
    return tx.pair_last_common_ancestor(orth, closure.ancestors)


def curated_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred orthology against curated labels, per kind of evidence."""
    rows = _pair_rows(spark, tables_dir, "curated_label_agreement")
    return lb.curated_label_agreement(load_curated_pairs(spark, tables_dir), rows)


def orthogroup_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well Markov groups of the pair graph agree with the clustering groups, over pairs.

    ``precision`` is the share of same-Markov-group pairs that also share a
    clustering group, ``recall`` the share of same-clustering-group pairs that
    also share a Markov group; both over sequences present in both groupings.
    """
    from orthoplex.operators.groups import group_members
    from orthoplex.operators.summaries import grouping_agreement
    from orthoplex.plans.group_jobs import _groups

    # The agreement reads the groups several times.
    markov = written(
        markov_cluster_groups(spark, tables_dir).select("sequence_id", F.col("group_id").alias("group")),
        f"{new_job_dir(spark, 'orthogroup_agreement')}/markov_groups",
    )
    members = (
        group_members(_groups(spark, tables_dir))
        .where(F.col("taxon_id").isNotNull())
        .select("sequence_id", F.col("group_id").alias("group"))
    )
    return grouping_agreement(markov, members)
