"""Jobs that summarize hits, search runs, pair tables and ancestor reports.

Jobs that read inferred pairs run the staged pair inference first, so they
read its written tables rather than one plan that re-derives every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoplex.operators import groups as g
from orthoplex.operators import runs as rn
from orthoplex.operators import summaries as sm
from orthoplex.operators.hits import min_nonzero_exponent
from orthoplex.plans import ancestors as anc
from orthoplex.plans.group_jobs import MAX_DEPTH, _groups, _inputs
from orthoplex.plans.pair_jobs import _staged, _valid, run_pair_inference
from orthoplex.plans.pairs import pair_rows
from orthoplex.plans.tables import load_hits, load_search_runs
from orthoplex.session import new_job_dir
from orthoplex.sources.pair_tables import read_pair_tables, write_tables


def _pair_rows(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    return pair_rows(_staged(spark, tables_dir, job).run())


def pair_counts_by_taxon_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.pair_counts_by_taxon_pair(_pair_rows(spark, tables_dir, "pair_counts_by_taxon_pair"))


def pair_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.pair_count_rollup(_pair_rows(spark, tables_dir, "pair_count_rollup"))


def taxon_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.taxon_hit_summary(_valid(spark, tables_dir))


def hit_count_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = min_nonzero_exponent(_valid(spark, tables_dir)).first()["min_evalue_exp"]
    return sm.hit_count_cube(load_hits(spark, tables_dir), base)


def sequences_without_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _pair_rows(spark, tables_dir, "sequences_without_pairs")
    return sm.sequences_without_pairs(_valid(spark, tables_dir), rows)


def group_pair_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _pair_rows(spark, tables_dir, "group_pair_support")
    groups = _groups(spark, tables_dir)
    return sm.group_pair_support(groups, g.group_members(groups), rows)


def group_pair_support_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _pair_rows(spark, tables_dir, "group_pair_support_by_kind")
    groups = _groups(spark, tables_dir)
    return sm.group_pair_support_by_kind(groups, g.group_members(groups), rows)


def _report(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, anc.AncestorInputs]:
    inputs = _inputs(spark, tables_dir)
    path = f"{new_job_dir(spark, job)}/report"
    anc.ancestor_report(inputs, MAX_DEPTH).write.parquet(path)
    return spark.read.parquet(path), inputs


def groups_per_ancestor(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _ = _report(spark, tables_dir, "groups_per_ancestor")
    return sm.groups_per_ancestor(report)


def phylostrata_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, inputs = _report(spark, tables_dir, "phylostrata_per_taxon")
    return sm.phylostrata_per_taxon(report, inputs.composition)


def approx_distinct_queries_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.approx_distinct_queries_per_taxon(_valid(spark, tables_dir))


def approx_heavy_query_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.heavy_query_taxa(_valid(spark, tables_dir))


def approx_ortholog_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    orth = _staged(spark, tables_dir, "approx_ortholog_score_quantiles").orthologs()
    return sm.approx_ortholog_score_quantiles(orth)


def sample_hits_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.sample_hits(_valid(spark, tables_dir))


def latest_run_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.latest_run_hits(_valid(spark, tables_dir), load_search_runs(spark, tables_dir))


def run_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.run_duplicate_report(load_hits(spark, tables_dir), load_search_runs(spark, tables_dir))


def infer_pairs_latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair inference over the chosen run of each species only.

    Validation runs first, then the run filter, so the inference stages see
    exactly the rows of :func:`latest_run_hits`; their repair base, best hits
    and means are all computed over those rows.
    """
    chosen = latest_run_hits(spark, tables_dir)
    return run_pair_inference(spark, chosen, new_job_dir(spark, "infer_pairs_latest_runs"))


def write_pair_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four pair tables as headed tab-separated folders and read them back."""
    tables = _staged(spark, tables_dir, "write_pair_tables").run()
    prefix = f"{new_job_dir(spark, 'write_pair_tables')}/tables"
    write_tables(tables, prefix)
    return read_pair_tables(spark, prefix)
