"""Both pipelines started from text files instead of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoplex.operators.taxonomy import clean_taxonomy
from orthoplex.plans import ancestors as anc
from orthoplex.plans.closures import stored_closure
from orthoplex.plans.pair_jobs import run_pair_inference
from orthoplex.schemas import DEFAULT_CUTOFFS, Cutoffs
from orthoplex.session import new_job_dir, written
from orthoplex.sources.groups import read_group_text, repeated_label_lines
from orthoplex.sources.hits import read_hits_text
from orthoplex.sources.taxonomy import read_taxonomy_csv


def infer_pairs_from_text(
    spark: SparkSession, hits_path: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Whole pair inference over a tab-separated hit file; invalid lines are written aside."""
    folder = new_job_dir(spark, "infer_pairs_from_text")
    hits = written(read_hits_text(spark, hits_path), f"{folder}/hits")
    return run_pair_inference(spark, hits, folder, cutoffs=cutoffs)


def ancestor_report_from_text(
    spark: SparkSession,
    taxonomy_path: str,
    groups_path: str,
    panels: DataFrame,
    outlier_threshold: int | None = None,
) -> DataFrame:
    """The ancestor report of a text file of groups and a taxonomy CSV file.

    Conflicting taxonomy ids and lines with a repeated label are written next to the report.
    """
    folder = new_job_dir(spark, "ancestor_report_from_text")
    taxonomy = written(read_taxonomy_csv(spark, taxonomy_path), f"{folder}/taxonomy")
    lines = written(read_group_text(spark, groups_path), f"{folder}/lines")
    clean = clean_taxonomy(taxonomy)
    clean.conflicts.write.parquet(f"{folder}/conflicting_ids")
    repeated_label_lines(lines).write.parquet(f"{folder}/repeated_labels")
    closure = stored_closure(spark, taxonomy_path, clean.nodes)
    inputs = anc.prepare(lines, taxonomy, panels, outlier_threshold, closure, folder)
    return written(anc.ancestor_report(inputs), f"{folder}/report")
