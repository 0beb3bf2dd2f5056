"""Jobs that follow search runs through time: what a repeated search changed, and what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators import comparisons as cmp
from orthoplex.operators import hits as hp
from orthoplex.operators import runs as rn
from orthoplex.operators.orthologs import best_hits
from orthoplex.plans.pair_jobs import _repaired
from orthoplex.plans.pairs import PairInference, pair_rows
from orthoplex.plans.tables import load_curated_pairs, load_hits, load_search_runs
from orthoplex.session import new_job_dir, written
from orthoplex.sources.hits import valid_hits


def label_support_at_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each curated label, the runs that were current when it was given, and whether their best hits agree.

    Best hits are found among the hits of the labelled sequences alone, which are written once.
    """
    folder = new_job_dir(spark, "label_support_at_curation")
    runs = load_search_runs(spark, tables_dir)
    labels = written(cmp.with_runs_at_curation(load_curated_pairs(spark, tables_dir), runs), f"{folder}/labels")
    asked = written(cmp.asked_queries(labels), f"{folder}/queries")
    hits = written(_repaired(spark, tables_dir).join(asked, ["run_id", "query_id"], "left_semi"), f"{folder}/hits")
    return cmp.label_support(labels, best_hits(hits, within=["run_id"]))


def rerun_pair_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs gained, lost and changed when each species' previous finished run gave way to its chosen one.

    Both inferences repair zero e-values by the whole table, so their scores compare. If no species was
    searched again, there is only one inference to make.
    """
    folder = new_job_dir(spark, "rerun_pair_changes")
    hits, runs = valid_hits(load_hits(spark, tables_dir)), load_search_runs(spark, tables_dir)
    written(hp.min_nonzero_exponent(hits).coalesce(1), f"{folder}/zero_base")

    def pairs(name: str, chosen: DataFrame) -> DataFrame:
        of_runs = rn.hits_of_runs(hits, chosen)
        return pair_rows(PairInference(spark, of_runs, f"{folder}/{name}", given={"zero_base": f"{folder}/zero_base"}).run())

    chosen, previous = rn.chosen_runs(runs), rn.previous_runs(runs)
    after = pairs("after", chosen)
    if previous.isEmpty():
        return cmp.pair_changes(after, after)
    earlier = F.coalesce("previous_run_id", "chosen_run_id").alias("chosen_run_id")
    return cmp.pair_changes(pairs("before", chosen.join(previous, "query_taxon_id", "left").select("query_taxon_id", earlier)), after)
