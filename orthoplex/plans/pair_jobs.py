"""Pair-inference jobs over a dataset folder, one function per query.

Each function takes a session and the folder that holds the input tables and
returns a DataFrame. Jobs whose output must be persisted (the quarantine, the
four pair tables) write under the session's shared checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators import coorthologs as co
from orthoplex.operators import hits as hp
from orthoplex.operators import inparalogs as ip
from orthoplex.operators import orthologs as orth
from orthoplex.operators.reciprocal import symmetric_edges as both_directions
from orthoplex.plans.closures import file_fingerprint
from orthoplex.plans.pairs import PairInference, pair_rows
from orthoplex.plans.tables import load_hits, table_path
from orthoplex.schemas import DEFAULT_CUTOFFS, INPARALOG, ORTHOLOG, Cutoffs
from orthoplex.session import new_job_dir, stable_job_dir
from orthoplex.sources import hits as hit_source


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_source.valid_hits(load_hits(spark, tables_dir))


def _repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hits with the zero repair; its base exponent is computed once.

    The base is one number, fetched by a small aggregate job and applied as a
    literal, so each branch of a query's plan reads the hits with a plain
    projection instead of re-aggregating the whole table for the repair.
    """
    valid = _valid(spark, tables_dir)
    base = hp.min_nonzero_exponent(valid).first()["min_evalue_exp"]
    return hp.repair_zero_evalues_with(valid, base)


def _staged(spark: SparkSession, tables_dir: str, job: str) -> PairInference:
    """Staged inference over the dataset, writing into a fresh job folder.

    Queries that sit deep in the pair pipeline read the written ortholog,
    better-hit and in-paralog tables instead of re-deriving them, which keeps
    each plan small and cuts the lineage at every stage.
    """
    return PairInference(spark, load_hits(spark, tables_dir), new_job_dir(spark, job))


def read_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hit rows; the rejected rows are written to a quarantine table."""
    hits = load_hits(spark, tables_dir)
    hit_source.write_quarantine(hit_source.invalid_hits(hits), f"{new_job_dir(spark, 'read_hits')}/quarantine")
    return hit_source.valid_hits(hits)


def invalid_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected hit rows with the first failing check."""
    return hit_source.invalid_hits(load_hits(spark, tables_dir))


def min_nonzero_exponent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.min_nonzero_exponent(_valid(spark, tables_dir))


def repair_zero_evalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.repair_zero_evalues(_valid(spark, tables_dir))


def inter_taxon_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.inter_taxon_hits(_repaired(spark, tables_dir))


def significant_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.significant_hits(_repaired(spark, tables_dir))


def best_query_taxon_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.best_query_taxon_score(_repaired(spark, tables_dir))


def best_inter_taxon_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.best_inter_taxon_score(_repaired(spark, tables_dir))


def distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.distinct_queries(_valid(spark, tables_dir))


def queries_without_foreign_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.queries_without_foreign_hit(_valid(spark, tables_dir))


def best_hit_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hp.best_hit_ranks(_repaired(spark, tables_dir))


def best_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orth.best_hits(_repaired(spark, tables_dir))


def reciprocal_best_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "reciprocal_best_hits").ortholog_pairs()


def taxon_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orth.ortholog_taxon_pair_scores(_staged(spark, tables_dir, "taxon_pair_scores").ortholog_pairs())


def ortholog_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orth.ortholog_avg_score(_staged(spark, tables_dir, "ortholog_avg_score").ortholog_pairs())


def orthologs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "orthologs").orthologs()


def better_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip.better_hits(_repaired(spark, tables_dir))


def reciprocal_better_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "reciprocal_better_hits").inparalog_pairs()


def inparalog_taxon_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _staged(spark, tables_dir, "inparalog_taxon_avg").inparalog_pairs()
    return ip.inparalog_taxon_avg(pairs).select("taxon_id", "average")


def ortholog_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip.ortholog_sequence_ids(_staged(spark, tables_dir, "ortholog_sequence_ids").orthologs())


def _inpairs_and_anchors(spark: SparkSession, tables_dir: str, job: str):
    staged = _staged(spark, tables_dir, job)
    return staged.inparalog_pairs(), ip.ortholog_sequence_ids(staged.orthologs())


def anchored_inparalog_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    inpairs, anchors = _inpairs_and_anchors(spark, tables_dir, "anchored_inparalog_avg")
    return ip.anchored_inparalog_avg(inpairs, anchors).select("taxon_id", "average")


def inparalog_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    inpairs, anchors = _inpairs_and_anchors(spark, tables_dir, "inparalog_avg_score")
    return ip.inparalog_avg_score(
        ip.inparalog_taxon_avg(inpairs), ip.anchored_inparalog_avg(inpairs, anchors)
    )


def inparalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "inparalogs").inparalogs()


def symmetric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directions of every in-paralog and ortholog edge, per kind."""
    staged = _staged(spark, tables_dir, "symmetric_edges")
    inpara = both_directions(staged.inparalogs()).select(F.lit(INPARALOG).alias("kind"), "from_id", "to_id")
    ortho = both_directions(staged.orthologs()).select(F.lit(ORTHOLOG).alias("kind"), "from_id", "to_id")
    return inpara.unionByName(ortho)


def two_hop_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir, "two_hop_paths")
    return co.two_hop_paths(staged.inparalogs(), staged.orthologs())


def three_hop_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir, "three_hop_paths")
    return co.three_hop_paths(staged.inparalogs(), staged.orthologs())


def coortholog_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir, "coortholog_candidates")
    return co.unordered_candidates(staged.inparalogs(), staged.orthologs())


def non_ortholog_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "non_ortholog_candidates").coortholog_candidates()


def scored_coorthologs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "scored_coorthologs").coortholog_pairs()


def coortholog_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.coortholog_avg_score(_staged(spark, tables_dir, "coortholog_avg_score").coortholog_pairs())


def coorthologs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "coorthologs").coorthologs()


def run_pair_inference(
    spark: SparkSession, hits: DataFrame, job_dir: str, resume: bool = False, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Run the staged inference into ``job_dir`` and return the stacked rows."""
    return pair_rows(PairInference(spark, hits, job_dir, cutoffs, resume).run())


def infer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole pair inference: quarantine, repair, and the four written tables."""
    return run_pair_inference(spark, load_hits(spark, tables_dir), new_job_dir(spark, "infer_pairs"))


def resumable_job_key(spark: SparkSession, hits_path: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> str:
    """A key that finds the same job folder for the same cutoffs and unchanged input files."""
    return hashlib.sha256(f"{file_fingerprint(spark, hits_path)}|{cutoffs}".encode()).hexdigest()[:24]


def infer_pairs_resumable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair inference that resumes a stopped run of the same input.

    The job folder is derived from the input files, their sizes and modification times, so
    calling this again after a stop skips the stages that were completely written.
    """
    hits = load_hits(spark, tables_dir)
    job_dir = stable_job_dir(spark, "infer_pairs_resumable", resumable_job_key(spark, table_path(tables_dir, "hits")))
    return run_pair_inference(spark, hits, job_dir, resume=True)
