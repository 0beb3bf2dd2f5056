"""Search runs: which run of a species counts, and what each run left behind.

A species may be searched several times; an older finished run or a failed
run leaves hits that a later run reports again. Exactly one run per species is
chosen: its latest finished run, or, when none finished, its latest started
run. Hits of species that have no run record at all are kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def chosen_runs(runs: DataFrame) -> DataFrame:
    """``(query_taxon_id, chosen_run_id)``: one run per species that has runs.

    A finished run beats any other; among finished runs the latest
    ``finished_at`` wins, otherwise the latest ``started_at``; ties go to the
    greater run id. One aggregate over a struct that orders that way.
    """
    finished = F.col("status") == "finished"
    key = F.struct(
        finished.cast("int").alias("finished"),
        F.when(finished, F.col("finished_at")).otherwise(F.col("started_at")).alias("at"),
        F.col("run_id").alias("run_id"),
    )
    return runs.groupBy("query_taxon_id").agg(F.max(key)["run_id"].alias("chosen_run_id"))


def latest_run_hits(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Hits of each species' chosen run; species without run records keep all hits.

    The chosen runs have one row per species. Adaptive execution broadcasts them when
    they turn out small, and splits the partition of a species with many hits otherwise.
    """
    return hits_of_runs(hits, chosen_runs(runs))


def hits_of_runs(hits: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hits of the one run that ``chosen`` names for their query species, or all where it names none."""
    return (
        hits.join(chosen, "query_taxon_id", "left")
        .where(F.col("chosen_run_id").isNull() | (F.col("run_id") == F.col("chosen_run_id")))
        .select(*hits.columns)
    )


def previous_runs(runs: DataFrame) -> DataFrame:
    """``(query_taxon_id, previous_run_id)``: the finished run that each species' chosen run replaced.

    Species whose chosen run replaced none have no row.
    """
    done = runs.where((F.col("status") == "finished") & F.col("finished_at").isNotNull())
    older = done.join(chosen_runs(runs), "query_taxon_id").where("run_id != chosen_run_id")
    latest = F.max(F.struct("finished_at", "run_id"))["run_id"]
    return older.groupBy("query_taxon_id").agg(latest.alias("previous_run_id"))


def with_current_run(rows: DataFrame, taxon: str, at: str, runs: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the run of species ``taxon`` that had finished last at time ``at``, or NULL.

    Each finished run is current until the next one of its species finishes, so every row meets
    just one of these periods and none is sorted with the others of its species. Of runs that
    finished at one moment, the one with the greatest id is current.
    """
    order = Window.partitionBy("query_taxon_id").orderBy("finished_at", "run_id")
    periods = runs.where((F.col("status") == "finished") & F.col("finished_at").isNotNull()).select(
        F.col("query_taxon_id").alias("_taxon"),
        F.col("run_id").alias(name),
        F.col("finished_at").alias("_from"),
        F.lead("finished_at").over(order).alias("_until"),
    )
    current = (
        (F.col(taxon) == F.col("_taxon"))
        & (F.col("_from") <= F.col(at))
        & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    )
    return rows.join(periods, current, "left").drop("_taxon", "_from", "_until")


def run_duplicate_report(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of the hit table: rows, distinct rows, whether it is recorded and chosen."""
    per_run = hits.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("query_taxon_id").alias("_hit_taxon"),
    )
    distinct_rows = hits.distinct().groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    recorded = runs.select("run_id", F.col("query_taxon_id").alias("_run_taxon"), F.lit(True).alias("_in_runs"))
    chosen = chosen_runs(runs).withColumnRenamed("query_taxon_id", "_taxon")
    joined = (
        per_run.join(distinct_rows, "run_id", "left")
        .join(recorded, "run_id", "left")
        .withColumn("_taxon", F.coalesce("_run_taxon", "_hit_taxon"))
        .join(chosen, "_taxon", "left")
    )
    return joined.select(
        "run_id",
        "n_rows",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("_in_runs", F.lit(False)).alias("in_runs"),
        (F.col("chosen_run_id").isNull() | (F.col("chosen_run_id") == F.col("run_id"))).alias("chosen"),
    )
