"""Streaming jobs over arriving hits.

Every job runs as an available-now query with a checkpoint folder under its
output folder, so calling it again with the same folders resumes where the
last run stopped: Spark replays only uncommitted batches and each batch writes
its output idempotently (see :mod:`orthoplex.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.functions.evalue import is_significant, is_zero_evalue
from orthoplex.plans.pairs import PairInference, pair_rows
from orthoplex.schemas import DEFAULT_CUTOFFS, HIT_COLUMNS, HITS_SCHEMA, Cutoffs
from orthoplex.sources.hits import INVALID_HIT_COLUMNS, invalid_hits, valid_hits
from orthoplex.streaming.batches import latest_per_key, read_batches, read_stream, run_to_end, write_batch

LATENESS = "72 hours"


def _start(stream: DataFrame, handler, out_dir: str, output_mode: str = "append"):
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def validate_hits_stream(spark: SparkSession, hits_path: str, out_dir: str) -> DataFrame:
    """Append valid arriving hits to ``out_dir/hits`` and invalid ones to ``out_dir/quarantine``.

    Returns the hit table. Each input row lands in exactly one of the two
    tables exactly once, across any number of stops and restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(invalid_hits(batch), f"{out_dir}/quarantine", batch_id)
        write_batch(valid_hits(batch), f"{out_dir}/hits", batch_id)

    run_to_end(_start(read_stream(spark, hits_path, HITS_SCHEMA), handle, out_dir))
    return read_batches(spark, f"{out_dir}/hits", HITS_SCHEMA).select(*HIT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by :func:`validate_hits_stream`."""
    schema = invalid_hits(spark.createDataFrame([], HITS_SCHEMA)).schema
    return read_batches(spark, f"{out_dir}/quarantine", schema).select(*INVALID_HIT_COLUMNS)


def hourly_hit_counts_stream(
    spark: SparkSession, hits_path: str, out_dir: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Hourly hit counts per query species, kept while rows arrive up to 72 hours late.

    A streaming aggregation over one-hour event-time windows; the watermark
    trails the latest report time by 72 hours, so Spark keeps a window's state
    until no row may still arrive for it and then drops it. Each batch writes
    the windows it updated; the result takes every window's latest version.
    """
    valid = valid_hits(read_stream(spark, hits_path, HITS_SCHEMA))
    counts = (
        valid.withWatermark("reported_at", LATENESS)
        .groupBy("query_taxon_id", F.window("reported_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.count(F.when(is_significant(cutoffs), 1)).alias("n_significant"),
            F.count(F.when(is_zero_evalue(), 1)).alias("n_zero"),
        )
        .select(
            "query_taxon_id",
            F.col("w.start").alias("window_start"),
            F.col("n_hits").cast("bigint").alias("n_hits"),
            F.col("n_significant").cast("bigint").alias("n_significant"),
            F.col("n_zero").cast("bigint").alias("n_zero"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    run_to_end(_start(counts, handle, out_dir, "update"))
    updates = read_batches(spark, f"{out_dir}/updates", counts.schema)
    return latest_per_key(updates, ["query_taxon_id", "window_start"])


def run_progress_stream(spark: SparkSession, hits_path: str, runs: DataFrame, out_dir: str) -> DataFrame:
    """Rows, distinct queries and first and last report time of every run, as hits arrive.

    Each batch stores one row per (run, query) that it brought, and these add up when they are
    read. So the stream keeps no state, no run's queries are ever gathered into one value,
    and late rows of any age still count.
    """

    def per_query(hits: DataFrame) -> DataFrame:
        return hits.groupBy("run_id", "query_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(per_query(batch), f"{out_dir}/updates", batch_id)

    run_to_end(_start(read_stream(spark, hits_path, HITS_SCHEMA), handle, out_dir))
    schema = per_query(spark.createDataFrame([], HITS_SCHEMA)).schema
    progress = read_batches(spark, f"{out_dir}/updates", schema).groupBy("run_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("query_id").cast("bigint").alias("n_queries"),
        F.min("first_reported_at").alias("first_reported_at"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    status = runs.select("run_id", "status").dropDuplicates(["run_id"])
    return progress.join(status, "run_id", "left")


def infer_pairs_stream(
    spark: SparkSession, hits_path: str, out_dir: str, refresh_every: int | None = None, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Keep the four pair tables current while hits arrive; returns the final stacked rows.

    Arriving rows are stored per batch. Best hits, means and every normalized
    score depend on all hits, so a refresh re-runs the staged inference over
    the stored rows into a folder versioned by batch id. That happens once the
    stream has caught up, so a backlog of many files costs one inference;
    ``refresh_every`` adds a refresh after every so many batches on the way.
    """

    def refresh(through: int) -> None:
        stored = read_batches(spark, f"{out_dir}/hits", HITS_SCHEMA).select(*HIT_COLUMNS)
        PairInference(spark, stored, f"{out_dir}/tables/v={through}", cutoffs, resume=True).run()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/hits", batch_id)
        if refresh_every and (batch_id + 1) % refresh_every == 0:
            refresh(batch_id)

    run_to_end(_start(read_stream(spark, hits_path, HITS_SCHEMA), handle, out_dir))
    last = read_batches(spark, f"{out_dir}/hits", HITS_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is None:
        last = -1
    refresh(last)
    stored = read_batches(spark, f"{out_dir}/hits", HITS_SCHEMA).select(*HIT_COLUMNS)
    return pair_rows(PairInference(spark, stored, f"{out_dir}/tables/v={last}", cutoffs, resume=True).run())
