"""Search runs whose hits have stopped arriving before all their queries were seen.

Hits of a run arrive up to ``LATENESS`` behind the newest ones, so a run that has been silent for
longer will get no more by itself. Each batch of hits stores which queries of which runs it brought,
and judges the runs that fell silent with it; their queries are counted then, not while they arrive.
A run that goes on after its report is judged again, and its newest judgement counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.schemas import HITS_SCHEMA
from orthoplex.streaming.batches import latest_per_key, read_batches, read_stream, run_to_end, write_batch
from orthoplex.streaming.hits import LATENESS, _start

SEEN = "run_id bigint, query_id string"
TIMES = "run_id bigint, last_reported_at timestamp"
JUDGED = "run_id bigint, n_seen bigint, last_reported_at timestamp, silent boolean"


def _schema(spark: SparkSession, text: str):
    return spark.createDataFrame([], text).schema


def judge_runs(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Runs to judge after a batch: those that fell silent, and silent ones that the batch brought hits of.

    Only batches up to ``batch_id`` are read, so a repeated batch gives the same rows.
    """
    through = lambda name, schema: read_batches(spark, f"{out_dir}/{name}", _schema(spark, schema)).where(F.col("batch_id") <= batch_id)
    times = through("times", TIMES)
    silent_before = times.agg(F.unix_micros(F.max("last_reported_at") - F.expr(f"interval {LATENESS}"))).first()[0]
    runs = times.groupBy("run_id").agg(
        F.max("last_reported_at").alias("last_reported_at"), F.max("batch_id").alias("_last_batch")
    )
    runs = runs.withColumn("silent", F.coalesce(F.unix_micros("last_reported_at") < F.lit(silent_before), F.lit(False)))
    judged = latest_per_key(through("judged", JUDGED).where(F.col("batch_id") < batch_id), ["run_id"])
    known = runs.join(judged.select("run_id", F.col("silent").alias("_was_silent")), "run_id", "left")
    due = known.where(F.when(F.col("_was_silent"), F.col("_last_batch") == batch_id).otherwise(F.col("silent")))
    counts = through("seen", SEEN).join(due.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.count_distinct("query_id").alias("n_seen")
    )
    return due.join(counts, "run_id", "left").select(
        "run_id", F.coalesce("n_seen", F.lit(0)).cast("bigint").alias("n_seen"), "last_reported_at", "silent"
    )


def read_stalled_runs(spark: SparkSession, runs: DataFrame, out_dir: str) -> DataFrame:
    """Runs reported as stalled by now, also while the stream runs.

    Runs without a record or without ``n_queries`` cannot be judged and are never reported.
    """
    newest = latest_per_key(read_batches(spark, f"{out_dir}/judged", _schema(spark, JUDGED)), ["run_id"])
    recorded = runs.select("run_id", "status", "n_queries").dropDuplicates(["run_id"])
    return (
        newest.join(recorded, "run_id")
        .where(F.col("silent") & (F.col("n_seen") < F.col("n_queries")))
        .select("run_id", "status", "n_queries", "n_seen", "last_reported_at")
    )


def stalled_runs_stream(spark: SparkSession, hits_path: str, runs: DataFrame, out_dir: str) -> DataFrame:
    """Judge runs while hits arrive and return those that have stalled in the end.

    Every batch writes into folders of its own, which a repetition after a restart replaces. So
    no report is lost or given twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("run_id", "query_id").where("query_id is not null").distinct(), f"{out_dir}/seen", batch_id)
        times = batch.groupBy("run_id").agg(F.max("reported_at").alias("last_reported_at"))
        write_batch(times, f"{out_dir}/times", batch_id)
        write_batch(judge_runs(spark, out_dir, batch_id), f"{out_dir}/judged", batch_id)

    run_to_end(_start(read_stream(spark, hits_path, HITS_SCHEMA), handle, out_dir))
    return read_stalled_runs(spark, runs, out_dir)
