"""Streaming jobs over a dataset folder: each reads its table as a stream.

Each takes the folder that holds its output and progress; a call with the same
folder resumes a stopped run. Without one, it starts afresh in a new folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoplex.operators.taxonomy import clean_taxonomy
from orthoplex.plans.closures import stored_closure
from orthoplex.plans.tables import load_clade_panels, load_search_runs, load_taxonomy_rows, table_path
from orthoplex.session import new_job_dir
from orthoplex.streaming import groups as sg
from orthoplex.streaming import hits as sh
from orthoplex.streaming.stalls import stalled_runs_stream


def stream_validate_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return sh.validate_hits_stream(
        spark, table_path(tables_dir, "hits"), out_dir or new_job_dir(spark, "stream_validate_hits")
    )


def stream_hit_counts_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return sh.hourly_hit_counts_stream(
        spark, table_path(tables_dir, "hits"), out_dir or new_job_dir(spark, "stream_hit_counts_hourly")
    )


def stream_run_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return sh.run_progress_stream(
        spark,
        table_path(tables_dir, "hits"),
        load_search_runs(spark, tables_dir),
        out_dir or new_job_dir(spark, "stream_run_progress"),
    )


def stream_stalled_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return stalled_runs_stream(
        spark,
        table_path(tables_dir, "hits"),
        load_search_runs(spark, tables_dir),
        out_dir or new_job_dir(spark, "stream_stalled_runs"),
    )


def stream_infer_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return sh.infer_pairs_stream(
        spark, table_path(tables_dir, "hits"), out_dir or new_job_dir(spark, "stream_infer_pairs")
    )


def stream_ancestor_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = load_taxonomy_rows(spark, tables_dir)
    closure = stored_closure(spark, table_path(tables_dir, "taxonomy"), clean_taxonomy(rows).nodes)
    return sg.ancestor_report_stream(
        spark,
        table_path(tables_dir, "group_lines"),
        rows,
        load_clade_panels(spark, tables_dir),
        out_dir or new_job_dir(spark, "stream_ancestor_report"),
        closure=closure,
    )
