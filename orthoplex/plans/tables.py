"""Loading the input tables of a dataset folder.

A dataset folder holds one Parquet table per input (``hits.parquet``,
``taxonomy.parquet`` and so on). Every loader applies the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoplex.schemas import (
    CLADE_PANELS_SCHEMA,
    CURATED_PAIRS_SCHEMA,
    GROUP_LINES_SCHEMA,
    SEARCH_RUNS_SCHEMA,
    TAXONOMY_SCHEMA,
)
from orthoplex.sources.hits import read_hits_table
from orthoplex.sources.tables import read_declared


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hits_table(spark, table_path(tables_dir, "hits"))


def load_search_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "search_runs"), SEARCH_RUNS_SCHEMA)


def load_taxonomy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "taxonomy"), TAXONOMY_SCHEMA)


def load_group_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "group_lines"), GROUP_LINES_SCHEMA)


def load_curated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "curated_pairs"), CURATED_PAIRS_SCHEMA)


def load_clade_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "clade_panels"), CLADE_PANELS_SCHEMA)
