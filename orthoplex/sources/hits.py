"""Reading and validating similarity hits.

A hit row is valid when both ids and the exponent are present, the mantissa is
not negative, the coverage is a percentage, and each taxon id equals the digits
before the first bar of its sequence id. Invalid rows are not dropped silently:
they go to a quarantine with the first reason that applies, so the valid count
plus the quarantined count always equals the input count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.functions.ids import id_taxon_prefix
from orthoplex.schemas import HIT_COLUMNS, HITS_SCHEMA, HITS_TSV_SCHEMA
from orthoplex.sources.tables import read_declared

INVALID_HIT_COLUMNS = [
    "reason",
    "query_id",
    "subject_id",
    "query_taxon_id",
    "subject_taxon_id",
    "evalue_mant",
    "evalue_exp",
    "percent_match",
    "run_id",
]


def read_hits_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet hit table with the declared schema (all ten columns)."""
    return read_declared(spark, path, HITS_SCHEMA)


def _unescaped(field: Column) -> Column:
    """Undo backslash escapes; pairs of backslashes are set apart first, so none is read twice."""

    def plain(part: Column) -> Column:
        for code, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    text = F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\")
    return F.when(field != r"\N", text)


def read_hits_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated hits, eight columns named by position.

    Inside a field ``\\t``, ``\\n``, ``\\r`` and ``\\\\`` stand for a tab, line breaks and a backslash,
    and a field of ``\\N`` is NULL, as database copy tools write text. One line is always one row,
    so large files are read in parallel. A missing or unreadable number is NULL, which validation then
    rejects where the column matters. ``run_id`` and ``reported_at`` are not in such files and are NULL.
    """
    fields = F.split("value", "\t")
    columns = [
        _unescaped(F.get(fields, i)).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(HITS_TSV_SCHEMA.fields)
    ]
    return spark.read.text(path, lineSep="\n").select(
        *columns,
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("timestamp").alias("reported_at"),
    )


def _taxon_matches(id_col: str, taxon_col: str) -> Column:
    # NULL (so not a match) when the id has no digits-only prefix before a bar.
    return id_taxon_prefix(id_col) == F.col(taxon_col)


def _is_valid() -> Column:
    return (
        F.col("query_id").isNotNull()
        & F.col("subject_id").isNotNull()
        & F.col("evalue_exp").isNotNull()
        & (F.col("evalue_mant") >= 0)
        & F.col("percent_match").between(0, 100)
        & _taxon_matches("query_id", "query_taxon_id")
        & _taxon_matches("subject_id", "subject_taxon_id")
    )


def invalid_reason() -> Column:
    """The first failed check of a hit row, NULL when the row is valid."""
    taxon_ok = _taxon_matches("query_id", "query_taxon_id") & _taxon_matches(
        "subject_id", "subject_taxon_id"
    )
    return (
        F.when(F.col("query_id").isNull(), "null_query_id")
        .when(F.col("subject_id").isNull(), "null_subject_id")
        .when(F.col("evalue_exp").isNull(), "null_evalue_exp")
        .when(F.col("evalue_mant").isNull() | (F.col("evalue_mant") < 0), "negative_mantissa")
        .when(
            F.col("percent_match").isNull() | ~F.col("percent_match").between(0, 100),
            "bad_percent_match",
        )
        .when(~F.coalesce(taxon_ok, F.lit(False)), "taxon_mismatch")
    )


def valid_hits(hits: DataFrame) -> DataFrame:
    """Rows of ``hits`` that pass every check, all ten columns unchanged."""
    return hits.where(_is_valid()).select(*HIT_COLUMNS)


def invalid_hits(hits: DataFrame) -> DataFrame:
    """Rows of ``hits`` that fail a check, with the first failing reason."""
    return (
        hits.withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select(*INVALID_HIT_COLUMNS)
    )


def write_quarantine(invalid: DataFrame, path: str) -> None:
    """Write rejected rows with their reasons as Parquet."""
    invalid.write.mode("errorifexists").parquet(path)
