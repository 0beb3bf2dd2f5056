"""Parsing clustering output: one gene group per line of text.

A line is ``<label> <member> <member> ...`` separated by runs of spaces or
tabs. The label is kept exactly, colon included. A label that starts more than
one line is a conflict: all of its lines are set aside rather than merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.functions.ids import is_wellformed_member, split_tokens


def read_group_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text clustering file as ``(line_no, line)``.

    Line numbers follow the file order within each split; they are unique,
    which is all the parser needs.
    """
    return (
        spark.read.text(path)
        .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    )


def tokenized(lines: DataFrame) -> DataFrame:
    """``(line_no, tokens)`` for every line, blank lines with no tokens."""
    return lines.select("line_no", split_tokens("line").alias("tokens"))


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Lines that have a label, with ``group_id``, ``members`` and the label's line count.

    The count is a pre-aggregated group-by joined back, so a label repeated on
    many lines is counted without gathering its lines in one task.
    """
    toks = tokenized(lines).where(F.size("tokens") > 0)
    parsed = toks.select(
        F.get("tokens", 0).alias("group_id"),
        "line_no",
        F.slice("tokens", 2, F.size("tokens") - 1).alias("members"),
    )
    counts = parsed.groupBy("group_id").agg(F.count(F.lit(1)).alias("_lines"))
    return parsed.join(counts, "group_id")


def read_groups(lines: DataFrame) -> DataFrame:
    """One row per group whose label occurs on exactly one line."""
    return labelled_lines(lines).where(F.col("_lines") == 1).select("group_id", "line_no", "members")


def repeated_label_lines(lines: DataFrame) -> DataFrame:
    """The lines set aside because their label starts another line too."""
    return labelled_lines(lines).where(F.col("_lines") > 1).select("group_id", "line_no", "members")


def group_line_problems(lines: DataFrame) -> DataFrame:
    """One row per (line_no, problem) for blank, repeated, label-only and malformed lines."""
    toks = tokenized(lines)
    blank = toks.where(F.size("tokens") == 0).select(
        "line_no", F.lit("blank").alias("problem"), F.lit(1).cast("bigint").alias("n_affected")
    )
    labelled = labelled_lines(lines)
    repeated = labelled.where(F.col("_lines") > 1).select(
        "line_no", F.lit("repeated_label").alias("problem"), F.lit(1).cast("bigint").alias("n_affected")
    )
    label_only = labelled.where(F.size("members") == 0).select(
        "line_no", F.lit("label_only").alias("problem"), F.lit(1).cast("bigint").alias("n_affected")
    )
    n_bad = F.size(F.filter("members", lambda t: ~is_wellformed_member(t)))
    malformed = (
        labelled.select("line_no", n_bad.cast("bigint").alias("n_affected"))
        .where(F.col("n_affected") > 0)
        .select("line_no", F.lit("malformed_token").alias("problem"), "n_affected")
    )
    return blank.unionByName(repeated).unionByName(label_only).unionByName(malformed)
