"""Reading a taxonomy from comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.schemas import TAXONOMY_SCHEMA

# What the CSV reader returns for a field without any text and for a pair of quotes. Control
# characters, as no name consists of one.
_NO_TEXT, _EMPTY_TEXT = "\u0001", "\u0002"


def read_taxonomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Taxonomy rows from CSV with a header: tax_id, parent_id, rank, tax_name.

    Text may be quoted, with quotes inside it doubled, and may then hold commas and line breaks.
    An empty field is NULL, a pair of quotes an empty text. A number that can't be read fails the read.
    """
    rows = spark.read.schema(TAXONOMY_SCHEMA).csv(
        path,
        header=True,
        quote='"',
        escape='"',
        multiLine=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue=_NO_TEXT,
        emptyValue=_EMPTY_TEXT,
        mode="FAILFAST",
    )
    texts = {c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in ("rank", "tax_name")}
    return rows.withColumns(texts)
