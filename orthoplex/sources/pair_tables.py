"""Writing the four pair tables as headed tab-separated folders, and reading them back.

Each kind gets its own folder under a prefix, named after the kind. Files
have a header line with the kind's own column names; a text field holding a
tab, a quote or a line break is quoted, so rereading never splits a row.
Scores are written with full double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orthoplex.schemas import BETTER_HIT, COORTHOLOG, INPARALOG, ORTHOLOG

_PAIR = T.StructType(
    [
        T.StructField("sequence_id_a", T.StringType()),
        T.StructField("sequence_id_b", T.StringType()),
        T.StructField("taxon_id_a", T.LongType()),
        T.StructField("taxon_id_b", T.LongType()),
        T.StructField("unnormalized_score", T.DoubleType()),
        T.StructField("normalized_score", T.DoubleType()),
    ]
)
_BETTER = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("subject_id", T.StringType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("evalue_exp", T.IntegerType()),
        T.StructField("evalue_mant", T.DoubleType()),
    ]
)
_INPARA = T.StructType(
    [
        T.StructField("sequence_id_a", T.StringType()),
        T.StructField("sequence_id_b", T.StringType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("unnormalized_score", T.DoubleType()),
        T.StructField("normalized_score", T.DoubleType()),
    ]
)
TABLE_SCHEMAS = {ORTHOLOG: _PAIR, BETTER_HIT: _BETTER, INPARALOG: _INPARA, COORTHOLOG: _PAIR}

_CSV = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A field may hold a line break, so one task reads each file whole; this bounds its work.
ROWS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str, kind: str) -> None:
    """Write one pair table of ``kind`` as a headed tab-separated folder."""
    cols = TABLE_SCHEMAS[kind].fieldNames()
    df.select(*cols).write.options(**_CSV, maxRecordsPerFile=ROWS_PER_FILE).mode("errorifexists").csv(path)


def write_tables(tables, prefix: str) -> None:
    """Write all four tables of a :class:`~orthoplex.plans.pairs.PairTables`."""
    write_table(tables.orthologs, f"{prefix}/{ORTHOLOG}", ORTHOLOG)
    write_table(tables.better_hits, f"{prefix}/{BETTER_HIT}", BETTER_HIT)
    write_table(tables.inparalogs, f"{prefix}/{INPARALOG}", INPARALOG)
    write_table(tables.coorthologs, f"{prefix}/{COORTHOLOG}", COORTHOLOG)


def read_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one written pair table with its declared schema; bad lines fail the read."""
    return spark.read.schema(TABLE_SCHEMAS[kind]).options(**_CSV, mode="FAILFAST").csv(path)


def read_pair_tables(spark: SparkSession, prefix: str):
    """Read the four folders back as the stacked rows of pair inference."""
    from orthoplex.plans.pairs import PairTables, pair_rows

    return pair_rows(
        PairTables(
            read_table(spark, f"{prefix}/{ORTHOLOG}", ORTHOLOG),
            read_table(spark, f"{prefix}/{BETTER_HIT}", BETTER_HIT),
            read_table(spark, f"{prefix}/{INPARALOG}", INPARALOG),
            read_table(spark, f"{prefix}/{COORTHOLOG}", COORTHOLOG),
        )
    )


