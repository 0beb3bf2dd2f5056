"""Reading Parquet tables against a declared schema.

Spark fills a declared column that a file lacks with NULLs; a job that relies
on the column would then compute on nothing. The file's own footer schema is
checked first, so a missing or renamed column fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDENING = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


def check_columns(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` provides every declared column."""
    by_name = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise SchemaMismatch(f"{path}: missing declared columns {missing}")
    for field in declared.fields:
        have = by_name[field.name]
        allowed = _WIDENING.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(have, allowed):
            raise SchemaMismatch(
                f"{path}: column {field.name} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and project it onto ``schema``.

    Only the footer is read to check the columns; the scan itself stays lazy,
    so later filters and projections still reach the Parquet reader.
    """
    df = spark.read.parquet(path)
    check_columns(df.schema, schema, path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
