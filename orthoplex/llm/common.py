"""Helpers shared by the corpus operators: loading tables, stages, running totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orthoplex.session import new_job_dir

# One word: a run of characters other than space and the five ASCII white-space controls.
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    The written table cuts the lineage: a lost executor re-reads it instead of
    repeating the work before it, and values that depend on the order in which
    rows arrived stay fixed.
    """
    path = new_job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_columns(docs: DataFrame, needed: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to rows of ``docs`` and return its columns as they were.

    Columns other than the ``needed`` ones have other names meanwhile, so ``change`` may add columns of any name.
    """
    aside = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in needed}
    back = {name: c for c, name in aside.items()}
    names = [aside.get(c, c) for c in docs.columns]
    return change(docs.withColumnsRenamed(aside)).select(*(F.col(n).alias(back.get(n, n)) for n in names))


def running_total(
    df: DataFrame, order: Sequence[str], totals: Mapping[str, Column], job: str
) -> DataFrame:
    """Add, for each entry of ``totals``, its sum over all rows earlier in ``order``.

    Rows are range-partitioned by ``order``, so a frequent leading value spreads
    over many partitions as long as the later columns differ. Sums run inside each
    partition; one row per partition then carries the sums of the partitions
    before it, and that small table is what gets broadcast. ``order`` must tell
    apart all rows that are not identical.
    """
    names = list(totals)
    placed = staged(
        df.withColumns(dict(totals)).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), job
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_part")
        .agg(*(F.sum(n).alias(f"_sum_{n}") for n in names))
        .select("_part", *(F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_start_{n}") for n in names))
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({n: F.coalesce(F.sum(n).over(inside), F.lit(0)) for n in names})
    return (
        summed.join(F.broadcast(starts), "_part")
        .withColumns({n: F.col(n) + F.col(f"_start_{n}") for n in names})
        .drop("_part", *(f"_start_{n}" for n in names))
    )
