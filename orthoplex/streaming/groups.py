"""Keeping the ancestor report current while clustering lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators.taxonomy import Closure
from orthoplex.plans import ancestors as anc
from orthoplex.schemas import GROUP_LINES_SCHEMA
from orthoplex.streaming.batches import read_batches, read_stream, run_to_end, write_batch


def ancestor_report_stream(
    spark: SparkSession,
    lines_path: str,
    taxonomy_rows: DataFrame,
    panels: DataFrame,
    out_dir: str,
    closure: Closure | None = None,
    max_depth: int = 100,
) -> DataFrame:
    """Store arriving group lines per batch, then rebuild the report over all stored lines.

    The report is rebuilt once the stream has caught up, so a backlog of many
    files costs one report. It is derived from every line stored so far, so a
    label that shows up on a second line withdraws its earlier group (repeated
    labels are set aside, as in the batch report). Each report is written into
    a folder versioned by the last batch id; a call without new lines returns
    the one that is there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/lines", batch_id)

    query = (
        read_stream(spark, lines_path, GROUP_LINES_SCHEMA)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    stored = read_batches(spark, f"{out_dir}/lines", GROUP_LINES_SCHEMA)
    last = stored.agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    path = f"{out_dir}/report/v={last}"
    if not _committed(spark, path):
        inputs = anc.prepare(stored.select("line_no", "line"), taxonomy_rows, panels, None, closure)
        anc.ancestor_report(inputs, max_depth).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
