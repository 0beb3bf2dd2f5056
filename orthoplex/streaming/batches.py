"""Streaming sources and exactly-once batch folders.

A stream reads one Parquet table (a file or a folder) in file order. Each
micro-batch writes its output into its own folder named by batch id, with
overwrite: when a restarted query replays a batch whose output was partly or
wholly written, the replay replaces that folder instead of appending a second
copy. Readers see the union of the batch folders.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Files of a backlog are taken up together until they reach this size. Every batch has a fixed
# cost, so the cost of a backlog follows its size and not its number of files.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file stream over the Parquet table at ``path`` with a declared schema.

    A single-file table is read through its folder with a filter on the file
    name, since a stream source must be a folder.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    path = path.rstrip("/")
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``root/batch_id=<id>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` with a ``batch_id`` column; empty if none exist."""
    with_id = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(with_id).option("basePath", root).parquet(f"{root}/batch_id=*")
    except AnalysisException:
        return spark.createDataFrame([], with_id)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the latest batch (updates replace earlier versions)."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


