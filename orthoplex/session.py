"""Session settings and the shared folder that jobs write into.

Jobs that must persist output (quarantines, stage tables, stream state) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The
folder is read from the session. Only a local-mode session that has none gets
a fresh private folder, so tests and laptops work without configuration while
a cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library relies on: adaptive execution re-plans joins
# from runtime sizes (broadcast only when the measured side is small) and
# splits skewed shuffle partitions; streaming state lives in RocksDB, off the
# executor heap, so large keyed state (per run and query) does not press on
# memory; times are read and windowed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "orthoplex", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orthoplex-"))
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return what was written, so later reads do not derive it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for ``job`` that the same ``key`` finds again, also from a later application.

    Spark's own checkpoint folder has a new name in each application, so the folder lies
    directly under the configured one.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_root(spark)
    return f"{configured.rstrip('/')}/{job}/{key}"
