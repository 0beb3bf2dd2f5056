"""The taxonomy closure as a stored, reusable derived table.

The closure depends only on the taxonomy table, and every ancestor job needs
it, so it is written once under the shared folder, keyed by a fingerprint of
the taxonomy files (path, size, modification time), and read by later jobs.
A changed taxonomy file has a new fingerprint and gets a fresh closure.
Writers commit into their own attempt folder and record it with a marker, so
two jobs building the same closure at once never mix their files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orthoplex.operators.taxonomy import Closure, ancestor_closure
from orthoplex.plans.pairs import StageLedger
from orthoplex.session import stable_job_dir


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of every file under ``path`` with its size and modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def stored_closure(spark: SparkSession, taxonomy_path: str, nodes: DataFrame) -> Closure:
    """The closure of ``nodes`` (the clean nodes of the table at ``taxonomy_path``), built once."""
    folder = stable_job_dir(spark, "taxonomy_closure", file_fingerprint(spark, taxonomy_path))
    ledger = StageLedger(spark, folder)
    done = ledger.completed()
    if "closure" not in done:
        built = ancestor_closure(nodes)
        attempt = ledger.new_attempt("closure")
        built.ancestors.write.parquet(f"{attempt}/ancestors")
        built.cyclic.write.parquet(f"{attempt}/cyclic")
        ledger.record("closure", attempt)
        done = ledger.completed()
    path = done["closure"]
    return Closure(
        spark.read.parquet(f"{path}/ancestors"), spark.read.parquet(f"{path}/cyclic"), rounds=-1
    )
