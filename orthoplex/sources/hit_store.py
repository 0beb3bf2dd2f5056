"""A stored hit table that takes in arriving batches and shows each species' chosen run.

Every batch is a folder of its own, ``batches/batch=<key>``, with one folder below it per species
and run, and merging only adds one. Readers see the rows of the runs chosen by the run records that
they bring. A newer chosen run thus replaces the rows of older or failed runs at once, whatever the
order in which their rows arrived.

``compact`` writes the rows that still matter anew, without those of superseded runs, and names
the batches it took them from. From then on readers open its folder instead of theirs, so a store that
is compacted now and then does not grow with every repeated search. The replaced folders may be deleted.

A batch or compaction counts once its write has committed, which Spark marks in its folder. One that
was stopped before is written anew, and replaying a merged batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators.runs import chosen_runs, latest_run_hits
from orthoplex.schemas import HIT_COLUMNS, HITS_SCHEMA


class HitStore:
    """A hit table under ``root``, kept by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, pattern: str) -> list[str]:
        """Committed folders that match a glob pattern below the root."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}/_SUCCESS")
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getParent().toString() for status in fs.globStatus(marker) or []]

    def _compaction(self) -> tuple[str | None, set[str]]:
        """The compaction that replaces most batches, and their keys."""
        found = []
        for folder in self._committed("compactions/*/replaced"):
            keys = {r.value for r in self.spark.read.text(folder).collect()}
            found.append((len(keys), folder.removesuffix("/replaced"), keys))
        return max(found)[1:] if found else (None, set())

    def _write(self, rows: DataFrame, folder: str) -> None:
        """One folder per species and run; a species with many rows is written by several tasks."""
        spread = rows.select(*HIT_COLUMNS).hint("rebalance", "query_taxon_id", "run_id")
        spread.write.mode("overwrite").partitionBy("query_taxon_id", "run_id").parquet(folder)

    def stored(self) -> DataFrame:
        """All rows that the store still holds."""
        compaction, replaced = self._compaction()
        batches = [b for b in self._committed("batches/batch=*") if b.rpartition("batch=")[2] not in replaced]
        folders = [f"{compaction}/rows"] * bool(compaction) + batches
        if not folders:
            return self.spark.createDataFrame([], HITS_SCHEMA)
        parts = [self.spark.read.schema(HITS_SCHEMA).parquet(folder).select(*HIT_COLUMNS) for folder in folders]
        while len(parts) > 1:  # joined in pairs, so the plan stays flat
            parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2 :]
        return parts[0]

    def read(self, runs: DataFrame) -> DataFrame:
        """Stored rows of each species' chosen run; species without run records keep every row."""
        return latest_run_hits(self.stored(), runs)

    def read_species(self, taxon_id: int, runs: DataFrame) -> DataFrame:
        """The rows of :meth:`read` for one species; only the folders of its chosen run are opened."""
        chosen = chosen_runs(runs.where(F.col("query_taxon_id") == taxon_id)).first()
        rows = self.stored().where(F.col("query_taxon_id") == taxon_id)
        return rows.where(F.col("run_id") == chosen["chosen_run_id"]) if chosen else rows

    def merge(self, batch_key: str, batch: DataFrame) -> bool:
        """Store ``batch`` under ``batch_key``; False if that key was merged before."""
        if not batch_key.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"batch key {batch_key!r} may hold letters, digits, '-' and '_' only")
        if self._committed(f"batches/batch={batch_key}") or batch_key in self._compaction()[1]:
            return False
        self._write(batch, f"{self.root}/batches/batch={batch_key}")
        return True

    def compact(self, runs: DataFrame) -> None:
        """Rewrite the store without the rows of superseded runs.

        A run is superseded when another run of its species is chosen and it has ended itself: one that is
        still running may be chosen later, and rows of unrecorded runs stay for the same reason.
        Batches may be merged meanwhile, but only one compaction may run at a time.
        """
        keys = {b.rpartition("batch=")[2] for b in self._committed("batches/batch=*")} | self._compaction()[1]
        ended = runs.where(F.col("status") != "running").join(chosen_runs(runs), "query_taxon_id")
        superseded = ended.where("run_id != chosen_run_id").select("query_taxon_id", "run_id")
        folder = f"{self.root}/compactions/{uuid.uuid4().hex}"
        self._write(self.stored().join(superseded, ["query_taxon_id", "run_id"], "left_anti"), f"{folder}/rows")
        self.spark.createDataFrame([(k,) for k in sorted(keys)], "value string").coalesce(1).write.text(f"{folder}/replaced")
