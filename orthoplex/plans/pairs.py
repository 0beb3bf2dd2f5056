"""Whole pair inference: hits to orthologs, better hits, in-paralogs, co-orthologs.

Two forms share the same operators:

* :func:`infer_pair_tables` builds the four tables as one lazy plan, for
  composition inside other DataFrame code.
* :class:`PairInference` runs the job stage by stage: it quarantines invalid
  hits, computes the zero-repair base once, and writes each pair table before
  the stages that read it. Later stages read the written tables, which cuts the
  lineage (an executor lost late in the job does not recompute the early
  stages) and lets a restart skip every stage already complete.

Stage completion is recorded by marker files next to the stage folders. A stage's rows are written into a fresh attempt folder and the ledger
row is appended only after the write has committed, so a stopped write is
never read: its retry writes a new attempt that replaces it.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.operators import coorthologs as co
from orthoplex.operators import inparalogs as ip
from orthoplex.operators.coorthologs import coorthologs_from_pairs
from orthoplex.operators.hits import min_nonzero_exponent, repair_zero_evalues_with
from orthoplex.operators.inparalogs import better_hits, inparalogs_from_better
from orthoplex.operators.orthologs import mutual_hits, orthologs, rated_hits
from orthoplex.operators.reciprocal import normalize_by_taxon_pair, taxon_pair_avg_score
from orthoplex.schemas import (
    BETTER_HIT,
    COORTHOLOG,
    DEFAULT_CUTOFFS,
    INPARALOG,
    ORTHOLOG,
    PAIR_ROW_COLUMNS,
    Cutoffs,
)
from orthoplex.sources.hits import invalid_hits, valid_hits


# What pair inference reads of a hit. Valid hits are written once with these columns, so the
# raw table is read twice in all: for them and for the quarantine.
INFERENCE_COLUMNS = [
    "query_id",
    "subject_id",
    "query_taxon_id",
    "subject_taxon_id",
    "evalue_mant",
    "evalue_exp",
    "percent_match",
]

# Mean scores of up to so many pairs of species are sent to every executor (about 25 MB), so that the
# pairs which they normalize stay where they are.
BROADCAST_MEANS = 250_000


@dataclass(frozen=True)
class PairTables:
    """The four outputs of pair inference."""

    orthologs: DataFrame
    better_hits: DataFrame
    inparalogs: DataFrame
    coorthologs: DataFrame


def infer_pair_tables(repaired: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> PairTables:
    """All four tables from valid, repaired hits, as one lazy plan."""
    orth = orthologs(repaired, cutoffs)
    better = better_hits(repaired, cutoffs)
    inpara = inparalogs_from_better(better, orth, cutoffs)
    coorth = coorthologs_from_pairs(inpara, orth, repaired, cutoffs)
    return PairTables(orth, better, inpara, coorth)


def pair_rows(tables: PairTables) -> DataFrame:
    """The four tables stacked under a ``kind`` column in one row layout."""
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast("double")
    orth = tables.orthologs.select(
        F.lit(ORTHOLOG).alias("kind"),
        "sequence_id_a",
        "sequence_id_b",
        "taxon_id_a",
        "taxon_id_b",
        null_int.alias("evalue_exp"),
        null_double.alias("evalue_mant"),
        "unnormalized_score",
        "normalized_score",
    )
    better = tables.better_hits.select(
        F.lit(BETTER_HIT).alias("kind"),
        F.col("query_id").alias("sequence_id_a"),
        F.col("subject_id").alias("sequence_id_b"),
        F.col("taxon_id").alias("taxon_id_a"),
        F.col("taxon_id").alias("taxon_id_b"),
        "evalue_exp",
        "evalue_mant",
        null_double.alias("unnormalized_score"),
        null_double.alias("normalized_score"),
    )
    inpara = tables.inparalogs.select(
        F.lit(INPARALOG).alias("kind"),
        "sequence_id_a",
        "sequence_id_b",
        F.col("taxon_id").alias("taxon_id_a"),
        F.col("taxon_id").alias("taxon_id_b"),
        null_int.alias("evalue_exp"),
        null_double.alias("evalue_mant"),
        "unnormalized_score",
        "normalized_score",
    )
    coorth = tables.coorthologs.select(
        F.lit(COORTHOLOG).alias("kind"),
        "sequence_id_a",
        "sequence_id_b",
        "taxon_id_a",
        "taxon_id_b",
        null_int.alias("evalue_exp"),
        null_double.alias("evalue_mant"),
        "unnormalized_score",
        "normalized_score",
    )
    return orth.unionByName(better).unionByName(inpara).unionByName(coorth).select(*PAIR_ROW_COLUMNS)


class StageLedger:
    """Completed stages of one job folder, recorded as empty marker files.

    A marker ``_ledger/<stage>=<attempt>`` is created only after the stage's
    attempt folder has committed. Creating an empty file is atomic on every
    file system Spark writes to, and costs no Spark job.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir
        self.path = f"{job_dir}/_ledger"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root, jvm

    def completed(self) -> dict[str, str]:
        """Stage name to the folder of its committed attempt."""
        fs, root, _ = self._fs()
        if not fs.exists(root):
            return {}
        done = {}
        for status in fs.listStatus(root):
            stage, _, attempt = status.getPath().getName().partition("=")
            if attempt:
                done[stage] = f"{self.job_dir}/{stage}/{attempt}"
        return done

    def record(self, stage: str, path: str) -> None:
        fs, root, jvm = self._fs()
        attempt = path.rstrip("/").rsplit("/", 1)[1]
        fs.create(jvm.org.apache.hadoop.fs.Path(root, f"{stage}={attempt}"), False).close()

    def new_attempt(self, stage: str) -> str:
        return f"{self.job_dir}/{stage}/attempt-{uuid.uuid4().hex}"


class PairInference:
    """Stage-by-stage pair inference writing into ``job_dir``.

    Each stage is written the first time it is asked for, after the stages it
    reads; asking for ``coorthologs`` therefore writes every stage. With
    ``resume=True`` a stage already recorded as complete is read instead of
    recomputed. ``stop_after`` raises :class:`StageStop` once the named stage
    is written, which is how a stopped run is simulated. ``given`` maps stages to
    folders that another run over the same hits has written.
    """

    STAGES = (
        "quarantine",
        "valid_hits",
        "zero_base",
        "rated_hits",
        "mutual_hits",
        "ortholog_means",
        "orthologs",
        "better_hits",
        "inparalog_pairs",
        "inparalogs",
        "coortholog_pairs",
        "coortholog_means",
        "coorthologs",
    )

    def __init__(
        self,
        spark: SparkSession,
        hits: DataFrame,
        job_dir: str,
        cutoffs: Cutoffs = DEFAULT_CUTOFFS,
        resume: bool = False,
        stop_after: str | None = None,
        given: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.hits = hits
        self.job_dir = job_dir
        self.cutoffs = cutoffs
        self.ledger = StageLedger(spark, job_dir)
        self.done = dict(given or {}) | (self.ledger.completed() if resume else {})
        self.stop_after = stop_after
        self.computed: list[str] = []
        self._repaired: DataFrame | None = None
        self._lock = threading.Lock()

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self.done:
            path = self.ledger.new_attempt(name)
            build().write.option("compression", "zstd").parquet(path)
            self.ledger.record(name, path)
            with self._lock:
                self.done[name] = path
                self.computed.append(name)
            if self.stop_after == name:
                raise StageStop(name)
        return self.spark.read.parquet(self.done[name])

    def quarantine(self) -> DataFrame:
        """Rejected hit rows with their reasons."""
        return self._stage("quarantine", lambda: invalid_hits(self.hits))

    def repaired(self) -> DataFrame:
        """Valid hits with the zero repair applied as a literal exponent."""
        if self._repaired is None:
            valid = self._stage("valid_hits", lambda: valid_hits(self.hits).select(*INFERENCE_COLUMNS))
            base = self._stage("zero_base", lambda: min_nonzero_exponent(valid).coalesce(1)).first()
            self._repaired = repair_zero_evalues_with(valid, base["min_evalue_exp"] if base else None)
        return self._repaired

    # Every relation read twice downstream (both directions of a reciprocal
    # join, a mean and the rows it normalizes) is a written stage, so the
    # second read scans a small written table instead of re-deriving it from
    # the hits.

    def rated_hits(self) -> DataFrame:
        return self._stage("rated_hits", lambda: rated_hits(self.repaired(), self.cutoffs))

    def mutual_hits(self) -> DataFrame:
        """Scored pairs with hits both ways: the orthologs, and what co-orthologs are chosen from."""
        return self._stage("mutual_hits", lambda: mutual_hits(self.rated_hits(), self.cutoffs))

    def ortholog_pairs(self) -> DataFrame:
        return self.mutual_hits().where("is_ortholog").drop("is_ortholog")

    def _normalized(self, name: str, means: str, pairs: Callable[[], DataFrame]) -> DataFrame:
        def build() -> DataFrame:
            avg = self._stage(means, lambda: taxon_pair_avg_score(pairs()))
            return normalize_by_taxon_pair(pairs(), F.broadcast(avg) if avg.count() <= BROADCAST_MEANS else avg)

        return self._stage(name, build)

    def orthologs(self) -> DataFrame:
        return self._normalized("orthologs", "ortholog_means", self.ortholog_pairs)

    def better_hits(self) -> DataFrame:
        return self._stage("better_hits", lambda: better_hits(self.repaired(), self.cutoffs))

    def inparalog_pairs(self) -> DataFrame:
        return self._stage("inparalog_pairs", lambda: ip.reciprocal_better_hits(self.better_hits(), self.cutoffs))

    def inparalogs(self) -> DataFrame:
        def build() -> DataFrame:
            pairs = self.inparalog_pairs()
            avg = ip.inparalog_avg_score(
                ip.inparalog_taxon_avg(pairs),
                ip.anchored_inparalog_avg(pairs, ip.ortholog_sequence_ids(self.orthologs())),
            )
            return ip.normalize_inparalogs(pairs, avg)

        return self._stage("inparalogs", build)

    def coortholog_candidates(self) -> DataFrame:
        """Candidate pairs that are not orthologs."""
        return co.non_ortholog_candidates(co.unordered_candidates(self.inparalogs(), self.orthologs()), self.orthologs())

    def coortholog_pairs(self) -> DataFrame:
        # An ortholog leads to another species and in-paralogs stay within theirs, so hits between species are all it takes.
        return self._stage(
            "coortholog_pairs",
            lambda: co.coorthologs_among(self.mutual_hits(), co.unordered_candidates(self.inparalogs(), self.orthologs())),
        )

    def coorthologs(self) -> DataFrame:
        return self._normalized("coorthologs", "coortholog_means", self.coortholog_pairs)

    def run(self) -> PairTables:
        """Quarantine the invalid rows and write all four tables.

        The quarantine, the ortholog chain and the better-hit chain read only
        the hits, so they are submitted from three threads and Spark runs
        their jobs side by side; in-paralogs and co-orthologs follow, as they
        read the written ortholog and in-paralog tables.
        """
        self.repaired()
        with ThreadPoolExecutor(max_workers=3) as pool:
            futures = [pool.submit(step) for step in (self.quarantine, self.orthologs, self.better_hits)]
            for f in futures:
                f.result()
        return PairTables(self.orthologs(), self.better_hits(), self.inparalogs(), self.coorthologs())


class StageStop(Exception):
    """Raised by :class:`PairInference` when asked to stop after a stage."""
