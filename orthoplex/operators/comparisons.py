"""Comparing results with earlier ones, and labels with the searches of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.ids import id_taxon_prefix
from orthoplex.operators.runs import with_current_run
from orthoplex.schemas import BETTER_HIT

# Scores that differ by no more than this are equal.
SCORE_TOLERANCE = 0.000001


def pair_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs that two inferences disagree on, and those they share, as ``gained``, ``lost``, ``changed`` or ``kept``.

    Both inputs are stacked pair rows. A pair occurs once on each side with its kind and its
    greatest score; better hits are no pairs and do not take part.
    """

    def pairs(rows: DataFrame, when: str) -> DataFrame:
        return (
            rows.where(F.col("kind") != BETTER_HIT)
            .groupBy("sequence_id_a", "sequence_id_b")
            .agg(F.max("kind").alias(f"kind_{when}"), F.max("unnormalized_score").alias(f"score_{when}"))
        )

    both = pairs(before, "before").join(pairs(after, "after"), ["sequence_id_a", "sequence_id_b"], "full")
    same = (F.col("kind_before") == F.col("kind_after")) & (
        F.abs(F.col("score_before") - F.col("score_after")) <= SCORE_TOLERANCE
    )
    change = (
        F.when(F.col("kind_before").isNull(), "gained")
        .when(F.col("kind_after").isNull(), "lost")
        .when(same, "kept")
        .otherwise("changed")
    )
    return both.select(
        "sequence_id_a", "sequence_id_b", change.alias("change"), "kind_before", "kind_after", "score_before", "score_after"
    )


def with_runs_at_curation(curated: DataFrame, runs: DataFrame) -> DataFrame:
    """Curated labels with ``run_id_a`` and ``run_id_b``, the runs of both species that were current then."""
    labels = curated.withColumns({f"_taxon_{side}": id_taxon_prefix(f"sequence_id_{side}") for side in "ab"})
    for side in "ab":
        labels = with_current_run(labels, f"_taxon_{side}", "curated_at", runs, f"run_id_{side}")
    return labels.drop("_taxon_a", "_taxon_b")


def asked_queries(labels: DataFrame) -> DataFrame:
    """``run_id, query_id``: the queries, each in one run, whose best hits the labels are held against."""
    side = lambda s: labels.select(F.col(f"run_id_{s}").alias("run_id"), F.col(f"sequence_id_{s}").alias("query_id"))
    return side("a").unionByName(side("b")).where("run_id is not null").distinct()


def label_support(labels: DataFrame, best: DataFrame) -> DataFrame:
    """Whether the best hits of each label's runs agree with it, one row per label.

    ``best`` has the best hits within each run. A label agrees if its two sequences are each
    other's best hits exactly when it calls them orthologs; without a run on either side that is unknown.
    """
    found = best.select("run_id", "query_id", "subject_id").distinct()
    for one, other in ("ab", "ba"):
        hit = found.select(
            F.col("run_id").alias(f"run_id_{one}"),
            F.col("query_id").alias(f"sequence_id_{one}"),
            F.col("subject_id").alias(f"sequence_id_{other}"),
            F.lit(True).alias("_found"),
        )
        labels = labels.join(hit, [f"run_id_{one}", "sequence_id_a", "sequence_id_b"], "left")
        known = F.when(F.col(f"run_id_{one}").isNotNull(), F.coalesce("_found", F.lit(False)))
        labels = labels.withColumn(f"best_{one}{other}", known).drop("_found")
    both_runs = F.col("run_id_a").isNotNull() & F.col("run_id_b").isNotNull()
    agrees = F.when(both_runs, F.col("is_ortholog") == (F.col("best_ab") & F.col("best_ba")))
    return labels.select("pair_id", "is_ortholog", "run_id_a", "run_id_b", "best_ab", "best_ba", agrees.alias("agrees"))
