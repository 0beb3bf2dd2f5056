"""The learned ortholog classifier as a job over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orthoplex.operators.classifier import fit_ortholog_classifier
from orthoplex.plans.pair_jobs import _repaired
from orthoplex.plans.tables import load_curated_pairs
from orthoplex.session import new_job_dir


def ortholog_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of orthology for every candidate pair; held-out quality is written beside it.

    The job folder holds ``metrics`` (held-out and baseline area under the
    ROC curve, training and held-out sizes), the fitted ``model``, and the
    scored candidates, which are returned.
    """
    result = fit_ortholog_classifier(_repaired(spark, tables_dir), load_curated_pairs(spark, tables_dir))
    job_dir = new_job_dir(spark, "ortholog_classifier")
    spark.createDataFrame(
        [
            ("held_out_auc", float(result.held_out_auc)),
            ("baseline_auc", float(result.baseline_auc)),
            ("n_train", float(result.n_train)),
            ("n_held_out", float(result.n_held_out)),
        ],
        "metric string, value double",
    ).coalesce(1).write.json(f"{job_dir}/metrics")
    result.model.write().save(f"{job_dir}/model")
    path = f"{job_dir}/scored"
    result.scored.write.parquet(path)
    return spark.read.parquet(path)
