"""A learned probability that two sequences of different species are orthologs.

Candidates are unordered pairs of sequences of different species with a hit
in each direction. Each gets features from its hits both ways: the best
e-value each way as a score (-log10), the best identity and coverage each way,
how many hits each way, and whether each end is the other's best hit in its
species. A logistic regression over standardized features is fitted on the
labelled candidates of the training split with Spark ML, whose optimizer
aggregates gradients across partitions; scoring is a map over candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthoplex.functions.evalue import evalue_key
from orthoplex.operators.hits import best_query_taxon_score
from orthoplex.operators.labels import clean_labels

FEATURES = [
    "score_ab",
    "score_ba",
    "score_mean",
    "score_min",
    "identity_ab",
    "identity_ba",
    "match_ab",
    "match_ba",
    "log_hits_ab",
    "log_hits_ba",
    "best_in_taxon_ab",
    "best_in_taxon_ba",
]


def _score(exp: Column, mant: Column) -> Column:
    # -log10 of the e-value; a zero mantissa contributes its exponent only.
    return F.when(mant > 0, -(F.log10(mant) + exp)).otherwise(-exp.cast("double"))


def candidate_features(hits: DataFrame) -> DataFrame:
    """One row per candidate pair ``a < b`` with the feature columns.

    ``hits`` are valid hits with repaired e-values. Directed hits are first
    reduced to one row per (query, subject), so the pairing join sees at most
    one row per direction.
    """
    inter = hits.where(F.col("query_taxon_id") != F.col("subject_taxon_id"))
    best_in_taxon = best_query_taxon_score(hits).select(
        "query_id", "subject_taxon_id", evalue_key().alias("_taxon_best")
    )
    directed = (
        inter.groupBy("query_id", "subject_id", "subject_taxon_id")
        .agg(
            F.min(evalue_key()).alias("_best"),
            F.max(F.coalesce("percent_identity", F.lit(0.0))).alias("_identity"),
            F.max("percent_match").alias("_match"),
            F.count(F.lit(1)).alias("_hits"),
        )
        .join(best_in_taxon, ["query_id", "subject_taxon_id"])
        .select(
            F.least("query_id", "subject_id").alias("sequence_id_a"),
            F.greatest("query_id", "subject_id").alias("sequence_id_b"),
            (F.col("query_id") < F.col("subject_id")).alias("_forward"),
            _score(F.col("_best.evalue_exp"), F.col("_best.evalue_mant")).alias("_score"),
            F.col("_best.evalue_exp").alias("_exp"),
            "_identity",
            "_match",
            F.log1p("_hits").alias("_log_hits"),
            (F.col("_best") == F.col("_taxon_best")).cast("double").alias("_best_in_taxon"),
        )
    )

    def side(forward: bool, suffix: str) -> DataFrame:
        return directed.where(F.col("_forward") == F.lit(forward)).select(
            "sequence_id_a",
            "sequence_id_b",
            F.col("_score").alias(f"score_{suffix}"),
            F.col("_exp").alias(f"best_exp_{suffix}"),
            F.col("_identity").alias(f"identity_{suffix}"),
            F.col("_match").alias(f"match_{suffix}"),
            F.col("_log_hits").alias(f"log_hits_{suffix}"),
            F.col("_best_in_taxon").alias(f"best_in_taxon_{suffix}"),
        )

    pairs = side(True, "ab").join(side(False, "ba"), ["sequence_id_a", "sequence_id_b"])
    return pairs.select(
        "*",
        ((F.col("score_ab") + F.col("score_ba")) / 2).alias("score_mean"),
        F.least("score_ab", "score_ba").alias("score_min"),
    )


def _held_out(pair_ids: Column, every: int) -> Column:
    # A labelled pair is held out if any of its label records falls in the held-out split.
    return F.exists(pair_ids, lambda p: p % every == 0)


@dataclass
class ClassifierResult:
    """Scored candidates, the fitted model and the held-out quality."""

    scored: DataFrame
    model: PipelineModel
    held_out_auc: float
    baseline_auc: float
    n_train: int
    n_held_out: int


def fit_ortholog_classifier(
    hits: DataFrame, curated: DataFrame, holdout_every: int = 5
) -> ClassifierResult:
    """Fit on labels whose records are not held out; score every candidate.

    Label records with ``pair_id`` divisible by ``holdout_every`` are never
    trained on; the labelled candidates they name measure the area under the
    ROC curve, next to that of ranking by -(x1 + x2) / 2, x1 and x2 the best
    exponents of the two directions.
    """
    features = candidate_features(hits).checkpoint()
    labels = clean_labels(curated).select(
        "sequence_id_a",
        "sequence_id_b",
        F.col("is_ortholog").cast("double").alias("label"),
        _held_out(F.col("pair_ids"), holdout_every).alias("held_out"),
    )
    labelled = features.join(labels, ["sequence_id_a", "sequence_id_b"])
    train = labelled.where(~F.col("held_out"))
    test = labelled.where(F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    scored_test = model.transform(test)
    held_out_auc = evaluator.evaluate(scored_test, {evaluator.rawPredictionCol: "rawPrediction"})
    baseline = -(F.col("best_exp_ab") + F.col("best_exp_ba")).cast("double") / 2
    baseline_auc = evaluator.evaluate(
        test.select("label", baseline.alias("rawPrediction")),
        {evaluator.rawPredictionCol: "rawPrediction"},
    )
    scored = model.transform(features).select(
        "sequence_id_a",
        "sequence_id_b",
        vector_to_array("probability")[1].alias("p_ortholog"),
    )
    return ClassifierResult(scored, model, held_out_auc, baseline_auc, train.count(), test.count())
