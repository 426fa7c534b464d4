"""Batch scoring and evaluation using models already in the registry.

A plan fails if a required alias does not resolve to a saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groveworks.datasets import DATASETS, FRAUD, IRIS
from groveworks.functions.times import utc_date
from groveworks.jobs import serving
from groveworks.operators import evaluation, metrics
from groveworks.operators.aliases import PRODUCTION, STAGING
from groveworks.operators.model import ForestModel, open_saved_models
from groveworks.operators.ordered import top_n_per_group
from groveworks.operators.scoring import score, score_side_by_side
from groveworks.operators.selection import deduplicate
from groveworks.operators.splitting import random_sample
from groveworks.plans.inputs import labelled_rows
from groveworks.registry import Registry
from groveworks.session import repartition_if_small, resolve_output_dir
from groveworks.sources.literal import create_literal_df
from groveworks.sources.tables import read_table

RISKIEST_PER_DAY = 100

_RESCORED_SCHEMA = "run_id string, dataset string, row_count bigint, correct_rows bigint, accuracy double"


def serve_requests_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score valid requests with the production iris model and reject invalid ones.

    Returns one response per input row, including duplicate requests. Writes `responses` and
    `quarantine`.
    """
    requests = read_table(spark, data_dir, "iris_requests")
    registry = Registry(spark, data_dir)
    return serving.serve_requests(
        requests, IRIS, registry, resolve_output_dir(spark, output)
    )


def score_incoming_txns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming transactions with the production fraud model.

    Returns one row per distinct transaction, including those with missing values or unknown
    categories. Writes `scores`.
    """
    incoming = read_table(spark, data_dir, "incoming_txns")
    return serving.score_transactions(
        incoming, Registry(spark, data_dir), resolve_output_dir(spark, output)
    )


def replay_requests_by_live_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the iris model version in production when it was received.

    Reconstructs historical responses. Returns one row per distinct valid request; the prediction is
    null if no version was in production yet or that version has no saved model.
    """
    requests = read_table(spark, data_dir, "iris_requests")
    return serving.replay_requests(requests, IRIS, Registry(spark, data_dir))


def production_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production fraud model's classification report on all labelled transactions.

    Returns one row per class, each including the overall accuracy and the exact ROC-AUC.
    """
    scored = score(
        repartition_if_small(labelled_rows(spark, data_dir, FRAUD)),
        _load_fraud_model(spark, data_dir),
    )
    report = evaluation.binary_report(scored, FRAUD)
    metric_cols = [
        "support",
        "predicted_rows",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "roc_auc",
    ]
    return report.select(F.col("class_id").alias("label"), *metric_cols)


def production_iris_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production iris model's classification report on all valid samples.

    Returns one row per class seen as a label or prediction, plus macro and weighted averages.
    """
    production = Registry(spark, data_dir).load_alias(IRIS.model_name)
    scored = score(
        repartition_if_small(labelled_rows(spark, data_dir, IRIS)), production.model
    )
    return evaluation.model_report(scored, IRIS)


def merchant_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production fraud model's confusion matrix counts per merchant.

    Exposes merchant-level false negatives and false positives that overall metrics can hide.
    """
    scored = score(
        repartition_if_small(labelled_rows(spark, data_dir, FRAUD)),
        _load_fraud_model(spark, data_dir),
    )
    return metrics.count_binary_outcomes(scored, ["merchant_id"], FRAUD.label)


def riskiest_txns_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 incoming transactions per UTC day by fraud probability.

    Intended as a manual review queue. Days are based on event time, not arrival time. Ties are
    broken by ascending `txn_id`.
    """
    timestamped_txns = read_table(spark, data_dir, "incoming_txns").dropna(
        subset="txn_time"
    )
    deduplicated_txns = deduplicate(
        timestamped_txns, [FRAUD.key], ["txn_time", *FRAUD.features]
    )
    scored = score(deduplicated_txns, _load_fraud_model(spark, data_dir)).select(
        utc_date("txn_time").alias("txn_date"),
        FRAUD.key,
        F.col("probability")[1].alias("fraud_probability"),
    )
    order_by = [F.desc("fraud_probability"), FRAUD.key]
    riskiest_txns = top_n_per_group(scored, ["txn_date"], order_by, RISKIEST_PER_DAY)
    return riskiest_txns.select("txn_date", "rank_no", FRAUD.key, "fraud_probability")


def production_vs_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming transactions by their production and staging fraud model predictions.

    Shows the impact of promoting staging. `mean_gap` is the mean absolute difference between the
    two fraud probabilities.
    """
    incoming = read_table(spark, data_dir, "incoming_txns")
    models = {
        alias: _load_fraud_model(spark, data_dir, alias)
        for alias in (PRODUCTION, STAGING)
    }
    scored = score_side_by_side(
        deduplicate(incoming, [FRAUD.key], FRAUD.features), models
    )
    abs_diff = F.abs(
        F.col("production_probability")[1] - F.col("staging_probability")[1]
    )
    return scored.groupBy("production_prediction", "staging_prediction").agg(
        F.count("*").alias("txn_count"), F.avg(abs_diff).alias("mean_gap")
    )


def saved_models_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the current labelled rows and rank them within each dataset.

    Recorded accuracies were computed on different data, so the models must be rescored to be
    comparable.
    """
    models = open_saved_models(read_table(spark, data_dir, "saved_models"))
    results = create_literal_df(spark, [], _RESCORED_SCHEMA)
    for name, dataset in DATASETS.items():
        if dataset_models := {
            run_id: model for run_id, model in models.items() if model.dataset == name
        }:
            labelled = labelled_rows(spark, data_dir, dataset)
            accuracies = evaluation.model_accuracies(labelled, dataset, dataset_models)
            results = results.unionByName(accuracies.withColumn("dataset", F.lit(name)))
    # Only one row per loaded model remains, so the window partitions are small.
    rank_window = Window.partitionBy("dataset").orderBy(
        F.desc("correct_rows"), "run_id"
    )
    return results.withColumn("rank_no", F.row_number().over(rank_window))


def production_accuracy_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the production iris model's accuracy on a random 20% of the valid samples.

    Sampling is unseeded, so results vary slightly between calls.
    """
    production = Registry(spark, data_dir).load_alias(IRIS.model_name)
    samples = labelled_rows(spark, data_dir, IRIS)
    scored = score(random_sample(samples, IRIS.key), production.model)
    return metrics.accuracy(scored, label=IRIS.label).select(
        F.lit(production.version).cast("bigint").alias("version"),
        samples.agg(F.count("*")).scalar().alias("row_count"),
        F.col("row_count").alias("sample_rows"),
        "correct_rows",
        "accuracy",
    )


def _load_fraud_model(
    spark: SparkSession, data_dir: str, alias: str = PRODUCTION
) -> ForestModel:
    return Registry(spark, data_dir).load_alias(FRAUD.model_name, alias).model
