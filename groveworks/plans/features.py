"""Plans for train/test splits, fitted statistics and feature preprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD, IRIS
from groveworks.jobs.features import (
    write_feature_vectors,
    write_split,
    write_training_set,
)
from groveworks.operators import preparation, weights
from groveworks.operators.medians import approx_medians, exact_medians
from groveworks.operators.selection import deduplicate
from groveworks.operators.splitting import split_by_quota
from groveworks.plans.inputs import labelled_rows
from groveworks.session import resolve_output_dir
from groveworks.sources.sinks import write_records, write_table
from groveworks.sources.tables import read_table

MEDIAN_RANK_ERROR = 0.001
SPLIT_SLACK = 0.001


def split_stratified(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a stratified 80/20 train/test split of labelled transactions with exact class quotas.

    The split is deterministic and both sets get the same fraud rate. Writes `train` and `test`
    with all columns.
    """
    split_df = split_by_quota(
        labelled_rows(spark, data_dir, FRAUD), FRAUD.key, FRAUD.label
    )
    return write_split(split_df, resolve_output_dir(spark, output)).select(
        FRAUD.key, FRAUD.label, "split"
    )


def split_stratified_approximate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an 80/20 train/test split of labelled transactions, accurate to 0.1% per class.

    Use for tables so large that exact quotas don't justify the second scan in `split_stratified`.
    """
    labelled_df = labelled_rows(spark, data_dir, FRAUD)
    split_df = split_by_quota(labelled_df, FRAUD.key, FRAUD.label, slack=SPLIT_SLACK)
    return write_split(split_df, resolve_output_dir(spark, output)).select(
        FRAUD.key, FRAUD.label, "split"
    )


def split_plain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an exact, unstratified 80/20 train/test split of the valid iris samples."""
    split_df = split_by_quota(labelled_rows(spark, data_dir, IRIS), IRIS.key)
    projected_df = split_df.select(IRIS.key, *IRIS.features, IRIS.label, "split")
    return write_split(projected_df, resolve_output_dir(spark, output)).drop(
        *IRIS.features
    )


def numeric_fit_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each numeric transaction feature's exact median and post-imputation mean and stddev.

    Fraud model preprocessing uses these statistics. NaN and infinities count as missing, and
    `scale` is 1 for a constant feature. Writes `statistics`.
    """
    stats = preparation.fit_numeric(
        labelled_rows(spark, data_dir, FRAUD), FRAUD.numeric
    )
    table_path = f"{resolve_output_dir(spark, output)}/statistics"
    return write_records(spark, stats, preparation.NUMERIC_FIT_SCHEMA, table_path)


def approximate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transaction features' imputation medians in one scan, within 0.1% rank error."""
    train_df = labelled_rows(spark, data_dir, FRAUD)
    return approx_medians(train_df, FRAUD.numeric, MEDIAN_RANK_ERROR)


def category_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every level of the categorical transaction features with its count and vector slot.

    Strings are compared exactly, null maps to `missing`, and rare levels are kept. Writes `levels`.
    """
    levels = preparation.assign_level_slots(
        labelled_rows(spark, data_dir, FRAUD), FRAUD
    )
    return write_table(levels, f"{resolve_output_dir(spark, output)}/levels")


def impute_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in incoming transactions with training medians and the level `missing`.

    Returns one row per distinct transaction, with its count of imputed values. Incoming rows never
    affect the medians.
    """
    medians = exact_medians(labelled_rows(spark, data_dir, FRAUD), FRAUD.numeric)
    return preparation.impute(
        _read_incoming_txns(spark, data_dir, FRAUD.features), FRAUD, medians
    )


def standardize_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each iris feature to mean 0 and population standard deviation 1."""
    samples = labelled_rows(spark, data_dir, IRIS)
    slots = preparation.Preparation.fit(samples, IRIS).slots
    scaled_cols = [preparation.standardized(slot).alias(slot.feature) for slot in slots]
    return samples.select(IRIS.key, *scaled_cols, IRIS.label)


def standardize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize vectors per dimension, for feature sets too wide to store as separate columns.

    Vectors may differ in length. Non-finite elements are excluded from the statistics and become
    null.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    scaled_df = preparation.standardize_vectors(vectors, "embedding", "features")
    return scaled_df.select("vec_id", "features")


def one_hot_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode incoming transactions with the training levels; unseen levels are all zeros."""
    levels = preparation.fit_levels(
        labelled_rows(spark, data_dir, FRAUD), FRAUD.categorical
    )
    encoded_cols = [
        preparation.one_hot_encode(feature, known_levels, "int").alias(f"{feature}_hot")
        for feature, known_levels in levels.items()
    ]
    return _read_incoming_txns(spark, data_dir, FRAUD.categorical).select(
        FRAUD.key, *encoded_cols
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in incoming transactions that were not seen during training.

    They are silently encoded as all zeros, so a large `txn_share` means the model needs retraining.
    """
    unseen_df = preparation.find_unseen_levels(
        labelled_rows(spark, data_dir, FRAUD),
        _read_incoming_txns(spark, data_dir, FRAUD.categorical),
        FRAUD.categorical,
    )
    return unseen_df.withColumnsRenamed(
        {"row_count": "txn_count", "row_share": "txn_share"}
    )


def fraud_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the preprocessing pipeline, then use it to vectorize incoming transactions.

    Each vector holds the imputed, standardized numeric features, then a one-hot block for each
    categorical feature. Writes `preparation`, then reloads it to write `vectors`.
    """
    history_df = read_table(spark, data_dir, "card_txns")
    incoming_df = read_table(spark, data_dir, "incoming_txns")
    return write_feature_vectors(
        history_df, incoming_df, FRAUD, resolve_output_dir(spark, output)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the fraud and iris datasets.

    Every observed class gets the same total weight, regardless of its row count.
    """
    fraud_weights, iris_weights = (
        weights.class_weights(labelled_rows(spark, data_dir, dataset), dataset).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in (FRAUD, IRIS)
    )
    return fraud_weights.union(iris_weights)


def fraud_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weighted training vectors and test vectors, usable with any estimator.

    Preprocessing is fitted on the training rows only, to avoid data leakage. Writes `train`, `test`
    and `preparation`.
    """
    transactions = read_table(spark, data_dir, "card_txns")
    return write_training_set(transactions, FRAUD, resolve_output_dir(spark, output))


def _read_incoming_txns(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return deduplicate(
        read_table(spark, data_dir, "incoming_txns"), [FRAUD.key], features
    )
