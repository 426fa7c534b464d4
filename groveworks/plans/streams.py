"""Streaming plans that process a table's currently available files and return the output table.

Rerunning a plan with the same `output` processes only the files added since the previous call.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from groveworks.datasets import FRAUD, IRIS
from groveworks.operators.csv_lines import filter_dataset_lines
from groveworks.plans.inputs import copy_registry
from groveworks.registry import Registry
from groveworks.session import resolve_output_dir
from groveworks.sources.tables import read_table, stream_table
from groveworks.streaming import ingest, playback, serving, summaries

PROMOTION_MOMENT = datetime(2025, 4, 1, tzinfo=timezone.utc)


def serve_requests_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score or reject each streamed request once, using the production iris model.

    Streaming equivalent of `serve_requests_batch`. Appends to `responses` and `quarantine`.
    """
    requests = stream_table(spark, data_dir, "iris_requests")
    registry = Registry(spark, data_dir)
    return serving.serve_requests(
        requests, IRIS, registry, resolve_output_dir(spark, output)
    ).result()


def request_outcomes_daily_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed requests per UTC day and outcome (predicted class or rejected).

    Duplicate and late-arriving requests are included. Maintains `daily_outcomes`.
    """
    requests = stream_table(spark, data_dir, "iris_requests")
    registry = Registry(spark, data_dir)
    return serving.count_outcomes_daily(
        requests, IRIS, registry, resolve_output_dir(spark, output)
    ).result()


def score_incoming_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each distinct streamed transaction with the production fraud model.

    Streaming equivalent of `score_incoming_txns`. Maintains `scores`, keyed by `txn_id`.
    """
    incoming = stream_table(spark, data_dir, "incoming_txns")
    registry = Registry(spark, data_dir)
    return serving.score_transactions(
        incoming, registry, resolve_output_dir(spark, output)
    ).result()


def fraud_flags_hourly_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and flagged streamed transactions per UTC hour, including all late arrivals.

    Transactions are deduplicated. Maintains `hourly_flags`.
    """
    incoming = stream_table(spark, data_dir, "incoming_txns")
    registry = Registry(spark, data_dir)
    return serving.count_flags_hourly(
        incoming, registry, resolve_output_dir(spark, output)
    ).result()


def fraud_csv_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each new transaction CSV file once and count its accepted and rejected lines.

    All lines of a CSV file must arrive together. Appends to `accepted`, `quarantine` and `files`.
    """
    # A CSV file's lines may span several Parquet files, which must be in the same micro-batch.
    lines = filter_dataset_lines(
        stream_table(spark, data_dir, "csv_lines", batch_bytes=None), FRAUD
    )
    file_stats = ingest.ingest_csv_files(
        lines, FRAUD, resolve_output_dir(spark, output)
    ).result()
    return file_stats.withColumnRenamed("positive_rows", "fraud_rows")


def split_stable_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deterministically assign streamed labelled transactions to the train or test split.

    A row's split depends only on its key, so it never changes, but the test fraction is only
    approximately 20%. Appends to `train` and `test`.
    """
    transactions = stream_table(spark, data_dir, "card_txns")
    assignments = ingest.route_to_splits(
        transactions, FRAUD, resolve_output_dir(spark, output)
    ).result()
    return assignments.select(FRAUD.key, FRAUD.label, "split")


def alias_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current version of each alias, handling late and duplicate updates.

    Maintains `aliases`, keyed by model name and alias.
    """
    alias_updates = stream_table(spark, data_dir, "model_aliases")
    return summaries.track_aliases(
        alias_updates, resolve_output_dir(spark, output)
    ).result()


def top_two_runs_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each experiment's top two runs as runs finish.

    Ties are broken by start order, not arrival order. Maintains `leaders`.
    """
    runs = stream_table(spark, data_dir, "runs")
    return (
        summaries.track_top_runs(runs, resolve_output_dir(spark, output))
        .result()
        .drop("seq")
    )


def running_accuracy_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each run's test accuracy as its predictions are logged.

    Predictions are deduplicated regardless of how late a duplicate arrives. Maintains `run_accuracy`.
    """
    predictions = stream_table(spark, data_dir, "run_predictions")
    return summaries.track_accuracy(
        predictions, resolve_output_dir(spark, output)
    ).result()


def scaler_statistics_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the mean and standard deviation of each iris feature as samples arrive.

    Maintains `scaler`, with one row per feature.
    """
    samples = stream_table(spark, data_dir, "iris_samples")
    return summaries.track_scaler(
        samples, IRIS, resolve_output_dir(spark, output)
    ).result()


def serve_stream_across_promotion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    moment: datetime = PROMOTION_MOMENT,
) -> DataFrame:
    """Replay requests, promoting staging to production and restarting the stream at `moment`.

    Returns the responses to valid requests. Responses written before the promotion are unchanged;
    later requests are scored with the new version.
    """
    requests = read_table(spark, data_dir, "iris_requests")
    output = resolve_output_dir(spark, output)
    registry = copy_registry(spark, data_dir, output)
    responses = playback.replay_with_promotion(requests, IRIS, registry, moment, output)
    return responses.filter("accepted").select(
        "request_id", "version", "prediction", "probability"
    )


def continuous_retrain_and_serve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain and promote as iris samples arrive, serving requests with the current version.

    Both tables are replayed in three stages. Returns one row per request, with the model version
    that served it.
    """
    samples = read_table(spark, data_dir, "iris_samples")
    output = resolve_output_dir(spark, output)
    requests = read_table(spark, data_dir, "iris_requests")
    registry = copy_registry(spark, data_dir, output)
    return playback.replay_with_retraining(samples, requests, IRIS, registry, output)
