"""Batch inference on requests and transactions, using the model that an alias points to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD, Dataset
from groveworks.operators import serving
from groveworks.operators.aliases import PRODUCTION, build_alias_timeline
from groveworks.operators.joins import join_as_of
from groveworks.operators.scoring import Scorer, score, score_by_name
from groveworks.operators.selection import deduplicate
from groveworks.registry import Registry
from groveworks.session import checkpoint, repartition_if_small
from groveworks.sources import schemas
from groveworks.sources.sinks import write_table, write_tables


def serve_requests(
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    output_path: str,
    alias: str = PRODUCTION,
    keep_duplicates: bool = True,
) -> DataFrame:
    """Write and return one `responses` row per request; rejected requests also go to `quarantine`.

    The model is loaded first, so a broken alias fails the job before anything is written. If
    `keep_duplicates` is false, duplicate deliveries of a request get a single response.
    """
    deployed = registry.load_alias(dataset.model_name, alias)
    requests_df = (
        repartition_if_small(requests_df) if keep_duplicates else requests_df.distinct()
    )
    results_df = serving.answer_requests(
        requests_df, dataset, Scorer(deployed.model), deployed.version
    )
    table_filters = {"responses": F.lit(True), "quarantine": ~F.col("accepted")}
    responses_df, _ = write_tables(results_df, output_path, table_filters)
    return responses_df.select(*schemas.REQUEST_PREDICTIONS.names)


def score_transactions(
    transactions_df: DataFrame,
    registry: Registry,
    output_path: str,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Score deduplicated transactions with the aliased fraud model; write and return `scores`."""
    deployed = registry.load_alias(FRAUD.model_name, alias)
    scored_df = score(
        deduplicate(transactions_df, [FRAUD.key], FRAUD.features), deployed.model
    )
    version = F.lit(deployed.version).cast("bigint").alias("version")
    predictions_df = scored_df.select(FRAUD.key, version, *serving.fraud_verdict())
    return write_table(predictions_df, f"{output_path}/scores")


def replay_requests(
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Score each distinct valid request with the version the alias pointed to at `received_at`.

    The prediction is null if the alias was not yet set or that version's model was not retained.
    """
    aliases_df = registry.table("model_aliases")
    versions_df = registry.table("model_versions")
    timeline_df = checkpoint(
        build_alias_timeline(aliases_df, versions_df, dataset.model_name, alias)
    )
    models = {
        run_id: model
        for run_id, model in registry.models_among(timeline_df.select("run_id")).items()
        if model.dataset == dataset.name
    }
    valid_df = serving.validate_requests(
        repartition_if_small(requests_df), dataset
    ).filter("accepted")
    deduplicated_df = deduplicate(
        valid_df, ["request_id"], ["received_at", *dataset.numeric]
    )
    versioned_df = join_as_of(
        deduplicated_df, timeline_df, "request_id", "received_at", "set_at"
    )
    scored_df = score_by_name(versioned_df, models, "run_id")
    return scored_df.select("request_id", "version", "prediction", "probability")
