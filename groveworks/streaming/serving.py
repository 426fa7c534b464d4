"""Serve streaming requests and score streaming transactions using a model resolved by alias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import FRAUD, Dataset
from groveworks.functions.numbers import ratio
from groveworks.functions.times import utc_date, utc_hour_start
from groveworks.operators.aliases import PRODUCTION
from groveworks.operators.joins import exclude_existing_keys
from groveworks.operators.scoring import Scorer
from groveworks.operators.selection import deduplicate
from groveworks.operators.serving import answer_requests, fraud_verdict
from groveworks.registry import Registry
from groveworks.session import checkpoint
from groveworks.sources import schemas
from groveworks.sources.sinks import AppendOnlyTable, append_routed, batch_part_name
from groveworks.sources.text_files import number_requests
from groveworks.streaming.runner import RunningStream, start_query
from groveworks.streaming.summaries import upsert_aggregates

REJECTED = "rejected"

_SCORE_SCHEMA = "txn_id bigint, version bigint, fraud_probability double, prediction int, label_text string"


class _AliasedModelCache:
    """Eagerly cache an alias's model version and scorer, reloading only if the version changes."""

    def __init__(self, registry: Registry, model_name: str, alias: str) -> None:
        self._registry = registry
        self._model_name = model_name
        self._alias = alias
        self.version = None
        self.refresh()

    def refresh(self) -> None:
        version = self._registry.alias_version(self._model_name, self._alias)
        if version != self.version:
            self.scorer = Scorer(
                self._registry.load_version(self._model_name, version).model
            )
            self.version = version


def serve_requests(
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    output_dir: str,
    trigger_interval: str | None = None,
    alias: str = PRODUCTION,
    follow: bool = False,
) -> RunningStream:
    """Append one row per request to `responses`, also writing rejected ones to `quarantine`.

    The model is loaded once before the query starts, so alias updates take effect on restart.
    With `follow`, they take effect in the next micro-batch. `requests_df` is a stream over the
    requests table or the output of `stream_json_requests`.
    """
    model_cache = _AliasedModelCache(registry, dataset.model_name, alias)
    responses = AppendOnlyTable(
        registry.spark, f"{output_dir}/responses", schemas.RESPONSES
    )
    quarantine = AppendOnlyTable(
        registry.spark, f"{output_dir}/quarantine", schemas.RESPONSES
    )

    def serve_batch(batch_df: DataFrame, batch_id: int) -> bool:
        if follow:
            model_cache.refresh()
        if "request_id" not in batch_df.columns:
            batch_df = number_requests(batch_df, batch_id)
        responses_df = answer_requests(
            batch_df, dataset, model_cache.scorer, model_cache.version
        )
        targets = {responses: F.lit(True), quarantine: ~F.col("accepted")}
        return append_routed(responses_df, batch_part_name(batch_id), targets)

    query = start_query(requests_df, serve_batch, output_dir, trigger_interval)
    return RunningStream(
        query, lambda: responses.read().select(*schemas.REQUEST_PREDICTIONS.names)
    )


def score_transactions(
    transactions_df: DataFrame,
    registry: Registry,
    output_dir: str,
    trigger_interval: str | None = None,
    alias: str = PRODUCTION,
) -> RunningStream:
    """Write each transaction's fraud prediction to `scores`, a Parquet table with one row per key.

    Redeliveries are assumed to be exact duplicates, so existing keys are not rescored or
    rewritten. Deduplication across batches relies solely on the table; the query is stateless.
    """
    model_cache = _AliasedModelCache(registry, FRAUD.model_name, alias)
    scores = AppendOnlyTable(registry.spark, f"{output_dir}/scores", _SCORE_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> bool:
        new_df = deduplicate(batch_df, [FRAUD.key], FRAUD.features)
        if scores.parts():
            new_df = exclude_existing_keys(checkpoint(new_df), scores.read(), FRAUD.key)
        scored_df = model_cache.scorer.score(new_df)
        predictions_df = scored_df.select(
            FRAUD.key, F.lit(model_cache.version).alias("version"), *fraud_verdict()
        )
        return scores.append(
            predictions_df.sortWithinPartitions(FRAUD.key), batch_part_name(batch_id)
        )

    return RunningStream(
        start_query(transactions_df, score_batch, output_dir, trigger_interval),
        scores.read,
    )


def count_flags_hourly(
    transactions_df: DataFrame,
    registry: Registry,
    output_dir: str,
    trigger_interval: str | None = None,
    alias: str = PRODUCTION,
) -> RunningStream:
    """Maintain `hourly_flags`: distinct scored and flagged transactions per UTC hour of `txn_time`.

    No watermark is set, so late rows count in their event-time hour and are still deduplicated.
    """
    model_cache = _AliasedModelCache(registry, FRAUD.model_name, alias)
    timestamped_df = transactions_df.dropna(subset="txn_time")
    scored_df = model_cache.scorer.score(
        deduplicate(timestamped_df, [FRAUD.key], ["txn_time", *FRAUD.features])
    )
    flagged_count = F.count_if(F.col("prediction") == 1)
    hourly_df = scored_df.groupBy(utc_hour_start("txn_time").alias("hour_start")).agg(
        F.count("*").alias("txn_count"),
        flagged_count.alias("flagged_count"),
        ratio(flagged_count, F.count("*")).alias("flagged_share"),
        F.avg(F.col("probability")[1]).alias("mean_probability"),
    )
    return upsert_aggregates(
        hourly_df,
        ["hour_start"],
        output_dir,
        "hourly_flags",
        trigger_interval,
        large_state=True,
    )


def count_outcomes_daily(
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    output_dir: str,
    trigger_interval: str | None = None,
    alias: str = PRODUCTION,
) -> RunningStream:
    """Maintain `daily_outcomes`: request counts per UTC date and predicted class or `REJECTED`."""
    model_cache = _AliasedModelCache(registry, dataset.model_name, alias)
    grouped = answer_requests(
        requests_df, dataset, model_cache.scorer, model_cache.version
    ).groupBy(
        utc_date("received_at").alias("request_date"),
        F.coalesce("class_name", F.lit(REJECTED)).alias("outcome"),
    )
    counts_df = grouped.agg(F.count("*").alias("call_count"))
    return upsert_aggregates(
        counts_df,
        ["request_date", "outcome"],
        output_dir,
        "daily_outcomes",
        trigger_interval,
    )
